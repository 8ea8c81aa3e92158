"""Phrases whose words occur together far more often than apart, found by dynamic counting.

The corpus is dealt into shards, which are scanned in turn, again and again. The first scan counts
single words. As soon as both halves of a longer phrase (all words but the last, all but the first)
have been seen often enough, that phrase is counted too, from the next shard on, and it is done
when the scans have come round to that shard again. Phrases of all lengths are thus counted side by
side, and phrases with a rare part are never counted at all.

While a shard is scanned, bit fields of fixed size tell which parts are frequent, and since when.
They err only by letting a phrase through. It is then counted in full like any other, and left out
because it is as rare as its rarest part.

Texts are cut into words once. Every scan reads them as chunks of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelstats.llm.text import whole
from pixelstats.session import new_scratch_folder, ship_package, stage

CHUNK_WORDS = 1 << 19
TEXT_BYTES = 1 << 22

_BREAK = b"\xff"  # not a byte of any UTF-8 text
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\x0b\x0c\r" else c
               for c in range(256))
_CHUNK = "langs array<string>, known binary, lang_of binary, hashes binary, numbers binary"
_COUNTS = "lang string, words int, phrase string, n long, start int"


class _Numbers(dict):
    """Numbers of a language's words in one chunk, given in order of appearance."""

    def __init__(self, lang: str, known: list[tuple[str, bytes]]):
        super().__init__({_BREAK: 0})
        self.lang, self.known = lang, known

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.known)
        self.known.append((self.lang, word))
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray]]:
    """The words of many texts: (language, word) by number, and numbers in order, 0 at breaks."""
    known: list[tuple[str, bytes]] = [("", _BREAK)]
    numbers: dict[str, _Numbers] = {}
    parts: list[np.ndarray] = []
    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        langs = batch.column("lang").to_pylist()
        at = 0
        while at < len(langs):
            end, size = at, 0
            while end < len(langs) and size < TEXT_BYTES and langs[end] == langs[at]:
                size += len(texts[end].as_buffer())
                end += 1
            body = b"\n".join(t.as_py() for t in texts[at:end]).translate(_PLAIN)
            words = body.replace(b"\n", b" \xff ").split()
            number = numbers.setdefault(langs[at], _Numbers(langs[at], known))
            parts += [np.fromiter(map(number.__getitem__, words), np.int64, len(words)),
                      np.zeros(1, np.int64)]
            held += len(words)
            at = end
            if held >= CHUNK_WORDS:
                yield known, np.concatenate(parts)
                known, numbers, parts, held = [("", _BREAK)], {}, [], 0
    if held:
        yield known, np.concatenate(parts)


def _numbered(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Texts as rows of ``_CHUNK``, dealt to the shards in turn.

    ``known`` holds the chunk's different words, one a line, ``lang_of`` the place of each one's
    language in ``langs``, ``hashes`` its hash, and ``numbers`` the running text.
    """
    shard = TaskContext.get().partitionId()
    for known, numbers in _chunks(batches):
        langs = list(dict.fromkeys(x for x, _ in known))
        place = {x: i for i, x in enumerate(langs)}
        seeds = {x: xxhash.xxh32_intdigest(x) for x in langs}
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seeds[x]) for x, w in known), np.uint64,
                             len(known))
        columns = [[langs], [b"\n".join([w for _, w in known])],
                   [np.array([place[x] for x, _ in known], np.int32).tobytes()],
                   [hashes.tobytes()], [numbers.astype(np.int32).tobytes()],
                   pa.array([shard % shards], pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
            ["langs", "known", "lang_of", "hashes", "numbers", "shard"])
        shard += 1


def _joined_hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a phrase, given those of all its words but the last and of the last."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + last
    return mixed ^ (mixed >> np.uint64(29))


def _listed(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set in the field."""
    found = np.ones(len(hashes), bool)
    for shift in (0, 32):
        place = (hashes >> np.uint64(shift)) & np.uint64(64 * len(field) - 1)
        found &= (field[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found


def _since(fields: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The first field that lists each hash, or their number; each field lists all before it."""
    since = np.full(len(hashes), len(fields), np.int8)
    for field in fields:
        since -= _listed(field, hashes)
    return since


def _distinct(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different phrases that begin at ``starts``, a row of word numbers each, and how many.

    The numbers of a phrase are packed into one integer, which sorts fast. Where they don't fit, the
    first words are replaced by their rank among all that occur.
    """
    size = int(words.max()) + 1
    code, limit, ranked = words[starts], size, []
    for j in range(1, length):
        if limit * size >= 1 << 63:
            known, code = np.unique(code, return_inverse=True)
            limit = len(known)
            ranked.append((j, known))
        code = code * size + words[starts + j]
        limit *= size
    code, n = np.unique(code, return_counts=True)
    out = np.empty((len(code), length), np.int64)
    for j in range(length - 1, 0, -1):
        code, out[:, j] = np.divmod(code, size)
        if ranked and ranked[-1][0] == j:
            code = ranked.pop()[1][code]
    out[:, 0] = code
    return out, n


def _count_chunk(chunk: dict, step: int, shards: int, max_words: int, fields: list[np.ndarray],
                 ) -> Iterator[pa.RecordBatch]:
    """How often each phrase that is being counted occurs in one chunk.

    ``fields`` tell which phrases were frequent by the end of each of the last steps. A phrase is
    counted from the step after the one in which the later of its halves became frequent.
    """
    langs = pa.array(chunk["langs"], pa.string())
    lang_of = np.frombuffer(chunk["lang_of"], np.int32)
    word = pa.array(chunk["known"].split(b"\n"), pa.binary())
    of_word = np.frombuffer(chunk["hashes"], np.uint64)
    words = np.frombuffer(chunk["numbers"], np.int32).astype(np.int64)

    def rows(phrases: np.ndarray, n: np.ndarray, start: int):
        for a in range(0, len(phrases), 1 << 18):
            own = phrases[a:a + (1 << 18)]
            parts = [word.take(pa.array(w)) for w in own.T]
            text = pc.binary_join_element_wise(*parts, b" ") if len(parts) > 1 else parts[0]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(lang_of[own[:, 0]])),
                 pa.array(np.full(len(own), len(parts), np.int32)),
                 text.cast(pa.string()), pa.array(n[a:a + len(own)]),
                 pa.array(np.full(len(own), start, np.int32))],
                ["lang", "words", "phrase", "n", "start"])

    if step < shards:
        n = np.bincount(words, minlength=len(word))
        n[0] = 0
        real = np.flatnonzero(n)
        yield from rows(real[:, None], n[real], 0)
        totals = np.bincount(lang_of, n, len(langs)).astype(np.int64)
        own = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(own)), pa.array([0] * len(own), pa.int32()),
             pa.array([""] * len(own), pa.string()), pa.array(totals[own]),
             pa.array([0] * len(own), pa.int32())], ["lang", "words", "phrase", "n", "start"])
    if not fields:
        return
    last = of_word[words]
    since = _since(fields, of_word)
    since[0] = len(fields)
    since = since[words]
    starts = np.flatnonzero(since < len(fields))
    hashes, since = last[starts], since[starts]
    for length in range(2, max_words + 1):
        both = np.flatnonzero(np.diff(starts) == 1)  # the next phrase, one word on, is frequent too
        since = np.maximum(since[both], since[both + 1])
        starts = starts[both]
        hashes = _joined_hash(hashes[both], last[starts + length - 1])
        for i in range(max(0, len(fields) - shards), len(fields)):
            active = starts[since == i]
            if len(active):
                yield from rows(*_distinct(words, active, length), step - len(fields) + i + 1)
        if length < max_words:
            keep = np.flatnonzero(_listed(fields[-1], hashes))
            starts, hashes = starts[keep], hashes[keep]
            since = np.maximum(since[keep], _since(fields, hashes))  # no earlier than its parts


def _phrase_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.empty(batch.num_rows, np.uint64)
        for i, (lang, phrase) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
            seed = xxhash.xxh32_intdigest(lang)
            words = [xxhash.xxh64_intdigest(w, seed) for w in phrase.split(" ")]
            value = np.array(words[:1], np.uint64)
            for w in words[1:]:
                value = _joined_hash(value, np.uint64(w))
            found[i] = value[0]
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])


def _bit_field(phrases: DataFrame, bits: int) -> np.ndarray:
    """A field of ``bits`` bits with two set for each phrase; its size does not grow with them."""
    places = F.explode(F.array(*[
        F.shiftrightunsigned("hash", s).bitwiseAND(F.lit(bits - 1)) for s in (0, 32)]))
    hashes = phrases.select("lang", "phrase").mapInArrow(_phrase_hashes, "hash long")
    found = hashes.select(places.alias("place")).groupBy(
        F.shiftright("place", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    field = np.zeros(bits // 64, np.uint64)
    field[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return field


def _part(phrase: str, first: int, n: Column | int | None = None) -> Column:
    """Words of a phrase from the given one (counted from 1), ``n`` of them or all that follow."""
    w = F.split(phrase, " ", -1)
    return F.array_join(F.slice(w, first, F.size(w) if n is None else n), " ")


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 30,
                  max_words: int = 4, shards: int = 2, filter_bits: int = 1 << 26) -> DataFrame:
    """Exact counts of all phrases that occur at least ``min_count`` times in a language.

    Each scan of a shard adds its counts to those of the phrases still being counted and writes
    both: phrases that were rare at the end of their cycle are left out. More shards let longer
    phrases start earlier, but rare phrases are then carried along more often.

    Returns ``lang``, ``words`` (the length; 0 for the row that holds the language's word total),
    ``phrase`` and ``n``.
    """
    spark = ship_package(docs.sparkSession)
    folder = new_scratch_folder(spark, "shards")
    (docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"),
                 whole(docs[text]).alias("text"))
     .mapInArrow(lambda batches: _numbered(batches, shards), f"{_CHUNK}, shard int")
     .write.option("compression", "zstd").option("parquet.block.size", 8 << 20)
     .partitionBy("shard").parquet(folder))
    dealt = spark.read.schema(f"{_CHUNK}, shard int").parquet(folder)
    path = new_scratch_folder(spark, "phrase-counts")

    def counted() -> DataFrame:
        return spark.read.schema(
            f"{_COUNTS}, step int, fresh boolean, done boolean").parquet(path)

    fields: list[np.ndarray] = []  # by step: the phrases that were frequent by its end
    step, last_step = 0, shards - 1
    while step <= last_step:
        known = spark.sparkContext.broadcast(fields[-shards - 1:])

        def count(batches, step=step, known=known):
            for batch in batches:
                for i in range(batch.num_rows):
                    chunk = batch.slice(i, 1).to_pylist()[0]
                    yield from _count_chunk(chunk, step, shards, max_words, known.value)

        found = dealt.where(F.col("shard") == step % shards).drop("shard").mapInArrow(
            count, _COUNTS)
        found = found.withColumn("before", F.lit(0).cast("long"))
        if step:
            carried = counted().where((F.col("step") == step - 1) & ~F.col("done"))
            found = found.unionByName(carried.select(
                "lang", "words", "phrase", "n", "start", F.col("n").alias("before")))
        now = found.groupBy("lang", "words", "phrase").agg(
            F.sum("n").alias("n"), F.max("start").alias("start"), F.sum("before").alias("before"))
        often = F.col("n") >= min_count
        now = now.select("lang", "words", "phrase", "n", "start",
                         (often & (F.col("before") < min_count)).alias("fresh"),
                         (F.col("start") + (shards - 1) == step).alias("done"))
        (now.where(often | ~F.col("done")).write.option("compression", "zstd")
         .partitionBy("fresh", "done").parquet(f"{path}/step={step}"))
        fresh = _bit_field(
            counted().where((F.col("step") == step) & F.col("fresh")
                            & F.col("words").between(1, max_words - 1)), filter_bits)
        if fresh.any():
            last_step = max(last_step, step + shards)
        fields.append(fresh | fields[-1] if fields else fresh)
        known.unpersist()
        step += 1
    return counted().where("done").select("lang", "words", "phrase", "n")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 30,
                 max_words: int = 4, per_language: int = 2000, contained_percent: int = 80,
                 shards: int = 2) -> DataFrame:
    """The strongest phrases of two to ``max_words`` words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at stops and line ends; phrases lie within a
    piece. A phrase with ``a`` occurrences that is cut into parts with ``l`` and ``r`` occurrences
    scores 2,000,000 a / (l + r), rounded down; its weakest cut counts. A phrase goes if a longer
    frequent one contains it and has ``contained_percent`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and
    ``score``. Null texts count as empty, null languages as ``und``; copies and repeated rows
    count each; ties go to the more frequent phrase, then to the first in byte order. A table
    without frequent phrases gives no rows.
    """
    counts = stage(phrase_counts(docs, lang, text, min_count, max_words, shards), "phrases")
    long = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = long.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("head", _part("phrase", 1, F.col("k"))).withColumn(
        "tail", _part("phrase", F.col("k") + 1))
    for name, n in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.where("words > 0").select(
            "lang", F.col("phrase").alias(name), F.col("n").alias(n)), ["lang", name])
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) "
                   "div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), "
        "i -> array_join(slice(split(phrase, ' ', -1), i, n), ' '))))"))
    around = long.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull()
        | (F.col("longer") * F.lit(100).cast("decimal(3,0)") < F.col("a") * contained_percent))
    totals = counts.where("words = 0").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
