"""Quality rules: counts within each document, and lines shared between documents of a host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelstats.llm.line_frequency import frequent_lines, lines, without_lines
from pixelstats.llm.text import WHITE_SPACE, as_row, let, whole, words

SYMBOLS = "#*$%&|<>"


def _symbols(text: Column) -> Column:
    plain = whole(text)
    for c in SYMBOLS:
        plain = F.replace(plain, F.lit(c))
    return F.length(whole(text)) - F.length(plain)


def repeated_words(tokens: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"),
                                                                         i.alias("i"))))

        def places(r: Column) -> Column:
            def twice(x: Column, i: Column) -> Column:
                before = F.when(i > 0, F.get(r, i - 1)["h"])
                return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(
                    F.get(r, i + 1)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(r, twice), lambda x: x["i"]))

        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            let(ranked, places), start,
            lambda acc, i: F.struct(i.alias("last"),
                                    (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    def of(w: Column) -> Column:
        windows = F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                   .otherwise(covered(h)))

    return of(tokens)


def _repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    worded = F.filter(lines(text), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    min_words: int = 50, max_repeat_percent: int = 50, max_share: float = 0.005,
                    max_documents: int = 10, min_left: float = 0.3) -> DataFrame:
    """Judge every document by its own counts and by what is left without frequent lines.

    Lines found in more than ``max_documents`` documents of the host, and in more than
    ``max_share`` of them, are removed (copies of a document count once). A document is kept
    when it has ``min_words`` words, at most ``max_repeat_percent`` percent of them in repeated
    three-word windows, and still has the share ``min_left`` of its words after the removal.

    Returns one row per input row: ``document`` (the row as a struct), the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_words_left``, the
    verdicts ``base_failed`` and ``kept``, and ``text_left``. A null text counts as empty and
    fails; documents without a host form one host of their own.
    """
    frequent = frequent_lines(docs, docs[host].cast("string"), docs[text], max_share, max_documents)
    counts = let(words(docs[text]), lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.aggregate(w, F.lit(0), lambda n, x: n + F.length(x)).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    measured = docs.select(
        as_row(docs).alias("document"),
        F.coalesce(docs[host].cast("string"), F.lit("")).alias("host"),
        docs[text].cast("string").alias("body"),
        counts.alias("counts"),
        _symbols(docs[text]).cast("long").alias("n_symbols"),
        _repeated_lines(docs[text]).cast("long").alias("n_dup_lines"),
    )
    left = measured.join(frequent, "host", "left").withColumn(
        "text_left", without_lines(F.col("body"), F.col("keys")))
    n_words, n_repeat = F.col("n_words"), F.col("n_repeat_words")
    judged = left.select(
        "document",
        F.col("counts.n_words").cast("long").alias("n_words"),
        F.col("counts.word_chars").cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines",
        F.col("counts.n_repeat_words").cast("long").alias("n_repeat_words"),
        F.when(F.col("keys").isNull(), F.col("counts.n_words"))
        .otherwise(F.size(words(F.col("text_left")))).cast("long").alias("n_words_left"),
        "text_left",
    ).withColumn("base_failed", (n_words < min_words)
                 | (100 * n_repeat > max_repeat_percent * n_words))
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_words_left") >= min_left * n_words))
