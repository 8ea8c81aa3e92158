"""Score every document with a language model that learned from the training part of the corpus."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelstats.llm.context_mixing import Code, context_mixing
from pixelstats.session import stage

COMMON = 1 << 20
SMOOTHING = 0.1
TASK_BYTES = 32 << 20


def table_bits(size: int, max_bits: int) -> int:
    """Slots of a context's table, as a power of two, for ``size`` bytes of training text.

    Distinct contexts grow about as the square root of the text, and so do the slots.
    """
    return max(12, min(max_bits, round(math.log2(128 * math.sqrt(size + 1)))))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    max_bits: int = 24) -> DataFrame:
    """Log10 probability of every text under the context mixing model and under word counts.

    The tenth of the documents whose CRC-32 of the key as text is divisible by ten is held out;
    everything is learned from all others. A text is its words in lower case (A-Z only) and one
    end. The model grows with the training text up to 2**``max_bits`` slots for each of its three
    contexts (4 bytes a slot in an executor, 8 in a training task). ``base_score`` adds up the
    smoothed shares of the single words among the training words; words of a millionth share and
    more are looked up in a table of bounded size, the others by a join.

    Returns one row per input row: the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``. Null and
    empty texts have the end only. A null key counts as the empty text in the choice of part.
    """
    spark = docs.sparkSession
    mixing = context_mixing(spark)
    remainder = F.crc32(F.coalesce(docs[key].cast("string"), F.lit("")).cast("binary")) % 10
    own = docs.select(docs[key].alias("key"), (remainder == 0).alias("held_out"),
                      docs[text].cast("string").cast("binary").alias("text"))
    train = own.where(~F.col("held_out")).select("text")
    counts = stage(DataFrame(mixing.words(train._jdf), spark)
                   .groupBy("kind", "key").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts")
    words = counts.where("kind = 0")
    letters = {r["key"]: r["n"] for r in counts.where("kind = 1").collect()}
    n_words, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.where(F.col("n") >= n_words / COMMON).select(
        "key", F.log10(F.col("n") + SMOOTHING)).sort("key")

    code = Code.fit([letters.get(b, 0) for b in range(256)])
    size = sum(letters.values())
    model = mixing.train(train._jdf, size // TASK_BYTES + 1, table_bits(size, max_bits),
                         code.lengths, code.nodes, code.bits)
    scored = stage(DataFrame(mixing.score(spark.sparkContext._jsc, own._jdf, model,
                                          common._jdf.collectAsList()), spark),
                   "scores").withColumn("row", F.monotonically_increasing_id())
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key",
                                                                  "left")
        .groupBy("row").agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_base"),
            F.count("n").alias("n_rare"))
    )
    norm = math.log10(n_words + SMOOTHING * (n_kinds + 1))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(n_words)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - norm * F.col("n_tokens")
         ).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"))
