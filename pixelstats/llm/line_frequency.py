"""How many pages of a host carry each line, and which lines that makes boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelstats.llm.text import WHITE_SPACE, whole
from pixelstats.session import stage


def lines(text: Column) -> Column:
    return F.split(whole(text), "\n", -1)


def line_key(line: Column) -> Column:
    """Hash of a line in lower case without white space at its ends; null if it has no word."""
    plain = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(plain != "", F.xxhash64(F.lower(plain)))


def frequent_lines(pages: DataFrame, host: Column, text: Column, max_share: float,
                   max_pages: int) -> DataFrame:
    """Per host, the keys of lines on more than ``max_pages`` pages and ``max_share`` of them.

    Pages of a host with the same distinct lines in order are copies and count as one page, for the
    line as for the total, so copies do not turn their own content into boilerplate.

    Returns ``host`` and ``keys``. The array is bounded: with n lines on an average page, at most
    n / ``max_share`` lines of a host can pass. Hosts without such lines are absent.
    """
    keys = F.array_distinct(F.array_compact(F.transform(lines(text), line_key)))
    counted = pages.select(F.coalesce(host, F.lit("")).alias("host"),
                           F.coalesce(keys, F.array().cast("array<bigint>")).alias("keys"))
    counted = counted.withColumn("page", F.xxhash64("keys"))
    on_pages = (
        counted.select("host", "page", F.explode("keys").alias("key"))
        .groupBy("host", "key").agg(F.count_distinct("page").alias("pages"))
    )
    totals = counted.groupBy("host").agg(F.count_distinct("page").alias("total"))
    found = (
        on_pages.where(F.col("pages") > max_pages)
        .join(totals, "host")
        .where(F.col("pages") > max_share * F.col("total"))
        .groupBy("host").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    )
    return stage(found, "frequent-lines")


def without_lines(text: Column, keys: Column) -> Column:
    """The text without the lines whose key is listed; other lines stay exactly as they are."""
    left = F.filter(lines(text),
                    lambda line: ~F.coalesce(F.array_contains(keys, line_key(line)), F.lit(False)))
    return F.when(text.isNull() | keys.isNull(), text).otherwise(F.array_join(left, "\n"))
