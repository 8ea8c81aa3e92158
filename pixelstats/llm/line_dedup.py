"""Drop the lines that a host repeats over many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelstats.llm.line_frequency import frequent_lines, without_lines
from pixelstats.llm.text import as_row


def drop_boilerplate(pages: DataFrame, text: str = "text", host: str = "source",
                     max_share: float = 0.005, min_pages: int = 10) -> DataFrame:
    """The same rows and columns, with boilerplate lines taken out of ``text``.

    For each host, the pages that contain a line are divided by all pages of the host; a line is
    boilerplate when that ratio exceeds ``max_share`` and it is on more than ``min_pages`` pages.
    Lines are compared in lower case without white space at their ends; copies of a page count once.

    Pages without a host form one host of their own. A null text stays null, a text of nothing but
    boilerplate becomes empty, blank lines stay, repeated rows are all kept, and an empty table
    gives an empty one.
    """
    doomed = frequent_lines(pages, pages[host].cast("string"), pages[text], max_share, min_pages)
    rows = pages.select(as_row(pages).alias("page"),
                        F.coalesce(pages[host].cast("string"), F.lit("")).alias("host"))
    joined = rows.join(doomed, "host", "left")
    return joined.select(*[
        (without_lines(F.col("page")[c], F.col("keys")) if c == text else F.col("page")[c]).alias(c)
        for c in pages.columns
    ])
