"""The whole colour-coverage batch job over a corpus.

One decode per image per run: the histogram (one row per image and colour, plus one marker row
per unreadable file) is written once to a staging table in the shared checkpoint folder, and the
three result tables, the rejected list and the report are all derived from that table. Writing
it also cuts the lineage, so a lost executor never forces images to be decoded again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pixelstats.operators import coverage as cov
from pixelstats.operators import sinks
from pixelstats.operators.histogram import colour_histogram
from pixelstats.session import new_scratch_folder, remove_own_folder


@dataclass
class Analysis:
    """Result tables of one run. With an output path they are read back from what was written."""

    global_colours: DataFrame
    per_image_stats: DataFrame
    detailed_colours: DataFrame
    rejected_images: DataFrame
    report: DataFrame
    written: bool


def derive(histogram: DataFrame, top_k: int = 10) -> Analysis:
    """Lazy result tables over a histogram; every action re-reads the histogram's input."""
    coverage = cov.colour_coverage(histogram)
    return Analysis(
        global_colours=coverage,
        per_image_stats=cov.per_image_stats(histogram),
        detailed_colours=cov.detailed_colours(histogram),
        rejected_images=cov.rejected_images(histogram),
        report=cov.top_colours_report(coverage, top_k),
        written=False,
    )


def analyse_images(
    corpus: DataFrame,
    quantise: bool = True,
    output_path: str | None = None,
    top_k: int = 10,
) -> Analysis:
    """Count pixels per colour, rank colours by corpus coverage and optionally save the tables.

    ``corpus`` has ``image_path`` and ``content``. Without ``output_path`` the returned tables
    are lazy. With it, the histogram is staged once, the tables and the report of the ``top_k``
    colours are written (overwriting earlier output) and read back, and nothing is written when the corpus has no files.
    """
    histogram = colour_histogram(corpus.select("image_path", "content"), quantise)
    if output_path is None:
        return derive(histogram, top_k)

    staging = new_scratch_folder(corpus.sparkSession, "histogram")
    histogram.write.parquet(staging)
    try:
        return save(corpus.sparkSession.read.parquet(staging), output_path, top_k)
    finally:
        remove_own_folder(corpus.sparkSession, staging)


def save(staged: DataFrame, output_path: str, top_k: int = 10) -> Analysis:
    """Write all result tables of a stored histogram, or nothing if it covers no files."""
    spark = staged.sparkSession
    tables = derive(staged, top_k)
    if staged.isEmpty():
        return Analysis(
            global_colours=_empty_like(tables.global_colours),
            per_image_stats=_empty_like(tables.per_image_stats),
            detailed_colours=_empty_like(tables.detailed_colours),
            rejected_images=_empty_like(tables.rejected_images),
            report=_empty_like(tables.report),
            written=False,
        )
    sinks.write_detailed_colours(tables.detailed_colours, output_path)
    sinks.write_per_image_stats(tables.per_image_stats, output_path)
    sinks.write_global_colours(tables.global_colours, output_path)
    sinks.write_rejected_images(tables.rejected_images, output_path)
    written_global = sinks.read_result(spark, output_path, sinks.GLOBAL_COLOURS)
    sinks.write_report(cov.top_colours_report(written_global, top_k), output_path)
    return Analysis(
        global_colours=written_global,
        per_image_stats=sinks.read_result(spark, output_path, sinks.PER_IMAGE_STATS),
        detailed_colours=sinks.read_result(spark, output_path, sinks.DETAILED_COLOURS),
        rejected_images=sinks.read_result(spark, output_path, sinks.REJECTED_IMAGES),
        report=sinks.read_result(spark, output_path, sinks.REPORT),
        written=True,
    )


def _empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema)
