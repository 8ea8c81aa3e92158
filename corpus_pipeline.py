"""Prepare a text corpus for training: filter, clean, deduplicate, mix and pack.

Each stage takes the documents that the one before it kept, and the result is one row per packed
piece of a document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.llm.line_dedup import drop_boilerplate
from pixelstats.llm.mixing import mix
from pixelstats.llm.packing import pack_documents
from pixelstats.llm.quality import judge_documents
from pixelstats.llm.simhash import one_of_each_group
from pixelstats.session import stage
from pixelstats.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that fail the quality rules."""
    return judge_documents(docs).where("kept").select("document.*")


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that a source repeats over many documents, and count characters anew."""
    clean = drop_boilerplate(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents towards an evener mix of sources, languages and topics."""
    return mix(docs).where("kept").select("document.*")


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences.

    Executors still hold what the earlier stages left in memory, so fewer words are remembered.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, remembered_words=200_000)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
