"""Each text operator applied to its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.llm.collocations import collocations
from pixelstats.llm.fill_in_middle import fill_in_middle, restored
from pixelstats.llm.html_text import extract_text
from pixelstats.llm.line_dedup import drop_boilerplate
from pixelstats.llm.lm_scoring import score_documents
from pixelstats.llm.mixing import mix
from pixelstats.llm.nearest import nearest_vectors
from pixelstats.llm.packing import pack_documents
from pixelstats.llm.quality import judge_documents
from pixelstats.llm.simhash import near_duplicates
from pixelstats.llm.token_files import read_token_folder, write_token_folder
from pixelstats.llm.toxicity import judge_toxicity, train_toxicity
from pixelstats.session import new_scratch_folder
from pixelstats.sources.tables import read_table


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats over many documents."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality counts and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return judge_documents(docs).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_words_left")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and the smallest id of its group of near duplicates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).withColumnRenamed("key", "doc_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its cell of the mixture, its sampling probability and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return mix(docs).select("document.doc_id", "source", "lang", "topic", "n_tokens",
                            "probability", "kept")


def packed_sequences(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"))


def stored_token_ids(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each one's ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_scratch_folder(spark, "token-files")
    write_token_folder(docs, folder, path)
    return read_token_folder(spark, folder).select(
        F.col("key").alias("doc_id"), "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector id, the 20 other vectors with the largest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language model's log probability of every document."""
    return score_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts: digests of each, and of the text it gives back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a model that has not seen the labels of a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    judged = judge_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return judged.select("document.doc_id", "score", "toxic").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")
