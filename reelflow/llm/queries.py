"""The operations applied to a folder of tables, one function each.

Tables are read as ``<folder>/<name>.parquet``. Tokenizer files are taken from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.contamination import contaminated
from reelflow.llm.html_text import extracted
from reelflow.llm.licenses import known_licenses, licensed
from reelflow.llm.line_templates import without_recurring_lines
from reelflow.llm.near_duplicates import near_duplicates
from reelflow.llm.packing import packed
from reelflow.llm.token_files import read_token_files, write_token_files
from reelflow.llm.toxicity import SeverityModel, fit_severity
from reelflow.llm.vector_duplicates import vector_duplicates
from reelflow.session import run_folder
from reelflow.sources.tables import read_table

#: Documents of at least this severity are toxic. Clean text scores close to 0, the mildest toxic grade is 1.
TOXIC_SEVERITY = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files, and describe each document as read back from them."""
    manifest = write_token_files(read_table(spark, folder, "documents"), run_folder(spark, "token-files"),
                                 _tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of documents in training sequences of 2048 tokens, with a checksum for their ids."""
    return packed(docs, _tokenizer("byte_bpe_50k.json"), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_pieces(read_table(spark, folder, "documents"))


def severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """The toxicity model fitted to the labelled documents of a folder."""
    return fit_severity(read_table(spark, folder, "documents"),
                        read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document, and whether that makes it toxic."""
    severity = severity_model(spark, folder).severity(F.col("text"))
    return (read_table(spark, folder, "documents").select("doc_id", severity.alias("severity"))
            .withColumn("toxic", F.col("severity") >= TOXIC_SEVERITY))


def vector_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the component of every embedding."""
    return vector_duplicates(read_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents consist of or state."""
    return licensed(read_table(spark, folder, "documents"), known_licenses(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    return extracted(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return without_recurring_lines(read_table(spark, folder, "documents"))
