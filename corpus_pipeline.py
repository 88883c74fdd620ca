"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and decides on them
with one operation of ``reelflow.llm``. A stage's result is stored before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import queries
from reelflow.llm.contamination import contaminated
from reelflow.llm.line_templates import without_recurring_lines
from reelflow.llm.near_duplicates import near_duplicates
from reelflow.llm.storage import stored
from reelflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxic severity, by a model fitted to the labels of the folder."""
    severity = queries.severity_model(spark, sf_dir).severity(F.col("text"))
    return docs.where(severity < queries.TOXIC_SEVERITY)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id. Documents without an id stay."""
    copies = near_duplicates(docs).where("doc_id <> group_id").select("doc_id")
    kept = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents in training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("recurring lines", drop_recurring_lines),
    ("near copies", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
