"""Licence texts found by the digest of their canonical form.

A text and each of its lines are brought to a canonical form and looked up,
whole, among the digests of known licence texts and notices. The form ignores
case, punctuation, line breaks, copyright lines and equivalent spellings.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.license_texts import KNOWN_TEXTS

# Words that licence texts spell in several ways, and the spelling that is compared.
SPELLINGS = {
    "licence": "license",
    "organisation": "organization",
    "authoris": "authoriz",
    "favour": "favor",
    "merchantibility": "merchantability",
    "noninfringement": "non-infringement",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "https://": "http://",
}

COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*+(?:copyright\b|\(c\)|©)[^\p{L}\p{N}\n]*+(?:c\b|\p{N}|<|year)[^\n]*$"


def _canonical_lines(text: Column) -> Column:
    """The canonical form with its line breaks."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, compared in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(compared))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(canonical: Column) -> Column:
    return F.md5(F.trim(F.regexp_replace(canonical, r"[ \n]+", " ")))


def known_licenses(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence identifiers with the digests of their known texts."""
    texts = KNOWN_TEXTS if texts is None else texts
    rows = spark.createDataFrame([(name, text) for name, known in texts.items() for text in known],
                                 "license string, text string")
    return rows.select("license", _digest(_canonical_lines(F.col("text"))).alias("digest")).distinct()


def licensed(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The known licences that documents consist of or state on a line.

    ``docs`` has ``doc_id`` and ``text``; ``known`` comes from
    ``known_licenses``, a fixed list that is small enough to broadcast.
    Returns ``doc_id, license, whole_text, lines``: whether the licence is all
    of the text, and how many lines state it. Documents without one give no row.

    NULL and empty texts and blank lines match nothing. Rows that repeat a
    ``doc_id`` are counted together; a NULL id is kept. Long texts are read
    whole. An empty table gives no rows.
    """
    forms = docs.select("doc_id", _canonical_lines(F.col("text")).alias("form"))
    lines = F.filter(F.split("form", "\n"), lambda line: F.trim(line) != "")
    whole = F.struct(F.lit(True).alias("whole"), _digest(F.col("form")).alias("digest"))
    parts = F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), F.md5(F.trim(line)).alias("digest")))
    return (forms.select("doc_id", F.explode(F.concat(F.array(whole), parts)).alias("unit"))
            .select("doc_id", "unit.whole", "unit.digest").join(F.broadcast(known), "digest")
            .groupBy("doc_id", "license")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("lines")))
