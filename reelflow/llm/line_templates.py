"""Lines that recur across documents, found with a tree of line templates.

A line is parsed like a log message. It runs down a tree of fixed depth, by
its number of words and then its leading words, where a word with a digit
counts as a variable field. The lines of a leaf give one template: a word that
most of them have at a place is constant, any other place is variable. Lines
whose template recurs in unrelated documents are dropped. Near copies of one
document are related and count once.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import components
from reelflow.llm.storage import stored

#: Leading words on the path to a leaf.
LEADING_WORDS = 3

FIELD = "<*>"

#: Words at either end of a line by which it is known again after an edit.
END_WORDS = 4

#: A text is a near copy only if lines known from other texts hold at least this share of its words.
COPIED_SHARE = 0.8

#: Near copies agree on one of so many bands, each of so many smallest hashes.
BANDS, ROWS = 10, 2


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _normal(line: Column) -> Column:
    """The line in lower case with single blanks; a word is a variable field from its first digit on."""
    blanks = F.trim(F.regexp_replace(F.replace(F.lower(line), F.lit("\t"), F.lit(" ")), "  +", " "))
    return F.regexp_replace(blanks, "[0-9][^ ]*", FIELD)


def parsed_lines(texts: DataFrame) -> DataFrame:
    """Every line that is not blank, with its words' number, its leaf, and hashes of its first and last words."""
    words = F.length("line.text") - F.length(F.replace(F.col("line.text"), F.lit(" "))) + 1
    return (
        texts.select(_digest(F.col("text")).alias("digest"), F.explode(F.filter(
            F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), _normal(line).alias("text"))),
            lambda line: line.text != "")).alias("line"))
        .select("digest", "line.at", F.col("line.text").alias("line"), words.alias("words"),
                F.xxhash64(words, F.substring_index("line.text", " ", LEADING_WORDS)).alias("leaf"),
                F.xxhash64("line.text").alias("key"),
                F.xxhash64(F.substring_index("line.text", " ", END_WORDS), F.lit(0)).alias("first"),
                F.xxhash64(F.substring_index("line.text", " ", -END_WORDS), F.lit(1)).alias("last")))


def leaf_templates(lines: DataFrame, constant: float) -> DataFrame:
    """The template of each leaf, as ``leaf, key`` of the lines that fit it.

    ``lines`` has the different lines of leaves as ``leaf, key, line``. A line
    fits when it has the constant word at every constant place. A leaf whose
    constant places make up less than ``constant`` of its words has no template.
    """
    placed = lines.select("leaf", "key", F.posexplode(F.split("line", " ")).alias("at", "word"))
    total = lines.groupBy("leaf").agg(F.count("*").alias("lines"))
    common = (placed.groupBy("leaf", "at", "word").agg(F.count("*").alias("n"))
              .groupBy("leaf", "at").agg(F.max(F.struct("n", "word")).alias("top"))
              .join(total, "leaf")
              .select("leaf", "at", F.when(F.col("top.n") * 2 > F.col("lines"), F.col("top.word")).alias("constant")))
    return (placed.join(common, ["leaf", "at"]).groupBy("leaf", "key")
            .agg(F.count("constant").alias("constants"), F.count("*").alias("words"),
                 F.count_if(F.col("constant") != F.col("word")).alias("misses"))
            .where((F.col("misses") == 0) & (F.col("constants") >= constant * F.col("words")))
            .select("leaf", "key"))


def _smallest_hash(values: str, seed: int) -> Column:
    return F.array_min(F.transform(values, lambda value: F.xxhash64(value, F.lit(seed))))


def copy_groups(lines: DataFrame) -> DataFrame:
    """The near copies among texts, as ``digest, copies_of``; texts that are near copies of none are left out.

    ``lines`` has ``digest, at, words, first, last``. Most of a near copy's
    lines begin or end as lines of another text do. Texts of which that holds
    are grouped by min-hashing these line ends.
    """
    ends = lines.select("digest", "at", "words", F.explode(F.array("first", "last")).alias("end"))
    known = (ends.groupBy("end").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
             .where("least <> most").select("end"))
    total = lines.groupBy("digest").agg(F.sum("words").alias("words"))
    copied = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line.words)
    texts = (ends.join(known, "end").groupBy("digest")
             .agg(F.collect_set(F.struct("at", "words")).alias("lines"), F.collect_set("end").alias("ends"))
             .select("digest", copied.alias("copied"), "ends").join(total, "digest")
             .where(F.col("copied") >= COPIED_SHARE * F.col("words")))
    least = [_smallest_hash("ends", i) for i in range(BANDS * ROWS)]
    bands = F.array(*[F.xxhash64(F.lit(band), *least[band * ROWS: (band + 1) * ROWS]) for band in range(BANDS)])
    members = stored(texts.select("digest", F.xxhash64("digest").alias("node"), F.explode(bands).alias("band")),
                     "line-bands")
    centres = members.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("other")).where("b <> other")
    groups = components(members.join(centres, "band").select(F.col("node").alias("a"), "b"))
    return (members.select("digest", "node").distinct().join(groups, "node")
            .select("digest", F.col("component").alias("copies_of")))


def without_recurring_lines(docs: DataFrame, min_documents: int = 3, min_words: int = 5,
                            constant: float = 0.5) -> DataFrame:
    """``docs`` with the lines dropped whose template recurs across documents.

    A template recurs when at least ``min_documents`` unrelated texts hold it,
    alone or inside a longer passage. Near copies of one text count as one, so
    copies keep their text; texts that differ in less than a fifth of their
    words are near copies, even if what they share is a passage. Lines of fewer
    than ``min_words`` words recur by chance and stay.

    All columns and rows are kept; only ``text`` changes. A text made of
    recurring lines alone becomes empty. NULL and empty texts and blank lines
    stay as they are, repeated rows are treated alike, and an empty table
    gives an empty one.
    """
    lines = stored(parsed_lines(docs.select("text")).where(F.col("words") >= min_words), "lines")
    keys = lines.select("digest", "at", "leaf", "key")
    several = (keys.groupBy("leaf").agg(F.count_distinct("key").alias("n"))
               .where(F.col("n") >= min_documents).select("leaf"))
    varied = stored(lines.select("leaf", "key", "line").join(several, "leaf", "left_semi")
                    .dropDuplicates(["leaf", "key"]), "leaf-lines")
    fitting = leaf_templates(varied, constant).withColumn("fits", F.lit(True))
    templates = stored(keys.join(fitting, ["leaf", "key"], "left")
                       .select(F.when(F.col("fits"), F.col("leaf")).otherwise(F.col("key")).alias("template"),
                               "digest", "at"), "line-templates")
    shared = (templates.groupBy("template").agg(F.count_distinct("digest").alias("texts"))
              .where(F.col("texts") >= min_documents).select("template"))
    held = stored(templates.join(shared, "template", "left_semi"), "shared-lines")
    groups = copy_groups(lines.join(held.select("digest").distinct(), "digest", "left_semi"))
    recurring = (held.select("template", "digest").distinct().join(groups, "digest", "left")
                 .groupBy("template")
                 .agg(F.count_distinct(F.coalesce("copies_of", F.xxhash64("digest"))).alias("unrelated"))
                 .where(F.col("unrelated") >= min_documents).select("template"))
    dropped = (held.join(recurring, "template", "left_semi")
               .groupBy("digest").agg(F.collect_set("at").alias("dropped_lines")))
    # Each document travels as one column, so that its other columns may have any name.
    joined = docs.select(F.struct("*").alias("doc"), _digest(F.col("text")).alias("digest")).join(dropped, "digest", "left")
    whole = F.col("doc")["text"]
    kept = F.array_join(F.filter(F.split(whole, "\n"), lambda line, i: ~F.array_contains("dropped_lines", i)), "\n")
    text = F.when(F.col("dropped_lines").isNull(), whole).otherwise(kept).alias("text")
    return joined.select(*[text if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns])
