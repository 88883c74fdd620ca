"""URL block lists applied as they stood when each page was fetched.

A list changes over time: entries are added and removed on given dates. Each
entry becomes intervals of validity, and a capture is judged by the entries in
force at its fetch time, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _address(url: Column) -> Column:
    """A URL without scheme, user, port, query, fragment, a leading ``www.`` and closing slashes, in lower case."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    bare = F.regexp_replace(bare, r"^[^/@]*@", "")
    return F.regexp_replace(F.regexp_replace(bare, r"^([^/:]*):\d+", "$1"), r"^www\.|/+$", "")


def validity(changes: DataFrame) -> DataFrame:
    """The intervals in which list entries were in force.

    ``changes`` has ``list``, ``entry`` (a domain or the address of a page),
    ``action`` (``add`` or ``remove``) and ``changed_at``. Returns ``list,
    entry, valid_from, valid_to``, the end excluded and NULL while the entry
    stands. Of changes at one time the removal counts. Repeated changes alter
    nothing. A change without list, entry, known action or time is ignored.
    """
    known = changes.select(
        "list", _address(F.col("entry")).alias("entry"), (F.col("action") == "add").alias("added"), "changed_at",
    ).where("list is not null and entry <> '' and changed_at is not null").where(F.col("action").isin("add", "remove"))
    at_once = known.groupBy("list", "entry", "changed_at").agg(F.min("added").alias("added"))
    history = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = (at_once.withColumn("before", F.lag("added", 1, False).over(history))
             .where(F.col("added") != F.col("before")))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("added")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``lists``, the lists that named the page when it was fetched.

    ``captures`` has ``url`` and ``fetched_at``; all its columns and rows are
    kept. A domain entry covers its subdomains, any other entry one page.
    ``lists`` is sorted and empty where nothing was in force, as it is for a
    NULL URL or fetch time.

    The intervals of an entry travel as one array, so a capture meets an entry
    once, however often the entry changed.
    """
    timelines = (validity(changes).groupBy("entry")
                 .agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("intervals")))
    address = _address(F.col("url"))
    labels = F.split(F.substring_index("address", "/", 1), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    seen = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    keys = (seen.withColumn("address", address)
            .select("url", "fetched_at", F.explode(F.array_distinct(F.concat(F.array("address"), domains))).alias("entry")))
    in_force = F.filter("intervals", lambda i: (i.valid_from <= F.col("fetched_at"))
                        & (i.valid_to.isNull() | (i.valid_to > F.col("fetched_at"))))
    found = (keys.join(timelines, "entry").select("url", "fetched_at", F.explode(in_force).alias("hit"))
             .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("hit.list")).alias("found_lists")))
    # Each capture travels as one column, so that its other columns may have any name.
    known = captures.select(F.struct("*").alias("capture"), "url", "fetched_at").join(found, ["url", "fetched_at"], "left")
    lists = F.coalesce("found_lists", F.array().cast("array<string>")).alias("lists")
    return known.select(*[F.col("capture")[c].alias(c) for c in captures.columns if c != "lists"], lists)
