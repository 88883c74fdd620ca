"""The stored rollup table, keyed by (window_start, movie_id).

``ParquetRollupStore`` keeps the table as Parquet partitioned by
``window_start``; ``BucketedTable`` does the same for tables of other keys. An upsert rewrites only the windows that the new rows
touch (dynamic partition overwrite), so its cost follows the batch, not the
table. New rows are totals, so merging the same rows again leaves the table
unchanged and a retried micro-batch is harmless.

``JdbcRollupStore`` writes to a database table through a staging table and
one ``INSERT ... ON CONFLICT`` statement (PostgreSQL syntax), issued on a
connection the caller provides.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelflow.schemas import STORE_KEY, STORED_ROLLUP


# Windows an upsert lists by value to prune the stored table's partitions
# (one per 30 days of data: 100,000 cover more than 8,000 years).
MAX_LISTED_WINDOWS = 100_000
# Updates of a bucketed table after which their rows are merged into its buckets.
MERGE_UPDATES = 16


def conform_stored(rows: DataFrame) -> DataFrame:
    """Cast rollup rows to the stored column types and order."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_ROLLUP.fields])


def merge_rows(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The table after an upsert: new rows replace stored rows of their key.

    Keys compare as stored (movie_id by exact text). Stored rows are never
    deleted.
    """
    new_rows = conform_stored(new_rows)
    kept = conform_stored(stored).join(new_rows.select(*STORE_KEY), STORE_KEY, "left_anti")
    return kept.unionByName(new_rows)


@dataclass(frozen=True)
class PartedTable:
    """A table as a Parquet folder partitioned by one column, for one writer at a time.

    Spark deletes a partition's old files before it moves the new ones in. So
    new partitions are first written whole to a pending folder beside the
    table. If a write is cut short after that, readers take those partitions
    from the pending folder, and the next write finishes the job.

    Pending folders are managed through the JVM's file system classes, so
    writing needs a classic session, not Spark Connect.
    """

    path: str
    schema: StructType
    part: str

    def read(self, spark: SparkSession) -> DataFrame:
        rows = self.settled(spark)
        for pending in self._unfinished(spark):
            merged = spark.read.schema(self.schema).parquet(pending)
            rows = rows.join(merged.select(self.part).distinct(), self.part, "left_anti").unionByName(merged)
        return rows.select(self.schema.names)

    def settled(self, spark: SparkSession) -> DataFrame:
        """The table's own files, which are all of it once ``finish`` has run."""
        try:
            df = spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        return df.select(*self.schema.names)

    def write(self, rows: DataFrame, overwrite: str) -> None:
        """Write partitions; adaptive execution gives a large one several tasks and small ones few files."""
        (
            rows.hint("rebalance", self.part)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(self.part)
            .parquet(self.path)
        )

    def finish(self, spark: SparkSession) -> None:
        """Move partitions in that an earlier write left pending."""
        for pending in self._unfinished(spark):
            self.write(spark.read.schema(self.schema).parquet(pending), "dynamic")
            self.mark_merged(spark, pending)

    def replace_parts(self, rows: DataFrame) -> None:
        """Replace every partition that ``rows`` has rows of by those rows."""
        spark = rows.sparkSession
        pending = f"{self.path}_pending/{uuid.uuid4().hex}"
        rows.write.parquet(pending)
        self.write(spark.read.schema(self.schema).parquet(pending), "dynamic")
        files, folder = self._folder(spark, pending)
        files.delete(folder, True)

    def _folder(self, spark: SparkSession, path: str):
        """A path and its file system, as Spark's own writers see them."""
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(spark._jsc.hadoopConfiguration()), place

    def _unfinished(self, spark: SparkSession) -> list[str]:
        """Pending folders that were written whole but not merged into the table."""
        return self.unmerged(spark, f"{self.path}_pending")

    def mark_merged(self, spark: SparkSession, folder: str) -> None:
        files, mark = self._folder(spark, f"{folder}/_MERGED")
        files.create(mark).close()

    def unmerged(self, spark: SparkSession, parent: str) -> list[str]:
        """Folders in ``parent`` that were written whole but not marked as merged."""
        files, root = self._folder(spark, parent)
        if not files.exists(root):
            return []
        paths = [status.getPath().toString() for status in files.listStatus(root)]
        marks = [(p, self._folder(spark, f"{p}/_SUCCESS")[1], self._folder(spark, f"{p}/_MERGED")[1]) for p in paths]
        return sorted(p for p, written, merged in marks if files.exists(written) and not files.exists(merged))


@dataclass(frozen=True)
class ParquetRollupStore:
    """The rollup table as a folder, for one writer at a time (see ``PartedTable``)."""

    path: str

    @property
    def _parts(self) -> PartedTable:
        return PartedTable(self.path, STORED_ROLLUP, "window_start")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._parts.read(spark)

    def replace_all(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table (used to seed a store).

        The table holds one row per key; copies of a row are written once.
        """
        self._parts.write(conform_stored(rows).dropDuplicates(STORE_KEY), "static")

    def upsert(self, new_rows: DataFrame) -> None:
        """Merge ``new_rows`` into the table by key, rewriting touched windows.

        Rows with a NULL and rows that share a key are refused, as a database
        table would refuse them.
        """
        spark = new_rows.sparkSession
        self._parts.finish(spark)
        new_rows = conform_stored(new_rows).persist()
        try:
            self._parts.replace_parts(merge_rows(self._touched_rows(spark, new_rows), new_rows))
        finally:
            new_rows.unpersist()

    def _touched_rows(self, spark: SparkSession, new_rows: DataFrame) -> DataFrame:
        """Stored rows of the windows that ``new_rows`` touch, after checking the new rows.

        A batch touches one window per 30 days it covers, so up to
        ``MAX_LISTED_WINDOWS`` of them are listed and read by partition
        pruning; beyond that, a semi-join on the window finds them.
        """
        incomplete = sum((F.col(f.name).isNull().cast("int") for f in STORED_ROLLUP.fields), F.lit(0)) > 0
        touched = new_rows.groupBy("window_start").agg(
            ((F.count(F.lit(1)) > F.count_distinct("movie_id")) | F.bool_or(incomplete)).alias("refused"))
        listed = touched.orderBy(F.desc("refused")).limit(MAX_LISTED_WINDOWS + 1).collect()
        if listed and listed[0].refused:
            raise ValueError(f"rows of window {listed[0].window_start} hold a NULL or share a key")
        stored = self._parts.settled(spark)
        if len(listed) <= MAX_LISTED_WINDOWS:
            return stored.where(F.col("window_start").isin([r.window_start for r in listed]))
        return stored.join(touched, "window_start", "left_semi")


@dataclass(frozen=True)
class BucketedTable:
    """A keyed table whose rows lie in hash buckets of their key.

    An update only adds its rows beside the buckets, and readers merge them
    in. Every ``MERGE_UPDATES`` updates, the added rows are merged into the
    buckets, so that the table is not written anew for each update.

    ``merge`` gets old and new rows together and must give the same rows in
    whatever order and however often it sees them: then neither the order of
    updates nor a repeated one makes a difference. The number of buckets is
    fixed with the first write; give a bucket about as many rows as one task
    should write.
    """

    path: str
    schema: StructType
    key: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = 64
    _added: set[str] = field(default_factory=set, compare=False, repr=False)

    @property
    def _parts(self) -> PartedTable:
        return PartedTable(self.path, StructType([*self.schema.fields, StructField("bucket", IntegerType())]), "bucket")

    def read(self, spark: SparkSession) -> DataFrame:
        stored = self._parts.read(spark).drop("bucket")
        added = self._parts.unmerged(spark, f"{self.path}_added")
        if not added:
            return stored
        return self.merge(stored.unionByName(spark.read.schema(self.schema).parquet(*added))).select(*self.schema.names)

    def update(self, new_rows: DataFrame) -> None:
        spark = new_rows.sparkSession
        folder = f"{self.path}_added/{uuid.uuid4().hex}"
        new_rows.select(*self.schema.names).write.parquet(folder)
        self._added.add(folder.rsplit("/", 1)[1])
        added = self._parts.unmerged(spark, f"{self.path}_added")
        if len(added) >= MERGE_UPDATES:
            self._merge_in(spark, added)

    def _merge_in(self, spark: SparkSession, added: list[str]) -> None:
        """Merge added rows into their buckets. If this is cut short, they are merged again, which changes nothing."""
        self._parts.finish(spark)
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        new_rows = spark.read.schema(self.schema).parquet(*added)
        touched = [r.bucket for r in new_rows.select(bucket).distinct().collect()]
        if touched:
            stored = self._parts.settled(spark).where(F.col("bucket").isin(touched)).drop("bucket")
            self._parts.replace_parts(self.merge(stored.unionByName(new_rows)).select(*self.schema.names, bucket))
        for folder in added:
            self._parts.mark_merged(spark, folder)
            if folder.rsplit("/", 1)[1] in self._added:
                files, place = self._parts._folder(spark, folder)
                files.delete(place, True)


@dataclass(frozen=True)
class JdbcRollupStore:
    """A database table with primary key (window_start, movie_id).

    ``connect`` returns a DB-API connection to the same database; it runs the
    single merge statement after Spark has written the staging table.
    """

    url: str
    table: str = "movie_ratings"
    properties: dict = field(default_factory=dict)
    connect: Callable[[], object] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return conform_stored(spark.read.jdbc(self.url, self.table, properties=self.properties))

    def upsert(self, new_rows: DataFrame) -> None:
        """Write ``new_rows`` to a staging table of this call, then merge it
        into the table. The staging table is dropped in any case.

        ``INSERT ... ON CONFLICT DO UPDATE`` replaces rows by key, so
        running the same rows again leaves the table unchanged.
        """
        if self.connect is None:
            raise ValueError("JdbcRollupStore.upsert needs a connection factory")
        staging = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        conn = self.connect()
        try:
            conform_stored(new_rows).write.jdbc(self.url, staging, mode="overwrite", properties=self.properties)
            cur = conn.cursor()
            try:
                cur.execute(merge_statement(self.table, staging))
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                cur.execute(f"DROP TABLE {staging}")
                conn.commit()
        finally:
            conn.close()


def merge_statement(table: str, staging: str) -> str:
    """The statement that merges a staging table of rollup rows into the stored table by key."""
    cols = [f.name for f in STORED_ROLLUP.fields]
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in cols if c not in STORE_KEY)
    return (
        f"INSERT INTO {table} ({', '.join(cols)}) "
        f"SELECT {', '.join(cols)} FROM {staging} "
        f"ON CONFLICT ({', '.join(STORE_KEY)}) DO UPDATE SET {updates}"
    )


# Reference SQL (DuckDB): the stored table with its declared types.
STORED_ROLLUP_SQL = """
SELECT CAST(window_start AS BIGINT) AS window_start, CAST(movie_id AS VARCHAR) AS movie_id,
       CAST(title AS VARCHAR) AS title, CAST(rating_count AS INTEGER) AS rating_count,
       CAST(rating_sum AS INTEGER) AS rating_sum, CAST(unique_rating_count AS INTEGER) AS unique_rating_count
FROM rollup_store
"""


def merge_sql(stored_sql: str, new_rows_sql: str) -> str:
    """Reference SQL (DuckDB) for an upsert of new rows into a stored table."""
    return f"""
WITH n AS (SELECT CAST(window_start AS BIGINT) AS window_start, CAST(movie_id AS VARCHAR) AS movie_id,
                  title, CAST(rating_count AS INTEGER) AS rating_count,
                  CAST(rating_sum AS INTEGER) AS rating_sum,
                  CAST(unique_rating_count AS INTEGER) AS unique_rating_count
           FROM ({new_rows_sql}))
SELECT * FROM ({stored_sql}) s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.window_start = s.window_start AND n.movie_id = s.movie_id)
UNION ALL SELECT * FROM n
"""
