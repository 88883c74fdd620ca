"""The stored table: upserts replace by key, replays change nothing."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelflow.sources import store as stores
from reelflow.sources.store import BucketedTable, ParquetRollupStore, merge_rows

SCHEMA = ("window_start long, movie_id string, title string, rating_count int, rating_sum int, "
          "unique_rating_count int")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_replaces_and_keeps(spark, scratch):
    # Made-up stored rows and newer totals for one of their keys.
    store = ParquetRollupStore(f"{scratch}/store")
    store.replace_all(_rows(spark, [(0, "1", "a", 1, 1, 1), (0, "17", "b", 2, 2, 2), (100, "1", "c", 3, 3, 3)]))
    new = _rows(spark, [(0, "17", "b2", 5, 9, 4), (200, "100", "d", 1, 5, 1)])
    store.upsert(new)
    once = sorted(tuple(r) for r in store.read(spark).collect())
    assert once == [
        (0, "1", "a", 1, 1, 1),
        (0, "17", "b2", 5, 9, 4),
        (100, "1", "c", 3, 3, 3),
        (200, "100", "d", 1, 5, 1),
    ]
    store.upsert(new)
    assert sorted(tuple(r) for r in store.read(spark).collect()) == once


def test_keys_compare_as_text(spark):
    stored = _rows(spark, [(0, "017", "x", 1, 1, 1)])
    new = _rows(spark, [(0, "17", "y", 2, 2, 2)])
    assert sorted(r.movie_id for r in merge_rows(stored, new).collect()) == ["017", "17"]


def test_empty_store_reads_as_empty(spark, scratch):
    assert ParquetRollupStore(f"{scratch}/missing").read(spark).count() == 0


def test_upsert_reads_only_touched_windows(spark, scratch):
    import contextlib
    import io

    store = ParquetRollupStore(f"{scratch}/store")
    store.replace_all(_rows(spark, [(0, "1", "a", 1, 1, 1), (100, "1", "c", 3, 3, 3)]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        store._touched_rows(spark, _rows(spark, [(100, "2", "n", 1, 1, 1)])).explain()
    assert "(window_start" in out.getvalue().split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def _row(window, movie, count):
    return (window, movie, "T", count, count, count)


def test_an_upsert_cut_short_loses_nothing(spark, scratch):
    store = ParquetRollupStore(f"{scratch}/store")
    store.replace_all(_rows(spark, [_row(2592000, "1", 3)]))
    # As after a kill while Spark replaces window 0: its files are gone, the merged rows are still pending.
    _rows(spark, [_row(0, "1", 9), _row(0, "2", 2)]).write.parquet(f"{scratch}/store_pending/made-up")
    expected = {_row(0, "1", 9), _row(0, "2", 2), _row(2592000, "1", 3)}
    assert {tuple(r) for r in store.read(spark).collect()} == expected
    store.upsert(_rows(spark, [_row(2592000, "7", 4)]))
    assert {tuple(r) for r in store.read(spark).collect()} == expected | {_row(2592000, "7", 4)}


@pytest.mark.parametrize("rows", [[_row(0, "1", 1), _row(0, "1", 2)], [_row(0, None, 1)], [_row(0, "1", None)]])
def test_rows_that_a_table_would_refuse(spark, scratch, rows):
    with pytest.raises(ValueError, match="NULL or share a key"):
        ParquetRollupStore(f"{scratch}/store").upsert(_rows(spark, rows))


def _highest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_an_update_does_not_rewrite_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(stores, "MERGE_UPDATES", 3)
    schema = spark.createDataFrame([], "k int, v int").schema
    expected = {}
    for number in range(8):
        # The last updates come after a restart.
        if number in (0, 5):
            table = BucketedTable(f"{scratch}/table", schema, ("k",), _highest, 2)
        before = set(Path(scratch).rglob("*.parquet"))
        rows = [(k, (number * 7 + k * 5) % 11) for k in range(number, number + 4)]
        table.update(spark.createDataFrame(rows, schema))
        if number % 3 < 2:
            assert before <= set(Path(scratch).rglob("*.parquet"))
        for k, v in rows:
            expected[k] = max(expected.get(k, v), v)
        assert sorted(map(tuple, table.read(spark).collect())) == sorted(expected.items())
    assert len(table._parts.unmerged(spark, f"{scratch}/table_added")) == 2
