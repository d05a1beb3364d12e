"""Upsert, reload, delete, overwrite and create-as-select on lake tables."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.tables import KeyViolation, Lake, SchemaMismatch

SCHEMA = "k int, v string, file_date string"
KEY = ["k", "file_date"]
A, B, C = "2024-12-16", "2024-12-30", "2025-01-06"


def rows(lake, table="t"):
    return sorted((tuple(r) for r in lake.read(table).collect()), key=repr)


def files(lake, value, table="t"):
    folder = f"{lake.path(table)}/file_date={value}"
    return sorted(os.listdir(folder))


@pytest.fixture()
def lake(spark, scratch):
    lake = Lake(spark, scratch)
    start = spark.createDataFrame([(1, "old", A), (1, "old", B), (2, "keep", B)], SCHEMA)
    lake.upsert(start, "t", KEY, "file_date")
    return lake


def test_upsert_updates_inserts_and_keeps(spark, lake):
    before_a = files(lake, A)
    src = spark.createDataFrame([(1, "new", B), (3, "ins", B)], SCHEMA)
    lake.upsert(src, "t", KEY, "file_date")
    assert rows(lake) == sorted([(1, "new", B), (1, "old", A), (2, "keep", B), (3, "ins", B)], key=repr)
    assert files(lake, A) == before_a
    lake.upsert(src, "t", KEY, "file_date")
    assert rows(lake) == sorted([(1, "new", B), (1, "old", A), (2, "keep", B), (3, "ins", B)], key=repr)


def test_upsert_new_partition_is_visible_and_string(spark, lake):
    lake.upsert(spark.createDataFrame([(4, "later", C)], SCHEMA), "t", KEY, "file_date")
    assert len(rows(lake)) == 4
    assert dict(lake.read("t").dtypes)["file_date"] == "string"
    assert f"file_date={C}" in lake.partitions("t")


def test_upsert_null_value_and_empty_source(spark, lake):
    lake.upsert(spark.createDataFrame([(1, None, B)], SCHEMA), "t", KEY, "file_date")
    assert (1, None, B) in rows(lake)
    before = rows(lake)
    lake.upsert(spark.createDataFrame([], SCHEMA), "t", KEY, "file_date")
    assert rows(lake) == before


@pytest.mark.parametrize("bad", [
    [(5, "x", B), (5, "y", B)],
    [(None, "x", B)],
])
def test_upsert_rejects_bad_keys(spark, lake, bad):
    before = rows(lake)
    with pytest.raises(KeyViolation):
        lake.upsert(spark.createDataFrame(bad, SCHEMA), "t", KEY, "file_date")
    assert rows(lake) == before


def test_upsert_rejects_other_schema(spark, lake):
    before = rows(lake)
    with pytest.raises(SchemaMismatch):
        lake.upsert(spark.createDataFrame([(1, 2.0, B)], "k int, v double, file_date string"),
                    "t", KEY, "file_date")
    assert rows(lake) == before


def test_upsert_creates_partitioned_table(spark, scratch):
    lake = Lake(spark, scratch)
    lake.upsert(spark.createDataFrame([(1, "a", A)], SCHEMA), "fresh", KEY, "file_date")
    assert lake.partitions("fresh") == [f"file_date={A}"]


def test_reload_replaces_one_partition(spark, lake):
    lake.reload_partitions(spark.createDataFrame([(1, "new", B)], SCHEMA), "t", KEY,
                           "file_date", [B])
    assert rows(lake) == sorted([(1, "new", B), (1, "old", A)], key=repr)


def test_reload_with_nothing_and_delete(spark, lake):
    lake.reload_partitions(spark.createDataFrame([], SCHEMA), "t", KEY, "file_date", [B])
    assert rows(lake) == [(1, "old", A)]
    lake.delete_partition("t", "file_date", A)
    assert rows(lake) == []


def test_delete_absent_is_noop(spark, lake):
    before = rows(lake)
    lake.delete_partition("t", "file_date", C)
    lake.delete_partition("missing_table", "file_date", A)
    assert rows(lake) == before
    lake.delete_partition("t", "file_date", B)
    lake.delete_partition("t", "file_date", B)
    assert rows(lake) == [(1, "old", A)]


def test_overwrite_and_create_as_select(spark, lake):
    lake.overwrite(spark.createDataFrame([(9, "z", B)], SCHEMA), "snap")
    lake.overwrite(spark.createDataFrame([(8, "y", B)], SCHEMA), "snap")
    assert rows(lake, "snap") == [(8, "y", B)]
    lake.create_as_select(spark.createDataFrame([(7, "x", A)], SCHEMA), "once")
    with pytest.raises(FileExistsError):
        lake.create_as_select(spark.createDataFrame([(6, "w", A)], SCHEMA), "once")
    assert rows(lake, "once") == [(7, "x", A)]


def test_compact_keeps_rows_and_partitions(spark, lake):
    lake.upsert(spark.createDataFrame([(k, "v", C) for k in range(50)], SCHEMA).repartition(5),
                "t", KEY, "file_date")
    before = rows(lake)
    lake.compact("t", "file_date")
    assert rows(lake) == before
    data_files = [f for f in files(lake, C) if f.endswith(".parquet")]
    assert len(data_files) == 1


batches = st.sampled_from([A, B, C])
entries = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.text(max_size=3)), batches),
                   max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=entries, second=entries)
def test_upsert_equals_dictionary_update(spark, first, second):
    import tempfile
    lake = Lake(spark, tempfile.mkdtemp(prefix="marquee-prop-"))
    expected = {}
    for batch in (first, second):
        unique = {(k, f): (k, v, f) for k, v, f in batch}
        lake.upsert(spark.createDataFrame(list(unique.values()), SCHEMA), "p", KEY, "file_date")
        expected.update(unique)
    assert rows(lake, "p") == sorted(expected.values(), key=repr)


def test_large_partitions_are_split_across_files(spark, scratch):
    lake = Lake(spark, scratch, rows_per_file=10)
    src = spark.createDataFrame([(k, "v", C) for k in range(55)] + [(1, "w", A)], SCHEMA)
    lake.upsert(src, "big", KEY, "file_date")
    assert len(rows(lake, "big")) == 56
    assert len([f for f in files(lake, C, "big") if f.endswith(".parquet")]) >= 2
    assert len([f for f in files(lake, A, "big") if f.endswith(".parquet")]) == 1


def test_a_new_catalog_attaches_existing_tables(spark, lake):
    """A lake opened on the same folder (as in a new session) sees and merges earlier rows."""
    later = Lake(spark, lake.root)
    later.upsert(spark.createDataFrame([(3, "ins", B)], SCHEMA), "t", KEY, "file_date")
    assert rows(later) == sorted([(1, "old", A), (1, "old", B), (2, "keep", B), (3, "ins", B)],
                                 key=repr)
    reader = Lake(spark, lake.root)
    assert reader.register("t", later.read("t").schema, "file_date").count() == 4
    lake.create_as_select(spark.createDataFrame([(7, "x", A)], SCHEMA), "once")
    with pytest.raises(FileExistsError):
        Lake(spark, lake.root).create_as_select(spark.createDataFrame([(6, "w", A)], SCHEMA), "once")


def test_small_correction_keeps_a_large_partition_spread(spark, scratch):
    lake = Lake(spark, scratch, rows_per_file=20)
    rows = spark.range(400).select("id", F.lit("a").alias("part"))
    lake.upsert(rows, "spread", ["id", "part"], "part")
    after = lake.upsert(rows.limit(1), "spread", ["id", "part"], "part")
    assert after.count() == 400
    assert after.select(F.input_file_name()).distinct().count() > 5


def test_partition_of_a_reopened_lake_is_deleted(spark, scratch):
    rows = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-08")], "id long, file_date string")
    Lake(spark, scratch, database="first_catalog").upsert(rows, "kept", ["id", "file_date"], "file_date")
    again = Lake(spark, scratch, database="second_catalog")
    again.delete_partition("kept", "file_date", "2024-01-01")
    assert [r.id for r in again.read("kept").collect()] == [2]
