"""Physical plans: filters reach the scans, columns are pruned, groups are limited early."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.tables import Lake
from marquee.plans import analytics, gold
from marquee.plans.gold import results_movie_rows
from marquee.plans.model import Catalogue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_filter_and_pruning_reach_the_raw_scan(spark, data_root):
    cat = Catalogue(spark, f"{data_root}/sf0.001")
    plan = _plan(gold.genre_language_rows(cat, ["2024-12-30"]))
    raw_scan = [line for line in plan.split("\n") if "movie_raw.parquet" in line][0]
    assert "EqualTo(file_date,2024-12-30)" in raw_scan
    assert "overview" not in raw_scan and "homePage" not in raw_scan


def test_partition_filters_prune_lake_tables(spark, scratch):
    lake = Lake(spark, scratch)
    rows = spark.createDataFrame([(1, "a", "2024-12-16"), (2, "b", "2024-12-30")],
                                 "k int, v string, file_date string")
    lake.upsert(rows, "t", ["k", "file_date"], "file_date")
    plan = _plan(lake.read("t").where(F.col("file_date") == "2024-12-30"))
    assert "PartitionFilters: [isnotnull(file_date" in plan
    assert "file_date=2024-12-30" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(analytics.top_movies_per_genre(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_dimensions_are_broadcast_by_their_size(spark, data_root):
    plan = _plan(analytics.country_distinct_movie_totals(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan


def test_multiplied_rows_are_spread_over_tasks(spark):
    """Few joined bytes that make many rows are not merged into one task."""
    ids = spark.range(200)
    movies = ids.selectExpr("cast(id as int) movie_id", "2000 year_release_date", "1D budget", "2D revenue")
    rows = results_movie_rows(movies, ids.selectExpr("id movie_id", "1L country_id"), spark.sql("SELECT 1L country_id, 'x' country_name"),
                              ids.selectExpr("id movie_id", "1L company_id"),
                              spark.range(50).selectExpr("1L company_id", "'y' company_name"))
    tasks = rows.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200 * 50
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
