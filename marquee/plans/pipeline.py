"""One weekly batch from delivered files through silver to both gold tables.

The run lands the batch's raw movie lines and the current language snapshot as
CSV files in the bronze layout, reads them back with the declared schemas, and
then loads the language, genre and country snapshots, the batch's company
deliveries, links and movies (concurrently), and finally the batch's rows of
both gold tables built from the silver tables. Every write is a keyed
upsert or a snapshot overwrite, so running the same batch again adds no rows.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.tables import Lake
from marquee.plans import gold, loads, reports, silver
from marquee.session import new_work_folder
from marquee.sources.deliveries import land_csv_deliveries, read_csv_delivery
from marquee.sources.raw import RawTables

# Tables a run writes, with the column naming their batch (None for snapshots).
RUN_TABLES = [("languages", None), ("genres", None), ("countries", None),
              ("productions_companies", "file_date"), ("movies_languages", "file_date"),
              ("movies_genres", "file_date"), ("productions_countries", "file_date"),
              ("movies_companies", "file_date"), ("movies", "file_date"),
              (gold.MGL_TABLE, "created_date"), (gold.CPC_TABLE, "created_date")]


def language_snapshot_for(raw: RawTables, file_date: str) -> str | None:
    """The latest language snapshot delivered on or before ``file_date``."""
    row = (raw.language_raw().where(F.col("file_date") <= file_date)
           .agg(F.max("file_date")).first())
    return row[0] if row else None


def land_batch(raw: RawTables, bronze_root: str, file_date: str, snapshot: str | None) -> None:
    """Write the batch's movie lines and the language snapshot as CSV deliveries."""
    land_csv_deliveries(raw.movie_raw().where(F.col("file_date") == file_date),
                        f"{bronze_root}/movie")
    if snapshot is not None:
        land_csv_deliveries(raw.language_raw().where(F.col("file_date") == snapshot),
                            f"{bronze_root}/language")


def _run_concurrently(steps, workers: int) -> None:
    """Run independent loads as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def run_weekly_batch(lake: Lake, raw: RawTables, bronze_root: str, file_date: str,
                     snapshot: str | None, environment: str = "",
                     ingestion_ts: _dt.datetime | None = None,
                     parallel_loads: int = 4) -> DataFrame:
    """Load one batch from its bronze CSV files into silver and gold; return the audit.

    The silver loads write different tables and do not depend on each other, so
    they are submitted as concurrent Spark jobs; the gold tables follow once all
    of them have finished.
    """
    spark = lake.spark
    in_batch = F.col("file_date") == file_date
    steps = [
        lambda: lake.overwrite(silver.silver_genres(raw.genres()), "genres"),
        lambda: lake.overwrite(silver.silver_countries(raw.countries()), "countries"),
        lambda: loads.load_company_batches(lake, raw.productions_companies().where(in_batch)),
        lambda: loads.load_movie_batches(
            lake, read_csv_delivery(spark, f"{bronze_root}/movie", schemas.MOVIE_CSV,
                                    batch=file_date), environment, ingestion_ts),
        *[(lambda t=table: loads.load_link_batches(lake, t, raw.links(t).where(in_batch)))
          for table in schemas.LINK_TABLES],
    ]
    if snapshot is not None:
        steps.append(lambda: loads.load_language_snapshot(
            lake, read_csv_delivery(spark, f"{bronze_root}/language", schemas.LANGUAGE_CSV,
                                    batch=snapshot), snapshot, environment, ingestion_ts))
    _run_concurrently(steps, parallel_loads)

    movies = lake.read("movies").where(in_batch)
    mgl = gold.movie_genre_language_rows(
        movies, lake.read("languages"), lake.read("movies_languages"),
        lake.read("movies_genres"), lake.read("genres"), [file_date])
    lake.upsert(mgl, gold.MGL_TABLE, gold.MGL_KEY, "created_date")
    cpc = gold.country_prod_company_rows(
        movies, lake.read("productions_countries"), lake.read("countries"),
        lake.read("movies_companies"), lake.read("productions_companies"), [file_date])
    lake.upsert(cpc, gold.CPC_TABLE, gold.CPC_KEY, "created_date")
    return batch_audit(lake, file_date)


def batch_audit(lake: Lake, file_date: str) -> DataFrame:
    """Rows per table for one batch (whole snapshot tables count in full)."""
    frames = []
    for table, batch_col in RUN_TABLES:
        if not lake.exists(table):
            continue
        rows = lake.read(table)
        if batch_col is not None:
            rows = rows.where(F.col(batch_col) == file_date)
        frames.append(rows.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"), F.lit(file_date).alias("file_date"),
                              "rows"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def weekly_batch_run(spark: SparkSession, tables_dir: str, file_date: str = "2024-12-30",
                     environment: str = "", lake: Lake | None = None,
                     bronze_root: str | None = None) -> DataFrame:
    """Land one delivered batch as files and take it through silver to gold.

    Returns one row per table written, with its rows for the batch.
    """
    lake = lake if lake is not None else Lake.fresh(spark)
    raw = RawTables(spark, tables_dir)
    snapshot = language_snapshot_for(raw, file_date)
    if bronze_root is None:
        bronze_root = new_work_folder(spark, "bronze")
        land_batch(raw, bronze_root, file_date, snapshot)
    return run_weekly_batch(lake, raw, bronze_root, file_date, snapshot, environment)


def movie_delivery_withdrawal(spark: SparkSession, tables_dir: str, file_date: str = "2024-12-23",
                              lake: Lake | None = None) -> DataFrame:
    """Withdraw a faulty movie delivery from silver and everything built on it; return the country report.

    Link and company deliveries of that batch stay. Withdrawing again changes
    nothing. Without a lake, a new one is filled with all batches first.
    """
    if lake is None:
        lake = Lake.fresh(spark)
        loads.ingest_movies_all_batches(spark, tables_dir, lake=lake)
        gold.gold_movie_genre_language_all_batches(spark, tables_dir, lake=lake)
        gold.gold_country_prod_company_all_batches(spark, tables_dir, lake=lake)
        gold.gold_results_movie(spark, tables_dir, lake=lake)
    loads.movie_batch_delete(spark, tables_dir, file_date, lake=lake)
    for table in (gold.MGL_TABLE, gold.CPC_TABLE):
        lake.delete_partition(table, "created_date", file_date)
    results = gold.refresh_results_movie(spark, tables_dir, lake=lake)
    return reports.country_report_from_results(results, with_averages=False)
