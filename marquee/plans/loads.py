"""Bronze to silver loads that write lake tables.

Every job takes the folder of delivered tables and, optionally, a ``Lake`` to
write into (a fresh one under the shared checkpoint folder otherwise), and
returns the stored rows read back from the table.

Silver tables and their keys:

==========================  ===========================  ====================
table                       key                          layout
==========================  ===========================  ====================
movies                      movie_id, file_date          partitioned, upsert
languages                   language_id                  snapshot, overwrite
genres / countries          genre_id / country_id        snapshot, overwrite
productions_companies       company_id, file_date        partitioned, upsert
four link tables            all three columns            partitioned, upsert
==========================  ===========================  ====================

Rejected input lands in ``quarantine_*`` tables so it can be corrected and
delivered again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.parse import parse_int
from marquee.plans import silver
from marquee.plans.catalogue import batch_row_counts_frame
from marquee.operators.tables import Lake
from marquee.sources.deliveries import read_dated_files
from marquee.sources.raw import RawTables

MOVIE_KEY = ["movie_id", "file_date"]


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake if lake is not None else Lake.fresh(spark)


# ---------------------------------------------------------------- movies

def quarantined_movie_lines(raw: DataFrame, groups: DataFrame) -> DataFrame:
    """Rejected raw movie lines in full, with the reason, for correction.

    ``groups`` are the key groups of ``raw``. One scan finds both kinds: lines without a
    valid id get keys of their own that match nothing, so they do not meet in one task.
    """
    rejected = (groups.where(~F.col("accepted") & F.col("movie_id").isNotNull())
                .select("file_date", F.col("movie_id").cast("bigint").alias("_key"), F.lit("conflict").alias("reason")))
    nowhere = F.lit(1 << 40) + F.pmod(F.xxhash64(*raw.columns), F.lit(1 << 20))
    keyed = raw.withColumn("_key", F.coalesce(parse_int("movieId").cast("bigint"), nowhere))
    return (keyed.join(rejected, ["file_date", "_key"], "left")
            .withColumn("reason", F.coalesce("reason", F.when(F.col("_key") >= 1 << 40, "bad_id")))
            .where("reason is not null").select(*schemas.MOVIE_CSV_FIELDS, "reason", "file_date"))


COUNTS_TABLE = "movie_batch_counts"


def record_batch_counts(lake: Lake, batches: list[str]) -> DataFrame:
    """Audit after a load: recount silver movie rows of ``batches`` into ``movie_batch_counts``.

    Only the loaded batches' partitions are read, so the audit costs what the
    load did; batches left with no rows drop out of the audit.
    """
    counts = (lake.read("movies").where(F.col("file_date").isin(batches))
              .groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))
              .select("row_count", "file_date"))
    lake.reload_partitions(counts, COUNTS_TABLE, ["file_date"], "file_date", batches)
    return lake.read(COUNTS_TABLE).select("file_date", "row_count")


def load_movie_batches(lake: Lake, raw: DataFrame, environment: str = "",
                       ingestion_ts: _dt.datetime | None = None) -> DataFrame:
    """Parse, validate and upsert every batch present in ``raw`` into ``movies``.

    Batches never interact (the key includes the batch), so any number of them
    load in one distributed pass. Rejected lines replace their batches'
    partitions of ``quarantine_movies``, and ``movie_batch_counts`` is brought up
    to date for the loaded batches.

    The delivered lines are parsed and grouped once; accepted rows, rejected keys and
    the list of batches all come from the staged groups. Only the quarantine, which
    keeps rejected lines in full, reads the lines again.
    """
    with lake.staged(silver.movie_key_groups(silver.parse_movie_lines(raw), with_bad_ids=True)) as groups:
        batches = [r[0] for r in groups.select("file_date").distinct().collect()]
        lake.upsert(silver.silver_movies_from_groups(groups, ingestion_ts or _now(), environment), "movies", MOVIE_KEY,
                    "file_date")
        lake.replace_partitions(quarantined_movie_lines(raw, groups), "quarantine_movies", "file_date", batches)
    record_batch_counts(lake, batches)
    return lake.read("movies")


def load_dated_deliveries(spark: SparkSession, root: str, environment: str = "", lake: Lake | None = None,
                          ingestion_ts: _dt.datetime | None = None) -> DataFrame:
    """Load every ``<root>/<date>/movie.csv`` and ``language.csv`` into the silver tables; return silver movies.

    The batch comes from the folder name alone. Movie batches never interact, so they
    load in one pass; silver languages ends as the latest snapshot leaves it. Loading the
    same files again changes only the load time.
    """
    lake = _lake(spark, lake)
    languages = read_dated_files(spark, root, "language.csv", schemas.LANGUAGE_CSV)
    latest = languages.agg(F.max("file_date")).first()[0]
    if latest is not None:
        load_language_snapshot(lake, read_dated_files(spark, root, "language.csv", schemas.LANGUAGE_CSV, [latest]), latest,
                               environment, ingestion_ts)
    return load_movie_batches(lake, read_dated_files(spark, root, "movie.csv", schemas.MOVIE_CSV), environment, ingestion_ts)


def ingest_movies(spark: SparkSession, tables_dir: str, file_date: str = "2024-12-30",
                  environment: str = "", lake: Lake | None = None,
                  ingestion_ts: _dt.datetime | None = None) -> DataFrame:
    """Load one weekly movie delivery into silver ``movies``; return that batch's rows."""
    lake = _lake(spark, lake)
    raw = RawTables(spark, tables_dir).movie_raw().where(F.col("file_date") == file_date)
    table = load_movie_batches(lake, raw, environment, ingestion_ts)
    return table.where(F.col("file_date") == file_date)


def ingest_movies_all_batches(spark: SparkSession, tables_dir: str, environment: str = "",
                              lake: Lake | None = None,
                              ingestion_ts: _dt.datetime | None = None) -> DataFrame:
    """Backfill every delivered batch into silver ``movies``; return the whole table."""
    lake = _lake(spark, lake)
    return load_movie_batches(lake, RawTables(spark, tables_dir).movie_raw(), environment,
                              ingestion_ts)


def movie_row_counts(lake: Lake) -> DataFrame:
    """Silver movie rows per batch, counted over the whole table."""
    return batch_row_counts_frame(lake.read("movies"))


def _filled_lake(spark: SparkSession, tables_dir: str) -> Lake:
    lake = Lake.fresh(spark)
    ingest_movies_all_batches(spark, tables_dir, lake=lake)
    return lake


def movie_batch_delete(spark: SparkSession, tables_dir: str, file_date: str = "2024-12-23",
                       lake: Lake | None = None) -> DataFrame:
    """Remove one batch of silver movies; return the whole table. Without a lake, a new one is filled first."""
    lake = lake or _filled_lake(spark, tables_dir)
    lake.delete_partition("movies", "file_date", file_date)
    lake.delete_partition(COUNTS_TABLE, "file_date", file_date)
    return lake.read("movies")


def reload_movie_batch(lake: Lake, delivery: DataFrame, file_date: str, environment: str = "",
                       ingestion_ts: _dt.datetime | None = None) -> DataFrame:
    """Replace batch ``file_date`` of silver movies with a new delivery of raw lines.

    Movies missing from the new delivery leave the batch; other batches keep
    their files.
    """
    raw = delivery.where(F.col("file_date") == file_date)
    rows = silver.silver_movies(raw, ingestion_ts or _now(), environment)
    lake.reload_partitions(rows, "movies", MOVIE_KEY, "file_date", [file_date])
    groups = silver.movie_key_groups(silver.parse_movie_lines(raw))
    lake.replace_partitions(quarantined_movie_lines(raw, groups), "quarantine_movies", "file_date", [file_date])
    record_batch_counts(lake, [file_date])
    return lake.read("movies")


def compact_silver_movies(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rewrite each batch of silver movies into few files; return the table. Without a lake, a new one is filled first."""
    lake = lake or _filled_lake(spark, tables_dir)
    return lake.compact("movies", "file_date")


# ---------------------------------------------------------------- languages

def load_language_snapshot(lake: Lake, language_raw: DataFrame, file_date: str,
                           environment: str = "",
                           ingestion_ts: _dt.datetime | None = None) -> DataFrame:
    """Replace silver ``languages`` with snapshot ``file_date``; quarantine dropped lines."""
    rows = silver.silver_languages(language_raw, file_date, ingestion_ts or _now(), environment)
    lake.overwrite(silver.language_rejections(language_raw, file_date)
                   .withColumn("file_date", F.lit(file_date)), "quarantine_languages")
    return lake.overwrite(rows, "languages")


def ingest_languages(spark: SparkSession, tables_dir: str, file_date: str = "2024-12-16",
                     environment: str = "", lake: Lake | None = None,
                     ingestion_ts: _dt.datetime | None = None) -> DataFrame:
    """Full load of one language snapshot, replacing the silver table; return it."""
    lake = _lake(spark, lake)
    raw = RawTables(spark, tables_dir).language_raw()
    return load_language_snapshot(lake, raw, file_date, environment, ingestion_ts)


# ---------------------------------------------------------------- dimensions and links

def load_genres(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Replace silver ``genres`` with the delivered snapshot, one row per id."""
    lake = _lake(spark, lake)
    return lake.overwrite(silver.silver_genres(RawTables(spark, tables_dir).genres()), "genres")


def load_countries(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Replace silver ``countries`` with the delivered snapshot, one row per id."""
    lake = _lake(spark, lake)
    rows = silver.silver_countries(RawTables(spark, tables_dir).countries())
    return lake.overwrite(rows, "countries")


def load_company_batches(lake: Lake, companies: DataFrame) -> DataFrame:
    rows = silver.silver_companies(companies)
    return lake.upsert(rows, "productions_companies", ["company_id", "file_date"], "file_date")


def load_productions_companies(spark: SparkSession, tables_dir: str,
                               lake: Lake | None = None) -> DataFrame:
    """Upsert every batch of company deliveries into the incremental company table."""
    lake = _lake(spark, lake)
    return load_company_batches(lake, RawTables(spark, tables_dir).productions_companies())


def load_link_batches(lake: Lake, table: str, links: DataFrame) -> DataFrame:
    """Upsert distinct links with a non-null id; count null-id rows in a quarantine."""
    id_col = schemas.LINK_TABLES[table]
    rows = silver.silver_links(links, id_col)
    batches = [r[0] for r in links.select("file_date").distinct().collect()]
    lake.replace_partitions(silver.link_rejections(links, id_col), f"quarantine_{table}",
                                   "file_date", batches)
    return lake.upsert(rows, table, ["movie_id", id_col, "file_date"], "file_date")


def _load_links(spark: SparkSession, tables_dir: str, lake: Lake | None, table: str) -> DataFrame:
    lake = _lake(spark, lake)
    return load_link_batches(lake, table, RawTables(spark, tables_dir).links(table))


def load_movies_languages(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load every batch of movie-language links, never duplicating a link."""
    return _load_links(spark, tables_dir, lake, "movies_languages")


def load_movies_genres(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load every batch of movie-genre links, never duplicating a link."""
    return _load_links(spark, tables_dir, lake, "movies_genres")


def load_productions_countries(spark: SparkSession, tables_dir: str,
                               lake: Lake | None = None) -> DataFrame:
    """Load every batch of movie-country links, never duplicating a link."""
    return _load_links(spark, tables_dir, lake, "productions_countries")


def load_movies_companies(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load every batch of movie-company links, never duplicating a link."""
    return _load_links(spark, tables_dir, lake, "movies_companies")
