"""Continuous loads of movie deliveries with Structured Streaming.

Deliveries land as CSV files under ``<landing>/file_date=<yyyy-MM-dd>/``. A file
stream reads them with the declared schema; ``foreachBatch`` applies each
micro-batch with the same parse, validate and upsert as the batch loads.

Each micro-batch names the deliveries (batch dates) whose files it saw; the sink
then reloads those deliveries in full from their landing folders. Validation
therefore always sees a whole delivery, however its files were split across
micro-batches, and a delivery whose files are still landing is loaded again,
complete, when its last file arrives.

Recovery rests on two properties. The stream's checkpoint records which files
each micro-batch consumed, so after a stop or a crash the stream resumes with
the first unprocessed file. And every write is an idempotent keyed upsert, so a
micro-batch that is replayed after a crash leaves the same rows.

Every load also recounts the touched batches into ``movie_batch_counts``. Sinks
that derive other tables (gold rows, the current catalogue) recompute their
touched keys from idempotent state, never by adding increments.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators.tables import Lake
from marquee.plans import gold, loads, silver
from marquee.plans.model import GOLD_LANGUAGE_SNAPSHOT
from marquee.session import new_work_folder
from marquee.sources.deliveries import CSV_READ_OPTIONS, land_csv_deliveries, read_csv_delivery
from marquee.sources.raw import RawTables

CURRENT_TABLE = "movie_current"
# Buckets of the current-version table; an upsert rewrites only the buckets it touches.
CURRENT_BUCKETS = 16


def movie_delivery_stream(spark: SparkSession, landing: str,
                          max_files_per_trigger: int | None = 256) -> DataFrame:
    """Streaming frame of delivered movie lines: the 14 text fields and ``file_date``."""
    reader = spark.readStream.options(**CSV_READ_OPTIONS).schema(schemas.MOVIE_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)


def run_stream(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
               available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start ``stream`` into ``sink`` with a checkpoint.

    With ``available_now`` the query processes everything landed so far and
    stops (a scheduled incremental run); otherwise it keeps polling.
    """
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batches(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.select("file_date").distinct().collect())


class SilverMovieSink:
    """Upserts the deliveries each micro-batch touched into silver ``movies``.

    With ``landing`` set, touched deliveries are reloaded whole from their
    landing folders; without it the micro-batch rows are taken as whole
    deliveries.
    """

    def __init__(self, lake: Lake, environment: str = "", landing: str | None = None,
                 clock: Callable[[], _dt.datetime] | None = None):
        self.lake = lake
        self.environment = environment
        self.landing = landing
        self.clock = clock

    def deliveries(self, batch: DataFrame, batches: list[str]) -> DataFrame:
        if self.landing is None:
            return batch
        files = read_csv_delivery(self.lake.spark, self.landing, schemas.MOVIE_CSV)
        return files.where(F.col("file_date").isin(batches))

    def load(self, batch: DataFrame) -> list[str]:
        delivered = _batches(batch)
        if delivered:
            ts = self.clock() if self.clock else None
            loads.load_movie_batches(self.lake, self.deliveries(batch, delivered),
                                     self.environment, ts)
        return delivered

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.after_load(self.load(batch))

    def after_load(self, batches: list[str]) -> None:
        """Hook for sinks that derive more tables from the touched batches."""


class GoldGenreLanguageSink(SilverMovieSink):
    """Also builds the movie-language-genre gold rows of every delivered batch."""

    def __init__(self, lake: Lake, raw: RawTables, environment: str = "",
                 landing: str | None = None):
        super().__init__(lake, environment, landing)
        self.raw = raw
        self.languages = lake.read("languages").select("language_id", "language_name")
        self.genres = silver.silver_genres(raw.genres())

    def after_load(self, batches: list[str]) -> None:
        if not batches:
            return
        movies = self.lake.read("movies").where(F.col("file_date").isin(batches))
        rows = gold.movie_genre_language_rows(
            movies, self.languages, self.raw.links("movies_languages"),
            self.raw.links("movies_genres"), self.genres, batches)
        self.lake.upsert(rows, gold.MGL_TABLE, gold.MGL_KEY, "created_date")


class CurrentVersionSink(SilverMovieSink):
    """Also maintains ``movie_current``: each movie's newest loaded version.

    The table keeps, per movie, the set of batches that delivered it; merging a
    micro-batch is a set union, so replaying one changes nothing, and the first
    batch and delivery count follow from the set. The set is bounded by the
    number of batches, not by the data. A reload that withdraws a movie from a
    batch it was already merged from is not undone here; deliveries are
    expected to land whole before the stream is triggered.
    """

    def after_load(self, batches: list[str]) -> None:
        if not batches:
            return
        rest = [c for c in schemas.SILVER_MOVIES.fieldNames() if c not in ("movie_id", "file_date")]
        new = (self.lake.read("movies").where(F.col("file_date").isin(batches))
               .groupBy("movie_id")
               .agg(F.max(F.struct("file_date", *rest)).alias("latest"),
                    F.collect_set("file_date").alias("delivered")))
        bucket = F.pmod(F.xxhash64("movie_id"), F.lit(CURRENT_BUCKETS)).cast("int")
        new = new.withColumn("bucket", bucket)
        if self.lake.exists(CURRENT_TABLE):
            touched = [r[0] for r in new.select("bucket").distinct().collect()]
            old = (self.lake.read(CURRENT_TABLE).where(F.col("bucket").isin(touched))
                   .select("movie_id", F.struct("file_date", *rest).alias("o_latest"),
                           F.col("delivered").alias("o_delivered")))
            merged = new.join(old, "movie_id", "left").select(
                "movie_id", "bucket",
                F.when(F.col("o_latest").isNull() | (F.col("latest.file_date") >= F.col("o_latest.file_date")),
                       F.col("latest")).otherwise(F.col("o_latest")).alias("latest"),
                F.array_union("delivered", F.coalesce("o_delivered", F.array().cast("array<string>")))
                .alias("delivered"))
        else:
            merged = new
        delivered = F.array_sort("delivered")
        rows = merged.select(
            "movie_id", *[F.col("latest")[c].alias(c) for c in rest],
            F.col("latest.file_date").alias("file_date"),
            delivered[0].alias("first_file_date"),
            F.size("delivered").cast("bigint").alias("deliveries"),
            delivered.alias("delivered"), "bucket")
        self.lake.upsert(rows, CURRENT_TABLE, ["movie_id", "bucket"], "bucket")


def _stream_job(spark: SparkSession, tables_dir: str, sink_factory, lake: Lake | None,
                landing: str | None, checkpoint: str | None) -> Lake:
    lake = lake if lake is not None else Lake.fresh(spark)
    work = new_work_folder(spark, "stream")
    if landing is None:
        landing = f"{work}/landing/movie"
        land_csv_deliveries(RawTables(spark, tables_dir).movie_raw(), landing)
    run_stream(movie_delivery_stream(spark, landing),
               checkpoint or f"{work}/checkpoint", sink_factory(lake, landing))
    return lake


def stream_ingest_movies(spark: SparkSession, tables_dir: str, lake: Lake | None = None,
                         landing: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream landed movie deliveries into silver ``movies``; return the table.

    Without ``landing`` every delivery of ``movie_raw`` is first landed as CSV.
    """
    lake = _stream_job(spark, tables_dir, lambda lk, ld: SilverMovieSink(lk, landing=ld), lake,
                       landing, checkpoint)
    return lake.read("movies")


def stream_batch_row_counts(spark: SparkSession, tables_dir: str, lake: Lake | None = None,
                            landing: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream deliveries into silver movies, keeping rows per batch current."""
    lake = _stream_job(spark, tables_dir, lambda lk, ld: SilverMovieSink(lk, landing=ld), lake,
                       landing, checkpoint)
    return lake.read(loads.COUNTS_TABLE).select("file_date", "row_count")


def stream_gold_movie_genre_language(spark: SparkSession, tables_dir: str,
                                     lake: Lake | None = None, landing: str | None = None,
                                     checkpoint: str | None = None) -> DataFrame:
    """Stream deliveries into silver movies and build each batch's gold rows."""
    lake = lake if lake is not None else Lake.fresh(spark)
    raw = RawTables(spark, tables_dir)
    if not lake.exists("languages"):
        loads.load_language_snapshot(lake, raw.language_raw(), GOLD_LANGUAGE_SNAPSHOT)
    lake = _stream_job(spark, tables_dir,
                       lambda lk, ld: GoldGenreLanguageSink(lk, raw, landing=ld), lake,
                       landing, checkpoint)
    return lake.read(gold.MGL_TABLE)


def stream_movie_current_version(spark: SparkSession, tables_dir: str, lake: Lake | None = None,
                                 landing: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Stream deliveries into silver movies and keep the current catalogue."""
    lake = _stream_job(spark, tables_dir, lambda lk, ld: CurrentVersionSink(lk, landing=ld),
                       lake, landing, checkpoint)
    columns = [c for c in lake.read(CURRENT_TABLE).columns if c not in ("delivered", "bucket")]
    return lake.read(CURRENT_TABLE).select(columns)
