"""Streaming loads survive a stop and restart without losing or repeating deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.tables import Lake
from marquee.plans import catalogue
from marquee.plans.model import Catalogue
from marquee.sources.deliveries import land_csv_deliveries
from marquee.sources.raw import RawTables
from marquee.streaming import movies as streaming
from tests.comparison import diff

VALUE_COLUMNS = ["movie_id", "title", "budget", "popularity", "year_release_date",
                 "release_date", "revenue", "duration_time", "vote_average", "vote_count",
                 "environment", "file_date"]


def _rows(df, cols):
    return [tuple(r) for r in df.select(cols).collect()]


def test_restart_resumes_without_loss_or_duplicates(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    raw = RawTables(spark, folder).movie_raw()
    dates = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    cut = dates[len(dates) // 2]
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    lake = Lake(spark, f"{scratch}/lake")

    land_csv_deliveries(raw.where(F.col("file_date") <= cut), landing)
    first = streaming.stream_movie_current_version(spark, folder, lake=lake, landing=landing,
                                                   checkpoint=checkpoint)
    assert first.count() > 0

    land_csv_deliveries(raw.where(F.col("file_date") > cut), landing)
    streaming.stream_movie_current_version(spark, folder, lake=lake, landing=landing,
                                           checkpoint=checkpoint)
    # A restart with nothing new changes nothing.
    final = streaming.stream_movie_current_version(spark, folder, lake=lake, landing=landing,
                                                   checkpoint=checkpoint)

    batch = Catalogue(spark, folder)
    cols = VALUE_COLUMNS + ["first_file_date", "deliveries"]
    assert not diff(_rows(final, cols), _rows(catalogue.current_movies(batch.movies), cols))
    assert not diff(_rows(lake.read("movies"), VALUE_COLUMNS), _rows(batch.movies, VALUE_COLUMNS))


def test_replayed_micro_batch_changes_nothing(spark, data_root, scratch):
    """Applying the same deliveries twice (a replay after a crash) leaves the same rows."""
    folder = f"{data_root}/sf0.001"
    raw = RawTables(spark, folder).movie_raw()
    lake = Lake(spark, scratch)
    sink = streaming.CurrentVersionSink(lake)
    sink(raw, 0)
    once = _rows(lake.read(streaming.CURRENT_TABLE), VALUE_COLUMNS + ["deliveries"])
    sink(raw, 0)
    twice = _rows(lake.read(streaming.CURRENT_TABLE), VALUE_COLUMNS + ["deliveries"])
    assert not diff(once, twice)


def test_split_deliveries_load_whole(spark, data_root, scratch):
    """Triggers that cut deliveries apart still validate and load each delivery whole."""
    folder = f"{data_root}/sf0.001"
    raw = RawTables(spark, folder).movie_raw()
    landing = f"{scratch}/landing"
    land_csv_deliveries(raw, landing, files_per_batch=3)
    lake = Lake(spark, f"{scratch}/lake")
    sink = streaming.SilverMovieSink(lake, landing=landing)
    streaming.run_stream(streaming.movie_delivery_stream(spark, landing, max_files_per_trigger=7),
                         f"{scratch}/checkpoint", sink)
    batch = Catalogue(spark, folder)
    assert not diff(_rows(lake.read("movies"), VALUE_COLUMNS), _rows(batch.movies, VALUE_COLUMNS))
