"""The silver catalogue, from a lake's stored movies or computed from the delivered tables.

``Catalogue`` builds, lazily and once per instance, the frames most reports
start from: silver movies of every batch, each movie's current (latest loaded)
version, the cleaned dimensions and each movie's *current links* - distinct links
sent in the movie's current batch whose id exists in the dimension.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.tables import Lake
from marquee.plans import silver
from marquee.sources.raw import RawTables

# The language snapshot the gold tables and reports join to.
GOLD_LANGUAGE_SNAPSHOT = "2024-12-16"

SILVER_COLUMNS = schemas.SILVER_MOVIES.fieldNames()


def current_movies(movies: DataFrame) -> DataFrame:
    """One row per movie: values of its latest batch, first batch and number of deliveries.

    A single aggregation by movie: ``max`` over a struct led by ``file_date``
    picks the latest row and combines partially before the shuffle.
    """
    rest = [c for c in SILVER_COLUMNS if c not in ("movie_id", "file_date")]
    latest = F.max(F.struct("file_date", *rest)).alias("cur")
    return (movies.groupBy("movie_id")
            .agg(latest, F.min("file_date").alias("first_file_date"),
                 F.count(F.lit(1)).alias("deliveries"))
            .select("movie_id", *[F.col("cur")[c].alias(c) for c in SILVER_COLUMNS[1:]],
                    "first_file_date", "deliveries"))


def current_links(current: DataFrame, links: DataFrame, id_col: str,
                  known_ids: DataFrame | None, columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (movie_id, id) links sent in each movie's current batch, with ``columns``
    of the movie's current version.

    Links are deduplicated and checked against the dimension's ids (a small
    side) first, then joined once with the current versions: each movie has one
    current batch, so the join keeps the links distinct.
    """
    distinct = (links.where(F.col(id_col).isNotNull())
                .select("movie_id", id_col, "file_date").distinct())
    if known_ids is not None:
        distinct = distinct.join(known_ids, id_col, "left_semi")
    movies = current.select(F.col("movie_id").alias("m"), F.col("file_date").alias("f"),
                            *columns)
    return (distinct.join(movies, (distinct["movie_id"] == movies["m"])
                          & (distinct["file_date"] == movies["f"]))
            .select(F.col("m").alias("movie_id"), id_col, *columns))


class Catalogue:
    """Silver frames derived from one folder of delivered tables.

    With a ``lake`` that stores silver movies, those are the movies: batches
    deleted or reloaded there show up as such in everything built from them.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 ingestion_ts: _dt.datetime | None = None, environment: str = "",
                 lake: Lake | None = None):
        self.spark = spark
        self.lake = lake
        self.raw = RawTables(spark, tables_dir)
        self.ingestion_ts = ingestion_ts
        self.environment = environment

    # -- movies
    @cached_property
    def movie_lines(self) -> DataFrame:
        return silver.parse_movie_lines(self.raw.movie_raw())

    @cached_property
    def movie_groups(self) -> DataFrame:
        return silver.movie_key_groups(self.movie_lines)

    @cached_property
    def movies(self) -> DataFrame:
        if self.lake is not None and self.lake.attached("movies", "file_date"):
            return self.lake.read("movies")
        return silver.silver_movies_from_groups(self.movie_groups, self.ingestion_ts,
                                                self.environment)

    @cached_property
    def current(self) -> DataFrame:
        return current_movies(self.movies)

    # -- dimensions
    @cached_property
    def languages(self) -> DataFrame:
        snap = silver.language_snapshots(
            self.raw.language_raw().where(F.col("file_date") == GOLD_LANGUAGE_SNAPSHOT))
        return snap.select("language_id", "language_name")

    @cached_property
    def genres(self) -> DataFrame:
        return silver.silver_genres(self.raw.genres())

    @cached_property
    def countries(self) -> DataFrame:
        return silver.silver_countries(self.raw.countries())

    @cached_property
    def company_deliveries(self) -> DataFrame:
        return silver.silver_companies(self.raw.productions_companies())

    def known_ids(self, id_col: str) -> DataFrame:
        """Ids present in a dimension; the fixed-size ones are broadcast after a size check."""
        if id_col == "language_id":
            return (
                self.languages.select(F.col("language_id").cast("bigint").alias(id_col)))
        if id_col == "genre_id":
            return self.genres.select(id_col)
        if id_col == "country_id":
            return self.countries.select(id_col)
        if id_col == "company_id":
            return (self.raw.productions_companies().where(F.col(id_col).isNotNull())
                    .select(id_col).distinct())
        raise ValueError(id_col)

    # -- links
    def links(self, table: str) -> DataFrame:
        return self.raw.links(table)

    def current_links(self, table: str, columns: tuple[str, ...] = ()) -> DataFrame:
        """Current links of ``table`` whose id exists in its dimension, with movie ``columns``."""
        id_col = schemas.LINK_TABLES[table]
        return current_links(self.current, self.links(table), id_col, self.known_ids(id_col),
                             tuple(columns))

    def current_genre_links(self, *columns: str) -> DataFrame:
        return self.current_links("movies_genres", columns)

    def current_country_links(self, *columns: str) -> DataFrame:
        return self.current_links("productions_countries", columns)

    def current_company_links(self, *columns: str) -> DataFrame:
        return self.current_links("movies_companies", columns)

    def current_language_links(self, *columns: str) -> DataFrame:
        return self.current_links("movies_languages", columns)
