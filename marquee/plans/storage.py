"""Storage layouts that let readers skip data or join without moving it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.tables import Lake
from marquee.plans import gold, silver
from marquee.plans.model import Catalogue

# Stored order of each gold table within a batch; the ids part rows of equal value.
GOLD_ORDER = {
    gold.MGL_TABLE: [F.desc_nulls_last, "release_date", "movie_id", "language_id", "genre_id"],
    gold.CPC_TABLE: [F.asc_nulls_first, "title", "movie_id", "country_id", "company_id"],
}
ROWS_PER_PART = 5_000_000


def _order(table: str) -> list[Column]:
    direction, column, *ids = GOLD_ORDER[table]
    return [direction(column), *map(F.asc, ids)]


def stored_positions(lake: Lake, table: str, partition_col: str, value: Column) -> DataFrame:
    """Place of each stored row when a partition's files are read by name, with ``value`` as ``sort_value``.

    A row's place is its number within the file plus the rows of the files before, so nothing is sorted.
    """
    rows = lake.read(table).select(partition_col, F.col("_metadata.file_name").alias("file"),
                                   F.col("_metadata.row_index").alias("at"), value.alias("sort_value"))
    earlier = Window.partitionBy(partition_col).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy(partition_col, "file").count()
             .select(partition_col, "file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    return rows.join(files, [partition_col, "file"]).select(
        F.lit(table).alias("gold_table"), partition_col, (F.col("before") + F.col("at") + 1).alias("position"), "sort_value")


def gold_sorted_storage(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Store both gold tables sorted within each batch; return the stored position of every row.

    The movie-language-genre table is stored newest release first, the movie-country-company
    table by title, so a filter on release date or title skips most row groups.
    """
    lake = lake if lake is not None else Lake.fresh(spark)
    cat = Catalogue(spark, tables_dir, lake=lake)
    for table, rows in ((gold.MGL_TABLE, gold.genre_language_rows(cat)), (gold.CPC_TABLE, gold.country_company_rows(cat))):
        lake.store_sorted(rows, table, "created_date", _order(table))
    return stored_positions(lake, gold.MGL_TABLE, "created_date", F.col("release_date").cast("string")).unionByName(
        stored_positions(lake, gold.CPC_TABLE, "created_date", F.col("title")))


# Counted column of each table that is stored by movie.
ALIGNED = {"movies": "movie_rows", "movies_languages": "language_links", "movies_genres": "genre_links",
           "productions_countries": "country_links", "movies_companies": "company_links"}


def aligned(table: str) -> str:
    """Name of the copy of ``table`` that is divided by movie."""
    return f"{table}_by_movie"


@contextmanager
def joining_parts(spark: SparkSession) -> Iterator[None]:
    """Within this context, joins on a movie and its batch also read matching parts, though only the movie divides them."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def genre_language_rows_from_parts(lake: Lake, cat: Catalogue) -> DataFrame:
    """Movie-language-genre rows built from the tables divided by movie; use within ``joining_parts``."""
    movies, languages, genres = (lake.read(aligned(t)) for t in ("movies", "movies_languages", "movies_genres"))
    rows = gold.movie_genre_language_rows(movies, cat.languages, languages, genres, cat.genres)
    return rows.withColumn("movie_id", F.col("movie_id").cast("int"))


def movie_aligned_silver_tables(spark: SparkSession, tables_dir: str, lake: Lake | None = None,
                                parts: int | None = None) -> DataFrame:
    """Store silver movies and their links divided alike by movie; return each movie's part and rows.

    All rows of a movie lie in the part of the same number in every table, so joins and
    aggregations by movie read matching parts and shuffle nothing. Without ``parts``, the
    largest table decides: one for each ``ROWS_PER_PART`` rows, two at least.
    """
    lake = lake if lake is not None else Lake.fresh(spark)
    cat = Catalogue(spark, tables_dir, lake=lake)
    tables = {"movies": cat.movies.withColumn("movie_id", F.col("movie_id").cast("bigint")),
              **{name: silver.silver_links(cat.links(name), id_col) for name, id_col in schemas.LINK_TABLES.items()}}
    parts = parts or max(2, -(-max(cat.links(name).count() for name in schemas.LINK_TABLES) // ROWS_PER_PART))
    counts = None
    for name, rows in tables.items():
        stored = lake.store_in_parts(rows, aligned(name), "movie_id", parts)
        part = F.regexp_extract("_metadata.file_name", r"_(\d{5})\.", 1).cast("int")
        found = stored.select("movie_id", part.alias("part"), *[
            F.lit(int(other == name)).cast("bigint").alias(column) for other, column in ALIGNED.items()])
        counts = found if counts is None else counts.unionByName(found)
    return counts.groupBy("movie_id", "part").agg(*[F.sum(c).alias(c) for c in ALIGNED.values()])
