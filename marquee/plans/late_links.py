"""Links that arrive after their movie's delivery, and their place in the gold table.

A link belongs to the movie's latest delivery on or before the link's own date.
Usually that is the delivery it came with; a link sent in a batch without its
movie falls back to an earlier one. A movie has at most one delivery per batch,
so its dates fit one short list, and a link finds its delivery by looking into
that list: no link is compared or sorted with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.tables import Lake
from marquee.plans import gold
from marquee.plans.model import Catalogue


def delivery_of_links(links: DataFrame, id_col: str, movies: DataFrame) -> DataFrame:
    """Distinct links with ``file_date`` moved to the delivery they belong to, and whether they came ``late``.

    Links of movies without a delivery up to the link's date drop out, as do null ids.
    """
    dates = movies.groupBy(F.col("movie_id").cast("bigint").alias("movie_id")).agg(F.collect_set("file_date").alias("dates"))
    sent = links.where(F.col(id_col).isNotNull()).select("movie_id", id_col, F.col("file_date").alias("sent")).distinct()
    home = F.array_max(F.filter("dates", lambda date: date <= F.col("sent")))
    return (sent.join(dates, "movie_id").select("movie_id", id_col, "sent", home.alias("file_date"))
            .where("file_date is not null").groupBy("movie_id", id_col, "file_date")
            .agg(F.bool_and(F.col("sent") > F.col("file_date")).alias("late")))


def late_link_rows(cat: Catalogue) -> DataFrame:
    """Gold rows of every movie delivery that has a late language or genre link."""
    languages = delivery_of_links(cat.links("movies_languages"), "language_id", cat.movies)
    genres = delivery_of_links(cat.links("movies_genres"), "genre_id", cat.movies)
    key = [F.col("movie_id").cast("int").alias("movie_id"), "file_date"]
    touched = languages.where("late").select(*key).unionByName(genres.where("late").select(*key)).distinct()
    movies = cat.movies.join(touched, ["movie_id", "file_date"], "left_semi")
    return gold.movie_genre_language_rows(movies, cat.languages, languages, genres, cat.genres)


def gold_late_link_backfill(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Add late language and genre links to the movie-language-genre table; return the whole table.

    Without a lake, the table is built first. Only rows of deliveries with a late link
    are written, dated by the movie's delivery; no row disappears and a rerun changes nothing.
    """
    if lake is None:
        lake = Lake.fresh(spark)
        gold.gold_movie_genre_language_all_batches(spark, tables_dir, lake=lake)
    return lake.upsert(late_link_rows(Catalogue(spark, tables_dir, lake=lake)), gold.MGL_TABLE, gold.MGL_KEY, "created_date")
