"""Movie versions across deliveries: current version, history, changes and diffs.

A movie's silver rows are its deliveries, one per batch. Per-movie windows are
bounded by the number of batches, never by the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.parse import normalise_title, same_values
from marquee.plans.model import Catalogue, current_movies
from marquee.schemas import MOVIE_VALUE_COLUMNS

VALUES = MOVIE_VALUE_COLUMNS


def movie_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's latest loaded version with its first batch and delivery count."""
    return current_movies(Catalogue(spark, tables_dir).movies)


def batch_row_counts_frame(movies: DataFrame) -> DataFrame:
    """Silver rows per batch."""
    return movies.groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the silver movies table: rows per delivery batch."""
    return batch_row_counts_frame(Catalogue(spark, tables_dir).movies)


def _with_previous(movies: DataFrame) -> DataFrame:
    w = Window.partitionBy("movie_id").orderBy("file_date")
    prev = [F.lag(c).over(w).alias(f"prev_{c}") for c in VALUES]
    return movies.select("movie_id", "file_date", *VALUES,
                         F.lag("file_date").over(w).alias("previous_file_date"), *prev)


def movie_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history: one row per run of identical consecutive deliveries."""
    rows = _with_previous(Catalogue(spark, tables_dir).movies)
    unchanged = same_values([F.col(c) for c in VALUES], [F.col(f"prev_{c}") for c in VALUES])
    starts = rows.where(F.col("previous_file_date").isNull() | ~unchanged)
    w = Window.partitionBy("movie_id").orderBy("file_date")
    return (starts.select("movie_id", F.col("file_date").alias("valid_from"),
                          F.lead("file_date").over(w).alias("valid_to"), *VALUES)
            .select("movie_id", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *VALUES))


def movie_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each redelivery, the silver fields that differ from the previous delivery."""
    rows = _with_previous(Catalogue(spark, tables_dir).movies).where(
        F.col("previous_file_date").isNotNull())
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in sorted(VALUES)]
    return rows.select("movie_id", "file_date", "previous_file_date",
                       F.array_compact(F.array(*flags)).alias("changed_columns"))


def movie_batch_diff(spark: SparkSession, tables_dir: str, a: str = "2024-12-23",
                     b: str = "2024-12-30") -> DataFrame:
    """Movies added, dropped, changed or unchanged between batches ``a`` and ``b``."""
    movies = Catalogue(spark, tables_dir).movies
    old = movies.where(F.col("file_date") == a).select(
        "movie_id", *[F.col(c).alias(f"a_{c}") for c in VALUES], F.lit(True).alias("in_a"))
    new = movies.where(F.col("file_date") == b).select(
        "movie_id", *[F.col(c).alias(f"b_{c}") for c in VALUES], F.lit(True).alias("in_b"))
    both = old.join(new, "movie_id", "full")
    same = same_values([F.col(f"a_{c}") for c in VALUES], [F.col(f"b_{c}") for c in VALUES])
    status = (F.when(F.col("in_a").isNull(), "added").when(F.col("in_b").isNull(), "dropped")
              .when(same, "same").otherwise("changed"))
    return both.select("movie_id", status.alias("status"))


def top_vote_gainers(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """Movies whose vote count grew most from their first to their latest delivery."""
    movies = Catalogue(spark, tables_dir).movies
    ends = (movies.groupBy("movie_id")
            .agg(F.min(F.struct("file_date", "vote_count")).alias("first"),
                 F.max(F.struct("file_date", "vote_count")).alias("last"),
                 F.count(F.lit(1)).alias("n"))
            .where((F.col("n") >= 2) & F.col("first.vote_count").isNotNull()
                   & F.col("last.vote_count").isNotNull())
            .select("movie_id",
                    (F.col("last.vote_count").cast("bigint")
                     - F.col("first.vote_count").cast("bigint")).alias("gain"),
                    F.col("first.file_date").alias("first_file_date"),
                    F.col("last.file_date").alias("last_file_date")))
    rank = F.rank().over(Window.orderBy(F.desc("gain")))
    return (ends.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("movie_id", F.col("rank").cast("int"), "gain", "first_file_date",
                    "last_file_date"))


def release_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current movies whose stated release year differs from their release date's year."""
    cur = Catalogue(spark, tables_dir).current
    return (cur.where(F.col("year_release_date").isNotNull() & F.col("release_date").isNotNull()
                      & (F.col("year_release_date") != F.year("release_date")))
            .select("movie_id", "file_date", "year_release_date",
                    F.year("release_date").alias("release_year"), "title"))


def possible_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of different current movies with the same normalised title and year.

    Groups are counted first; ids are gathered only for groups that qualify.
    """
    cur = Catalogue(spark, tables_dir).current
    rows = (cur.where(F.col("title").isNotNull() & F.col("year_release_date").isNotNull())
            .select("movie_id", "year_release_date", normalise_title("title").alias("norm_title")))
    keys = ["norm_title", "year_release_date"]
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("movies")).where(F.col("movies") >= 2)
    return (rows.join(groups.select(*keys), keys, "left_semi")
            .groupBy(*keys)
            .agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .select("norm_title", "year_release_date", "movie_ids",
                    F.size("movie_ids").cast("bigint").alias("movies")))
