"""Bronze to silver: parse, validate and shape deliveries into silver rows.

A movie line is *valid* when its ``movieId`` parses as a 32-bit integer. Within
one batch, valid lines of a movie that agree on every kept value collapse to one
row; a movie whose lines disagree is *in conflict* and rejected for that batch.
All of it is one aggregation per (batch, movie): the partial aggregate collapses
exact repeats map-side, so even a movie delivered millions of times in a batch
costs one row per map task in the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.parse import parse_date, parse_double, parse_int

KEPT = schemas.MOVIE_VALUE_COLUMNS


def parse_movie_lines(raw: DataFrame) -> DataFrame:
    """Typed view of delivered movie lines: one row per raw line, repeats kept.

    Columns: file_date, raw_movie_id (the delivered text), movie_id and the nine
    kept values under their silver names.
    """
    typed = raw.select(
        F.col("file_date"),
        F.col("movieId").alias("raw_movie_id"),
        parse_int("movieId").alias("movieId"),
        F.col("title"),
        parse_double("budget").alias("budget"),
        F.col("popularity"),
        parse_int("yearReleaseDate").alias("yearReleaseDate"),
        parse_date("releaseDate").alias("releaseDate"),
        parse_double("revenue").alias("revenue"),
        parse_int("durationTime").alias("durationTime"),
        parse_double("voteAverage").alias("voteAverage"),
        parse_int("voteCount").alias("voteCount"),
    )
    return typed.withColumnsRenamed(schemas.MOVIE_RENAMES)


def movie_key_groups(lines: DataFrame, with_bad_ids: bool = False) -> DataFrame:
    """One row per (file_date, movie_id) of valid lines.

    With ``with_bad_ids``, a batch's lines without a valid id make one more group,
    with a null id and not accepted.

    ``lines`` counts the raw lines, ``accepted`` is true when they all agree on the
    kept values and ``row`` holds those values. Null equals null in the
    comparison because struct ordering treats nested nulls as equal.
    """
    values = F.struct(*KEPT)
    valid = F.col("movie_id").isNotNull()
    return ((lines if with_bad_ids else lines.where(valid))
            .groupBy("file_date", "movie_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min(values).alias("lo"),
                 F.max(values).alias("hi"))
            .select("file_date", "movie_id", "lines",
                    (valid & F.col("lo").eqNullSafe(F.col("hi"))).alias("accepted"),
                    F.col("lo").alias("row")))


def _lineage(ingestion_ts: _dt.datetime | None, environment: str, file_date: Column) -> list[Column]:
    ts = F.lit(ingestion_ts) if ingestion_ts is not None else F.current_timestamp()
    return [ts.cast("timestamp").alias("ingestion_date"),
            F.lit(environment).cast("string").alias("environment"),
            file_date.alias("file_date")]


def silver_movies_from_groups(groups: DataFrame, ingestion_ts: _dt.datetime | None = None,
                              environment: str = "") -> DataFrame:
    """Accepted key groups as silver movie rows in table column order."""
    return (groups.where("accepted")
            .select(F.col("movie_id"), *[F.col("row")[c].alias(c) for c in KEPT],
                    *_lineage(ingestion_ts, environment, F.col("file_date"))))


def silver_movies(raw: DataFrame, ingestion_ts: _dt.datetime | None = None,
                  environment: str = "") -> DataFrame:
    """Silver movie rows of every batch in ``raw``: one per valid movie and batch."""
    return silver_movies_from_groups(movie_key_groups(parse_movie_lines(raw)),
                                     ingestion_ts, environment)


def movie_rejections(raw: DataFrame) -> DataFrame:
    """Rejected movie lines per batch, raw id text and reason, with line counts.

    'bad_id' lines have an id that does not parse; 'conflict' lines belong to a
    movie whose lines in the batch disagree. Null and empty id texts stay apart.
    """
    lines = parse_movie_lines(raw)
    bad = (lines.where(F.col("movie_id").isNull())
           .groupBy("file_date", "raw_movie_id").agg(F.count(F.lit(1)).alias("lines"))
           .withColumn("reason", F.lit("bad_id")))
    per_text = (lines.where(F.col("movie_id").isNotNull())
                .groupBy("file_date", "movie_id", "raw_movie_id")
                .agg(F.count(F.lit(1)).alias("lines")))
    rejected_keys = movie_key_groups(lines).where(~F.col("accepted")).select("file_date", "movie_id")
    conflict = (per_text.join(rejected_keys, ["file_date", "movie_id"], "left_semi")
                .groupBy("file_date", "raw_movie_id").agg(F.sum("lines").alias("lines"))
                .withColumn("reason", F.lit("conflict")))
    return (bad.unionByName(conflict)
            .select("file_date", F.col("raw_movie_id").alias("movieId"), "reason",
                    F.col("lines").cast("bigint").alias("lines")))


# ---------------------------------------------------------------- languages

def language_snapshots(language_raw: DataFrame) -> DataFrame:
    """Every snapshot as the full load would store it: language_id, language_name, file_date.

    Unparseable ids are dropped, identical lines count once and an id whose lines
    name it differently (null counting as a name) is dropped.
    """
    name = F.struct(F.col("language_name").alias("n"))
    return (language_raw
            .select("file_date", parse_int("languageId").alias("languageId"), "languageName")
            .withColumnsRenamed(schemas.LANGUAGE_RENAMES)
            .where(F.col("language_id").isNotNull())
            .groupBy("file_date", "language_id")
            .agg(F.min(name).alias("lo"), F.max(name).alias("hi"))
            .where(F.col("lo").eqNullSafe(F.col("hi")))
            .select("language_id", F.col("lo")["n"].alias("language_name"), "file_date"))


def language_rejections(language_raw: DataFrame, file_date: str) -> DataFrame:
    """Lines of one snapshot that the full load drops, with the reason."""
    lines = (language_raw.where(F.col("file_date") == file_date)
             .select("languageId", "languageName", parse_int("languageId").alias("language_id")))
    bad = (lines.where(F.col("language_id").isNull())
           .groupBy("languageId").agg(F.count(F.lit(1)).alias("lines"))
           .withColumn("reason", F.lit("bad_id")))
    kept = language_snapshots(language_raw.where(F.col("file_date") == file_date)).select("language_id")
    conflict = (lines.where(F.col("language_id").isNotNull())
                .join(kept, "language_id", "left_anti")
                .groupBy("languageId").agg(F.count(F.lit(1)).alias("lines"))
                .withColumn("reason", F.lit("conflict")))
    return bad.unionByName(conflict)


def silver_languages(language_raw: DataFrame, file_date: str,
                     ingestion_ts: _dt.datetime | None = None, environment: str = "") -> DataFrame:
    """The languages table after a full load of snapshot ``file_date``."""
    snap = language_snapshots(language_raw.where(F.col("file_date") == file_date))
    return snap.select("language_id", "language_name",
                       *_lineage(ingestion_ts, environment, F.lit(file_date)))


# ---------------------------------------------------------------- dimensions and links

def one_name_per_id(df: DataFrame, id_col: str, name_col: str, *extra_keys: str) -> DataFrame:
    """One row per id (and extra keys) with one of its names; null ids are dropped.

    When an id carries several names the greatest non-null one is kept, so the
    choice is the same on every run.
    """
    keys = [id_col, *extra_keys]
    return (df.where(F.col(id_col).isNotNull())
            .groupBy(*keys).agg(F.max(name_col).alias(name_col))
            .select(id_col, name_col, *extra_keys))


def silver_genres(genres: DataFrame) -> DataFrame:
    return one_name_per_id(genres, "genre_id", "genre_name")


def silver_countries(countries: DataFrame) -> DataFrame:
    return one_name_per_id(countries, "country_id", "country_name")


def silver_companies(companies: DataFrame) -> DataFrame:
    """One row per company and batch that delivered it."""
    return one_name_per_id(companies, "company_id", "company_name", "file_date")


def silver_links(links: DataFrame, id_col: str) -> DataFrame:
    """Distinct links with a non-null dimension id."""
    return (links.where(F.col(id_col).isNotNull())
            .select("movie_id", id_col, "file_date").distinct())


def link_rejections(links: DataFrame, id_col: str) -> DataFrame:
    """Per batch, link rows the load rejects because their dimension id is null."""
    return (links.where(F.col(id_col).isNull())
            .groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("reason", F.lit("null_id")))
