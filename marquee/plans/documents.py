"""The current catalogue as one nested record per movie, for search and applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.tables import Lake
from marquee.plans.model import Catalogue

DOCUMENTS_TABLE = "movie_documents"
PLAIN_COLUMNS = ["movie_id", "title", "year_release_date", "release_date", "budget", "revenue", "duration_time",
                 "vote_average", "vote_count", "file_date"]
_ENTRY = "array<struct<id:bigint,name:string>>"


def company_names(companies: DataFrame) -> DataFrame:
    """``(company_id, name)``: the first name, by code points, in the latest batch that delivers each company."""
    named = companies.where("company_id is not null").groupBy("company_id", "file_date").agg(F.min("company_name").alias("name"))
    return named.groupBy("company_id").agg(F.max(F.struct("file_date", "name")).getField("name").alias("name"))


def movie_documents(cat: Catalogue) -> DataFrame:
    """One record per current movie with its ordered lists of languages, genres, countries and companies.

    Links of all kinds meet in one aggregation by movie. An id with several names takes the
    first by code points, so publishing again gives the same records; movies without links keep empty lists.
    """
    def first_name(names: DataFrame, id_col: str, name_col: str) -> DataFrame:
        return names.groupBy(id_col).agg(F.min(name_col).alias("name"))

    kinds = {
        "languages": ("language_id", cat.current_language_links(),
                      cat.languages.select(F.col("language_id").cast("bigint").alias("language_id"),
                                           F.col("language_name").alias("name"))),
        "genres": ("genre_id", cat.current_genre_links(), first_name(cat.raw.genres(), "genre_id", "genre_name")),
        "countries": ("country_id", cat.current_country_links(),
                      first_name(cat.raw.countries(), "country_id", "country_name")),
        "companies": ("company_id", cat.current_company_links(), company_names(cat.raw.productions_companies())),
    }
    entries = None
    for kind, (id_col, links, names) in kinds.items():
        found = links.join(names, id_col).select("movie_id", F.lit(kind).alias("kind"),
                                                 F.struct(F.col(id_col).alias("id"), "name").alias("entry"))
        entries = found if entries is None else entries.unionByName(found)
    lists = entries.groupBy("movie_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("entry")))).alias(kind) for kind in kinds])
    return cat.current.select(PLAIN_COLUMNS).join(lists, "movie_id", "left").select(
        *PLAIN_COLUMNS, *[F.coalesce(F.col(kind), F.array()).cast(_ENTRY).alias(kind) for kind in kinds])


def current_movie_documents(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the current catalogue as nested records, replacing those published before; return them."""
    lake = lake if lake is not None else Lake.fresh(spark)
    return lake.overwrite(movie_documents(Catalogue(spark, tables_dir, lake=lake)), DOCUMENTS_TABLE)
