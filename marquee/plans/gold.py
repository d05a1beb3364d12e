"""Silver to gold: denormalised tables for analysts.

* ``results_movie_genre_language`` - each batch's movies from 2000 on, expanded to
  every language and genre they link to in that batch;
* ``results_country_prod_company`` - each batch's movies from 2010 on, expanded to
  every production country and to every company delivered in that batch;
* ``results_movie`` - budget and revenue by year, country and company over all
  batches, with no batch alignment (rows multiply by every redelivery, link and
  company delivery, as the report it feeds expects).

The batch gold tables are keyed on their three ids plus ``created_date`` (the
batch date) and partitioned by it, so batches never replace each other and a
rerun changes nothing. All batches can be built in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.tables import Lake
from marquee.plans import silver
from marquee.plans.model import Catalogue
from marquee.session import new_work_folder

MGL_TABLE = "results_movie_genre_language"
MGL_KEY = ["movie_id", "language_id", "genre_id", "created_date"]
CPC_TABLE = "results_country_prod_company"
CPC_KEY = ["movie_id", "country_id", "company_id", "created_date"]
RESULTS_TABLE = "results_movie"
# Its rows repeat so often that they take less than a byte each; short row groups keep writing them cheap.
RESULTS_ROWS_PER_GROUP = 131_072


def _in_batches(df: DataFrame, batches: list[str] | None) -> DataFrame:
    return df if batches is None else df.where(F.col("file_date").isin(batches))


def _batch_links(links: DataFrame, id_col: str, batches: list[str] | None) -> DataFrame:
    return silver.silver_links(_in_batches(links, batches), id_col)


def _movie_join(movies: DataFrame, other: DataFrame) -> DataFrame:
    """Join on the movie and its batch; links carry 64-bit movie ids."""
    return movies.join(other, (F.col("movie_id").cast("bigint") == other["l_movie_id"])
                       & (movies["file_date"] == other["l_file_date"]))


def movie_genre_language_rows(movies: DataFrame, languages: DataFrame,
                              movies_languages: DataFrame, movies_genres: DataFrame,
                              genres: DataFrame, batches: list[str] | None = None,
                              min_year: int = 2000) -> DataFrame:
    """Gold rows of the movie-language-genre table for ``batches`` (all when None).

    ``languages`` and ``genres`` hold one name per id; link rows may repeat.
    """
    m = _in_batches(movies, batches).where(F.col("year_release_date") >= min_year)
    langs = (languages.select(
        F.col("language_id").cast("bigint").alias("_lid"),
        F.col("language_id").cast("int").alias("language_id"), "language_name"))
    ml = _batch_links(movies_languages, "language_id", batches)
    named_langs = (ml.join(langs, ml["language_id"] == langs["_lid"])
                   .select(F.col("movie_id").alias("l_movie_id"),
                           F.col("file_date").alias("l_file_date"),
                           langs["language_id"], "language_name"))
    mg = _batch_links(movies_genres, "genre_id", batches)
    named_genres = (mg.join(genres, "genre_id")
                    .select(F.col("movie_id").alias("g_movie_id"),
                            F.col("file_date").alias("g_file_date"), "genre_id", "genre_name"))
    with_langs = _movie_join(m, named_langs)
    out = with_langs.join(named_genres,
                          (F.col("movie_id").cast("bigint") == named_genres["g_movie_id"])
                          & (m["file_date"] == named_genres["g_file_date"]))
    return out.select("movie_id", "language_id", "genre_id", "title", "duration_time",
                      "vote_average", "release_date", "language_name", "genre_name",
                      m["file_date"].alias("created_date"))


def movie_country_company_rows(movies: DataFrame, productions_countries: DataFrame,
                               countries: DataFrame, movies_companies: DataFrame,
                               companies: DataFrame, batches: list[str] | None = None,
                               min_year: int | None = 2010) -> DataFrame:
    """Batch-aligned movie x country x company rows with every column either gold table needs.

    ``countries`` holds one name per id and ``companies`` one name per company and
    batch; a link only meets a company delivered in the link's own batch.
    """
    m = _in_batches(movies, batches)
    if min_year is not None:
        m = m.where(F.col("year_release_date") >= min_year)
    pc = _batch_links(productions_countries, "country_id", batches)
    named_countries = (pc.join(countries, "country_id")
                       .select(F.col("movie_id").alias("l_movie_id"),
                               F.col("file_date").alias("l_file_date"), "country_id",
                               "country_name"))
    mc = _batch_links(movies_companies, "company_id", batches)
    named_companies = (mc.join(_in_batches(companies, batches), ["company_id", "file_date"])
                       .select(F.col("movie_id").alias("c_movie_id"),
                               F.col("file_date").alias("c_file_date"), "company_id",
                               "company_name"))
    with_countries = _movie_join(m, named_countries)
    return with_countries.join(
        named_companies, (F.col("movie_id").cast("bigint") == named_companies["c_movie_id"])
        & (m["file_date"] == named_companies["c_file_date"])).select(
        "movie_id", m["file_date"].alias("file_date"), "country_id", "company_id", "title",
        "budget", "revenue", "release_date", "duration_time", "year_release_date",
        "company_name", "country_name")


def country_prod_company_rows(movies: DataFrame, productions_countries: DataFrame,
                              countries: DataFrame, movies_companies: DataFrame,
                              companies: DataFrame, batches: list[str] | None = None,
                              min_year: int = 2010) -> DataFrame:
    """Gold rows of the movie-country-company table for ``batches`` (all when None)."""
    rows = movie_country_company_rows(movies, productions_countries, countries,
                                      movies_companies, companies, batches, min_year)
    return rows.select(*schemas.GOLD_COUNTRY_PROD_COMPANY.fieldNames()[:-1],
                       F.col("file_date").alias("created_date"))


def results_movie_rows(movies: DataFrame, productions_countries: DataFrame, countries: DataFrame,
                       movies_companies: DataFrame, productions_companies: DataFrame) -> DataFrame:
    """Every combination of movie row, country link, country, company link and company delivery.

    Nothing is deduplicated and batches are not aligned; null ids never match.
    Equal (movie, company name) rows are counted instead of carried along, and
    repeated only after the last join, so multiplied rows are never shuffled.
    That join's few input bytes make very many rows, so its tasks are fixed in
    number; merged by size, they would leave most of the work to a few of them.
    """
    parts = int(movies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    m = movies.select(F.col("movie_id").cast("bigint").alias("movie_id"), "year_release_date",
                      "budget", "revenue")
    with_countries = (m.join(productions_countries.select("movie_id", "country_id"), "movie_id")
                      .join(countries.select("country_id", "country_name"),
                            "country_id"))
    links = movies_companies.groupBy("movie_id", "company_id").agg(F.count(F.lit(1)).alias("links"))
    names = productions_companies.groupBy("company_id", "company_name").agg(F.count(F.lit(1)).alias("deliveries"))
    company_names = (links.join(names, "company_id").groupBy("movie_id", "company_name")
                     .agg(F.sum(F.col("links") * F.col("deliveries")).alias("rows")))
    return (with_countries.repartition(parts, "movie_id").join(company_names.repartition(parts, "movie_id"), "movie_id")
            .select("year_release_date", "country_name", "company_name", "budget", "revenue",
                    F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")).alias("row")).drop("row"))


# ---------------------------------------------------------------- jobs

def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake if lake is not None else Lake.fresh(spark)


def genre_language_rows(cat: Catalogue, batches: list[str] | None = None) -> DataFrame:
    """Movie-language-genre rows of a catalogue for ``batches`` (all when None)."""
    return movie_genre_language_rows(cat.movies, cat.languages, cat.links("movies_languages"),
                                     cat.links("movies_genres"), cat.genres, batches)


def country_company_rows(cat: Catalogue, batches: list[str] | None = None) -> DataFrame:
    """Movie-country-company rows of a catalogue for ``batches`` (all when None)."""
    return country_prod_company_rows(cat.movies, cat.links("productions_countries"),
                                     cat.countries, cat.links("movies_companies"),
                                     cat.company_deliveries, batches)


def gold_movie_genre_language(spark: SparkSession, tables_dir: str,
                              file_date: str = "2024-12-30", lake: Lake | None = None) -> DataFrame:
    """Build and upsert one batch of the movie-language-genre table; return it, newest first."""
    lake = _lake(spark, lake)
    table = lake.upsert(genre_language_rows(Catalogue(spark, tables_dir, lake=lake), [file_date]), MGL_TABLE,
                        MGL_KEY, "created_date")
    return (table.where(F.col("created_date") == file_date)
            .orderBy(F.col("release_date").desc_nulls_last()))


def gold_movie_genre_language_all_batches(spark: SparkSession, tables_dir: str,
                                          lake: Lake | None = None) -> DataFrame:
    """Build the movie-language-genre table for every batch in one pass; return it."""
    lake = _lake(spark, lake)
    return lake.upsert(genre_language_rows(Catalogue(spark, tables_dir, lake=lake), None), MGL_TABLE, MGL_KEY,
                       "created_date")


def gold_country_prod_company(spark: SparkSession, tables_dir: str,
                              file_date: str = "2024-12-30", lake: Lake | None = None) -> DataFrame:
    """Build and upsert one batch of the movie-country-company table; return it by title."""
    lake = _lake(spark, lake)
    table = lake.upsert(country_company_rows(Catalogue(spark, tables_dir, lake=lake), [file_date]), CPC_TABLE,
                        CPC_KEY, "created_date")
    return (table.where(F.col("created_date") == file_date)
            .orderBy(F.col("title").asc_nulls_first()))


def gold_country_prod_company_all_batches(spark: SparkSession, tables_dir: str,
                                          lake: Lake | None = None) -> DataFrame:
    """Build the movie-country-company table for every batch in one pass; return it."""
    lake = _lake(spark, lake)
    return lake.upsert(country_company_rows(Catalogue(spark, tables_dir, lake=lake), None), CPC_TABLE, CPC_KEY,
                       "created_date")


def rebuild_movie_genre_language_batch(lake: Lake, rows: DataFrame, file_date: str) -> DataFrame:
    """Replace one batch's partition of the movie-language-genre table with ``rows``.

    Unlike the upsert, links withdrawn since the last build leave no stale rows.
    """
    lake.reload_partitions(rows, MGL_TABLE, MGL_KEY, "created_date", [file_date])
    return lake.read(MGL_TABLE).where(F.col("created_date") == file_date)


def rebuild_country_prod_company_batch(lake: Lake, rows: DataFrame, file_date: str) -> DataFrame:
    """Replace one batch's partition of the movie-country-company table with ``rows``; return the whole table."""
    return lake.reload_partitions(rows, CPC_TABLE, CPC_KEY, "created_date", [file_date])


def _results_rows(cat: Catalogue) -> DataFrame:
    raw = cat.raw
    return results_movie_rows(cat.movies, raw.links("productions_countries"), raw.countries(),
                              raw.links("movies_companies"), raw.productions_companies())


def gold_results_movie(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Create ``results_movie`` over all batches; fail if it already exists."""
    lake = _lake(spark, lake)
    return lake.create_as_select(_results_rows(Catalogue(spark, tables_dir, lake=lake)), RESULTS_TABLE, RESULTS_ROWS_PER_GROUP)


def refresh_results_movie(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Create or replace ``results_movie`` in full."""
    lake = _lake(spark, lake)
    return lake.overwrite(_results_rows(Catalogue(spark, tables_dir, lake=lake)), RESULTS_TABLE, RESULTS_ROWS_PER_GROUP)


def gold_results_movie_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial rows with each movie delivery joined only to its own batch's links."""
    cat = Catalogue(spark, tables_dir)
    rows = movie_country_company_rows(cat.movies, cat.links("productions_countries"),
                                      cat.countries, cat.links("movies_companies"),
                                      cat.company_deliveries, None, None)
    return rows.select("movie_id", "file_date", "country_id", "company_id", "year_release_date",
                       "country_name", "company_name", "budget", "revenue")


def export_gold_batch_files(spark: SparkSession, tables_dir: str, file_date: str = "2024-12-30",
                            export_root: str | None = None) -> DataFrame:
    """Write one batch of the movie-language-genre table to ``<export_root>/<file_date>``.

    Writing again replaces only that date's folder. Returns the rows read back.
    """
    root = (export_root or new_work_folder(spark, "exports")).rstrip("/")
    folder = f"{root}/{file_date}"
    rows = genre_language_rows(Catalogue(spark, tables_dir), [file_date])
    rows.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    return spark.read.schema(schemas.GOLD_MOVIE_GENRE_LANGUAGE).parquet(folder)
