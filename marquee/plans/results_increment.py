"""Keep ``results_movie`` up to date batch by batch, without joining old batches again.

The table multiplies movie deliveries, country links, company links and company
deliveries, all over time. Rows that a batch brings therefore combine something
new with anything, old or new. They are found by the product rule: new movie-country
rows meet all company rows of their movies, and old movie-country rows meet only the new
company rows. Each term reads just the movies that the batch touches.

Rows are stored in one partition per batch that brought them, so adding a batch
leaves earlier rows in place and adding it again replaces its own rows by the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.tables import Lake
from marquee.plans import gold
from marquee.plans.model import Catalogue

TABLE = "results_movie_by_arrival"
ARRIVED = "arrived"
VALUES = ["year_release_date", "country_name", "company_name", "budget", "revenue"]


def _movie_countries(movies: DataFrame, links: DataFrame, countries: DataFrame) -> DataFrame:
    """``(movie_id, year, country name, budget, revenue, n)``: every movie row with every country link."""
    m = movies.select(F.col("movie_id").cast("bigint").alias("movie_id"), "year_release_date", "budget", "revenue")
    return (m.join(links.select("movie_id", "country_id"), "movie_id").join(countries.select("country_id", "country_name"), "country_id")
            .groupBy("movie_id", "year_release_date", "country_name", "budget", "revenue").agg(F.count(F.lit(1)).alias("n")))


def _movie_companies(links: DataFrame, companies: DataFrame) -> DataFrame:
    """``(movie_id, company_name, times)``: every company link with every delivery of the company."""
    names = companies.groupBy("company_id", "company_name").agg(F.count(F.lit(1)).alias("deliveries"))
    counted = links.groupBy("movie_id", "company_id").agg(F.count(F.lit(1)).alias("links"))
    return (counted.join(names, "company_id").groupBy("movie_id", "company_name")
            .agg(F.sum(F.col("links") * F.col("deliveries")).alias("times")))


def added_results(movies: DataFrame, country_links: DataFrame, countries: DataFrame, company_links: DataFrame,
                  companies: DataFrame, file_date: str) -> DataFrame:
    """Distinct ``results_movie`` rows that batch ``file_date`` adds, with ``added_rows``, how many copies of each."""
    def old(df: DataFrame) -> DataFrame:
        return df.where(F.col("file_date") < file_date)

    def new(df: DataFrame) -> DataFrame:
        return df.where(F.col("file_date") == file_date)

    def both(df: DataFrame) -> DataFrame:
        return df.where(F.col("file_date") <= file_date)

    def of(df: DataFrame, touched: DataFrame) -> DataFrame:
        return df.join(touched.select(F.col("movie_id").cast("bigint").alias("movie_id")).distinct(), "movie_id", "left_semi")

    new_countries = _movie_countries(new(movies), of(both(country_links), new(movies)), countries).unionByName(
        _movie_countries(of(old(movies), new(country_links)), new(country_links), countries))
    new_companies = _movie_companies(new(company_links), both(companies)).unionByName(
        _movie_companies(old(company_links), new(companies)))
    all_companies = _movie_companies(of(both(company_links), new_countries), both(companies))
    old_countries = _movie_countries(of(old(movies), new_companies), old(country_links), countries)
    added = new_countries.join(all_companies, "movie_id").unionByName(old_countries.join(new_companies, "movie_id"))
    return added.groupBy(VALUES).agg(F.sum(F.col("n") * F.col("times")).alias("added_rows"))


def results_movie_new_batch(spark: SparkSession, tables_dir: str, file_date: str = "2024-12-30",
                            lake: Lake | None = None) -> DataFrame:
    """Add the rows that one delivery batch brings to the stored results; return them with their number of copies.

    Without stored results, those of all deliveries before ``file_date`` are stored first.
    Later deliveries do not count.
    """
    lake = lake if lake is not None else Lake.fresh(spark)
    cat = Catalogue(spark, tables_dir, lake=lake)
    raw = cat.raw

    def before(df: DataFrame) -> DataFrame:
        return df.where(F.col("file_date") < file_date) if "file_date" in df.columns else df

    with lake.staged(cat.movies.select("movie_id", "file_date", "year_release_date", "budget", "revenue")) as movies:
        tables = [movies, raw.links("productions_countries"), raw.countries(), raw.links("movies_companies"),
                  raw.productions_companies()]
        if not lake.attached(TABLE, ARRIVED):
            lake.store_partition(gold.results_movie_rows(*map(before, tables)), TABLE, ARRIVED, "earlier",
                                 gold.RESULTS_ROWS_PER_GROUP)
        with lake.staged(added_results(*tables, file_date)) as added:
            lake.store_partition(added.select(*VALUES, _copies(F.col("added_rows"))).drop("copy"), TABLE, ARRIVED, file_date,
                                 gold.RESULTS_ROWS_PER_GROUP)
    return (lake.read(TABLE).where(F.col(ARRIVED) == file_date).groupBy(VALUES)
            .agg(F.count(F.lit(1)).alias("added_rows")))


def _copies(times: Column) -> Column:
    return F.explode(F.sequence(F.lit(1).cast("bigint"), times)).alias("copy")
