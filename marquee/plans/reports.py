"""Budget and revenue reports by country over the ``results_movie`` rows.

``results_movie`` multiplies each movie row by its country links and by every
delivery of every company it links to. The reports below return exactly the
sums and counts of those rows without producing them: each movie's rows are
summed once, weighted by how many country rows (per country name) and company
rows it meets. The input shrinks from the product of the fan-outs to the size of
the link tables, and the hot company that is delivered in every batch costs one
pre-aggregated row per map task.

``country_report_from_results`` computes the same reports from stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.model import Catalogue


def _average(total: str, count: str) -> Column:
    """Mean rounded half up to two places; null when nothing was averaged."""
    return F.when(F.col(count) > 0, F.col(total) / F.col(count)).cast("decimal(18,2)")


def _finish(grouped: DataFrame, with_averages: bool) -> DataFrame:
    cols = [F.col("country_name"), F.col("total_movie").cast("bigint"), F.col("total_budget")]
    if with_averages:
        cols.append(_average("total_budget", "budget_count").alias("avg_budget"))
    cols.append(F.col("total_revenue"))
    if with_averages:
        cols.append(_average("total_revenue", "revenue_count").alias("avg_revenue"))
    return grouped.select(*cols).orderBy(F.col("total_revenue").desc_nulls_last())


def country_report(movies: DataFrame, productions_countries: DataFrame, countries: DataFrame,
                   movies_companies: DataFrame, productions_companies: DataFrame,
                   with_averages: bool, years: tuple[int, int] | None = None) -> DataFrame:
    """Country report over the implied ``results_movie`` rows, in factored form."""
    m = movies
    if years is not None:
        m = m.where(F.col("year_release_date").between(*years))
    per_movie = (m.groupBy(F.col("movie_id").cast("bigint").alias("movie_id"))
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum("budget").alias("budget_sum"), F.count("budget").alias("budget_n"),
                      F.sum("revenue").alias("revenue_sum"), F.count("revenue").alias("revenue_n")))
    deliveries = (productions_companies.where(F.col("company_id").isNotNull())
                  .groupBy("company_id").agg(F.count(F.lit(1)).alias("deliveries")))
    company_weight = (movies_companies.select("movie_id", "company_id").join(deliveries, "company_id")
                      .groupBy("movie_id").agg(F.sum("deliveries").alias("company_weight")))
    country_weight = (productions_countries.select("movie_id", "country_id")
                      .join(countries.select("country_id", "country_name"),
                            "country_id")
                      .groupBy("movie_id", "country_name")
                      .agg(F.count(F.lit(1)).alias("country_weight")))
    weighted = (per_movie.join(company_weight, "movie_id").join(country_weight, "movie_id")
                .withColumn("w", F.col("company_weight") * F.col("country_weight")))
    grouped = weighted.groupBy("country_name").agg(
        F.sum(F.when(F.col("country_name").isNotNull(), F.col("rows") * F.col("w"))
              .otherwise(0)).alias("total_movie"),
        F.sum(F.col("budget_sum") * F.col("w")).alias("total_budget"),
        F.sum(F.col("budget_n") * F.col("w")).alias("budget_count"),
        F.sum(F.col("revenue_sum") * F.col("w")).alias("total_revenue"),
        F.sum(F.col("revenue_n") * F.col("w")).alias("revenue_count"))
    return _finish(grouped, with_averages)


def country_report_from_results(results_movie: DataFrame, with_averages: bool,
                                years: tuple[int, int] | None = None) -> DataFrame:
    """The same report computed directly from stored ``results_movie`` rows."""
    rows = results_movie
    if years is not None:
        rows = rows.where(F.col("year_release_date").between(*years))
    grouped = rows.groupBy("country_name").agg(
        F.count("country_name").alias("total_movie"),
        F.sum("budget").alias("total_budget"), F.count("budget").alias("budget_count"),
        F.sum("revenue").alias("total_revenue"), F.count("revenue").alias("revenue_count"))
    return _finish(grouped, with_averages)


def _report(spark: SparkSession, tables_dir: str, with_averages: bool,
            years: tuple[int, int] | None) -> DataFrame:
    cat = Catalogue(spark, tables_dir)
    raw = cat.raw
    return country_report(cat.movies, raw.links("productions_countries"), raw.countries(),
                          raw.links("movies_companies"), raw.productions_companies(),
                          with_averages, years)


def country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total budget and total revenue per country, highest revenue first."""
    return _report(spark, tables_dir, False, None)


def country_totals_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country totals with rounded average budget and revenue."""
    return _report(spark, tables_dir, True, None)


def country_totals_year_range(spark: SparkSession, tables_dir: str, first_year: int = 2010,
                              last_year: int = 2015) -> DataFrame:
    """Country totals and averages for movies released between two years, inclusive."""
    return _report(spark, tables_dir, True, (first_year, last_year))
