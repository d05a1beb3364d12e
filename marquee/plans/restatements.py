"""How each delivery moved every country's revenue.

A redelivered movie replaces its previous version, so what that version counted
is taken back on the day the new one arrives. Every version therefore counts
twice at most: once when it comes, and once, negatively, when the next one does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans import silver
from marquee.plans.model import Catalogue


def revenue_restatements(movies: DataFrame, country_links: DataFrame, countries: DataFrame) -> DataFrame:
    """Per delivery and country: revenue of new movies, net corrections of known ones, and the total so far."""
    deliveries = Window.partitionBy("movie_id").orderBy("file_date")  # at most one row per batch
    versions = movies.select(F.col("movie_id").cast("bigint").alias("movie_id"), "file_date",
                             F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                             (F.lag("file_date").over(deliveries).isNull()).alias("is_new"),
                             F.lead("file_date").over(deliveries).alias("replaced_on"))
    links = silver.silver_links(country_links, "country_id").join(countries.select("country_id"), "country_id", "left_semi")
    counted = versions.join(links, ["movie_id", "file_date"])
    arrival = F.struct("file_date", F.when(F.col("is_new"), F.col("revenue")).otherwise(0.0).alias("new"),
                       F.when(F.col("is_new"), 0.0).otherwise(F.col("revenue")).alias("corrected"))
    taken_back = F.struct(F.col("replaced_on").alias("file_date"), F.lit(0.0).alias("new"), (-F.col("revenue")).alias("corrected"))
    moves = counted.select("country_id", F.inline(F.array(arrival, taken_back))).where("file_date is not null")
    so_far = Window.partitionBy("country_id").orderBy("file_date")  # at most one row per batch
    return (moves.groupBy("file_date", "country_id")
            .agg(F.sum("new").alias("new_revenue"), F.sum("corrected").alias("corrected_revenue"))
            .withColumn("total_revenue", F.sum(F.col("new_revenue") + F.col("corrected_revenue")).over(so_far)))


def country_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain each country's revenue by delivery: new movies, corrections of known ones, and the running total."""
    cat = Catalogue(spark, tables_dir)
    return revenue_restatements(cat.movies, cat.links("productions_countries"), cat.countries)
