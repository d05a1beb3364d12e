"""Corrected movie deliveries: what they change, and the gold rows that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.tables import Lake
from marquee.plans import gold, loads
from marquee.plans.model import Catalogue

REPORT_TABLE = "movie_corrections"
LOAD_COLUMNS = ("ingestion_date", "environment")


def _refresh(lake: Lake, table: str, key: list[str], rows: DataFrame, affected: DataFrame, batches: list[str]) -> None:
    """Replace the gold rows of ``affected`` movies in ``batches`` by ``rows``; other movies keep theirs."""
    if lake.attached(table, "created_date"):
        kept = (lake.read(table).where(F.col("created_date").isin(batches))
                .join(affected, ["movie_id", "created_date"], "left_anti"))
        rows = kept.unionByName(rows)
    lake.reload_partitions(rows, table, key, "created_date", batches)


def correct_movie_delivery(lake: Lake, cat: Catalogue, corrected: DataFrame) -> DataFrame:
    """Upsert ``corrected`` silver rows and bring both gold tables up to date for the movies they change.

    Returns one row per corrected movie: 'inserted', 'changed' or 'unchanged', and its rows
    in each gold table afterwards. Gold rows that no longer hold go; unchanged movies are
    not joined again, and batches outside the correction are not touched. The same correction
    again reports only unchanged movies.
    """
    with lake.staged(corrected) as rows, lake.staged(
            lake.key_changes(rows, "movies", loads.MOVIE_KEY, "file_date", LOAD_COLUMNS)) as changes:
        batches = [r[0] for r in rows.select("file_date").distinct().collect()]
        lake.upsert(rows, "movies", loads.MOVIE_KEY, "file_date")
        loads.record_batch_counts(lake, batches)
        affected = changes.where("change <> 'unchanged'").select("movie_id", "file_date")
        if not affected.isEmpty():
            movies = rows.join(affected, loads.MOVIE_KEY, "left_semi")
            gone = affected.withColumnRenamed("file_date", "created_date")
            _refresh(lake, gold.MGL_TABLE, gold.MGL_KEY, gold.movie_genre_language_rows(
                movies, cat.languages, cat.links("movies_languages"), cat.links("movies_genres"), cat.genres, batches),
                gone, batches)
            _refresh(lake, gold.CPC_TABLE, gold.CPC_KEY, gold.country_prod_company_rows(
                movies, cat.links("productions_countries"), cat.countries, cat.links("movies_companies"),
                cat.company_deliveries, batches), gone, batches)
        report = changes.withColumnRenamed("file_date", "created_date")
        for table, name in ((gold.MGL_TABLE, "genre_language_rows"), (gold.CPC_TABLE, "country_company_rows")):
            if lake.attached(table, "created_date"):
                counts = (lake.read(table).where(F.col("created_date").isin(batches))
                          .groupBy("movie_id", "created_date").agg(F.count(F.lit(1)).alias(name)))
                report = report.join(counts, ["movie_id", "created_date"], "left")
            else:
                report = report.withColumn(name, F.lit(0).cast("bigint"))
        report = report.fillna(0, ["genre_language_rows", "country_company_rows"])
        return lake.overwrite(report.select("movie_id", "change", "genre_language_rows", "country_company_rows"), REPORT_TABLE)
