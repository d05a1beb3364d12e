"""The delivered tables of one data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas

DECLARED = {
    "movie_raw": schemas.MOVIE_RAW,
    "language_raw": schemas.LANGUAGE_RAW,
    "genres": schemas.GENRES_RAW,
    "countries": schemas.COUNTRIES_RAW,
    "productions_companies": schemas.COMPANIES_RAW,
    **{name: schemas.link_schema(id_col) for name, id_col in schemas.LINK_TABLES.items()},
}


class RawTables:
    """Access to ``<folder>/<table>.parquet`` with a fixed schema per table.

    A declared schema means the reader never infers types and only the columns a
    query uses are read from the Parquet files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = DECLARED[name]
        return self.spark.read.schema(schema).parquet(self.path(name)).select(schema.fieldNames())

    def movie_raw(self) -> DataFrame:
        return self.read("movie_raw")

    def language_raw(self) -> DataFrame:
        return self.read("language_raw")

    def genres(self) -> DataFrame:
        return self.read("genres")

    def countries(self) -> DataFrame:
        return self.read("countries")

    def productions_companies(self) -> DataFrame:
        return self.read("productions_companies")

    def links(self, name: str) -> DataFrame:
        return self.read(name)
