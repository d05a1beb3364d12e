"""Declared schemas of the bronze deliveries and the silver and gold tables."""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Delivered movie.csv: fourteen text fields in file order, then the batch.
MOVIE_CSV_FIELDS = ["movieId", "title", "budget", "homePage", "overview", "popularity",
                    "yearReleaseDate", "releaseDate", "revenue", "durationTime",
                    "movieStatus", "tagline", "voteAverage", "voteCount"]
MOVIE_RAW = _schema(*[(name, StringType()) for name in MOVIE_CSV_FIELDS + ["file_date"]])
MOVIE_CSV = _schema(*[(name, StringType()) for name in MOVIE_CSV_FIELDS])

# Delivered language.csv: three text fields, then the snapshot date.
LANGUAGE_CSV_FIELDS = ["languageId", "languageCode", "languageName"]
LANGUAGE_RAW = _schema(*[(name, StringType()) for name in LANGUAGE_CSV_FIELDS + ["file_date"]])
LANGUAGE_CSV = _schema(*[(name, StringType()) for name in LANGUAGE_CSV_FIELDS])

# Delivered dimension and link tables, already typed.
GENRES_RAW = _schema(("genre_id", LongType()), ("genre_name", StringType()))
COUNTRIES_RAW = _schema(("country_id", LongType()), ("country_name", StringType()))
COMPANIES_RAW = _schema(("company_id", LongType()), ("company_name", StringType()),
                        ("file_date", StringType()))


def link_schema(id_column: str) -> StructType:
    return _schema(("movie_id", LongType()), (id_column, LongType()), ("file_date", StringType()))


# Link tables and the dimension id each one points to.
LINK_TABLES = {
    "movies_languages": "language_id",
    "movies_genres": "genre_id",
    "productions_countries": "country_id",
    "movies_companies": "company_id",
}

# Typed movie fields kept by the silver load besides the id, in table order.
MOVIE_VALUE_COLUMNS = ["title", "budget", "popularity", "year_release_date", "release_date",
                       "revenue", "duration_time", "vote_average", "vote_count"]
# Delivered field names and their silver names.
LANGUAGE_RENAMES = {"languageId": "language_id", "languageName": "language_name"}
MOVIE_RENAMES = {
    "movieId": "movie_id",
    "yearReleaseDate": "year_release_date",
    "releaseDate": "release_date",
    "durationTime": "duration_time",
    "voteAverage": "vote_average",
    "voteCount": "vote_count",
}

LINEAGE = [("ingestion_date", TimestampType()), ("environment", StringType()),
           ("file_date", StringType())]

SILVER_MOVIES = _schema(
    ("movie_id", IntegerType()), ("title", StringType()), ("budget", DoubleType()),
    ("popularity", StringType()), ("year_release_date", IntegerType()),
    ("release_date", DateType()), ("revenue", DoubleType()), ("duration_time", IntegerType()),
    ("vote_average", DoubleType()), ("vote_count", IntegerType()), *LINEAGE)

SILVER_LANGUAGES = _schema(("language_id", IntegerType()), ("language_name", StringType()),
                           *LINEAGE)
SILVER_GENRES = _schema(("genre_id", LongType()), ("genre_name", StringType()))
SILVER_COUNTRIES = _schema(("country_id", LongType()), ("country_name", StringType()))
SILVER_COMPANIES = COMPANIES_RAW

GOLD_MOVIE_GENRE_LANGUAGE = _schema(
    ("movie_id", IntegerType()), ("language_id", IntegerType()), ("genre_id", LongType()),
    ("title", StringType()), ("duration_time", IntegerType()), ("vote_average", DoubleType()),
    ("release_date", DateType()), ("language_name", StringType()), ("genre_name", StringType()),
    ("created_date", StringType()))

GOLD_COUNTRY_PROD_COMPANY = _schema(
    ("movie_id", IntegerType()), ("country_id", LongType()), ("company_id", LongType()),
    ("title", StringType()), ("budget", DoubleType()), ("revenue", DoubleType()),
    ("release_date", DateType()), ("duration_time", IntegerType()),
    ("company_name", StringType()), ("country_name", StringType()),
    ("created_date", StringType()))

GOLD_RESULTS_MOVIE = _schema(
    ("year_release_date", IntegerType()), ("country_name", StringType()),
    ("company_name", StringType()), ("budget", DoubleType()), ("revenue", DoubleType()))

