"""A hand-sized catalogue written as delivered tables, for golden tests.

Two batches: A (2024-12-16) and B (2024-12-30). The rows are made up for the
tests and exercise redelivery, fan-out, year bounds, orphan and null ids.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from marquee.sources.raw import DECLARED

A, B = "2024-12-16", "2024-12-30"

# movie_id, title, budget, revenue, year, batch
MOVIES = [
    (1, "Alpha", "100", "300", "2010", A),
    (1, "Alpha", "110", "330", "2010", B),
    (2, "beta", "50", None, "2015", B),
    (3, "Gamma", None, "70", "2016", B),
    (4, "Dawn", "0", "10", "2000", B),
    (5, "Old", "20", "40", "1999", B),
    (6, "NoYear", "5", "5", None, B),
    (7, "Orphan", "9", "9", "2012", B),
]

LINKS = {
    "movies_languages": [(1, 1, A), (1, 1, B), (1, 2, B), (2, 1, B), (3, 9, B), (4, 2, B),
                         (5, 1, B), (6, 1, B)],
    "movies_genres": [(1, 1, A), (1, 1, B), (1, 2, B), (2, 2, B), (3, 1, B), (4, 1, B),
                      (5, 1, B), (6, 1, B)],
    "productions_countries": [(1, 1, A), (1, 1, B), (1, 2, B), (2, 2, B), (3, 3, B), (4, 1, B)],
    "movies_companies": [(1, 1, A), (1, 1, B), (1, 2, B), (2, 3, B), (3, 2, B), (4, 2, B)],
}


def movie_line(movie_id, title, budget, revenue, year, batch):
    release = f"{year}-01-01" if year else None
    return (str(movie_id), title, budget, None, "an overview", "1.000000", year, release, revenue,
            "100", "Released", None, "6.5", "10", batch)


def write_catalogue(spark: SparkSession, folder: str) -> str:
    tables = {
        "movie_raw": [movie_line(*m) for m in MOVIES],
        "language_raw": [("1", "en", "English", A), ("2", "es", "Spanish", A)],
        "genres": [(1, "Action"), (2, "Drama")],
        "countries": [(1, "US"), (2, "ES"), (3, None)],
        "productions_companies": [(1, "North", A), (3, "West", A), (1, "North", B),
                                  (2, "South", B)],
        **LINKS,
    }
    for name, data in tables.items():
        spark.createDataFrame(data, DECLARED[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder
