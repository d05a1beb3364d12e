"""CSV deliveries: permissive reads bind by position; quoted text survives a round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from marquee import schemas
from marquee.operators.tables import Lake
from marquee.plans import loads
from marquee.sources import deliveries
from marquee.sources.deliveries import land_csv_deliveries, land_dated_files, read_csv_delivery, read_dated_files
from marquee.sources.raw import RawTables
from tests.comparison import diff

TYPED = StructType([StructField("k", IntegerType(), False), StructField("t", StringType()),
                    StructField("v", DoubleType()), StructField("d", DateType())])


def test_header_only_read_binds_by_position(spark, scratch):
    # Deliberately malformed lines, made up for this test.
    text = "w,x,y,z\n1,ok,1.5,2020-01-02\n,nokey,2,2020-01-02\n3,badnum,abc,2020-01-02\n4,short\n" \
           "5,long,1,2020-01-02,extra\n6,\"a,b\",1,2020-01-02\n2147483648,big,1,2020-01-02\n"
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write(text)
    got = [tuple(r) for r in spark.read.option("header", True).schema(TYPED).csv(path).collect()]
    day = dt.date(2020, 1, 2)
    assert got == [(1, "ok", 1.5, day), (None, "nokey", 2.0, day), (3, "badnum", None, day),
                   (4, "short", None, None), (5, "long", 1.0, day), (6, "a,b", 1.0, day),
                   (None, "big", 1.0, day)]


def test_delivery_round_trip_keeps_text(spark, scratch):
    # Made-up movie lines with quotes, commas, line breaks and edge spaces.
    values = [
        ("1", "  Spaced Title ", "100", None, 'He said "hi", then left', "1.000000", "2001",
         "2001-01-02", "5", "90", "Released", "a, b", "7,5", "3"),
        ("2", "Line\nbreak", None, "http://x.example", "multi\nline \"quoted\"", "2.5", "2002",
         "2002-2-3", "", None, None, "", "6.1", "4"),
        (None, "No id", "n/a", None, None, None, None, None, None, None, None, None, None, None),
    ]
    raw = spark.createDataFrame([v + ("2024-12-30",) for v in values], schemas.MOVIE_RAW)
    land_csv_deliveries(raw, f"{scratch}/movie")
    back = read_csv_delivery(spark, f"{scratch}/movie", schemas.MOVIE_CSV, batch="2024-12-30")
    got = sorted((tuple(r) for r in back.collect()), key=repr)

    def as_read(v):
        return None if v == "" else v

    want = sorted((tuple(as_read(x) for x in v) + ("2024-12-30",) for v in values), key=repr)
    assert got == want


def test_dated_files_load_like_the_delivered_table(spark, data_root, scratch):
    """Files alone give the silver tables of the backfill, with empty text as null; loading again changes nothing."""
    raw = RawTables(spark, f"{data_root}/odd")
    land_dated_files(raw.movie_raw(), scratch, "movie.csv")
    land_dated_files(raw.language_raw(), scratch, "language.csv")
    nulled = raw.movie_raw().select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in schemas.MOVIE_RAW.fieldNames()])
    expected = loads.load_movie_batches(Lake.fresh(spark), nulled).drop("ingestion_date")
    lake = Lake.fresh(spark)
    for _ in range(2):
        got = loads.load_dated_deliveries(spark, scratch, lake=lake).drop("ingestion_date")
        assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    languages = loads.ingest_languages(spark, f"{data_root}/odd")
    assert not diff([tuple(r) for r in lake.read("languages").drop("ingestion_date").collect()],
                    [tuple(r) for r in languages.drop("ingestion_date").collect()])
    with pytest.raises(FileExistsError):
        land_dated_files(raw.language_raw(), scratch, "language.csv")


def test_dated_files_keep_odd_text_and_split_large_deliveries(spark, scratch, monkeypatch):
    # Made-up texts with every character that CSV treats in its own way.
    monkeypatch.setattr(deliveries, "LINES_PER_FILE", 20)
    texts = ['"', '""', 'a"b', '\\', '\\"', 'a\\', ",", "a\nb", "a\r\nb", "\r", " x ", "\t", "#", "é🙂", "'", '",\n"', None, ""]
    rows = [(str(n), text, None, "2024-01-01") for n, text in enumerate(texts * 5)] + [("7", "late", "x", "2024-01-08")]
    schema = schemas.LANGUAGE_RAW
    land_dated_files(spark.createDataFrame(rows, schema), scratch, "language.csv")
    back = read_dated_files(spark, scratch, "language.csv", schemas.LANGUAGE_CSV)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(a, b or None, c, d) for a, b, c, d in rows], key=repr)
    assert back.where("file_date = '2024-01-01'").select("_metadata.file_name").distinct().count() > 2
    assert read_dated_files(spark, scratch, "language.csv", schemas.LANGUAGE_CSV, ["2024-01-08"]).count() == 1
