"""Late links, restated revenue, nested records, corrections, increments and layouts on hand-sized tables."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from marquee.operators.tables import Lake
from marquee.plans import gold, loads, storage
from marquee.plans.analytics import country_distinct_movie_totals
from marquee.plans.corrections import correct_movie_delivery
from marquee.plans.documents import current_movie_documents
from marquee.plans.late_links import gold_late_link_backfill
from marquee.plans.model import Catalogue
from marquee.plans.restatements import country_revenue_restatements
from marquee.plans.results_increment import TABLE, VALUES, results_movie_new_batch
from marquee.sources.raw import DECLARED, RawTables
from tests.comparison import diff, row_groups
from tests.fixtures import A, B, movie_line, write_catalogue

C = "2025-01-06"


def rows(df):
    return [tuple(r) for r in df.collect()]


def write(spark, folder, **tables):
    """Write the catalogue's tables, with ``tables`` in place of its own."""
    write_catalogue(spark, folder)
    for name, data in tables.items():
        spark.createDataFrame(data, DECLARED[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_late_links_join_the_latest_earlier_delivery(spark, scratch):
    movies = [movie_line(1, "One", "1", "1", "2001", A), movie_line(1, "One again", "1", "1", "2001", B),
              movie_line(2, "Two", "1", "1", "2001", A), movie_line(3, "Late", "1", "1", "2001", C)]
    folder = write(spark, f"{scratch}/tables", movie_raw=movies,
                   movies_languages=[(1, 1, A), (1, 1, B), (2, 1, A), (1, 2, C), (1, 2, C), (3, 1, B), (2, None, B)],
                   movies_genres=[(1, 1, A), (1, 1, B), (2, 2, B)])
    lake = Lake(spark, f"{scratch}/lake")
    before = set(rows(gold.gold_movie_genre_language_all_batches(spark, folder, lake=lake)))
    for _ in range(2):
        got = rows(gold_late_link_backfill(spark, folder, lake=lake))
        assert before <= set(got)
        # Movie 1's second language came after B; movie 2's only genre came after A; movie 3 came after its link.
        assert sorted((r[0], r[1], r[2], r[-1]) for r in got) == [(1, 1, 1, A), (1, 1, 1, B), (1, 2, 1, B), (2, 1, 2, A)]


def test_restatements_take_back_replaced_rows(spark, scratch):
    movies = [movie_line(1, "One", "1", "100", "2001", A), movie_line(1, "One", "1", "130", "2001", B),
              movie_line(2, "Two", "1", None, "2001", B), movie_line(1, "One", "1", "130", "2001", C)]
    folder = write(spark, scratch, movie_raw=movies,
                   productions_countries=[(1, 1, A), (1, 1, A), (1, 1, B), (1, 2, B), (2, 2, B), (1, 2, C), (1, 9, C)])
    assert sorted(rows(country_revenue_restatements(spark, folder))) == [
        (A, 1, 100.0, 0.0, 100.0), (B, 1, 0.0, 30.0, 130.0), (B, 2, 0.0, 130.0, 130.0),
        (C, 1, 0.0, -130.0, 0.0), (C, 2, 0.0, 0.0, 130.0)]


def test_restatements_end_at_the_current_totals(spark, data_root):
    folder = f"{data_root}/odd"
    last = (country_revenue_restatements(spark, folder).groupBy("country_id")
            .agg(F.max_by("total_revenue", "file_date")).collect())
    current = {r.country_id: r.total_revenue or 0 for r in country_distinct_movie_totals(spark, folder).collect()}
    assert last and all(total == pytest.approx(current.get(country, 0)) for country, total in last)


def test_documents_order_entries_and_choose_names(spark, scratch):
    folder = write(spark, f"{scratch}/tables", genres=[(1, "b"), (1, "Z"), (1, None), (2, None)],
                   productions_companies=[(1, "Aa", A), (1, "North", B), (1, "Nord", B), (2, None, B), (3, "West", A)])
    lake = Lake(spark, f"{scratch}/lake")
    for _ in range(2):
        got = {r.movie_id: r for r in current_movie_documents(spark, folder, lake=lake).collect()}
    assert rows_of(got[1].genres) == [(1, "Z"), (2, None)]
    assert rows_of(got[1].companies) == [(1, "Nord"), (2, None)] and rows_of(got[1].countries) == [(1, "US"), (2, "ES")]
    assert rows_of(got[2].companies) == [(3, "West")] and got[7].languages == got[7].companies == []
    assert len(got) == 7 and got[1].file_date == B


def rows_of(entries):
    return [tuple(x) for x in entries]


def test_correction_touches_only_changed_movies(spark, scratch):
    folder = write_catalogue(spark, f"{scratch}/tables")
    lake, cat = Lake(spark, f"{scratch}/lake"), Catalogue(spark, folder)
    loads.ingest_movies_all_batches(spark, folder, lake=lake)
    right = rows(lake.read("movies").where(F.col("file_date") == B).drop("ingestion_date"))
    # The stored delivery lacked movie 2, and had another year for movie 1 and another budget for movie 3.
    wrong = (lake.read("movies").where((F.col("file_date") == B) & (F.col("movie_id") != 2))
             .withColumn("year_release_date", F.when(F.col("movie_id") == 5, 2005).otherwise(F.col("year_release_date")))
             .withColumn("budget", F.when(F.col("movie_id") == 3, 1.0).otherwise(F.col("budget"))))
    lake.reload_partitions(wrong, "movies", loads.MOVIE_KEY, "file_date", [B])
    gold.gold_movie_genre_language_all_batches(spark, folder, lake=lake)
    gold.gold_country_prod_company_all_batches(spark, folder, lake=lake)
    corrected = loads.silver.silver_movies(cat.raw.movie_raw().where(F.col("file_date") == B))
    assert sorted(rows(correct_movie_delivery(lake, cat, corrected))) == [
        (1, "unchanged", 4, 4), (2, "inserted", 1, 0), (3, "changed", 0, 1), (4, "unchanged", 1, 0),
        (5, "changed", 0, 0), (6, "unchanged", 0, 0), (7, "unchanged", 0, 0)]
    assert not diff(rows(lake.read("movies").where(F.col("file_date") == B).drop("ingestion_date")), right)
    full = Lake(spark, f"{scratch}/full")
    assert not diff(rows(lake.read(gold.MGL_TABLE)), rows(gold.gold_movie_genre_language_all_batches(spark, folder, lake=full)))
    assert not diff(rows(lake.read(gold.CPC_TABLE)), rows(gold.gold_country_prod_company_all_batches(spark, folder, lake=full)))
    assert {r[1] for r in rows(correct_movie_delivery(lake, cat, corrected))} == {"unchanged"}


def test_results_grow_by_exactly_the_new_rows(spark, scratch):
    folder = write_catalogue(spark, f"{scratch}/tables")
    lake = Lake(spark, f"{scratch}/lake")
    full = Counter(rows(gold.gold_results_movie(spark, folder)))
    for _ in range(2):
        added = {r[:5]: r[5] for r in rows(results_movie_new_batch(spark, folder, B, lake=lake))}
        stored = Counter(rows(lake.read(TABLE).select(VALUES)))
        assert stored == full
        # Before B there was movie 1 with one country, one company and one delivery of it.
        assert stored - Counter(added) == Counter({(2010, "US", "North", 100.0, 300.0): 1})


def test_added_results_are_stored_in_short_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(gold, "RESULTS_ROWS_PER_GROUP", 5)
    folder = write_catalogue(spark, f"{scratch}/tables")
    lake = Lake(spark, f"{scratch}/lake")
    results_movie_new_batch(spark, folder, B, lake=lake)
    groups = row_groups(lake.path(TABLE))
    assert sum(groups) == 33 and max(groups) == 5


def test_gold_files_are_stored_in_order(spark, data_root, scratch):
    lake = Lake(spark, scratch, rows_per_file=40)
    for _ in range(2):
        got = storage.gold_sorted_storage(spark, f"{data_root}/odd", lake=lake).collect()
    full = {gold.MGL_TABLE: gold.gold_movie_genre_language_all_batches, gold.CPC_TABLE: gold.gold_country_prod_company_all_batches}
    for table, build in full.items():
        expected = rows(build(spark, f"{data_root}/odd"))
        assert not diff(rows(lake.read(table)), expected)
        batches = {}
        for r in got:
            if r.gold_table == table:
                batches.setdefault(r.created_date, {})[r.position] = r.sort_value
        assert sum(map(len, batches.values())) == len(expected)
        for values in batches.values():
            assert sorted(values) == list(range(1, len(values) + 1))
            stored = [values[n] for n in sorted(values)]
            newest_first = table == gold.MGL_TABLE
            assert stored == sorted(stored, key=lambda v: (v or "").encode(), reverse=newest_first)
        files = lake.read(table).select("created_date", "_metadata.file_name").distinct().groupBy("created_date").count()
        assert files.agg(F.max("count")).first()[0] > 1


def test_aligned_tables_join_without_a_shuffle(spark, data_root, scratch):
    lake = Lake(spark, scratch)
    for _ in range(2):
        got = rows(storage.movie_aligned_silver_tables(spark, f"{data_root}/odd", lake=lake, parts=3))
        assert len({r[0] for r in got}) == len(got) and {r[1] for r in got} == {0, 1, 2}
    raw = RawTables(spark, f"{data_root}/odd")
    genres = loads.silver.silver_links(raw.links("movies_genres"), "genre_id").count()
    assert sum(r[4] for r in got) == genres and sum(r[2] for r in got) == lake.read(storage.aligned("movies")).count()
    cat = Catalogue(spark, f"{data_root}/odd")
    expected = gold.genre_language_rows(cat)
    with joining_only_by_merge(spark), storage.joining_parts(spark):
        built = storage.genre_language_rows_from_parts(lake, cat)
        plan = built._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Exchange hashpartitioning\([^)]*movie_id", plan)
        assert re.search(r"Exchange hashpartitioning\([^)]*movie_id", expected._jdf.queryExecution().executedPlan().toString())
        assert not diff(rows(built), rows(expected))


@contextmanager
def joining_only_by_merge(spark):
    """Small test tables would be broadcast; the dimensions still are, by their own size."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "2k")
    yield
    spark.conf.set(name, before)
