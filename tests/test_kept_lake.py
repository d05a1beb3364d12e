"""Gold tables, reports and audits that build on a lake kept between runs."""

from __future__ import annotations

from marquee.operators.tables import Lake
from marquee.plans import gold, loads, pipeline, quality
from marquee.schemas import MOVIE_RAW
from tests.comparison import diff
from tests.fixtures import A, B, movie_line, write_catalogue


def test_deleted_batches_stay_deleted_and_reach_gold(spark, scratch):
    tables = write_catalogue(spark, f"{scratch}/tables")
    lake = Lake(spark, f"{scratch}/lake")
    loads.ingest_movies_all_batches(spark, tables, lake=lake)
    assert gold.gold_movie_genre_language(spark, tables, B, lake=lake).count() > 0
    reopened = Lake(spark, f"{scratch}/lake")
    loads.movie_batch_delete(spark, tables, A, lake=reopened)
    assert {r.file_date for r in loads.movie_batch_delete(spark, tables, B, lake=reopened).collect()} == set()
    assert gold.gold_country_prod_company_all_batches(spark, tables, lake=reopened).count() == 0


def test_withdrawal_equals_a_report_without_that_delivery(spark, scratch):
    tables = write_catalogue(spark, f"{scratch}/tables")
    lake = Lake(spark, f"{scratch}/lake")
    loads.ingest_movies_all_batches(spark, tables, lake=lake)
    gold.gold_movie_genre_language_all_batches(spark, tables, lake=lake)
    gold.gold_country_prod_company_all_batches(spark, tables, lake=lake)
    gold.gold_results_movie(spark, tables, lake=lake)
    # Only movie 1 of batch A is left. It links to US twice and to ES once, to North twice
    # (delivered twice) and to South once: 5 company rows for each country link.
    expected = [("US", 10, 1000.0, 3000.0), ("ES", 5, 500.0, 1500.0)]
    for _ in range(2):
        report = pipeline.movie_delivery_withdrawal(spark, tables, B, lake=lake)
        assert [tuple(r) for r in report.collect()] == expected
    assert {r[0] for r in lake.read(gold.MGL_TABLE).select("created_date").collect()} == {A}


def test_rejected_lines_meet_their_later_delivery(spark, scratch):
    lines = [(7, "One", "1", "1", "2010", A), (7, "Two", "1", "1", "2010", A), (7, "One", "1", "1", "2010", B),
             ("x8", "Bad", "1", "1", "2010", A), (None, "None", "1", "1", "2010", A)]
    rows = [(m[0] and str(m[0]), *movie_line(*m)[1:]) for m in lines]
    spark.createDataFrame(rows, MOVIE_RAW).write.parquet(f"{scratch}/movie_raw.parquet")
    got = [tuple(r) for r in quality.quarantine_redelivery_check(spark, scratch).collect()]
    assert not diff(got, [(A, "7", "conflict", 2, True, B), (A, "x8", "bad_id", 1, False, None),
                          (A, None, "bad_id", 1, False, None)])


def test_rejected_links_agree_with_the_link_profile(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.link_table, r.file_date): r.rejected_rows for r in quality.link_quarantine_report(spark, folder).collect()}
    profile = {(r.link_table, r.file_date): r.null_id_rows for r in quality.link_batch_profile(spark, folder).collect()}
    assert got and got == {key: n for key, n in profile.items() if n}
