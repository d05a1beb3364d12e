"""Gold tables and country reports on a hand-sized catalogue with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marquee.operators.tables import Lake
from marquee.plans import gold, reports
from tests.comparison import row_groups
from tests.fixtures import B, write_catalogue


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    return write_catalogue(spark, str(tmp_path_factory.mktemp("golden")))


def test_movie_genre_language_batch(spark, catalogue, scratch):
    lake = Lake(spark, scratch)
    got = gold.gold_movie_genre_language(spark, catalogue, B, lake=lake)
    keys = sorted((r.movie_id, r.language_id, r.genre_id) for r in got.collect())
    assert keys == [(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 2, 2), (2, 1, 2), (4, 2, 1)]
    dates = [r.release_date for r in got.collect()]
    assert dates == sorted(dates, reverse=True)
    again = gold.gold_movie_genre_language(spark, catalogue, B, lake=lake)
    assert again.count() == 6


def test_country_prod_company_batch(spark, catalogue, scratch):
    got = gold.gold_country_prod_company(spark, catalogue, B, lake=Lake(spark, scratch))
    keys = sorted((r.movie_id, r.country_id, r.company_id) for r in got.collect())
    assert keys == [(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 2, 2), (3, 3, 2)]


def test_results_movie_fan_out(spark, catalogue, scratch):
    lake = Lake(spark, scratch)
    rows = gold.gold_results_movie(spark, catalogue, lake=lake)
    assert rows.count() == 33
    with pytest.raises(FileExistsError):
        gold.gold_results_movie(spark, catalogue, lake=lake)
    assert gold.refresh_results_movie(spark, catalogue, lake=lake).count() == 33


@pytest.mark.parametrize("create", [gold.gold_results_movie, gold.refresh_results_movie])
def test_results_movie_is_stored_in_short_row_groups(spark, catalogue, scratch, monkeypatch, create):
    monkeypatch.setattr(gold, "RESULTS_ROWS_PER_GROUP", 5)
    lake = Lake(spark, scratch)
    for store in (create, gold.refresh_results_movie):
        store(spark, catalogue, lake=lake)
        groups = row_groups(lake.path(gold.RESULTS_TABLE))
        assert sum(groups) == 33 and max(groups) == 5


def test_country_reports(spark, catalogue):
    avg = {r.country_name: tuple(r)[1:] for r in reports.country_totals_avg(spark, catalogue).collect()}
    assert avg["US"] == (21, 2100.0, Decimal("100.00"), 6310.0, Decimal("300.48"))
    assert avg["ES"] == (11, 1100.0, Decimal("100.00"), 3150.0, Decimal("315.00"))
    assert avg[None] == (0, None, None, 70.0, Decimal("70.00"))
    ranged = reports.country_totals_year_range(spark, catalogue).collect()
    assert [tuple(r) for r in ranged] == [
        ("US", 20, 2100.0, Decimal("105.00"), 6300.0, Decimal("315.00")),
        ("ES", 11, 1100.0, Decimal("100.00"), 3150.0, Decimal("315.00"))]
    totals = reports.country_totals(spark, catalogue).collect()
    assert [r.country_name for r in totals] == ["US", "ES", None]


def test_weekly_batch_run_is_repeatable(spark, catalogue, scratch):
    from marquee.plans import pipeline

    lake = Lake(spark, f"{scratch}/lake")
    bronze = f"{scratch}/bronze"
    first = {r.table_name: r.rows for r in
             pipeline.weekly_batch_run(spark, catalogue, B, lake=lake).collect()}
    assert first[gold.MGL_TABLE] == 6
    assert first[gold.CPC_TABLE] == 5
    assert first["movies"] == 7
    from marquee.sources.raw import RawTables
    raw = RawTables(spark, catalogue)
    pipeline.land_batch(raw, bronze, B, pipeline.language_snapshot_for(raw, B))
    pipeline.run_weekly_batch(lake, raw, bronze, B, pipeline.language_snapshot_for(raw, B))
    again = {r.table_name: r.rows for r in pipeline.batch_audit(lake, B).collect()}
    assert again == first


def test_movie_loads_keep_batch_counts(spark, catalogue, scratch):
    from marquee.plans import loads

    lake = Lake(spark, scratch)
    loads.ingest_movies_all_batches(spark, catalogue, lake=lake)
    counts = {r.file_date: r.row_count for r in lake.read(loads.COUNTS_TABLE).collect()}
    assert counts == {"2024-12-16": 1, B: 7}
    loads.movie_batch_delete(spark, catalogue, file_date=B, lake=lake)
    counts = {r.file_date: r.row_count for r in lake.read(loads.COUNTS_TABLE).collect()}
    assert counts == {"2024-12-16": 1}
