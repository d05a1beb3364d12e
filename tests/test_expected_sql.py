"""Every deterministic query equals its DuckDB formulation over the same tables."""

from __future__ import annotations

import pytest

from marquee.plans.sql import available, expected_sql
from tests.comparison import diff, duckdb_rows
from tests.registry import query_function

# Queries whose output multiplies every link and delivery; checked on the smallest tables.
FAN_OUT = {"gold_results_movie", "refresh_results_movie", "results_movie_new_batch"}


@pytest.mark.parametrize("name", available())
def test_matches_expected_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.001" if name in FAN_OUT else f"{data_root}/odd"
    result = query_function(name)(spark, folder)
    rows = [tuple(r) for r in result.collect()]
    cols, expected = duckdb_rows(folder, expected_sql(name))
    assert result.columns == cols
    problem = diff(rows, expected)
    assert not problem, problem


def test_fan_out_reports_match_stored_rows(spark, data_root):
    """The factored country reports equal the reports over materialised rows."""
    from marquee.plans import reports
    from marquee.plans.gold import _results_rows
    from marquee.plans.model import Catalogue

    folder = f"{data_root}/odd"
    rows = _results_rows(Catalogue(spark, folder))
    for averages, years in [(False, None), (True, None), (True, (2010, 2015))]:
        direct = reports.country_report_from_results(rows, averages, years).collect()
        cat = Catalogue(spark, folder)
        factored = reports.country_report(cat.movies, cat.raw.links("productions_countries"),
                                          cat.raw.countries(), cat.raw.links("movies_companies"),
                                          cat.raw.productions_companies(), averages, years).collect()
        assert not diff([tuple(r) for r in factored], [tuple(r) for r in direct])
