"""Approximate, sampled and graph queries checked against exact brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from marquee.plans import analytics
from marquee.plans.model import Catalogue
from tests.comparison import duckdb_rows


def test_approx_distinct_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.company_id: r.approx_movies
           for r in analytics.approx_distinct_movies_by_company(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT company_id, count(DISTINCT movie_id) FROM movies_companies "
                                   "WHERE company_id IS NOT NULL GROUP BY 1")
    assert set(got) == {k for k, _ in exact}
    for company, n in exact:
        if n <= 20:
            assert got[company] == n
        else:
            assert abs(got[company] - n) <= 0.05 * n


def test_budget_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cat = Catalogue(spark, folder)
    budgets = defaultdict(list)
    for r in (cat.current_genre_links().join(cat.current.select("movie_id", "budget"), "movie_id")
              .where("budget > 0").collect()):
        budgets[r.genre_id].append(r.budget)
    for r in analytics.approx_budget_quantiles_by_genre(spark, folder).collect():
        values = sorted(budgets[r.genre_id])
        n = len(values)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sample_rate_and_reproducibility(spark, data_root):
    folder = f"{data_root}/sf0.01"
    one = analytics.sample_movies_by_genre(spark, folder, seed=3)
    again = analytics.sample_movies_by_genre(spark, folder, seed=3)
    other = analytics.sample_movies_by_genre(spark, folder, seed=4)
    a = sorted(tuple(r) for r in one.collect())
    assert a == sorted(tuple(r) for r in again.collect())
    assert a != sorted(tuple(r) for r in other.collect())
    assert len(set((g, m) for g, m, _ in a)) == len(a)
    population = Catalogue(spark, folder).current_genre_links().groupBy("genre_id").count().collect()
    kept = defaultdict(int)
    for g, _, _ in a:
        kept[g] += 1
    for row in population:
        n = row["count"]
        assert abs(kept[row.genre_id] - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_components_match_union_find(spark, data_root):
    folder = f"{data_root}/sf0.01"
    links = Catalogue(spark, folder).current_company_links().collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_movie = defaultdict(list)
    for r in links:
        parent.setdefault(r.company_id, r.company_id)
        by_movie[r.movie_id].append(r.company_id)
    for companies in by_movie.values():
        for c in companies[1:]:
            ra, rb = find(companies[0]), find(c)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    expected = {c: (min(ms), len(ms)) for ms in members.values() for c in ms}
    got = {r.company_id: (r.component_id, r.component_size)
           for r in analytics.company_collaboration_components(spark, folder).collect()}
    assert got == expected


def test_percent_rank_within_matches_window(spark):
    """The distributed percent rank equals the window function, with a hot group and ties."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from marquee.operators.ranking import percent_rank_within

    rows = [(i, 1 if i % 3 else 2 + i % 5, float(i % 17)) for i in range(600)] + [(999, 42, 1.0)]
    df = spark.createDataFrame(rows, "id int, g int, v double")
    got = percent_rank_within(df, "g", "v", partitions=7).select("id", "percent_rank")
    want = df.withColumn("percent_rank", F.percent_rank().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(tuple(r) for r in got.collect()) == \
        sorted(tuple(r) for r in want.select("id", "percent_rank").collect())
