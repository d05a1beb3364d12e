"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import marquee.__main__ as cli
from marquee.plans import gold, loads


def test_registry_lists_jobs():
    found = cli.jobs()
    assert found["ingest_movies"] is loads.ingest_movies
    assert found["gold_results_movie"] is gold.gold_results_movie
    assert len(found) >= 70


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = f"{scratch}/out"
    cli.main(["gold_country_prod_company", f"{data_root}/sf0.001", "--param",
              "file_date=2024-12-30", "--lake", f"{scratch}/lake", "--output", out])
    written = spark.read.parquet(out)
    direct = gold.gold_country_prod_company(spark, f"{data_root}/sf0.001", "2024-12-30")
    assert written.count() == direct.count() > 0
