"""The command-line runner."""

from __future__ import annotations

from sluice.__main__ import main


def test_runs_a_job_to_parquet(spark, sf_small, work):
    main(["rentals.report_location_demand", sf_small, "k=3", "--output", f"{work}/out"])
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == 3 and [r["rank"] for r in out.orderBy("rank").collect()] == [1, 2, 3]
