"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from sluice.plans import history, outcomes, rentals

from .oracle import rows_of_spark

QUERIES = [
    outcomes.outcomes_clean, outcomes.dim_dates, outcomes.outcomes_by_hour, outcomes.time_between_outcomes,
    outcomes.outcome_type_monthly_trend, outcomes.animal_current, history.late_outcome_records,
    rentals.topic_partition_offsets,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_every_zone(spark, sf_small, query):
    results = []
    try:
        for zone in ["UTC", "America/Denver", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(rows_of_spark(query(spark, sf_small)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
