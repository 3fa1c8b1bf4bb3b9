"""Physical plans: no Python evaluation, broadcast lookups, pushed-down filters, pruned scans."""

from __future__ import annotations

import pytest

from sluice.plans import history, outcomes, rentals

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]

BATCH_QUERIES = [
    outcomes.snapshot_read, outcomes.outcomes_clean, outcomes.fct_outcomes, outcomes.sex_mode,
    outcomes.dim_animals, outcomes.dim_dates, outcomes.outcomes_by_month_type, outcomes.animal_current,
    outcomes.repeat_outcome_animals, outcomes.outcome_transitions, outcomes.time_between_outcomes,
    outcomes.outcome_type_monthly_trend, outcomes.adoption_share_by_animal_type, outcomes.outcomes_by_hour,
    outcomes.outcome_pivot_by_year, outcomes.outcomes_distinct_animals_approx, outcomes.animals_multi_dim_rows,
    
    
    rentals.rental_message_check, rentals.topic_partition_offsets, rentals.rental_repeat_payloads,
    rentals.report_location_demand, rentals.report_model_popularity, rentals.report_owner_popularity,
    rentals.report_customer_preferences, rentals.distinct_owners_by_state_approx, rentals.rate_quantiles_by_type,
    rentals.owner_fleet_sizes, rentals.top_models_by_state, rentals.fuel_mix_by_state,
    rentals.listing_density_grid, rentals.owner_state_spread,
    history.snapshot_changes, history.late_outcome_records, history.outcome_quality_report,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_plan(spark, sf_small, query):
    plan = plan_of(query(spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_snapshot_date_filter_reaches_scan(spark, sf_small):
    plan = plan_of(outcomes.snapshot_read(spark, sf_small, "2026-12-30"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in scan


def test_topic_scan_reads_only_value(spark, sf_small):
    plan = plan_of(rentals.owner_fleet_sizes(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary>" in scan


def test_top_k_is_not_a_global_sort(spark, sf_small):
    plan = plan_of(rentals.report_owner_popularity(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
