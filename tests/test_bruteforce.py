"""Queries without specification SQL, checked against exact or brute-force versions."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.functions.messages import car_rental_rows, decode_messages
from sluice.plans import history, outcomes, rentals
from sluice.session import read_table


def within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2)


def test_distinct_owners_estimate(spark, sf_mid):
    got = {r.state: (r.listings, r.owners_est) for r in rentals.distinct_owners_by_state_approx(spark, sf_mid).collect()}
    exact = car_rental_rows(decode_messages(read_table(spark, sf_mid, "listing_topic"))).where(
        F.col("owner_id").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("owner_id").alias("d"))
    for r in exact.collect():
        listings, est = got[r.state]
        assert listings == r.n and within(est, r.d)


def test_distinct_animals_estimate(spark, sf_mid):
    got = {r.month: (r.outcomes, r.animals_est) for r in outcomes.outcomes_distinct_animals_approx(spark, sf_mid).collect()}
    clean = outcomes.outcomes_clean(spark, sf_mid).where(F.col("ts").isNotNull() & F.col("animal_id").isNotNull())
    exact = clean.groupBy(F.trunc(F.to_date("ts"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("animal_id").alias("d"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        n, est = got[r.m]
        assert n == r.n and within(est, r.d)


def test_rate_quantiles_ranks(spark, sf_mid):
    got = {r.type: r for r in rentals.rate_quantiles_by_type(spark, sf_mid).collect()}
    rows = car_rental_rows(decode_messages(read_table(spark, sf_mid, "listing_topic"))).where(
        F.col("daily_rate").isNotNull()).select("type", "daily_rate").collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r.type, []).append(r.daily_rate)
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t].n == n
        for q, v in [(0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_incremental_fact_adds_snapshot_changes(spark, sf_mid, work):
    fact = history.fct_outcomes_incremental(spark, sf_mid, work_dir=work)
    per_date = {r.snapshot_date: r["count"] for r in fact.groupBy("snapshot_date").count().collect()}
    dates = sorted(per_date)
    assert per_date[dates[0]] == outcomes.fct_outcomes(spark, sf_mid, dates[0]).count()
    for old, new in zip(dates, dates[1:]):
        added = history.snapshot_changes(spark, sf_mid, old, new).where("change = 'added'")
        assert per_date[new] == added.agg(F.sum("copies")).first()[0]


def test_upsert_equals_latest_snapshot_per_animal(spark, sf_mid, work):
    table = history.dim_animals_upsert(spark, sf_mid, work_dir=work)
    snaps = read_table(spark, sf_mid, "outcome_snapshots")
    dates = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    expected = {}
    for d in dates:
        for r in outcomes.animal_current(spark, sf_mid, d).collect():
            prev = expected.get(r.animal_id)
            expected[r.animal_id] = (r.name, r.dob, r.sex, r.animal_type, r.breed, r.color, r.last_ts,
                                     prev[7] if prev else d, d)
    got = {r.animal_id: tuple(r)[1:] for r in table.collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_position_against_each_market_sorted(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = car_rental_rows(decode_messages(rentals.listing_topic(spark, root)), "partition", "offset").where("daily_rate is not null").collect()
    markets = defaultdict(list)
    for r in rows:
        markets[r.type, r.city and r.city.strip(" ").lower()].append(r.daily_rate)
    want = []
    for r in rows:
        market = markets[r.type, r.city and r.city.strip(" ").lower()]
        cheaper = sum(rate < r.daily_rate for rate in market)
        want.append((r.partition, r.offset, r.daily_rate, len(market), statistics.median(market), cheaper / len(market)))
    assert sorted(tuple(r) for r in rentals.rental_price_position(spark, root).collect()) == sorted(want)
