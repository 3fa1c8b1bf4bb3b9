"""The trips model, repaired messages, histories that grow, and reports on a loaded table."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from sluice.functions.messages import decode_messages, rejected_rows
from sluice.operators import trips_model
from sluice.operators.repair import repair_messages
from sluice.operators.validity import snapshot_on
from sluice.plans import history, rentals, streams
from sluice.schemas import OUTCOME_COLUMNS
from sluice.session import read_table


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_predicted_trips_beat_the_mean(spark, sf_mid, work):
    got = rentals.rental_trips_model(spark, sf_mid, work).collect()
    assert len(got) >= 1000 and all(math.isfinite(r.predicted_trips) for r in got)
    learned = [r[0] for r in spark.read.parquet(f"{work}/rows").where("offset % 5 != 0").select("rentertripstaken").collect()]
    mean = sum(learned) / len(learned)
    assert sum((r.trips - r.predicted_trips) ** 2 for r in got) <= 0.85 * sum((r.trips - mean) ** 2 for r in got)
    assert abs(sum(r.share for r in spark.read.parquet(f"{work}/influence").collect()) - 1) < 1e-6


def test_trips_are_learned_from_one_number_per_attribute(spark, sf_small):
    model = trips_model.fit_trips(rentals.car_rental_data(spark, sf_small).dropna(subset=[trips_model.TARGET]), trees=2)
    assert model.stages[-1].numFeatures == len(trips_model.TEXTS + trips_model.NUMBERS) == len(trips_model.influence(model))


def test_repair_of_single_messages(spark):
    # Messages made up for the test.
    cases = [
        ("missing_key", {"rating": 4.5}, {"rating": 4.5}),
        ("wrong_type", {"rating": " 4.5 ", "vehicle": {"year": "2020"}, "owner": None}, {"rating": 4.5, "year": 2020}),
        ("wrong_type", {"rating": "x", "airport_city": "Miami"}, None),
        ("wrong_type", {"reviewCount": "79.0"}, None),
        ("wrong_type", {"reviewCount": 7.5}, None),
        ("wrong_type", {"fuelType": 3}, None),
        ("missing_key", {"rating": 4, "location": []}, None),
        ("missing_key", {"rating": 4, "location": {}}, {"rating": 4.0}),
        ("missing_key", {"rating": None}, None),
        ("missing_key", {}, None),
        ("invalid_json", {"rating": 4.5}, None),
    ]
    rows = [(0, i, reason, bytearray(json.dumps(m).encode())) for i, (reason, m, _) in enumerate(cases)]
    got = repair_messages(spark.createDataFrame(rows, "partition int, offset bigint, reason string, value binary")).collect()
    for r in got:
        want = cases[r.offset][2]
        values = {k: v for k, v in r.asDict().items() if k not in ("partition", "offset", "reason", "repaired") and v is not None}
        assert (r.repaired, values) == (want is not None, want or {}), r


def test_replay_adds_repaired_rows_once(spark, sf_small, work):
    first = streams.rental_quarantine_replay(spark, sf_small, work).collect()
    bad = rejected_rows(decode_messages(rentals.listing_topic(spark, sf_small)), "partition", "offset")
    again = streams.rental_quarantine_replay(spark, sf_small, work)
    assert sorted(map(str, again.collect())) == sorted(map(str, first)) and same(again.select("partition", "offset", "reason"), bad)
    loaded = spark.read.parquet(f"{work}/car_rental_data").count()
    assert loaded == rentals.car_rental_data(spark, sf_small).count() + sum(r.repaired for r in first)


def test_snapshots_can_be_rebuilt_and_dates_added_later(spark, sf_small, work):
    table = read_table(spark, sf_small, "outcome_snapshots")
    days = sorted(r[0] for r in table.select("snapshot_date").distinct().collect())
    table.where(F.col("snapshot_date") < days[-1]).write.parquet(f"{work}/early/outcome_snapshots.parquet")
    history.snapshot_history(spark, f"{work}/early", f"{work}/history")
    grown = history.snapshot_history(spark, sf_small, f"{work}/history")
    assert same(grown, history.snapshot_history(spark, sf_small))
    assert same(grown, history.snapshot_history(spark, sf_small, f"{work}/history"))
    for day in days:
        assert same(snapshot_on(grown, day), table.where(F.col("snapshot_date") == day).select(*OUTCOME_COLUMNS))


def test_reports_read_a_loaded_table(spark, sf_small, work):
    rentals.car_rental_data(spark, sf_small).write.parquet(f"{work}/car_rental_data.parquet")
    assert same(rentals.owner_fleet_sizes(spark, work), rentals.owner_fleet_sizes(spark, sf_small))
