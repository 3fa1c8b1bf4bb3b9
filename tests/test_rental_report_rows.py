"""Rental reports against rows worked out by hand: NULL groups, ties and repeated rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sluice.operators import rental_reports as reports
from sluice.schemas import CAR_RENTAL_DATA

# Listings made up for the test: owner, state, city, make, model, trips, rate, latitude, longitude.
LISTINGS = [
    (1, "CA", "Fresno", "Kia", "Rio", 10, 40.0, 36.7, -119.8),
    (1, "CA", "Fresno", "Kia", "Rio", 10, 40.0, 36.7, -119.8),
    (1, "NV", "Reno", "Ford", "Focus", 5, 60.0, 39.5, -119.8),
    (2, "CA", "Fresno", "Ford", "Focus", 20, 50.0, 36.2, -119.1),
    (2, None, "Reno", "Kia", "Rio", None, None, None, -119.8),
    (3, "NV", None, "Audi", "A4", 5, 90.0, 1e12, -119.8),
    (None, "NV", "Reno", "Audi", "A3", 5, 80.0, 39.9, -119.2),
]


@pytest.fixture(scope="module")
def rows(spark):
    names = ["owner_id", "state", "city", "make", "model", "rentertripstaken", "daily_rate", "latitude", "longitude"]
    full = [tuple(dict(zip(names, x)).get(f.name) for f in CAR_RENTAL_DATA.fields) for x in LISTINGS]
    return spark.createDataFrame(full, CAR_RENTAL_DATA)


def values(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_fleet_sizes_leave_out_unknown_owners(rows):
    assert values(reports.owner_fleet_sizes(rows)) == {(3, 1, 3), (2, 1, 2), (1, 1, 1)}


def test_top_models_break_ties_by_name(rows):
    assert values(reports.top_models_by_state(rows, k=2)) == {
        ("CA", "Kia", "Rio", 2, 1), ("CA", "Ford", "Focus", 1, 2),
        ("NV", "Audi", "A3", 1, 1), ("NV", "Audi", "A4", 1, 2), (None, "Kia", "Rio", 1, 1),
    }


def test_only_known_states_count_for_the_spread(rows):
    assert values(reports.owner_state_spread(rows)) == {(1, 2, 2, 3)}


def test_density_leaves_out_places_without_a_cell(rows):
    assert values(reports.listing_density_grid(rows)) == {(36, -120, 3, 130 / 3, 2), (39, -120, 2, 70.0, 1)}


def test_fleet_suggestions_skip_models_listed_in_any_state(rows):
    known = rows.dropna(subset=["owner_id", "state"]).withColumnRenamed("rentertripstaken", "trips")
    assert values(reports.fleet_suggestions(known, k=1)) == {
        (1, "Audi", "A4", 5, 1), (2, "Kia", "Rio", 20, 1), (3, "Ford", "Focus", 5, 1),
    }


def test_fleet_suggestions_share_their_reads(spark):
    random.seed(7)
    owners, states, models = [None, 1, 1, 1, *range(1, 20)], ["CA", "NV", "TX", "", None], ["A", "B", "C", "D", "", None]
    listings = [(random.choice(owners), random.choice(states), random.choice("KL"), random.choice(models), random.randrange(4)) for _ in range(90)]
    listings += listings[:20]
    found = reports.fleet_suggestions(spark.createDataFrame(listings, "owner_id bigint, state string, make string, model string, trips bigint"))
    known, expected = [x for x in listings if None not in x], set()
    for owner in {x[0] for x in known}:
        active, own = {x[1] for x in known if x[0] == owner}, {x[2:4] for x in known if x[0] == owner}
        demand = Counter()
        for _, state, make, model, trips in known:
            if state in active and (make, model) not in own:
                demand[make, model] += trips
        best = sorted(demand, key=lambda m: (-demand[m], m))[:3]
        expected |= {(owner, *m, demand[m], i) for i, m in enumerate(best, 1)}
    assert values(found) == expected
    # The listings are read for the states of each owner and for the models of each owner.
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Scan ExistingRDD") == 2
