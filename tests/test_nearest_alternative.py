"""Nearest alternatives against comparing every pair of listings."""

from __future__ import annotations

import math
import random

from sluice.operators import nearest
from sluice.operators.nearest import EARTH_KM, nearest_alternatives

COLUMNS = "partition int, offset bigint, type string, owner_id bigint, latitude double, longitude double"


def _distance(a, b) -> float:
    lat, lat2, turn = math.radians(a[4]), math.radians(b[4]), math.radians(b[5] - a[5])
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin(turn / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1.0, math.sqrt(half)))


def _check(spark, places: list[tuple], **options) -> None:
    rows = [(0, i, *place) for i, place in enumerate(places)]
    taking_part = [r for r in rows if r[3] is not None and r[4] is not None and abs(r[4]) <= 90 and abs(r[5]) <= 180]
    got = nearest_alternatives(spark.createDataFrame(rows, COLUMNS), **options).collect()
    assert sorted(r.offset for r in got) == [r[1] for r in taking_part]
    for r in got:
        own = rows[r.offset]
        distances = [_distance(own, other) for other in taking_part if other[2] == own[2] and other[3] != own[3]]
        if not distances:
            assert (r.alt_partition, r.alt_offset, r.distance_km) == (None, None, None)
            continue
        other = rows[r.alt_offset]
        assert other[2] == own[2] and other[3] != own[3]
        assert abs(r.distance_km - min(distances)) < 1e-4 and abs(_distance(own, other) - r.distance_km) < 1e-4


def test_places_all_over_the_globe(spark):
    random.seed(3)
    spread = [(random.choice(["car", None]), random.randrange(9), random.uniform(-90, 90), random.uniform(-180, 180)) for _ in range(300)]
    edges = [
        ("van", 1, 10.0, 180.0), ("van", 2, 10.0, -180.0), ("van", 3, 10.0, 179.9),  # the same place twice, and one beside it
        ("suv", 1, 90.0, 20.0), ("suv", 2, 90.0, -70.0), ("suv", 2, -90.0, 0.0),  # the poles
        ("bus", 1, 5.0, 5.0), ("bus", 1, 6.0, 5.0),  # one owner only
        ("", 1, 0.0, 0.0), ("", 2, 0.0, 180.0), ("car", None, 0.0, 0.0), ("car", 1, None, 0.0), ("car", 1, 91.0, 0.0), ("car", 1, 0.0, 200.0),
    ]
    _check(spark, spread + edges + edges[:2])
    _check(spark, spread + edges + edges[:2], tile_places=20)


def test_one_owner_holds_a_crowded_city(spark):
    random.seed(4)
    city = [("car", 1, 40 + random.gauss(0, 0.01), -100 + random.gauss(0, 0.01)) for _ in range(300)]
    other_city = [("car", 2 + i % 3, 42 + random.gauss(0, 0.01), -100 + random.gauss(0, 0.01)) for i in range(300)]
    _check(spark, city + other_city + [("car", 1, 40.0, -100.0)] * 50)
    _check(spark, city + other_city + [("car", 1, 40.0, -100.0)] * 50, tile_places=50)


def test_few_places_are_searched_beyond_their_tile(spark, monkeypatch):
    random.seed(5)
    places = [(0, i, "car", i % 50, random.uniform(25, 49), random.uniform(-125, -67)) for i in range(20000)]
    searched = []
    search = nearest._search
    monkeypatch.setattr(nearest, "_search", lambda wanted, *rest: searched.append(wanted.count()) or search(wanted, *rest))
    got = nearest_alternatives(spark.createDataFrame(places, COLUMNS), tile_places=5000)
    assert got.where("distance_km is not null").count() == len(places)
    assert 0 < sum(searched) < len(places) / 5


def test_crowded_places_are_read_once_to_compare_them(spark):
    random.seed(6)
    cities = [(0, i, random.choice(["car", None]), 1 if i % 2 else 2 + i % 5, 40 + i % 2 + random.gauss(0, 0.01), -100 + random.gauss(0, 0.01)) for i in range(800)]
    listings = spark.createDataFrame(cities, COLUMNS)
    once = nearest_alternatives(listings, tile_places=50)
    # The stored places that are settled, those that are searched for, and those that they are compared with.
    scans = once._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count(" parquet")
    assert scans == 3
    repeated = nearest_alternatives(listings.union(listings), tile_places=50)
    assert sorted(repeated.collect()) == sorted(once.collect() * 2)


def test_no_listings(spark):
    assert nearest_alternatives(spark.createDataFrame([], COLUMNS)).collect() == []
