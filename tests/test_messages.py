"""Listing message validation and flattening."""

from __future__ import annotations

import json

from sluice.functions.messages import car_rental_rows, decode_messages
from sluice.operators.topic import message_check, partition_offsets, repeat_payloads
from sluice.schemas import TOPIC

# A valid listing message, invented for the test.
VALID = {
    "fuelType": "Diesel", "rating": 4.4, "renterTripsTaken": 79, "reviewCount": 0,
    "location": {"city": "Miami", "country": "US", "state": "FL", "latitude": 30.5, "longitude": -100.25},
    "owner": {"owner_id": 10000},
    "vehicle": {"daily_rate": 225.0, "make": "Make1", "model": "500", "type": "Truck", "year": 2020},
    "airport_city": "Miami",
}


def variant(**changes):
    msg = json.loads(json.dumps(VALID))
    for path, value in changes.items():
        target = msg
        *parents, leaf = path.split("__")
        for p in parents:
            target = target[p]
        if value is KeyError:
            del target[leaf]
        else:
            target[leaf] = value
    return json.dumps(msg).encode()


# Payloads and their expected reasons; the broken ones (truncated, empty,
# invalid UTF-8, wrong types) are corrupted on purpose for the test.
CASES = [
    (VALID_BYTES := json.dumps(VALID).encode(), None),
    (VALID_BYTES, None),
    (variant(extra="x"), None),
    (variant(rating=None), None),
    (json.dumps(VALID, ensure_ascii=False).replace("Miami", "Miámi").encode(), None),
    (variant(rating=KeyError), "missing_key"),
    (variant(owner={}), "missing_key"),
    (variant(location=None), "missing_key"),
    (variant(vehicle=[1, 2]), "missing_key"),
    (json.dumps(VALID).encode()[:40], "invalid_json"),
    (b"", "invalid_json"),
    (None, "invalid_json"),
    (b"[1, 2]", "invalid_json"),
    (b'{"fuelType": "Di\xffsel"}', "invalid_utf8"),
    (variant(reviewCount="x"), "wrong_type"),
    (variant(rating="4.4"), "wrong_type"),
    (variant(vehicle__year=2020.5), "wrong_type"),
    (variant(renterTripsTaken=10**12), "wrong_type"),
    (variant(location__city=5), "wrong_type"),
]


def topic_of(spark, values):
    rows = [("t", 0, i, None, 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def test_reasons(spark):
    topic = topic_of(spark, [v for v, _ in CASES])
    got = {r.offset: (r.status, r.reason) for r in message_check(topic).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got[i] == (("ok", None) if reason is None else ("bad", reason)), (i, CASES[i])


def test_flat_rows_keep_text_and_nulls(spark):
    topic = topic_of(spark, [VALID_BYTES, variant(rating=None),
                             json.dumps(VALID).replace("Miami", "Mi\\u00e1mi").encode(),
                             json.dumps(VALID, ensure_ascii=False).replace("Miami", "Miámi").encode()])
    rows = car_rental_rows(decode_messages(topic)).collect()
    assert len(rows) == 4
    first = rows[0].asDict()
    assert first == {
        "fueltype": "Diesel", "rating": 4.4, "rentertripstaken": 79, "reviewcount": 0, "city": "Miami",
        "country": "US", "state": "FL", "latitude": 30.5, "longitude": -100.25, "owner_id": 10000,
        "daily_rate": 225.0, "make": "Make1", "model": "500", "type": "Truck", "year": 2020,
        "airport_city": "Miami",
    }
    assert rows[1].rating is None
    assert rows[2].city == rows[3].city == "Miámi"


def test_partition_offsets_late_and_gaps(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 12, 1)
    rows = [("t", 0, o, t0 + dt.timedelta(minutes=m), 0, None, b"{}")
            for o, m in [(0, 0), (1, 10), (2, 5), (3, 20), (5, 15), (6, 30)]]
    rows += [("t", 1, 0, t0, 0, None, b"{}")]
    topic = spark.createDataFrame(rows, TOPIC)
    # A block of two offsets forces late detection across blocks.
    got = {r.partition: r for r in partition_offsets(topic, block=2).collect()}
    assert got[0].messages == 6 and got[0].missing_offsets == 1 and got[0].late_messages == 2
    assert got[1].late_messages == 0 and got[1].min_offset == 0


def test_repeat_payloads(spark):
    topic = topic_of(spark, [b"a", b"b", b"a", b"", b"", None, None])
    topic = topic.union(spark.createDataFrame([("t", 3, 0, None, 0, None, b"a")], TOPIC))
    got = sorted(tuple(r) for r in repeat_payloads(topic).collect())
    assert got == [(0, 0, 3, 2), (0, 3, 2, 1)]
