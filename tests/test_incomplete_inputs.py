"""Inputs that are cut off, split over files, or out of range never lose rows without an error."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sluice.functions.messages import decode_messages, reason_column
from sluice.operators import rental_reports
from sluice.plans import streams
from sluice.schemas import TOPIC
from sluice.session import read_table

PAGE = "fetch_id long, endpoint string, requested_at timestamp, request_offset long, page_limit int, order_by string, http_status int, body string"


def _pages(spark, work, requests):
    """Made-up landed responses: (day, offset, page size, status, body) in request order."""
    rows = [
        (i, "https://feed.example/a", dt.datetime(2026, 12, day, 15), offset, limit, "animal_id", status, body)
        for i, (day, offset, limit, status, body) in enumerate(requests)
    ]
    spark.createDataFrame(rows, PAGE).write.mode("overwrite").parquet(f"{work}/outcome_pages.parquet")
    return work


def _records(*ids):
    return json.dumps([{"animal_id": i, "datetime": "2026-12-01T10:00:00.000"} for i in ids])


def test_topic_table_of_several_files_is_streamed_whole(spark, sf_small, work):
    topic = read_table(spark, sf_small, "listing_topic")
    topic.repartition(5).write.parquet(f"{work}/listing_topic.parquet")
    for job in (streams.rental_consume, streams.stream_reject_counts, streams.topic_archive):
        split, single = job(spark, work), job(spark, sf_small)
        assert split.count() > 0
        assert split.exceptAll(single).isEmpty() and single.exceptAll(split).isEmpty()


def test_message_is_one_json_object(spark, sf_small):
    good = read_table(spark, sf_small, "listing_topic")
    value = next(r.value for r in decode_messages(good).where(reason_column().isNull()).limit(1).collect()).decode()
    repeated = value.replace("{", '{"rating": 4.0, ', 1)
    texts = {value + " \n": None, value + " xyz": "invalid_json", value * 2: "invalid_json", value + "}": "invalid_json",
             value + "," + value: "invalid_json", repeated: "invalid_json"}
    rows = [("t", 0, i, dt.datetime(2026, 12, 1), 0, None, bytearray(t.encode())) for i, t in enumerate(texts)]
    found = decode_messages(spark.createDataFrame(rows, TOPIC)).select("offset", reason_column().alias("r")).collect()
    assert {r.offset: r.r for r in found} == dict(enumerate(texts.values()))


def test_reports_with_no_trips_and_far_places(spark):
    rows = spark.createDataFrame(
        [("SUV", "Hybrid", 0, 4.0, 10.0, 1e12, 0.0, 1), ("SUV", "Hybrid", 0, 4.0, 30.0, -0.5, 7.2, 1)],
        "type string, fueltype string, rentertripstaken int, rating double, daily_rate double, latitude double, longitude double, owner_id long",
    )
    assert tuple(rental_reports.report_customer_preferences(rows).first()) == ("SUV", "Hybrid", 0, None, 4.0, 20.0)
    assert [tuple(r) for r in rental_reports.listing_density_grid(rows).collect()] == [(-1, 7, 1, 30.0, 1)]
