"""Topic publishing, draining, resuming and running totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.functions.messages import car_rental_rows, decode_messages
from sluice.plans import streams
from sluice.session import read_table


def test_consume_matches_batch(spark, sf_small, work):
    streamed = streams.rental_consume(spark, sf_small, work_dir=f"{work}/c")
    batch = car_rental_rows(decode_messages(read_table(spark, sf_small, "listing_topic")))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streams.rental_consume(spark, sf_small, work_dir=f"{work}/c").count() == 0


def test_location_demand_stream_equals_batch(spark, sf_small, work):
    got = streams.stream_location_demand(spark, sf_small, work_dir=f"{work}/d")
    rows = car_rental_rows(decode_messages(read_table(spark, sf_small, "listing_topic")))
    want = rows.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("rentertripstaken"), F.lit(0)).cast("bigint").alias("total_trips"),
    )
    assert got.select("state", "city", "listings", "total_trips").exceptAll(want).count() == 0
    assert got.count() == want.count()
    again = streams.stream_location_demand(spark, sf_small, work_dir=f"{work}/d")
    assert again.exceptAll(got).count() == 0


def test_archive_exactly_once(spark, sf_small, work):
    a = streams.topic_archive(spark, sf_small, work_dir=f"{work}/a")
    b = streams.topic_archive(spark, sf_small, work_dir=f"{work}/a")
    n = read_table(spark, sf_small, "listing_topic").count()
    assert a.count() == b.count() == n
    assert b.select("partition", "offset").distinct().count() == n


def test_reject_counts_and_hourly(spark, sf_small, work):
    rej = {r.reason: r.messages for r in streams.stream_reject_counts(spark, sf_small, work_dir=f"{work}/r").collect()}
    decoded = decode_messages(read_table(spark, sf_small, "listing_topic"))
    want = {r.reason: r["count"] for r in decoded.groupBy(F.col("_checked.reason").alias("reason")).count().collect()
            if r.reason is not None}
    assert rej == want
    hourly = streams.topic_hourly_volume(spark, sf_small, work_dir=f"{work}/h")
    tot = hourly.agg(F.sum("messages"), F.sum("bad_messages")).first()
    assert tot[0] == read_table(spark, sf_small, "listing_topic").count()
    assert tot[1] == sum(want.values())


def test_consecutive_events_across_days(spark):
    import datetime as dt

    from sluice.operators.outcome_reports import consecutive_events

    def ts(d, h):
        return dt.datetime(2024, 1, d, h)

    # Invented events: A1 twice on day 1 (one repeated), once on day 3; A2 once.
    rows = [("A1", ts(1, 9), "Transfer", "Dog"), ("A1", ts(1, 9), None, "Dog"), ("A1", ts(1, 9), None, "Dog"),
            ("A1", ts(3, 8), "Adoption", "Dog"), ("A2", ts(2, 1), "Died", "Cat")]
    clean = spark.createDataFrame(rows, "animal_id string, ts timestamp_ntz, outcome_type string, animal_type string")
    got = sorted(((r.prev_type, r.outcome_type, r.prev_ts.day) for r in consecutive_events(clean).collect()), key=str)
    assert got == sorted([(None, "Transfer", 1), ("Transfer", "Adoption", 1)], key=str)


def test_hourly_volume_rerun_adds_nothing(spark, sf_small, work):
    first = streams.topic_hourly_volume(spark, sf_small, work_dir=f"{work}/hv")
    again = streams.topic_hourly_volume(spark, sf_small, work_dir=f"{work}/hv")
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
