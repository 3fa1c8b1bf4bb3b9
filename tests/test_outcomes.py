"""Cleaning rules and the star schema on hand-built outcome rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators import outcomes as ops
from sluice.schemas import OUTCOME_COLUMNS
from sluice.sources.snapshots import MissingSnapshotError, apply_na_tokens, read_snapshot

# (animal_id, name, datetime, outcome_type, sex_upon_outcome); the other six
# columns are constant.  Invented rows for the test.
GOLDEN = [
    ("A1", "*Rex", "2023-03-12T02:30:00.000", "Adoption", "Neutered Male"),
    ("A1", "Rex", "2023-03-12T23:59:59.000", "Return to Owner", "Intact Male"),
    ("A1", "Rex", "2023-03-12T23:59:59.000", "Return to Owner", "Intact Male"),
    ("A2", "Mi*a*", "2024-02-29T00:00:00.000", "Transfer", "Spayed Female"),
    ("A2", "Mia", "2024-02-29T08:15:00.250", None, "Unknown"),
    ("A3", "*", "2024-12-30T12:00:00.000", "Lost", "Intact Female"),
    ("A4", None, None, "N/A", None),
]


def golden_raw(spark):
    rows = [
        (a, n, d, "2023-03", "2020-01-01T00:00:00.000", o, "Dog", s, "3 years", "Mix", "Black")
        for a, n, d, o, s in GOLDEN
    ]
    cols = ["animal_id", "name", "datetime", "monthyear", "date_of_birth", "outcome_type",
            "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return apply_na_tokens(df.select(*OUTCOME_COLUMNS))


@pytest.fixture(params=["UTC", "America/Denver"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_fact_rows(zoned):
    fct = ops.fct_outcomes(ops.clean_outcomes(golden_raw(zoned)))
    got = sorted(fct.collect(), key=lambda r: (r.animal_id, str(r.date_id), str(r.time)))
    assert [tuple(r) for r in got] == [
        ("A1", 20230312, "02:30:00", 2, True),
        ("A1", 20230312, "23:59:59", 5, False),
        ("A1", 20230312, "23:59:59", 5, False),
        ("A2", 20240229, "00:00:00", 4, True),
        ("A2", 20240229, "08:15:00.250000", None, None),
        ("A3", 20241230, "12:00:00", None, False),
        ("A4", None, None, None, None),
    ]


def test_dim_animals_imputes_before_dedup(zoned):
    dim = ops.dim_animals(ops.clean_outcomes(golden_raw(zoned)))
    got = sorted((r.animal_id, r.name, r.sex) for r in dim.collect())
    assert got == sorted([("A1", "Rex", "M"), ("A2", "Mia", "F"), ("A2", "Mia", "M"),
                          ("A3", "", "F"), ("A4", None, "M")], key=str)


def test_dim_dates_with_null_row(zoned):
    dates = ops.dim_dates(ops.clean_outcomes(golden_raw(zoned)))
    got = sorted((tuple(r) for r in dates.collect()), key=str)
    assert got == sorted([
        (20230312, dt.date(2023, 3, 12), 2023, 3, 12),
        (20240229, dt.date(2024, 2, 29), 2024, 2, 29),
        (20241230, dt.date(2024, 12, 30), 2024, 12, 30),
        (None, None, None, None, None),
    ], key=str)


def test_outcome_types_fixed(spark):
    types = {r.outcome_type_id: r.outcome_type for r in ops.dim_outcome_types(spark).collect()}
    assert len(types) == 11 and types[10] == "N/A" and types[1] == "Rto-Adopt" and types[11] == "Stolen"


def test_sex_mode_tie_goes_to_smallest(spark):
    clean = spark.createDataFrame([("M",), ("F",), (None,), ("M",), ("F",)], "sex string")
    assert ops.sex_mode(clean).first().mode_sex == "F"
    nulls = spark.createDataFrame([(None,), (None,)], "sex string")
    assert ops.sex_mode(nulls).first().mode_sex is None


def test_unlisted_labels(spark):
    raw = golden_raw(spark)
    clean = ops.clean_outcomes(raw.withColumn("sex_upon_outcome", F.lit("Neutered Female?")))
    row = clean.first()
    assert row.sex == "Neutered Female?" and row.is_fixed is None


def test_na_tokens_exact(spark):
    df = spark.createDataFrame([("N/A",), ("Null",), (" NA",), ("None",), ("",), ("nan",)], "name string")
    got = [r.name for r in apply_na_tokens(df, ["name"]).collect()]
    assert got == [None, "Null", " NA", None, None, None]


def test_missing_snapshot_raises(spark):
    snaps = spark.createDataFrame(
        [("A1", dt.date(2026, 12, 29))], "animal_id string, snapshot_date date"
    )
    with pytest.raises(MissingSnapshotError):
        read_snapshot(snaps, dt.date(2026, 12, 30))


def test_by_month_type_counts_every_fact(spark):
    clean = ops.clean_outcomes(golden_raw(spark))
    out = ops.outcomes_by_month_type(ops.fct_outcomes(clean), ops.dim_dates(clean), ops.dim_outcome_types(spark))
    got = {(r.year, r.month, r.outcome_type): r.outcomes for r in out.collect()}
    assert got[(2023, 3, "Return to Owner")] == 2
    assert got[(None, None, None)] == 1
    assert sum(got.values()) == 7


def test_age_in_days(spark):
    from sluice.functions.outcomes import age_in_days

    df = spark.createDataFrame([("2 years",), ("1 year",), ("5 months",), ("3 weeks",), ("1 day",), ("0 days",),
                                ("NULL",), (None,), ("two years",)], "a string")
    got = [r.d for r in df.select(age_in_days(F.col("a")).alias("d")).collect()]
    assert got == [730, 365, 150, 21, 1, 0, None, None, None]


def test_missing_outcome_fill_option(spark):
    raw = golden_raw(spark)
    default = {r.animal_id: r.outcome_type_id for r in ops.clean_outcomes(raw).where("animal_id = 'A4'").collect()}
    filled = {r.animal_id: r.outcome_type_id
              for r in ops.clean_outcomes(raw, fill_missing_outcome=True).where("animal_id = 'A4'").collect()}
    assert default == {"A4": None} and filled == {"A4": 10}


def test_strict_timestamps_raise(spark):
    raw = golden_raw(spark).withColumn("datetime", F.lit("not a time"))
    assert ops.clean_outcomes(raw).where("ts IS NOT NULL").count() == 0
    with pytest.raises(Exception):
        ops.clean_outcomes(raw, strict_ts=True).collect()
