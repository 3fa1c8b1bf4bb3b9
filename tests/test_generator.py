"""Properties of generated rental listings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators.generator import adjusted_daily_rate, adjusted_trips, generate_listings
from sluice.session import read_table


def test_rate_and_trips_rules(spark):
    rows = [("Miami", "Truck", 100.0, 53), ("miami", "Truck", 100.0, 53),
            ("Chicago", "Sedan", 30.25, 200), ("Fernhollow", "Coupe", 100.0, 50)]
    df = spark.createDataFrame(rows, "city string, type string, base double, trips int")
    got = df.select(adjusted_daily_rate(F.col("base"), F.col("type"), F.col("city")).alias("r"),
                    adjusted_trips(F.col("trips"), F.col("city")).alias("t")).collect()
    assert [(r.r, r.t) for r in got] == [(225.0, 79), (150.0, 53), (45.375, 300), (100.0, 50)]


@pytest.fixture(scope="module")
def generated(spark, sf_small):
    df = generate_listings(spark, 102_545, read_table(spark, sf_small, "city_states"),
                           read_table(spark, sf_small, "make_models"), seed=7)
    return df.cache()


def shares(df, col):
    n = df.count()
    return {r[col]: r["count"] / n for r in df.groupBy(col).count().collect()}


def test_category_frequencies(generated):
    fuel = shares(generated, "fuelType")
    for k, w in {"Hybrid": .09, "Gasoline": .45, "Electric": .16, "Diesel": .30}.items():
        assert abs(fuel[k] - w) < 0.01
    types = shares(generated, "type")
    for k, w in {"Van": .10, "Truck": .15, "SUV": .30, "Sedan": .30, "Minivan": .15}.items():
        assert abs(types[k] - w) < 0.01
    cities = shares(generated, "city")
    for c in ["Los Angeles", "New York City", "Chicago", "Houston", "Miami"]:
        assert abs(cities[c] - 0.06) < 0.01


def test_ranges_and_ids(generated, spark, sf_small):
    s = generated.agg(
        F.avg("rating").alias("mean_rating"), F.min("rating").alias("lo_r"), F.max("rating").alias("hi_r"),
        F.min("daily_rate").alias("lo_rate"), F.max("daily_rate").alias("hi_rate"),
        F.count_distinct("owner_id").alias("owners"), F.min("owner_id").alias("lo_id"),
        F.max("owner_id").alias("hi_id"), F.count(F.lit(1)).alias("n"),
        F.min("year").alias("lo_y"), F.max("year").alias("hi_y"),
    ).first()
    assert abs(s.mean_rating - 4.245) < 0.01 and s.lo_r >= 3.0 and s.hi_r <= 5.0
    assert s.lo_rate >= 30.0 and s.hi_rate <= 3375.0
    assert s.owners == s.n == 102_545 and s.lo_id >= 10_000 and s.hi_id <= 999_999
    assert (s.lo_y, s.hi_y) == (2000, 2023)
    majors = generated.where(F.col("city").isin("Los Angeles", "Miami"))
    t = majors.agg(F.min("renterTripsTaken"), F.max("renterTripsTaken")).first()
    assert t[0] >= 75 and t[1] <= 300
    others = generated.where(~F.col("city").isin("Los Angeles", "New York City", "Chicago", "Houston", "Miami"))
    t = others.agg(F.min("renterTripsTaken"), F.max("renterTripsTaken")).first()
    assert t[0] >= 50 and t[1] <= 200
    cat = read_table(spark, sf_small, "make_models").select("make", F.explode("models").alias("model"))
    assert generated.join(cat, ["make", "model"], "left_anti").count() == 0
    assert generated.where((F.col("Country") != "US") | (F.col("airport_city") != F.col("city"))).count() == 0


def test_same_rows_under_any_partitioning(spark, sf_small):
    cs, mm = read_table(spark, sf_small, "city_states"), read_table(spark, sf_small, "make_models")
    a = generate_listings(spark, 5000, cs, mm, seed=3, num_partitions=3)
    b = generate_listings(spark, 5000, cs, mm, seed=3, num_partitions=7)
    assert a.exceptAll(b).count() == 0


def test_too_many_rows(spark, sf_small):
    cs, mm = read_table(spark, sf_small, "city_states"), read_table(spark, sf_small, "make_models")
    with pytest.raises(ValueError):
        generate_listings(spark, 100, cs, mm, owner_id_range=(1, 50))
