"""Monthly forecasts and market segments."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans

from sluice.operators.forecast import forecast_outcomes
from sluice.operators.segments import PROFILE, assign_segments, fit_segments
from sluice.plans import outcomes, rentals


def test_forecast_follows_level_and_season(spark):
    # Made-up counts: 1000 a month, tripled each June; and a type seen once, five months before the forecast.
    months = [dt.date(y, m, 1) for y in range(2019, 2024) for m in range(1, 13)]
    rows = [("Cat", m, 3000 if m.month == 6 else 1000) for m in months] + [(None, dt.date(2023, 8, 1), 5)]
    monthly = spark.createDataFrame(rows, "animal_type string, month date, outcomes bigint")
    got = {(r.animal_type, r.month): r.forecast for r in forecast_outcomes(monthly, dt.date(2024, 1, 1)).collect()}
    assert len(got) == 24
    for month in range(1, 13):
        assert abs(got["Cat", dt.date(2024, month, 1)] - (3000 if month == 6 else 1000)) < 50
        assert 0.9 < got[None, dt.date(2024, month, 1)] < 1.2


def test_forecasts_are_compared_and_stored(spark, sf_mid, work):
    got = outcomes.outcomes_forecast(spark, sf_mid, work_dir=work).collect()
    clean = outcomes.outcomes_clean(spark, sf_mid)
    counts = {(r.animal_type, r.month): r.outcomes for r in outcomes.forecast.monthly_outcomes(clean).collect()}
    assert {r.month for r in got} == {dt.date(2025, 12, 1)} | {dt.date(2026, m, 1) for m in range(1, 12)}
    assert {r.animal_type for r in got} == {t for t, m in counts if m < dt.date(2025, 12, 1)}
    assert all(r.outcomes == counts.get((r.animal_type, r.month), 0) and r.forecast >= 0 for r in got)
    a_year_before = sum(abs(r.outcomes - counts.get((r.animal_type, r.month.replace(year=r.month.year - 1)), 0)) for r in got)
    assert sum(abs(r.outcomes - r.forecast) for r in got) < a_year_before
    ahead = spark.read.parquet(f"{work}/forecast")
    assert min(r.month for r in ahead.collect()) == dt.date(2026, 12, 1) and ahead.select("month").distinct().count() == 12


def _divide(points: np.ndarray, k: int, seed: int) -> float:
    """Squared distances left by plain k-means from random points."""
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)]
    for _ in range(60):
        own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
    return float(((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())


def test_segments_are_tight_and_stored(spark, sf_small, work):
    segments = {(r.partition, r.offset): r.segment for r in rentals.rental_segments(spark, sf_small, work_dir=work).collect()}
    rows = spark.read.parquet(f"{work}/rows")
    frame = rows.toPandas()
    values = frame[PROFILE].astype(float)
    points = ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()
    own = np.array([segments[key] for key in zip(frame["partition"], frame["offset"])]) - 1
    assert len(segments) == len(frame) and set(own) == set(range(6))
    centres = np.array([points[own == i].mean(axis=0) for i in range(6)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == own).mean() >= 0.99
    assert distances[np.arange(len(own)), own].sum() <= 1.05 * min(_divide(points, 6, seed) for seed in range(20))
    again = assign_segments(PipelineModel.load(f"{work}/model"), rows).collect()
    assert all(segments[r.partition, r.offset] == r.segment for r in again)
    assert sum(r.listings for r in spark.read.parquet(f"{work}/segments").collect()) == len(frame)


def test_starts_run_over_groups_of_close_profiles(spark, monkeypatch):
    # Made-up listings: four offers with small differences, 2500 of each.
    rows = spark.range(10000).selectExpr(
        "id % 4 + (id % 97) / 1e4 as rating", "cast(id % 4 * 10 as int) as rentertripstaken", "cast(id % 2 as int) as reviewcount",
        "50 + id % 4 + (id % 89) / 1e4 as daily_rate", "2020 as year",
    )
    fitted = []
    fit = KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, points: fitted.append(points.count()) or fit(self, points))
    model = fit_segments(rows, 2)
    assert max(fitted) <= 100
    sizes = assign_segments(model, rows).groupBy("segment", "rentertripstaken").count().collect()
    assert len(sizes) == 4 and {r.segment for r in sizes} == {1, 2} and {r["count"] for r in sizes} == {2500}


def test_small_differences_beside_large_ones_count(spark):
    # Made-up listings: two far apart offers, each in three close variants.
    rows = spark.range(6000).selectExpr(
        "id % 2 * 100.0 + id % 3 as rating", "1 as rentertripstaken", "1 as reviewcount", "id % 2 * 100.0 + id % 3 as daily_rate", "2020 as year",
    )
    assert assign_segments(fit_segments(rows, 6), rows).select("segment").distinct().count() == 6


def test_segments_of_one_repeated_listing(spark, sf_small, work):
    topic = rentals.listing_topic(spark, sf_small)
    first = rentals.rental_message_check(spark, sf_small).where("status = 'ok'").orderBy("partition", "offset").limit(1)
    same = topic.join(first.select("partition", "offset"), ["partition", "offset"]).select(*topic.columns)
    same.union(same).write.parquet(f"{work}/listing_topic.parquet")
    assert len({r.segment for r in rentals.rental_segments(spark, work).collect()}) == 1
