"""Market segments of similar listings.

Listings are compared by their standardised profile: each attribute minus its
mean, divided by its standard deviation.  K-means first runs from several starts over
groups of close profiles, each weighing as much as its listings.  The tightest division
is then settled over all listings, which takes few more passes.  Scaling and centres form
one Spark ML model, so a stored model assigns new listings as it did the first ones.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE = ["rating", "rentertripstaken", "reviewcount", "daily_rate", "year"]
STARTS = 3
#: A run ends when no centre moves further, in standard deviations.
SETTLED = 5e-3
STEPS = 100
#: Width of a group of close profiles in each attribute, in standard deviations.  It is narrowed until
#: the squared distances within groups are at most this share of those to the centres.
CLOSE, WITHIN = 0.5, 0.05


def fit_segments(rows: DataFrame, k: int = 6, seed: int = 7) -> PipelineModel:
    """Learn ``k`` segments (two or more) from car_rental_data columns; ``rows`` must not be empty."""
    found = rows.agg(*[f(F.col(c).cast("double")).alias(f"{c}_{f.__name__}") for c in PROFILE for f in (F.avg, F.stddev_pop)]).first()
    scaled = ", ".join(_scaled(c, found[f"{c}_avg"], found[f"{c}_stddev_pop"]) for c in PROFILE)
    profile = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_scaled" for c in PROFILE], outputCol="profile"),
    ]).fit(rows)
    columns = [f"{c}_scaled" for c in PROFILE]
    points = profile.transform(rows).select(*columns).cache()
    try:
        for narrowed in range(12):
            best, within = _start(points, profile.stages[-1], CLOSE / 4**narrowed, k, seed)
            if within <= WITHIN * best.summary.trainingCost:
                break
        centres = _settle(points, [c.tolist() for c in best.clusterCenters()])
    finally:
        points.unpersist()
    # Fitted to nothing but the centres, the model has just these.
    only = profile.stages[-1].transform(points.sparkSession.createDataFrame(centres, ", ".join(f"{c} double" for c in columns)))
    model = KMeans(solver="row", featuresCol="profile", predictionCol="cluster", k=k, initMode="random", maxIter=1).fit(only)
    return PipelineModel([*profile.stages, model])


def _start(points: DataFrame, assembler: VectorAssembler, width: float, k: int, seed: int) -> tuple[KMeansModel, float]:
    """The tightest division of the groups of this width, and the squared distances within the groups."""
    columns = points.columns
    groups = assembler.transform(points.groupBy(*[F.floor(F.col(c) / width).alias(f"{c}_group") for c in columns]).agg(
        F.count(F.lit(1)).cast("double").alias("listings"), *[F.avg(c).alias(c) for c in columns],
        sum(F.var_pop(c) for c in columns).alias("variance"),
    )).select("profile", "listings", "variance").coalesce(points.sparkSession.sparkContext.defaultParallelism).cache()
    try:
        within = groups.agg(F.sum(F.col("variance") * F.col("listings"))).first()[0]
        means = KMeans(solver="row", featuresCol="profile", weightCol="listings", k=k, maxIter=STEPS, tol=SETTLED, initSteps=4)
        # Each run is a chain of short jobs, so they share the cluster.
        with ThreadPool(STARTS) as pool:
            run = inheritable_thread_target(points.sparkSession)(lambda i: means.copy({means.seed: seed + i}).fit(groups))
            starts = pool.map(run, range(STARTS))
        return min(starts, key=lambda m: m.summary.trainingCost), within
    finally:
        groups.unpersist()


def _settle(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Move each centre to the mean of the points nearest to it, until none moves any more."""
    for _ in range(STEPS):
        means = points.groupBy(_nearest(points.columns, centres).alias("centre")).agg(*[F.avg(c) for c in points.columns]).collect()
        moved = centres.copy()
        for centre, *mean in means:
            moved[centre - 1] = mean
        furthest = max(map(math.dist, centres, moved))
        centres = moved
        if furthest <= SETTLED:
            break
    return centres


def _nearest(columns: list[str], centres: list[list[float]]) -> Column:
    """Number of the nearest centre, from 1 on."""
    distances = F.array(*[sum((F.col(c) - x) * (F.col(c) - x) for c, x in zip(columns, centre)) for centre in centres])
    return F.array_position(distances, F.array_min(distances))


def _scaled(column: str, mean: float | None, deviation: float | None) -> str:
    """SQL for the standardised column: 0 where it is NULL, and everywhere if all its values are equal."""
    if not deviation or not math.isfinite(deviation):
        return f"0D AS {column}_scaled"
    return f"coalesce((CAST({column} AS DOUBLE) - CAST('{mean!r}' AS DOUBLE)) / CAST('{deviation!r}' AS DOUBLE), 0D) AS {column}_scaled"


def assign_segments(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with their ``segment``, from 1 on."""
    return model.transform(rows).select(*rows.columns, (F.col("cluster") + 1).alias("segment"))


def describe_segments(assigned: DataFrame) -> DataFrame:
    """Listings and mean attributes of each segment."""
    return assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("listings"), *[F.avg(c).alias(f"mean_{c}") for c in PROFILE])
