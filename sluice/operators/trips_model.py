"""A model of how many trips a listing gets, from its other attributes.

Each text attribute is hashed to the number of one of its places, so the model
needs no dictionary and takes values it never met.  A random forest is
trained level by level over all rows, in a few passes.  It keeps them in memory
meanwhile, at one number per attribute.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET = "rentertripstaken"
TEXTS = ["city", "type", "state", "fueltype", "make", "model"]
NUMBERS = ["daily_rate", "rating", "reviewcount", "year"]
#: Places per text attribute; NULL has one more.
PLACES = 64
#: Numbers are kept within this size, and NULL stands below them all.
LARGEST = 1e9


def _number(c: str) -> Column:
    bounded = F.greatest(F.least(F.col(c).cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.coalesce(bounded, F.lit(-2 * LARGEST)).alias(f"{c}_number")


def _place(c: str) -> Column:
    """The text's place, marked as a category: its size means nothing."""
    place = F.when(F.col(c).isNull(), PLACES).otherwise(F.pmod(F.xxhash64(c), F.lit(PLACES)))
    return place.cast("double").alias(f"{c}_place", metadata={"ml_attr": {"type": "nominal", "num_vals": PLACES + 1}})


def _prepared(rows: DataFrame) -> DataFrame:
    return rows.select("*", *map(_place, TEXTS), *map(_number, NUMBERS))


def fit_trips(rows: DataFrame, trees: int = 10, depth: int = 6, seed: int = 7) -> PipelineModel:
    """Learn ``rentertripstaken`` from the other car_rental_data columns; rows without it must be left out."""
    features = [f"{c}_place" for c in TEXTS] + [f"{c}_number" for c in NUMBERS]
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=TARGET, predictionCol="predicted_trips", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy="0.5", maxBins=PLACES + 1, seed=seed,
    )
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), forest]).fit(_prepared(rows))


def predict_trips(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_trips``, always a finite number."""
    return model.transform(_prepared(rows)).select(*rows.columns, "predicted_trips")


def influence(model: PipelineModel) -> dict[str, float]:
    """How much each attribute contributes to the predictions; the shares add up to 1."""
    return {c: float(w) for c, w in zip(TEXTS + NUMBERS, model.stages[-1].featureImportances.toArray())}
