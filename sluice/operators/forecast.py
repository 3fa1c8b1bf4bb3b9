"""Monthly forecasts of outcome counts per animal type.

A type's level is the mean of its monthly counts, recent months weighing more.
Each calendar month raises or lowers it by its own past share of that level.
Months with few counts are drawn towards the level, so chance does not pass for
a season.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.time import month_start

#: Weight of a month against the one after it; after three years a month counts half.
MONTHLY_WEIGHT = 0.98
#: Counts at the plain level that each calendar month's own counts are mixed with.
LEVEL_COUNTS = 50.0


def monthly_outcomes(clean: DataFrame) -> DataFrame:
    """Outcomes per (``animal_type``, ``month``); months without any have no row."""
    months = clean.where(F.col("ts").isNotNull()).groupBy("animal_type", month_start(F.col("ts")).alias("month"))
    return months.agg(F.count(F.lit(1)).alias("outcomes"))


def forecast_outcomes(monthly: DataFrame, start: date, months: int = 12) -> DataFrame:
    """Expected outcomes (``forecast``) per type for ``months`` months from ``start`` on, learned from those before.

    Every type seen before ``start`` has a row for each month.  A type is taken to exist
    from its first month; later months without a row count as 0.
    """
    first, age = F.lit(start), F.months_between(F.lit(start), "month")
    weight = F.pow(F.lit(MONTHLY_WEIGHT), age)
    past = monthly.where(F.col("month") < first)
    # Every month since the type's first, so that empty ones count too.
    spans = past.groupBy("animal_type").agg(F.min("month").alias("since"))
    every = spans.select("animal_type", F.explode(F.expr("sequence(since, add_months(date'%s', -1), interval 1 month)" % start)).alias("month"))
    rows = every.withColumn("outcomes", F.lit(0)).union(past.select("animal_type", "month", "outcomes"))
    # A month with outcomes has two rows; the one with 0 stands for the month and carries its weight.
    sums = rows.groupBy("animal_type", F.month("month").alias("season")).agg(
        F.sum(weight * F.col("outcomes")).alias("counts"), F.sum(F.when(F.col("outcomes") == 0, weight).otherwise(0.0)).alias("weight")
    )
    levels = sums.groupBy("animal_type").agg(
        (F.sum("counts") / F.sum("weight")).alias("level"),
        F.map_from_entries(F.collect_list(F.struct("season", F.struct("counts", "weight")))).alias("seasons"),
    )
    ahead = levels.select("*", F.explode(F.expr("transform(sequence(0, %d), i -> add_months(date'%s', i))" % (months - 1, start))).alias("month"))
    own = F.col("seasons")[F.month("month")]
    share = (F.coalesce(own["counts"], F.lit(0.0)) + LEVEL_COUNTS) / (F.coalesce(own["weight"], F.lit(0.0)) * F.col("level") + LEVEL_COUNTS)
    return ahead.select("animal_type", "month", (F.col("level") * share).alias("forecast"))


def compare_forecast(monthly: DataFrame, forecast: DataFrame) -> DataFrame:
    """``forecast`` beside the counts that came about (``outcomes``, 0 if none)."""
    counted = monthly.select(F.col("animal_type").alias("own_type"), F.col("month").alias("own_month"), "outcomes")
    same = F.col("animal_type").eqNullSafe(F.col("own_type")) & (F.col("month") == F.col("own_month"))
    return forecast.join(counted, same, "left").select("animal_type", "month", F.coalesce("outcomes", F.lit(0)).alias("outcomes"), "forecast")
