"""Cleaning of outcome records and the star schema built from them.

The star schema has one fact (``fct_outcomes``) and three dimensions
(``dim_animals``, ``dim_dates``, ``dim_outcome_types``).  Every function
takes the cleaned rows of one snapshot and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import outcomes as fo
from sluice.schemas import DIM_OUTCOME_TYPES, OUTCOME_COLUMNS

CLEAN_EXTRA = ["sex", "is_fixed", "ts", "date_id", "time", "outcome_type_id"]
ANIMAL_COLUMNS = ["animal_id", "name", "dob", "sex", "animal_type", "breed", "color"]


def clean_outcomes(raw: DataFrame, strict_ts: bool = False, fill_missing_outcome: bool = False) -> DataFrame:
    """Clean snapshot rows: one output row per input row, repeats kept.

    ``name`` loses every ``*``; ``sex`` and ``is_fixed`` are decoded from
    sex_upon_outcome; ``ts`` is parsed from datetime; ``date_id`` and
    ``time`` are derived from ``ts``; ``outcome_type_id`` encodes the label.
    """
    ts = fo.parse_event_ts(F.col("datetime"), strict=strict_ts)
    extra = [c for c in raw.columns if c not in OUTCOME_COLUMNS]
    staged = raw.select(
        *[fo.clean_name(F.col(c)).alias(c) if c == "name" else F.col(c) for c in OUTCOME_COLUMNS],
        ts.alias("ts"), *extra,
    )
    return staged.select(
        *OUTCOME_COLUMNS,
        fo.decode_sex(F.col("sex_upon_outcome")).alias("sex"),
        fo.decode_is_fixed(F.col("sex_upon_outcome")).alias("is_fixed"),
        F.col("ts"),
        fo.date_key(F.col("ts")).alias("date_id"),
        fo.time_of_day(F.col("ts")).alias("time"),
        fo.encode_outcome_type(
            F.coalesce(F.col("outcome_type"), F.lit("N/A")) if fill_missing_outcome else F.col("outcome_type")
        ).alias("outcome_type_id"),
        *extra,
    )


def fct_outcomes(clean: DataFrame) -> DataFrame:
    """One fact row per cleaned event; no filter, deduplication or surrogate key."""
    return clean.select("animal_id", "date_id", "time", "outcome_type_id", "is_fixed")


def sex_mode(clean: DataFrame) -> DataFrame:
    """One row: the most frequent non-NULL sex, ties to the smallest value."""
    return clean.agg(F.mode("sex", deterministic=True).alias("mode_sex"))


def dim_animals(clean: DataFrame) -> DataFrame:
    """Distinct animal attribute tuples; a NULL sex takes the event-level mode.

    The mode is counted over all events before deduplication, and
    deduplication runs after imputation, so ``animal_id`` is not unique.
    """
    mode = sex_mode(clean)
    rows = clean.select(
        "animal_id", "name", F.col("date_of_birth").alias("dob"), "sex",
        "animal_type", "breed", "color",
    )
    # The mode is a one-row aggregate, so the cross join only attaches a constant.
    imputed = rows.crossJoin(F.broadcast(mode)).select(
        "animal_id", "name", "dob", F.coalesce("sex", "mode_sex").alias("sex"),
        "animal_type", "breed", "color",
    )
    return imputed.distinct()


def dim_dates(clean: DataFrame) -> DataFrame:
    """Distinct observed event dates with year, month and day; no gap filling.

    A NULL ``ts`` gives one extra all-NULL row.
    """
    dates = clean.select(F.to_date("ts").alias("date")).distinct()
    return dates.select(
        fo.date_key(F.col("date")).alias("date_id"),
        F.col("date"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def dim_outcome_types(spark: SparkSession) -> DataFrame:
    """The fixed eleven outcome labels and codes, whatever the data holds."""
    return spark.createDataFrame(fo.OUTCOME_TYPE_CODES, DIM_OUTCOME_TYPES)


def outcomes_by_month_type(fct: DataFrame, dates: DataFrame, types: DataFrame) -> DataFrame:
    """Fact rows per (year, month, outcome label), joining from the fact outward.

    The fact is pre-aggregated per (date_id, outcome_type_id) so that only
    one row per key reaches the joins; both dimensions are small and are
    broadcast by adaptive execution once their size is known.
    """
    per_key = fct.groupBy("date_id", "outcome_type_id").agg(F.count(F.lit(1)).alias("n"))
    joined = (
        per_key.join(dates.select("date_id", "year", "month"), "date_id", "left")
        .join(F.broadcast(types), "outcome_type_id", "left")
    )
    return joined.groupBy("year", "month", "outcome_type").agg(F.sum("n").alias("outcomes"))
