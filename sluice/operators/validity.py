"""Histories of daily states: each row with the dates it was valid.

A history is a set of rows with ``valid_from`` and ``valid_to`` (NULL while the
row still holds).  It grows by one date at a time, by the rows that start and those
that end on it.  Only the rows that hold are compared with a new date's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def still_open(changes: DataFrame) -> DataFrame:
    """The rows that hold after ``changes``: those that started and did not end."""
    values = [c for c in changes.columns if c != "valid_to"]
    return changes.groupBy(*values).agg(F.max("valid_to").alias("valid_to")).where(F.col("valid_to").isNull())


def changes_of_date(open_rows: DataFrame, rows: DataFrame, day) -> DataFrame:
    """The rows that start on ``day`` and those that end on it, with their validity.

    ``rows`` has each of its rows once; ``open_rows`` the same columns and
    ``valid_from``.  NULLs are equal.
    """
    values = rows.columns
    date = F.lit(day).cast("date")
    both = open_rows.select(*values, "valid_from").unionByName(rows.withColumn("valid_from", F.lit(None).cast("date")))
    merged = both.groupBy(*values).agg(F.min("valid_from").alias("since"), F.max(F.col("valid_from").isNull()).alias("present"))
    changed = merged.where(F.col("since").isNull() | ~F.col("present"))
    return changed.select(
        *values, F.coalesce("since", date).alias("valid_from"), F.when(~F.col("present"), date).alias("valid_to")
    )


def valid_on(history: DataFrame, day) -> DataFrame:
    """The history's rows that hold on ``day``."""
    date = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))


def snapshot_on(history: DataFrame, day) -> DataFrame:
    """The snapshot of ``day``, rebuilt from a history of distinct rows and their ``copies``."""
    rows = valid_on(history, day)
    values = [c for c in history.columns if c not in ("copies", "valid_from", "valid_to")]
    return rows.select(*values, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy")).drop("copy")
