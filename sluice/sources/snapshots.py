"""Reading daily outcome snapshots.

A snapshot dataset holds one full extract per run date in a
``snapshot_date`` column; written by
:func:`sluice.sinks.files.write_daily_snapshot` it is a
folder partitioned by that column, so a date filter prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.outcomes import blank_na
from sluice.schemas import OUTCOME_COLUMNS


class MissingSnapshotError(RuntimeError):
    """The requested snapshot date has no rows."""


def latest_snapshot_date(snapshots: DataFrame) -> dt.date:
    """Newest ``snapshot_date`` of a snapshot dataset."""
    row = snapshots.agg(F.max("snapshot_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise MissingSnapshotError("the snapshot dataset is empty")
    return row["d"]


def resolve_run_date(snapshots: DataFrame, run_date=None) -> dt.date:
    """``run_date`` as a date; the latest snapshot date when it is None."""
    if run_date is None:
        return latest_snapshot_date(snapshots)
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date


def apply_na_tokens(df: DataFrame, columns=OUTCOME_COLUMNS) -> DataFrame:
    """Turn empty fields and NA tokens into NULL in ``columns``."""
    return df.select(*[blank_na(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def read_snapshot(snapshots: DataFrame, run_date, check: bool = True) -> DataFrame:
    """Rows of one snapshot date with NA tokens turned into NULL.

    Only the eleven record columns are returned.  With ``check`` a date
    without rows raises :class:`MissingSnapshotError` instead of giving an
    empty result, so that downstream full reloads never wipe a table.
    """
    day = snapshots.where(F.col("snapshot_date") == F.lit(run_date).cast("date"))
    if check and day.select("snapshot_date").limit(1).count() == 0:
        raise MissingSnapshotError(f"no outcomes snapshot for {run_date}")
    return apply_na_tokens(day.select(*OUTCOME_COLUMNS))


def read_all_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every snapshot row, NA tokens turned into NULL, with its snapshot_date."""
    return apply_na_tokens(snapshots.select(*OUTCOME_COLUMNS, "snapshot_date"))
