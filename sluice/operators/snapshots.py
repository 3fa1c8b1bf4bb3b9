"""History queries across daily outcome snapshots.

Each query is a single aggregation or join over the whole snapshot dataset
rather than a loop over dates, so all dates are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.outcomes import NA_TOKENS, parse_event_ts
from sluice.schemas import OUTCOME_COLUMNS


def snapshot_changes(snapshots: DataFrame, old_date, new_date) -> DataFrame:
    """Rows added and removed between two snapshots, with multiplicity.

    One aggregation counts every distinct row in both snapshots at once
    (NULLs group together), so no join is needed.
    """
    both = snapshots.where(F.col("snapshot_date").isin(F.lit(old_date).cast("date"), F.lit(new_date).cast("date")))
    counts = both.groupBy(*OUTCOME_COLUMNS).agg(
        F.count_if(F.col("snapshot_date") == F.lit(old_date).cast("date")).alias("a"),
        F.count_if(F.col("snapshot_date") == F.lit(new_date).cast("date")).alias("b"),
    )
    return counts.where(F.col("a") != F.col("b")).select(
        *OUTCOME_COLUMNS,
        F.when(F.col("b") > F.col("a"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("b") - F.col("a")).alias("copies"),
    )


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Each snapshot date with the date before it (NULL for the first).

    The window runs over one row per date, a handful of rows.
    """
    dates = snapshots.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select("snapshot_date", F.lag("snapshot_date").over(w).alias("prev_date"))


def late_outcome_records(snapshots: DataFrame) -> DataFrame:
    """Rows first seen in a snapshot although dated before the previous snapshot.

    A row of snapshot d is late when its datetime parses to a date before
    the previous snapshot date p and no row of p has the same animal_id and
    datetime (so corrected rows are not late).  Rows are deduplicated first
    (repeats collapse map-side), then one window per (animal_id, datetime)
    gathers the snapshot dates that event appears in.
    """
    # One row per snapshot date; adaptive execution broadcasts it once its size is known.
    dates = snapshot_dates(snapshots)
    # Rows without a readable datetime are never late; left in, they would all meet in one window.
    dated = snapshots.withColumn("event_date", F.to_date(parse_event_ts(F.col("datetime")))).where(F.col("event_date").isNotNull())
    rows = dated.select(*OUTCOME_COLUMNS, "snapshot_date", "event_date").distinct().join(dates, "snapshot_date")
    per_event = Window.partitionBy("animal_id", "datetime")
    marked = rows.withColumn("seen_on", F.collect_set("snapshot_date").over(per_event))
    late = marked.where(
        F.col("prev_date").isNotNull()
        & (F.col("event_date") < F.col("prev_date"))
        & ~F.array_contains("seen_on", F.col("prev_date"))
    )
    return late.select(
        *OUTCOME_COLUMNS, "snapshot_date",
        F.datediff("snapshot_date", "event_date").alias("lateness_days"),
    )


def outcome_quality_report(raw_snapshots: DataFrame) -> DataFrame:
    """Per snapshot and column: rows, raw NULLs, NA tokens and repeated rows.

    Works on the snapshot as stored (before NA tokens are turned into NULL).
    """
    # Distinct rows per snapshot: count repeats per row, then per date.
    per_row = raw_snapshots.groupBy("snapshot_date", *OUTCOME_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_date = per_row.groupBy("snapshot_date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), *_weighted_missing_counts()
    )
    stack = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__tokens`" for c in OUTCOME_COLUMNS
    )
    long = per_date.select(
        "snapshot_date", "rows", "distinct_rows",
        F.expr(f"stack({len(OUTCOME_COLUMNS)}, {stack}) as (column_name, raw_nulls, na_tokens)"),
    )
    return long.select(
        "snapshot_date", "column_name", "rows",
        F.col("raw_nulls").cast("bigint").alias("raw_nulls"),
        F.col("na_tokens").cast("bigint").alias("na_tokens"),
        (F.col("raw_nulls") + F.col("na_tokens")).cast("bigint").alias("missing"),
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def _weighted_missing_counts():
    """NULL and NA-token counts per column, weighted by each row's repeat count."""
    out = []
    for c in OUTCOME_COLUMNS:
        out += [
            F.sum(F.when(F.col(c).isNull(), F.col("n")).otherwise(0)).alias(f"{c}__nulls"),
            F.sum(F.when(F.col(c).isin(NA_TOKENS), F.col("n")).otherwise(0)).alias(f"{c}__tokens"),
        ]
    return out
