"""Incremental maintenance of outcome tables across daily snapshots.

Both operators take several snapshot dates at once and produce what
processing them one by one, in date order, would produce, so a backlog of
dates is one distributed job instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.outcome_reports import ATTRIBUTES, animal_current
from sluice.operators.outcomes import clean_outcomes, fct_outcomes
from sluice.schemas import OUTCOME_COLUMNS


def added_rows(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows each target date adds over its previous date, one row per copy.

    ``dates`` has (snapshot_date, prev_date) for the target dates; a NULL
    prev_date means the whole snapshot counts as added.  Every distinct
    row's count is emitted once as "new" for its own date and once as "old"
    for the date that follows it, and one aggregation compares the two, so
    no join of the snapshots with themselves is needed.
    """
    per_row = snapshots.groupBy(*OUTCOME_COLUMNS, "snapshot_date").agg(F.count(F.lit(1)).alias("n"))
    # ``dates`` lists the dates being processed: a short list built by the caller.
    as_new = per_row.join(F.broadcast(dates.select("snapshot_date")), "snapshot_date").select(
        *OUTCOME_COLUMNS, F.col("snapshot_date").alias("target"),
        F.col("n").alias("b"), F.lit(0).cast("bigint").alias("a")
    )
    follows = dates.where(F.col("prev_date").isNotNull()).select(
        F.col("prev_date").alias("snapshot_date"), F.col("snapshot_date").alias("target")
    )
    as_old = per_row.join(F.broadcast(follows), "snapshot_date").select(
        *OUTCOME_COLUMNS, "target", F.lit(0).cast("bigint").alias("b"), F.col("n").alias("a")
    )
    diff = as_new.unionByName(as_old).groupBy(*OUTCOME_COLUMNS, "target").agg(
        F.sum("b").alias("b"), F.sum("a").alias("a")
    ).where(F.col("b") > F.col("a"))
    return diff.select(
        *OUTCOME_COLUMNS,
        F.col("target").alias("snapshot_date"),
        F.explode(F.array_repeat(F.lit(1), (F.col("b") - F.col("a")).cast("int"))).alias("_copy"),
    ).drop("_copy")


def new_fact_rows(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows appended for each target date, tagged with that date."""
    cleaned = clean_outcomes(added_rows(snapshots, dates))
    return cleaned.select(*fct_outcomes(cleaned).columns, "snapshot_date")


def animal_updates(snapshots: DataFrame) -> DataFrame:
    """Per animal over the given dates: latest date's current row and the date span."""
    per_date = animal_current(clean_outcomes(snapshots), by=("snapshot_date",))
    values = F.struct(*ATTRIBUTES, "last_ts")
    agg = per_date.groupBy("animal_id").agg(
        F.max_by(values, "snapshot_date").alias("v"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    return agg.select("animal_id", *[F.col(f"v.{c}").alias(c) for c in ATTRIBUTES + ["last_ts"]],
                      "first_seen", "last_seen")


ANIMAL_TABLE_COLUMNS = ["animal_id", *ATTRIBUTES, "last_ts", "first_seen", "last_seen"]


def merge_animals(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the animal table keyed by animal_id.

    Updated animals take the new attributes, last_ts and last_seen and keep
    their first_seen; new animals are inserted; absent animals keep their row.
    """
    if target is None:
        return updates.select(*ANIMAL_TABLE_COLUMNS)
    t = target.alias("t")
    u = updates.alias("u")
    joined = t.join(u, F.col("t.animal_id") == F.col("u.animal_id"), "full_outer")
    has_update = F.col("u.animal_id").isNotNull()
    cols = [F.coalesce(F.col("u.animal_id"), F.col("t.animal_id")).alias("animal_id")]
    cols += [F.when(has_update, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in ATTRIBUTES + ["last_ts"]]
    cols += [
        F.coalesce(F.col("t.first_seen"), F.col("u.first_seen")).alias("first_seen"),
        F.when(has_update, F.col("u.last_seen")).otherwise(F.col("t.last_seen")).alias("last_seen"),
    ]
    return joined.select(*cols)
