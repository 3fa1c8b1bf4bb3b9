"""Jobs across all outcome snapshots of a folder of tables.

``root`` holds ``outcome_snapshots``; snapshots are read with NA tokens
turned into NULL.  The incremental jobs keep their table and a ledger of
processed dates in ``work_dir`` (a fresh folder under the session's
checkpoint folder by default); calling again with the same ``work_dir``
processes only new dates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sluice.operators import incremental as inc
from sluice.operators import snapshots as ops
from sluice.operators.outcome_reports import ATTRIBUTES, animal_current
from sluice.operators.outcomes import clean_outcomes
from sluice.operators.validity import changes_of_date, still_open
from sluice.schemas import FCT_OUTCOMES, OUTCOME_COLUMNS
from sluice.session import new_work_dir, path_exists, read_table
from sluice.sinks.files import write_counted
from sluice.sources.snapshots import read_all_snapshots

#: A history's dates, with the rows that changed on each and, where all open rows were listed, their number.
_LEDGER = "snapshot_date date, changed bigint, listed bigint"


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outcome_snapshots")


def _dates(snaps: DataFrame) -> list:
    # One value per snapshot date: a short list.
    return sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())


def snapshot_changes(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """Rows added and removed between two snapshots (default: the two latest)."""
    snaps = _snapshots(spark, root)
    if old_date is None or new_date is None:
        dates = _dates(snaps)
        if len(dates) < 2:
            raise ValueError("snapshot_changes needs two snapshot dates")
        old_date, new_date = old_date or dates[-2], new_date or dates[-1]
    return ops.snapshot_changes(read_all_snapshots(snaps), old_date, new_date)


def late_outcome_records(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_outcome_records(read_all_snapshots(_snapshots(spark, root)))


def outcome_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.outcome_quality_report(_snapshots(spark, root))


def _ledger(spark: SparkSession, path: str) -> set:
    if not path_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("snapshot_date").collect()}


def _pending(spark: SparkSession, snaps: DataFrame, ledger_path: str):
    dates = _dates(snaps)
    done = _ledger(spark, ledger_path)
    prev = dict(zip(dates, [None] + dates[:-1]))
    return [(d, prev[d]) for d in dates if d not in done]


def fct_outcomes_incremental(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Append to the fact only the rows each new snapshot adds; tag them by date.

    The first date appends its whole snapshot; each later date appends the
    rows it adds over the previous date.  Removed rows are not deleted.
    Written date partitions are replaced, and processed dates are recorded,
    so reprocessing a date appends nothing.  Returns the whole fact table.
    """
    base = work_dir or new_work_dir(spark, "fct-incremental")
    table, ledger = f"{base}/fct_outcomes", f"{base}/_processed"
    snaps_raw = _snapshots(spark, root)
    pending = _pending(spark, snaps_raw, ledger)
    if pending:
        dates = spark.createDataFrame(pending, "snapshot_date date, prev_date date")
        needed = {d for d, _ in pending} | {p for _, p in pending if p is not None}
        snaps = read_all_snapshots(snaps_raw.where(F.col("snapshot_date").isin(list(needed))))
        rows = inc.new_fact_rows(snaps, dates)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "snapshot_date").parquet(table)
        dates.select("snapshot_date").write.mode("append").parquet(ledger)
    if not path_exists(spark, table):
        return spark.createDataFrame([], StructType([*FCT_OUTCOMES.fields, StructField("snapshot_date", DateType())]))
    return spark.read.parquet(table).select(*FCT_OUTCOMES.fieldNames(), "snapshot_date")


def dim_animals_upsert(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Keep an animal table keyed by animal_id current by merging new snapshots.

    Pending dates are merged in date order (in one job: their combined
    update equals merging them one after another).  Each merge writes a new
    table version and then records its dates, so a stop leaves the previous
    version current and merging a date twice changes nothing.
    """
    base = work_dir or new_work_dir(spark, "animals-upsert")
    ledger = f"{base}/_merged"
    snaps_raw = _snapshots(spark, root)
    pending = [d for d, _ in _pending(spark, snaps_raw, ledger)]
    current = None
    if path_exists(spark, ledger):
        version = spark.read.parquet(ledger).agg(F.max("version")).first()[0]
        current = spark.read.parquet(f"{base}/versions/v={version}")
    else:
        version = 0
    if pending:
        snaps = read_all_snapshots(snaps_raw.where(F.col("snapshot_date").isin(pending)))
        merged = inc.merge_animals(current, inc.animal_updates(snaps))
        version += 1
        merged.write.mode("overwrite").parquet(f"{base}/versions/v={version}")
        spark.createDataFrame([(d, version) for d in pending], "snapshot_date date, version int").write.mode(
            "append").parquet(ledger)
        current = spark.read.parquet(f"{base}/versions/v={version}")
    if current is None:
        raise ValueError("no outcome snapshots to merge")
    return current.select(*inc.ANIMAL_TABLE_COLUMNS)


def _history(snaps: DataFrame, rows_of: Callable[[DataFrame], DataFrame], base: str) -> DataFrame:
    """The history in ``base`` after adding each of the snapshots' dates that it lacks, in order.

    A date's step is a folder with the rows that started and those that ended on that date, so an
    unchanged snapshot stores nothing.  Once the steps since the last full list of open rows outgrow
    it, a step adds a new list, and earlier changes need not be read to find the open rows.  A step
    counts once the date is in the ledger: a stopped step is written again, and adding a date again
    changes nothing.
    """
    spark = snaps.sparkSession
    ledger, steps = f"{base}/_added", f"{base}/steps"
    done = spark.read.schema(_LEDGER).parquet(ledger).orderBy("snapshot_date").collect() if path_exists(spark, ledger) else []
    rows = rows_of(snaps)
    schema = StructType([*rows.drop("snapshot_date").schema.fields, StructField("valid_from", DateType()), StructField("valid_to", DateType())])

    def stored(entries: list, state: str) -> DataFrame:
        paths = [p for p in (f"{steps}/{e[0]}/state={state}" for e in entries) if path_exists(spark, p)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def open_rows() -> DataFrame:
        full = max((n for n, e in enumerate(done) if e[2] is not None), default=0)
        since = done[full + 1 :]
        listed = stored(done[full : full + 1], "open" if full else "started")
        return still_open(listed.unionByName(stored(since, "started")).unionByName(stored(since, "ended")))

    for day in _dates(snaps):
        if any(day == e[0] for e in done):
            continue
        if done and day < done[-1][0]:
            raise ValueError(f"the snapshot of {day} cannot be added: the history already goes to {done[-1][0]}")
        today = rows_of(snaps.where(F.col("snapshot_date") == F.lit(day))).drop("snapshot_date")
        state = F.when(F.col("valid_to").isNull(), "started").otherwise("ended")
        changed = write_counted(changes_of_date(open_rows(), today, day).withColumn("state", state), f"{steps}/{day}", partition_by=["state"])
        full = max((n for n, e in enumerate(done) if e[2] is not None), default=0)
        listed = None if done else changed
        done.append((day, changed, listed))
        if len(done) > 1 and sum(e[1] for e in done[full + 1 :]) > done[full][2]:
            listed = write_counted(open_rows(), f"{steps}/{day}/state=open")
            done[-1] = (day, changed, listed)
        spark.createDataFrame([done[-1]], _LEDGER).write.mode("append").parquet(ledger)
    return open_rows().unionByName(stored(done, "ended"))


def snapshot_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """All snapshots as one history: each distinct row with its copies and the dates it was valid.

    Any day's snapshot can be rebuilt with :func:`sluice.operators.validity.snapshot_on`.
    """
    def rows_of(snaps: DataFrame) -> DataFrame:
        return snaps.groupBy("snapshot_date", *OUTCOME_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    return _history(_snapshots(spark, root), rows_of, work_dir or new_work_dir(spark, "snapshot-history"))


def dim_animals_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Every version of each animal's attributes, with the snapshot dates it was valid."""
    def rows_of(snaps: DataFrame) -> DataFrame:
        current = animal_current(clean_outcomes(read_all_snapshots(snaps)), by=("snapshot_date",))
        return current.select("snapshot_date", "animal_id", *ATTRIBUTES)

    history = _history(_snapshots(spark, root), rows_of, work_dir or new_work_dir(spark, "animals-history"))
    return history.withColumn("is_current", F.col("valid_to").isNull())
