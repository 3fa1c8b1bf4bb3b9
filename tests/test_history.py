"""Queries across snapshots: differences, late rows, incremental tables."""

from __future__ import annotations

import datetime as dt

from sluice.operators import snapshots as ops
from sluice.operators.validity import snapshot_on
from sluice.plans import history
from sluice.schemas import OUTCOME_COLUMNS

D1, D2, D3 = dt.date(2026, 12, 29), dt.date(2026, 12, 30), dt.date(2026, 12, 31)


def snaps(spark, rows):
    # rows: (animal_id, name, datetime, snapshot_date); invented records.
    full = [(a, n, t) + (None,) * 8 + (d,) for a, n, t, d in rows]
    schema = ", ".join(f"{c} string" for c in OUTCOME_COLUMNS) + ", snapshot_date date"
    return spark.createDataFrame(full, schema)


def test_changes_with_multiplicity(spark):
    df = snaps(spark, [
        ("A1", "*Rex", "2024-01-01T00:00:00", D1), ("A1", "*Rex", "2024-01-01T00:00:00", D1),
        ("A1", "*Rex", "2024-01-01T00:00:00", D2), ("A2", None, "2024-01-02T00:00:00", D1),
        ("A2", None, "2024-01-02T00:00:00", D2), ("A3", "Mia", "2024-01-03T00:00:00", D2),
        ("A3", "Mia", "2024-01-03T00:00:00", D2),
    ])
    got = {(r.animal_id, r.change): r.copies for r in ops.snapshot_changes(df, D1, D2).collect()}
    assert got == {("A1", "removed"): 1, ("A3", "added"): 2}


def test_late_rows(spark):
    df = snaps(spark, [
        ("A1", "Rex", "2026-12-01T00:00:00", D1),
        ("A1", "Rex", "2026-12-01T00:00:00", D2),
        ("A2", "Mia", "2026-11-01T00:00:00", D2),
        ("A9", "Fix", "2026-12-01T00:00:00", D3),
        ("A1", "Rex!", "2026-12-01T00:00:00", D3),
        ("A3", "New", "2026-12-30T10:00:00", D3),
        ("A4", "Bad", "not a date", D3),
    ])
    got = {(r.animal_id, r.snapshot_date): r.lateness_days for r in ops.late_outcome_records(df).collect()}
    assert got == {("A2", D2): 59, ("A9", D3): 30}


def test_quality_report(spark):
    df = snaps(spark, [("A1", "N/A", None, D1), ("A1", "N/A", None, D1), ("A2", "Null", "", D1)])
    got = {r.column_name: r for r in ops.outcome_quality_report(df).collect()}
    assert got["name"].na_tokens == 2 and got["name"].raw_nulls == 0
    assert got["datetime"].raw_nulls == 2 and got["datetime"].na_tokens == 1 and got["datetime"].missing == 3
    assert got["animal_id"].rows == 3 and got["animal_id"].duplicate_rows == 1


def test_incremental_and_upsert_are_idempotent(spark, sf_small, work):
    a = history.fct_outcomes_incremental(spark, sf_small, work_dir=f"{work}/f")
    b = history.fct_outcomes_incremental(spark, sf_small, work_dir=f"{work}/f")
    assert a.count() == b.count() > 0
    u1 = history.dim_animals_upsert(spark, sf_small, work_dir=f"{work}/u")
    u2 = history.dim_animals_upsert(spark, sf_small, work_dir=f"{work}/u")
    assert u1.exceptAll(u2).count() == 0
    assert u1.count() == u1.select("animal_id").distinct().count()


def test_incremental_first_date_is_whole_snapshot(spark, sf_small, work):
    from sluice.plans.outcomes import fct_outcomes

    fact = history.fct_outcomes_incremental(spark, sf_small, work_dir=f"{work}/g")
    first = min(r.snapshot_date for r in fact.select("snapshot_date").distinct().collect())
    whole = fct_outcomes(spark, sf_small, first)
    mine = fact.where(fact.snapshot_date == first).drop("snapshot_date")
    assert mine.exceptAll(whole).count() == 0 and whole.exceptAll(mine).count() == 0


def test_history_stores_changes_only(spark, work):
    rows = [(f"A{n}", "Rex", "2024-01-01T00:00:00") for n in range(200)]
    days = [dt.date(2026, 12, 1) + dt.timedelta(days=n) for n in range(8)]
    names = [rows] * 3  # two days without a change
    names += [[(a, f"Rex {n}" if int(a[1:]) % 4 == n % 4 else b, t) for a, b, t in rows] for n in range(1, 6)]
    for last in (3, 5, 8):
        table = snaps(spark, [(*row, day) for day, held in zip(days[:last], names) for row in held])
        table.coalesce(1).write.mode("overwrite").parquet(f"{work}/root/outcome_snapshots.parquet")
        found = history.snapshot_history(spark, f"{work}/root", work_dir=f"{work}/history")
        for day, held in zip(days[:last], names):
            back = snapshot_on(found, day).select("animal_id", "name", "datetime").collect()
            assert sorted(map(tuple, back)) == sorted(held)
    ledger = sorted(spark.read.parquet(f"{work}/history/_added").collect())
    assert [r.changed for r in ledger[:4]] == [200, 0, 0, 100]
    # Each later day changes 200 rows, so the open rows are listed anew on every second one.
    assert [(n, r.listed) for n, r in enumerate(ledger) if r.listed is not None] == [(0, 200), (4, 200), (6, 200)]
