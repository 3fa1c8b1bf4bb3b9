"""Outcome jobs over a folder of tables: snapshot reads, star schema, reports.

Every job takes ``(spark, root)``, where ``root`` holds an
``outcome_snapshots`` table, plus optional parameters; ``run_date``
defaults to the latest snapshot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import forecast
from sluice.operators import outcome_reports as reports
from sluice.operators import outcomes as ops
from sluice.session import new_work_dir, read_table
from sluice.sinks.files import CSV_WRITE_OPTIONS, write_counted
from sluice.sources.snapshots import read_snapshot, resolve_run_date

SNAPSHOTS = "outcome_snapshots"
STAR_TABLES = ["fct_outcomes", "dim_animals", "dim_dates", "dim_outcome_types"]


def snapshots_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOTS)


def snapshot_read(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One day's snapshot rows with empty fields and NA tokens as NULL.

    A given date without rows raises; the latest date, taken from the data,
    has rows by construction and needs no second look.
    """
    snaps = snapshots_of(spark, root)
    return read_snapshot(snaps, resolve_run_date(snaps, run_date), check=run_date is not None)


def outcomes_clean(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Cleaned rows of one day's snapshot."""
    return ops.clean_outcomes(snapshot_read(spark, root, run_date))


def fct_outcomes(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return ops.fct_outcomes(outcomes_clean(spark, root, run_date))


def sex_mode(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return ops.sex_mode(outcomes_clean(spark, root, run_date))


def dim_animals(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return ops.dim_animals(outcomes_clean(spark, root, run_date))


def dim_dates(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return ops.dim_dates(outcomes_clean(spark, root, run_date))


def dim_outcome_types(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The fixed outcome code list; the snapshot is not read."""
    return ops.dim_outcome_types(spark)


def outcomes_by_month_type(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Outcomes per (year, month, outcome type) from the star schema of one day."""
    clean = outcomes_clean(spark, root, run_date)
    return ops.outcomes_by_month_type(
        ops.fct_outcomes(clean), ops.dim_dates(clean), ops.dim_outcome_types(spark)
    )


def build_star_schema(spark: SparkSession, snapshot: DataFrame, staging_dir: str,
                      staging_format: str = "parquet") -> dict[str, int]:
    """Clean one snapshot once and stage the four star tables.

    The cleaned rows are written first (Parquet) and the four tables are
    built from that written copy, which cuts the lineage and avoids cleaning
    twice.  Tables are staged as Parquet, or as headed CSV for exchange with
    other tools (``staging_format='csv'``; read back with
    :func:`sluice.sources.csv.read_staged_csv`).  Returns the row count of
    each staged table.
    """
    clean_path = f"{staging_dir}/outcomes_clean"
    write_counted(ops.clean_outcomes(snapshot), clean_path)
    clean = spark.read.parquet(clean_path)
    tables = {
        "fct_outcomes": ops.fct_outcomes(clean),
        "dim_animals": ops.dim_animals(clean),
        "dim_dates": ops.dim_dates(clean),
        "dim_outcome_types": ops.dim_outcome_types(spark),
    }
    if staging_format == "csv":
        return {
            name: write_counted(df, f"{staging_dir}/{name}", fmt="csv", options=CSV_WRITE_OPTIONS)
            for name, df in tables.items()
        }
    return {name: write_counted(df, f"{staging_dir}/{name}") for name, df in tables.items()}


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """(table_name, n_rows) rows for a small dict of per-table counts."""
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")


def star_schema(spark: SparkSession, root: str, run_date=None, staging_dir: str | None = None,
                staging_format: str = "parquet") -> DataFrame:
    """Stage fct_outcomes, dim_animals, dim_dates and dim_outcome_types for one day.

    The tables go to ``staging_dir/<run_date>/<table>`` (a fresh folder under
    the session's checkpoint folder by default); rerunning a date rewrites
    the same four tables.  A missing snapshot raises before anything is staged.
    """
    snaps = snapshots_of(spark, root)
    day = resolve_run_date(snaps, run_date)
    snapshot = read_snapshot(snaps, day, check=run_date is not None)
    base = staging_dir or new_work_dir(spark, "star-schema")
    counts = build_star_schema(spark, snapshot, f"{base}/{day.isoformat()}", staging_format)
    return counts_frame(spark, counts)


def animal_current(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.animal_current(outcomes_clean(spark, root, run_date))


def repeat_outcome_animals(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.repeat_outcome_animals(outcomes_clean(spark, root, run_date))


def outcome_transitions(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.outcome_transitions(outcomes_clean(spark, root, run_date))


def time_between_outcomes(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.time_between_outcomes(outcomes_clean(spark, root, run_date))


def outcome_type_monthly_trend(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.outcome_type_monthly_trend(outcomes_clean(spark, root, run_date))


def adoption_share_by_animal_type(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.adoption_share_by_animal_type(outcomes_clean(spark, root, run_date))


def outcomes_by_hour(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.outcomes_by_hour(spark, outcomes_clean(spark, root, run_date))


def outcome_pivot_by_year(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.outcome_pivot_by_year(outcomes_clean(spark, root, run_date))


def outcomes_distinct_animals_approx(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.outcomes_distinct_animals_approx(outcomes_clean(spark, root, run_date))


def animals_multi_dim_rows(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.animals_multi_dim_rows(dim_animals(spark, root, run_date))


def outcome_age_profile(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.outcome_age_profile(outcomes_clean(spark, root, run_date))


def outcomes_by_age_group(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.outcomes_by_age_group(outcomes_clean(spark, root, run_date))


def adoption_return_curve(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return reports.adoption_return_curve(outcomes_clean(spark, root, run_date))


def outcomes_forecast(spark: SparkSession, root: str, run_date=None, work_dir: str | None = None) -> DataFrame:
    """Forecasts of the last twelve full months, learned from earlier ones, beside the real counts.

    The forecasts for the twelve months from the run date's month on are written to
    ``<work_dir>/forecast``, learned from all months before.
    """
    base = work_dir or new_work_dir(spark, "outcomes-forecast")
    day = resolve_run_date(snapshots_of(spark, root), run_date)
    forecast.monthly_outcomes(outcomes_clean(spark, root, day)).write.mode("overwrite").parquet(f"{base}/monthly")
    monthly = spark.read.parquet(f"{base}/monthly")
    month = day.replace(day=1)
    forecast.forecast_outcomes(monthly, month).write.mode("overwrite").parquet(f"{base}/forecast")
    return forecast.compare_forecast(monthly, forecast.forecast_outcomes(monthly, month.replace(year=month.year - 1)))
