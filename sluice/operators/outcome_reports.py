"""Reports over the cleaned outcome events of one snapshot.

Per-animal results use aggregations (partial aggregation on the map side),
not per-animal windows, wherever the order of events is not needed, so that
an animal with very many events never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.outcomes import ADOPTION_LABELS, OUTCOME_TYPE_CODES, RETURN_LABELS, age_in_days
from sluice.functions.time import month_start, ntz_micros

ATTRIBUTES = ["name", "dob", "sex", "animal_type", "breed", "color"]


def _nulls_last(c: str):
    return [F.col(c).isNull(), F.col(c)]


def animal_current(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per animal: attributes of its latest event plus event counts.

    The latest event has the greatest ``ts`` (NULL counts as earliest); ties
    go to the smallest attribute tuple, NULL after any value (then the
    smallest outcome type, so the choice is deterministic).  A single
    ``min_by`` over a composite ordering key does this in one aggregation.
    ``by`` adds grouping columns (one row per animal and, say, snapshot date).
    """
    rows = clean.where(F.col("animal_id").isNotNull()).select(
        *by, "animal_id", "name", F.col("date_of_birth").alias("dob"), "sex", "animal_type",
        "breed", "color", "ts", "outcome_type",
    )
    order_key = F.struct(
        F.col("ts").isNull(), -ntz_micros(F.col("ts")),
        *[part for c in ATTRIBUTES + ["outcome_type"] for part in _nulls_last(c)],
    )
    payload = F.struct(*ATTRIBUTES, "outcome_type")
    agg = rows.groupBy(*by, "animal_id").agg(
        F.min_by(payload, order_key).alias("latest"),
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return agg.select(
        *by, "animal_id", *[F.col(f"latest.{c}").alias(c) for c in ATTRIBUTES],
        "events", "first_ts", "last_ts", F.col("latest.outcome_type").alias("last_outcome_type"),
    )


def distinct_events(clean: DataFrame) -> DataFrame:
    """Distinct (animal_id, ts, outcome_type) triples of known animals."""
    return clean.select("animal_id", "ts", "outcome_type").distinct()


def repeat_outcome_animals(clean: DataFrame) -> DataFrame:
    """Animals with at least two distinct events, their span and return count."""
    events = distinct_events(clean.where(F.col("animal_id").isNotNull()))
    agg = events.groupBy("animal_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("outcome_type").isin(RETURN_LABELS)).alias("returns"),
    )
    return agg.where(F.col("events") >= 2)


def consecutive_events(clean: DataFrame) -> DataFrame:
    """Each event of an animal next to the one before it.

    Events are distinct (animal_id, ts, outcome_type) triples with known
    animal and time, ordered by ts then outcome type (NULL first).  The
    event's animal_type is carried along (the smallest one seen for the
    triple, should repeats disagree).

    Ordering happens within (animal, hour) buckets; the first event of a
    bucket takes the last event of the animal's previous active bucket,
    found with a window over one row per active bucket.  An animal with a
    very large share of all events is thus spread over its hours instead of
    sorted in one task.
    """
    events = (
        clean.where(F.col("animal_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("animal_id", "ts", "outcome_type")
        .agg(F.min("animal_type").alias("animal_type"))
        .withColumn("bucket", F.date_trunc("hour", "ts"))
    )
    in_bucket = Window.partitionBy("animal_id", "bucket").orderBy(F.col("ts"), F.col("outcome_type").asc_nulls_first())
    ordered = events.select(
        "animal_id", "bucket", "ts", "outcome_type", "animal_type",
        F.lag("outcome_type").over(in_bucket).alias("prev_type"),
        F.lag("ts").over(in_bucket).alias("prev_ts"),
        (F.row_number().over(in_bucket) == 1).alias("first_in_bucket"),
    )
    last_in_bucket = events.groupBy("animal_id", "bucket").agg(
        F.max_by(F.struct("ts", "outcome_type"),
                 F.struct("ts", F.col("outcome_type").isNotNull(), "outcome_type")).alias("last")
    )
    by_bucket = Window.partitionBy("animal_id").orderBy("bucket")
    bucket_before = last_in_bucket.select("animal_id", "bucket", F.lag("last").over(by_bucket).alias("before"))
    firsts = ordered.where("first_in_bucket").join(bucket_before, ["animal_id", "bucket"]).where(
        F.col("before").isNotNull()
    ).select(
        "animal_id", "ts", "outcome_type", "animal_type",
        F.col("before.outcome_type").alias("prev_type"), F.col("before.ts").alias("prev_ts"),
    )
    rest = ordered.where(~F.col("first_in_bucket")).select(
        "animal_id", "ts", "outcome_type", "animal_type", "prev_type", "prev_ts"
    )
    return rest.unionByName(firsts)


def outcome_transitions(clean: DataFrame) -> DataFrame:
    """Counts of consecutive (from_type, to_type) outcome pairs per animal."""
    pairs = consecutive_events(clean)
    return pairs.groupBy(
        F.col("prev_type").alias("from_type"), F.col("outcome_type").alias("to_type")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def time_between_outcomes(clean: DataFrame) -> DataFrame:
    """Gaps in days between consecutive events, per animal type of the later event."""
    pairs = consecutive_events(clean).select(
        "animal_type",
        (F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts")) / F.lit(86_400_000_000.0)).alias("gap"),
    )
    return pairs.groupBy("animal_type").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


def adoption_return_curve(clean: DataFrame) -> DataFrame:
    """Share of adopted animals that are back after a number of days, per animal type.

    An adoption ends with the animal's next event of any kind, or is still open at
    the latest event of all.  Open ones count among those at risk up to their age
    (a Kaplan-Meier estimate), so recent adoptions do not hide later returns.
    """
    adopted = F.col("outcome_type").isin(ADOPTION_LABELS)
    moments = clean.where(F.col("animal_id").isNotNull() & F.col("ts").isNotNull()).groupBy("animal_id", "ts").agg(
        F.struct(
            (F.count_if(adopted) > 0).alias("adopted"), F.min(F.when(adopted, F.col("animal_type"))).alias("animal_type")
        ).alias("outcome_type")
    ).withColumn("animal_type", F.lit(None).cast("string"))

    def lasting(event: str, begin: str, end: str, returned: bool) -> list[Column]:
        days = F.floor((ntz_micros(F.col(end)) - ntz_micros(F.col(begin))) / 86_400_000_000).cast("int")
        return [F.col(f"{event}.animal_type").alias("animal_type"), days.alias("days"), F.lit(int(returned)).alias("returned")]

    back = consecutive_events(moments).where("prev_type.adopted").select(*lasting("prev_type", "prev_ts", "ts", True))
    last = moments.groupBy("animal_id").agg(F.max(F.struct("ts", "outcome_type")).alias("last")).select("last.*")
    end = moments.agg(F.max("ts").alias("end"))  # one row
    still_open = last.where("outcome_type.adopted").crossJoin(F.broadcast(end)).select(*lasting("outcome_type", "ts", "end", False))
    per_day = back.union(still_open).groupBy("animal_type", "days").agg(
        F.count(F.lit(1)).alias("adoptions"), F.sum("returned").alias("returns")
    )
    # One row per type and day is left, so these windows stay small.
    longest_first = Window.partitionBy("animal_type").orderBy(F.col("days").desc())
    shortest_first = Window.partitionBy("animal_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = per_day.withColumn("at_risk", F.sum("adoptions").over(longest_first)).withColumn(
        "return_share", 1 - F.product(1 - F.col("returns") / F.col("at_risk")).over(shortest_first)
    )
    return curve.where("returns > 0").select("animal_type", "days", "at_risk", "returns", "return_share")


def outcome_type_monthly_trend(clean: DataFrame) -> DataFrame:
    """Monthly outcomes per animal type beside the previous calendar month's."""
    monthly = (
        clean.where(F.col("ts").isNotNull())
        .groupBy("animal_type", month_start(F.col("ts")).alias("month"))
        .agg(F.count(F.lit(1)).alias("outcomes"))
    )
    prev = monthly.select(
        F.col("animal_type").alias("p_type"),
        F.add_months("month", 1).alias("p_month"),
        F.col("outcomes").alias("prev_outcomes"),
    )
    joined = monthly.join(
        prev,
        (monthly["animal_type"].eqNullSafe(prev["p_type"])) & (monthly["month"] == prev["p_month"]),
        "left",
    )
    return joined.select(
        "animal_type", "month", "outcomes",
        F.coalesce("prev_outcomes", F.lit(0)).alias("prev_outcomes"),
        (F.col("outcomes") - F.coalesce("prev_outcomes", F.lit(0))).alias("change"),
    )


def adoption_share_by_animal_type(clean: DataFrame) -> DataFrame:
    """Share of events that are adoptions, per animal type."""
    agg = clean.groupBy("animal_type").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.count_if(F.col("outcome_type").isin(ADOPTION_LABELS)).alias("adoptions"),
    )
    return agg.withColumn("adoption_share", F.col("adoptions") / F.col("outcomes"))


def outcomes_by_hour(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Events and adoptions per wall-clock hour, all 24 hours present."""
    per_hour = (
        clean.where(F.col("ts").isNotNull())
        .groupBy(F.hour("ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("outcomes"),
            F.count_if(F.col("outcome_type").isin(ADOPTION_LABELS)).alias("adoptions"),
        )
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(per_hour), "hour", "left").select(
        "hour",
        F.coalesce("outcomes", F.lit(0)).alias("outcomes"),
        F.coalesce("adoptions", F.lit(0)).alias("adoptions"),
    )


# Column name of each outcome code in the yearly pivot, in code order.
PIVOT_COLUMNS = [
    "rto_adopt", "adoption", "euthanasia", "transfer", "return_to_owner", "died",
    "disposal", "missing", "relocate", "not_available", "stolen",
]


def outcome_pivot_by_year(clean: DataFrame) -> DataFrame:
    """Yearly event counts, one column per outcome code plus uncoded and total.

    Conditional counts with fixed codes avoid the extra job a ``pivot``
    without values would run to discover them.
    """
    code = F.col("outcome_type_id")
    counts = [
        F.count_if(code == c).alias(name)
        for (_, c), name in zip(OUTCOME_TYPE_CODES, PIVOT_COLUMNS)
    ]
    return clean.groupBy(F.year("ts").alias("year")).agg(
        *counts,
        F.count_if(code.isNull()).alias("uncoded"),
        F.count(F.lit(1)).alias("total"),
    )


def outcomes_distinct_animals_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and an estimate of distinct animals per calendar month (HyperLogLog++)."""
    return (
        clean.where(F.col("ts").isNotNull() & F.col("animal_id").isNotNull())
        .groupBy(month_start(F.col("ts")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("outcomes"),
            F.approx_count_distinct("animal_id", rsd).alias("animals_est"),
        )
    )


def _distinct_with_null(c: str):
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def animals_multi_dim_rows(dim: DataFrame) -> DataFrame:
    """Animals held more than once in the animal dimension, and how rows differ."""
    agg = dim.groupBy("animal_id").agg(
        F.count(F.lit(1)).alias("versions"),
        _distinct_with_null("name").alias("names"),
        _distinct_with_null("sex").alias("sexes"),
        _distinct_with_null("breed").alias("breeds"),
        _distinct_with_null("color").alias("colors"),
    )
    return agg.where(F.col("versions") >= 2)


def outcome_age_profile(clean: DataFrame) -> DataFrame:
    """Events and age at outcome (in days, from age_upon_outcome) per outcome and animal type."""
    aged = clean.select("outcome_type", "animal_type", age_in_days(F.col("age_upon_outcome")).alias("age_days"))
    return aged.groupBy("outcome_type", "animal_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("age_days").alias("aged_events"),
        F.avg("age_days").alias("mean_age_days"),
        F.min("age_days").alias("min_age_days"),
        F.max("age_days").alias("max_age_days"),
    )


AGE_UNIT_PATTERN = r"(?i)^\s*-?[0-9]+\s+(day|week|month|year)s?\s*$"


def outcomes_by_age_group(clean: DataFrame) -> DataFrame:
    """Outcomes per animal type and unit in which the age is given; other texts have no group."""
    unit = F.nullif(F.lower(F.regexp_extract("age_upon_outcome", AGE_UNIT_PATTERN, 1)), F.lit(""))
    return clean.groupBy("animal_type", F.concat(unit, F.lit("s")).alias("age_group")).agg(F.count(F.lit(1)).alias("outcomes"))
