"""Running aggregates and archives over the listing topic stream.

Running totals are streaming aggregations in update mode: the state store
keeps the totals, and each micro-batch writes the groups it changed to a
changelog folder (one folder per batch, replaced if the batch is retried).
The current totals are the latest row per group in that changelog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.messages import car_rental_rows, decode_messages, reason_column, rejected_rows
from sluice.functions.time import utc_date
from sluice.session import spread
from sluice.sinks.batches import read_batches, read_latest, write_batch


def run_update_aggregate(grouped: DataFrame, changelog: str, checkpoint: str) -> list[int]:
    """Run a streaming aggregation until the log end, writing updated groups per batch."""
    batches: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changelog, batch_id)
        batches.append(batch_id)

    query = (
        grouped.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return batches


def valid_rows(messages: DataFrame) -> DataFrame:
    return car_rental_rows(decode_messages(messages))


def location_demand_totals(messages: DataFrame) -> DataFrame:
    """Streaming totals per (state, city) over valid messages."""
    return valid_rows(messages).groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("rentertripstaken"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.sum("daily_rate"), F.lit(0.0)).alias("rate_sum"),
    )


LOCATION_DEMAND = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("listings", T.LongType()), T.StructField("total_trips", T.LongType()),
    T.StructField("rate_sum", T.DoubleType()),
])


def customer_preference_totals(messages: DataFrame) -> DataFrame:
    """Streaming totals per (type, fueltype) over valid messages."""
    return valid_rows(messages).groupBy("type", "fueltype").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("rentertripstaken"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
        F.count("rating").alias("rated"),
        F.coalesce(F.sum("daily_rate"), F.lit(0.0)).alias("rate_sum"),
    )


CUSTOMER_PREFERENCES = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("fueltype", T.StringType()),
    T.StructField("listings", T.LongType()), T.StructField("total_trips", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()), T.StructField("rated", T.LongType()),
    T.StructField("rate_sum", T.DoubleType()),
])


def reject_totals(messages: DataFrame) -> DataFrame:
    """Streaming counts of bad messages per (reason, partition).

    Keeping the partition in the key makes the distinct-partition count a
    plain count at read time (distinct aggregates are not allowed in a
    streaming aggregation); the key space is reasons x topic partitions.
    """
    bad = rejected_rows(decode_messages(messages), "partition", "timestamp")
    return bad.groupBy("reason", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


REJECTS_BY_PARTITION = T.StructType([
    T.StructField("reason", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("messages", T.LongType()), T.StructField("first_ts", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()),
])


def reject_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """Current bad-message counts per reason from the reject changelog."""
    latest = read_latest(spark, changelog, ["reason", "partition"], REJECTS_BY_PARTITION)
    return latest.groupBy("reason").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("partitions"),
    )


def _payload_digest(value: Column) -> Column:
    """SHA-256 of the payload bytes: a fixed 32-byte stand-in for the payload."""
    return F.unhex(F.sha2(value, 256))


HOURLY_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("digest", T.BinaryType()),
    T.StructField("messages", T.LongType()), T.StructField("valid_messages", T.LongType()),
])


def run_hourly_volume(messages: DataFrame, partials: str, checkpoint: str) -> list[int]:
    """Write per-batch message counts per (hour window, payload digest).

    A message always counts in the UTC hour of its own timestamp, however
    late it arrives, so no watermark drops anything; the per-hour state
    lives in the partials folder rather than in the state store.
    """
    batches: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(spread(batch))
        partial = decoded.groupBy(
            F.window("timestamp", "1 hour").start.alias("window_start"),
            _payload_digest(F.col("value")).alias("digest"),
        ).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(reason_column().isNull()).alias("valid_messages"),
        )
        write_batch(partial, partials, batch_id)
        batches.append(batch_id)

    query = (
        messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return batches


def hourly_volume(spark: SparkSession, partials: str) -> DataFrame:
    """Messages, valid and bad messages and distinct payloads per UTC hour."""
    rows = read_batches(spark, partials, HOURLY_PARTIALS)
    per_payload = rows.groupBy("window_start", "digest").agg(
        F.sum("messages").alias("messages"), F.sum("valid_messages").alias("valid_messages")
    )
    return per_payload.groupBy("window_start").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("valid_messages").cast("bigint").alias("valid_messages"),
        (F.sum("messages") - F.sum("valid_messages")).cast("bigint").alias("bad_messages"),
        F.count("digest").alias("distinct_payloads"),
    )


def archive_topic(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Land every message, bad ones included, partitioned by UTC ingest date.

    The file sink commits each batch's files in its own metadata log, so a
    restart neither loses nor repeats a message.
    """
    rows = messages.select(
        "partition", "offset", "timestamp", "value", utc_date(F.col("timestamp")).alias("ingest_date")
    )
    query = (
        rows.writeStream.format("parquet").partitionBy("ingest_date")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
