"""Streaming jobs over the listing topic of a folder of tables.

Each job reads ``listing_topic`` (or a Kafka topic, given ``kafka_options``)
as a stream from the earliest message,
runs until the available log is processed, and returns the resulting table.
Outputs and checkpoints go to ``work_dir`` (a fresh folder under the
session's checkpoint folder by default), so each call starts from a fresh
checkpoint; passing the same ``work_dir`` again resumes instead.  Further
arguments go to :func:`topic_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.messages import CAR_RENTAL_ORDER
from sluice.operators.repair import repair_messages
from sluice.schemas import QUARANTINE
from sluice.session import is_folder, new_work_dir
from sluice.sinks.batches import read_batches, write_batch
from sluice.sources.topic import read_topic_stream
from sluice.streaming import aggregates as agg
from sluice.streaming.drain import drain_listing_topic

TOPIC_FILE = "listing_topic.parquet"
#: Repaired messages are a batch of their own in the rental table, before those of the stream.
REPAIRED_BATCH = -1


def topic_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None, kafka_options: dict | None = None) -> DataFrame:
    """The listing topic as a stream.

    A topic table of several files is a folder and streamed as such; a single
    file is picked by name from the folder around it, because the file source
    takes folders only.  With ``kafka_options`` (``kafka.bootstrap.servers``,
    ``subscribe``, ...) the topic is read from Kafka instead.  The two limits
    bound a micro-batch.
    """
    if kafka_options is not None:
        return read_topic_stream(spark, kafka_options=kafka_options, max_offsets_per_trigger=max_offsets_per_trigger,
                                 min_partitions=spark.sparkContext.defaultParallelism)
    table = f"{root.rstrip('/')}/{TOPIC_FILE}"
    if is_folder(spark, table):
        return read_topic_stream(spark, table, max_files_per_trigger=max_files_per_trigger)
    return read_topic_stream(spark, root, file_glob=TOPIC_FILE, max_files_per_trigger=max_files_per_trigger)


def rental_consume(spark: SparkSession, root: str, work_dir: str | None = None,
                   jdbc_target: dict | None = None, **source) -> DataFrame:
    """Drain the topic into car_rental_data; returns the rows this run appended."""
    base = work_dir or new_work_dir(spark, "rental-consume")
    messages = topic_stream(spark, root, **source)
    result = drain_listing_topic(messages, f"{base}/car_rental_data", f"{base}/quarantine", f"{base}/checkpoint",
                                 jdbc_target=jdbc_target)
    return result.rows(spark)


def rental_quarantine_replay(spark: SparkSession, root: str, work_dir: str | None = None, **source) -> DataFrame:
    """Drain the topic, then repair what can be repaired of its quarantine; returns each bad message with its outcome.

    Repaired rows join ``<work_dir>/car_rental_data`` as one batch that every run replaces, so
    running again adds nothing; ``<work_dir>/still_bad`` lists the messages that stay in quarantine.
    """
    base = work_dir or new_work_dir(spark, "quarantine-replay")
    rental_consume(spark, root, base, **source)
    repair_messages(read_batches(spark, f"{base}/quarantine", QUARANTINE)).write.mode("overwrite").parquet(f"{base}/replay")
    judged = spark.read.parquet(f"{base}/replay")
    write_batch(judged.where("repaired").select(*CAR_RENTAL_ORDER), f"{base}/car_rental_data", REPAIRED_BATCH)
    judged.where("not repaired").select("partition", "offset", "reason").write.mode("overwrite").parquet(f"{base}/still_bad")
    return judged


def stream_location_demand(spark: SparkSession, root: str, work_dir: str | None = None, **source) -> DataFrame:
    base = work_dir or new_work_dir(spark, "location-demand")
    messages = topic_stream(spark, root, **source)
    agg.run_update_aggregate(agg.location_demand_totals(messages),
                             f"{base}/totals", f"{base}/checkpoint")
    return agg.read_latest(spark, f"{base}/totals", ["state", "city"], agg.LOCATION_DEMAND)


def stream_customer_preferences(spark: SparkSession, root: str, work_dir: str | None = None, **source) -> DataFrame:
    base = work_dir or new_work_dir(spark, "customer-preferences")
    messages = topic_stream(spark, root, **source)
    agg.run_update_aggregate(agg.customer_preference_totals(messages),
                             f"{base}/totals", f"{base}/checkpoint")
    return agg.read_latest(spark, f"{base}/totals", ["type", "fueltype"], agg.CUSTOMER_PREFERENCES)


def stream_reject_counts(spark: SparkSession, root: str, work_dir: str | None = None, **source) -> DataFrame:
    base = work_dir or new_work_dir(spark, "reject-counts")
    messages = topic_stream(spark, root, **source)
    agg.run_update_aggregate(agg.reject_totals(messages),
                             f"{base}/totals", f"{base}/checkpoint")
    return agg.reject_counts(spark, f"{base}/totals")


def topic_hourly_volume(spark: SparkSession, root: str, work_dir: str | None = None, **source) -> DataFrame:
    base = work_dir or new_work_dir(spark, "hourly-volume")
    messages = topic_stream(spark, root, **source)
    agg.run_hourly_volume(messages, f"{base}/partials", f"{base}/checkpoint")
    return agg.hourly_volume(spark, f"{base}/partials")


def topic_archive(spark: SparkSession, root: str, work_dir: str | None = None, **source) -> DataFrame:
    """Land the raw topic partitioned by ingest date; returns the archived rows."""
    base = work_dir or new_work_dir(spark, "topic-archive")
    messages = topic_stream(spark, root, **source)
    agg.archive_topic(messages, f"{base}/archive", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/archive").select("partition", "offset", "timestamp", "value", "ingest_date")

