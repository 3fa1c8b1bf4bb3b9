"""Audits of a message topic: validity, offsets, lateness and repeated payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.messages import decode_messages, reason_column

# Offsets per block when looking for late messages; see partition_offsets.
LATE_BLOCK_OFFSETS = 1 << 16


def message_check(topic: DataFrame) -> DataFrame:
    """Status ('ok' or 'bad') and rejection reason of every message."""
    decoded = decode_messages(topic).select("partition", "offset", reason_column().alias("reason"))
    return decoded.select(
        "partition", "offset",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        "reason",
    )


def partition_offsets(topic: DataFrame, block: int = LATE_BLOCK_OFFSETS) -> DataFrame:
    """Per (topic, partition): counts, offset range, gaps, time range, late messages.

    A message is late when some message of its partition with a smaller
    offset has a later timestamp.  One topic partition can hold a large
    share of all messages, so the running maximum is computed in blocks of
    ``block`` offsets: a window over block maxima (few rows) gives the
    maximum before each block, and a window within each (partition, block)
    gives the rest.  No task ever holds more than one block.
    """
    msgs = topic.select("topic", "partition", "offset", "timestamp").withColumn(
        "blk", F.floor(F.col("offset") / F.lit(block))
    )
    blocks = msgs.groupBy("topic", "partition", "blk").agg(F.max("timestamp").alias("blk_max"))
    wb = Window.partitionBy("topic", "partition").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("topic", "partition", "blk", F.max("blk_max").over(wb).alias("before_blk"))
    wi = Window.partitionBy("topic", "partition", "blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    inner = msgs.withColumn("before_in_blk", F.max("timestamp").over(wi))
    flagged = inner.join(before, ["topic", "partition", "blk"]).withColumn(
        "late",
        F.col("timestamp") < F.greatest(
            F.coalesce("before_blk", F.col("timestamp")), F.coalesce("before_in_blk", F.col("timestamp"))
        ),
    )
    return flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if("late").alias("late_messages"),
    ).select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_ts", "last_ts", "late_messages",
    )


def repeat_payloads(topic: DataFrame) -> DataFrame:
    """Payloads (exact bytes) delivered at least twice, with their first occurrence.

    A first pass counts 32-byte digests, so only digests seen twice move on;
    the exact grouping then runs on those messages alone.  Most payloads are
    unique, so the full bytes of the topic are never shuffled, and a digest
    collision only adds a candidate that the exact pass sorts out.
    """
    messages = topic.where(F.col("value").isNotNull()).select(
        "partition", "offset", "value", F.unhex(F.sha2("value", 256)).alias("digest")
    )
    repeated = messages.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    candidates = messages.join(repeated.select("digest"), "digest", "left_semi")
    per_payload = candidates.groupBy("value").agg(
        F.min(F.struct("partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
    )
    return per_payload.where(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies", "partitions",
    )


def consumer_lag(topic: DataFrame, commits: DataFrame) -> DataFrame:
    """Per reader checkpoint and topic partition: unread messages and the oldest one's timestamp.

    The commit with the highest ``commit_id`` counts.  Messages are first
    combined per span between neighbouring committed offsets, so each is read
    once however many readers there are, and a hot partition leaves few rows.
    """
    part = ["topic", "partition"]
    committed = commits.groupBy("checkpoint", *part).agg(F.max_by("committed_offset", "commit_id").alias("committed_offset"))
    bounds = committed.groupBy(*part).agg(F.collect_set("committed_offset").alias("bounds"))
    passed = F.size(F.filter(F.coalesce("bounds", F.array().cast("array<bigint>")), lambda b: b <= F.col("offset")))
    spans = topic.select(*part, "offset", "timestamp").join(bounds, part, "left").groupBy(*part, passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("first"), F.min("timestamp").alias("oldest")
    )
    # Every reader is paired with every partition: that is the result's own size.
    readers = commits.select("checkpoint").distinct()
    unread = F.col("committed_offset").isNull() | (F.col("first") >= F.col("committed_offset"))
    return spans.crossJoin(readers).join(committed, ["checkpoint", *part], "left").groupBy("checkpoint", *part).agg(
        F.max("committed_offset").alias("committed_offset"),
        F.coalesce(F.sum(F.when(unread, F.col("n"))), F.lit(0)).alias("messages_behind"),
        F.min(F.when(unread, F.col("oldest"))).alias("oldest_unread_ts"),
    )
