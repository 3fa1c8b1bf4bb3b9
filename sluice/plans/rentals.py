"""Topic and rental-table jobs over a folder of tables.

``root`` holds ``listing_topic`` (the listing topic as a log reader returns
it).  The reports read ``car_rental_data`` as the topic drain loads it: one
flat row per valid message, resent payloads counted again.  The batch form
below applies the same decoding the streaming drain uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.messages import CAR_RENTAL_ORDER, car_rental_rows, decode_messages
from sluice.operators import rental_reports as reports
from sluice.operators import topic as topic_ops
from sluice.operators import nearest, segments, trips_model
from sluice.session import new_work_dir, path_exists, read_table, spread, table_path

TOPIC_TABLE = "listing_topic"


def listing_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TOPIC_TABLE)


def car_rental_data(spark: SparkSession, root: str) -> DataFrame:
    """car_rental_data as loaded under ``root``, or else its rows decoded from every valid message of the topic."""
    if path_exists(spark, table_path(root, "car_rental_data")):
        return read_table(spark, root, "car_rental_data").select(*CAR_RENTAL_ORDER)
    return car_rental_rows(decode_messages(spread(listing_topic(spark, root))))


def rental_message_check(spark: SparkSession, root: str) -> DataFrame:
    return topic_ops.message_check(spread(listing_topic(spark, root)))


def topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    return topic_ops.partition_offsets(listing_topic(spark, root))


def rental_repeat_payloads(spark: SparkSession, root: str) -> DataFrame:
    return topic_ops.repeat_payloads(listing_topic(spark, root))


def report_location_demand(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.report_location_demand(car_rental_data(spark, root), k)


def report_model_popularity(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.report_model_popularity(car_rental_data(spark, root), k)


def report_owner_popularity(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.report_owner_popularity(car_rental_data(spark, root), k)


def report_customer_preferences(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_customer_preferences(car_rental_data(spark, root))


def distinct_owners_by_state_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_owners_by_state_approx(car_rental_data(spark, root))


def rate_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.rate_quantiles_by_type(car_rental_data(spark, root))


def owner_fleet_sizes(spark: SparkSession, root: str) -> DataFrame:
    return reports.owner_fleet_sizes(car_rental_data(spark, root))


def top_models_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_models_by_state(car_rental_data(spark, root))


def fuel_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.fuel_mix_by_state(car_rental_data(spark, root))


def listing_density_grid(spark: SparkSession, root: str) -> DataFrame:
    return reports.listing_density_grid(car_rental_data(spark, root))


def owner_state_spread(spark: SparkSession, root: str) -> DataFrame:
    return reports.owner_state_spread(car_rental_data(spark, root))


def rental_rate_by_city_tier(spark: SparkSession, root: str) -> DataFrame:
    return reports.rental_rate_by_city_tier(car_rental_data(spark, root))


def topic_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag of every reader in ``topic_checkpoints`` on every partition of the topic."""
    return topic_ops.consumer_lag(listing_topic(spark, root), read_table(spark, root, "topic_checkpoints"))


def rental_price_position(spark: SparkSession, root: str) -> DataFrame:
    """Daily rate of each listing message against its market; the few columns needed are decoded once and stored."""
    rows = car_rental_rows(decode_messages(spread(listing_topic(spark, root))), "partition", "offset")
    path = new_work_dir(spark, "rates")
    rows.select("partition", "offset", "type", "city", "daily_rate").write.parquet(path)
    return reports.price_position(spark.read.parquet(path))


def owner_fleet_suggestions(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Models that each owner could add, by demand in the owner's states; trips are summed once and stored."""
    keys = ["owner_id", "state", "make", "model"]
    rows = car_rental_data(spark, root).groupBy(*keys).agg(F.coalesce(F.sum("rentertripstaken"), F.lit(0)).alias("trips"))
    path = new_work_dir(spark, "owner-models")
    rows.write.parquet(path)
    return reports.fleet_suggestions(spark.read.parquet(path).dropna(subset=keys), k)


def rental_trips_model(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Predicted trips of every fifth listing message, from a model that learned from the others.

    Messages equal to a held-out one are not learned from.  The model is kept in
    ``<work_dir>/model`` and each attribute's influence in ``<work_dir>/influence``.
    """
    base = work_dir or new_work_dir(spark, "trips-model")
    digested = spread(listing_topic(spark, root)).withColumn("digest", F.sha2("value", 256))
    rows = car_rental_rows(decode_messages(digested), "partition", "offset", "digest")
    rows.where(F.col(trips_model.TARGET).isNotNull()).write.mode("overwrite").parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    held_out = rows.where(F.col("offset") % 5 == 0)
    learned = rows.where(F.col("offset") % 5 != 0).join(held_out.select("digest").distinct(), "digest", "left_anti")
    if learned.isEmpty():
        predicted = held_out.withColumn("predicted_trips", F.lit(0.0))
    else:
        model = trips_model.fit_trips(learned)
        model.write().overwrite().save(f"{base}/model")
        shares = spark.createDataFrame(list(trips_model.influence(model).items()), "attribute string, share double")
        shares.write.mode("overwrite").parquet(f"{base}/influence")
        predicted = trips_model.predict_trips(model, held_out)
    return predicted.select("partition", "offset", F.col(trips_model.TARGET).alias("trips"), "predicted_trips")


def rental_segments(spark: SparkSession, root: str, k: int = 6, work_dir: str | None = None) -> DataFrame:
    """The market segment, from 1 to ``k``, of every valid listing message.

    The model that assigns new listings is kept in ``<work_dir>/model``, each segment's
    size and mean attributes in ``<work_dir>/segments``.
    """
    base = work_dir or new_work_dir(spark, "segments")
    rows = car_rental_rows(decode_messages(spread(listing_topic(spark, root))), "partition", "offset")
    rows.select("partition", "offset", *segments.PROFILE).write.mode("overwrite").parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    if rows.isEmpty():
        return rows.select("partition", "offset", F.lit(1).alias("segment"))
    model = segments.fit_segments(rows, k)
    model.write().overwrite().save(f"{base}/model")
    assigned = segments.assign_segments(model, rows)
    segments.describe_segments(assigned).write.mode("overwrite").parquet(f"{base}/segments")
    return assigned.select("partition", "offset", "segment")


def rental_nearest_alternative(spark: SparkSession, root: str) -> DataFrame:
    """For each listing message, the nearest one of the same vehicle type from another owner."""
    rows = car_rental_rows(decode_messages(spread(listing_topic(spark, root))), "partition", "offset")
    path = new_work_dir(spark, "places")
    rows.select("partition", "offset", "type", "owner_id", "latitude", "longitude").write.parquet(path)
    return nearest.nearest_alternatives(spark.read.parquet(path))
