"""Reports over the flat ``car_rental_data`` table.

Groups keep text exactly as stored (case, spaces, Unicode) and NULL forms its
own group.  Top-k reports take the k best groups with ``orderBy().limit(k)``,
which Spark runs as a per-partition top-k plus a final merge of k rows per
partition, never a global sort; ranks are numbered over those k rows only.
A hot group (one fleet owner holding a large share of rows) is absorbed by
map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.generator import MAJOR_CITIES
from sluice.session import new_work_dir

FUEL_TYPES = ["Hybrid", "Gasoline", "Electric", "Diesel"]


def _rank_top_k(groups: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = groups.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def report_location_demand(rows: DataFrame, k: int = 20) -> DataFrame:
    """Top k (state, city) pairs by total trips, with listings and mean daily rate."""
    groups = rows.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("rentertripstaken").cast("bigint").alias("total_trips"),
        F.avg("daily_rate").alias("mean_rate"),
    )
    order = [F.col("total_trips").desc_nulls_last(), F.col("state").asc_nulls_first(), F.col("city").asc_nulls_first()]
    return _rank_top_k(groups, order, k)


def report_model_popularity(rows: DataFrame, k: int = 20) -> DataFrame:
    """Top k (make, model) pairs by total trips, with listings and mean rating."""
    groups = rows.groupBy("make", "model").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("rentertripstaken").cast("bigint").alias("total_trips"),
        F.avg("rating").alias("mean_rating"),
    )
    order = [F.col("total_trips").desc_nulls_last(), F.col("make").asc_nulls_first(), F.col("model").asc_nulls_first()]
    return _rank_top_k(groups, order, k)


def report_owner_popularity(rows: DataFrame, k: int = 20) -> DataFrame:
    """Top k owners by total trips, with listings and total reviews."""
    groups = rows.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("rentertripstaken").cast("bigint").alias("total_trips"),
        F.sum("reviewcount").cast("bigint").alias("total_reviews"),
    )
    order = [F.col("total_trips").desc_nulls_last(), F.col("owner_id").asc_nulls_first()]
    return _rank_top_k(groups, order, k)


def report_customer_preferences(rows: DataFrame) -> DataFrame:
    """Trips, trip share, mean rating and mean rate per (type, fueltype).

    The share (null when nobody took a trip) divides by the grand total, a one-row aggregate attached with a
    broadcast cross join.
    """
    groups = rows.groupBy("type", "fueltype").agg(
        F.coalesce(F.sum("rentertripstaken"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.avg("rating").alias("mean_rating"),
        F.avg("daily_rate").alias("mean_rate"),
    )
    total = groups.agg(F.sum("total_trips").alias("all_trips"))
    return groups.crossJoin(F.broadcast(total)).select(
        "type", "fueltype", "total_trips",
        F.try_divide("total_trips", "all_trips").cast("double").alias("trip_share"),
        "mean_rating", "mean_rate",
    )


def distinct_owners_by_state_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Listings and an estimate of distinct owners per state (HyperLogLog++)."""
    return rows.where(F.col("owner_id").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct("owner_id", rsd).alias("owners_est"),
    )


def rate_quantiles_by_type(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rows and approximate 50th, 90th and 99th percentile daily rate per type.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most n / accuracy) and returns values that occur in the data.
    """
    q = F.percentile_approx("daily_rate", [0.5, 0.9, 0.99], accuracy)
    agg = rows.where(F.col("daily_rate").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def owner_fleet_sizes(rows: DataFrame) -> DataFrame:
    """Number of owners per fleet size (listings per owner)."""
    fleets = rows.where(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("fleet_size")
    )
    return fleets.groupBy("fleet_size").agg(F.count(F.lit(1)).alias("owners")).withColumn(
        "listings", F.col("fleet_size") * F.col("owners")
    )


def top_models_by_state(rows: DataFrame, k: int = 3) -> DataFrame:
    """The k most listed (make, model) pairs in each state.

    Rows are first counted per (state, make, model); the per-state window
    then runs over one row per pair, not over listings.
    """
    pairs = rows.groupBy("state", "make", "model").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy("state").orderBy(
        F.col("listings").desc(), F.col("make").asc_nulls_first(), F.col("model").asc_nulls_first()
    )
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("state", "make", "model", "listings", "rank")


def fuel_mix_by_state(rows: DataFrame) -> DataFrame:
    """Share of listings per fuel type in each state; other fuels in one column."""
    counts = [F.count_if(F.col("fueltype") == f).alias(f.lower()) for f in FUEL_TYPES]
    agg = rows.groupBy("state").agg(F.count(F.lit(1)).alias("listings"), *counts)
    shares = [(F.col(f.lower()) / F.col("listings")).alias(f.lower()) for f in FUEL_TYPES]
    named = sum((F.col(f.lower()) for f in FUEL_TYPES), F.lit(0))
    return agg.select(
        "state", "listings", *shares,
        ((F.col("listings") - named) / F.col("listings")).alias("other_fuel"),
    )


def listing_density_grid(rows: DataFrame) -> DataFrame:
    """Listings, mean daily rate and distinct owners per one-degree cell; places too large for a cell number have none."""
    cells = rows.select(
        "*", F.floor("latitude").try_cast("int").alias("cell_lat"), F.floor("longitude").try_cast("int").alias("cell_lon")
    )
    return cells.where("cell_lat is not null and cell_lon is not null").groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("daily_rate").alias("mean_rate"),
        F.count_distinct("owner_id").alias("owners"),
    )


def owner_state_spread(rows: DataFrame) -> DataFrame:
    """Owners whose listings span at least two states, with city and listing counts."""
    agg = rows.where(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count_distinct("state").alias("states"),
        F.count_distinct("city").alias("cities"),
        F.count(F.lit(1)).alias("listings"),
    )
    return agg.where(F.col("states") >= 2)


def rental_rate_by_city_tier(rows: DataFrame) -> DataFrame:
    """Listings, mean daily rate and mean trips per vehicle type in major versus other cities.

    A city is major when it is exactly one of the generator's five major
    cities, whose listings are priced and booked 1.5 times higher.
    """
    tier = F.when(F.col("city").isin(MAJOR_CITIES), F.lit("major")).otherwise(F.lit("other"))
    return rows.groupBy("type", tier.alias("city_tier")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("daily_rate").alias("mean_rate"),
        F.avg("rentertripstaken").alias("mean_trips"),
    )


def price_position(rows: DataFrame) -> DataFrame:
    """Each listing's daily rate against its market: listings of the same type in the same city.

    Takes ``partition``, ``offset``, ``type``, ``city`` and ``daily_rate``; rows
    without a rate are left out.  Cities are compared without case and outer
    spaces.  Listings are counted per market and rate first, and those rates are
    ordered within steps of one unit, so a city with a large part of all
    listings never lands in one task.
    """
    # Lower-casing by character: these two letters would otherwise depend on their surroundings.
    city = F.lower(F.translate(F.trim("city"), "\u0130\u03a3", "i\u03c3"))
    rated = rows.where(F.col("daily_rate").isNotNull()).select(
        "partition", "offset", F.struct("type", city.alias("city")).alias("market"), "daily_rate"
    )
    rates = rated.groupBy("market", "daily_rate").agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor("daily_rate"))
    earlier = (Window.unboundedPreceding, -1)
    of_market, of_step = Window.partitionBy("market"), Window.partitionBy("market", "step")
    steps = rates.groupBy("market", "step").agg(F.sum("n").alias("n")).select(
        "market", "step",
        F.coalesce(F.sum("n").over(of_market.orderBy("step").rowsBetween(*earlier)), F.lit(0)).alias("below"),
        F.sum("n").over(of_market).alias("market_listings"),
    )
    inside = F.coalesce(F.sum("n").over(of_step.orderBy("daily_rate").rowsBetween(*earlier)), F.lit(0))
    ranked = rates.withColumn("inside", inside).join(steps, ["market", "step"]).select(
        "market", "daily_rate", "n", "market_listings", (F.col("below") + F.col("inside")).alias("cheaper")
    )

    def rate_at(place: Column) -> Column:
        return F.max(F.when((F.col("cheaper") <= place) & (place < F.col("cheaper") + F.col("n")), F.col("daily_rate")))

    middle = (rate_at(F.floor((F.col("market_listings") - 1) / 2)) + rate_at(F.floor(F.col("market_listings") / 2))) / 2
    medians = ranked.groupBy("market").agg(middle.alias("market_median"))
    return rated.join(ranked, ["market", "daily_rate"]).join(medians, "market").select(
        "partition", "offset", "daily_rate", "market_listings", "market_median",
        (F.col("cheaper") / F.col("market_listings")).alias("cheaper_share"),
    )


def fleet_suggestions(rows: DataFrame, k: int = 3) -> DataFrame:
    """Per owner, the ``k`` models most in demand in the owner's states that the owner does not list.

    Takes ``owner_id``, ``state``, ``make``, ``model`` and ``trips``; rows with a NULL in the first four take no part.
    Owners active in the same states share one ranking of models, so the work grows with
    the different sets of states times the models demanded there.  An owner with m models
    needs no more than the first k + m places, so owners with the same states and as many
    models share a shortlist of that length.
    """
    # With these filters in place joins add none of their own, so both uses of ``listed`` share one shuffle.
    rows = rows.where("owner_id is not null and state is not null and make is not null and model is not null")
    listed = rows.select("owner_id", "make", "model").distinct()
    active = rows.groupBy("owner_id").agg(F.array_sort(F.collect_set("state")).alias("states"))
    owners = active.join(listed.groupBy("owner_id").agg(F.count(F.lit(1)).alias("models")), "owner_id")
    # Stored, so that its size is known when the join is planned: the other side grows with the models of every state.
    path = new_work_dir(rows.sparkSession, "model-demand")
    rows.groupBy("state", "make", "model").agg(F.sum("trips").alias("demand")).write.parquet(path)
    demand = rows.sparkSession.read.parquet(path)
    areas = active.select("states").distinct().select("states", F.explode("states").alias("state"))
    in_area = areas.join(demand, "state").groupBy("states", "make", "model").agg(F.sum("demand").alias("demand"))
    best = [F.col("demand").desc(), "make", "model"]
    places = in_area.withColumn("place", F.row_number().over(Window.partitionBy("states").orderBy(*best)))
    sizes = owners.select("states", "models").distinct()
    shortlists = sizes.join(places, "states").where(F.col("place") <= F.col("models") + k)
    missing = owners.join(shortlists, ["states", "models"]).join(listed, ["owner_id", "make", "model"], "left_anti")
    ranked = missing.withColumn("rank", F.row_number().over(Window.partitionBy("owner_id").orderBy("place")).cast("int"))
    return ranked.where(F.col("rank") <= k).select("owner_id", "make", "model", "demand", "rank")
