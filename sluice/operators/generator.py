"""Synthetic rental listings generated as a Spark job over ``spark.range(n)``.

Every random draw is a uniform value in [0, 1) hashed from (seed, field
name, row id), so the same seed gives the same rows under any partitioning
and no row depends on another.  Owner ids come from a permutation of the id
range, which makes them distinct without any shuffle or shared state.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.listings import LATITUDE_RANGE, LONGITUDE_RANGE, city_states_by_name

# Fuel types with their weights (normalised before drawing).
FUEL_WEIGHTS = [("Hybrid", 0.09), ("Gasoline", 0.45), ("Electric", 0.16), ("Diesel", 0.30)]
# Vehicle types with their weights; the first type whose cumulative weight
# reaches the draw wins.
TYPE_WEIGHTS = [("Van", 0.10), ("Truck", 0.15), ("SUV", 0.30), ("Sedan", 0.30), ("Minivan", 0.15)]
# Daily-rate factor per vehicle type; other types use 1.0.
TYPE_RATE_FACTORS = {"Sedan": 1.0, "SUV": 1.2, "Truck": 1.5, "Van": 1.3, "Minivan": 1.4}
# Major cities: picked uniformly 30% of the time; they raise rate and trips by 1.5.
MAJOR_CITIES = ["Los Angeles", "New York City", "Chicago", "Houston", "Miami"]
MAJOR_CITY_SHARE = 0.3
MAJOR_CITY_FACTOR = 1.5
# Fixed ratings drawn in the last 10% of rows.
RATING_CHOICES = [3.0, 3.3, 3.5, 3.6, 4.0, 4.1, 4.5, 4.7, 4.8, 5.0]
OWNER_ID_RANGE = (10_000, 999_999)
YEAR_RANGE = (2000, 2023)
BASE_TRIPS_RANGE = (50, 200)
REVIEW_RANGE = (0, 350)
BASE_RATE_CENTS = (3_000, 150_000)
DEFAULT_ROWS = 102_545

# Parts of invented city names (stem + suffix).
NAME_STEMS = [
    "Amber", "Ash", "Aspen", "Bay", "Bear", "Birch", "Brook", "Cedar", "Clear", "Copper",
    "Crystal", "Deer", "East", "Elm", "Fair", "Falcon", "Fern", "Glen", "Gold", "Granite",
    "Green", "Hawk", "Hazel", "High", "Holly", "Iron", "Lake", "Laurel", "Maple", "Meadow",
    "Mill", "North", "Oak", "Pine", "Red", "River", "Rock", "Rose", "Sand", "Silver",
    "South", "Spring", "Stone", "Sun", "Timber", "Valley", "West", "White", "Willow", "Wolf",
]
NAME_SUFFIXES = [
    "bridge", "brook", "burg", "dale", "field", "ford", "grove", "haven", "hill", "land",
    "mont", "port", "ridge", "side", "ton", "vale", "view", "ville", "water", "wood",
]

_MASK52 = (1 << 52) - 1


def uniform(seed: int, field: str) -> Column:
    """Uniform [0, 1) value hashed from (seed, field, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col("id"))
    return h.bitwiseAND(F.lit(_MASK52)).cast("double") / F.lit(float(1 << 52))


def uniform_int(seed: int, field: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi] inclusive."""
    return (F.lit(lo) + F.floor(uniform(seed, field) * (hi - lo + 1))).cast("bigint")


def weighted_choice(u: Column, weights: list[tuple[str, float]]) -> Column:
    """The first value whose cumulative (normalised) weight reaches ``u``."""
    total = sum(w for _, w in weights)
    expr = None
    cum = 0.0
    for value, w in weights[:-1]:
        cum += w / total
        expr = (F.when(u < cum, F.lit(value)) if expr is None else expr.when(u < cum, F.lit(value)))
    return expr.otherwise(F.lit(weights[-1][0]))


def rate_factor(type_col: Column) -> Column:
    args = []
    for t, f in TYPE_RATE_FACTORS.items():
        args += [F.lit(t), F.lit(f)]
    return F.coalesce(F.try_element_at(F.create_map(*args), type_col), F.lit(1.0))


def city_factor(city: Column) -> Column:
    """1.5 in a major city (exact, case-sensitive name), else 1.0."""
    return F.when(city.isin(MAJOR_CITIES), F.lit(MAJOR_CITY_FACTOR)).otherwise(F.lit(1.0))


def adjusted_daily_rate(base: Column, vehicle_type: Column, city: Column) -> Column:
    """(base x type factor) x city factor, not rounded."""
    return base * rate_factor(vehicle_type) * city_factor(city)


def adjusted_trips(base: Column, city: Column) -> Column:
    """Base trips x city factor, truncated to an integer (53 -> 79 in a major city)."""
    return (base * city_factor(city)).cast("int")


def owner_permutation(id_col: Column, seed: int, lo: int, hi: int) -> Column:
    """Distinct ids in [lo, hi]: an affine permutation of the row id."""
    size = hi - lo + 1
    mult = next(m for m in range(int(size * 0.6180339887) | 1, 2 * size) if math.gcd(m, size) == 1)
    offset = (seed * 2_654_435_761) % size
    return (F.lit(lo) + F.pmod(id_col * F.lit(mult) + F.lit(offset), F.lit(size))).cast("bigint")


def _scaled(seed: int, field: str, lo: float, hi: float, digits: int) -> Column:
    scale = 10 ** digits
    lo_i, hi_i = round(lo * scale), round(hi * scale)
    return uniform_int(seed, field, lo_i, hi_i).cast("double") / F.lit(float(scale))


def generate_listings(spark: SparkSession, n: int, city_states: DataFrame, make_models: DataFrame,
                      seed: int = 0, consistent_type: bool = False,
                      owner_id_range: tuple[int, int] = OWNER_ID_RANGE,
                      num_partitions: int | None = None) -> DataFrame:
    """``n`` synthetic listings with the listing CSV's columns, typed.

    ``consistent_type`` prices each listing by its stored type; by default
    the price uses a separate type draw.
    Raises when ``n`` exceeds the owner id range.
    """
    lo, hi = owner_id_range
    if n > hi - lo + 1:
        raise ValueError(f"{n} listings need more distinct owner ids than {lo}..{hi} holds")
    makes = make_models.select("ordinal", "make", "models")
    n_makes = makes.count()
    # The catalogue has a handful of rows; number them densely for the draw.
    makes = makes.withColumn("make_idx", F.row_number().over(Window.orderBy("ordinal")) - 1)
    lookup = city_states_by_name(city_states).select("city_key", "first_state")
    states = city_states.agg(F.array_sort(F.collect_set("state")).alias("all_states"))

    rows = spark.range(0, n, 1, num_partitions)

    def u(field: str) -> Column:
        return uniform(seed, field)

    def pick(values: list, field: str) -> Column:
        """A uniform pick from a fixed list."""
        return F.element_at(F.array(*map(F.lit, values)), (F.floor(u(field) * len(values)) + 1).cast("int"))

    stem = pick(NAME_STEMS, "stem")
    suffix = pick(NAME_SUFFIXES, "suffix")
    major = pick(MAJOR_CITIES, "major")
    city = F.when(u("city") < MAJOR_CITY_SHARE, major).otherwise(F.concat(stem, suffix))
    stored_type = weighted_choice(u("type"), TYPE_WEIGHTS)
    price_type = stored_type if consistent_type else weighted_choice(u("price_type"), TYPE_WEIGHTS)
    r = u("rating")
    choice = pick(RATING_CHOICES, "rating_pick")
    rating = (
        F.when(r < 0.5, F.round(F.lit(3.0) + F.lit(2.0) * u("rating_value"), 1))
        .when(r < 0.7, F.lit(4.4)).when(r < 0.9, F.lit(4.8)).otherwise(choice)
    )
    base = rows.select(
        "id",
        city.alias("city"),
        (F.floor(u("make") * n_makes)).cast("int").alias("make_idx"),
        u("model").alias("u_model"),
        u("state").alias("u_state"),
        weighted_choice(u("fuel"), FUEL_WEIGHTS).alias("fuelType"),
        rating.alias("rating"),
        uniform_int(seed, "trips", *BASE_TRIPS_RANGE).alias("base_trips"),
        uniform_int(seed, "reviews", *REVIEW_RANGE).cast("int").alias("reviewCount"),
        _scaled(seed, "latitude", *LATITUDE_RANGE, 6).alias("latitude"),
        _scaled(seed, "longitude", *LONGITUDE_RANGE, 6).alias("longitude"),
        owner_permutation(F.col("id"), seed, lo, hi).alias("owner_id"),
        stored_type.alias("type"),
        (uniform_int(seed, "rate", *BASE_RATE_CENTS).cast("double") / 100.0).alias("base_rate"),
        price_type.alias("price_type"),
        uniform_int(seed, "year", *YEAR_RANGE).cast("int").alias("year"),
    )
    # The catalogues are checked against a row bound; the state list is one row.
    joined = (
        base.join(makes, "make_idx", "left")
        .join(lookup, F.lower(F.col("city")) == F.col("city_key"), "left")
        .crossJoin(F.broadcast(states))
    )
    fallback = F.element_at("all_states", (F.floor(F.col("u_state") * F.size("all_states")) + 1).cast("int"))
    return joined.select(
        "fuelType",
        F.col("rating").cast("double").alias("rating"),
        adjusted_trips(F.col("base_trips"), F.col("city")).alias("renterTripsTaken"),
        "reviewCount",
        "city",
        F.lit("US").alias("Country"),
        F.coalesce("first_state", fallback).alias("state"),
        "latitude", "longitude", "owner_id", "type",
        adjusted_daily_rate(F.col("base_rate"), F.col("price_type"), F.col("city")).alias("daily_rate"),
        "make",
        F.element_at("models", (F.floor(F.col("u_model") * F.size("models")) + 1).cast("int")).alias("model"),
        "year",
        F.col("city").alias("airport_city"),
    )
