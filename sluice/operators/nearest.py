"""The nearest listing of the same type from another owner.

Listings are gathered into places first, so many at one spot cost one search.  Places
are points on the unit sphere, where neither poles nor the date line need care, in
nested cells.  Each place first looks around its tile, a cell of a bounded number of
places.  What it finds there is final if no border of the tile is nearer.

Only places near a border, or among their own owner's, go on.  Their search goes down
through the cells: it drops those that hold only its own owner, and those that lie
further off than some other owner's place already seen.  What is left per search is a
few cells at each level, however large or crowded the table is, so no place is compared
with all others.

The cells are divided down to leaves of a few places.  A place's leaf is found along with
its tile, so the search reads one row per leaf, and the places themselves only once, when
those of the leaves that are left are compared.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.session import new_work_dir

EARTH_KM = 6371.0
#: Cells of the finest level halve the sphere's width this many times (about 6 m); each level has this many fewer.
FINEST, STEP = 21, 3
#: Places of a cell that are compared one by one; a cell with more is divided.
LEAF_PLACES = 32
#: Places of a tile at most; a fuller cell is divided into those this many levels further down.
TILE_PLACES, TILE_STEP = 16384, 2
#: Levels whose cells are counted in one pass over the places.
COUNTED_LEVELS = 10
#: Places that one looks at on each side in its tile; a longer look is left to the search through the cells.
REACH = 1000
AXES = "xyz"


def nearest_alternatives(rows: DataFrame, tile_places: int = TILE_PLACES) -> DataFrame:
    """For each row, the nearest row of the same ``type`` with another ``owner_id``, and its distance.

    Takes ``partition``, ``offset``, ``type``, ``owner_id``, ``latitude`` and ``longitude`` and
    returns ``partition``, ``offset``, ``alt_partition``, ``alt_offset`` and ``distance_km``.  Rows
    without an owner or with coordinates that are missing or off the globe take no part.
    A NULL type is a type of its own.  Without an alternative the last three are NULL.
    """
    pole = F.abs("latitude") == 90
    longitude = F.when(pole, 0.0).when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    located = rows.where("owner_id is not null and latitude between -90 and 90 and longitude between -180 and 180").select(
        "partition", "offset", "owner_id", F.struct(F.col("type").isNull(), F.coalesce("type", F.lit(""))).cast("struct<missing:boolean,name:string>").alias("kind"),
        F.col("latitude").alias("lat"), longitude.alias("lon"),
    )
    message = F.struct("owner_id", "partition", "offset")
    places = _stored(located.groupBy("kind", "lat", "lon").agg(F.min(message).alias("low"), F.max(message).alias("high")).select("*", *_point()))
    looked = _stored(_look_around(places, tile_places))
    result = ["kind", "lat", "lon", "low", "high", "near"]
    known, wanted = looked.where("settled").select(*result), _stored(looked.where("not settled").drop("settled", "leaf"))
    if not wanted.isEmpty():
        found = _search(wanted.select("kind", "owner_id", *AXES, "best"), looked)
        searched = wanted.join(found, ["kind", "owner_id", *AXES], "left").withColumn("near", F.least("near", "found"))
        known = known.union(searched.select(*result))
    here = F.when(F.col("owner_id") != F.col("low.owner_id"), F.col("low")).when(F.col("owner_id") != F.col("high.owner_id"), F.col("high"))
    return located.join(known, ["kind", "lat", "lon"]).withColumn("here", here).select(
        "partition", "offset",
        F.coalesce("here.partition", "near.partition").alias("alt_partition"),
        F.coalesce("here.offset", "near.offset").alias("alt_offset"),
        F.when(F.col("here").isNotNull(), 0.0).otherwise(F.col("near.distance_km")).alias("distance_km"),
    )


def _stored(rows: DataFrame) -> DataFrame:
    path = new_work_dir(rows.sparkSession, "nearest")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _point() -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cell(level: int | Column, point: str = "") -> Column:
    """Number of the cell that a point is in, at ``level`` halvings of the sphere's width; ``point`` is its columns' prefix."""
    axes = [F.least(F.floor((F.col(f"{point}{a}") + 1) * 2 ** (level - 1)), F.lit(2**level - 1)).cast("bigint") for a in AXES]
    return reduce(lambda cell, axis: F.shiftleft(cell, FINEST).bitwiseOR(axis), axes)


def _cell_above(level: int, counted: int) -> Column:
    """Number of the cell at ``level`` that holds the whole ``cell`` of the level ``counted``."""
    kept = reduce(lambda mask, axis: mask << FINEST | axis, [2**level - 1] * len(AXES))
    return F.shiftright("cell", counted - level).bitwiseAND(F.lit(kept).cast("bigint"))


def _squared(differences: list[Column]) -> Column:
    return reduce(add, [d * d for d in differences])


def _look_around(places: DataFrame, tile_places: int) -> DataFrame:
    """``places`` with the nearest message of another owner in the same tile: ``near``, ``best``, ``settled`` and ``leaf``.

    ``best`` is the squared straight distance, ``settled`` says that nothing outside the tile is
    nearer, or that the place has two owners, and ``leaf`` is the level of the place's leaf.
    """
    tiled, level, counted = places.withColumn("level", F.lit(0)), 0, -1
    while level + TILE_STEP <= FINEST:
        if level > counted:
            counted = min(level + COUNTED_LEVELS, FINEST) - TILE_STEP
            counts = _stored(tiled.where(F.col("level") == level).groupBy("kind", _cell(counted).alias("cell")).count())
        cells = counts.groupBy("kind", _cell_above(level, counted).alias("cell")).agg(F.sum("count").alias("count"))
        full = _stored(cells.where(F.col("count") > tile_places).select("kind", "cell", F.lit(True).alias("full")))
        if full.isEmpty():
            break
        tiled = tiled.withColumn("cell", _cell(level)).join(full, ["kind", "cell"], "left")
        level += TILE_STEP
        tiled = tiled.withColumn("level", F.when(F.col("full"), level).otherwise(F.col("level"))).drop("cell", "full")
    tiled = tiled.withColumn("cell", _cell(F.col("level")))
    looked = StructType([*tiled.schema.fields]).add("other", places.schema["low"].dataType)
    looked = looked.add("best", "double").add("distance_km", "double").add("settled", "boolean").add("leaf", "integer")
    near = F.when(F.col("other").isNotNull(), F.struct("distance_km", "other.partition", "other.offset"))
    return tiled.groupBy("kind", "level", "cell").applyInArrow(_nearest_in_tile, looked).select(
        *places.columns, F.col("low.owner_id").alias("owner_id"), near.alias("near"), "best", "settled", "leaf"
    )


def _nearest_in_tile(tile: pa.Table) -> pa.Table:
    """Sorted along the tile's longest axis, each place looks both ways until that axis alone puts the rest too far off."""
    points = np.column_stack([tile[a].to_numpy() for a in AXES])
    axis = np.ptp(points, axis=0).argmax()
    order = np.argsort(points[:, axis], kind="stable")
    tile, points, n = tile.take(pa.array(order)), points[order], len(order)
    low, high = (pc.struct_field(tile[c], "owner_id").to_numpy() for c in ("low", "high"))
    best, near = np.full(n, np.inf), np.full(n, -1)
    lone = np.flatnonzero(low == high) if low.min() != high.max() else np.array([], int)
    looking = {1: lone, -1: lone}
    for step in range(1, REACH + 1):
        for side, own in looking.items():
            other = own + side * step
            inside = (other >= 0) & (other < n)
            own, other = own[inside], other[inside]
            squares = (points[own] - points[other]) ** 2
            apart = squares[:, 0] + squares[:, 1] + squares[:, 2]
            nearer = (apart < best[own]) & ((low[other] != low[own]) | (high[other] != low[own]))
            best[own[nearer]], near[own[nearer]] = apart[nearer], other[nearer]
            looking[side] = own[squares[:, axis] < best[own]]
        if not any(own.size for own in looking.values()):
            break
    level = tile["level"][0].as_py()
    width = 2.0 ** (1 - level)
    into = (points + 1) % width
    border = np.minimum(into, width - into).min(axis=1) if level else np.full(n, np.inf)
    settled = (best <= border**2) | (low != high)
    settled[np.concatenate([*looking.values()])] = False
    messages = pa.chunked_array([*tile["low"].chunks, *tile["high"].chunks])
    other = messages.take(pa.array(np.where(low[near] != low, near, near + n), mask=near < 0))
    opposite = np.sqrt(((points + points[near]) ** 2).sum(axis=1))
    distance = 2 * EARTH_KM * np.arctan2(np.sqrt(best), opposite)
    for name, column in {"other": other, "best": pa.array(best), "distance_km": pa.array(distance), "settled": pa.array(settled), "leaf": pa.array(_leaf_levels(points, level))}.items():
        tile = tile.append_column(name, column)
    return tile


def _leaf_levels(points: np.ndarray, level: int) -> np.ndarray:
    """For each place of a tile of ``level``, the first level, from 1, that leaves few places in its cell."""
    levels, crowded = np.full(len(points), FINEST, np.int32), np.arange(len(points))
    for at in range(max(level, 1), FINEST):
        x, y, z = np.minimum((points[crowded] + 1) * 2.0 ** (at - 1), 2**at - 1).astype(np.int64).T
        _, cell, count = np.unique((x << FINEST | y) << FINEST | z, return_inverse=True, return_counts=True)
        few = count[cell] <= LEAF_PLACES
        levels[crowded[few]], crowded = at, crowded[~few]
        if not crowded.size:
            break
    return levels


def _search(wanted: DataFrame, places: DataFrame) -> DataFrame:
    """(``kind``, ``owner_id``, ``x``, ``y``, ``z``, ``found``): the nearest message of another owner for each wanted place.

    ``best`` of a wanted place is the squared distance within which there is one, or infinite.
    """
    place = ["kind", "owner_id", *AXES]
    leaves = _stored(places.groupBy("kind", "leaf", _cell(F.col("leaf")).alias("cell")).agg(
        F.min(F.struct("low.owner_id", *AXES)).alias("first"), F.max(F.struct("high.owner_id", *AXES)).alias("last"),
        *[f(a).alias(f"{f.__name__}_{a}") for a in AXES for f in (F.min, F.max)],
    ).drop("cell"))
    # Everything is one cell at first.
    open_cells, level, results = wanted.withColumn("cell", F.lit(0).cast("bigint")), 0, []
    while True:
        below = min(level + STEP, FINEST)
        # A leaf's least x, y and z are a point of its cell, though not always a place.
        inner = leaves.where(F.col("leaf") > level).withColumn("is_leaf", F.col("leaf") <= below).withColumn("leaf", F.least("leaf", F.lit(below)))
        cells = inner.groupBy("kind", _cell(level, "min_").alias("cell"), "is_leaf", "leaf", _cell(F.col("leaf"), "min_").alias("inner")).agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            *[f(f"{f.__name__}_{a}").alias(f"{f.__name__}_{a}") for a in AXES for f in (F.min, F.max)],
        )
        gaps = [F.greatest(F.col(f"min_{a}") - F.col(a), F.col(a) - F.col(f"max_{a}"), F.lit(0.0)) for a in AXES]
        seen = [F.when(F.col(f"{p}.owner_id") != F.col("owner_id"), _squared([F.col(f"{p}.{a}") - F.col(a) for a in AXES])) for p in ("first", "last")]
        met = open_cells.join(cells, ["kind", "cell"]).select(
            *place, F.col("inner").alias("cell"), "is_leaf", "leaf", "best", _squared(gaps).alias("gap"), F.least(*seen).alias("seen")
        ).where("seen is not null and gap <= best")
        best = F.least("best", F.min("seen").over(Window.partitionBy(*place)))
        kept = met.withColumn("best", best).where("gap <= best").drop("gap", "seen").checkpoint()
        results.append(kept.where("is_leaf").select(*place, "best", "leaf", "cell"))
        open_cells, level = kept.where("not is_leaf").select(*place, "best", "cell"), below
        if level == FINEST or open_cells.isEmpty():
            break
    return _compare(reduce(DataFrame.union, results), places)


def _compare(searches: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest message of another owner within each search's leaves, of those no further than its ``best``."""
    there = places.select("kind", "leaf", _cell(F.col("leaf")).alias("cell"), "low", "high", *[F.col(a).alias(f"to_{a}") for a in AXES])
    other = F.when(F.col("low.owner_id") != F.col("owner_id"), F.col("low")).when(F.col("high.owner_id") != F.col("owner_id"), F.col("high"))
    squared = _squared([F.col(a) - F.col(f"to_{a}") for a in AXES])
    opposite = F.sqrt(_squared([F.col(a) + F.col(f"to_{a}") for a in AXES]))
    pairs = searches.join(there, ["kind", "leaf", "cell"]).where(squared <= F.col("best")).withColumn("other", other).where("other is not null")
    near = F.struct((2 * EARTH_KM * F.atan2(F.sqrt(squared), opposite)).alias("distance_km"), "other.partition", "other.offset")
    return pairs.groupBy("kind", "owner_id", *AXES).agg(F.min(near).alias("found"))
