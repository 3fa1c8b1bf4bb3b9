"""Document fingerprints: the smallest k hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole, and two sketches estimate
resemblance, containment and distinct shingle counts without the texts.  Everything
here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept per document; the error of an estimate is about 1 / sqrt(SIZE).
SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column | str, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text, ascending.

    Words are parted by white space, letter case does not count.  A text with fewer words
    than a shingle has one shingle, a null or empty text has an empty sketch.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""), lambda w: F.xxhash64(w))
    hashes = _let(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - shingle_words, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(shingle_words)]),
        ),
    )
    found = F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)
    return F.when(F.length(F.trim(F.coalesce(text, F.lit("")))) == 0, F.array().cast("array<bigint>")).otherwise(found)


def merge_sketches(parts: DataFrame, keys: list[str], column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch per key from the sketches of its parts.

    Each task keeps only its ``size`` smallest hashes of a key before the shuffle, so a key
    that holds most rows does not burden one task.  Null sketches count as empty.
    """
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    ranked = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())))
    return ranked.filter(F.col("_rank") <= size).groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 for two empty ones."""
    return _let(
        F.slice(F.sort_array(F.array_union(a, b)), 1, size),
        lambda lowest: F.when(F.size(lowest) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(lowest, F.array_intersect(a, b))) / F.size(lowest)
        ),
    )


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    both = distinct_shingles(F.slice(F.sort_array(F.array_union(a, b)), 1, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), resemblance(a, b, size) * both / distinct_shingles(a, size)))


def with_next(rows: DataFrame, order: str, column: str, blocks: int) -> DataFrame:
    """``rows`` (``order`` a long) with ``next``: the struct ``column`` of the row after it in descending order.

    The last row is followed by the first.  Rows without a key come last; rows with equal
    keys are ordered by ``column``.  Keys are cut into ``blocks`` ranges of about as many rows,
    ordered apart; the first row of each range is also handed to the range before it.
    """
    keyed = _in_ranges(rows, order, blocks)
    everything = Window.orderBy("_block")
    # One row per range at most, so this table is small whatever the number of rows.
    tops = (
        keyed.groupBy("_block")
        .agg(F.max("_key").alias("_key"))
        .withColumn("_guest_of", F.coalesce(F.lead("_block").over(everything), F.first("_block").over(everything)))
    )
    host = F.struct(F.lit(False).alias("guest"), F.col("_block").alias("block"))
    guest = F.struct(F.lit(True).alias("guest"), F.col("_guest_of").alias("block"))
    placed = keyed.join(F.broadcast(tops), ["_block", "_key"], "left").withColumn(
        "_at", F.explode(F.when(F.col("_guest_of").isNull(), F.array(host)).otherwise(F.array(host, guest)))
    )
    ordered = Window.partitionBy("_at.block").orderBy("_at.guest", F.desc("_key"), column)
    return placed.withColumn("next", F.lead(column).over(ordered)).filter("not _at.guest").select(*rows.columns, "next")


def _in_ranges(rows: DataFrame, order: str, blocks: int) -> DataFrame:
    """``rows`` with ``_key``, below all others where ``order`` is null, and its range ``_block``, cut at quantiles."""
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    low, edges = rows.agg(F.min(order), F.percentile_approx(order, shares, max(10_000, 10 * blocks))).first()
    cuts = F.array(*[F.lit(e).cast("long") for e in sorted(set(edges or []))]).cast("array<bigint>")
    keyed = rows.withColumn("_key", F.coalesce(order, F.lit((low or 0) - 1)))
    return keyed.withColumn("_block", F.size(F.filter(cuts, lambda cut: cut <= F.col("_key"))).cast("long"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]
