"""Hard negatives for contrastive training, found with the threshold algorithm.

For an anchor and one of its positives, a hard negative is a row of another label that is nearly
as similar to the anchor as the positive is.  Similarity is the inner product of the vectors in
whole numbers, so results do not depend on the order of additions.

Rows are dealt into blocks, and each block keeps its rows in one sorted list per dimension.  The
lists are read from their ends inwards; which end of a list leads to high scores depends on the
sign of the anchor's component.  Rows met on the way are scored in full.  The components at the
reading position bound the score of every row not met yet: once this threshold is below the last
score wanted, reading stops.  All anchors of a task share the reading, each has its own threshold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored

BLOCK_ROWS, SLICE_ANCHORS = 16_384, 65_536
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
#: Up to here, sums of products and their percentages are exact in floating point.
_EXACT = 2**46


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) that ``anchors`` selects, their hard negatives.

    Components are multiplied by ``scale`` and rounded down.  An anchor's positives are the most
    similar other rows of its label; each gets the most similar rows of other labels whose score is
    within ``band`` percent of its own.  Equal scores are ordered by ``vec_id``.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no
    part.  Of rows with one ``vec_id`` the one with the smallest label and vector counts.  Missing
    components of shorter vectors are zero, and scores beyond 64 bits are the nearest such number.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    usable = vectors.select("vec_id", "label", "embedding", F.coalesce(anchors, F.lit(False)).alias("anchor")).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row"))
    rows = stored(one.select("vec_id", "row.*"), "vectors")
    asked = stored(rows.filter("anchor").drop("anchor"), "anchors")

    near = _best(_scan(rows, asked.withColumn("bands", F.lit(None).cast("array<long>")), positives, band, scale), positives)
    near = stored(near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("window")), "positives")
    bands = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.sort_array(F.collect_list(F.struct("window", "positive_score"))), lambda p: p["positive_score"]).alias("bands"))
    found = _best(_scan(rows, asked.join(bands, "vec_id"), negatives, band, scale), negatives)
    return found.join(near, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _best(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each anchor and window, over all blocks."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _scan(rows: DataFrame, asked: DataFrame, count: int, band: tuple[int, int], scale: int) -> DataFrame:
    """The first ``count`` rows of every block for each anchor of ``asked`` and each of its windows.

    Without ``bands``, rows of the anchor's label are searched, with any score; else rows of other
    labels, in one window for each score listed there.
    """
    blocks, slices = (max(1, -(-df.count() // size)) for df, size in ((rows, BLOCK_ROWS), (asked, SLICE_ANCHORS)))

    def part(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number))

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    left = rows.select("vec_id", "label", "embedding", part(blocks).alias("block"), every(slices).alias("slice"))
    right = asked.select("*", part(slices).alias("slice"), every(blocks).alias("block"))
    cells = left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice"))
    return cells.applyInArrow(_searcher(count, band, scale), "anchor_id long, window int, other_id long, score long")


def _searcher(count: int, band: tuple[int, int], scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        width = max(1, *(pc.max(pc.list_value_length(t["embedding"])).as_py() or 0 for t in (rows, anchors)))
        x, a = (_matrix(t["embedding"], width, scale) for t in (rows, anchors))
        if width * int(np.abs(x).max(initial=0)) * int(np.abs(a).max(initial=0)) >= _EXACT:
            x, a = (np.frompyfunc(int, 1, 1)(m) for m in (x, a))
        labels = pd.factorize(np.concatenate([rows["label"].to_numpy(), anchors["label"].to_numpy()]))[0]
        block = SortedLists(x, rows["vec_id"].to_numpy(), labels[: len(x)])
        out = []
        for start in range(0, len(a), 256):
            part = slice(start, start + 256)
            bands = anchors["bands"][part].to_pylist()
            low, high = _windows(bands, band)
            ids = anchors["vec_id"].to_numpy()[part]
            found, scores, filled = block.first(a[part], ids, labels[len(x) :][part], low, high, count, same=bands[0] is None)
            anchor, window, place = np.nonzero(filled)
            out.append(pa.table({"anchor_id": ids[anchor], "window": (window + 1).astype("int32"), "other_id": found[anchor, window, place], "score": scores[anchor, window, place]}))
        return pa.concat_tables(out) if out else pa.table({"anchor_id": pa.array([], "int64"), "window": pa.array([], "int32"), "other_id": pa.array([], "int64"), "score": pa.array([], "int64")})

    return search


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """The vectors as whole numbers, one a row, with zeros after the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.nan_to_num(np.floor(scale * pc.list_flatten(vectors).to_numpy().astype(float)))
    return out


def _windows(bands: list[list[int] | None], band: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score of each anchor's windows; where an anchor has fewer, none fits."""
    if bands[0] is None:
        return np.full((len(bands), 1), _LOWEST), np.full((len(bands), 1), _HIGHEST)
    low, high = (np.full((len(bands), max(map(len, bands))), n) for n in (_HIGHEST, _LOWEST))
    for n, scores in enumerate(bands):
        low[n, : len(scores)] = [-(-band[0] * s // 100) for s in scores]
        high[n, : len(scores)] = [band[1] * s // 100 for s in scores]
    return low, high


class SortedLists:
    """A block of rows, ordered by id, with one sorted list per dimension."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        self.x, self.ids, self.labels = x, ids, labels
        order = np.argsort(x, axis=0, kind="stable")
        self.lists = np.take_along_axis(x, order, axis=0)
        ranks = np.empty_like(order)
        np.put_along_axis(ranks, order, np.arange(len(x))[:, None], axis=0)
        #: How deep one must read, from both ends of all lists, to meet a row.
        self.depths = np.minimum(ranks, len(x) - 1 - ranks).min(axis=1)

    def first(self, a: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor and window (``low`` to ``high``) the ids and scores of the first ``count`` rows, and which places are filled."""
        found, scores = np.full((*low.shape, count), _HIGHEST), np.full((*low.shape, count), _LOWEST)
        filled = np.zeros(scores.shape, bool)
        active, start, depth = np.arange(len(a)), 0, 16
        while len(active):
            met = np.flatnonzero((self.depths >= start) & (self.depths < depth))
            product = _saturated(a[active] @ self.x[met].T)
            fits = (self.labels[met] == labels[active, None]) == same
            fits &= self.ids[met] != ids[active, None]
            for w in range(low.shape[1]):
                inside = fits & (product >= low[active, w, None]) & (product <= high[active, w, None])
                self._keep(found, scores, filled, active, w, met, product, inside)
            if 2 * depth >= len(self.x):
                break  # all have been met
            # The sign of an anchor's component tells which end of the list bounds the rows not met yet.
            threshold = _saturated(np.maximum(a[active], 0) @ self.lists[-1 - depth] + np.minimum(a[active], 0) @ self.lists[depth])[:, None]
            done = (filled[active, :, -1] & (scores[active, :, -1] > threshold)) | (low[active] > threshold) | (low[active] > high[active])
            active, start, depth = active[~done.all(axis=1)], depth, 4 * depth
        return found, scores, filled

    def _keep(self, found, scores, filled, active, w, met, product, inside) -> None:
        """Merge the best rows just met into those kept for window ``w``."""
        count, every = found.shape[2], np.arange(len(active))
        ids, values, valid = [found[active, w]], [scores[active, w]], [filled[active, w]]
        worth = np.where(inside, product, _LOWEST)
        for _ in range(min(count, len(met))):
            best = worth.argmax(axis=1)  # the first of equal ones, so the smallest id
            ids.append(self.ids[met[best], None])
            values.append(worth[every, best, None].astype("int64"))
            valid.append(inside[every, best, None])
            worth[every, best], inside[every, best] = _LOWEST, False
        ids, values, valid = (np.concatenate(part, axis=1) for part in (ids, values, valid))
        order = np.lexsort((ids, ~values, ~valid), axis=1)[:, :count]
        found[active, w], scores[active, w], filled[active, w] = (np.take_along_axis(part, order, axis=1) for part in (ids, values, valid))


def _saturated(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -_HIGHEST, _HIGHEST).astype("int64") if scores.dtype == object else scores
