"""Near-duplicate documents by SimHash fingerprints and a pigeonring join.

A fingerprint has 64 bits; documents are linked when at most ``max_bits`` of them
differ.  The fingerprint is cut into ``max_bits + 1`` segments on a ring.  If two
fingerprints are that close, some chain of consecutive segments starts where the
first segment is equal, the first two differ in at most one bit, the first three in
at most two, and so on.  Candidates share the first segment and half of the second
(two segments with one differing bit have an equal half), and must keep to the
chain's budgets before their full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.session import checkpoint_root

#: Fingerprints compared in one go: a larger bucket is split into blocks, and every pair of blocks is compared.
BLOCK_ROWS = 2048


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """The SimHash of a text as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased;
    each shingle (repeats included) votes with its XXH64 (seed 42), and a bit is set when
    over half of the votes set it.  A text with fewer words has one shingle, a null or
    empty one has none and fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _simhash(t, shingle_words)).astype("int64")

    return fingerprint(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _simhash(text: str, size: int) -> int:
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - size + 1)
    spans = zip(starts[:last].tolist(), ends[min(size, len(words)) - 1 :].tolist())
    votes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, last, 65536):
        ones += np.unpackbits(votes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(``doc_id``, ``text_hash``, ``fingerprint``, ``component_id``) for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links; it is null only if
    no document of the component has an id.  Equal rows get equal results.
    ``text_hash`` (XXH64) tells rows with the same id apart.
    """
    checkpoint_root(docs.sparkSession)
    marks = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text", shingle_words).alias("fingerprint")).checkpoint()
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marks.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint")


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprints`` within ``max_bits`` of each other.

    Within a set of compared fingerprints only links that join two parts are returned:
    what is connected stays connected, and the number of links stays below the number of
    rows, however many near copies a group has.
    """
    if max_bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keyed = fingerprints.select(F.explode(_chain_starts(F.col("fingerprint"), max_bits)).alias("k")).select("k.*")
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("ring"), blocks)
    pairs = (
        keyed.join(sizes, "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "turn", "ring")
    )
    widths = _widths(max_bits)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_buckets(frames):
            yield _spanning_links(frame, widths)

    return pairs.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(run, "a long, b long")


def _widths(max_bits: int) -> list[int]:
    """Bits of each of the ring's segments."""
    count = max_bits + 1
    return [64 // count + (i < 64 % count) for i in range(count)]


def _chain_starts(fingerprint: Column, max_bits: int) -> Column:
    """For each possible chain start: the ring turned to begin there, and two bucket keys."""
    widths, out, turn = _widths(max_bits), [], 0
    for i, first in enumerate(widths):
        second = widths[(i + 1) % len(widths)]
        ring = F.shiftleft(fingerprint, turn).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - turn)) if turn else fingerprint
        half = second // 2
        upper = F.shiftrightunsigned(ring, 64 - first - half)
        lower = F.shiftleft(F.shiftrightunsigned(ring, 64 - first), 32).bitwiseOR(
            F.shiftrightunsigned(F.shiftleft(ring, first + half), 64 - (second - half))
        )
        for part, key in enumerate((upper, lower)):
            out.append(F.struct(F.xxhash64(F.lit(2 * i + part), key).alias("bucket"), F.lit(turn).alias("turn"), ring.alias("ring")))
        turn += first
    return F.array(*out)


def _whole_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames that end where a bucket ends; the rows come sorted by bucket."""
    kept: list[pd.DataFrame] = []
    for frame in frames:
        if len(frame) == 0:
            continue
        cut = int(np.searchsorted(frame["bucket"].to_numpy(), frame["bucket"].iloc[-1]))
        if cut:
            yield pd.concat([*kept, frame.iloc[:cut]])
            kept = []
        elif kept and kept[0]["bucket"].iloc[0] != frame["bucket"].iloc[0]:
            yield pd.concat(kept)
            kept = []
        kept.append(frame.iloc[cut:])
    if kept:
        yield pd.concat(kept)


def _spanning_links(frame: pd.DataFrame, widths: list[int]) -> pd.DataFrame:
    bucket, turn = frame["bucket"].to_numpy(), frame["turn"].to_numpy().astype(np.uint64)
    ring = frame["ring"].to_numpy().astype(np.int64).view(np.uint64)
    roots, links = np.arange(len(ring)), []
    at, step = np.arange(len(ring)), 0
    while True:
        step += 1
        at = at[at + step < len(ring)]
        at = at[bucket[at] == bucket[at + step]]
        if not len(at):
            break
        a, b = at[(roots[at] != roots[at + step])], None
        b = a + step
        close = _in_budget(ring[a] ^ ring[b], turn[a], widths)
        if not close.any():
            continue
        for x, y in zip(a[close].tolist(), b[close].tolist()):
            x_root, y_root = _find(roots, x), _find(roots, y)
            if x_root != y_root:
                roots[max(x_root, y_root)] = min(x_root, y_root)
                links.append((x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    back = (ring >> turn) | (ring << ((np.uint64(64) - turn) % np.uint64(64)))
    plain = np.where(turn == 0, ring, back).view(np.int64)
    return pd.DataFrame({"a": plain[ends[:, 0]], "b": plain[ends[:, 1]]})


def _find(roots: np.ndarray, x: int) -> int:
    while roots[x] != x:
        x = roots[x]
    return x


def _in_budget(diff: np.ndarray, turn: np.ndarray, widths: list[int]) -> np.ndarray:
    """Whether a chain of segments that begins at the ring's top keeps to its budgets, and so the whole ring."""
    ok = np.ones(len(diff), dtype=bool)
    starts = np.cumsum([0, *widths])
    for i in range(len(widths)):
        here = turn == starts[i]
        covered = 0
        for length in range(1, len(widths)):
            covered += widths[(i + length - 1) % len(widths)]
            ok &= ~here | (np.bitwise_count(diff >> np.uint64(64 - covered)) < length)
    return ok & (np.bitwise_count(diff) < len(widths))
