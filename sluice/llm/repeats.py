"""Exact repeated passages: bytes that an earlier document already has.

A byte is removed when a ``MATCH_BYTES`` long string that covers it also starts in a
document with a smaller ``doc_id``.  This is prefix doubling over a sparse suffix array:
positions are ranked by the strings that start there, at growing lengths, and leave as
soon as their string is unique.

Ranking all positions would shuffle many times the corpus, so the first rounds rank only
*anchors*: in each window of ``MATCH_BYTES`` bytes, the ``SEED_BYTES`` long string with
the smallest hash.  Equal windows have the same anchor, and neighbouring windows mostly
share theirs, so a text has an anchor every ten bytes.

1. Anchors are compared by their seed.  Unique ones leave, usually nearly all.
2. The others are compared by all windows they stand for, taken together.  Where an
   earlier document has the same stretch, all its windows are repeated.
3. Only where one seed has several surroundings, at the edges of shared passages, are
   windows compared one by one.

Documents are kept in blocks of neighbouring ids with about as many bytes each.  Where one
id alone has more, its rows share several blocks, and a text longer than a block is parted;
the parts overlap, so that each has all windows around its own bytes.  A block sends each distinct string of a
round once, as a hash; Spark groups the hashes of all blocks by their first bits, and a
bit per string travels back.  So a passage that most documents share costs one hash per
block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.rolling import RollingHash
from sluice.llm.tokens import text_bytes
from sluice.session import checkpoint_root

MATCH_BYTES = 50
SEED_BYTES = 32
#: Text per block; a task holds about sixty times as much while it hashes one.
BLOCK_BYTES = 2 << 20
_POSITION_BITS = 30
#: A block's number is that of its range of ids, followed by so many bits that tell apart blocks of one id.
_SHARE_BITS = 20
_REMOVED = "removed struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
_PART = "part struct<row:bigint,number:int,count:int,kept:binary,opens:boolean,closes:boolean>"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and what was cut in struct column ``removed``.

    ``removed`` has ``n_bytes`` of the text, ``n_removed``, ``n_spans`` (maximal runs) and
    ``kept_sha256`` of the remaining bytes.  Where a cut splits a character, its
    remaining bytes are left out of ``text``.  Strings are judged on the input.  A null text
    counts as empty and becomes empty.  Rows without an id come before all others; rows
    with equal ids do not affect each other.
    """
    checkpoint_root(docs.sparkSession)
    rows, blocks = _in_blocks(docs)
    # A bucket of hashes is a few megabytes at any input size.
    bits = max(3, (blocks // 3).bit_length())
    answers = None
    for step in (1, 2, 3):
        asked = _per_block(rows.select("block", "doc_id", "text"), answers, _ask(step, bits), "bucket int, block long, keys binary, contexts binary")
        found = asked.groupBy("bucket").applyInArrow(_compare(step), "block long, step int, bucket int, shared binary, earlier binary").checkpoint()
        answers = found if answers is None else answers.union(found)
    columns = [c for c in docs.columns if c != "removed"]
    schema = f"text string, {_REMOVED}, rest {rows.schema['rest'].dataType.simpleString()}"
    if "part" in rows.columns:
        parts = _per_block(rows, answers, _cut(bits), f"{schema}, {_PART}").persist(StorageLevel.DISK_ONLY)
        joined = parts.filter("part.count > 1").withColumn("row", F.col("part.row")).groupBy("row").applyInArrow(_join_parts, schema)
        kept = parts.filter("part.count = 1").drop("part").union(joined)
    else:
        kept = _per_block(rows, answers, _cut(bits), schema)
    return kept.select(*[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in columns], "removed")


def _in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Documents dealt to blocks of at most ``BLOCK_BYTES``, each in one partition, and the number of blocks.

    Long texts are parted, if there are any; column ``part`` then says which bytes are whose.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    # Rows take room besides their text.
    sizes = docs.groupBy(key.alias("id")).agg(F.sum(length + MATCH_BYTES).alias("size"), F.max(length).alias("longest"))
    begins = sizes.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(_block_begins(), sizes.schema).toPandas().sort_values("id")
    firsts = begins["id"].to_numpy(np.int64)
    shares = np.maximum(1, -(-begins["size"].to_numpy(np.int64) // BLOCK_BYTES))

    @F.pandas_udf("long")
    def block(ids, salts):
        import pandas as pd

        at = np.searchsorted(firsts, ids.to_numpy(), "right") - 1
        return pd.Series((at << _SHARE_BITS) | (salts.to_numpy() % shares[at]))

    rest = F.struct(*[c for c in docs.columns if c not in ("text", "removed")])
    rows = docs.select(key.alias("doc_id"), "text", rest.alias("rest"), F.monotonically_increasing_id().alias("row"))
    # Results of Python functions are nullable throughout, so the columns passed along must be too.
    rows = rows.withColumn("rest", F.col("rest").cast(rows.schema["rest"].dataType.simpleString()))
    if len(begins) and begins["longest"].max() > BLOCK_BYTES:
        rows = rows.withColumn("part", F.explode(_parts(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))).select(
            "doc_id", F.col("part.text").alias("text"), "rest", "row", F.col("part").dropFields("text").withField("row", F.col("row")).alias("part")
        )
        salt = F.pmod(F.xxhash64("row", "part.number"), F.lit(2**31))
    else:
        salt = F.pmod(F.xxhash64("row"), F.lit(2**31))
    rows = rows.withColumn("block", block("doc_id", salt)).drop("row")
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(width, "block").persist(StorageLevel.DISK_ONLY), max(1, int(shares.sum()))


def _block_begins():
    """Of ascending ids with their sizes, those that begin a block: the one before has no room for them."""

    def run(frames):
        held = None
        for frame in frames:
            begins = []
            for size in frame["size"].tolist():
                begins.append(held is None or held + size > BLOCK_BYTES)
                held = size if begins[-1] else held + size
            yield frame[np.array(begins, dtype=bool)]

    return run


def _parts(text: Column) -> Column:
    """Parts of ``BLOCK_BYTES`` of a binary text, with the bytes around them that windows over their own bytes reach."""
    length = F.octet_length(text)
    count = F.greatest(F.lit(1), F.ceil(length / BLOCK_BYTES)).cast("int")

    def part(number: Column) -> Column:
        begin = number * BLOCK_BYTES
        own = F.least(length - begin, F.lit(BLOCK_BYTES))
        lead = F.least(begin, F.lit(MATCH_BYTES - 1))
        piece = F.substring(text, begin - lead + 1, lead + own + MATCH_BYTES - 1)
        return F.struct(number.alias("number"), count.alias("count"), lead.alias("lead"), own.alias("own"), piece.alias("text"))

    return F.transform(F.sequence(F.lit(0), count - 1), part)


def _per_block(rows: DataFrame, answers: DataFrame | None, work, schema: str) -> DataFrame:
    if answers is None:
        return rows.groupBy("block").applyInArrow(lambda table: work(table, None), schema)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda table, found: work(table, found), schema)


class _Block:
    """The strings of one block, and what is known of them from the other blocks' answers."""

    def __init__(self, table: pa.Table, answers: pa.Table | None, bits: int):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.bounds = text_bytes(self.table["text"].combine_chunks())
        ids = self.table["doc_id"].to_numpy()
        self.rank = np.cumsum(np.concatenate([[0], ids[1:] != ids[:-1]])) if len(ids) else ids
        self.bits, self.answers = bits, answers
        self.hashes = RollingHash(self.data)
        self._find_stretches()

    def _find_stretches(self) -> None:
        """Runs of windows with one anchor: ``first`` and ``last`` window, ``doc`` and ``seed``."""
        self.first = self.last = self.doc = np.zeros(0, np.int64)
        self.seed = np.zeros(0, np.uint64)
        n = len(self.data)
        if n < MATCH_BYTES:
            return
        fits = np.ones(n - MATCH_BYTES + 1, dtype=bool)
        tails = self.bounds[1:, None] - np.arange(1, MATCH_BYTES)
        tails = tails[tails >= self.bounds[:-1, None]]
        fits[tails[tails < len(fits)]] = False
        windows = np.flatnonzero(fits)
        if not len(windows):
            return
        seeds = self.hashes.windows(SEED_BYTES)
        low = np.uint64((1 << _POSITION_BITS) - 1)
        best, width = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64), 1
        while 2 * width <= MATCH_BYTES - SEED_BYTES + 1:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        more = MATCH_BYTES - SEED_BYTES + 1 - width
        best = np.minimum(best[: len(fits)], best[more : more + len(fits)])
        anchor = (best[windows] & low).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)]))
        self.first = windows[new]
        self.last = windows[np.concatenate([new[1:], [len(windows)]]) - 1]
        self.doc = np.searchsorted(self.bounds, self.first, "right") - 1
        self.seed = seeds[anchor[new]]

    def strings(self, step: int):
        """What ``step`` compares: hashes, their contexts, and the windows (first, last, document) each stands for."""
        if step == 1:
            return self.seed, None, self.first, self.last, self.doc
        hashes, _, first, last, doc = self.strings(step - 1)
        shared, earlier = self.known(step - 1)
        if step == 2:
            first, last, doc = first[shared], last[shared], doc[shared]
            return hashes[shared], self.hashes.slices(first, last + MATCH_BYTES), first, last, doc
        rest = shared & ~earlier
        counts = (last - first + 1)[rest]
        before = np.cumsum(counts) - counts
        each = np.repeat(first[rest] - before, counts) + np.arange(counts.sum())
        return self.hashes.slices(each, each + MATCH_BYTES), None, each, each, np.repeat(doc[rest], counts)

    def known(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Per string of ``step``: whether others share it, and whether an earlier document has it."""
        if step not in self._cache:
            hashes, contexts, _, _, doc = self.strings(step)
            distinct, which = _distinct(hashes, contexts)
            shared, earlier = self._answers(step, hashes[distinct])
            local = np.bincount(which, minlength=len(distinct)) > 1 if step == 1 else np.zeros(len(distinct), bool)
            before = self.rank[doc] > self.rank[doc[distinct]][which] if len(doc) else np.zeros(0, bool)
            self._cache[step] = (shared | local)[which], earlier[which] | before
        return self._cache[step]

    @property
    def _cache(self) -> dict:
        return self.__dict__.setdefault("_known", {})

    def _answers(self, step: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = {b: (s, e) for n, b, s, e in zip(*(self.answers[c].to_pylist() for c in ("step", "bucket", "shared", "earlier"))) if n == step}
        out = np.zeros((2, len(hashes)), dtype=bool)
        for bucket, begin, end in _buckets(hashes, self.bits):
            for kind in (0, 1):
                out[kind, begin:end] = np.unpackbits(np.frombuffer(found[bucket][kind], np.uint8), count=end - begin)
        return out[0], out[1]


def _ask(step: int, bits: int):
    """The distinct strings of one step, dealt to buckets by the first bits of their hashes."""

    def work(table: pa.Table, answers: pa.Table | None) -> pa.Table:
        rows: dict[str, list] = {"bucket": [], "block": [], "keys": [], "contexts": []}
        if len(table):
            block = _Block(table, answers, bits)
            hashes, contexts, *_ = block.strings(step)
            distinct, _ = _distinct(hashes, contexts)
            hashes = hashes[distinct]
            contexts = contexts[distinct] if contexts is not None else None
            # Seeds only filter, so half a hash beside the bucket's bits is enough for them.
            keys = ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32) if step == 1 else hashes
            for bucket, begin, end in _buckets(hashes, bits):
                rows["bucket"].append(bucket)
                rows["block"].append(table["block"][0].as_py())
                rows["keys"].append(keys[begin:end].tobytes())
                rows["contexts"].append(contexts[begin:end].tobytes() if contexts is not None else None)
        return pa.table(rows, pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("contexts", pa.binary())]))

    return work


def _compare(step: int):
    """For each block of a bucket and each of its strings: is it shared, and does a block of earlier ids have it."""

    def work(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint32 if step == 1 else np.uint64) for k in table["keys"].to_pylist()]
        keys, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        blocks = np.repeat(table["block"].to_numpy(), [len(p) for p in parts])
        if step == 2:
            contexts = np.concatenate([np.frombuffer(c, np.uint64) for c in table["contexts"].to_pylist()])
        else:
            contexts = blocks if step == 1 else np.zeros(len(keys), np.int8)
        order = np.lexsort((blocks, contexts, keys))
        keys, contexts = keys[order], contexts[order]
        new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
        new = new_key | np.concatenate([[True], contexts[1:] != contexts[:-1]])
        group = np.cumsum(new_key) - 1
        flags = np.zeros((2, len(keys)), dtype=bool)
        flags[0, order] = np.bincount(group, weights=new)[group] > 1
        ids = blocks[order] >> _SHARE_BITS
        flags[1, order] = ids > ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
        packed = [[np.packbits(f[a:b]).tobytes() for a, b in zip([0, *ends[:-1]], ends)] for f in flags]
        return pa.table(
            {
                "block": table["block"],
                "step": pa.array([step] * len(table), pa.int32()),
                "bucket": table["bucket"],
                "shared": pa.array(packed[0], pa.binary()),
                "earlier": pa.array(packed[1], pa.binary()),
            }
        )

    return work


def _cut(bits: int):
    """The block's documents without the windows that an earlier document has."""

    def work(table: pa.Table, answers: pa.Table | None) -> pa.Table:
        block = _Block(table, answers, bits)
        edges = np.zeros(len(block.data) + 1, dtype=np.int32)
        for step in (2, 3):
            _, _, first, last, _ = block.strings(step)
            _, earlier = block.known(step)
            np.add.at(edges, first[earlier], 1)
            np.add.at(edges, last[earlier] + MATCH_BYTES, -1)
        gone = np.cumsum(edges[:-1]) > 0
        data, bounds = block.data, block.bounds
        parts = block.table["part"].to_pylist() if "part" in block.table.column_names else None
        if parts is not None:
            own = np.array([p["own"] for p in parts], dtype=np.int64)
            begin = bounds[:-1] + np.array([p["lead"] for p in parts], dtype=np.int64)
            inside = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(inside, begin, 1)
            np.add.at(inside, begin + own, -1)
            inside = np.cumsum(inside[:-1]) > 0
            data, gone, bounds = data[inside], gone[inside], np.concatenate([[0], np.cumsum(own)])
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        at_start = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[at_start] = gone[at_start]
        n_removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
        n_spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[bounds])
        kept, ends = data[~gone].tobytes(), bounds - np.concatenate([[0], np.cumsum(n_removed)])
        texts = [kept[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        columns = {
            "text": pa.array([t.decode("utf-8", "ignore") for t in texts], pa.string()),
            "removed": _removed(np.diff(bounds), n_removed, n_spans, texts),
            "rest": block.table["rest"],
        }
        if parts is not None:
            ends = [(bool(gone[a]), bool(gone[b - 1])) if a < b else (False, False) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            columns["part"] = pa.array(
                [
                    {"row": p["row"], "number": p["number"], "count": p["count"], "kept": t if p["count"] > 1 else None, "opens": first, "closes": last}
                    for p, t, (first, last) in zip(parts, texts, ends)
                ],
                pa.struct([("row", pa.int64()), ("number", pa.int32()), ("count", pa.int32()), ("kept", pa.binary()), ("opens", pa.bool_()), ("closes", pa.bool_())]),
            )
        return pa.table(columns)

    return work


def _removed(n_bytes, n_removed, n_spans, texts: list[bytes]) -> pa.StructArray:
    hashes = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
    counts = [pa.array(n, pa.int64()) for n in (n_bytes, n_removed, n_spans)]
    return pa.StructArray.from_arrays([*counts, hashes], ["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _join_parts(table: pa.Table) -> pa.Table:
    """One document from its parts; a span over the border of two parts is one."""
    parts = table["part"].to_pylist()
    order = sorted(range(len(parts)), key=lambda i: parts[i]["number"])
    text = b"".join(parts[i]["kept"] for i in order)
    over = sum(parts[a]["closes"] and parts[b]["opens"] for a, b in zip(order, order[1:]))
    n_bytes, n_removed, n_spans = (sum(r[n] for r in table["removed"].to_pylist()) for n in ("n_bytes", "n_removed", "n_spans"))
    return pa.table({"text": pa.array([text.decode("utf-8", "ignore")], pa.string()), "removed": _removed([n_bytes], [n_removed], [n_spans - over], [text]), "rest": table["rest"].slice(0, 1)})


def _distinct(hashes: np.ndarray, contexts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first of each distinct string, in the order of their hashes, and each string's number among them."""
    order = np.argsort(hashes, kind="stable") if contexts is None else np.lexsort((contexts, hashes))
    new = hashes[order[1:]] != hashes[order[:-1]]
    if contexts is not None:
        new |= contexts[order[1:]] != contexts[order[:-1]]
    new = np.concatenate([[True], new])[: len(order)]
    which = np.empty(len(order), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _buckets(hashes: np.ndarray, bits: int):
    """(bucket, begin, end) of the stretches of ascending ``hashes`` with equal first ``bits``."""
    edges = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return [(i, a, b) for i, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if a < b]
