"""Merkle manifest of a dataset, with a proof for every record.

The records of each group are the leaves of a tree, in order; eight consecutive nodes have one
parent, whose digest is that of its children's digests.  The roots of the groups are the leaves
of one more tree, whose root stands for the whole dataset.

Trees are computed by time-forward processing: a priority queue ordered by node label hands the
digests of children on to their parents, so a node is reached when all it needs is there.  A task
does this for a block of 4096 leaves.  Digests that leave a block are stored in the shared folder,
where Spark sorts them into the blocks of the next tier: that part of the queue is never in memory
as a whole.  A sweep in reverse order then hands each node's proof down to its children.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored

FANOUT, BLOCK_LEVELS = 8, 4
_BLOCK_BITS = 12  # a block has 2 ** 12 = FANOUT ** BLOCK_LEVELS leaves
_SIBLINGS = "struct<left: string, right: string>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record: each value's length in bytes, ``:`` and the value, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from the digest of a record and its ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a ``proof``, from the leaf upwards and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda level: F.concat(level["left"], level["right"]))), 256)


def with_proofs(records: DataFrame, group: str, order: str, digest: Column) -> DataFrame:
    """``records`` with the struct ``manifest``: ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``digest`` gives a record's leaf, ``group`` its tree; trees are ordered by ``group`` (null first,
    then by UTF-8 bytes), leaves by ``order`` (null first), and records equal in it by their digest.
    ``proof`` lists, level by level up to the root, the digests to the left and to the right of the
    record's node, each written together.  Repeated records are leaves of their own.  A column named
    ``manifest`` is replaced.  All columns travel along, so select only those that are needed.
    """
    name = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))
    row = F.struct(*(F.col(c) for c in records.columns if c != "manifest"))
    trees = _climb(_numbered(records.select(name.alias("tree"), F.col(order).alias("place"), digest.alias("digest"), row.alias("row"))))
    top = _climb(_numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree").alias("row"))))
    root = top[-1].select("tree", "index", "digest", F.array().cast(f"array<{_SIBLINGS}>").alias("proof"))
    roots = _descend(top, root, "root").select("row.tree", F.lit(0).cast("long").alias("index"), "digest", "root", "proof")
    proved = _descend(trees, roots.select("tree", "index", F.struct("digest", "root").alias("digest"), "proof"), "roots")
    manifest = F.struct(F.col("digest").alias("leaf"), F.col("roots.digest").alias("subroot"), F.col("roots.root").alias("root"), "proof")
    return proved.select("row.*", manifest.alias("manifest"))


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``index`` within the ``tree``, from 0, and the tree's ``size``.

    Rows are dealt in sorted ranges; each range is numbered by itself and then shifted by the
    rows of its tree in earlier ranges.  Equal rows can lie in different ranges.
    """
    order = ["tree", "place", "digest", "spare"]
    ranged = nodes.withColumn("spare", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    # The id of a row is its range's number times 2^33, plus its place in the range.
    nodes = stored(ranged.withColumn("spare", F.monotonically_increasing_id()), "ordered-nodes").withColumn("range", F.shiftright("spare", 33))
    ranges = nodes.groupBy("tree", "range").agg(F.min("spare").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = ranges.select("tree", "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return nodes.join(shifts, ["tree", "range"]).select("tree", (F.col("spare") + F.col("shift")).alias("index"), "size", "digest", "row")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The tiers of all trees: ``leaves``, the tops of their blocks, and so on up to the roots."""
    tiers = [leaves]
    while (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        nodes = tiers[-1].select("tree", "index", "size", "digest", F.shiftright("index", _BLOCK_BITS).alias("block"))
        tops = nodes.groupBy("tree", "block").applyInArrow(_top_of_block, "tree string, index long, size long, digest string")
        tiers.append(stored(tops, "tree-tops"))
    return tiers


def _descend(tiers: list[DataFrame], proofs: DataFrame, root: str) -> DataFrame:
    """The lowest tier with each node's ``proof``, and its tree's root as ``root``.

    ``proofs`` has the highest tier's ``tree``, ``index`` and ``proof``, and as ``digest`` what to call the root.
    """
    proofs = proofs.withColumnRenamed("digest", root)
    if len(tiers) == 1:
        return tiers[0].join(proofs.drop("index"), "tree")
    kind = proofs.schema[root].dataType.simpleString()
    for tier in reversed(tiers[:-1]):
        nodes = tier.withColumn("block", F.shiftright("index", _BLOCK_BITS))
        names = [c for c in tier.columns if c != "size"]
        schema = ", ".join(f"`{c}` {tier.schema[c].dataType.simpleString()}" for c in names)
        below = nodes.groupBy("tree", "block").cogroup(proofs.groupBy("tree", "index"))
        proofs = below.applyInArrow(_proofs_of_block(names, root), f"{schema}, `{root}` {kind}, proof array<{_SIBLINGS}>")
    return proofs


def _levels(size: int) -> int:
    """How many levels a block has in a tier with ``size`` nodes of its tree."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT**levels < size:
        levels += 1
    return levels


def _sweep(digests: list[str], levels: int) -> list[tuple[tuple[int, int], list[str]]]:
    """All inner nodes of a block in the order of their labels (level, index), each with its children's digests."""
    queue = [((1, n // FANOUT), n % FANOUT, digest) for n, digest in enumerate(digests)] if levels else []
    done = []
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        done.append((label, children))
        if label[0] < levels:
            heapq.heappush(queue, ((label[0] + 1, label[1] // FANOUT), label[1] % FANOUT, _digest(children)))
    return done


def _digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _top_of_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("index")
    digests, size = nodes["digest"].to_pylist(), nodes["size"][0].as_py()
    inner = _sweep(digests, _levels(size))
    top = _digest(inner[-1][1]) if inner else digests[0]
    tops = -(-size // FANOUT**BLOCK_LEVELS)
    return pa.table({"tree": nodes["tree"][:1], "index": nodes["block"][:1], "size": [tops], "digest": [top]})


def _proofs_of_block(names: list[str], root: str):
    """A function that hands the proof of a block's top down to the block's nodes."""

    def proofs(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index")
        levels = _levels(nodes["size"][0].as_py())
        known = {(levels, 0): top["proof"][0].as_py()}
        for (level, index), children in reversed(_sweep(nodes["digest"].to_pylist(), levels)):
            above = known.pop((level, index))
            for n in range(len(children)):
                siblings = {"left": "".join(children[:n]), "right": "".join(children[n + 1 :])}
                known[level - 1, index * FANOUT + n] = [siblings, *above]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        found = pa.array([known[0, n] for n in range(len(nodes))], kind)
        roots = top[root].take(pa.array([0] * len(nodes)))
        return nodes.select(names).append_column(root, roots).append_column("proof", found)

    return proofs
