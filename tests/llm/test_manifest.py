"""Merkle proofs against a plain version, on made-up records with odd rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluice.llm import manifest


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root, and for each leaf the (left, right) siblings on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[n : n + 8] for n in range(0, len(nodes), 8)]
        for leaf, node in enumerate(at):
            run = runs[node // 8]
            proofs[leaf].append(("".join(run[: node % 8]), "".join(run[node % 8 + 1 :])))
        nodes, at = [_digest("".join(run)) for run in runs], [n // 8 for n in at]
    return nodes[0], proofs


def _expected(rows):
    """Sorted (group, id, leaf, subroot, root, proof) of made-up (group, id, text) rows."""
    trees = defaultdict(list)
    for group, key, text in rows:
        leaf = _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (group, key, text)))
        trees[group].append(((key is not None, key or 0, leaf), key, leaf))
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    made = [(_tree([leaf for *_, leaf in sorted(trees[g])])) for g in names]
    root, above = _tree([subroot for subroot, _ in made])
    return sorted(
        (str((g, key, leaf)), subroot, root, [*proof, *top])
        for g, (subroot, proofs), top in zip(names, made, above)
        for (_, key, leaf), proof in zip(sorted(trees[g]), proofs)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [("en", n, f"t{n}") for n in range(4096 + 9)] + [("de", n, None) for n in range(513)] + [("", 5, ""), (None, 7, "x"), (None, None, "é" * 50000)],
        [("a", n, "t") for n in range(64)] + [(f"g{n}", n, "x") for n in range(70)],
        [("a", 1, "same")] * 9 + [("a", None, None)] * 9 + [("a", 1, "other")],
        [(None, 1, "alone")],
    ],
)
def test_proofs_match_plain_trees(spark, rows):
    records = spark.createDataFrame(rows, "lang string, id long, text string").repartition(5).withColumns({"tree": F.lit(1), "index": F.lit(2), "manifest": F.lit(3), "proof": F.lit(4)})
    proved = manifest.with_proofs(records, "lang", "id", manifest.record_digest("lang", "id", "text"))
    assert sorted(proved.columns) == sorted(records.columns)
    proof = F.col("manifest.proof")
    found = proved.select("lang", "id", "manifest.*", manifest.fold(F.col("manifest.leaf"), proof).alias("folded"), manifest.proof_digest(proof).alias("siblings")).collect()
    assert sorted((str((r.lang, r.id, r.leaf)), r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found) == _expected(rows)
    assert all(r.folded == r.root and r.siblings == _digest("".join(a + b for a, b in r.proof)) for r in found)


def test_no_records(spark):
    empty = spark.createDataFrame([], "lang string, id long")
    assert manifest.with_proofs(empty, "lang", "id", manifest.record_digest("id")).count() == 0
