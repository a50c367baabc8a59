"""The Merkle manifest against trees built in plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, position long"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of leaves and the siblings of each, from the bottom up."""
    siblings = [[] for _ in leaves]
    members = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 3)
        for start in runs:
            for at in range(start, min(start + 3, len(leaves))):
                others = [leaves[k] for k in range(start, min(start + 3, len(leaves))) if k != at]
                for leaf in members[at]:
                    siblings[leaf] += others
        members = [sum(members[start:start + 3], []) for start in runs]
        leaves = [_hash(*leaves[start:start + 3]) for start in runs]
    return leaves[0], siblings


def _expected(rows: list[tuple]) -> list[tuple]:
    sources = defaultdict(list)
    for doc_id, source, text, *_ in rows:
        sources[source].append((doc_id is not None, doc_id or 0, _leaf(doc_id, source, text), doc_id))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: _tree([row[2] for row in sorted(sources[source])]) for source in order}
    root, above = _tree([trees[source][0] for source in order])
    return sorted(
        (str(row[3]), row[2], trees[source][0], root, _hash(*below, *above[place]))
        for place, source in enumerate(order) for row, below in zip(sorted(sources[source]), trees[source][1]))


def _found(spark, rows: list[tuple], folder: str) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    manifest = merkle.build_manifest(docs, "source", "doc_id", merkle.leaf_digest("doc_id", "source", "text"), folder,
                                     {"other": merkle.leaf_digest("doc_id", "source", F.lit("changed"))})
    proofs = merkle.extract_proofs(spark, manifest).withColumns({
        "folded": merkle.fold(F.col("digest"), F.col("proof")), "other": merkle.fold(F.col("keep_other"), F.col("proof")),
        "siblings": merkle.proof_digest(F.col("proof"))}).collect()
    assert all(r.folded == r.root and r.other != r.root for r in proofs)
    return sorted((str(r.row_id), r.digest, r.subroot, r.root, r.siblings) for r in proofs)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_plain_trees(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle, "STORED_LEVELS", levels)
    monkeypatch.setattr(merkle, "_SUBTREE", 3 ** levels)
    rows = [(i * 7 % 50, "big", f"text {i}\n", "clash", 1) for i in range(50)]
    rows += [(i, "é" if i % 2 else "z", "é", None, i) for i in range(13)]
    rows += [(1, None, None, None, None), (None, None, "no id", None, None), (5, "", "", None, 0)]
    rows += [(77, "twice", "same", None, None)] * 4 + [(77, "twice", "other", None, None)]
    assert _found(spark, rows, str(tmp_path)) == _expected(rows)


@pytest.mark.parametrize("rows", [[], [(1, "one", "alone", None, None)]])
def test_manifest_of_no_row_and_of_one(spark, tmp_path, rows):
    assert _found(spark, rows, str(tmp_path)) == (_expected(rows) if rows else [])
