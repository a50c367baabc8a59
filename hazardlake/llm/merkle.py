"""A Merkle manifest of a dataset: one root that vouches for every row, and proofs per row.

The rows of each source, ordered by id, are the leaves of the source's tree: runs of three
consecutive nodes (the last may be shorter, even one) are hashed together until one node is left,
the subroot. The subroots, ordered by source, are the leaves of the tree that ends in the root.
Digests are SHA-256 in lower-case hex, and nodes hash the concatenation of that text.

Only every :data:`STORED_LEVELS`-th level is stored. Proofs are extracted from the top down: the
levels between two stored ones are computed again for one aligned subtree at a time from its at
most 3**STORED_LEVELS stored nodes, their siblings emitted, and the nodes discarded. So no task
holds more than one subtree, however large a source is.

Rows that share source and id are leaves of their own, ordered by digest. Nulls in any hashed column
count as values that differ from every text. An empty table has no rows in its manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.positions import with_positions

#: Consecutive nodes hashed into one.
RUN = 3
#: Every so many levels are stored: subtrees of up to 729 nodes are computed again.
STORED_LEVELS = 6
_SUBTREE = RUN ** STORED_LEVELS

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
PROOF_TYPE = "array<struct<left:string,right:string>>"


class Manifest(NamedTuple):
    """Paths of the stored levels, leaves first, of all sources' trees and of the tree over these."""

    sources: list[str]
    top: list[str]


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the UTF-8 length, ``:`` and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _hash(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str], lifts: int) -> list[list[str]]:
    """The levels of a subtree, lowest first, up to ``lifts`` above its nodes."""
    levels = [nodes]
    for _ in range(lifts):
        below = levels[-1]
        levels.append([_hash(below[at:at + RUN]) for at in range(0, len(below), RUN)])
    return levels


def _subtree_root(nodes: pa.Table) -> pa.Table:
    """The stored node above one aligned subtree."""
    nodes = nodes.sort_by("position")
    top = _levels(nodes["digest"].to_pylist(), nodes["lifts"][0].as_py())[-1]
    first = nodes.slice(0, 1).select(["tree", "subtree", "height"]).rename_columns(["tree", "position", "height"])
    return first.append_column("digest", pa.array(top, pa.string()))


def _subtree_proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node of one aligned subtree with its siblings up to the root."""
    nodes = nodes.sort_by("position")
    levels = _levels(nodes["digest"].to_pylist(), nodes["lifts"][0].as_py())[:-1]
    upper = above["proof"][0].as_py()
    proofs = []
    for place in range(len(nodes)):
        proof = []
        for level in levels:
            run = place - place % RUN
            proof.append({"left": "".join(level[run:place]), "right": "".join(level[place + 1:run + RUN])})
            place //= RUN
        proofs.append(proof + upper)
    out = nodes.drop_columns(["subtree", "lifts"]).append_column("proof", pa.array(proofs, pa.list_(_STEP)))
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return out


def _height(leaves: str) -> Column:
    """Levels above so many leaves."""
    powers = F.array(*(F.lit(RUN ** k) for k in range(40) if RUN ** k < 2**63))
    return F.size(F.filter(powers, lambda power: power < F.col(leaves)))


def _in_subtrees(nodes: DataFrame, level: int) -> DataFrame:
    lifts = F.greatest(F.lit(0), F.least(F.lit(STORED_LEVELS), F.col("height") - level))
    return nodes.withColumns({"subtree": F.floor(F.col("position") / _SUBTREE), "lifts": lifts.cast("int")})


def _store(leaves: DataFrame, folder: str) -> list[str]:
    """Write the leaves (tree, position, height, digest and more) and every stored level above them."""
    spark, paths = leaves.sparkSession, [f"{folder}/level=0"]
    leaves.write.parquet(paths[0])
    height = spark.read.parquet(paths[0]).agg(F.max("height")).first()[0] or 0
    for level in range(0, max(height, 1), STORED_LEVELS):
        nodes = _in_subtrees(spark.read.parquet(paths[-1]).select("tree", "position", "height", "digest"), level)
        paths.append(f"{folder}/level={level + STORED_LEVELS}")
        nodes.groupBy("tree", "subtree").applyInArrow(
            _subtree_root, "tree string, position long, height int, digest string"
        ).write.parquet(paths[-1])
    return paths


def build_manifest(rows: DataFrame, source: str, row_id: str, digest: Column, folder: str,
                   keep: dict[str, Column] | None = None) -> Manifest:
    """Hash all rows and write the stored levels of their trees below ``folder``.

    ``digest`` is the leaf of a row (see :func:`leaf_digest`). The columns of ``keep`` are stored
    beside the leaves and come back with their proofs.
    """
    name = F.col(source).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), name), F.lit(""))  # sorts null before all names
    leaves = rows.select(tree.alias("tree"), F.col(row_id).alias("row_id"), digest.alias("digest"),
                         *(column.alias(f"keep_{name}") for name, column in (keep or {}).items()))
    leaves = with_positions(leaves, "tree", ["row_id", "digest"])
    sources = _store(leaves.withColumn("height", _height("group_rows")).drop("group_rows"), f"{folder}/sources")
    subroots = rows.sparkSession.read.parquet(sources[-1]).select(
        F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    subroots = with_positions(subroots, "tree", ["source"])
    return Manifest(sources, _store(subroots.withColumn("height", _height("group_rows")).drop("group_rows"),
                                    f"{folder}/top"))


def _descend(paths: list[str], above: DataFrame) -> DataFrame:
    """Proofs of the leaves of stored trees, from those of their topmost nodes."""
    spark = above.sparkSession
    for number in reversed(range(len(paths) - 1)):
        nodes = _in_subtrees(spark.read.parquet(paths[number]), number * STORED_LEVELS)
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.drop("subtree", "lifts").schema]
        above = nodes.groupBy("tree", "subtree").cogroup(above.groupBy("tree", "position")).applyInArrow(
            _subtree_proofs, ", ".join([*fields, f"proof {PROOF_TYPE}", "subroot string", "root string"]))
    return above


def extract_proofs(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """One row per leaf: row_id, digest, kept columns, subroot, root and ``proof``.

    A proof lists, level by level from the leaf to the root, the digests left and right of the
    node within its run, each side as one text.
    """
    nothing = F.lit(None).cast("string")
    root = spark.read.parquet(manifest.top[-1]).select(
        "tree", "position", F.array().cast(PROOF_TYPE).alias("proof"), nothing.alias("subroot"), F.col("digest").alias("root"))
    subroots = _descend(manifest.top, root).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "proof",
        F.col("digest").alias("subroot"), "root")
    return _descend(manifest.sources, subroots).drop("tree", "position", "height")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
