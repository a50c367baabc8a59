"""Connected components of a graph held as DataFrames.

Label hooking with pointer jumping: every vertex starts labelled with its own id. Each
round, every label class (all vertices sharing a label) hooks onto the smallest label
found across its edges, so whole classes merge at once rather than one vertex per hop;
then each label is replaced by its label's label. Labels only decrease and always name a
vertex of the same component, so at the fixed point (no edge joins two labels) every
vertex carries the smallest id of its component. Classes merge hierarchically, so the
number of rounds grows roughly with the logarithm of the component size, not with its
diameter.

Vertex ids of any orderable type are first mapped to longs (a distinct pass numbered
with ``monotonically_increasing_id`` and checkpointed, so the numbers are stable), which
keeps every join and aggregate of the rounds on fixed-width keys. Each round is two
joins and an aggregate; the labels are checkpointed to the shared checkpoint folder
every round, which cuts the lineage and lets a lost executor's work be recomputed from
the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.session import checkpoint_root


def _rounds(edges: DataFrame, labels: DataFrame) -> DataFrame:
    while True:
        lu = labels.select(F.col("id").alias("src"), F.col("label").alias("lu"))
        lv = labels.select(F.col("id").alias("dst"), F.col("label").alias("lv"))
        ends = edges.join(lu, "src").join(lv, "dst")
        hook = ends.where(F.col("lv") < F.col("lu")).groupBy("lu").agg(F.min("lv").alias("h"))
        hooked = labels.join(hook, labels["label"] == hook["lu"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("h"), F.col("label"))).alias("label"),
            F.col("label").alias("old"))
        parent = hooked.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label").select(
            "id", F.least(F.col("label"), F.col("grand")).alias("label"), "old").checkpoint(eager=True)
        labels = jumped.select("id", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; ``component`` is one vertex id of its component,
    the same for all its members (the one numbered lowest).

    ``vertices`` has one column ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    """
    checkpoint_root(vertices.sparkSession)
    ids = vertices.select(F.col("id").alias("vid")).distinct().withColumn(
        "n", F.monotonically_increasing_id()).checkpoint(eager=True).hint("merge")  # too many to broadcast
    numbered = edges.join(ids.select(F.col("vid").alias("src"), F.col("n").alias("a")), "src") \
        .join(ids.select(F.col("vid").alias("dst"), F.col("n").alias("b")), "dst")
    e = numbered.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        numbered.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = ids.select(F.col("n").alias("id"), F.col("n").alias("label"))
    labels = _rounds(e, labels)
    back = ids.select(F.col("n").alias("label"), F.col("vid").alias("component"))
    return ids.join(labels.select(F.col("id").alias("n"), "label"), "n").join(back, "label").select(
        F.col("vid").alias("id"), "component")
