"""Approximate nearest neighbours by cosine with cross-polytope hashing.

A pseudo-rotation multiplies a unit vector with random signs and a Hadamard matrix, three times
over, in n log n steps. Its hash is the nearest signed axis of the rotated space, and the axis
among the first few dimensions of a second rotation refines it, so that the number of buckets
follows the number of vectors. Several tables with rotations of their own make near vectors meet;
a query also looks into the buckets it just missed, the more the more there are. One that meets too few
vectors that way is compared with all of its length. All candidates are ranked by their exact
cosine in double precision.

Equal vectors are searched once: of each distinct vector only the ``k + 1`` smallest ids can be
among a query's k nearest. Large buckets are split into blocks, which every query of the bucket
visits. Vectors that are null, zero or hold null or non-finite components take no part, and
vectors of different lengths never match. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.sources.tables import read_table

TABLES = 8
#: Buckets that a query visits in each table at least; otherwise the square root of their number.
PROBES = 24
#: Vectors per bucket aimed at.
BUCKET_SIZE = 128
#: Vectors of one bucket compared in one block.
BLOCK = 2048
#: Cosines by matrix product may differ by so much from those computed pair by pair.
ROUNDING = 1e-12


@cache
def _signs(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng([size, seed]).choice(np.array([-1.0, 1.0], np.float32), (3, size))


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-rotation of rows whose length is a power of two."""
    out = vectors.astype(np.float32)
    size = out.shape[1]
    for signs in _signs(size, seed):
        out = out * signs
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
        out /= np.float32(size ** 0.5)
    return out


def bucket_codes(vectors: np.ndarray, table: int, fine: int, probes: int = 1) -> np.ndarray:
    """The ``probes`` likeliest buckets of each unit vector, the nearest first.

    ``fine`` is the number of dimensions of the refining axis, 0 for none. A bucket is as likely
    as its axes are near: the loss is the squared distance to the nearest ones.
    """
    size = 1 << (vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size), np.float32)
    padded[:, :vectors.shape[1]] = vectors
    x = rotate(padded, 2 * table)
    sides = np.hstack([x, -x])
    if not fine:
        return np.argsort(-sides, axis=1, kind="stable")[:, :probes]
    y = rotate(padded, 2 * table + 1)[:, :fine]
    fine_sides = np.hstack([y, -y])
    coarse = np.argsort(-sides, axis=1, kind="stable")[:, :min(probes, sides.shape[1])]
    order = np.argsort(-fine_sides, axis=1, kind="stable")[:, :min(probes, 2 * fine)]
    loss = [np.take_along_axis(s, o, 1) for s, o in ((sides, coarse), (fine_sides, order))]
    loss = [(part[:, :1] - part) ** 2 for part in loss]
    total = (loss[0][:, :, None] + loss[1][:, None]).reshape(len(x), -1)
    codes = (coarse[:, :, None] * (2 * fine) + order[:, None]).reshape(len(x), -1)
    best = np.argsort(total, axis=1, kind="stable")[:, :probes]
    return np.take_along_axis(codes, best, 1)


def _fine_dimensions(count: int, dimensions: int) -> int:
    """Dimensions of the refining axis that lead to about ``BUCKET_SIZE`` vectors a bucket."""
    wanted = count / BUCKET_SIZE / (2 * dimensions)
    return 0 if wanted < 2 else min(dimensions, 1 << round(np.log2(wanted / 2)))


def _visited(probes: int, count: int, dimensions: int) -> int:
    """Buckets to visit per table, so that recall holds as their number grows."""
    buckets = (2 << (dimensions - 1).bit_length()) * max(1, 2 * _fine_dimensions(count, dimensions))
    return max(probes, int(np.ceil(buckets ** 0.5)))


def _coded(vectors: DataFrame, count: int, tables: int, probes: int | None = None) -> DataFrame:
    """One row per vector, table and probed bucket, without ``probes`` only the nearest: (id, vector, bucket)."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                x = np.asarray(part.column("vector").flatten(), np.float64).reshape(-1, size)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                visited = _visited(probes, count, size) if probes else 1
                for table in range(tables):
                    codes = bucket_codes(x, table, _fine_dimensions(count, size), visited)
                    out = part.take(pa.array(np.repeat(np.arange(len(x)), codes.shape[1])))
                    bucket = (codes.ravel().astype(np.int64) * 4096 + size) * tables + table
                    yield pa.RecordBatch.from_arrays([*out.columns, pa.array(bucket)], ["id", "vector", "bucket"])

    return vectors.select("id", "vector").mapInArrow(coded, "id long, vector array<double>, bucket long")


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def _best(k: int):
    """Function that ranks one block of a bucket for all queries that visit it."""

    def ranked(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query": [], "id": [], "score": []})
        a, b = np.stack(queries["vector"]), np.stack(vectors["vector"])
        scores = (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T
        keep = min(k, len(b))
        least = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1:keep]
        rows, at = np.nonzero(scores >= least - ROUNDING)  # more than ``keep`` where scores are tied
        exact = np.einsum("ij,ij->i", a[rows], b[at]) / np.sqrt(
            np.einsum("ij,ij->i", a[rows], a[rows]) * np.einsum("ij,ij->i", b[at], b[at]))
        exact, ids = exact.clip(-1, 1), vectors["id"].to_numpy()[at]
        order = np.lexsort((ids, -exact, rows))
        starts = np.searchsorted(rows, np.arange(len(a)))
        order = order[np.arange(len(order)) - starts[rows] < keep]
        return pd.DataFrame({"query": queries["id"].to_numpy()[rows[order]], "id": ids[order], "score": exact[order]})

    return ranked


def _compared(coded: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The k best vectors of every block that a query visits: (query, id, score)."""
    # Far fewer rows than vectors; without the hint, Spark may broadcast the visits with all their vectors.
    blocks = F.broadcast(coded.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    block, last = F.pmod("id", "blocks"), F.col("blocks") - 1
    coded = coded.join(blocks, "bucket").select("id", "vector", "bucket", block.alias("block"))
    visits = visits.join(blocks, "bucket").select(
        "id", "vector", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return visits.groupBy("bucket", "block").cogroup(coded.groupBy("bucket", "block")).applyInPandas(
        _best(k), "query long, id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (id, vector) for each row of ``queries`` (id, vector).

    Returns (query_id, rank, id, score). A row never matches itself, that is its own id.
    """
    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        return df.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("key", F.xxhash64("vector"))

    vectors, queries = clean(vectors), clean(queries)
    place = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    held = vectors.dropDuplicates(["key", "id"]).withColumn("place", place).where(F.col("place") <= k + 1) \
        .groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector")) \
        .withColumn("id", F.element_at("ids", 1)).checkpoint()
    asked = queries.groupBy("key").agg(F.first("vector").alias("vector"))
    count = held.count()
    # Equal vectors go by the smallest id of theirs, which also decides between tied ones.
    known, asked = held.select("id", "vector"), asked.select(F.col("key").alias("id"), "vector")
    found = _compared(_coded(known, count, tables), _coded(asked, count, tables, probes), k + 1) \
        .groupBy("query", "id").agg(F.max("score").alias("score")).checkpoint()
    sizes = held.select("id", F.size("ids").alias("size"))
    enough = found.join(sizes, "id").groupBy("query").agg(F.sum("size").alias("met")).where(F.col("met") > k)
    short = asked.join(enough, F.col("id") == F.col("query"), "left_anti").checkpoint()
    if not short.isEmpty():
        # Every vector falls into one of many buckets, and the short queries visit all of those.
        parts = max(1, -(-count // BLOCK))
        spread = known.withColumn("bucket", F.size("vector").cast("long") * parts + F.pmod("id", F.lit(parts)))
        everywhere = short.withColumn("bucket", F.explode(F.sequence(
            F.size("vector").cast("long") * parts, F.size("vector").cast("long") * parts + parts - 1)))
        found = found.unionByName(_compared(spread, everywhere, k + 1))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ids = held.select("id", "ids")
    ranked = found.groupBy("query", "id").agg(F.max("score").alias("score")).join(ids, "id") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    matches = ranked.select(F.col("query").alias("key"), F.struct("score", "ids").alias("match")) \
        .groupBy("key").agg(F.collect_list("match").alias("matches"))
    flat = F.flatten(F.transform("matches", lambda m: F.transform(
        m["ids"], lambda i: F.struct((-m["score"]).alias("distance"), i.alias("id")))))
    own = F.slice(F.filter(F.array_sort("flat"), lambda m: m["id"] != F.col("query_id")), 1, k)
    return queries.select(F.col("id").alias("query_id"), "key").join(matches.select("key", flat.alias("flat")), "key") \
        .select("query_id", F.posexplode(own).alias("rank", "m")) \
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("m.id").alias("id"), (-F.col("m.distance")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 50 == 0)).withColumnRenamed("id", "vec_id")
