"""Clustering of vectors around centroids, with exact whole-number arithmetic.

The nearest centroid is found by the threshold algorithm.  In every dimension the
centroids stand in a sorted list, which is walked outward from the vector's own value.
A centroid met for the first time has its whole distance computed.  A centroid not met yet
is at least as far away in each dimension as the next one on that dimension's list, so once
the sum of those distances exceeds the best one found, no other centroid can win.

Whole numbers make sums and means the same in any order of rows, so a lost task can be
repeated, and two runs give the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellarlens.session import materialize

LIMIT = 1 << 27  # squared distances of up to 64 smaller components fit in a long
_FAR = 1 << 28  # further than any two components are apart
_BLOCK = 4096  # vectors compared at once


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first on ties, and its squared distance.

    Both arrays hold whole numbers (int64), one row per point or centroid.
    """
    k, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T
    edge = np.full((dims, 1), 4 * _FAR)
    lists = np.concatenate([-edge, np.sort(centroids, axis=0).T, edge], axis=1)
    column = np.arange(dims)

    cluster = np.zeros(len(points), dtype=np.int64)
    best = np.full(len(points), np.iinfo(np.int64).max)
    rows, own = np.arange(len(points)), points
    above = np.stack([np.searchsorted(lists[d], points[:, d], side="right") for d in range(dims)], axis=1)
    below = above - 1
    met = np.zeros((len(points), k), dtype=bool)
    while len(rows):
        upward = lists[column, above] - own < own - lists[column, below]
        found = order[column, np.where(upward, above, below) - 1]
        above, below = above + upward, below - ~upward
        new = np.zeros_like(met)
        new[np.arange(len(rows))[:, None], found] = True
        new &= ~met
        met |= new
        for centroid in range(k):
            here = np.flatnonzero(new[:, centroid])
            far = ((own[here] - centroids[centroid]) ** 2).sum(axis=1)
            at = rows[here]
            closer = (far < best[at]) | ((far == best[at]) & (centroid < cluster[at]))
            best[at[closer]], cluster[at[closer]] = far[closer], centroid
        frontier = np.minimum(np.minimum(lists[column, above] - own, own - lists[column, below]), _FAR)
        on = ((frontier ** 2).sum(axis=1) <= best[rows]) & ~met.all(axis=1)
        rows, own, above, below, met = rows[on], own[on], above[on], below[on], met[on]
    return cluster, best


def _blocks(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[int, np.ndarray]]:
    points = batch.column("point").flatten().to_numpy().reshape(-1, dims)
    for start in range(0, len(points), _BLOCK):
        yield start, points[start:start + _BLOCK].astype(np.int64)


def _sums(points: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """How many points each centroid has, and their sums by component: one small row per centroid and component."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            for _, block in _blocks(batch, dims):
                cluster, _ = nearest_centroids(block, centroids)
                counts += np.bincount(cluster, minlength=k)
                np.add.at(sums, cluster, block)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), dims)), pa.array(np.tile(np.arange(dims), k)),
             pa.array(np.repeat(counts, dims)), pa.array(sums.ravel())], ["cluster", "component", "n", "total"])

    parts = points.select("point").mapInArrow(run, "cluster long, component long, n long, total long")
    found: dict[int, tuple[int, list[int]]] = {}
    for row in (parts.groupBy("cluster", "component")
                .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
                .orderBy("cluster", "component").collect()):
        found.setdefault(row["cluster"], (row["n"], []))[1].append(int(row["total"]))
    return found


def whole_vectors(vectors: DataFrame, *, dims: int = 64, scale: int = 1024, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``point``: each usable vector's components times ``scale``, rounded down.

    Vectors that are null, have another number of components or hold a null or non-finite
    one are left out.  A component of ``LIMIT / scale`` or more raises an error, since
    distances would no longer fit in a long.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.when(F.abs(x * scale) < LIMIT - 1, F.floor(x * scale).cast("int"))
                        .otherwise(F.raise_error(F.lit("A vector component is too large to cluster")).cast("int")))
    return vectors.where((F.size(vector_col) == dims) & finite).select(id_col, whole.alias("point"))


def cluster(vectors: DataFrame, *, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64, scale: int = 1024,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds of Lloyd's algorithm.

    Centroids start as the ``k`` vectors whose id has the smallest SHA-256 together with
    ``seed`` (fewer, if there are fewer vectors).  A round moves each centroid to the mean of
    its vectors, rounded down; one without vectors stays.  Ties go to the smaller number.

    Columns: ``id_col``, ``cluster``, ``distance`` (squared, between whole-number vectors),
    ``cluster_inertia`` and ``inertia`` (its sum over the cluster and over all) and
    ``centroid_sha256`` (of the final centroid's components, joined by commas).
    ``whole_vectors`` says which vectors take part.  Repeated rows count each time, an empty
    table gives an empty result, and other columns don't matter.

    The driver holds ``k`` centroids and their sums, never vectors.
    """
    spark = vectors.sparkSession
    points = materialize(whole_vectors(vectors, dims=dims, scale=scale, id_col=id_col, vector_col=vector_col), "points")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    start = points.orderBy(first.asc_nulls_last(), "point").limit(k).collect()
    centroids = np.array([row["point"] for row in start], dtype=np.int64).reshape(-1, dims)
    for _ in range(rounds if start else 0):
        for number, (n, totals) in _sums(points, centroids).items():
            if n:
                centroids[number] = [total // n for total in totals]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in _blocks(batch, dims):
                cluster, distance = nearest_centroids(block, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).slice(start, len(block)), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    [id_col, "cluster", "distance"])

    kind = points.schema[id_col].dataType.simpleString()
    found = materialize(points.mapInArrow(run, f"`{id_col}` {kind}, cluster int, distance long"), "clustered")
    inertia = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(number, total, sum(inertia.values()), names[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
