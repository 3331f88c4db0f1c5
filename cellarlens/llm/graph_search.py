"""Approximate nearest neighbours with a hierarchical navigable small-world graph per shard.

Vectors are dealt over shards by the hash of their id.  Each shard inserts its vectors in
order: a new vector is linked to a few of the vectors before it, chosen to be close to it
and not to each other, on every level up to its own random one.  Links are kept as flat
arrays of positions, one row of fixed width per vector.  A query descends from the top
level and searches the bottom one; the shards' results are merged.

Insertion looks for the nearest earlier vectors with one matrix product per block of new
vectors instead of walking the graph for each, which gives the same kind of graph sooner.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cellarlens.session import materialize

INDEX_COLUMNS = "shard int, points binary, ids binary, id_starts binary, links binary, entry int, dim int, n_levels int"


class SmallWorldGraph:
    """Search graph over distinct points.

    ``links[level, i]`` are the neighbours of point ``i`` there, padded with -1.
    """

    def __init__(self, points: np.ndarray, links: np.ndarray, entry: int):
        self.points, self.links, self.entry = points, links, entry
        self.norms = np.einsum("ij,ij->i", points, points)

    @classmethod
    def build(cls, points: np.ndarray, width: int = 24, candidates: int = 96, seed: int = 7) -> SmallWorldGraph:
        n = len(points)
        single = points.astype(np.float32)
        norms = np.einsum("ij,ij->i", single, single)
        levels = np.minimum(np.random.default_rng(seed).geometric(1 - 1 / width, n) - 1, 6)
        links = np.full((int(levels.max()) + 1, n, 2 * width + 1), -1, dtype=np.int32)
        for level in range(len(links)):
            members = np.flatnonzero(levels >= level)
            cls._link(single, norms, members, links[level, :, :-1], width, candidates)
        # One more link leads around all points, as pruning may leave a point that none links to
        links[0, :, -1] = (np.arange(n) + 1) % n
        return cls(points, links, int(levels.argmax()))

    @classmethod
    def _link(cls, points, norms, members, links, width, candidates, block: int = 512) -> None:
        for start in range(0, len(members), block):
            new = members[start:start + block]
            earlier = members[:start + len(new)]
            far = norms[earlier][None, :] - 2 * points[new] @ points[earlier].T
            far[np.arange(len(new))[:, None] + start <= np.arange(len(earlier))[None, :]] = np.inf
            k = min(candidates, len(earlier))
            near = np.argpartition(far, k - 1, axis=1)[:, :k] if k < len(earlier) else \
                np.broadcast_to(np.arange(k), (len(new), k))
            for row, point in enumerate(new):
                known = near[row][np.isfinite(far[row, near[row]])]
                chosen = cls._spread(points, norms, point, earlier[known], width)
                links[point, :len(chosen)] = chosen
                for other in chosen:
                    free = np.flatnonzero(links[other] < 0)
                    if len(free):
                        links[other, free[0]] = point
                    else:
                        kept = cls._spread(points, norms, other, np.append(links[other], point), links.shape[1])
                        links[other] = -1
                        links[other, :len(kept)] = kept

    @staticmethod
    def _spread(points, norms, point, found, width) -> np.ndarray:
        """Up to ``width`` of ``found``: the nearest first, those nearer to a chosen one than to ``point`` last."""
        own = norms[found] - 2 * points[found] @ points[point] + norms[point]
        order = np.argsort(own, kind="stable")
        found, own = found[order], own[order]
        between = norms[found][:, None] + norms[found][None, :] - 2 * points[found] @ points[found].T
        shadowed = np.zeros(len(found), dtype=bool)
        chosen = []
        for i in range(len(found)):
            if not shadowed[i]:
                chosen.append(i)
                if len(chosen) == width:
                    break
                shadowed |= between[i] < own
        rest = np.setdiff1d(np.arange(len(found)), chosen)[:width - len(chosen)]
        return found[np.concatenate([chosen, rest]).astype(int)]

    def search(self, query: np.ndarray, k: int, effort: int) -> np.ndarray:
        """About the ``k`` nearest points, nearest first, having kept the ``effort`` best on the way."""
        def far(at: np.ndarray) -> np.ndarray:
            return self.norms[at] - 2 * self.points[at] @ query

        at, best = self.entry, float(far(np.array([self.entry]))[0])
        for level in range(len(self.links) - 1, 0, -1):
            while True:
                near = self.links[level, at]
                near = near[near >= 0]
                distances = far(near)
                if not len(near) or distances.min() >= best:
                    break
                at, best = int(near[distances.argmin()]), float(distances.min())
        seen = np.zeros(len(self.points), dtype=bool)
        seen[at] = True
        ahead, kept = [(best, at)], [(-best, at)]
        while ahead:
            distance, at = heappop(ahead)
            if len(kept) == effort and distance > -kept[0][0]:
                break
            near = self.links[0, at]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for distance, at in zip(far(near).tolist(), near.tolist()):
                if len(kept) < effort:
                    heappush(kept, (-distance, at))
                elif distance < -kept[0][0]:
                    heapreplace(kept, (-distance, at))
                else:
                    continue
                heappush(ahead, (distance, at))
        return np.array([at for _, at in sorted(kept, reverse=True)[:k]], dtype=np.int64)


def usable(vector: str) -> Column:
    """True for vectors that take part: not null, not empty, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                shard_rows: int = 8_192, width: int = 24) -> DataFrame:
    """One graph per shard of about ``shard_rows`` vectors, as rows of ``INDEX_COLUMNS``.

    Every usable vector is indexed.  Equal vectors of a shard are one point with many
    ids, so copies neither crowd out a point's links nor hide others.  Vectors of another
    length get graphs of their own and are found by queries of that length.
    """
    rows = vectors.where(usable(vector_col)).select(F.col(id_col).cast("long").alias("id"),
                                                    F.col(vector_col).cast("array<double>").alias("vector"))
    shards = max(1, -(-rows.count() // shard_rows))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        points, owner = np.unique(np.stack(shard["vector"].to_numpy()), axis=0, return_inverse=True)
        order = np.random.default_rng(11).permutation(len(points))  # unique() sorts; insertion must not
        place = np.empty(len(points), dtype=np.int64)
        place[order] = np.arange(len(points))
        owner = place[owner.ravel()]
        by_point = np.argsort(owner, kind="stable")
        graph = SmallWorldGraph.build(points[order], width=width)
        return pd.DataFrame([{
            "shard": shard["shard"].iat[0], "points": graph.points.tobytes(),
            "ids": shard["id"].to_numpy()[by_point].tobytes(),
            "id_starts": np.searchsorted(owner[by_point], np.arange(len(points) + 1)).tobytes(),
            "links": graph.links.tobytes(), "entry": graph.entry, "dim": points.shape[1],
            "n_levels": len(graph.links)}])

    dealt = (rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
             .withColumn("dim", F.size("vector")))
    return dealt.groupBy("shard", "dim").applyInPandas(build, INDEX_COLUMNS)


def search(index: DataFrame, queries: DataFrame, *, k: int = 10, effort: int = 128, id_col: str = "vec_id",
           vector_col: str = "embedding", block_rows: int = 2_048, blocks_per_copy: int = 64) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    ``score`` is the Euclidean distance between the original vectors in double precision;
    equal distances go to the smaller id, and a query never finds its own id.  Queries go
    to every shard in blocks of about ``block_rows``.  A shard's graph is sent to one task
    for every ``blocks_per_copy`` blocks, which bounds both the copies and a task's work.
    Unusable queries have no result.
    """
    asked = queries.where(usable(vector_col)).select(F.col(id_col).cast("long").alias("id"),
                                                     F.col(vector_col).cast("array<double>").alias("vector"))
    blocks = max(1, -(-asked.count() // block_rows))
    shards = index.select("shard").distinct()
    dealt = (asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
             .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("queries"))
             .withColumn("copy", F.floor(F.col("block") / blocks_per_copy).cast("int")))
    # every block of queries meets every shard: blocks x shards rows, each a bounded piece of work
    tasks = dealt.withColumn("shard", F.explode(F.lit(sorted(r[0] for r in shards.collect())).cast("array<int>")))
    copies = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit((blocks - 1) // blocks_per_copy))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _search_shard(row, k, effort)

    # A broadcast would leave all shards to the few tasks that hold the blocks
    found = (tasks.join(copies.hint("merge"), ["shard", "copy"])
             .mapInPandas(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shard(row, k: int, effort: int) -> pd.DataFrame:
    points = np.frombuffer(row.points).reshape(-1, row.dim)
    ids, starts = np.frombuffer(row.ids, dtype=np.int64), np.frombuffer(row.id_starts, dtype=np.int64)
    links = np.frombuffer(row.links, dtype=np.int32).reshape(row.n_levels, len(points), -1)
    graph, found = SmallWorldGraph(points, links, row.entry), []
    for query in row.queries:
        vector = np.asarray(query["vector"], dtype=float)
        if len(vector) != row.dim:
            continue
        near = graph.search(vector, max(effort, k + 1), max(effort, k + 1))
        scores = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
        tied = scores <= np.sort(scores)[:k + 1][-1]  # all that tie with the last place, for ids to decide
        near, scores = near[tied], scores[tied]
        hits = [(score, other) for score, at in zip(scores.tolist(), near.tolist())
                for other in ids[starts[at]:starts[at + 1]][:k + 1].tolist() if other != query["id"]]
        found += [(query["id"], other, score) for score, other in sorted(hits)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, **options) -> DataFrame:
    """Index ``vectors``, store the index and search it for ``queries`` (see :func:`search`)."""
    names = {key: options[key] for key in ("id_col", "vector_col") if key in options}
    built = {key: options.pop(key) for key in ("shard_rows", "width") if key in options}
    index = materialize(build_index(vectors, **names, **built), "graphs")
    return search(index, queries, **options)
