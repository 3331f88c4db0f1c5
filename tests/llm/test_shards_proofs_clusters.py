"""Shards, dataset proofs and vector clusters, held against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cellarlens.llm import centroids, manifest, sharding
from cellarlens.llm.places import numbered
from cellarlens.llm.queries import clustered_vectors, manifest_proofs, sharded_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, leaf string"


def documents(spark, rows: int | None = None):
    """Null, empty, long, repeated and non-ASCII texts, in partitions of one, of many and of null."""
    texts = [None, "", "Same Text", "Same Text", "É UPPER é", "x" * 300_000] + [f"Text {i} " * (i % 40) for i in range(150)]
    langs = [None, "de", "en", "en", "ß", None] + ["en" if i % 3 else "de" for i in range(150)]
    return spark.createDataFrame(
        [(i * 7 - 3, text, lang, None if i % 5 else "s", None if i % 4 else i, "size", "leaf")
         for i, (text, lang) in enumerate(zip(texts, langs, strict=True))][:rows], SCHEMA)


def plain_best_fit(sizes: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for size in sizes:
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=lambda i: (rooms[i], i))] -= size
        else:
            rooms.append(max(capacity, size) - size)
    return len(rooms)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(10, 60), st.integers(1, 9))
def test_groups_enter_the_tightest_shard(sizes, capacity, shards):
    sizes.sort(reverse=True)
    found = sharding.best_fit(sizes, capacity)
    assert len(set(found)) == plain_best_fit(sizes, capacity)
    held = Counter()
    for size, shard in zip(sizes, found, strict=True):
        held[shard] += size
    assert all(total <= max(capacity, sizes[0]) for total in held.values())
    assert max(sharding.even_fit(sizes, shards), default=0) < shards


def test_shards_are_even_and_keep_equal_texts_together(spark):
    docs = spark.createDataFrame([(i, f"{i % 997} " * (5 + i % 31)) for i in range(4000)], "doc_id long, text string")
    rows = sharding.shard_documents(docs, shards=5).collect()
    held, slots, shard_of = Counter(), {}, {}
    for row in rows:
        held[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == 4000 and set(held) == set(range(5)) and max(held.values()) <= 1.01 * min(held.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    for row, (_, text) in zip(sorted(rows), sorted(docs.collect()), strict=True):
        assert shard_of.setdefault(text, row.shard) == row.shard
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text.encode()))


def test_a_hot_text_has_a_shard_alone_and_small_ones_share_bundles(spark):
    rows = [(i, "hot text " * 30 if i % 3 == 0 else f"{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held: dict[int, Counter] = {}
    for row in sharding.shard_documents(docs, shards=4, items_per_shard=8).collect():
        held.setdefault(row.shard, Counter())["hot" if row.doc_id % 3 == 0 else "other"] += row.size
    assert sorted(len(kinds) for kinds in held.values()) == [1] * 4
    others = sorted(kinds["other"] for kinds in held.values())[1:]
    assert others[0] > 0.7 * others[-1]


def test_shards_of_a_fixed_capacity(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 97)) for i in range(500)], "doc_id long, text string")
    held = Counter()
    for row in sharding.shard_documents(docs, shards=None, capacity=2000).collect():
        held[row.shard] += row.size
    assert max(held.values()) <= 2000 and len(held) <= -(-sum(held.values()) // 2000) + 1


def test_places_are_gapless_in_order(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"), (F.col("id") * 7919 % 3001).alias("o"))
    places: dict[str, list] = {}
    for row in numbered(rows.repartition(7), "g", "o", "at").collect():
        places.setdefault(row.g, []).append((row.o, row["at"]))
    assert all([at for _, at in sorted(own)] == list(range(len(own))) for own in places.values())


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each one's siblings to the left and right on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, path in enumerate(paths):
            first = at[leaf] - at[leaf] % arity
            run = nodes[first:first + arity]
            path.append(("".join(run[:at[leaf] - first]), "".join(run[at[leaf] - first + 1:])))
            at[leaf] //= arity
        nodes = [sha(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_proofs_equal_a_plain_tree(spark, arity):
    docs = documents(spark)
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(*map(F.col, ("doc_id", "text"))).alias("leaf"))
    found = {r.doc_id: r for r in manifest.with_proofs(leaves, "lang", "doc_id", arity=arity).collect()}
    groups: dict[str | None, dict[int, str]] = {}
    for row in docs.orderBy("doc_id").collect():
        text = "-" if row.text is None else f"{len(row.text.encode())}:{row.text}"
        groups.setdefault(row.lang, {})[row.doc_id] = sha(f"{len(str(row.doc_id))}:{row.doc_id}", text)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree(list(groups[lang].values()), arity) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order], arity)
    assert len(found) == docs.count()
    for lang, above in zip(order, upper, strict=True):
        for (doc_id, leaf), path in zip(groups[lang].items(), trees[lang][1], strict=True):
            row = found[doc_id]
            steps = [(step.left.hex(), step.right.hex()) for step in row.path]
            assert (row.leaf, row.subroot, row.root, steps) == (leaf, trees[lang][0], root, path + above)


def test_a_changed_text_breaks_its_own_proof_only(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    text = {row.doc_id: row.text or "" for row in documents(spark).collect()}
    for row in manifest_proofs(spark, str(tmp_path)).collect():
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text[row.doc_id])
        assert row.verified == (not changed) == (row.folded_root == row.root)


def test_one_leaf_is_the_root(spark):
    row = manifest.with_proofs(documents(spark, 1).withColumn("leaf", F.lit("ab")), "lang", "doc_id").first()
    assert (row.subroot, row.root, row.path) == ("ab", "ab", [])


def plain_nearest(points: np.ndarray, centres: np.ndarray) -> tuple[list[int], list[int]]:
    far = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1).tolist(), far.min(axis=1).tolist()


@settings(deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 12), st.integers(1, 5), st.sampled_from([2, 50, 1 << 26]))
def test_the_walk_finds_the_nearest_centroid(seed, k, dims, spread):
    rng = np.random.default_rng(seed)
    points, centres = rng.integers(-spread, spread, (40, dims)), rng.integers(-spread, spread, (k, dims))
    cluster, distance = centroids.nearest_centroids(points, centres)
    assert (cluster.tolist(), distance.tolist()) == plain_nearest(points, centres)


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 5, 0.3, 4).tolist(), "x") for i in range(300)]
    rows += [(7, rows[7][1], "x"), (900, None, "x"), (901, [1.0], "x"), (902, [1.0, None, 2.0, 3.0], "x"),
             (903, [float("nan")] * 4, "x"), (904, [float("inf")] * 4, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    ids = [row[0] for row in rows[:301]]
    points = np.array([[math.floor(1024 * x) for x in row[1]] for row in rows[:301]])
    first = sorted(range(301), key=lambda i: (sha(f"3:{ids[i]}"), points[i].tolist()))[:6]
    centres = points[first].copy()
    for _ in range(4):
        own = np.array(plain_nearest(points, centres)[0])
        for c in set(own.tolist()):
            centres[c] = points[own == c].sum(axis=0) // (own == c).sum()
    own, distance = plain_nearest(points, centres)
    inertia = Counter()
    for c, d in zip(own, distance, strict=True):
        inertia[c] += d
    expected = Counter((i, c, d, inertia[c], sum(distance), sha(",".join(map(str, centres[c].tolist()))))
                       for i, c, d in zip(ids, own, distance, strict=True))
    assert Counter(map(tuple, centroids.cluster(vectors, k=6, rounds=4, dims=4).collect())) == expected
    few = centroids.cluster(vectors.where("vec_id < 2"), dims=4).collect()
    assert {row.distance for row in few} == {0} and len({row.cluster for row in few}) == 2


def test_empty_tables_give_empty_results(spark, tmp_path):
    documents(spark, 0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    for query in (sharded_documents, manifest_proofs, clustered_vectors):
        assert query(spark, str(tmp_path)).count() == 0
