"""Nearest neighbours against brute force, and web archives written and read back."""

from __future__ import annotations

import gzip
from datetime import datetime

import numpy as np
from hypothesis import given, strategies as st

from cellarlens.llm import graph_search, warc


def test_neighbours_recall_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(c, 1, (300, 8)) for c in range(0, 40, 10)] + [np.ones((50, 8))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, []), (9004, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in graph_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=400).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.score, row.vec_id))
    hits = 0
    for query, near in found.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        expected = sorted((d, i) for i, d in enumerate(far.tolist()) if i != query)[:10]
        hits += len({i for _, i in near} & {i for _, i in expected})
        assert near == sorted(near) and len(near) == 10
    assert len(found) == 63 and hits >= 0.95 * 630
    assert graph_search.nearest(vectors.limit(0), vectors).count() == 0


def test_small_query_blocks_give_the_same_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = spark.createDataFrame([(i, rng.normal(size=6).tolist()) for i in range(300)], "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 10 = 0")
    whole = graph_search.nearest(vectors, queries, shard_rows=100).collect()
    small = graph_search.nearest(vectors, queries, shard_rows=100, block_rows=4, blocks_per_copy=3).collect()
    assert len(whole) == 300 and sorted(whole) == sorted(small)


def test_equal_distances_go_to_the_smaller_ids(spark):
    around = np.ones(64) + np.eye(64)
    rows = [(0, [1.0] * 64)] + [(1 + i * 37 % 64, point.tolist()) for i, point in enumerate(around)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = graph_search.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in found] == [(i, 1.0) for i in range(1, 11)]


@given(st.lists(st.lists(st.integers(0, 9)), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    keyed = [[(x, r, i) for i, x in enumerate(sorted(run))] for r, run in enumerate(runs)]
    assert list(warc.merge_runs(keyed)) == sorted(row for run in keyed for row in run)


def test_archives_return_pages_and_refer_to_copies(spark, scratch_dir):
    page, huge = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60, "x" * (1 << 25)
    rows = [(1, "http://b.org/x", page, 0), (2, "http://a.org/y?q=1#top", page, 0), (3, None, page, 0), (4, "http://a.org/", None, 0),
            (5, "http://a.org/", "", 0), (6, "https://www.a.org/z", huge, 0), (7, "bad url\n[", "short", 0), (8, "u", "short", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, offset int")
    found = warc.archive_pages(pages, f"{scratch_dir}/warc", datetime(2024, 5, 6)).collect()
    assert {int(r.record_id): (r.record_type, r.refers_to) for r in found} == {
        i: ("revisit", "3") if i in (1, 2) else ("response", None) for i in range(1, 9)}
    assert {int(r.record_id): r.payload_bytes for r in found} == {i: len((html or "").encode()) for i, _, html, _ in rows}
    keys = [(r.url_key, r.captured_at, r.record_id) for r in found]
    assert keys == sorted(keys) and ("org,a)/y?q=1", "2024-05-06T00:00:00Z", "2") in keys
    for row in found:
        with open(row.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(row.offset)
            assert gzip.decompress(archive.read(row.length)).startswith(b"WARC/1.1\r\n")
    assert warc.archive_pages(pages.limit(0), f"{scratch_dir}/none", datetime(2024, 5, 6)).count() == 0


def test_archives_are_cut_by_bytes_between_records(spark, scratch_dir):
    rng = np.random.default_rng(5)
    rows = [(i, f"http://a.org/{i}", rng.bytes(3000).hex()) for i in range(60)] + [(60, "http://a.org/big", rng.bytes(1 << 24).hex())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = warc.archive_pages(pages, f"{scratch_dir}/warc", datetime(2024, 5, 6), file_bytes=20_000).collect()
    assert {int(r.record_id): r.payload_bytes for r in found} == {i: len(html) for i, _, html in rows}
    ends: dict[str, list[int]] = {}
    for row in found:
        ends.setdefault(row.archive, []).append(row.offset)
    assert len(ends) > 5 and all(max(starts) < 20_000 for starts in ends.values())
