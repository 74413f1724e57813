"""Exact inner-product search against a brute-force version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnflow.llm import ball_tree

SCHEMA = "id long, vector array<long>, score string"


def brute_force(rows, queries, k):
    """Plain scores with Python's whole numbers, which have no limit."""
    sound = [(i, v) for i, v, *_ in rows if i is not None and v is not None and None not in v]
    out = []
    for q, w, *_ in queries:
        if q is not None and w is not None and None not in w:
            scores = sorted((-sum(a * b for a, b in zip(w, v)), i) for i, v in sound if i != q)
            out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.fixture
def small_parts(monkeypatch):
    """Several shards, waves, levels, chunks and blocks of queries with few rows."""
    for name, value in {"SHARD_VALUES": 1500, "QUERY_VALUES": 200, "CHUNK": 7, "PENDING": 50, "LEAF_ROWS": 8, "FIRST_WAVE": 20}.items():
        monkeypatch.setattr(ball_tree, name, value)


def vectors(n, width, size, seed=3):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width)) * size
    made = (centres[draw.integers(0, 6, n)] + draw.normal(size=(n, width)) * size / 9).astype(int)
    return [(int(i), [int(x) for x in v], "clash") for i, v in enumerate(made)]


def test_search_equals_brute_force(spark, small_parts):
    rows = vectors(500, 5, 300)
    # Many copies of one vector, and odd rows.
    rows += [(1000 + i, rows[50][1], None) for i in range(200)]
    rows += [rows[0], (7000, None, "x"), (7050, [1, None, 2, 3, 4], "x"), (7100, [], "x"), (7150, [900], "x"), (None, [1, 2, 3, 4, 5], "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = ball_tree.top_matches(table, table.where("id % 50 = 0 OR id IS NULL"), 4)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, [r for r in rows if r[0] is None or r[0] % 50 == 0], 4)


@pytest.mark.parametrize("size", [300, 10**8])
def test_shard_search_is_exact_for_small_and_large_numbers(small_parts, size):
    rows = vectors(300, 6, size)
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    lowest = np.full(300, np.iinfo(np.int64).min)
    query, names, scores = ball_tree.search_shard(ids, points, points, ids, lowest, lowest, 5)
    assert sorted((q, i, s) for q, i, s in zip(query, names, scores)) == sorted((q, i, s) for q, _, i, s in brute_force(rows, rows, 5))


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1, 2], ""), (2, [3, 4], "")], SCHEMA)
    assert sorted(map(tuple, ball_tree.top_matches(few, few).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    for rows, queries in ((few.limit(0), few), (few, few.limit(0))):
        assert ball_tree.top_matches(rows, queries).count() == 0


def test_fixed_point_rounds_down_and_leaves_out_odd_vectors(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(ball_tree.fixed_point(F.col("v"), 1024).alias("v")).collect()
    assert [r.v for r in found] == [[512, -1], None, None, None, None, []]
