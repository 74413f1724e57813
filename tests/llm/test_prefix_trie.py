"""The conversation trie against a brute-force one (all turns are made up for the tests)."""

from __future__ import annotations

import hashlib
import random

from learnflow.llm.prefix_trie import id_list_digests, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node string, n int"


def expected(rows: list) -> set:
    paths = {i: [(r or "", t or "") for r, t in turns or []] for i, turns, *_ in rows if i is not None}
    members: dict = {}
    for i, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(i)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = sorted(i for i in ids if len(paths[i]) == len(path))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                 sum(len(p) == len(path) + 1 for p in below), len(leaves), saved, digest))
    return out


def result(spark, rows) -> list:
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = nodes.join(id_list_digests(ends), "node", "left").drop("node")
    return [tuple(r) for r in found.collect()]


def test_trie_equals_the_brute_force_one(spark):
    draw = random.Random(5)
    texts = [("user", "hi there"), ("assistant", "hello"), ("user", "")]
    rows = [(i * 700 - 3000, [draw.choice(texts[: 1 + i % 3]) for _ in range(draw.choice([0, 1, 3, 4, 5, 8, 9, 13]))], "clash", 1) for i in range(60)]
    long = [("user", f"turn {i}") for i in range(200)]
    rows += [(1, long, "", 2), (2, long[:150], None, None), (3, long, "x", 3), (4, None, "x", 3), (5, [(None, None)], "x", 3),
             (6, [("user", None)], "x", 3), (7, [("use", "rhi there")], "x", 3), (None, long, "x", 3)]
    found = result(spark, [*rows, rows[0]])
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_no_conversations(spark):
    assert result(spark, []) == []
