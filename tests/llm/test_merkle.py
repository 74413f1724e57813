"""Merkle proofs against a plain recursive version (all rows are made up for the tests)."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from learnflow.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list) -> tuple:
    """The top digest of some nodes ``(digest, rows)``, and for every row the siblings on its way up."""
    beside = {row: [] for _, rows in nodes for row in rows}
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for digest, rows in run:
                for row in rows:
                    beside[row] += [d for d, r in run if r is not rows]
            above.append((sha("".join(d for d, _ in run)), [row for _, rows in run for row in rows]))
        nodes = above
    return nodes[0][0], beside


def expected(rows: list) -> dict:
    """``{row number: (subroot, root, digest of its siblings)}``."""
    groups: dict = {}
    for i, (key, group, text) in enumerate(rows):
        groups.setdefault(group, []).append(((key is not None, key or 0), leaf_of(key, group, text), i))
    tops, beside = [], {}
    for group in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        leaves = [(digest, [i]) for _, digest, i in sorted(groups[group])]
        subroot, siblings = climb(leaves)
        beside |= siblings
        tops.append((subroot, list(siblings)))
    root, siblings = climb(tops)
    return {i: (subroot, root, sha("".join(beside[i] + siblings[i]))) for subroot, members in tops for i in members}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 1, None: 1}, {"en": 600, "de": 8, "fr": 9, None: 3, "": 1, "é": 65, **{f"x{i}": 1 for i in range(9)}}])
def test_every_row_proves_its_place(spark, sizes):
    rows = [(i if i else None, group, f"Text {i % 5}") for group, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, grp string, body string").repartition(3)
    table = table.withColumn("digest", merkle.row_digest(*map(F.col, ("id", "grp", "body")))).withColumn("tree", F.lit("clash"))
    found = merkle.prove(table, "grp", "id", "digest").select(
        "row.*", "subroot", "root", merkle.proof_digest(F.col("place"), F.col("proof")).alias("siblings"),
        merkle.fold(F.col("row.digest"), F.col("place"), F.col("proof")).alias("folded"),
        merkle.fold(merkle.digest(F.lit("other")), F.col("place"), F.col("proof")).alias("wrong"),
    ).collect()
    want = expected(rows)
    assert sorted((r.digest, r.subroot, r.root, r.siblings) for r in found) == sorted((leaf_of(*row), *want[i]) for i, row in enumerate(rows))
    assert all(r.folded == r.root != r.wrong for r in found)


def test_repeated_rows_and_no_rows(spark):
    rows = spark.sql("SELECT 1L AS id, CAST(NULL AS STRING) AS grp, sha2('a', 256) AS digest FROM range(20)")
    found = merkle.prove(rows, "grp", "id", "digest")
    assert found.select(merkle.fold(F.col("row.digest"), F.col("place"), F.col("proof")) == F.col("root")).distinct().collect() == [(True,)]
    assert found.count() == 20
    nothing = merkle.prove(rows.limit(0), "grp", "id", "digest")
    assert nothing.columns == found.columns and nothing.count() == 0
