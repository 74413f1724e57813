"""Merkle manifest of a dataset: one root digest, and a proof for every row that it belongs to it.

The rows of each group (a language, say) are the leaves of a tree of their
own; the roots of these trees, the subroots, are the leaves of one more tree,
whose root stands for the whole dataset. A row's proof lists the digests
beside its path to the root, so one row can be checked without the others.

A node's children form a run of up to ``FANOUT`` digests. Proofs are built on
the table of runs by pointer jumping: each run knows the steps to some
ancestor, and one self-join appends that ancestor's own steps, so the distance
doubles with every join and a tree of height h takes log2(h) of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.llm.common import materialise, numbered

FANOUT = 8
#: Steps of a proof from a row upwards: the digests of the run, and the place of the run's own digest in the next run.
PROOF = "array<struct<members:array<string>,place:int>>"
#: The tree over the subroots; other trees are named by the number of their first row.
TOP_TREE = -1
#: Rows of one group that look up together where the group starts.
STRETCH = 4096


def digest(*parts: Column) -> Column:
    """Lower-case SHA-256 hex digest of texts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the length in bytes, a colon and the value as text."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def _key(tree: Column, level: Column, number: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), number.cast("long").alias("number"))


def _build(leaves: DataFrame, first_level: int) -> list[DataFrame]:
    """The runs of some trees, one table for each level: ``tree, level, number, members, digest, total, last``.

    ``leaves`` has ``tree, number, digest`` and ``total``, the tree's number of
    leaves. ``last`` marks a tree's top run. A tree of one leaf gets a run
    without members that has the leaf's digest.
    """
    levels, nodes = [], leaves
    while not levels or not nodes.isEmpty():
        runs = nodes.groupBy("tree", F.expr(f"number div {FANOUT}").alias("number")).agg(
            F.array_sort(F.collect_list(F.struct("number", "digest")))["digest"].alias("members"), F.max("total").alias("n")
        )
        runs = materialise(runs.select(
            "tree", F.lit(first_level + len(levels)).alias("level"), "number",
            F.when(F.col("n") > 1, F.col("members")).otherwise(F.array().cast("array<string>")).alias("members"),
            F.when(F.col("n") > 1, digest(F.array_join("members", ""))).otherwise(F.get("members", F.lit(0))).alias("digest"),
            F.ceil(F.col("n") / FANOUT).alias("total"), (F.col("n") <= FANOUT).alias("last"),
        ))
        levels.append(runs)
        nodes = runs.where("not last")
    return levels


def _climb(runs: DataFrame, height: int) -> DataFrame:
    """Complete the proofs of all runs, given each one's first step and next run (``ancestor``, null at the root)."""
    distance = 1
    while distance < height:
        # Ancestors still to be reached lie this many levels up, so each join meets fewer of them than the one before.
        further = runs.where(F.col("run.level") >= distance).select(
            F.col("run").alias("ancestor"), F.col("ancestor").alias("next"), F.col("proof").alias("more")
        )
        jumped = runs.join(further, "ancestor").select("run", "subroot", F.col("next").alias("ancestor"), F.concat("proof", "more").alias("proof"))
        runs = materialise(runs.where("ancestor is null").select(jumped.columns).unionByName(jumped))
        distance *= 2
    return runs


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add to every row its place in the Merkle tree of all rows, and the proof of it.

    ``leaf`` names the column with the row's digest; ``rows`` should hold only
    columns wanted in the result, since they travel along. The leaves of a
    group ascend by ``order`` (null first, ties by digest; equal rows are
    leaves of their own), the subroots by group (null first, then by bytes).
    While a tree has several nodes, every ``FANOUT`` consecutive ones become
    their digest. Returns all columns in the struct ``row``, with ``subroot``,
    ``root``, ``place`` (in the first run) and ``proof`` (see :data:`PROOF`).
    An empty table gives an empty one.

    No task gets a whole group: numbering deals rows by range, and the
    shuffles after it are keyed by short stretches of rows or by run.
    """
    # A text that sorts null before every value.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group")
    leaves = materialise(rows.select(F.struct(*rows.columns).alias("row"), key, F.col(order).alias("order"), F.col(leaf).alias("digest")))
    if leaves.isEmpty():
        texts = [F.lit(None).cast("string").alias(c) for c in ("subroot", "root")]
        return leaves.select("row", *texts, F.lit(None).cast("int").alias("place"), F.lit(None).cast(PROOF).alias("proof"))

    placed = numbered(leaves, "group", "order", "digest").withColumn("stretch", F.expr(f"position div {STRETCH}"))
    whole = Window.partitionBy("group")
    starts = placed.groupBy("group", "stretch").agg(F.min("position").alias("start"), F.count("*").alias("n")).select(
        "group", "stretch", F.min("start").over(whole).alias("tree"), F.sum("n").over(whole).alias("total")
    )
    placed = materialise(placed.join(starts, ["group", "stretch"]).select(
        "row", "tree", (F.col("position") - F.col("tree")).alias("number"), "digest", "total"
    ))
    levels = _build(placed, 0)
    subroots = [runs.where("last").select("tree", F.col("digest").alias("subroot")) for runs in levels]
    subroots = materialise(numbered(reduce(DataFrame.unionByName, subroots), "tree"))
    top = subroots.select(
        F.lit(TOP_TREE).alias("tree"), F.col("position").alias("number"), F.col("subroot").alias("digest"), F.lit(subroots.count()).alias("total")
    )
    top_levels = _build(top, len(levels))
    root = top_levels[-1].first().digest

    # A subtree's last run goes on in the top tree, at the place of its subroot.
    lower = reduce(DataFrame.unionByName, levels).join(subroots, "tree")
    upper = reduce(DataFrame.unionByName, top_levels)
    upper = upper.withColumns({"subroot": F.lit(None).cast("string"), "position": F.lit(None).cast("long")})
    ends = F.col("last") & (F.col("tree") != TOP_TREE)
    number = F.when(ends, F.col("position")).otherwise(F.col("number"))
    ancestor = _key(F.when(ends, TOP_TREE).otherwise(F.col("tree")), F.when(ends, len(levels)).otherwise(F.col("level") + 1), F.floor(number / FANOUT))
    runs = lower.unionByName(upper).select(
        _key(F.col("tree"), F.col("level"), F.col("number")).alias("run"), "subroot",
        F.when(~F.col("last") | ends, ancestor).alias("ancestor"),
        F.array(F.struct("members", (number % FANOUT).cast("int").alias("place"))).alias("proof"),
    )
    runs = _climb(materialise(runs), len(levels) + len(top_levels)).where("run.level = 0").drop("ancestor")
    placed = placed.withColumn("run", _key(F.col("tree"), F.lit(0), F.floor(F.col("number") / FANOUT)))
    return placed.join(runs, "run").select(
        "row", "subroot", F.lit(root).alias("root"), (F.col("number") % FANOUT).cast("int").alias("place"), "proof"
    )


def siblings(members: Column, place: Column) -> tuple[Column, Column]:
    """The digests of a run before and after a place, each put together."""
    return F.array_join(F.slice(members, F.lit(1), place), ""), F.array_join(F.slice(members, place + 2, F.lit(FANOUT)), "")


def fold(leaf: Column, place: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by its proof; the dataset's root only for an unchanged row."""
    def step(at: Column, run: Column) -> Column:
        before, after = siblings(run["members"], at["place"])
        # A run without members passes the digest on: its tree had one leaf.
        value = F.when(F.size(run["members"]) == 0, at["digest"]).otherwise(digest(before, at["digest"], after))
        return F.struct(value.alias("digest"), run["place"].alias("place"))

    return F.aggregate(proof, F.struct(leaf.alias("digest"), place.alias("place")), step)["digest"]


def proof_digest(place: Column, proof: Column) -> Column:
    """Digest of all sibling digests of a proof, from the leaf to the root."""
    def step(at: Column, run: Column) -> Column:
        return F.struct(F.concat(at["text"], *siblings(run["members"], at["place"])).alias("text"), run["place"].alias("place"))

    return digest(F.aggregate(proof, F.struct(F.lit("").alias("text"), place.alias("place")), step)["text"])
