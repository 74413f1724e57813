"""Prefix trie of conversations: which openings they share, and what sharing saves.

Every distinct sequence of first turns is a node; a conversation that starts
with it is a member. Conversations are first grouped by the digests of whole
blocks of ``BLOCK`` turns. Where all conversations that begin a block also end
it the same way, its turns are a chain with the same members, and nothing
more needs grouping. Only blocks in which siblings part, or some conversation
ends, are grouped again turn by turn.

Sums over subtrees need no walk over the tree. Every node is owned by its
smallest member, and a conversation that owns a node owns all deeper ones of
its path. So once each conversation knows the depth from which it owns its
path, what it adds to a node (shared words, owned leaves, owned children) is
a plain sum over the node's members.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.llm.common import materialise
from learnflow.llm.merkle import digest

BLOCK = 4
#: A key is looked up from a table sent to every task if it has more than one in so many rows.
SHARE = 4096
WORD = r"[^\x20\x09-\x0D]+"
ROOT = ""
#: Ids between two multiples of this are joined to one text.
ID_STRETCH = 1024
SCHEMA = pa.schema([("node", pa.string()), ("ids_sha256", pa.string())])


def _sized(text: Column) -> Column:
    return F.concat(F.octet_length(text), F.lit(":"), text)


def find(rows: DataFrame, key: str, table: DataFrame, total: int) -> DataFrame:
    """Left join with ``table``, which has each ``key`` once, that no frequent key can slow down.

    ``table.n`` bounds the number of rows with the key, and ``total`` is the
    sum of all ``n``. So fewer than ``SHARE`` keys can be frequent, and those
    go to every task. The other rows meet the table in a shuffle, where rows
    already served are dealt out by a hash that matches nothing.
    """
    columns, values = rows.columns, [c for c in table.columns if c not in (key, "n")]
    found = F.struct(*values)
    often = table.where(F.col("n") * SHARE > total).select(key, found.alias("_often"))
    rest = table.where(F.col("n") * SHARE <= total).select(F.col(key).alias("_key"), found.alias("_rest"))
    dealt = F.when(F.col("_often").isNull(), F.col(key)).otherwise(F.concat(F.lit("-"), F.xxhash64(*columns)))
    rows = rows.join(F.broadcast(often), key, "left").withColumn("_key", dealt).join(rest, "_key", "left")
    return rows.select(*columns, *[F.coalesce(F.col("_often")[c], F.col("_rest")[c]).alias(c) for c in values])


def _hashed(conversations: DataFrame) -> DataFrame:
    """Per conversation the digests of its turns and the words before each one and at the end."""
    turns = F.transform(
        F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    count = F.transform("turns", lambda t: F.size(F.regexp_extract_all(t["text"], F.lit(WORD), F.lit(0))).cast("long"))
    words = F.aggregate(count, F.array(F.lit(0).cast("long")), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    one = conversations.where("conv_id is not null").select("conv_id", turns.alias("turns")).select(
        "conv_id", F.struct(F.transform("turns", lambda t: digest(_sized(t["role"]), _sized(t["text"]))).alias("codes"), words.alias("words")).alias("c")
    )
    return materialise(one.groupBy("conv_id").agg(F.min("c").alias("c")).select("conv_id", "c.*", F.size("c.codes").alias("length")))


def _blocks(hashed: DataFrame) -> DataFrame:
    """One row for the root and for each block of every conversation.

    ``start`` and ``end`` are the digests of all turns before the block and up
    to its end, ``first`` the depth of its first node.
    """
    none = F.array().cast("array<string>")
    starts = F.when(F.col("length") > 0, F.sequence(F.lit(0), F.col("length") - 1, F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    root = F.struct(F.lit(None).cast("string").alias("start"), F.lit(ROOT).alias("end"), F.lit(0).alias("first"), none.alias("codes"),
                    F.array(F.lit(0).cast("long")).alias("before"))

    def extend(done: Column, at: Column) -> Column:
        start, codes = F.element_at(done, -1)["end"], F.slice("codes", at + 1, F.lit(BLOCK))
        return F.concat(done, F.array(F.struct(
            start.alias("start"), digest(start, F.array_join(codes, "")).alias("end"), (at + 1).alias("first"), codes.alias("codes"),
            F.slice("words", at + 1, F.lit(BLOCK)).alias("before"),
        )))

    rest = [c for c in hashed.columns if c not in ("codes", "words")]
    return hashed.select(*rest, F.inline(F.aggregate(starts, F.array(root), extend)))


def _nodes(blocks: DataFrame, sums: dict) -> DataFrame:
    """All nodes with their members counted: by block first, by turn where the members of a block part.

    ``sums`` maps names to functions of the place in the block (0 to
    ``BLOCK`` - 1) that give what a member adds to its node there.
    """
    added = [F.sum(value(k)).alias(f"{name}_{k}") for name, value in sums.items() for k in range(BLOCK)]
    merged = [F.min("conv_id").alias("conv_id"), F.max("length").alias("longest")]
    same = [F.any_value(c).alias(c) for c in ("start", "first", "codes")]
    whole = materialise(blocks.groupBy("end").agg(F.count("*").alias("n"), *merged, *same, *added))
    total = whole.agg(F.sum("n")).first()[0] or 0
    members = whole.select(F.col("end").alias("start"), "n", F.col("n").alias("begun"))
    found = find(whole.where("start is not null"), "start", members, total)

    def node(code: Column, k: Column) -> Column:
        upto = F.slice("codes", F.lit(1), k)
        parent = F.when(k == 0, F.col("start")).otherwise(digest(F.col("start"), F.array_join(upto, "")))
        own = [F.get(F.array(*[F.col(f"{name}_{i}") for i in range(BLOCK)]), k).alias(name) for name in sums]
        return F.struct(digest(F.col("start"), F.array_join(upto, ""), code).alias("node"), parent.alias("parent"),
                        (F.col("first") + k).alias("depth"), *own)

    turns = found.select("n", "conv_id", "longest", (F.col("begun") > F.col("n")).alias("parted"), F.inline(F.transform("codes", node)))
    refined = turns.where("parted").groupBy("node").agg(
        F.sum("n").alias("n"), *merged[:1], F.max("longest").alias("longest"), F.any_value("parent").alias("parent"),
        F.any_value("depth").alias("depth"), *[F.sum(name).alias(name) for name in sums],
    )
    root = whole.where("start is null").select(
        "n", "conv_id", "longest", F.col("end").alias("node"), F.col("start").alias("parent"), F.col("first").alias("depth"),
        *[F.col(f"{name}_0").alias(name) for name in sums],
    )
    return root.unionByName(turns.where("not parted").drop("parted")).unionByName(refined)


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations (``conv_id long, turns array<struct<role, text>>``), and where each one ends.

    The first table has one row per node: ``node`` (a digest), ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below it, itself included)
    and ``saved_words``: the words of last turns that need not be read again
    in its subtree, each node's once for every member but one. The second has
    ``conv_id, node``.

    Null roles and texts count as empty, null turns as none; a conversation
    without turns is a member of the root alone. Rows that share an id count
    as one conversation, rows without an id not at all. Other columns are
    ignored. No conversations give no nodes.
    """
    hashed = _hashed(conversations)
    nodes = _nodes(_blocks(hashed), {})
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.bool_or(F.col("longest") == F.col("depth")).alias("leaf"))
    owned = F.coalesce("owned_from", F.col("length") + 1)
    known = hashed.join(owners, "conv_id", "left").select(
        *hashed.columns, owned.alias("owned_from"), F.coalesce("leaf", F.lit(False)).cast("long").alias("leaf"),
        F.get("words", F.greatest(owned - 1, F.lit(0))).alias("shared_words"),
    )
    blocks = materialise(_blocks(known))
    below = F.col("first") + 1

    def children(k: int) -> Column:
        return ((F.col("owned_from") <= below + k) & (below + k <= F.col("length"))).cast("long")

    found = materialise(_nodes(blocks, {
        "saved_words": lambda k: F.greatest(F.col("shared_words") - F.get("before", F.lit(k)), F.lit(0)),
        "n_children": children,
        "n_leaves": lambda k: F.col("leaf"),
    }))
    total = found.agg(F.sum("n")).first()[0] or 0
    parents = found.select(F.col("node").alias("parent"), "n", F.col("conv_id").alias("parent_conv_id"))
    named = find(found, "parent", parents, total).select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"),
        "n_children", "n_leaves", "saved_words",
    )
    ends = blocks.where(F.greatest("first", F.lit(1)) + F.size("codes") > F.col("length")).select("conv_id", F.col("end").alias("node"))
    return named, ends


def id_list_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 hex digest of its ids, ascending and joined by commas: ``node, ids_sha256``.

    Ids are joined in stretches of at most ``ID_STRETCH``, and each node's
    stretches are hashed one after another, so no list is ever held whole.
    """
    stretch = F.floor(F.col("conv_id") / ID_STRETCH).alias("stretch")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    texts = ends.groupBy("node", stretch).agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "stretch")

    def run(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": [n for n, _ in done], "ids_sha256": [d for _, d in done]}, SCHEMA)
        if state:
            yield pa.RecordBatch.from_pydict({"node": [node], "ids_sha256": [state.hexdigest()]}, SCHEMA)

    return texts.select("node", "ids").mapInArrow(run, "node string, ids_sha256 string")
