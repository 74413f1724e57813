"""Near-duplicate groups by SimHash fingerprints and anchor points.

Every document gets a 64-bit fingerprint: a bit is set when more than half of
the hashes of its word shingles have it set. Documents whose fingerprints
differ in few bits are linked, and a group is everything reachable by links.

Links are found without comparing all pairs. The fingerprint is cut into
parts so that linked fingerprints differ in at most one bit of some part.
For each part a covering code gives anchor points: every value of the part
lies within one bit of an anchor. A fingerprint is replicated to all anchors
within two bits (covering radius plus threshold), so two linked fingerprints
always meet at an anchor, where all bits are compared. An anchor returns a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.llm.common import in_slices, materialise

HASH_SEED = 42
# Bits of a part that a Hamming code covers; the rest of the part is free, each value its own anchor.
CODED_BITS = 15
SMALL_GROUP = 48


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a text, read as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(bits.sum(0, dtype=np.uint32) * 2 > len(bits)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint)`` for every row; ASCII letters are lower-cased, words end at ASCII white space."""

    def run(batches):
        for batch in in_slices(batches):
            values = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _near_zero_syndromes() -> list[np.ndarray]:
    """For each syndrome of the Hamming code, the error patterns of up to two bits that lead to a code word."""
    column = np.arange(1, CODED_BITS + 1)
    errors = [(0, 0, 0)] + [(1 << i, c, 1) for i, c in enumerate(column)]
    errors += [(1 << i | 1 << j, column[i] ^ column[j], 2) for i in range(CODED_BITS) for j in range(i)]
    return [[(e, w) for e, s, w in errors if s == syndrome] for syndrome in range(CODED_BITS + 1)]


def anchors(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within two bits of each value of ``bits`` bits, as ``(row, anchor)`` arrays."""
    values = values.astype(np.int64)
    free = bits - CODED_BITS
    flips = {0: [0], 1: [1 << i for i in range(free)], 2: [1 << i | 1 << j for i in range(free) for j in range(i)]}
    syndrome = np.zeros(len(values), np.int64)
    for i in range(CODED_BITS):
        syndrome ^= np.where(values >> i & 1, i + 1, 0)
    rows, found = [], []
    for s, errors in enumerate(_near_zero_syndromes()):
        at = np.flatnonzero(syndrome == s)
        change = np.array([e | f << CODED_BITS for e, w in errors for k in range(3 - w) for f in flips[k]], np.int64)
        rows.append(np.repeat(at, len(change)))
        found.append((values[at][:, None] ^ change).ravel())
    return np.concatenate(rows), np.concatenate(found)


def _forest(bits: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Spanning forest of the links among fingerprints, as positions of parent and child.

    Each fingerprint is compared with those that no tree has reached yet, so a
    dense group shrinks at once.
    """
    parents: list[int] = []
    children: list[int] = []
    rest = np.arange(len(bits))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= distance
            if near.any():
                hits = rest[near]
                parents += [at] * len(hits)
                children += hits.tolist()
                queue += hits.tolist()
                rest = rest[~near]
    return parents, children


def _links(anchor: np.ndarray, bits: np.ndarray, node: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked nodes among rows sorted by anchor."""
    bits = bits.view(np.uint64)  # bits of negative numbers would be counted in their absolute value
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    size = np.diff(np.r_[start, len(anchor)])
    a, b = [], []
    small = np.repeat(size <= SMALL_GROUP, size)
    left = np.repeat(start + size, size) - np.arange(len(anchor))  # rows from here to the end of the group
    at = np.flatnonzero(small)
    for step in range(1, int(size[size <= SMALL_GROUP].max(initial=1))):
        at = at[left[at] > step]
        hit = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
        a.append(node[hit])
        b.append(node[hit + step])
    for s, n in zip(start[size > SMALL_GROUP], size[size > SMALL_GROUP]):
        parents, children = _forest(bits[s : s + n], distance)
        a.append(node[s + np.array(parents, np.int64)])
        b.append(node[s + np.array(children, np.int64)])
    if not a:
        return node[:0], node[:0]
    x, y = np.concatenate(a), np.concatenate(b)
    pairs = np.unique(np.stack([np.maximum(x, y), np.minimum(x, y)], 1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def links(nodes: DataFrame, distance: int = 4) -> DataFrame:
    """``(src, dst)`` links, src > dst, that connect all nodes within ``distance`` bits.

    ``nodes`` holds one row ``(fingerprint, node)`` for each distinct fingerprint.
    """
    parts = distance // 2 + 1  # so that one part holds at most one of the differing bits
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    if 64 // parts < CODED_BITS:
        raise ValueError("distance is too large for 64-bit fingerprints")

    def replicate(batches):
        for batch in batches:
            bits, node = (np.asarray(batch.column(i)) for i in (0, 1))
            for part, (low, high) in enumerate(zip(edges, edges[1:])):
                value = bits.view(np.uint64) >> np.uint64(low) & np.uint64((1 << high - low) - 1)
                row, anchor = anchors(value, high - low)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor | part << 40), pa.array(bits[row]), pa.array(node[row])], ["anchor", "bits", "node"]
                )

    def compare(batches):
        kept = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([k, np.asarray(batch.column(i))]) for i, k in enumerate(kept)]
            if not len(rows[0]):
                continue
            cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last anchor may go on in the next batch
            kept = [x[cut:] for x in rows]
            if cut:
                yield _linked(*(x[:cut] for x in rows))
        if len(kept[0]):
            yield _linked(*kept)

    def _linked(anchor, bits, node):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _links(anchor, bits, node, distance)], ["src", "dst"])

    replicas = nodes.select("fingerprint", "node").mapInArrow(replicate, "anchor long, bits long, node long")
    met = replicas.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "src long, dst long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node reachable over ``edges (src, dst)``.

    Alternates two steps until nothing changes: link all larger neighbours of
    a node to its smallest neighbour, then link all smaller neighbours to the
    smallest. Minima are aggregated and joined back, so a node with many links
    is no single group. Nodes without links are left out.
    """

    def star(pairs: DataFrame) -> DataFrame:
        """``pairs`` with the smallest node that each src touches, itself included."""
        low = pairs.groupBy("src").agg(F.min("dst").alias("low"))
        return pairs.join(low, "src").withColumn("low", F.least("src", "low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    edges = materialise(edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")))
    before, now = None, state(edges)
    while before != now:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = star(both).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        small = star(large)
        small = small.select("src", F.col("low").alias("dst")).union(small.select("dst", "low"))
        edges = materialise(small.where("src != dst").distinct())
        before, now = now, state(edges)
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """``(id, fingerprint, component)`` for every row of ``docs``.

    ``component`` is the smallest id in the row's near-duplicate group. Texts
    without words share fingerprint 0 and are grouped like any other. A row
    without an id joins a group but never names one: its component is null if
    the group has no ids. Repeated rows and other columns change nothing.
    """
    found = materialise(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = found.groupBy("fingerprint").agg(F.min("id").alias("node"))
    grouped = components(links(nodes.where("node is not null"), distance))
    named = nodes.join(grouped, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return found.join(named, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id stay, apart from exact repeats of their text.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, distance)
    copies = groups.where("id != component").select(F.col("id").alias("_copy_id")).distinct()
    kept = docs.join(copies, docs[id_col] == copies["_copy_id"], "left_anti")
    unnamed = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col)))
    return kept.withColumn("_unnamed", unnamed).dropDuplicates([id_col, "_unnamed"]).drop("_unnamed")
