"""Exact search for the vectors with the highest inner products, by ball trees and bounds.

Each task builds a ball tree over its shard of the vectors. No vector in a
ball of centre c and radius r can score above q.c + |q| r for a query q, so a
query visits balls from the highest bound down and stops at the first that
can't reach its k-th best score so far. Shards are searched in waves, each
about eight times as large as the one before, and every wave starts from the
k-th scores that all earlier ones found together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.llm.common import materialise, new_folder, numbered

#: Vector components in one shard and in one block of queries, which bound a task's memory and what is sent to it.
SHARD_VALUES = QUERY_VALUES = 1 << 22
#: Queries searched together, and pairs of a query and a vector held before the best are picked.
CHUNK, PENDING = 4096, 1 << 22
LEAF_ROWS, FIRST_WAVE, GROWTH = 256, 4096, 8
#: Above this, products of whole numbers are no longer exact in floating point.
EXACT = float(2**53)
FOUND = pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def fixed_point(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down to whole numbers; null for vectors with null or non-finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row for each list, shorter ones ended with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query, in order; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


class BallTree:
    """A binary tree of balls over some vectors, split in halves down to ``LEAF_ROWS``."""

    def __init__(self, points: np.ndarray):
        """``levels`` holds each level's centres and radii, ``leaves`` the rows of the last level's balls."""
        self.levels, self.leaves = [], [np.arange(len(points))]
        while True:
            centres = np.array([points[rows].mean(0) for rows in self.leaves])
            radii = np.array([np.sqrt(((points[rows] - c) ** 2).sum(1).max()) for rows, c in zip(self.leaves, centres)])
            self.levels.append((centres, radii))
            if len(self.leaves[0]) <= LEAF_ROWS:
                return
            self.leaves = [half for rows, c in zip(self.leaves, centres) for half in self.halves(points, rows, c)]

    @staticmethod
    def halves(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows nearer to one end of the ball and those nearer to the other, in equal parts."""
        here = points[rows]
        one = here[((here - centre) ** 2).sum(1).argmax()]
        other = here[((here - one) ** 2).sum(1).argmax()]
        order = np.argpartition(here @ (other - one), len(rows) // 2)
        return rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]

    def bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """No vector of a leaf scores above its bound; minus infinity where a ball around the leaf stays below ``least``."""
        norms = np.sqrt((queries**2).sum(1))[:, None]
        open_ = np.ones((len(queries), 1), bool)
        for depth, (centres, radii) in enumerate(self.levels):
            if depth:
                open_ = np.repeat(open_, 2, axis=1)
            high = np.full(open_.shape, -np.inf)
            some, balls = open_.any(1), open_.any(0)
            reach = norms[some] * radii[balls]
            # Room for rounding in the bound itself.
            room = 1 + 1e-9 * (reach + norms[some] * np.sqrt((centres[balls] ** 2).sum(1)))
            high[np.ix_(some, balls)] = queries[some] @ centres[balls].T + reach + room
            open_ &= high >= least[:, None]
        return np.where(open_, high, -np.inf)


def search_shard(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, kth: np.ndarray, kth_id: np.ndarray, k: int):
    """The best ``k`` vectors of a shard for each query, if they beat its ``kth`` score (or tie with a smaller id).

    ``own`` holds the queries' ids, which are no matches of theirs. Returns
    positions of queries, ids and scores.
    """
    points = vectors.astype(float)
    if float(np.abs(points).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1] < EXACT:
        vectors, tree = points, BallTree(points)
        queries = queries.astype(float)
    else:
        tree = BallTree(points)
    found = []
    for start in range(0, len(queries), CHUNK):
        part = slice(start, start + CHUNK)
        asked, mine, least, least_id = queries[part], own[part], kth[part].copy(), kth_id[part].copy()
        high = tree.bounds(asked.astype(float), least.astype(float))
        order = np.argsort(-high, axis=1)
        high = np.take_along_axis(high, order, axis=1)
        top = [np.empty(0, np.int64)] * 3

        def pick(pending: list) -> list:
            query, names, scores = (np.concatenate(x) for x in zip(top, *pending))
            keep = best(query, names, scores, k)
            query, names, scores = query[keep], names[keep], scores[keep]
            last = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == k - 1)
            better = (scores[last] > least[query[last]]) | ((scores[last] == least[query[last]]) & (names[last] < least_id[query[last]]))
            last = last[better]
            least[query[last]], least_id[query[last]] = scores[last], names[last]
            return [query, names, scores]

        done, step = 0, 1
        while done < high.shape[1]:
            # The next leaves of each query in the order of their bounds: first one, then twice as many each time.
            query, place = np.nonzero(high[:, done : done + step] >= np.maximum(least.astype(float), np.finfo(float).min)[:, None])
            if not len(query):
                break
            leaf = order[query, done + place]
            by_leaf = np.argsort(leaf, kind="stable")
            pending, held = [], 0
            for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
                rows, who = tree.leaves[leaf[group[0]]], query[group]
                scores = (asked[who] @ vectors[rows].T).astype(np.int64)
                names = ids[rows]
                line = least[who][:, None]
                good = (scores > line) | ((scores == line) & (names < least_id[who][:, None]))
                i, j = np.nonzero(good & (names != mine[who][:, None]))
                pending.append((who[i], names[j], scores[i, j]))
                held += len(i)
                if held > PENDING:
                    top, pending, held = pick(pending), [], 0
            top = pick(pending)
            done, step = done + step, step * 2
        found.append((top[0] + start, top[1], top[2]))
    return [np.concatenate(x) for x in zip(*found)]


def _search_wave(vectors: DataFrame, block: DataFrame, bounds: DataFrame | None, width: int, k: int) -> DataFrame:
    """Matches of one block of queries (``position, id, vector``) in some vectors that beat ``bounds``: ``query, id, score``."""
    if bounds is not None:
        block = block.join(bounds, "position", "left")
    else:
        block = block.withColumns({"kth": F.lit(None).cast("long"), "kth_id": F.lit(None).cast("long")})
    asked = block.select("position", "id", "kth", "kth_id", "vector").toArrow().combine_chunks()
    lowest = np.iinfo(np.int64).min
    numbers = [asked[c].fill_null(fill).to_numpy() for c, fill in (("position", 0), ("id", 0), ("kth", lowest), ("kth_id", lowest))]
    lists = asked["vector"].combine_chunks()
    shipped = vectors.sparkSession.sparkContext.broadcast((*numbers, matrix(lists, width)))
    shard_rows = max(1, SHARD_VALUES // max(1, width))

    def run(batches):
        def answer(ids, parts):
            position, own, kth, kth_id, queries = shipped.value
            query, names, scores = search_shard(np.concatenate(ids), np.concatenate(parts), queries, own, kth, kth_id, k)
            return pa.RecordBatch.from_arrays([pa.array(position[query]), pa.array(names), pa.array(scores)], schema=FOUND)

        ids, parts, held = [], [], 0
        for batch in batches:
            ids.append(batch["id"].to_numpy(zero_copy_only=False))
            parts.append(matrix(batch["vector"], width))
            held += len(batch)
            if held >= shard_rows:
                yield answer(ids, parts)
                ids, parts, held = [], [], 0
        if held:
            yield answer(ids, parts)

    return vectors.select("id", "vector").mapInArrow(run, "query long, id long, score long")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For every query the ``k`` vectors with the highest inner products: ``query_id, rank, id, score``.

    Both tables have ``id long`` and ``vector array<long>``. A query's own id
    is no match of it; ties go to the smaller id. Null ids and vectors, and
    vectors with null components, take no part; shorter vectors count as ended
    with zeros. Repeated rows count each, as queries too. Scores must fit in
    64 bits. No vectors or no queries give no rows.

    Queries go to the tasks in blocks of bounded size, each searched in all vectors.
    """
    spark = vectors.sparkSession
    sound = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    stored = new_folder(spark, "vectors")
    size = vectors.where(sound).agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    queries = numbered(queries.where(sound).select("id", "vector"), "id")
    queries = materialise(queries)
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size.width or 0, asked.width or 0, 1)
    waves = 1
    while FIRST_WAVE * GROWTH ** (waves - 1) < size.n:
        waves += 1
    # A vector is in the last wave with a chance of 7/8, in the one before with 7/64, and so on.
    chance = (F.xxhash64("id", F.lit("wave")).bitwiseAND((1 << 52) - 1) + 1) / float(1 << 52)
    wave = F.greatest(F.lit(0), F.lit(waves - 1) + F.ceil(F.log(chance) / F.log(F.lit(float(GROWTH)))))
    vectors.where(sound).select("id", "vector", wave.cast("int").alias("wave")).write.partitionBy("wave").parquet(stored)
    vectors = spark.read.schema("id long, vector array<long>, wave int").parquet(stored)

    per_query = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    results = [spark.createDataFrame([], "query long, id long, score long, rank int")]
    block_rows = max(1, QUERY_VALUES // width)
    for start in range(0, asked.n if size.n else 0, block_rows):
        block = queries.where((F.col("position") >= start) & (F.col("position") < start + block_rows))
        top, bounds = results[0].drop("rank"), None
        for number in range(waves):
            found = _search_wave(vectors.where(F.col("wave") == number), block, bounds, width, k).unionByName(top)
            ranked = materialise(found.withColumn("rank", F.row_number().over(per_query)).where(F.col("rank") <= k))
            top = ranked.drop("rank")
            bounds = ranked.where(F.col("rank") == k).select(F.col("query").alias("position"), F.col("score").alias("kth"), F.col("id").alias("kth_id"))
        results.append(ranked)
    names = queries.select(F.col("position").alias("query"), F.col("id").alias("query_id"))
    return reduce(DataFrame.unionByName, results).join(names, "query").select("query_id", "rank", "id", "score")
