"""Quality rules by likeness to a trusted corpus, beside simple text statistics.

Words and word pairs are hashed into a fixed number of buckets. Counting the
buckets over a trusted corpus and over the raw corpus gives two multinomials.
A document's verdict is the mean over its features of log(trusted / raw),
compared with a fixed threshold: no sampling, so every run and every copy of a
text gets the same verdict. The model is one number per bucket, whatever the
size of the corpus. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.llm.mixing import WORD

BUCKETS = 8192
WINDOW = 8
SYMBOL = "[#*$%&|<>]"


def with_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_words``, the words of a text (none for null), and ``_hashes``, a 64-bit hash of each."""
    words = F.coalesce(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    return docs.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def _features() -> Column:
    """Buckets of all words, then of all pairs of neighbours (the last word pairs with nothing)."""
    pairs = F.transform("_hashes", lambda h, k: F.pmod(F.hash(h, F.get("_hashes", k + 1)), F.lit(BUCKETS)))
    return F.concat(F.transform("_hashes", lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")), pairs)


def fit(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log-likelihood ratio of each bucket, from all documents.

    ``trusted`` holds the ids of the documents that make up the trusted
    corpus. Counts are smoothed by one, so an empty corpus favours nothing.
    """
    ids = trusted.select(F.col(id_col).alias("_trusted_id")).where("_trusted_id is not null").distinct()
    ids = ids.hint("merge")  # the ids grow with the corpus, so they are never broadcast
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = rows.join(ids, rows["_id"] == ids["_trusted_id"], "left").select("_text", F.col("_trusted_id").isNotNull().alias("_trusted"))
    counts = (
        with_words(rows, "_text").select("_trusted", F.explode(_features()).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.count_if("_trusted").alias("trusted"))
    )
    found = {r.bucket: (r.raw, r.trusted) for r in counts.collect()}
    raw, good = (sum(x[i] for x in found.values()) + BUCKETS for i in (0, 1))
    return [math.log((t + 1) / good) - math.log((r + 1) / raw) for r, t in (found.get(b, (0, 0)) for b in range(BUCKETS))]


def _repeated_words() -> Column:
    """Words that lie in a window of eight words which occurs twice or more in the text."""
    n = F.size("_hashes") - WINDOW + 1
    return F.when(n > 1, F.transform(F.sequence(F.lit(1), n), lambda k: F.xxhash64(F.slice("_hashes", k, WINDOW))))


def judge(
    docs: DataFrame, ratios: list[float], threshold: float = -0.1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    Columns: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short or too repetitive), likeness (mean log-likelihood
    ratio per feature, 0 for a text without words) and kept. Null texts count
    as empty and fail for their length.
    """
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    rows = with_words(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")), "_text")
    rows = rows.withColumn("_windows", _repeated_words())
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    # Only texts in which a window repeats need its places: each place covers its window up to the next place.
    ordered = F.array_sort(F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    rows = rows.withColumn("_ordered", F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), ordered))

    def same(window: Column, j: Column) -> Column:
        return F.coalesce(F.get("_ordered", j)["h"] == window["h"], F.lit(False))

    places = F.sort_array(F.transform(F.filter("_ordered", lambda e, j: same(e, j - 1) | same(e, j + 1)), lambda e: e["k"]))
    rows = rows.withColumn("_places", places)
    covered = F.aggregate(
        F.transform("_places", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", j + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x,
    )
    found = rows.select(
        "id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.aggregate(_features(), F.lit(0.0), lambda total, b: total + F.get(table, b)).alias("_sum"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    likeness = F.when(F.col("n_words") > 0, F.col("_sum") / (2 * F.col("n_words"))).otherwise(0.0)
    return (
        found.withColumn("base_failed", failed).withColumn("likeness", likeness)
        .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold)).drop("_sum")
    )
