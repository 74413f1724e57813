"""The corpus jobs over a folder of tables, as ``(spark, data_dir) -> DataFrame``.

Each applies one operator to its whole table with production settings and
returns one row per document, with digests in place of bulky outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.llm import backoff_lm, ball_tree, decontamination, mixing, quality_classifier, sanitisation, simhash, target_likeness, token_store
from learnflow.llm.common import materialise, new_folder
from learnflow.sources.feeds import read_table


def remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of an id's decimal text modulo ``divisor``: a stable way to hold out documents."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of 150% of the corpus takes, sources weighted 5, 2, 1 in turn."""
    taken = mixing.mix(read_table(spark, data_dir, "documents"))
    return taken.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit(docs, read_table(spark, data_dir, "labels"), usable=remainder("doc_id", 5) != 0)
    return quality_classifier.score(docs, model).select(
        F.col("id").alias("doc_id"), F.coalesce(remainder("id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and keep-or-drop verdict of every document; documents labelled good are the trusted corpus."""
    docs = read_table(spark, data_dir, "documents")
    ratios = target_likeness.fit(docs, read_table(spark, data_dir, "labels").where("quality = 1"))
    return target_likeness.judge(docs, ratios).withColumnRenamed("id", "doc_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return each one's place, length and checksum from its files."""
    path = new_folder(spark, "token-store")
    token_store.write_store(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    found = token_store.with_starts(materialise(token_store.read_store(spark, path)))
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, its numbers or names changed or not."""
    found = decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of six sevenths of them."""
    found = backoff_lm.score_texts(read_table(spark, data_dir, "documents"), remainder("doc_id", 7) == 2)
    return found.withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and the words that the corpus shows to give it away."""
    found = sanitisation.find_personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, ("email", "ip", "card", "phone")),
        F.sha2(sanitisation.listed(F.col("entities")), 256).alias("base_sha256"),
        sanitisation.listed(F.concat("entities", "terms")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest whole-number inner products of every hundredth vector with all others."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), ball_tree.fixed_point(F.col("embedding"), 1024).alias("vector"))
    found = ball_tree.top_matches(vectors, vectors.where("id % 100 = 0"), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
