"""Helpers shared by the corpus operators: materialising results, numbering rows, slicing batches and fixed-size hash filters."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for intermediate data (``spark.checkpoint.dir``).

    Only a single-process session without that setting gets a temporary
    folder; on a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="learnflow-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, safe from lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_deleted(spark: SparkSession):
    """Tables made in here have their shuffle files deleted once computed; for results that are materialised and never read again from the plan."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before or "false")


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Add ``position``: each row's number, from 0, in ascending order of some columns.

    The sorted rows are dealt into ranges; only the number of rows before each
    range, one row per partition, is added up in one place.
    """
    ranged = materialise(df.repartitionByRange(*order).sortWithinPartitions(*order))
    ranged = ranged.withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    parts = ranged.groupBy("_part").agg(F.count("*").alias("n"), F.min("_id").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_part", (before - F.col("first")).alias("_shift"))
    found = ranged.join(F.broadcast(parts), "_part").withColumn("position", F.col("_id") + F.col("_shift"))
    return found.drop("_part", "_id", "_shift")


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into small ones without copying.

    Texts take several times their size as Python strings, so a task that
    turns a column into a list should hold few of them at once.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class HashFilter:
    """A bitmap of fixed size that tells which 64-bit hashes may be in a set.

    It never misses a member and lets some others through, so a join after it
    decides; its size does not depend on the size of the set, which makes it
    safe to ship to every task.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int = 24):
        """Build the bitmap of ``2 ** bits`` bits from a column of long hashes."""
        slot = F.col(column).bitwiseAND((1 << bits) - 1)
        rows = (
            hashes.where(F.col(column).isNotNull())
            .groupBy(F.shiftright(slot, 15).alias("page"))
            .agg(F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("map"))
            .collect()
        )
        self.mask = np.uint64((1 << bits) - 1)
        self.map = np.zeros(1 << (bits - 3), np.uint8)
        for row in rows:
            self.map[row.page * 4096 : (row.page + 1) * 4096] = np.frombuffer(bytes(row.map), np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """True where a hash may be in the set."""
        slot = hashes.view(np.uint64) & self.mask
        return (self.map[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
