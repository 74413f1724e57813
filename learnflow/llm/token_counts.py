"""Document lengths of flat token files that have no index.

Such a file is nothing but token ids, with an end-of-document id after each
document. Each file is cut into blocks. A vectorised search finds the end ids
of a block; a prefix scan over the blocks then tells every block where the
document it starts in began, so documents that run across blocks or files get
their full length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnflow.llm.common import materialise


def scan_separators(spark: SparkSession, path: str, end_id: int, id_type: str = "<u2", block_ids: int = 1 << 20) -> DataFrame:
    """``(file, block, size, ends)``: ids in each block and the places of the end ids in it."""
    kind = np.dtype(id_type)

    def run(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_buffer()
                if data.size % kind.itemsize:
                    raise ValueError(f"{file}: {data.size} bytes are no whole number of ids")
                ids = np.frombuffer(data, kind)
                for block, at in enumerate(range(0, len(ids), block_ids)):
                    part = ids[at : at + block_ids]
                    ends = np.flatnonzero(part == end_id)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file]), pa.array([block], pa.int32()), pa.array([len(part)], pa.int64()),
                         pa.array([ends], pa.list_(pa.int64()))],
                        ["file", "block", "size", "ends"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!._]*").load(path)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInArrow(run, "file string, block int, size long, ends array<long>")


def count_tokens(spark: SparkSession, path: str, end_id: int, id_type: str = "<u2", block_ids: int = 1 << 20) -> DataFrame:
    """``(document, start, n_tokens, closed, file)`` for every document in the files of ``path``.

    Files are read in the order of their names as one sequence. ``document``
    numbers the documents from 0, ``start`` is the place of a document's first
    id in the sequence, ``n_tokens`` counts its ids without the end id, and
    ``file`` is where it ends. Ids after the last end id form a document that
    isn't closed. Empty documents count 0; empty files and folders add none.
    """
    blocks = materialise(scan_separators(spark, path, end_id, id_type, block_ids))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select("file", "block", "size", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    sums = sums.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))
    scanned = sums.select(
        "file", "block", "base",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.col("base") + F.col("last") + 1).over(before), F.lit(0)).alias("open_since"),
    )

    def start(k):
        return F.when(k == 0, F.col("open_since")).otherwise(F.col("base") + F.get("ends", k - 1) + 1)

    found = F.transform("ends", lambda end, k: F.struct(
        (F.col("documents") + k).alias("document"), start(k).alias("start"), (F.col("base") + end).alias("end")
    ))
    closed = blocks.join(scanned, ["file", "block"]).select("file", F.inline(found)).select(
        "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("closed"), "file"
    )
    total = sums.agg(
        F.sum("n").alias("document"), F.coalesce(F.max(F.col("base") + F.col("last") + 1), F.lit(0)).alias("start"),
        F.sum("size").alias("size"), F.max("file").alias("file"),
    )
    rest = total.where("size > start").select(
        "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"), "file"
    )
    return closed.unionByName(rest)
