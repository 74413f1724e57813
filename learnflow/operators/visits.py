"""Visits: runs of a device's log records without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.functions import read_whole
from learnflow.operators.logs import SCAN_CHUNK_MILLIS
from learnflow.operators.sequence import scan_earlier

GAP_MILLIS = 30 * 60 * 1000
#: Log parts that visits are made from, and what they keep of each record.
COLUMNS = ("common", "ts", "start", "page", "appVideo")
PARTS = ("mid", "sid", "ts", "seq", "is_page", "page_id", "watch_sec")


def visit_parts(records: DataFrame) -> DataFrame:
    """Add what a visit keeps of each valid log record; records without a session id are left out."""
    used = F.col("start").isNull()
    return records.withColumns({
        "sid": F.col("common")["sid"],
        "is_page": used & F.col("page").isNotNull(),
        "page_id": F.col("page")["page_id"],
        "watch_sec": F.when(used, read_whole(F.col("appVideo")["play_sec"])),
    }).where("sid <> ''")


def visits(records: DataFrame, gap_millis: int = GAP_MILLIS, chunk_millis: int = SCAN_CHUNK_MILLIS) -> DataFrame:
    """One row per visit: a device and session's records with gaps shorter than ``gap_millis``.

    ``records`` are valid, de-duplicated log records with :data:`COLUMNS`.
    Returns ``mid, sid, start_ts, end_ts, pages, entry_page, exit_page,
    watch_sec``; the pages are null in visits without page records.
    """
    df = visit_parts(records).select(*PARTS)
    scan = {"key": ["mid", "sid"], "order": ["ts", "seq"], "chunk": F.floor(F.col("ts") / chunk_millis)}
    df = scan_earlier(df, maxes={"before": F.col("ts")}, **scan)
    begins = F.col("before").isNull() | (F.col("ts") - F.col("before") >= gap_millis)
    df = df.withColumn("begin", F.when(begins, F.col("ts")))
    df = scan_earlier(df, maxes={"begun": F.col("begin")}, **scan).withColumn("start_ts", F.coalesce("begin", "begun"))
    page, at = F.struct("page_id"), F.when(F.col("is_page"), F.struct("ts", "seq"))
    return df.groupBy("mid", "sid", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count_if("is_page").alias("pages"), F.min_by(page, at)["page_id"].alias("entry_page"),
        F.max_by(page, at)["page_id"].alias("exit_page"), F.coalesce(F.sum("watch_sec"), F.lit(0)).alias("watch_sec"),
    )
