"""Video heartbeats: play flags, chapter lookups and the daily chapter summary.

A heartbeat is a valid log record (not a start record) with an ``appVideo``
object that names a video. Whether it counts as a play follows a per-device
rule over the device's heartbeats in (ts, seq) order; see :func:`play_flags`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.functions import day_end_text, day_of_millis, day_start_text, emit_millis, read_whole
from learnflow.operators.changes import dimension_attribute
from learnflow.operators.exams import distinct_estimate
from learnflow.operators.logs import SCAN_CHUNK_MILLIS, log_records, no_start
from learnflow.operators.sequence import scan_earlier

PLAY_THRESHOLD_SEC = 20


def heartbeats(raw_logs: DataFrame, require_video_id: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Video heartbeats: ``seq, mid, ts, video_id, play_sec_text`` (plus ``extra`` log columns)."""
    df = no_start(log_records(raw_logs, ["mid", "ts", "start", "appVideo", *(extra or [])], mentions=("appVideo",)))
    df = df.where(F.col("appVideo").isNotNull())
    if require_video_id:
        df = df.where(F.col("appVideo")["video_id"].isNotNull())
    return df.select(
        "seq", "mid", "ts", *(extra or []),
        F.col("appVideo")["video_id"].alias("video_id"),
        F.col("appVideo")["play_sec"].alias("play_sec_text"),
    )


def timed_heartbeats(beats: DataFrame) -> DataFrame:
    """Heartbeats whose play length reads as a whole number, as ``play_sec`` (bigint)."""
    return beats.withColumn("play_sec", read_whole(F.col("play_sec_text"))).where(F.col("play_sec").isNotNull())


def play_flags(beats: DataFrame, threshold: int = PLAY_THRESHOLD_SEC, chunk_millis: int = SCAN_CHUNK_MILLIS) -> DataFrame:
    """Add ``is_play`` (0/1) to timed heartbeats, per device in (ts, seq) order.

    A heartbeat is a play when it is longer than ``threshold`` seconds, or
    when the device already had a longer one earlier and the previous
    heartbeat is of another video and at most ``threshold`` seconds long.
    """
    long_play = F.col("play_sec") > threshold
    df = scan_earlier(
        beats,
        key=["mid"],
        order=["ts", "seq"],
        chunk=F.floor(F.col("ts") / chunk_millis),
        lasts={"_prev": (F.struct("video_id", "play_sec"), F.lit(True))},
        maxes={"_armed": long_play.cast("int")},
    )
    after_long = (
        (F.col("_armed") == 1)
        & (F.col("_prev.video_id") != F.col("video_id"))
        & (F.col("_prev.play_sec") <= threshold)
    )
    is_play = long_play | F.coalesce(after_long, F.lit(False))
    return df.withColumn("is_play", is_play.cast("int")).drop("_prev", "_armed")


def drop_off(records: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Per video and minute of it: devices that watched some of that minute, and their share of all its viewers.

    A heartbeat tells that the ``play_sec`` seconds before ``position_sec``
    were watched; only seconds within the video's current length count.
    ``records`` (``mid, start, appVideo``) may hold copies.
    """
    played, position = (read_whole(F.col("appVideo")[c]) for c in ("play_sec", "position_sec"))
    beats = no_start(records).select(
        "mid", F.col("appVideo")["video_id"].alias("video_id"), position.alias("until"),
        F.when(played > 0, F.greatest(F.try_subtract(position, played), F.lit(0))).alias("since"),
    )
    lengths = dimension_attribute(raw_changes, "video_info", "during_sec", "during_sec")
    lengths = lengths.select(F.col("id").alias("video_id"), read_whole("during_sec").alias("length"))
    spans = beats.join(lengths, "video_id").withColumn("until", F.least("until", "length")).where("since < until")
    spans = spans.selectExpr("video_id", "mid", "since div 60 as first", "(until - 1) div 60 as last").distinct()
    # Minute -1 stands for the whole video.
    minutes = spans.select("video_id", "mid", F.explode(F.concat(F.array(F.lit(-1).cast("long")), F.sequence("first", "last"))).alias("minute"))
    counts = minutes.distinct().groupBy("video_id", "minute").agg(F.count("*").alias("viewers"))
    everyone = F.max(F.when(F.col("minute") == -1, F.col("viewers"))).over(Window.partitionBy("video_id"))
    return counts.withColumn("share", F.col("viewers") / everyone).where("minute >= 0").select("video_id", "minute", "viewers", "share")


def video_chapters(raw_changes: DataFrame) -> DataFrame:
    """``video_id, chapter_id`` of every known video with a chapter."""
    return (
        dimension_attribute(raw_changes, "video_info", "chapter_id", "chapter_id")
        .withColumnRenamed("id", "video_id")
        .where(F.col("chapter_id").isNotNull())
    )


def chapter_names(raw_changes: DataFrame) -> DataFrame:
    """``chapter_id, chapter_name`` from the current chapter dimension."""
    return dimension_attribute(raw_changes, "chapter_info", "chapter_name", "chapter_name").withColumnRenamed(
        "id", "chapter_id"
    )


def with_chapter(beats: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Heartbeats of videos with a known chapter, with ``chapter_id`` added."""
    return beats.join(video_chapters(raw_changes), "video_id")


def without_chapter(beats: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Heartbeats whose video has no chapter, for a reject table."""
    return beats.join(video_chapters(raw_changes).select("video_id"), "video_id", "left_anti")


def video_daily_stats(flagged: DataFrame) -> DataFrame:
    """Per video and day: plays, watch seconds, distinct devices."""
    df = flagged.withColumn("day", day_of_millis("ts"))
    per_device = df.groupBy("day", "video_id", "mid").agg(
        F.sum("is_play").alias("p"), F.sum("play_sec").alias("s")
    )
    return per_device.groupBy("day", "video_id").agg(
        F.sum("p").cast("long").alias("plays"),
        F.sum("s").cast("long").alias("watch_sec"),
        F.count(F.lit(1)).alias("devices"),
    )


def chapter_daily_stats(flagged: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Per chapter and day: plays, watch seconds, distinct devices and seconds per device."""
    df = flagged.withColumn("day", day_of_millis("ts"))
    per_device = df.groupBy("day", "chapter_id", "mid").agg(
        F.sum("is_play").alias("p"), F.sum("play_sec").alias("s")
    )
    out = per_device.groupBy("day", "chapter_id").agg(
        F.sum("p").cast("long").alias("number_playback"),
        F.sum("s").cast("long").alias("duration_playback"),
        F.count(F.lit(1)).alias("views"),
    )
    out = out.join(chapter_names(raw_changes), "chapter_id", "left")
    return out.select(
        day_start_text("day").alias("stt"),
        day_end_text("day").alias("edt"),
        "chapter_id",
        "chapter_name",
        "number_playback",
        "duration_playback",
        "views",
        (F.col("duration_playback") / F.col("views")).alias("duration_capita"),
        emit_millis().alias("ts"),
    )


def chapter_viewers_approx(beats: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Per chapter and day: exact heartbeats and a sketch estimate of distinct devices."""
    df = with_chapter(beats, raw_changes).withColumn("day", day_of_millis("ts"))
    return df.groupBy("day", "chapter_id").agg(
        F.count(F.lit(1)).alias("records"), distinct_estimate(F.col("mid")).alias("viewers_est")
    )


def video_with_chapter(beats: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Heartbeats with chapter id and name; unknown videos are dropped."""
    df = with_chapter(beats, raw_changes).join(chapter_names(raw_changes), "chapter_id", "left")
    return df.select(
        "seq", "mid", "ts", "video_id", F.col("play_sec_text").alias("play_sec"), "chapter_id", "chapter_name"
    )
