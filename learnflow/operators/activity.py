"""Daily activity summaries of the app logs: devices, pages, displays, actions, errors, starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.functions import day_of_millis
from learnflow.operators.exams import distinct_estimate
from learnflow.operators.logs import no_start


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of_millis("ts"))


def daily_active_devices(records: DataFrame) -> DataFrame:
    """Per day: records, distinct devices and distinct logged-in users."""
    uid = F.col("common")["uid"]
    df = _day(records).select("day", "mid", F.when(uid != "", uid).alias("uid"))
    return df.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("users"),
    )


def daily_active_devices_approx(records: DataFrame) -> DataFrame:
    """Per day: exact records and a sketch estimate of distinct devices."""
    return _day(records).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), distinct_estimate(F.col("mid")).alias("devices_est")
    )


def daily_new_visitors(repaired: DataFrame) -> DataFrame:
    """Per day: active devices, truly new devices and devices that claimed to be new."""
    df = repaired.select(
        "day",
        "mid",
        (F.col("is_new_sent") == "1").alias("claimed"),
        ((F.col("is_new_sent") == "1") & (F.col("is_new") == "1")).alias("new"),
    )
    per_device = df.groupBy("day", "mid").agg(
        F.max(F.coalesce("new", F.lit(False))).alias("new"),
        F.max(F.coalesce("claimed", F.lit(False))).alias("claimed"),
    )
    return per_device.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if("new").alias("new_devices"),
        F.count_if("claimed").alias("claimed_new_devices"),
    )


def page_views_daily(records: DataFrame) -> DataFrame:
    """Per page and day: views, distinct devices and total time on page (ms)."""
    df = no_start(records).where(F.col("page")["page_id"].isNotNull())
    df = _day(df).select(
        "day", F.col("page")["page_id"].alias("page_id"), "mid",
        F.col("during_ms").alias("during"),
    )
    per_device = df.groupBy("day", "page_id", "mid").agg(F.count(F.lit(1)).alias("n"), F.sum("during").alias("d"))
    return per_device.groupBy("day", "page_id").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("devices"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("during_ms"),
    )


def display_daily(records: DataFrame) -> DataFrame:
    """Per displayed item and day: exposures and distinct devices."""
    df = _day(no_start(records)).select("day", "mid", F.explode("displays").alias("d")).where("d is not null")
    df = df.select("day", "mid", F.col("d")["item_type"].alias("item_type"), F.col("d")["item"].alias("item"))
    df = df.where(F.col("item").isNotNull())
    per_device = df.groupBy("day", "item_type", "item", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("day", "item_type", "item").agg(
        F.sum("n").alias("displays"), F.count(F.lit(1)).alias("devices")
    )


def action_daily(records: DataFrame) -> DataFrame:
    """Per action type and day (of the action's own time): actions and distinct devices."""
    df = no_start(records).select("mid", "ts", "action_ts", F.posexplode("actions").alias("pos", "a")).where("a is not null")
    at = F.coalesce(F.get("action_ts", F.col("pos")), F.col("ts"))
    df = df.select(day_of_millis(at).alias("day"), "mid", F.col("a")["action_id"].alias("action_id"))
    df = df.where(F.col("action_id").isNotNull())
    per_device = df.groupBy("day", "action_id", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("day", "action_id").agg(F.sum("n").alias("actions"), F.count(F.lit(1)).alias("devices"))


def error_daily(records: DataFrame) -> DataFrame:
    """Per error code and day: error records, distinct devices and distinct app versions."""
    df = _day(no_start(records).where(F.col("err").isNotNull()))
    df = df.select("day", F.col("err")["error_code"].alias("error_code"), "mid", F.col("common")["vc"].alias("vc"))
    return df.groupBy("day", "error_code").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("vc").alias("app_versions"),
    )


def start_daily(records: DataFrame) -> DataFrame:
    """Per start entry, channel and day: starts, distinct devices, mean loading time."""
    df = _day(records.where(F.col("start").isNotNull())).select(
        "day",
        F.col("start")["entry"].alias("entry"),
        F.col("common")["ch"].alias("channel"),
        "mid",
        F.col("loading_ms").alias("loading"),
    )
    per_device = df.groupBy("day", "entry", "channel", "mid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("loading").alias("ls"), F.count("loading").alias("ln")
    )
    return per_device.groupBy("day", "entry", "channel").agg(
        F.sum("n").alias("starts"),
        F.count(F.lit(1)).alias("devices"),
        F.try_divide(F.sum("ls"), F.sum("ln")).cast("double").alias("avg_loading_ms"),
    )
