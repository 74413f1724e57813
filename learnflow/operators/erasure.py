"""Erasing closed accounts from the raw feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.operators.changes import ROW_TYPES, latest_rows, site_changes
from learnflow.operators.logs import NOT_JSON, parse_log_records


def erased_users(raw_changes: DataFrame, user_ids: Iterable[str]) -> DataFrame:
    """``user_id`` of accounts to erase: those asked for, and those whose row on the site is deleted."""
    closed = latest_rows(raw_changes, ["user_info"], ROW_TYPES).where("type = 'delete'").select(F.col("id").alias("user_id"))
    asked = closed.sparkSession.createDataFrame([(str(i),) for i in user_ids], "user_id string")
    return closed.unionByName(asked).distinct()


def records_naming(users: DataFrame, raw_changes: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """``feed, seq`` of every record that names one of some users.

    A change names users in the row it leaves and in the values it replaces, a
    log record in its common part. Records that are not JSON objects name nobody.
    """
    rows = [F.col("data"), F.col("old")]
    named = F.array(*[r["user_id"] for r in rows], *[F.when(F.col("table") == "user_info", r["id"]) for r in rows])
    changes = site_changes(raw_changes).select(F.lit("db_changes").alias("feed"), "seq", F.explode(F.array_distinct(named)).alias("user_id"))
    logs = parse_log_records(raw_logs, columns=("common",)).where(~F.col("reason").eqNullSafe(NOT_JSON))
    logs = logs.select(F.lit("app_logs").alias("feed"), "seq", F.col("common")["uid"].alias("user_id"))
    return changes.unionByName(logs).join(users, "user_id").select("feed", "seq").distinct()


def without(raw: DataFrame, feed: str, listed: DataFrame) -> DataFrame:
    """A feed without its listed records and their copies."""
    return raw.join(listed.where(F.col("feed") == feed).select("seq"), "seq", "left_anti").select(raw.columns)
