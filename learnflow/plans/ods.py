"""Parse-once storage of the feeds (the operational data store).

Every job can read the raw feeds, but at scale each would then parse the
whole JSON feed again. :func:`run_ods` parses both feeds once and writes
typed, de-duplicated Parquet under the same table names, so the same plan
functions run on the ODS folder unchanged and read only the columns and
partitions they need:

* ``db_changes.parquet``: one row per seq of every JSON-object change, with
  ``database, table, type, ts, event_time, data, old``, partitioned by
  ``table`` and UTC ``day``; jobs that need a few tables prune the rest.
* ``app_logs.parquet``: the valid log records, identical texts once (lowest
  seq), with their parsed parts, partitioned by UTC ``day``.
* ``rule_changes.parquet`` and ``lexicon.parquet``: copied as they are.

Records that are not JSON objects, and invalid logs, stay in the raw feeds;
the quarantine and landing jobs read those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.functions import day_of_millis, day_of_seconds
from learnflow.operators import changes as ch
from learnflow.operators import logs as lg
from learnflow.sinks.files import write_table
from learnflow.sources.feeds import read_table

CHANGE_COLUMNS = ("database", "table", "type", "ts", "event_time", "data", "old", "kafka_ts")


def parsed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-object changes, one row per seq, with a ``day`` partition column."""
    df = ch.parse_change_records(read_table(spark, data_dir, "db_changes")).where("is_object")
    one = df.groupBy("seq").agg(*[F.any_value(c).alias(c) for c in CHANGE_COLUMNS])
    return one.withColumn("day", day_of_seconds("ts"))


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid log records, identical texts once, with a ``day`` partition column."""
    df = lg.log_records(read_table(spark, data_dir, "app_logs"), ["kafka_ts", "mid", *lg.LOG_PARTS])
    return df.withColumn("day", day_of_millis("ts"))


def run_ods(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the parsed feeds (and the small rule and word tables) under ``out``."""
    write_table(parsed_changes(spark, data_dir), f"{out}/db_changes.parquet", ["table", "day"])
    write_table(parsed_logs(spark, data_dir), f"{out}/app_logs.parquet", ["day"])
    for small in ("rule_changes", "lexicon"):
        write_table(read_table(spark, data_dir, small), f"{out}/{small}.parquet")
