"""Batch jobs that write their results: summaries, facts, quarantines and routed rows.

Each ``run_*`` function reads the feed tables from ``data_dir`` and writes
under ``out``. Summary tables are partitioned by day, so readers and
backfills touch only the days they need.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.functions import day_of_millis
from learnflow.operators import changes as ch
from learnflow.operators import erasure
from learnflow.operators import logs as lg
from learnflow.plans import audience, exams, logs
from learnflow.sinks import keyed
from learnflow.sinks.files import new_snapshot, replace_partitions, write_per_sink, write_table
from learnflow.sources.feeds import read_table


def _by_day(df):
    return df.withColumn("day", F.to_date(F.substring("stt", 1, 10)))


def run_exam_facts(spark: SparkSession, data_dir: str, out: str) -> None:
    """Exam and answer facts, plus the change records that are not JSON objects."""
    write_table(exams.exam_facts(spark, data_dir), f"{out}/exam_facts")
    write_table(exams.answer_facts(spark, data_dir), f"{out}/answer_facts")
    write_table(exams.change_rejects(spark, data_dir), f"{out}/change_rejects")


def run_score_distribution(spark: SparkSession, data_dir: str, out: str) -> None:
    """Daily score-band summary, and the exams whose score cannot be banded."""
    write_table(_by_day(exams.paper_score_distribution(spark, data_dir)), f"{out}/dws_exam_paper_score_window", ["day"])
    write_table(exams.unusable_score_exams(spark, data_dir), f"{out}/quarantine_unusable_score")


def run_question_summary(spark: SparkSession, data_dir: str, out: str) -> None:
    """Daily question summary, partitioned by day."""
    write_table(_by_day(exams.question_daily_stats(spark, data_dir)), f"{out}/dws_exam_question_window", ["day"])


def run_question_backfill(spark: SparkSession, data_dir: str, out: str, first_day: str, last_day: str) -> None:
    """Recompute the question summary of some days and replace just those day partitions.

    Days that no longer have rows are emptied.
    """
    rows = _by_day(exams.question_stats_for_days(spark, data_dir, first_day, last_day))
    table = f"{out}/dws_exam_question_window"
    rows.persist()
    replace_partitions(rows, table, ["day"])
    filled = {r.day for r in rows.select("day").distinct().collect()}
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    for day in (first + timedelta(n) for n in range((last - first).days + 1)):
        if day not in filled:
            rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{table}/day={day}")
    rows.unpersist()


def run_course_summary(spark: SparkSession, data_dir: str, out: str) -> None:
    """Daily course summary, and the exams whose paper has no course."""
    write_table(_by_day(exams.course_daily_stats(spark, data_dir)), f"{out}/dws_exam_course_window", ["day"])
    write_table(exams.exams_without_course(spark, data_dir), f"{out}/quarantine_exam_without_course")


def run_chapter_summary(spark: SparkSession, data_dir: str, out: str) -> None:
    """Daily chapter video summary, and the heartbeats whose video has no chapter."""
    write_table(_by_day(logs.chapter_video_daily_stats(spark, data_dir)), f"{out}/dws_video_display_window", ["day"])
    write_table(logs.heartbeats_without_chapter(spark, data_dir), f"{out}/quarantine_video_without_chapter")


def run_exam_with_course(spark: SparkSession, data_dir: str, out: str) -> None:
    """Exams enriched with their course, and the exams whose paper is unknown."""
    write_table(exams.exam_with_course(spark, data_dir), f"{out}/exam_with_course")
    write_table(exams.exams_with_unknown_paper(spark, data_dir), f"{out}/reject_exam_unknown_paper")


def run_video_with_chapter(spark: SparkSession, data_dir: str, out: str) -> None:
    """Heartbeats enriched with their chapter, and the heartbeats whose video is unknown."""
    write_table(logs.video_with_chapter(spark, data_dir), f"{out}/video_with_chapter")
    write_table(logs.heartbeats_with_unknown_video(spark, data_dir), f"{out}/reject_video_unknown")


def run_route_facts(spark: SparkSession, data_dir: str, out: str) -> None:
    """Changes routed by fact-type rules, one folder per sink table."""
    write_per_sink(exams.route_fact_rows(spark, data_dir), out)


def run_dimension_sync(spark: SparkSession, data_dir: str, out: str) -> None:
    """A new snapshot of all dimension tables, each with the columns of its rule.

    ``out/snapshot=<time>`` holds ``tables/<name>`` for every table that a
    rule defines now, ``specs`` and ``rejected_specs``. So a table whose rule
    is gone is not in the new snapshot, one whose rule changed has its new
    columns, and readers of the snapshot before are not disturbed.
    :func:`learnflow.sinks.files.latest_snapshot` finds the newest complete one.
    """
    snapshot = new_snapshot(out)
    write_per_sink(exams.dimension_sync(spark, data_dir), f"{snapshot}/rows")
    rows = spark.read.schema("pk string, fields map<string,string>, sink_table string").parquet(f"{snapshot}/rows")
    specs = exams.dimension_table_lifecycle(spark, data_dir)
    for spec in specs.select("sink_table", F.array_distinct("columns").alias("columns")).distinct().collect():
        columns = [F.col("fields")[c].alias(c) for c in spec.columns]
        table = rows.where(F.col("sink_table") == spec.sink_table).select(F.col("pk").alias("row_key"), *columns)
        write_table(table, f"{snapshot}/tables/{spec.sink_table}")
    write_table(ch.invalid_dimension_specs(read_table(spark, data_dir, "rule_changes")), f"{snapshot}/rejected_specs")
    write_table(specs, f"{snapshot}/specs")


def run_log_split(spark: SparkSession, data_dir: str, out: str) -> None:
    """Quarantine, new-visitor repair and the six outputs of the app logs.

    The logs are parsed and de-duplicated once; the result is checkpointed
    to the cluster's checkpoint folder, which cuts the lineage so the six
    writes neither re-read the feed nor recompute the shuffle, and survives
    lost executors.
    """
    raw = read_table(spark, data_dir, "app_logs")
    write_table(lg.quarantine(raw), f"{out}/quarantine")
    records = lg.log_records(raw, ["mid", *lg.LOG_PARTS])
    repaired = lg.with_repaired_flag(lg.repair_new_visitors(records, lg.first_dates(raw))).checkpoint(eager=True)
    for name, df in lg.split_outputs(repaired).items():
        write_table(df, f"{out}/{name}")


def log_split_differences(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Where the tables that :func:`run_log_split` wrote to ``out`` don't hold the rows that the feed must give.

    Columns: ``day, output, expected, written``, for the day of the log record.
    """
    def count(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{out}/{name}")
        day = day_of_millis("log_ts" if "log_ts" in rows.columns else "ts").alias("day")
        return rows.groupBy(day, F.lit(name).alias("output")).agg(F.count("*").alias("written"))

    written = reduce(DataFrame.unionByName, map(count, lg.SPLIT_OUTPUTS))
    expected = logs.log_split_counts(spark, data_dir).select("day", "output", F.col("row_count").alias("expected"))
    both = expected.join(written, ["day", "output"], "full").fillna(0, ["expected", "written"])
    return both.where("expected <> written")


def run_source_tables(spark: SparkSession, data_dir: str, out: str) -> None:
    """Merge the change feed into one keyed table per source table, deletes applied; see :mod:`learnflow.sinks.keyed`."""
    changes = ch.latest_rows_with_order(read_table(spark, data_dir, "db_changes"), None, ch.ROW_TYPES)
    keyed.merge(changes, out, keyed.next_merge(spark, out))


def run_account_erasure(spark: SparkSession, data_dir: str, out: str, user_ids: tuple[str, ...] = ()) -> None:
    """Both raw feeds anew without the records that name a closed account or one of ``user_ids``, and the list of these."""
    write_table(audience.account_erasure(spark, data_dir, user_ids), f"{out}/erased_records")
    listed = spark.read.parquet(f"{out}/erased_records")
    for feed in ("db_changes", "app_logs"):
        write_table(erasure.without(read_table(spark, data_dir, feed), feed, listed), f"{out}/{feed}.parquet")


def run_late_rows(spark: SparkSession, data_dir: str, out: str) -> None:
    """Rows a zero-delay daily window would drop, and their count per feed."""
    late = logs.late_rows(spark, data_dir)
    write_table(late, f"{out}/late_rows")
    write_table(late.groupBy("source").agg(F.count(F.lit(1)).alias("dropped")), f"{out}/late_row_counts")


def run_land_topics(spark: SparkSession, data_dir: str, out: str) -> None:
    """Both topics landed once per (topic, seq), partitioned by topic and day."""
    write_table(logs.land_topic_records(spark, data_dir), out, ["topic", "day"])
