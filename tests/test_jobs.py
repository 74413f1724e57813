"""Jobs that write: day-partition backfill, the six-way split and per-sink routing."""

from __future__ import annotations

import json
import os
import tempfile

from learnflow.plans import exams, jobs, logs


def test_backfill_replaces_only_its_days(spark, small_dir):
    out = tempfile.mkdtemp(prefix="learnflow-jobs-")
    jobs.run_question_summary(spark, small_dir, out)
    table = f"{out}/dws_exam_question_window"
    before = {(r.stt, r.question_id, r.answer_times) for r in spark.read.parquet(table).collect()}
    for _ in range(2):
        jobs.run_question_backfill(spark, small_dir, out, "2025-09-10", "2025-09-12")
    after = {(r.stt, r.question_id, r.answer_times) for r in spark.read.parquet(table).collect()}
    assert after == before
    days = {r.day.isoformat() for r in spark.read.parquet(table).select("day").distinct().collect()}
    assert len(days) > 3


def test_log_split_writes_six_outputs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="learnflow-split-")
    jobs.run_log_split(spark, small_dir, out)
    for name in ("start", "page", "display", "action", "video", "error", "quarantine"):
        assert os.path.isdir(f"{out}/{name}")
    assert spark.read.parquet(f"{out}/display").count() == logs.log_display(spark, small_dir).count()
    repaired = {r.seq: r.is_new for r in logs.new_visitor_repair(spark, small_dir).collect()}
    for r in spark.read.parquet(f"{out}/page").collect():
        assert r.fields.get("is_new") == repaired[r.seq]


def test_rows_missing_from_the_written_split_are_reported(spark, small_dir, tmp_path):
    out = str(tmp_path / "split")
    jobs.run_log_split(spark, small_dir, out)
    assert jobs.log_split_differences(spark, small_dir, out).count() == 0
    lost = spark.read.parquet(f"{out}/action").select("log_ts").first()
    rows = spark.read.parquet(f"{out}/action").where(f"log_ts <> {lost.log_ts}").toPandas()
    fields = spark.read.parquet(f"{out}/action").schema
    spark.createDataFrame(rows, fields).write.mode("overwrite").parquet(f"{out}/action")
    (found,) = jobs.log_split_differences(spark, small_dir, out).collect()
    assert found.output == "action" and found.written < found.expected


def test_route_facts_one_folder_per_sink(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="learnflow-route-"), "routed")
    jobs.run_route_facts(spark, small_dir, out)
    sinks = {r.sink_table for r in exams.route_fact_rows(spark, small_dir).select("sink_table").distinct().collect()}
    assert {d.split("=", 1)[1] for d in os.listdir(out) if "=" in d} == sinks


def test_writers_never_replace_an_existing_table(spark, small_dir):
    import pytest
    from pyspark.errors import AnalysisException

    out = tempfile.mkdtemp(prefix="learnflow-keep-")
    jobs.run_exam_facts(spark, small_dir, out)
    with pytest.raises(AnalysisException):
        jobs.run_exam_facts(spark, small_dir, out)


def test_every_writer_job_runs(spark, small_dir):
    import inspect

    out = tempfile.mkdtemp(prefix="learnflow-all-")
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if not name.startswith("run_") or fn.__module__ != jobs.__name__:
            continue
        target = os.path.join(out, name)
        if name == "run_question_backfill":
            fn(spark, small_dir, target, "2025-09-10", "2025-09-12")
        else:
            fn(spark, small_dir, target)
        assert os.listdir(target)
