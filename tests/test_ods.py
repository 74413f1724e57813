"""Jobs give the same results over the parse-once store as over the raw feeds."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from learnflow.plans import exams, logs, ods

QUERIES = [
    exams.exam_facts, exams.answer_facts, exams.dimension_sync, exams.routed_changes, exams.replay_source_tables,
    exams.paper_score_distribution, exams.question_daily_stats, exams.course_daily_stats,
    exams.course_daily_stats_compat, exams.first_answer_flags, exams.exam_with_course,
    logs.log_start, logs.log_display, logs.log_action_compat, logs.log_error, logs.new_visitor_repair,
    logs.new_visitor_repair_compat, logs.daily_active_devices, logs.play_flags, logs.chapter_video_daily_stats,
    logs.search_keywords_dictionary, logs.missing_dimension_keys, logs.late_rows,
]


@pytest.fixture(scope="module")
def ods_dir(spark, small_dir):
    out = tempfile.mkdtemp(prefix="learnflow-ods-")
    ods.run_ods(spark, small_dir, out)
    return out


def _rows(df):
    drop = [c for c in df.columns if c == "ts" and "stt" in df.columns]
    df = df.drop(*drop)
    for c, t in df.dtypes:
        if t.startswith("map") or t.startswith("array"):
            df = df.withColumn(c, F.to_json(c))
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_over_store(spark, small_dir, ods_dir, query):
    assert _rows(query(spark, ods_dir)) == _rows(query(spark, small_dir))
