"""Approximate summaries against brute-force exact answers on the small tables."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from learnflow.operators import changes as ch
from learnflow.operators import exams as ex
from learnflow.plans import exams, logs
from learnflow.sources.feeds import read_table


def _close(est, exact):
    return (exact == 0 and est == 0) or abs(est - exact) <= 0.05 * exact


def test_device_estimates_within_five_percent(spark, small_dir):
    exact = {r.day: r.devices for r in logs.daily_active_devices(spark, small_dir).collect()}
    for r in logs.daily_active_devices_approx(spark, small_dir).collect():
        assert _close(r.devices_est, exact[r.day])


def test_user_estimates_within_five_percent(spark, small_dir):
    exact = {(r.stt[:10], r.question_id): (r.answer_uct, r.correct_uct) for r in exams.question_daily_stats(spark, small_dir).collect()}
    for r in exams.question_users_approx(spark, small_dir).collect():
        users, correct = exact[(r.day.isoformat(), r.question_id)]
        assert _close(r.users_est, users) and _close(r.correct_users_est, correct)


def test_chapter_viewer_estimates_within_five_percent(spark, small_dir):
    beats = logs.video_with_chapter(spark, small_dir).withColumn("day", F.date_from_unix_date(F.floor(F.col("ts") / 86400000).cast("int")))
    exact = {(r.day, r.chapter_id): (r.n, r.v) for r in beats.groupBy("day", "chapter_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("mid").alias("v")).collect()}
    for r in logs.chapter_viewers_approx(spark, small_dir).collect():
        n, v = exact[(r.day, r.chapter_id)]
        assert r.records == n and _close(r.viewers_est, v)


def test_quantiles_within_rank_window(spark, small_dir):
    rows = ex.usable_score(ch.exam_rows(read_table(spark, small_dir, "db_changes"))).where(F.col("paper_id").isNotNull())
    groups = defaultdict(list)
    for r in rows.select(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day"), "paper_id",
                         F.col("score_value").cast("double").alias("s")).collect():
        groups[(r.day, r.paper_id)].append(r.s)
    out = exams.paper_score_quantiles_approx(spark, small_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        scores = sorted(groups[(r.day, r.paper_id)])
        n = len(scores)
        assert r.n == n and r.p50 <= r.p90
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target, slack = math.ceil(q * n), math.floor(0.01 * n)
            allowed = {scores[k - 1] for k in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got in allowed
