"""Results do not depend on the session time zone (days are UTC by epoch arithmetic)."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnflow.plans import exams, logs


def _rows(df):
    df = df.drop(*[c for c in df.columns if c == "ts" and "stt" in df.columns])
    for c, t in df.dtypes:
        if t == "timestamp":
            df = df.withColumn(c, F.unix_millis(c))
    return sorted(map(tuple, df.collect()), key=repr)


def test_same_days_in_any_session_zone(spark, small_dir):
    queries = [exams.question_daily_stats, exams.course_daily_stats, logs.action_daily, logs.late_rows,
               logs.land_topic_records]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        base = [_rows(q(spark, small_dir)) for q in queries]
        for zone in ("Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [_rows(q(spark, small_dir)) for q in queries] == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
