"""Exam and answer summaries: score bands, per-question, per-paper and per-course days.

All daily summaries use one-day tumbling windows in UTC, labelled by
``stt``/``edt`` text bounds. Distinct counts are computed in two levels (per
user first, then per key), which keeps partial aggregation on and needs no
``count(distinct)`` expansion; the same shape works in a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.functions import (
    day_end_text,
    day_of_seconds,
    day_start_text,
    emit_millis,
    read_decimal,
)
from learnflow.operators.changes import dimension_attribute

LOW_BAND, MIDDLE_BAND, HIGH_BAND = "cheer_up", "better_up", "super_up"
MIDDLE_FROM, HIGH_FROM = 75.0, 95.0


def with_window_bounds(df: DataFrame, day: str = "day") -> DataFrame:
    """Replace a ``day`` column by the text bounds ``stt``, ``edt`` of its window."""
    return df.withColumn("stt", day_start_text(day)).withColumn("edt", day_end_text(day))


# --------------------------------------------------------------------------
# Score bands
# --------------------------------------------------------------------------


def usable_score(df: DataFrame) -> DataFrame:
    """Add ``score_value`` (32-bit float) and keep rows whose score is usable.

    A usable score reads as a decimal number and is neither negative nor NaN.
    """
    value = read_decimal(F.col("score")).cast("float")
    return df.withColumn("score_value", value).where(
        F.col("score_value").isNotNull() & ~F.isnan("score_value") & (F.col("score_value") >= 0)
    )


def unusable_scores(exams: DataFrame) -> DataFrame:
    """Exams whose score cannot be banded, for a reject table."""
    value = read_decimal(F.col("score")).cast("float")
    return exams.where(value.isNull() | F.isnan(value) | (value < 0))


def band_of(score_col: str = "score_value"):
    s = F.col(score_col)
    return (
        F.when(s < MIDDLE_FROM, F.lit(LOW_BAND))
        .when(s < HIGH_FROM, F.lit(MIDDLE_BAND))
        .otherwise(F.lit(HIGH_BAND))
    )


def score_bands(exams: DataFrame) -> DataFrame:
    """Each exam with a usable score and its band: ``exam_id, paper_id, score, band``."""
    df = usable_score(exams)
    return df.select("exam_id", "paper_id", F.col("score_value").alias("score"), band_of().alias("band"))


def paper_score_distribution(exams: DataFrame) -> DataFrame:
    """Per paper and day, the number of attempts in each score band."""
    df = usable_score(exams).where(F.col("paper_id").isNotNull())
    df = df.select(day_of_seconds("ts").alias("day"), "paper_id", band_of().alias("band"))
    out = df.groupBy("day", "paper_id").agg(
        F.count_if(F.col("band") == LOW_BAND).alias(LOW_BAND),
        F.count_if(F.col("band") == MIDDLE_BAND).alias(MIDDLE_BAND),
        F.count_if(F.col("band") == HIGH_BAND).alias(HIGH_BAND),
    )
    return with_window_bounds(out).select(
        "stt", "edt", "paper_id", LOW_BAND, MIDDLE_BAND, HIGH_BAND, emit_millis().alias("ts")
    )


def paper_daily_attempts(exams: DataFrame) -> DataFrame:
    """Per paper and day: attempts, examinees, examinees with a retake, mean usable score."""
    df = exams.where(F.col("paper_id").isNotNull() & F.col("user_id").isNotNull())
    value = read_decimal(F.col("score"))
    usable = value.isNotNull() & ~F.isnan(value) & (value >= 0)
    per_user = df.groupBy(day_of_seconds("ts").alias("day"), "paper_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(usable, value)).alias("score_sum"),
        F.count_if(usable).alias("score_n"),
    )
    return per_user.groupBy("day", "paper_id").agg(
        F.sum("n").alias("attempts"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("n") >= 2).alias("retake_users"),
        F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("avg_score"),
    )


def paper_score_quantiles(exams: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per paper and day: exact count and approximate median and 90th percentile of usable scores.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most n / accuracy), so a hot paper never needs its scores sorted in one
    task.
    """
    df = usable_score(exams).where(F.col("paper_id").isNotNull())
    df = df.select(day_of_seconds("ts").alias("day"), "paper_id", read_decimal("score").alias("s"))
    out = df.groupBy("day", "paper_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("s", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("day", "paper_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --------------------------------------------------------------------------
# Questions
# --------------------------------------------------------------------------


def answered(answers: DataFrame) -> DataFrame:
    """Answer rows with a question and a user, with their ``day`` and ``correct`` flag."""
    return answers.where(F.col("question_id").isNotNull() & F.col("user_id").isNotNull()).withColumn(
        "day", day_of_seconds("ts")
    ).withColumn("correct", F.coalesce(F.col("is_correct") == "1", F.lit(False)))


def question_counts(answers: DataFrame) -> DataFrame:
    """Per (day, question): attempts, correct attempts, users and users ever correct."""
    per_user = answered(answers).groupBy("day", "question_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("correct").alias("nc")
    )
    return per_user.groupBy("day", "question_id").agg(
        F.sum("nc").alias("correct_count"),
        F.sum("n").alias("answer_times"),
        F.count_if(F.col("nc") > 0).alias("correct_uct"),
        F.count(F.lit(1)).alias("answer_uct"),
    )


def question_daily_stats(answers: DataFrame) -> DataFrame:
    """Per question and day: attempts, correct attempts, distinct users, users ever correct, ratios."""
    out = with_window_bounds(question_counts(answers))
    return out.select(
        "stt",
        "edt",
        "question_id",
        "correct_count",
        "answer_times",
        "correct_uct",
        "answer_uct",
        (F.col("correct_uct") / F.col("answer_uct")).alias("rate"),
        (F.col("correct_count") / F.col("answer_times")).alias("accuracy"),
        emit_millis().alias("ts"),
    )


def question_daily_stats_compat(answers: DataFrame) -> DataFrame:
    """The as-coded question summary, where every answer counts as a new user."""
    df = answered(answers).groupBy("day", "question_id").agg(
        F.count_if("correct").alias("correct_count"), F.count(F.lit(1)).alias("answer_times")
    )
    return with_window_bounds(df).select(
        "stt",
        "edt",
        "question_id",
        "correct_count",
        "answer_times",
        F.col("correct_count").alias("correct_uct"),
        F.col("answer_times").alias("answer_uct"),
        (F.col("correct_count") / F.col("answer_times")).alias("rate"),
        emit_millis().alias("ts"),
    )


def distinct_estimate(col, lg_k: int = 14):
    """HyperLogLog estimate of distinct values (DataSketches, 2^lg_k buckets).

    lg_k 14 gives a relative standard error near 0.8%; small groups stay in
    the sketch's exact list mode. Sketches are merged in partial
    aggregation, so a group's shuffle cost is bounded by the sketch size.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")


def question_users_approx(answers: DataFrame) -> DataFrame:
    """Per question and day: exact attempts and sketch estimates of users and correct users."""
    df = answered(answers)
    out = df.groupBy("day", "question_id").agg(
        F.count(F.lit(1)).alias("answer_times"),
        distinct_estimate(F.col("user_id")).alias("users_est"),
        distinct_estimate(F.when(F.col("correct"), F.col("user_id"))).alias("correct_users_est"),
    )
    return out.select("day", "question_id", "answer_times", "users_est", "correct_users_est")


def first_answer_flags(answers: DataFrame) -> DataFrame:
    """Flag each answer as the user's first, and first correct, answer to the question that day.

    The first rows are found with an aggregate per (day, question, user) and
    joined back, instead of a window over the group: a user who answers one
    question very often is still split across tasks by the partial aggregate
    and by the adaptive skew-join.
    """
    df = answered(answers).withColumn("_order", F.struct("ts", "seq", "answer_id"))
    keys = ["day", "question_id", "user_id"]
    firsts = df.groupBy(*keys).agg(
        F.min("_order").alias("_first"),
        F.min(F.when(F.col("correct"), F.col("_order"))).alias("_first_correct"),
    )
    out = df.join(firsts, keys)
    return out.select(
        "answer_id",
        "day",
        "question_id",
        "user_id",
        "correct",
        (F.col("_order") == F.col("_first")).alias("is_first"),
        F.coalesce(F.col("_order") == F.col("_first_correct"), F.lit(False)).alias("is_first_correct"),
    )


# --------------------------------------------------------------------------
# Courses
# --------------------------------------------------------------------------


def scored_exams(exams: DataFrame) -> DataFrame:
    """Exams whose score and duration both read as numbers, as doubles."""
    return exams.withColumn("score_value", read_decimal(F.col("score"))).withColumn(
        "duration_value", read_decimal(F.col("duration_sec"))
    ).where(F.col("score_value").isNotNull() & F.col("duration_value").isNotNull())


def with_course(exams: DataFrame, raw_changes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``course_id`` from the current paper dimension (papers are looked up by id)."""
    papers = dimension_attribute(raw_changes, "test_paper", "course_id", "course_id")
    return exams.join(papers.withColumnRenamed("id", "paper_id"), "paper_id", how)


def with_course_name(df: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Add ``course_name`` from the current course dimension; null when unknown."""
    names = dimension_attribute(raw_changes, "course_info", "course_name", "course_name")
    return df.join(names.withColumnRenamed("id", "course_id"), "course_id", "left")


def coursed_exams(exams: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Scored exams with the course of their paper; exams with no course are dropped."""
    return with_course(scored_exams(exams), raw_changes).where(F.col("course_id").isNotNull())


def exams_without_course(exams: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Scored exams whose paper has no course, for a reject table."""
    scored = scored_exams(exams)
    return with_course(scored, raw_changes, "left").where(F.col("course_id").isNull()).select(scored.columns)


def latest_attempts(exams: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Per (day, course, user): the last attempt by (ts, seq) and the number of attempts."""
    df = coursed_exams(exams, raw_changes).withColumn("day", day_of_seconds("ts"))
    out = df.groupBy("day", "course_id", "user_id").agg(
        F.max_by(F.struct("exam_id", "score_value", "duration_value"), F.struct("ts", "seq")).alias("_w"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return out.select(
        "day",
        "course_id",
        "user_id",
        F.col("_w.exam_id").alias("exam_id"),
        F.col("_w.score_value").alias("score"),
        F.col("_w.duration_value").alias("duration_sec"),
        "attempts",
    )


def course_daily_stats(exams: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Per course and day: examinees and mean score and duration of their last attempts."""
    last = latest_attempts(exams, raw_changes)
    out = last.groupBy("day", "course_id").agg(
        F.count(F.lit(1)).alias("number_exam"),
        F.avg("score").alias("average_score"),
        F.avg("duration_sec").alias("average_duration"),
    )
    out = with_course_name(out, raw_changes)
    return with_window_bounds(out).select(
        "stt",
        "edt",
        "course_id",
        "course_name",
        "number_exam",
        "average_score",
        "average_duration",
        emit_millis().alias("ts"),
    )


def course_daily_stats_compat(exams: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """The as-coded course summary: a retake cancels only the previous duration, state never resets.

    Per (course, user), ``prev`` is the previous attempt's duration over all
    days. Within one day the duration terms telescope to ``last duration of
    the day - last duration before the day``, so the scan runs over a small
    per-(course, user, day) table instead of over every attempt.
    """
    df = coursed_exams(exams, raw_changes).withColumn("day", day_of_seconds("ts"))
    daily = df.groupBy("course_id", "user_id", "day").agg(
        F.max_by("duration_value", F.struct("ts", "seq")).alias("last_duration"),
        F.sum("score_value").alias("score_total"),
    )
    w = Window.partitionBy("course_id", "user_id").orderBy("day")
    daily = daily.withColumn("_prev", F.lag("last_duration").over(w)).withColumn(
        "_first_day", F.row_number().over(w) == 1
    )
    out = daily.groupBy("day", "course_id").agg(
        F.count_if("_first_day").alias("number_exam"),
        F.sum("score_total").alias("total_score"),
        F.sum(F.col("last_duration") - F.coalesce(F.col("_prev"), F.lit(0.0))).alias("total_duration"),
    )
    out = with_course_name(out, raw_changes)
    n = F.when(F.col("number_exam") > 0, F.col("number_exam"))
    return with_window_bounds(out).select(
        "stt",
        "edt",
        "course_id",
        "course_name",
        "number_exam",
        (F.col("total_score") / n).alias("average_score"),
        (F.col("total_duration") / n).alias("average_duration"),
        emit_millis().alias("ts"),
    )


def exam_with_course(exams: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Exam facts with course id and course name; exams with an unknown paper are dropped."""
    papers = dimension_attribute(raw_changes, "test_paper", "course_id", "course_id").withColumnRenamed(
        "id", "paper_id"
    )
    df = exams.join(papers, "paper_id")
    df = with_course_name(df, raw_changes)
    return df.select("exam_id", "user_id", "paper_id", "course_id", "course_name", "score", "duration_sec", "ts")


def exams_with_unknown_paper(exams: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Exams whose paper has no dimension row, for a reject table."""
    papers = dimension_attribute(raw_changes, "test_paper", "course_id", "course_id").select(
        F.col("id").alias("paper_id")
    )
    return exams.join(papers, "paper_id", "left_anti")
