"""Who uses the site and how: traffic sources, returning devices, course audiences, funnels and learner progress.

``records`` are valid, de-duplicated log records (:func:`learnflow.operators.logs.log_records`);
``courses`` tables hold an id and its ``course_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.functions import day_of_millis, read_decimal, read_whole
from learnflow.operators.exams import with_window_bounds
from learnflow.operators.logs import SCAN_CHUNK_MILLIS, no_start, repair_new_visitors
from learnflow.operators.sequence import scan_earlier

MILLIS_PER_HOUR = 3_600_000
FUNNEL_STEPS = ("seen", "opened", "carted", "watched")


def traffic_sources(records: DataFrame, utc_offset: float = 0) -> DataFrame:
    """Per local day, channel, area, version and repaired new-visitor flag: visitors, sessions, page views, time on page.

    ``records`` have ``mid, ts, common, start, page, during_ms``. The day and
    its bounds, and the first date that the repair goes by, are those of a
    clock ``utc_offset`` hours ahead of UTC: all times are moved before any
    day is taken from them.
    """
    local = records.withColumn("ts", F.col("ts") + int(utc_offset * MILLIS_PER_HOUR))
    view = F.col("start").isNull() & F.col("page").isNotNull()
    common, source = F.col("common"), ["day", "channel", "area", "version", "is_new"]
    df = repair_new_visitors(local).select(
        "day", common["ch"].alias("channel"), common["ar"].alias("area"), common["vc"].alias("version"), "is_new", "mid",
        common["sid"].alias("sid"), view.cast("long").alias("views"), F.when(view, F.col("during_ms")).alias("during"),
    )
    sessions = df.groupBy(*source, "mid", "sid").agg(F.sum("views").alias("views"), F.sum("during").alias("during"))
    visitors = sessions.groupBy(*source, "mid").agg(
        F.count_if(F.col("sid") != "").alias("sessions"), F.sum("views").alias("views"), F.sum("during").alias("during")
    )
    out = visitors.groupBy(*source).agg(
        F.count("*").alias("visitors"), F.sum("sessions").alias("sessions"), F.sum("views").alias("page_views"),
        F.coalesce(F.sum("during"), F.lit(0)).alias("during_ms"),
    )
    return with_window_bounds(out).select("stt", "edt", *source[1:], "visitors", "sessions", "page_views", "during_ms")


def retention(records: DataFrame) -> DataFrame:
    """Per first day of new devices and days since: devices that came back.

    A device is new when its first flagged record (``is_new`` 0 or 1) says so.
    Logs shrink to one row per device and day before anything is ordered.
    """
    sent = F.col("common")["is_new"]
    at = F.when(sent.isin("0", "1"), F.struct("ts", "seq"))
    daily = records.withColumn("day", day_of_millis("ts")).groupBy("mid", "day").agg(F.min(at).alias("at"), F.min_by(sent, at).alias("sent"))
    first = F.min_by(F.struct("sent", "day"), "at").over(Window.partitionBy("mid"))
    back = daily.withColumn("first", first).where("first.sent = '1' AND day >= first.day").groupBy(
        F.col("first.day").alias("first_day"), F.datediff("day", "first.day").alias("days_since")
    ).agg(F.count("*").alias("returned"))
    devices = F.max(F.when(F.col("days_since") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return back.select("first_day", "days_since", devices.alias("new_devices"), "returned", (F.col("returned") / devices).alias("rate"))


def _watched(records: DataFrame, video_courses: DataFrame, *columns: str) -> DataFrame:
    """Heartbeats with the course of their video."""
    beats = no_start(records).select(*columns, F.col("appVideo")["video_id"].alias("video_id")).where("video_id is not null")
    return beats.join(video_courses, "video_id").where("course_id is not null")


def related_courses(records: DataFrame, video_courses: DataFrame, top: int = 10) -> DataFrame:
    """For each course, the ``top`` courses whose audience (devices that watched it) overlaps most with its own.

    Devices that watched the same courses count together, so only distinct
    sets of courses are paired out, each bounded by the catalogue.
    """
    sets = _watched(records, video_courses, "mid").groupBy("mid").agg(F.array_sort(F.collect_set("course_id")).alias("courses"))
    sets = sets.groupBy("courses").agg(F.count("*").alias("n"))
    pairs = sets.select("n", "courses", F.explode("courses").alias("course_id")).select("n", "course_id", F.explode("courses").alias("related_id"))
    shared = pairs.groupBy("course_id", "related_id").agg(F.sum("n").alias("shared"))
    sizes = shared.where("course_id = related_id")
    out = shared.where("course_id <> related_id").join(sizes.select("course_id", F.col("shared").alias("own")), "course_id")
    out = out.join(sizes.select("related_id", F.col("shared").alias("other")), "related_id")
    out = out.withColumn("similarity", F.col("shared") / (F.col("own") + F.col("other") - F.col("shared")))
    best = Window.partitionBy("course_id").orderBy(F.desc("similarity"), F.desc("shared"), "related_id")
    return out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("course_id", "rank", "related_id", "shared", "similarity")


def course_funnel(records: DataFrame, video_courses: DataFrame) -> DataFrame:
    """Per course: devices that saw it offered, then opened its page, put it in the cart and watched it, in that order.

    One ordered pass per device and course: a step counts once the step before
    has been reached at the same time or earlier.
    """
    def step(number: int, course: Column, video: Column = F.lit(None)) -> Column:
        return F.struct(F.lit(number).alias("step"), course.cast("string").alias("course_id"), video.cast("string").alias("video_id"))

    def course(x: Column) -> Column:
        return F.when(x["item_type"] == "course_id", x["item"])

    page = F.when(F.col("page")["page_id"] == "course_detail", course(F.col("page")))
    none = F.array().cast("array<struct<step:int,course_id:string,video_id:string>>")
    carted = F.filter("actions", lambda a: a["action_id"] == "cart_add")
    events = F.concat(
        F.coalesce(F.transform("displays", lambda d: step(0, course(d))), none), F.array(step(1, page)),
        F.coalesce(F.transform(carted, lambda a: step(2, course(a))), none), F.array(step(3, F.lit(None), F.col("appVideo")["video_id"])),
    )
    events = no_start(records).select("mid", "ts", F.inline(F.array_distinct(F.filter(events, lambda e: F.coalesce(e["course_id"], e["video_id"]).isNotNull()))))
    of_video = video_courses.select("video_id", F.col("course_id").alias("watched_id"))
    events = events.join(of_video, "video_id", "left").select("mid", "ts", "step", F.coalesce("course_id", "watched_id").alias("course_id"))
    so_far = Window.partitionBy("mid", "course_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.where("course_id is not null").withColumn("reached_0", F.col("step") == 0)
    for number in range(1, len(FUNNEL_STEPS)):
        before = F.coalesce(F.max(f"reached_{number - 1}").over(so_far), F.lit(False))
        events = events.withColumn(f"reached_{number}", (F.col("step") == number) & before)
    devices = events.groupBy("mid", "course_id").agg(*[F.max(f"reached_{k}").alias(name) for k, name in enumerate(FUNNEL_STEPS)])
    return devices.groupBy("course_id").agg(*[F.count_if(name).alias(name) for name in FUNNEL_STEPS]).where("seen > 0")


def question_items(answers: DataFrame, exams: DataFrame) -> DataFrame:
    """Per question: answers, share of correct ones, and their correlation with the score of the whole exam."""
    scored = exams.select("exam_id", read_decimal("score").alias("exam_score")).where("exam_score >= 0")
    correct = F.coalesce(F.col("is_correct") == "1", F.lit(False)).cast("double").alias("correct")
    df = answers.where("question_id is not null").select("question_id", "exam_id", correct).join(scored, "exam_id")
    out = df.groupBy("question_id").agg(
        F.count("*").alias("answers"), F.avg("correct").alias("difficulty"), F.covar_pop("correct", "exam_score").alias("shared"),
        (F.stddev_pop("correct") * F.stddev_pop("exam_score")).alias("spread"),
        ((F.min("correct") < F.max("correct")) & (F.min("exam_score") < F.max("exam_score"))).alias("varies"),
    )
    correlation = F.when(F.col("varies"), F.round(F.try_divide("shared", "spread"), 6))
    return out.select("question_id", "answers", "difficulty", correlation.alias("discrimination"))


def learner_progress(records: DataFrame, exams: DataFrame, video_courses: DataFrame, paper_courses: DataFrame) -> DataFrame:
    """Per learner and course: videos watched out of those offered, watch time, exam attempts, best and latest score."""
    user, seconds = F.col("common")["uid"].alias("user_id"), read_whole(F.col("appVideo")["play_sec"]).alias("sec")
    beats = _watched(records.withColumns({"user_id": user, "sec": seconds}), video_courses, "user_id", "sec").where("user_id <> '' AND sec is not null")
    watched = beats.groupBy("user_id", "course_id", "video_id").agg(F.sum("sec").alias("sec")).groupBy("user_id", "course_id").agg(
        F.count("*").alias("videos_watched"), F.sum("sec").alias("watch_sec")
    )
    score = read_decimal("score")
    taken = exams.where("user_id is not null").withColumn("value", F.when(score >= 0, score)).join(paper_courses.where("course_id is not null"), "paper_id")
    taken = taken.groupBy("user_id", "course_id").agg(
        F.count("*").alias("exams"), F.max("value").alias("best_score"),
        F.max_by("value", F.when(F.col("value").isNotNull(), F.struct("ts", "seq"))).alias("last_score"),
    )
    offered = video_courses.where("course_id is not null").groupBy("course_id").agg(F.count("*").alias("videos"))
    zero = F.lit(0).cast("long")
    return watched.join(taken, ["user_id", "course_id"], "full").join(offered, "course_id", "left").select(
        "user_id", "course_id", *[F.coalesce(c, zero).alias(c) for c in ("videos", "videos_watched", "watch_sec", "exams")], "best_score", "last_score"
    )


def order_channels(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Per day and channel: orders and buyers, each order under the channel its buyer last used before it.

    ``orders`` have ``user_id, ts`` (seconds) and ``seq``, ``records`` have
    ``ts, common``. Both pass in one order per user, cut into hours, so that a
    very busy user is no single task's work.
    """
    common = F.col("common")
    used = records.select(common["uid"].alias("user_id"), common["ch"].alias("used"), F.col("ts").alias("at"), F.lit(False).alias("is_order"), "seq")
    bought = orders.select("user_id", F.lit(None).cast("string").alias("used"), (F.col("ts") * 1000).alias("at"), F.lit(True).alias("is_order"), "seq")
    # At the same time, use comes before the order.
    scanned = scan_earlier(
        used.where("user_id <> '' and used <> ''").unionByName(bought), key=["user_id"], order=["at", "is_order", "seq"],
        chunk=F.floor(F.col("at") / SCAN_CHUNK_MILLIS), lasts={"channel": (F.col("used"), ~F.col("is_order"))},
    ).where("is_order")
    per_buyer = scanned.groupBy(day_of_millis("at").alias("day"), "channel", "user_id").agg(F.count("*").alias("orders"))
    return per_buyer.groupBy("day", "channel").agg(F.sum("orders").alias("orders"), F.count("*").alias("buyers"))
