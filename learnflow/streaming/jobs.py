"""Streaming forms of the jobs.

Each ``*_stream`` function turns a feed stream (see
:mod:`learnflow.streaming.sources`) into a streaming DataFrame, and each
``start_*`` function wires it to a sink with a checkpoint. Sinks are
exactly-once across restarts: the Parquet file sink commits each micro-batch
in its own log, and the ``foreachBatch`` writers overwrite the folder of
their batch id, so a replayed batch replaces what it wrote before.

Daily windows are one-day tumbling windows, in UTC or of a clock ``utc_offset``
hours ahead of it, emitted once in append mode when the watermark passes their end. The watermark delay is a
parameter; rows older than the watermark are dropped as late and counted in
the query progress (``numRowsDroppedByWatermark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from learnflow.functions import day_end_text, day_of_millis, day_of_timestamp, day_start_text, emit_millis
from learnflow.operators import changes as ch
from learnflow.operators import exams as ex
from learnflow.operators import logs as lg
from learnflow.operators import video as vd
from learnflow.operators import visits as vs
from learnflow.sinks import changelog, keyed
from learnflow.sinks.files import topic_messages, write_batch
from learnflow.sources.feeds import LOG_SCHEMA, VALUE_KEY_COLUMNS, once, parse_object
from learnflow.streaming import state as st

DEFAULT_DELAY = "0 seconds"


# --------------------------------------------------------------------------
# Facts and daily exam summaries
# --------------------------------------------------------------------------


def fact_stream(feed: DataFrame, table: str, id_name: str, fields: tuple[str, ...], delay: str = DEFAULT_DELAY) -> DataFrame:
    """Inserted rows of one table as a stream, each id once (its first arrival).

    The de-duplication keys on the id alone, so it drops no row as late and
    remembers every id (a small entry per fact in the state store); the
    watermark only serves the window aggregates downstream.
    """
    df = ch.site_changes(feed, tables=[table], types=("insert",)).where(
        (F.size("data") > 0) & F.col("data")["id"].isNotNull()
    )
    df = df.select(
        "seq", "ts", "event_time",
        F.col("data")["id"].alias(id_name),
        *[F.col("data")[f].alias(f) for f in fields],
    )
    return df.withWatermark("event_time", delay).dropDuplicates([id_name])


def exam_fact_stream(feed: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Submitted exams as an append-only stream."""
    return fact_stream(feed, "test_exam", "exam_id", ch.EXAM_FIELDS, delay)


def answer_fact_stream(feed: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Answered questions as an append-only stream."""
    return fact_stream(feed, "test_exam_question", "answer_id", ch.ANSWER_FIELDS, delay)


def reject_stream(feed: DataFrame) -> DataFrame:
    """Feed records that are not JSON objects: ``seq, kafka_ts, value`` (the quarantine)."""
    return feed.where(~parse_object(F.col("value"), ch.CHANGE_SCHEMA)["ok"]).select("seq", "kafka_ts", "value")


def start_fact_streams(feed: DataFrame, out: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Exam facts, answer facts and the quarantine of one change feed, each with its own checkpoint."""
    return [
        start_to_files(exam_fact_stream(feed, delay).select("exam_id", *ch.EXAM_FIELDS, "ts"), f"{out}/exam_facts",
                       f"{checkpoint}/exam_facts", available_now=available_now),
        start_to_files(answer_fact_stream(feed, delay).select("answer_id", *ch.ANSWER_FIELDS, "ts"),
                       f"{out}/answer_facts", f"{checkpoint}/answer_facts", available_now=available_now),
        start_to_files(reject_stream(feed), f"{out}/quarantine", f"{checkpoint}/quarantine", available_now=available_now),
    ]


def _day_window(at, utc_offset: float = 0):
    """One-day windows of a clock ``utc_offset`` hours ahead of UTC."""
    return F.window(at, "1 day", startTime=f"{round(-utc_offset % 24 * 60)} minutes")


def _bounds(utc_offset: float = 0):
    """The bounds of :func:`_day_window` as that clock shows them."""
    day = day_of_millis(F.unix_millis(F.col("window")["start"]) + round(utc_offset * 3_600_000))
    return day_start_text(day).alias("stt"), day_end_text(day).alias("edt")


def score_distribution_stream(feed: DataFrame, delay: str = DEFAULT_DELAY, utc_offset: float = 0) -> DataFrame:
    """Daily attempts per paper and score band, each day emitted once when it closes."""
    df = ex.usable_score(exam_fact_stream(feed, delay)).where(F.col("paper_id").isNotNull())
    df = df.withColumn("band", ex.band_of())
    out = df.groupBy(_day_window("event_time", utc_offset), "paper_id").agg(
        F.count_if(F.col("band") == ex.LOW_BAND).alias(ex.LOW_BAND),
        F.count_if(F.col("band") == ex.MIDDLE_BAND).alias(ex.MIDDLE_BAND),
        F.count_if(F.col("band") == ex.HIGH_BAND).alias(ex.HIGH_BAND),
    )
    return out.select(*_bounds(utc_offset), "paper_id", ex.LOW_BAND, ex.MIDDLE_BAND, ex.HIGH_BAND, emit_millis().alias("ts"))


def question_stats_stream(feed: DataFrame, delay: str = DEFAULT_DELAY, utc_offset: float = 0) -> DataFrame:
    """Daily question summary with exact distinct users, in two chained window aggregates."""
    df = answer_fact_stream(feed, delay).where(F.col("question_id").isNotNull() & F.col("user_id").isNotNull())
    df = df.withColumn("correct", F.coalesce(F.col("is_correct") == "1", F.lit(False)))
    per_user = df.groupBy(_day_window("event_time", utc_offset), "question_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("correct").alias("nc")
    )
    per_question = per_user.groupBy(_day_window(F.window_time("window"), utc_offset), "question_id").agg(
        F.sum("nc").alias("correct_count"),
        F.sum("n").alias("answer_times"),
        F.count_if(F.col("nc") > 0).alias("correct_uct"),
        F.count(F.lit(1)).alias("answer_uct"),
    )
    return per_question.select(
        *_bounds(utc_offset), "question_id", "correct_count", "answer_times", "correct_uct", "answer_uct",
        (F.col("correct_uct") / F.col("answer_uct")).alias("rate"),
        (F.col("correct_count") / F.col("answer_times")).alias("accuracy"),
        emit_millis().alias("ts"),
    )


# --------------------------------------------------------------------------
# Logs: validation, repair, play flags, split
# --------------------------------------------------------------------------


def repair_stream(feed: DataFrame, delay: str = DEFAULT_DELAY, keep_value: bool = False) -> DataFrame:
    """New-visitor repair as a stream, with each device's first date kept in state."""
    parsed = lg.parse_log_records(feed, keep_value=True, columns=("common", "ts"))
    df = parsed.where(F.col("reason").isNull()).withColumn("event_time", F.timestamp_millis("ts"))
    df = df.withWatermark("event_time", delay).select(
        "mid", "seq", "ts", "event_time", F.concat_ws(":", *VALUE_KEY_COLUMNS).alias("text_key"),
        F.col("common")["is_new"].alias("is_new_sent"),
        (F.col("value") if keep_value else F.lit(None).cast("string")).alias("value"),
    )
    return st.in_order(df, st.Repair()).select("seq", "mid", "ts", "is_new_sent", "is_new", "value")


def heartbeat_stream(feed: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Video heartbeats with a play length as a stream, copies still in."""
    df = lg.parse_log_records(feed, columns=("ts", "start", "appVideo")).where(F.col("reason").isNull())
    df = lg.no_start(df).where(F.col("appVideo").isNotNull() & F.col("appVideo")["video_id"].isNotNull())
    df = df.withColumn("event_time", F.timestamp_millis("ts"))
    df = df.withWatermark("event_time", delay).select(
        "mid", "seq", "ts", "event_time", F.concat_ws(":", *VALUE_KEY_COLUMNS).alias("text_key"),
        F.col("appVideo")["video_id"].alias("video_id"),
        F.col("appVideo")["play_sec"].alias("play_sec_text"),
    )
    return vd.timed_heartbeats(df).drop("play_sec_text")


def _flagged(beats: DataFrame) -> DataFrame:
    return st.in_order(beats, st.Plays(vd.PLAY_THRESHOLD_SEC))


def play_flag_stream(feed: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Play flags as a stream, with each device's last heartbeat kept in state."""
    beats = heartbeat_stream(feed, delay).withColumn("chapter_id", F.lit(None).cast("string"))
    return _flagged(beats).select("seq", "mid", "ts", "video_id", "play_sec", "is_play")


def chapter_play_flag_stream(beats: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Play flags over a table that :func:`start_chaptered_heartbeats` writes: only heartbeats with a chapter count."""
    return _flagged(beats.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay))


def visit_stream(feed: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Visits as a stream, each given once when nothing can continue it; open ones stay in the state across restarts.

    See :func:`learnflow.operators.visits.visits`.
    """
    df = lg.parse_log_records(feed, columns=vs.COLUMNS).where(F.col("reason").isNull())
    df = vs.visit_parts(df.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay))
    df = df.select(*vs.PARTS, "event_time", F.concat_ws(":", *VALUE_KEY_COLUMNS).alias("text_key"))
    return st.in_order(df, st.Visits(vs.GAP_MILLIS))


def chapter_stats_stream(flagged: DataFrame, delay: str = DEFAULT_DELAY, utc_offset: float = 0) -> DataFrame:
    """Daily chapter video summary over a stream of flagged heartbeats (names added at write time)."""
    df = flagged.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
    per_device = df.groupBy(_day_window("event_time", utc_offset), "chapter_id", "mid").agg(
        F.sum("is_play").alias("p"), F.sum("play_sec").alias("s")
    )
    out = per_device.groupBy(_day_window(F.window_time("window"), utc_offset), "chapter_id").agg(
        F.sum("p").cast("long").alias("number_playback"),
        F.sum("s").cast("long").alias("duration_playback"),
        F.count(F.lit(1)).alias("views"),
    )
    return out.select(
        *_bounds(utc_offset), "chapter_id", "number_playback", "duration_playback", "views",
        (F.col("duration_playback") / F.col("views")).alias("duration_capita"),
    )


def split_stream(repaired: DataFrame) -> DataFrame:
    """The six outputs of repaired records (``seq, is_new, value``) as one tagged stream.

    The records were validated before the repair; their text is parsed
    again here (a stateless step) to rebuild the log parts. The repair leaves
    all records of a device in one partition, so they are spread first: one
    device may have a large part of all logs.
    """
    parsed = repaired.repartition("seq").select("seq", "is_new", "value", once(parse_object(F.col("value"), LOG_SCHEMA)["j"], "_j"))
    records = parsed.select(
        "seq", "is_new", F.col("_j.common")["mid"].alias("mid"), *lg.log_parts(F.col("value"), "_j")
    )
    return lg.tagged_split(lg.with_repaired_flag(records))


# --------------------------------------------------------------------------
# Sinks
# --------------------------------------------------------------------------

PARTITIONS = "spark.sql.shuffle.partitions"


def _start(writer: DataStreamWriter, df: DataFrame, available_now: bool) -> StreamingQuery:
    """Start a stream with no more state partitions than the cluster has cores.

    Each micro-batch writes files for every partition of every stateful step,
    however few rows it has. The session's shuffle partitions are chosen for
    batch jobs over all the data; a stream holds a small part of it at a time.
    A stream that restarts keeps the number its checkpoint began with.
    """
    spark = df.sparkSession
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    session_partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(session_partitions), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, session_partitions)


def start_to_files(df: DataFrame, out: str, checkpoint: str, partition_by: list[str] | None = None,
                   available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Write a stream to Parquet files with a checkpoint (exactly-once file sink)."""
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    w = w.outputMode(output_mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _start(w, df, available_now)


def start_to_topic(df: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str | None = None,
                   topic_column: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Write a stream to a Kafka topic, or each row to the topic that ``topic_column`` names.

    Jobs chain this way: the next one reads the topic as its feed. Delivery is
    at least once, so that job removes copies by its key. Needs the Kafka
    connector on the cluster's class path.
    """
    w = topic_messages(df, topic_column).writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    w = w.option("checkpointLocation", checkpoint)
    if topic:
        w = w.option("topic", topic)
    return _start(w, df, available_now)


def start_split(repaired: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Fan repaired log records out to six folders (``out/output=<name>``) with the exactly-once file sink."""
    return start_to_files(split_stream(repaired), out, checkpoint, partition_by=["output"], available_now=available_now)


def start_chaptered_heartbeats(feed: DataFrame, dimensions: str, out: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                               available_now: bool = True) -> StreamingQuery:
    """Video heartbeats with the chapter of their video, looked up in the current dimensions per micro-batch.

    ``dimensions`` is kept by :func:`start_dimension_changelog` with
    :data:`CHAPTER_DIMENSIONS`, so a video added while the stream runs counts
    from then on. Heartbeats whose video has no chapter go to ``<out>_quarantine``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        chapters = current_attribute(batch.sparkSession, dimensions, "video_info", "chapter_id", "chapter_id")
        joined = batch.join(chapters.withColumnRenamed("id", "video_id"), "video_id", "left")
        write_batch(joined.where("chapter_id is null"), f"{out}_quarantine/batch={batch_id}")
        write_batch(joined.where("chapter_id is not null"), f"{out}/batch={batch_id}")

    w = heartbeat_stream(feed, delay).drop("event_time").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, feed, available_now)


def start_chapter_stats(flagged: DataFrame, dimensions: str, out: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                        available_now: bool = True, utc_offset: float = 0) -> StreamingQuery:
    """Append each closed day of the chapter summary, named with the chapter names known at emit time."""
    def write(batch: DataFrame, batch_id: int) -> None:
        names = current_attribute(batch.sparkSession, dimensions, "chapter_info", "chapter_name", "chapter_name")
        rows = batch.join(names.withColumnRenamed("id", "chapter_id"), "chapter_id", "left").select(
            "stt", "edt", "chapter_id", "chapter_name", "number_playback", "duration_playback", "views",
            "duration_capita", emit_millis().alias("ts"),
        )
        write_batch(rows, f"{out}/batch={batch_id}")

    stats = chapter_stats_stream(flagged, delay, utc_offset)
    w = stats.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(w, flagged, available_now)


def start_source_tables(changes: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current rows of every source table by merging each micro-batch; see :mod:`learnflow.sinks.keyed`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.merge(ch.latest_rows_with_order(batch, None, ch.ROW_TYPES), out, batch_id)

    w = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, changes, available_now)


def start_dimension_sync(changes: DataFrame, rules_reader, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep dimension tables current: each micro-batch appends its newest row per key to a changelog.

    The rules are re-read for every micro-batch, so rule changes apply
    before that batch's data. Rows carry the seq of the rule that routed
    them; :func:`dimension_tables` keeps only rows of each table's current
    rule, which is how an updated rule recreates (empties) its table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rules = ch.routing_rules(rules_reader(), "dim")
        cands = ch.candidate_changes(batch)
        routed = ch.route(cands, rules).select(
            "sink_table", "rule_seq", F.array_distinct("columns").alias("columns"),
            "pk", "ts", "seq", "data",
        ).where(F.col("pk").isNotNull())
        newest = routed.groupBy("sink_table", "rule_seq", "pk").agg(
            F.max_by(F.struct("columns", "data", "ts", "seq"), F.struct("ts", "seq")).alias("_w")
        ).select("sink_table", "rule_seq", "pk", "_w.columns", "_w.data", "_w.ts", "_w.seq")
        write_batch(newest, f"{out}/changelog/batch={batch_id}")

    w = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, changes, available_now)


def dimension_tables(spark: SparkSession, out: str, raw_rules: DataFrame) -> DataFrame:
    """Current dimension rows from the changelog written by :func:`start_dimension_sync`."""
    log = spark.read.parquet(f"{out}/changelog")
    current = ch.routing_rules(raw_rules, "dim").select("sink_table", "rule_seq")
    live = log.join(current, ["sink_table", "rule_seq"])
    latest = live.groupBy("sink_table", "pk").agg(F.max_by(F.struct("columns", "data"), F.struct("ts", "seq")).alias("_w"))
    return latest.select(
        "sink_table", "pk",
        F.map_from_arrays(F.col("_w.columns"), F.transform(F.col("_w.columns"), lambda c: F.col("_w.data")[c])).alias("fields"),
    )


def _as_columns(routed: DataFrame, columns: list[str]) -> DataFrame:
    """Routed changes as rows of their table: the key, the rule's columns, and what orders the versions."""
    return routed.select(F.col("pk").alias("row_key"), *[F.col("data")[c].alias(c) for c in columns],
                         F.col("ts").alias("_changed"), F.col("seq").alias("_seq"))


ROW_KEY, ROW_ORDER = ["row_key"], ["_changed", "_seq"]


def start_live_dimensions(changes: DataFrame, rules_reader, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep one real table per dimension rule, rules and data applied in order of arrival.

    Each change follows the rule that was in force when it arrived. Every time
    a rule change empties a table, the rows from then on go to a new folder,
    ``out/<table>/made=<seq of that rule change>``, with the columns the rule
    has by then. :func:`live_dimension` reads the table;
    :func:`learnflow.operators.changes.lost_dimension_rows` finds the rows it
    lost, and :func:`refill_live_dimensions` puts them back.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        periods = ch.live_table_periods(rules_reader())
        routed = ch.route_as_arrived(ch.candidate_changes(batch), periods).select(
            "sink_table", "emptied_by", "columns", "pk", "data", "ts", "seq"
        ).persist()
        # As many as there are rules in force during the batch.
        for table in routed.select("sink_table", "emptied_by", "columns").distinct().collect():
            rows = routed.where((F.col("sink_table") == table.sink_table) & (F.col("emptied_by") == table.emptied_by))
            path = f"{out}/{table.sink_table}/made={table.emptied_by}"
            changelog.append(_as_columns(rows, table.columns), path, batch_id, ROW_KEY, ROW_ORDER)
        routed.unpersist()

    w = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, changes, available_now)


def _made_now(raw_rules: DataFrame) -> DataFrame:
    return ch.live_table_periods(raw_rules).where("ends is null")


def live_dimension(spark: SparkSession, out: str, raw_rules: DataFrame, table: str) -> DataFrame:
    """Current rows of one table of :func:`start_live_dimensions`: ``row_key`` and its rule's columns."""
    rule = _made_now(raw_rules).where(F.col("sink_table") == table).first()
    if rule is None:
        raise LookupError(f"no rule makes the table {table}")
    path = f"{out}/{table}/made={rule.emptied_by}"
    if not changelog.parts(spark, path):
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["row_key", *rule.columns]))
    return changelog.current(spark, path, ROW_KEY, ROW_ORDER).drop(*ROW_ORDER)


def refill_live_dimensions(lost: DataFrame, raw_rules: DataFrame, out: str) -> None:
    """Write the rows of :func:`learnflow.operators.changes.lost_dimension_rows` back into their tables."""
    for rule in _made_now(raw_rules).select("sink_table", "columns", "emptied_by").collect():
        rows = lost.where((F.col("sink_table") == rule.sink_table) & (F.col("emptied_by") == rule.emptied_by))
        changelog.refill(_as_columns(rows.withColumnRenamed("fields", "data"), rule.columns), f"{out}/{rule.sink_table}/made={rule.emptied_by}")


def landed_records(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every record of several topics with its landing day.

    The stream keeps no state, so no record is too late to land. Replays that
    the feeds themselves hold land as well; :func:`read_landed` reads each
    record once.
    """
    parts = [f.select(F.lit(t).alias("topic"), "seq", "src_partition", "kafka_ts", "value") for t, f in feeds.items()]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.withColumn("day", day_of_timestamp("kafka_ts"))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed records, each (topic, seq) once.

    Copies share their arrival time and so their partition: a filter on
    ``topic`` or ``day`` prunes folders before copies are removed.
    """
    return spark.read.parquet(path).dropDuplicates(["topic", "day", "seq"])


# --------------------------------------------------------------------------
# Course summary with lookups against dimensions kept current by the feed
# --------------------------------------------------------------------------

COURSE_DIMENSIONS = ("test_paper", "course_info")
CHAPTER_DIMENSIONS = ("video_info", "chapter_info")
DIMENSION_KEY, CHANGE_ORDER = ["table", "id"], ["ts", "seq"]


def start_dimension_changelog(changes: DataFrame, out: str, checkpoint: str, tables=COURSE_DIMENSIONS,
                              available_now: bool = True) -> StreamingQuery:
    """Append, per micro-batch, the newest change of each (table, id) of some dimension tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.append(ch.latest_rows_with_order(batch, list(tables)), out, batch_id, DIMENSION_KEY, CHANGE_ORDER)

    w = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, changes, available_now)


def current_attribute(spark: SparkSession, dimensions: str, table: str, field: str, name: str) -> DataFrame:
    """``id, <name>`` of the newest change per id in a dimension changelog."""
    latest = changelog.current(spark, dimensions, DIMENSION_KEY, CHANGE_ORDER).where(F.col("table") == table)
    return latest.select("id", F.col("data")[field].alias(name))


def start_coursed_exams(changes: DataFrame, dimensions: str, out: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                        available_now: bool = True) -> StreamingQuery:
    """Scored exams with the course of their paper, looked up in the current dimensions per micro-batch.

    Exams whose paper has no course go to ``out/../quarantine``.
    """
    exams = ex.scored_exams(exam_fact_stream(changes, delay)).drop("event_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        papers = current_attribute(spark, dimensions, "test_paper", "course_id", "course_id").withColumnRenamed("id", "paper_id")
        joined = batch.join(papers, "paper_id", "left")
        write_batch(joined.where(F.col("course_id").isNull()), f"{out}_quarantine/batch={batch_id}")
        write_batch(joined.where(F.col("course_id").isNotNull()), f"{out}/batch={batch_id}")

    w = exams.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, changes, available_now)


def course_stats_stream(coursed: DataFrame, delay: str = DEFAULT_DELAY, utc_offset: float = 0) -> DataFrame:
    """Daily course summary over coursed exams: last attempt per user and day, then per course."""
    df = coursed.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    last = df.groupBy(_day_window("event_time", utc_offset), "course_id", "user_id").agg(
        F.max_by(F.struct("score_value", "duration_value"), F.struct("ts", "seq")).alias("_w")
    )
    out = last.groupBy(_day_window(F.window_time("window"), utc_offset), "course_id").agg(
        F.count(F.lit(1)).alias("number_exam"),
        F.avg("_w.score_value").alias("average_score"),
        F.avg("_w.duration_value").alias("average_duration"),
    )
    return out.select(*_bounds(utc_offset), "course_id", "number_exam", "average_score", "average_duration")


def start_course_stats(coursed: DataFrame, dimensions: str, out: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                       available_now: bool = True, utc_offset: float = 0) -> StreamingQuery:
    """Append each closed day of the course summary, named with the course names known at emit time."""
    return _start_named_courses(course_stats_stream(coursed, delay, utc_offset), dimensions, out, checkpoint, available_now)


def attempt_stream(coursed: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """What each coursed exam adds to the as-coded course summary.

    The duration of a user's last attempt in a course is kept in state for
    good, across days and restarts: each further attempt cancels it.
    """
    df = coursed.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    df = df.select("course_id", "user_id", (F.col("ts") * 1000).alias("ts"), "seq", F.col("exam_id").alias("text_key"),
                   "score_value", "duration_value", "event_time")
    return st.in_order(df, st.Attempts())


def start_course_stats_compat(attempts: DataFrame, dimensions: str, out: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                              available_now: bool = True, utc_offset: float = 0) -> StreamingQuery:
    """Append each closed day of the as-coded course summary over a table that :func:`attempt_stream` writes.

    See :func:`learnflow.operators.exams.course_daily_stats_compat`.
    """
    df = attempts.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
    stats = df.groupBy(_day_window("event_time", utc_offset), "course_id").agg(
        F.count_if("is_first").alias("number_exam"), F.sum("score_value").alias("score"), F.sum("duration_added").alias("duration")
    )
    examinees = F.when(F.col("number_exam") > 0, F.col("number_exam"))
    stats = stats.select(*_bounds(utc_offset), "course_id", "number_exam", (F.col("score") / examinees).alias("average_score"),
                         (F.col("duration") / examinees).alias("average_duration"))
    return _start_named_courses(stats, dimensions, out, checkpoint, available_now)


def _start_named_courses(stats: DataFrame, dimensions: str, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        names = current_attribute(batch.sparkSession, dimensions, "course_info", "course_name", "course_name")
        rows = batch.join(names.withColumnRenamed("id", "course_id"), "course_id", "left").select(
            "stt", "edt", "course_id", "course_name", "number_exam", "average_score", "average_duration",
            emit_millis().alias("ts"),
        )
        write_batch(rows, f"{out}/batch={batch_id}")

    w = stats.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(w, stats, available_now)
