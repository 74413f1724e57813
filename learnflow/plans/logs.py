"""Batch jobs over the app logs (and, for lookups, the change feed).

Each function takes a Spark session and the folder holding the feed tables
(``app_logs``, ``db_changes``, ``lexicon``) and returns the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.functions import day_of_millis, day_of_timestamp
from learnflow.operators import activity as act
from learnflow.operators import changes as ch
from learnflow.operators import keywords as kw
from learnflow.operators import logs as lg
from learnflow.operators import video as vd
from learnflow.operators import visits as vs
from learnflow.operators.sequence import scan_earlier
from learnflow.plans.exams import DIMENSION_ROWS_SQL, EXAM_FACTS_SQL, EXAM_ROWS_SQL
from learnflow.sources.feeds import read_table

# Chunk length of the arrival-order scan in late-row detection.
ARRIVAL_CHUNK_MILLIS = 600_000


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_changes")


def _records(spark: SparkSession, data_dir: str, *columns: str, mentions: tuple[str, ...] | None = None) -> DataFrame:
    return lg.log_records(_logs(spark, data_dir), list(columns), mentions)


# --------------------------------------------------------------------------
# Validation and the six-way split
# --------------------------------------------------------------------------


def log_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day and output that the log split must have written, to reconcile its outputs with the feed."""
    columns = ["ts", "start", "page", "displays", "actions", "appVideo", "err"]
    return lg.split_counts(lg.log_records(_logs(spark, data_dir), columns))


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records that cannot be processed, with the first reason each fails."""
    return lg.quarantine(_logs(spark, data_dir))


def log_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start records with device context, time and start payload."""
    return lg.start_output(_records(spark, data_dir, "mid", "ts", "common", "start"))


def log_start_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-coded start output: the start payload alone."""
    return lg.start_output_compat(_records(spark, data_dir, "start"))


def log_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records with device context, time and page payload."""
    return lg.page_output(_records(spark, data_dir, "mid", "ts", "common", "start", "page"))


def log_page_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-coded page output: device context and time only."""
    return lg.page_output_compat(_records(spark, data_dir, "mid", "ts", "common", "start", "page"))


def log_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per displayed item, with device context and time."""
    return lg.display_output(_records(spark, data_dir, "mid", "ts", "common", "start", "displays"))


def log_display_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-coded display output: all items folded into one row."""
    return lg.display_output_compat(_records(spark, data_dir, "mid", "ts", "common", "start", "displays"))


def log_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per action, with device context and the action's own time."""
    return lg.action_output(_records(spark, data_dir, "mid", "ts", "common", "start", "actions", "action_ts")).drop("log_ts")


def log_action_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-coded action output: all actions folded into one row, no log time."""
    return lg.action_output_compat(_records(spark, data_dir, "mid", "ts", "common", "start", "actions"))


def log_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video heartbeats flattened with device context and time."""
    return lg.video_output(_records(spark, data_dir, "mid", "ts", "common", "start", "appVideo"))


def log_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records of non-start logs, with device context and error payload."""
    return lg.error_output(_records(spark, data_dir, "mid", "ts", "common", "start", "err"))


def log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated logs with repaired new-visitor flags, split six ways, as one tagged table."""
    records = lg.repair_new_visitors(_records(spark, data_dir, "mid", *lg.LOG_PARTS), lg.first_dates(_logs(spark, data_dir)))
    return lg.tagged_split(lg.with_repaired_flag(records))


def new_visitor_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log record with its new-visitor flag corrected (first day only)."""
    df = lg.repair_new_visitors(_records(spark, data_dir, "mid", "ts", "common"), lg.first_dates(_logs(spark, data_dir)))
    return df.select("seq", "mid", "ts", "is_new_sent", "is_new")


def new_visitor_repair_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-coded repair, comparing with the previous flagged record."""
    df = lg.repair_new_visitors_compat(_records(spark, data_dir, "mid", "ts", "common"))
    return df.select("seq", "mid", "ts", "is_new_sent", "is_new")


# --------------------------------------------------------------------------
# Activity summaries
# --------------------------------------------------------------------------


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with their length, pages and watch time."""
    return vs.visits(_records(spark, data_dir, "mid", *vs.COLUMNS))


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: records, devices and logged-in users."""
    return act.daily_active_devices(_records(spark, data_dir, "mid", "ts", "common"))


def daily_active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: records and an approximate count of devices."""
    return act.daily_active_devices_approx(_records(spark, data_dir, "mid", "ts"))


def daily_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active devices, truly new devices and devices claiming to be new."""
    return act.daily_new_visitors(lg.repair_new_visitors(_records(spark, data_dir, "mid", "ts", "common"), lg.first_dates(_logs(spark, data_dir))))


def page_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and day: views, devices and time on page."""
    return act.page_views_daily(_records(spark, data_dir, "mid", "ts", "start", "page", "during_ms"))


def display_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per displayed item and day: exposures and devices."""
    return act.display_daily(_records(spark, data_dir, "mid", "ts", "start", "displays"))


def action_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action type and day: actions and devices."""
    return act.action_daily(_records(spark, data_dir, "mid", "ts", "start", "actions", "action_ts"))


def error_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per error code and day: errors, devices and app versions."""
    return act.error_daily(_records(spark, data_dir, "mid", "ts", "common", "start", "err"))


def start_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start entry, channel and day: starts, devices and mean loading time."""
    return act.start_daily(_records(spark, data_dir, "mid", "ts", "common", "start", "loading_ms"))


# --------------------------------------------------------------------------
# Search keywords
# --------------------------------------------------------------------------


def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.searches(_records(spark, data_dir, "mid", "ts", "start", "search_text", mentions=("keyword",)))


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised keywords of each search text."""
    return kw.search_keywords(_searches(spark, data_dir))


def search_keywords_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords with Chinese runs cut into words of the user word list."""
    return kw.dictionary_keywords(_searches(spark, data_dir), read_table(spark, data_dir, "lexicon"))


def keyword_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and day: searches and devices."""
    return kw.keyword_daily_counts(search_keywords(spark, data_dir))


# --------------------------------------------------------------------------
# Video
# --------------------------------------------------------------------------


def play_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed heartbeat with its play flag (20-second rule per device)."""
    beats = vd.timed_heartbeats(vd.heartbeats(_logs(spark, data_dir)))
    return vd.play_flags(beats).select("seq", "mid", "ts", "video_id", "play_sec", "is_play")


def video_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and day: plays, watch seconds and devices."""
    beats = vd.timed_heartbeats(vd.heartbeats(_logs(spark, data_dir)))
    return vd.video_daily_stats(vd.play_flags(beats))


def chapter_video_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chapter and day: plays, watch seconds, viewers and seconds per viewer."""
    raw = _changes(spark, data_dir)
    beats = vd.with_chapter(vd.timed_heartbeats(vd.heartbeats(_logs(spark, data_dir))), raw)
    return vd.chapter_daily_stats(vd.play_flags(beats), raw)


def heartbeats_without_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed heartbeats whose video has no chapter (quarantine of the chapter summary)."""
    beats = vd.timed_heartbeats(vd.heartbeats(_logs(spark, data_dir)))
    return vd.without_chapter(beats, _changes(spark, data_dir))


def chapter_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chapter and day: heartbeats and an approximate count of viewing devices."""
    return vd.chapter_viewers_approx(vd.heartbeats(_logs(spark, data_dir)), _changes(spark, data_dir))


def video_with_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeats enriched with chapter id and name."""
    return vd.video_with_chapter(vd.heartbeats(_logs(spark, data_dir)), _changes(spark, data_dir))


def heartbeats_with_unknown_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeats whose video has no chapter (reject table of the chapter lookup)."""
    return vd.without_chapter(vd.heartbeats(_logs(spark, data_dir)), _changes(spark, data_dir))


# --------------------------------------------------------------------------
# Data quality across feeds
# --------------------------------------------------------------------------


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose lookup key has no dimension row: exams by paper, heartbeats by video."""
    raw = _changes(spark, data_dir)
    known = ch.latest_rows(raw, ["test_paper", "video_info"]).select("table", "id")
    papers = known.where(F.col("table") == "test_paper").select(F.col("id").alias("missing_key"))
    videos = known.where(F.col("table") == "video_info").select(F.col("id").alias("missing_key"))
    exams = ch.exam_rows(raw).select(F.col("exam_id").alias("record_id"), F.col("paper_id").alias("missing_key"))
    exams = exams.join(papers, "missing_key", "left_anti").select(
        F.lit("exam").alias("source"), "record_id", "missing_key"
    )
    beats = vd.heartbeats(_logs(spark, data_dir), require_video_id=False).select(
        F.col("seq").cast("string").alias("record_id"), F.col("video_id").alias("missing_key")
    )
    beats = beats.join(videos, "missing_key", "left_anti").select(
        F.lit("video").alias("source"), "record_id", "missing_key"
    )
    return exams.unionByName(beats)


def late_rows(spark: SparkSession, data_dir: str, chunk_millis: int = ARRIVAL_CHUNK_MILLIS) -> DataFrame:
    """Rows a daily event-time window with zero watermark delay would drop as late.

    The watermark of a row is the greatest event time among the rows of its
    feed that arrived before it (by kafka_ts, seq). It is a running maximum
    over the whole feed, computed with a chunked scan over arrival time so
    that no single task holds the feed.
    """
    exams = ch.exam_rows(_changes(spark, data_dir), with_arrival=True).select(
        F.lit("exam").alias("source"),
        F.col("exam_id").alias("record_id"),
        "kafka_ts",
        "seq",
        (F.col("ts") * 1000).alias("event_ms"),
    )
    beats = vd.heartbeats(_logs(spark, data_dir), require_video_id=False, extra=["kafka_ts"]).select(
        F.lit("video").alias("source"),
        F.col("seq").cast("string").alias("record_id"),
        "kafka_ts",
        "seq",
        F.col("ts").alias("event_ms"),
    )
    rows = exams.unionByName(beats)
    scanned = scan_earlier(
        rows,
        key=["source"],
        order=["kafka_ts", "seq"],
        chunk=F.floor(F.unix_millis("kafka_ts") / chunk_millis),
        maxes={"wm": F.col("event_ms")},
    )
    day = day_of_millis("event_ms")
    day_end_ms = (F.floor(F.col("event_ms") / 86_400_000) + 1) * 86_400_000
    late = scanned.where(F.col("wm") >= day_end_ms)
    return late.select(
        "source", "record_id", day.alias("day"), "kafka_ts", F.timestamp_millis("wm").alias("watermark")
    )


def late_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows dropped as late, per feed."""
    return late_rows(spark, data_dir).groupBy("source").agg(F.count(F.lit(1)).alias("dropped"))


def land_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of both topics once each per (topic, seq), with their landing day."""
    topics = [("ods_db", "db_changes"), ("ods_log", "app_logs")]
    parts = [
        read_table(spark, data_dir, table).select(F.lit(topic).alias("topic"), "seq", "src_partition", "kafka_ts", "value")
        for topic, table in topics
    ]
    df = parts[0].unionByName(parts[1]).dropDuplicates(["topic", "seq"])
    return df.withColumn("day", day_of_timestamp("kafka_ts"))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB, tables registered as views under their names): an independent
# statement of what each job returns, used by the tests.
# --------------------------------------------------------------------------

# Each distinct app-log record with its first failing check, or null if valid.
_LOG_CHECKS_SQL = """
SELECT seq, kafka_ts, value,
  CASE
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
    WHEN json_type(j, '$.common') IS DISTINCT FROM 'OBJECT'
         OR coalesce(j->'$.common'->>'mid', '') = '' THEN 'no_mid'
    WHEN json_type(j, '$.ts') IS NULL OR json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT')
         OR CAST(j->>'ts' AS BIGINT) < 1000000000000 THEN 'bad_ts'
  END AS reason,
  j
FROM (SELECT DISTINCT seq, kafka_ts, value,
             CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS j FROM app_logs)
"""

LOG_QUARANTINE_SQL = f"""
SELECT seq, reason, kafka_ts FROM ({_LOG_CHECKS_SQL}) WHERE reason IS NOT NULL
"""

# Valid records, identical texts once under their lowest seq.
_LOG_RECORDS_SQL = f"""
SELECT min(seq) AS seq, arg_min(kafka_ts, seq) AS kafka_ts, any_value(j) AS j
FROM ({_LOG_CHECKS_SQL}) WHERE reason IS NULL GROUP BY value
"""

DAILY_ACTIVE_DEVICES_SQL = f"""
WITH r AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(CAST(j->>'ts' AS BIGINT) / 86400000) AS INTEGER) AS DATE) AS day,
         j->'$.common'->>'mid' AS mid, nullif(j->'$.common'->>'uid', '') AS uid
  FROM ({_LOG_RECORDS_SQL})
)
SELECT day, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT mid) AS BIGINT) AS devices,
       CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM r GROUP BY day
"""

NEW_VISITOR_REPAIR_SQL = f"""
WITH r AS (
  SELECT seq, j->'$.common'->>'mid' AS mid, CAST(j->>'ts' AS BIGINT) AS ts, j->'$.common'->>'is_new' AS sent
  FROM ({_LOG_RECORDS_SQL})
), m AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day FROM r
), k AS (
  SELECT *, CASE WHEN sent = '1' THEN day WHEN sent = '0' THEN CAST(day - INTERVAL 1 DAY AS DATE) END AS mark FROM m
), firsts AS (
  SELECT mid, first(mark ORDER BY ts, seq) FILTER (WHERE mark IS NOT NULL) AS first_mark FROM k GROUP BY mid
), f AS (
  SELECT k.*, firsts.first_mark FROM k LEFT JOIN firsts USING (mid)
)
SELECT seq, mid, ts, sent AS is_new_sent,
       CASE WHEN sent = '1' THEN CASE WHEN first_mark = day THEN '1' ELSE '0' END
            WHEN sent = '0' THEN '0' ELSE sent END AS is_new
FROM f
"""

PLAY_FLAGS_SQL = f"""
WITH r AS (
  SELECT seq, j->'$.common'->>'mid' AS mid, CAST(j->>'ts' AS BIGINT) AS ts,
         j->'$.appVideo'->>'video_id' AS video_id, j->'$.appVideo'->>'play_sec' AS pt
  FROM ({_LOG_RECORDS_SQL})
  WHERE json_type(j, '$.start') IS DISTINCT FROM 'OBJECT' AND json_type(j, '$.appVideo') = 'OBJECT'
), v AS (
  SELECT seq, mid, ts, video_id, CAST(trim(pt) AS BIGINT) AS play_sec FROM r
  WHERE video_id IS NOT NULL AND regexp_matches(pt, '^\\s*[+-]?[0-9]+\\s*$')
), w AS (
  SELECT *,
    max(CASE WHEN play_sec > 20 THEN 1 ELSE 0 END) OVER (PARTITION BY mid ORDER BY ts, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS armed,
    lag(video_id) OVER (PARTITION BY mid ORDER BY ts, seq) AS prev_video,
    lag(play_sec) OVER (PARTITION BY mid ORDER BY ts, seq) AS prev_sec
  FROM v
)
SELECT seq, mid, ts, video_id, play_sec,
  CAST(CASE WHEN play_sec > 20 OR (armed = 1 AND prev_video <> video_id AND prev_sec <= 20) THEN 1 ELSE 0 END AS INTEGER) AS is_play
FROM w
"""

# Valid records with their UTC day.
LOG_DAYS_SQL = f"""
SELECT seq, j, j->'$.common'->>'mid' AS mid, CAST(j->>'ts' AS BIGINT) AS ts,
       CAST(DATE '1970-01-01' + CAST(floor(CAST(j->>'ts' AS BIGINT) / 86400000) AS INTEGER) AS DATE) AS day,
       json_type(j, '$.start') = 'OBJECT' AS is_start
FROM ({_LOG_RECORDS_SQL})
"""

PAGE_VIEWS_DAILY_SQL = f"""
SELECT day, j->'$.page'->>'page_id' AS page_id, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT mid) AS BIGINT) AS devices,
       CAST(coalesce(sum(CASE WHEN json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
                              THEN CAST(j->'$.page'->>'during_time' AS BIGINT) END), 0) AS BIGINT) AS during_ms
FROM ({LOG_DAYS_SQL})
WHERE NOT coalesce(is_start, false) AND json_type(j, '$.page') = 'OBJECT' AND (j->'$.page'->>'page_id') IS NOT NULL
GROUP BY ALL
"""

DISPLAY_DAILY_SQL = f"""
WITH d AS (
  SELECT day, mid, unnest(from_json(j->'$.displays', '["JSON"]')) AS x
  FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.displays') = 'ARRAY'
)
SELECT day, x->>'item_type' AS item_type, x->>'item' AS item, CAST(count(*) AS BIGINT) AS displays,
       CAST(count(DISTINCT mid) AS BIGINT) AS devices
FROM d WHERE (x->>'item') IS NOT NULL GROUP BY ALL
"""

ACTION_DAILY_SQL = f"""
WITH a AS (
  SELECT ts, mid, unnest(from_json(j->'$.actions', '["JSON"]')) AS x
  FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.actions') = 'ARRAY'
), t AS (
  SELECT mid, x->>'action_id' AS action_id,
         CASE WHEN json_type(x, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(x->>'ts' AS BIGINT) ELSE ts END AS act_ts
  FROM a
)
SELECT CAST(DATE '1970-01-01' + CAST(floor(act_ts / 86400000) AS INTEGER) AS DATE) AS day, action_id,
       CAST(count(*) AS BIGINT) AS actions, CAST(count(DISTINCT mid) AS BIGINT) AS devices
FROM t WHERE action_id IS NOT NULL GROUP BY ALL
"""

ERROR_DAILY_SQL = f"""
SELECT day, j->'$.err'->>'error_code' AS error_code, CAST(count(*) AS BIGINT) AS errors,
       CAST(count(DISTINCT mid) AS BIGINT) AS devices,
       CAST(count(DISTINCT j->'$.common'->>'vc') AS BIGINT) AS app_versions
FROM ({LOG_DAYS_SQL})
WHERE NOT coalesce(is_start, false) AND json_type(j, '$.err') = 'OBJECT'
GROUP BY ALL
"""

START_DAILY_SQL = f"""
SELECT day, j->'$.start'->>'entry' AS entry, j->'$.common'->>'ch' AS channel, CAST(count(*) AS BIGINT) AS starts,
       CAST(count(DISTINCT mid) AS BIGINT) AS devices,
       avg(CASE WHEN json_type(j, '$.start.loading_time') IN ('BIGINT', 'UBIGINT')
                THEN CAST(j->'$.start'->>'loading_time' AS BIGINT) END) AS avg_loading_ms
FROM ({LOG_DAYS_SQL}) WHERE coalesce(is_start, false)
GROUP BY ALL
"""

VIDEO_DAILY_STATS_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day, video_id,
       CAST(sum(is_play) AS BIGINT) AS plays, CAST(sum(play_sec) AS BIGINT) AS watch_sec,
       CAST(count(DISTINCT mid) AS BIGINT) AS devices
FROM ({PLAY_FLAGS_SQL}) GROUP BY ALL
"""

DAILY_NEW_VISITORS_SQL = f"""
WITH r AS ({NEW_VISITOR_REPAIR_SQL})
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
       CAST(count(DISTINCT mid) AS BIGINT) AS active_devices,
       CAST(count(DISTINCT mid) FILTER (WHERE is_new_sent = '1' AND is_new = '1') AS BIGINT) AS new_devices,
       CAST(count(DISTINCT mid) FILTER (WHERE is_new_sent = '1') AS BIGINT) AS claimed_new_devices
FROM r GROUP BY ALL
"""

NEW_VISITOR_REPAIR_COMPAT_SQL = f"""
WITH r AS (
  SELECT seq, j->'$.common'->>'mid' AS mid, CAST(j->>'ts' AS BIGINT) AS ts, j->'$.common'->>'is_new' AS sent
  FROM ({_LOG_RECORDS_SQL})
), m AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day FROM r
), k AS (
  SELECT *, CASE WHEN sent = '1' THEN day WHEN sent = '0' THEN CAST(day - INTERVAL 1 DAY AS DATE) END AS mark FROM m
), f AS (
  SELECT *, last_value(mark IGNORE NULLS) OVER (PARTITION BY mid ORDER BY ts, seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_mark
  FROM k
)
SELECT seq, mid, ts, sent AS is_new_sent,
       CASE WHEN sent = '1' THEN CASE WHEN prev_mark = day THEN '1' ELSE '0' END
            WHEN sent = '0' THEN '0' ELSE sent END AS is_new
FROM f
"""

# Valid non-start records with an appVideo object.
_HEARTBEATS_SQL = f"""
SELECT seq, kafka_ts, j->'$.common'->>'mid' AS mid, CAST(j->>'ts' AS BIGINT) AS ts,
       j->'$.appVideo'->>'video_id' AS video_id, j->'$.appVideo'->>'play_sec' AS play_sec
FROM ({_LOG_RECORDS_SQL})
WHERE json_type(j, '$.start') IS DISTINCT FROM 'OBJECT' AND json_type(j, '$.appVideo') = 'OBJECT'
"""

VIDEO_WITH_CHAPTER_SQL = f"""
WITH d AS ({DIMENSION_ROWS_SQL}),
v AS (SELECT id AS video_id, data->>'chapter_id' AS chapter_id FROM d WHERE tbl = 'video_info'),
c AS (SELECT id AS chapter_id, data->>'chapter_name' AS chapter_name FROM d WHERE tbl = 'chapter_info')
SELECT h.seq, h.mid, h.ts, h.video_id, h.play_sec, v.chapter_id, c.chapter_name
FROM ({_HEARTBEATS_SQL}) h JOIN v ON v.video_id = h.video_id LEFT JOIN c ON c.chapter_id = v.chapter_id
WHERE v.chapter_id IS NOT NULL
"""

MISSING_DIMENSION_KEYS_SQL = f"""
WITH d AS ({DIMENSION_ROWS_SQL})
SELECT 'exam' AS source, exam_id AS record_id, paper_id AS missing_key FROM ({EXAM_FACTS_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.tbl = 'test_paper' AND d.id = e.paper_id)
UNION ALL
SELECT 'video', CAST(seq AS VARCHAR), video_id FROM ({_HEARTBEATS_SQL}) h
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.tbl = 'video_info' AND d.id = h.video_id)
"""

LATE_ROWS_SQL = f"""
WITH r AS (
  SELECT 'exam' AS source, exam_id AS record_id, kafka_ts, seq, ts * 1000 AS ems FROM ({EXAM_ROWS_SQL})
  UNION ALL
  SELECT 'video', CAST(seq AS VARCHAR), kafka_ts, seq, ts FROM ({_HEARTBEATS_SQL})
), w AS (
  SELECT *, max(ems) OVER (PARTITION BY source ORDER BY kafka_ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM r
)
SELECT source, record_id, CAST(DATE '1970-01-01' + CAST(floor(ems / 86400000) AS INTEGER) AS DATE) AS day,
       kafka_ts, make_timestamp(wm * 1000) AS watermark
FROM w WHERE wm >= (floor(ems / 86400000) + 1) * 86400000
"""

LAND_TOPIC_RECORDS_SQL = """
SELECT DISTINCT 'ods_db' AS topic, seq, src_partition, kafka_ts, value, CAST(timezone('UTC', kafka_ts) AS DATE) AS day
FROM db_changes
UNION ALL
SELECT DISTINCT 'ods_log', seq, src_partition, kafka_ts, value, CAST(timezone('UTC', kafka_ts) AS DATE) FROM app_logs
"""

_TEXT_MAP = "'\"MAP(VARCHAR, VARCHAR)\"'"

LOG_START_SQL = f"""
SELECT seq, mid, ts,
       map_concat(json_transform(j->'$.common', {_TEXT_MAP}), MAP {{'ts': CAST(ts AS VARCHAR)}},
                  json_transform(j->'$.start', {_TEXT_MAP})) AS fields
FROM ({LOG_DAYS_SQL}) WHERE coalesce(is_start, false)
"""

LOG_DISPLAY_SQL = f"""
WITH r AS (SELECT * FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.displays') = 'ARRAY')
SELECT seq, CAST(i AS INTEGER) AS pos, mid, ts,
       map_concat(json_transform(j->('$.displays[' || i || ']'), {_TEXT_MAP}), MAP {{'ts': CAST(ts AS VARCHAR)}},
                  json_transform(j->'$.common', {_TEXT_MAP})) AS fields
FROM r, range(0, CAST(json_array_length(j, '$.displays') AS BIGINT)) t(i)
"""

LOG_ACTION_SQL = f"""
WITH r AS (SELECT * FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.actions') = 'ARRAY'),
a AS (SELECT seq, i, mid, ts AS log_ts, j, j->('$.actions[' || i || ']') AS x
      FROM r, range(0, CAST(json_array_length(j, '$.actions') AS BIGINT)) t(i)),
t AS (SELECT *, CASE WHEN json_type(x, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(x->>'ts' AS BIGINT) ELSE log_ts END AS act_ts FROM a)
SELECT seq, CAST(i AS INTEGER) AS pos, mid, act_ts AS ts,
       map_concat(json_transform(x, {_TEXT_MAP}), MAP {{'ts': CAST(act_ts AS VARCHAR)}},
                  json_transform(j->'$.common', {_TEXT_MAP})) AS fields
FROM t
"""

LOG_ERROR_SQL = f"""
SELECT seq, mid, ts, json_transform(j->'$.common', {_TEXT_MAP}) AS common, json_transform(j->'$.err', {_TEXT_MAP}) AS err
FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.err') = 'OBJECT'
"""

LOG_PAGE_SQL = f"""
SELECT seq, mid, ts,
       map_concat(json_transform(j->'$.common', {_TEXT_MAP}), MAP {{'ts': CAST(ts AS VARCHAR)}},
                  json_transform(j->'$.page', {_TEXT_MAP})) AS fields
FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.page') = 'OBJECT'
"""

LOG_PAGE_COMPAT_SQL = f"""
SELECT seq, mid, map_concat(json_transform(j->'$.common', {_TEXT_MAP}), MAP {{'ts': CAST(ts AS VARCHAR)}}) AS fields
FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.page') = 'OBJECT'
"""

LOG_START_COMPAT_SQL = f"""
SELECT seq, json_transform(j->'$.start', {_TEXT_MAP}) AS fields FROM ({LOG_DAYS_SQL}) WHERE coalesce(is_start, false)
"""

LOG_VIDEO_SQL = f"""
SELECT seq, mid, ts,
       map_concat(json_transform(j->'$.common', {_TEXT_MAP}), MAP {{'ts': CAST(ts AS VARCHAR)}},
                  json_transform(j->'$.appVideo', {_TEXT_MAP})) AS fields
FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.appVideo') = 'OBJECT'
"""

# All items of an array merged in order, later items winning; an empty array gives an empty map.
_FOLD_SQL = (
    "CASE WHEN json_array_length(j, '$.{part}') = 0 THEN MAP {{}}::MAP(VARCHAR, VARCHAR) ELSE list_reduce("
    "list_transform(from_json(j->'$.{part}', '[\"JSON\"]'), lambda x: json_transform(x, {text_map})), "
    "lambda a, b: map_concat(a, b)) END"
)

LOG_DISPLAY_COMPAT_SQL = f"""
SELECT seq, mid, ts,
       map_concat({_FOLD_SQL.format(part="displays", text_map=_TEXT_MAP)}, MAP {{'ts': CAST(ts AS VARCHAR)}},
                  json_transform(j->'$.common', {_TEXT_MAP})) AS fields
FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.displays') = 'ARRAY'
"""

LOG_ACTION_COMPAT_SQL = f"""
SELECT seq, mid,
       map_concat({_FOLD_SQL.format(part="actions", text_map=_TEXT_MAP)}, json_transform(j->'$.common', {_TEXT_MAP})) AS fields
FROM ({LOG_DAYS_SQL}) WHERE NOT coalesce(is_start, false) AND json_type(j, '$.actions') = 'ARRAY'
"""

# Without the emit time: plays by the 20-second rule over heartbeats of videos with a chapter.
CHAPTER_VIDEO_DAILY_STATS_SQL = f"""
WITH d AS ({DIMENSION_ROWS_SQL}),
v AS (SELECT id AS video_id, data->>'chapter_id' AS chapter_id FROM d WHERE tbl = 'video_info' AND (data->>'chapter_id') IS NOT NULL),
c AS (SELECT id AS chapter_id, data->>'chapter_name' AS chapter_name FROM d WHERE tbl = 'chapter_info'),
h AS (
  SELECT h.seq, h.mid, h.ts, h.video_id, v.chapter_id, CAST(trim(h.play_sec) AS BIGINT) AS play_sec
  FROM ({_HEARTBEATS_SQL}) h JOIN v ON v.video_id = h.video_id
  WHERE h.video_id IS NOT NULL AND regexp_matches(h.play_sec, '^\\s*[+-]?[0-9]+\\s*$')
), w AS (
  SELECT *,
    max(CASE WHEN play_sec > 20 THEN 1 ELSE 0 END) OVER (PARTITION BY mid ORDER BY ts, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS armed,
    lag(video_id) OVER (PARTITION BY mid ORDER BY ts, seq) AS prev_video,
    lag(play_sec) OVER (PARTITION BY mid ORDER BY ts, seq) AS prev_sec
  FROM h
), f AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
         CASE WHEN play_sec > 20 OR (armed = 1 AND prev_video <> video_id AND prev_sec <= 20) THEN 1 ELSE 0 END AS is_play
  FROM w
), g AS (
  SELECT day, chapter_id, CAST(sum(is_play) AS BIGINT) AS number_playback, CAST(sum(play_sec) AS BIGINT) AS duration_playback,
         CAST(count(DISTINCT mid) AS BIGINT) AS views
  FROM f GROUP BY ALL
)
SELECT CAST(day AS VARCHAR) || ' 00:00:00' AS stt, CAST(CAST(day + INTERVAL 1 DAY AS DATE) AS VARCHAR) || ' 00:00:00' AS edt,
       g.chapter_id, c.chapter_name, number_playback, duration_playback, views, duration_playback / views AS duration_capita
FROM g LEFT JOIN c ON c.chapter_id = g.chapter_id
"""

VISIT_SESSIONS_SQL = f"""
WITH r AS (
  SELECT mid, j->'$.common'->>'sid' AS sid, ts, seq, NOT coalesce(is_start, false) AND json_type(j, '$.page') = 'OBJECT' AS is_page,
         j->'$.page'->>'page_id' AS page_id,
         CASE WHEN NOT coalesce(is_start, false) AND json_type(j, '$.appVideo') = 'OBJECT'
                   AND regexp_matches(j->'$.appVideo'->>'play_sec', '^\\s*[+-]?[0-9]+\\s*$')
              THEN CAST(trim(j->'$.appVideo'->>'play_sec') AS BIGINT) END AS watch_sec
  FROM ({LOG_DAYS_SQL})
), g AS (
  SELECT *, coalesce(ts - lag(ts) OVER w >= 1800000, true) AS begins FROM r WHERE sid <> '' WINDOW w AS (PARTITION BY mid, sid ORDER BY ts, seq)
), v AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY mid, sid ORDER BY ts, seq) AS visit FROM g)
SELECT mid, sid, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) FILTER (is_page) AS BIGINT) AS pages,
       first(page_id ORDER BY ts, seq) FILTER (is_page) AS entry_page, last(page_id ORDER BY ts, seq) FILTER (is_page) AS exit_page,
       CAST(coalesce(sum(watch_sec), 0) AS BIGINT) AS watch_sec
FROM v GROUP BY mid, sid, visit
"""
