"""Batch jobs over the database change feed: facts, dimensions and exam summaries.

Each function takes a Spark session and the folder that holds the feed
tables (``db_changes``, ``rule_changes``) and returns the job's result as a
DataFrame. The ``run_*`` functions in :mod:`learnflow.plans.jobs` write them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from learnflow.operators import changes as ch
from learnflow.operators import exams as ex
from learnflow.sources.feeds import read_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_changes")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_changes")


# --------------------------------------------------------------------------
# Parsing, rules and dimensions
# --------------------------------------------------------------------------


def parse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows, one per distinct seq; non-objects go to :func:`change_rejects`."""
    return ch.parsed_changes(_changes(spark, data_dir)).select(
        "seq", "database", "table", "type", "ts", "event_time", "data", "old"
    )


def change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed records that are not JSON objects, with their seq."""
    return ch.change_rejects(_changes(spark, data_dir))


def parse_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rule row per rule change, tagged with its operation."""
    return ch.rule_changes(_rules(spark, data_dir)).drop("kafka_ts")


def current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing rules in force after all rule changes."""
    return ch.current_rules(_rules(spark, data_dir)).drop("rule_seq")


def dimension_candidate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and snapshot rows of the site database that can feed dimensions."""
    return ch.dimension_candidates(_changes(spark, data_dir)).select("seq", "table", "type", "ts", "data")


def routed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate changes paired with their table's rule, pruned to the rule's columns."""
    df = ch.routed_changes(_changes(spark, data_dir), _rules(spark, data_dir))
    return df.select("seq", "table", "sink_table", "sink_type", "op_type", "ts", "data")


def route_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes routed by fact-type (``dwd``) rules, with the sink each goes to."""
    df = ch.routed_changes(_changes(spark, data_dir), _rules(spark, data_dir), sink_type="dwd")
    return df.select("sink_table", "seq", "op_type", "ts", "data")


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each dimension row with the time it was valid."""
    return ch.dimension_history(_changes(spark, data_dir), _rules(spark, data_dir))


def dimension_rows_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that dimension tables kept by arrival have lost, since a rule change emptied the table after them."""
    return ch.lost_dimension_rows(_changes(spark, data_dir), _rules(spark, data_dir)).select("sink_table", "pk", "emptied_at", "fields")


def replay_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every site-database table, rebuilt from its change feed."""
    return ch.replay_tables(_changes(spark, data_dir))


def dimension_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension tables that exist after all rule changes, with key and columns."""
    return ch.dimension_table_specs(_rules(spark, data_dir))


def dimension_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dimension rows per (sink_table, pk), routed and pruned by the rules."""
    return ch.dimension_rows(_changes(spark, data_dir), _rules(spark, data_dir))


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------


def exam_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted exams as an append-only fact table."""
    return ch.exam_rows(_changes(spark, data_dir)).select(
        "exam_id", "user_id", "paper_id", "score", "duration_sec", "submit_time", "ts"
    )


def answer_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered questions as an append-only fact table."""
    return ch.answer_rows(_changes(spark, data_dir)).select("answer_id", *ch.ANSWER_FIELDS, "ts")


# --------------------------------------------------------------------------
# Exam summaries
# --------------------------------------------------------------------------


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted exam with a usable score and its band."""
    return ex.score_bands(ch.exam_rows(_changes(spark, data_dir)))


def paper_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper and day: attempts in each score band."""
    return ex.paper_score_distribution(ch.exam_rows(_changes(spark, data_dir)))


def unusable_score_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exams whose score cannot be banded (quarantine of the score summary)."""
    return ex.unusable_scores(ch.exam_rows(_changes(spark, data_dir)))


def paper_daily_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper and day: attempts, examinees, retakers and mean usable score."""
    return ex.paper_daily_attempts(ch.exam_rows(_changes(spark, data_dir)))


def paper_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper and day: approximate median and 90th percentile of usable scores."""
    return ex.paper_score_quantiles(ch.exam_rows(_changes(spark, data_dir)))


def question_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question and day: attempts, correct attempts, users, users ever correct, ratios."""
    return ex.question_daily_stats(ch.answer_rows(_changes(spark, data_dir)))


def question_daily_stats_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-coded question summary (every answer counts as a new user)."""
    return ex.question_daily_stats_compat(ch.answer_rows(_changes(spark, data_dir)))


def question_stats_for_days(spark: SparkSession, data_dir: str, first_day: str, last_day: str) -> DataFrame:
    """The question summary of the UTC days ``first_day`` to ``last_day`` (inclusive).

    Rows are filtered by their epoch range before anything else, so a
    backfill of a few days reads the feed once and shuffles only those days.
    """
    lo = _epoch_day(first_day) * 86400
    hi = (_epoch_day(last_day) + 1) * 86400
    return ex.question_daily_stats(ch.answer_rows(_changes(spark, data_dir), (lo, hi)))


def _epoch_day(day: str) -> int:
    return (date.fromisoformat(day) - date(1970, 1, 1)).days


def question_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question summary recomputed for 2025-09-10 to 2025-09-12."""
    return question_stats_for_days(spark, data_dir, "2025-09-10", "2025-09-12")


def question_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question and day: approximate distinct users and correct users."""
    return ex.question_users_approx(ch.answer_rows(_changes(spark, data_dir)))


def first_answer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer flagged as the user's first, and first correct, answer that day."""
    return ex.first_answer_flags(ch.answer_rows(_changes(spark, data_dir)))


def latest_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last attempt per course and day."""
    raw = _changes(spark, data_dir)
    return ex.latest_attempts(ch.exam_rows(raw), raw)


def course_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course and day: examinees and mean score and duration of their last attempts."""
    raw = _changes(spark, data_dir)
    return ex.course_daily_stats(ch.exam_rows(raw), raw)


def course_daily_stats_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-coded course summary (retakes cancel only duration; state never resets)."""
    raw = _changes(spark, data_dir)
    return ex.course_daily_stats_compat(ch.exam_rows(raw), raw)


def exams_without_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored exams whose paper has no course (quarantine of the course summary)."""
    raw = _changes(spark, data_dir)
    return ex.exams_without_course(ch.exam_rows(raw), raw)


def exam_with_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam facts enriched with course id and name."""
    raw = _changes(spark, data_dir)
    return ex.exam_with_course(ch.exam_rows(raw), raw)


def exams_with_unknown_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exams whose paper is unknown (reject table of the course lookup)."""
    raw = _changes(spark, data_dir)
    return ex.exams_with_unknown_paper(ch.exam_rows(raw), raw)


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB, tables registered as views under their names): an independent
# statement of what each job returns, used by the tests.
# --------------------------------------------------------------------------

# Change-feed records that are JSON objects of site-database inserts into one
# table, with a non-empty data object and an id; one per data.id (lowest seq).
_FACT_INSERTS_SQL = """
WITH src AS (
  SELECT DISTINCT seq, kafka_ts, CASE WHEN json_valid(value) THEN value END AS j FROM db_changes
), obj AS (
  SELECT seq, kafka_ts, j FROM src WHERE json_type(j) = 'OBJECT'
), rows AS (
  SELECT seq, kafka_ts, j FROM obj
  WHERE j->>'database' = 'edu' AND j->>'table' = '{table}' AND j->>'type' = 'insert'
    AND json_type(j, '$.data') = 'OBJECT' AND json_array_length(json_keys(j, '$.data')) > 0
    AND (j->'$.data'->>'id') IS NOT NULL
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY j->'$.data'->>'id' ORDER BY seq) AS rn FROM rows
)
SELECT j->'$.data'->>'id' AS {id_name}, {fields},
       CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'ts' AS BIGINT) END AS ts{extra}
FROM firsts WHERE rn = 1
"""

_EXAM_FIELDS_SQL = ", ".join(
    f"j->'$.data'->>'{f}' AS {f}" for f in ("user_id", "paper_id", "score", "duration_sec", "submit_time")
)
EXAM_FACTS_SQL = _FACT_INSERTS_SQL.format(table="test_exam", id_name="exam_id", fields=_EXAM_FIELDS_SQL, extra="")
# The same rows with the seq and arrival time of the kept record.
EXAM_ROWS_SQL = _FACT_INSERTS_SQL.format(
    table="test_exam", id_name="exam_id", fields=_EXAM_FIELDS_SQL, extra=", seq, kafka_ts"
)

ANSWER_FACTS_SQL = _FACT_INSERTS_SQL.format(
    table="test_exam_question",
    id_name="answer_id",
    fields=", ".join(
        f"j->'$.data'->>'{f}' AS {f}"
        for f in ("exam_id", "paper_id", "question_id", "user_id", "answer", "is_correct", "score", "create_time")
    ),
    extra="",
)

PAPER_DAILY_ATTEMPTS_SQL = f"""
WITH exams AS ({EXAM_FACTS_SQL}),
scored AS (
  SELECT *, TRY_CAST(trim(score) AS DOUBLE) AS s,
         CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day
  FROM exams WHERE paper_id IS NOT NULL AND user_id IS NOT NULL
), usable AS (
  SELECT *, CASE WHEN regexp_matches(score, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
                   AND s >= 0 THEN s END AS us
  FROM scored
), per_user AS (
  SELECT day, paper_id, user_id, count(*) AS n, sum(us) AS ss, count(us) AS sn FROM usable GROUP BY ALL
)
SELECT day, paper_id, CAST(sum(n) AS BIGINT) AS attempts, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS retake_users,
       sum(ss) / nullif(sum(sn), 0) AS avg_score
FROM per_user GROUP BY ALL
"""

CURRENT_RULES_SQL = """
WITH src AS (
  SELECT seq, CASE WHEN json_valid(value) THEN value END AS j FROM rule_changes
), ch AS (
  SELECT seq, j->>'op' AS op, CASE WHEN j->>'op' = 'd' THEN j->'$.before' ELSE j->'$.after' END AS r
  FROM src WHERE json_type(j) = 'OBJECT' AND j->>'op' IN ('r', 'c', 'u', 'd')
  UNION ALL
  SELECT seq, 'd' AS op, j->'$.before' AS r
  FROM src WHERE json_type(j) = 'OBJECT' AND j->>'op' = 'u' AND json_type(j, '$.before') = 'OBJECT'
    AND ((j->'$.before'->>'source_table') IS DISTINCT FROM (j->'$.after'->>'source_table')
      OR (j->'$.before'->>'source_type') IS DISTINCT FROM (j->'$.after'->>'source_type'))
), keyed AS (
  SELECT *, r->>'source_table' AS st, r->>'source_type' AS sty,
         row_number() OVER (PARTITION BY r->>'source_table', r->>'source_type' ORDER BY seq DESC, op = 'd' DESC) AS rn
  FROM ch
)
SELECT st AS source_table, sty AS source_type, r->>'sink_table' AS sink_table, r->>'sink_type' AS sink_type,
       r->>'sink_columns' AS sink_columns, r->>'sink_pk' AS sink_pk, r->>'sink_extend' AS sink_extend
FROM keyed WHERE rn = 1 AND op <> 'd'
"""

SCORE_BANDS_SQL = f"""
WITH exams AS ({EXAM_FACTS_SQL}),
v AS (
  SELECT exam_id, paper_id, CAST(CAST(trim(score) AS DOUBLE) AS FLOAT) AS s FROM exams
  WHERE regexp_matches(score, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
)
SELECT exam_id, paper_id, s AS score,
       CASE WHEN s < 75 THEN 'cheer_up' WHEN s < 95 THEN 'better_up' ELSE 'super_up' END AS band
FROM v WHERE s >= 0 AND NOT isnan(s)
"""

FIRST_ANSWER_FLAGS_SQL = f"""
WITH a AS (
  SELECT answer_id, question_id, user_id, ts, is_correct = '1' AS c,
         CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day
  FROM ({ANSWER_FACTS_SQL}) WHERE question_id IS NOT NULL AND user_id IS NOT NULL
), s AS (
  SELECT r.*, f.seq FROM a r JOIN (
    SELECT j->'$.data'->>'id' AS answer_id, min(seq) AS seq FROM (
      SELECT DISTINCT seq, CASE WHEN json_valid(value) THEN value END AS j FROM db_changes)
    WHERE json_type(j) = 'OBJECT' AND j->>'database' = 'edu' AND j->>'table' = 'test_exam_question'
      AND j->>'type' = 'insert' GROUP BY 1
  ) f USING (answer_id)
), o AS (
  SELECT *, coalesce(c, false) AS correct,
    row_number() OVER (PARTITION BY day, question_id, user_id ORDER BY ts, seq, answer_id) AS rn,
    row_number() OVER (PARTITION BY day, question_id, user_id, coalesce(c, false) ORDER BY ts, seq, answer_id) AS rc
  FROM s
)
SELECT answer_id, day, question_id, user_id, correct, rn = 1 AS is_first, correct AND rc = 1 AS is_first_correct FROM o
"""

# Latest insert, update or snapshot row per (table, id) of the site database, by (ts, seq).
DIMENSION_ROWS_SQL = """
SELECT tbl, id, data FROM (
  SELECT j->>'table' AS tbl, j->'$.data'->>'id' AS id, j->'$.data' AS data,
         row_number() OVER (PARTITION BY j->>'table', j->'$.data'->>'id'
                            ORDER BY CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
                                          THEN CAST(j->>'ts' AS BIGINT) END DESC NULLS LAST, seq DESC) AS rn
  FROM (SELECT DISTINCT seq, CASE WHEN json_valid(value) THEN value END AS j FROM db_changes)
  WHERE json_type(j) = 'OBJECT' AND j->>'database' = 'edu' AND j->>'type' IN ('insert', 'update', 'bootstrap-insert')
    AND (j->'$.data'->>'id') IS NOT NULL
) WHERE rn = 1
"""

EXAM_WITH_COURSE_SQL = f"""
WITH e AS ({EXAM_FACTS_SQL}), d AS ({DIMENSION_ROWS_SQL}),
p AS (SELECT id AS paper_id, data->>'course_id' AS course_id FROM d WHERE tbl = 'test_paper'),
c AS (SELECT id AS course_id, data->>'course_name' AS course_name FROM d WHERE tbl = 'course_info')
SELECT e.exam_id, e.user_id, e.paper_id, p.course_id, c.course_name, e.score, e.duration_sec, e.ts
FROM e JOIN p USING (paper_id) LEFT JOIN c ON c.course_id = p.course_id
"""

_DECIMAL_SQL = "'^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"

# Scored exams with the course of their paper.
_COURSED_EXAMS_SQL = f"""
WITH e AS ({EXAM_ROWS_SQL}), d AS ({DIMENSION_ROWS_SQL}),
p AS (SELECT id AS paper_id, data->>'course_id' AS course_id FROM d WHERE tbl = 'test_paper')
SELECT e.*, p.course_id, TRY_CAST(trim(score) AS DOUBLE) AS s, TRY_CAST(trim(duration_sec) AS DOUBLE) AS du,
       CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day
FROM e JOIN p USING (paper_id)
WHERE regexp_matches(score, {_DECIMAL_SQL}) AND regexp_matches(duration_sec, {_DECIMAL_SQL}) AND p.course_id IS NOT NULL
"""

LATEST_ATTEMPT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY day, course_id, user_id ORDER BY ts DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY day, course_id, user_id) AS n
  FROM ({_COURSED_EXAMS_SQL})
)
SELECT day, course_id, user_id, exam_id, s AS score, du AS duration_sec, CAST(n AS BIGINT) AS attempts FROM r WHERE rn = 1
"""

# Without the emit time: the course summary's other columns.
COURSE_DAILY_STATS_SQL = f"""
WITH l AS ({LATEST_ATTEMPT_SQL}), d AS ({DIMENSION_ROWS_SQL}),
c AS (SELECT id AS course_id, data->>'course_name' AS course_name FROM d WHERE tbl = 'course_info')
SELECT CAST(day AS VARCHAR) || ' 00:00:00' AS stt, CAST(CAST(day + INTERVAL 1 DAY AS DATE) AS VARCHAR) || ' 00:00:00' AS edt,
       l.course_id, c.course_name, CAST(count(*) AS BIGINT) AS number_exam, avg(score) AS average_score,
       avg(duration_sec) AS average_duration
FROM l LEFT JOIN c ON c.course_id = l.course_id GROUP BY ALL
"""

# Without the emit time: the question summary's other columns.
QUESTION_DAILY_STATS_SQL = f"""
WITH a AS (
  SELECT question_id, user_id, is_correct = '1' AS c,
         CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day
  FROM ({ANSWER_FACTS_SQL}) WHERE question_id IS NOT NULL AND user_id IS NOT NULL
), g AS (
  SELECT day, question_id, CAST(count(*) FILTER (WHERE c) AS BIGINT) AS correct_count, CAST(count(*) AS BIGINT) AS answer_times,
         CAST(count(DISTINCT user_id) FILTER (WHERE c) AS BIGINT) AS correct_uct,
         CAST(count(DISTINCT user_id) AS BIGINT) AS answer_uct
  FROM a GROUP BY ALL
)
SELECT CAST(day AS VARCHAR) || ' 00:00:00' AS stt, CAST(CAST(day + INTERVAL 1 DAY AS DATE) AS VARCHAR) || ' 00:00:00' AS edt,
       question_id, correct_count, answer_times, correct_uct, answer_uct,
       correct_uct / answer_uct AS rate, correct_count / answer_times AS accuracy
FROM g
"""

# Rule changes: fields from before for deletes, else after; a key-changing update also deletes the old key.
PARSE_RULE_CHANGES_SQL = """
WITH src AS (
  SELECT seq, CASE WHEN json_valid(value) THEN value END AS j FROM rule_changes
), ch AS (
  SELECT seq, j->>'op' AS op, CASE WHEN j->>'op' = 'd' THEN j->'$.before' ELSE j->'$.after' END AS r
  FROM src WHERE json_type(j) = 'OBJECT' AND j->>'op' IN ('r', 'c', 'u', 'd')
  UNION ALL
  SELECT seq, 'd', j->'$.before' FROM src
  WHERE json_type(j) = 'OBJECT' AND j->>'op' = 'u' AND json_type(j, '$.before') = 'OBJECT'
    AND ((j->'$.before'->>'source_table') IS DISTINCT FROM (j->'$.after'->>'source_table')
      OR (j->'$.before'->>'source_type') IS DISTINCT FROM (j->'$.after'->>'source_type'))
)
SELECT seq, op, r->>'source_table' AS source_table, r->>'source_type' AS source_type, r->>'sink_table' AS sink_table,
       r->>'sink_type' AS sink_type, r->>'sink_columns' AS sink_columns, r->>'sink_pk' AS sink_pk,
       r->>'sink_extend' AS sink_extend
FROM ch
"""

DIMENSION_TABLE_LIFECYCLE_SQL = f"""
SELECT sink_table, coalesce(sink_pk, 'id') AS pk,
       list_transform(string_split(sink_columns, ','), lambda c: trim(c, ' ')) AS columns, sink_extend
FROM ({CURRENT_RULES_SQL}) WHERE sink_type = 'dim'
"""

# Site-database changes that can feed dimensions, one per seq, with data as a text map.
DIMENSION_CANDIDATE_CHANGES_SQL = """
SELECT seq, j->>'table' AS "table", regexp_replace(j->>'type', '^bootstrap-', '') AS type,
       CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'ts' AS BIGINT) END AS ts,
       json_transform(j->'$.data', '"MAP(VARCHAR, VARCHAR)"') AS data
FROM (SELECT DISTINCT seq, CASE WHEN json_valid(value) THEN value END AS j FROM db_changes)
WHERE json_type(j) = 'OBJECT' AND j->>'database' = 'edu' AND j->>'type' IN ('insert', 'update', 'bootstrap-insert')
  AND json_type(j, '$.data') = 'OBJECT' AND json_array_length(json_keys(j, '$.data')) > 0
"""

ROUTED_CHANGES_SQL = f"""
WITH c AS ({DIMENSION_CANDIDATE_CHANGES_SQL}),
r AS (
  SELECT source_table, sink_table, sink_type, list_transform(string_split(sink_columns, ','), lambda x: trim(x, ' ')) AS cols
  FROM ({CURRENT_RULES_SQL}) WHERE source_type = 'ALL'
)
SELECT c.seq, c."table", r.sink_table, r.sink_type, c.type AS op_type, c.ts,
       map_from_entries(list_filter(map_entries(c.data), lambda e: list_contains(r.cols, e.key))) AS data
FROM c JOIN r ON r.source_table = c."table"
"""

DIMENSION_SYNC_SQL = f"""
WITH c AS ({DIMENSION_CANDIDATE_CHANGES_SQL}),
r AS (
  SELECT source_table, sink_table, coalesce(trim(sink_pk, ' '), 'id') AS pk_name,
         list_distinct(list_transform(string_split(sink_columns, ','), lambda x: trim(x, ' '))) AS cols
  FROM ({CURRENT_RULES_SQL}) WHERE source_type = 'ALL' AND sink_type = 'dim'
), k AS (
  SELECT r.sink_table, r.cols, c.data[r.pk_name] AS pk, c.data, c.ts, c.seq FROM c JOIN r ON r.source_table = c."table"
), w AS (
  SELECT *, row_number() OVER (PARTITION BY sink_table, pk ORDER BY ts DESC NULLS LAST, seq DESC) AS rn
  FROM k WHERE pk IS NOT NULL
)
SELECT sink_table, pk, map_from_entries(list_transform(cols, lambda x: struct_pack(k := x, v := data[x]))) AS fields
FROM w WHERE rn = 1
"""

DIMENSION_ROWS_LOST_SQL = f"""
WITH rules AS (
  SELECT r.*, k.kafka_ts FROM ({PARSE_RULE_CHANGES_SQL}) r JOIN (SELECT seq, any_value(kafka_ts) AS kafka_ts FROM rule_changes GROUP BY seq) k USING (seq)
), last_delete AS (
  SELECT source_table, source_type, max(seq) AS seq FROM rules WHERE op = 'd' GROUP BY ALL
), alive AS (
  SELECT r.* FROM rules r LEFT JOIN last_delete d ON r.source_table = d.source_table AND r.source_type = d.source_type
  WHERE d.seq IS NULL OR r.seq > d.seq
), tables AS (
  SELECT source_table, arg_max(sink_table, seq) AS sink_table, arg_max(sink_type, seq) AS sink_type,
         coalesce(trim(arg_max(struct_pack(k := sink_pk), seq).k, ' '), 'id') AS pk_name,
         list_distinct(list_transform(string_split(arg_max(sink_columns, seq), ','), lambda x: trim(x, ' '))) AS cols,
         coalesce(arg_max(kafka_ts, seq) FILTER (op = 'u'), arg_min(kafka_ts, seq)) AS emptied_at
  FROM alive WHERE source_type = 'ALL' GROUP BY source_table
), c AS (
  SELECT c.*, k.kafka_ts FROM ({DIMENSION_CANDIDATE_CHANGES_SQL}) c
  JOIN (SELECT seq, any_value(kafka_ts) AS kafka_ts FROM db_changes GROUP BY seq) k USING (seq)
), w AS (
  SELECT sink_table, c.data[pk_name] AS pk, emptied_at, cols, c.data, max(c.kafka_ts) OVER key AS last_change,
         row_number() OVER (key ORDER BY ts DESC NULLS LAST, seq DESC) AS rn
  FROM c JOIN tables ON c."table" = source_table WHERE sink_type = 'dim' AND c.data[pk_name] IS NOT NULL
  WINDOW key AS (PARTITION BY sink_table, c.data[pk_name])
)
SELECT sink_table, pk, emptied_at, map_from_entries(list_transform(cols, lambda x: struct_pack(k := x, v := data[x]))) AS fields
FROM w WHERE rn = 1 AND last_change < emptied_at
"""

PARSE_CHANGES_SQL = """
SELECT seq, j->>'database' AS database, j->>'table' AS "table", j->>'type' AS type,
       CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'ts' AS BIGINT) END AS ts,
       CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(j->>'ts' AS BIGINT) * 1000000) END
         AS event_time,
       CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_transform(j->'$.data', '"MAP(VARCHAR, VARCHAR)"') END AS data,
       CASE WHEN json_type(j, '$.old') = 'OBJECT' THEN json_transform(j->'$.old', '"MAP(VARCHAR, VARCHAR)"') END AS old
FROM (SELECT DISTINCT seq, CASE WHEN json_valid(value) THEN value END AS j FROM db_changes)
WHERE json_type(j) = 'OBJECT'
"""

REPLAY_SOURCE_TABLES_SQL = """
SELECT tbl AS "table", id, fields FROM (
  SELECT j->>'table' AS tbl, j->'$.data'->>'id' AS id, j->>'type' AS type,
         json_transform(j->'$.data', '"MAP(VARCHAR, VARCHAR)"') AS fields,
         row_number() OVER (PARTITION BY j->>'table', j->'$.data'->>'id'
                            ORDER BY CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
                                          THEN CAST(j->>'ts' AS BIGINT) END DESC NULLS LAST, seq DESC) AS rn
  FROM (SELECT DISTINCT seq, CASE WHEN json_valid(value) THEN value END AS j FROM db_changes)
  WHERE json_type(j) = 'OBJECT' AND j->>'database' = 'edu'
    AND j->>'type' IN ('insert', 'update', 'delete', 'bootstrap-insert')
    AND json_type(j, '$.data') = 'OBJECT' AND (j->'$.data'->>'id') IS NOT NULL
) WHERE rn = 1 AND type <> 'delete'
"""

ROUTE_FACT_ROWS_SQL = f"""
SELECT sink_table, seq, op_type, ts, data FROM ({ROUTED_CHANGES_SQL}) WHERE sink_type = 'dwd'
"""

_DAY_BOUNDS_SQL = (
    "CAST(day AS VARCHAR) || ' 00:00:00' AS stt, "
    "CAST(CAST(day + INTERVAL 1 DAY AS DATE) AS VARCHAR) || ' 00:00:00' AS edt"
)

# Without the emit time.
PAPER_SCORE_DISTRIBUTION_SQL = f"""
WITH b AS (
  SELECT e.paper_id, b.band, CAST(DATE '1970-01-01' + CAST(floor(e.ts / 86400) AS INTEGER) AS DATE) AS day
  FROM ({SCORE_BANDS_SQL}) b JOIN ({EXAM_FACTS_SQL}) e USING (exam_id) WHERE e.paper_id IS NOT NULL
)
SELECT {_DAY_BOUNDS_SQL}, paper_id,
       CAST(count(*) FILTER (WHERE band = 'cheer_up') AS BIGINT) AS cheer_up,
       CAST(count(*) FILTER (WHERE band = 'better_up') AS BIGINT) AS better_up,
       CAST(count(*) FILTER (WHERE band = 'super_up') AS BIGINT) AS super_up
FROM b GROUP BY day, paper_id
"""

# Without the emit time.
QUESTION_DAILY_STATS_COMPAT_SQL = f"""
WITH a AS (
  SELECT question_id, is_correct = '1' AS c, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day
  FROM ({ANSWER_FACTS_SQL}) WHERE question_id IS NOT NULL AND user_id IS NOT NULL
), g AS (
  SELECT day, question_id, CAST(count(*) FILTER (WHERE c) AS BIGINT) AS k, CAST(count(*) AS BIGINT) AS n FROM a GROUP BY ALL
)
SELECT {_DAY_BOUNDS_SQL}, question_id, k AS correct_count, n AS answer_times, k AS correct_uct, n AS answer_uct,
       k / n AS rate
FROM g
"""

# Without the emit time: each attempt cancels the previous attempt's duration, per course and user over all days.
COURSE_DAILY_STATS_COMPAT_SQL = f"""
WITH x AS (
  SELECT *, lag(du) OVER (PARTITION BY course_id, user_id ORDER BY ts, seq) AS prev,
         row_number() OVER (PARTITION BY course_id, user_id ORDER BY ts, seq) AS k
  FROM ({_COURSED_EXAMS_SQL})
), g AS (
  SELECT day, course_id, CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS number_exam, sum(s) AS total_score,
         sum(du - coalesce(prev, 0)) AS total_duration
  FROM x GROUP BY ALL
), d AS ({DIMENSION_ROWS_SQL}),
c AS (SELECT id AS course_id, data->>'course_name' AS course_name FROM d WHERE tbl = 'course_info')
SELECT {_DAY_BOUNDS_SQL}, g.course_id, c.course_name, number_exam,
       total_score / nullif(number_exam, 0) AS average_score, total_duration / nullif(number_exam, 0) AS average_duration
FROM g LEFT JOIN c ON c.course_id = g.course_id
"""

# Without the emit time: the question summary of 2025-09-10 to 2025-09-12.
QUESTION_STATS_BACKFILL_SQL = f"""
SELECT * FROM ({QUESTION_DAILY_STATS_SQL}) WHERE stt BETWEEN '2025-09-10' AND '2025-09-12 99'
"""
