"""Operators over the database change feed and the routing-rule feed.

A change message says that a row of a site-database table was inserted,
updated or deleted, with the row after the change in ``data``. Facts are the
inserts of the exam tables; dimensions are the current rows of the other
tables, routed and pruned by routing rules that arrive on their own feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.sources.feeds import (
    CHANGE_SCHEMA,
    RULE_CHANGE_SCHEMA,
    RULE_FIELDS,
    keep_lowest_seq,
    may_mention,
    once,
    parse_object,
)

SITE_DATABASE = "edu"
# Change types that carry a row into a dimension table.
UPSERT_TYPES = ("insert", "update", "bootstrap-insert")
# All types that change the current row of a source table.
ROW_TYPES = (*UPSERT_TYPES, "delete")
SNAPSHOT_PREFIX = "bootstrap-"
# A rule routes its table's changes only when its source type is this.
ROUTED_SOURCE_TYPE = "ALL"
PLAIN_IDENTIFIER = r"^[A-Za-z_][A-Za-z0-9_]*$"


# --------------------------------------------------------------------------
# Parsing
# --------------------------------------------------------------------------


def parse_change_records(raw: DataFrame, keep_value: bool = False) -> DataFrame:
    """Typed change rows, one per feed record (repeats not removed).

    Columns: ``seq, kafka_ts, is_object, database, table, type, ts,
    event_time, data, old``. Records that are not JSON objects keep
    ``is_object = false`` and null fields. A table already parsed by
    :func:`learnflow.plans.ods.run_ods` (no ``value`` column) passes through.
    """
    if "value" not in raw.columns:
        return raw.select(
            "seq", "kafka_ts", F.lit(True).alias("is_object"),
            "database", "table", "type", "ts", "event_time", "data", "old",
        )
    kept = ["value"] if keep_value else []
    df = raw.select("seq", "kafka_ts", *kept, once(parse_object(F.col("value"), CHANGE_SCHEMA), "_p"))
    df = df.select("seq", "kafka_ts", *kept, F.col("_p.j").alias("_j"), F.col("_p.ok").alias("is_object"))
    return df.select(
        "seq",
        "kafka_ts",
        *kept,
        "is_object",
        *[F.when(F.col("is_object"), F.col(f"_j.{f}")).alias(f) for f in ("database", "table", "type", "ts")],
        F.when(F.col("is_object"), F.timestamp_seconds(F.col("_j.ts"))).alias("event_time"),
        F.when(F.col("is_object"), F.col("_j.data")).alias("data"),
        F.when(F.col("is_object"), F.col("_j.old")).alias("old"),
    )


def parsed_changes(raw: DataFrame) -> DataFrame:
    """Typed change rows, one per distinct seq, for JSON-object records only."""
    df = parse_change_records(raw).where("is_object")
    cols = ["database", "table", "type", "ts", "event_time", "data", "old"]
    return df.groupBy("seq").agg(*[F.any_value(c).alias(c) for c in cols])


def change_rejects(raw: DataFrame) -> DataFrame:
    """Records that are not JSON objects, one per seq, for a reject table."""
    df = parse_change_records(raw, keep_value=True).where(~F.col("is_object"))
    return (
        df.groupBy("seq")
        .agg(F.any_value("kafka_ts").alias("kafka_ts"), F.any_value("value").alias("value"))
    )


def site_changes(raw: DataFrame, tables: list[str] | None = None, types: tuple[str, ...] | None = None) -> DataFrame:
    """JSON-object changes of the site database, optionally of some tables and types.

    The filters run before any de-duplication, so repeats of unrelated
    records never reach a shuffle; with ``tables`` given, records whose text
    cannot name one of them are not even parsed (:func:`may_mention`).
    """
    if tables is not None and "value" in raw.columns:
        raw = raw.where(may_mention(tables))
    df = parse_change_records(raw).where(F.col("is_object") & (F.col("database") == SITE_DATABASE))
    if tables is not None:
        df = df.where(F.col("table").isin(list(tables)))
    if types is not None:
        df = df.where(F.col("type").isin(list(types)))
    return df


def without_snapshot_prefix(type_col: Column) -> Column:
    """Change type with a leading ``bootstrap-`` removed: snapshot rows read as inserts."""
    return F.regexp_replace(type_col, "^" + SNAPSHOT_PREFIX, "")


def candidate_changes(raw: DataFrame) -> DataFrame:
    """Changes fit for dimension tables; replayed copies are still in.

    Inserts, updates and snapshot rows of the site database with a non-empty
    ``data`` object; snapshot types read as ``insert``. Deletes never reach
    dimension tables.
    """
    df = site_changes(raw, types=UPSERT_TYPES).where(F.size("data") > 0)
    return df.select("seq", "kafka_ts", "table", without_snapshot_prefix(F.col("type")).alias("type"), "ts", "data")


def dimension_candidates(raw: DataFrame) -> DataFrame:
    """:func:`candidate_changes`, one per seq."""
    return candidate_changes(raw).groupBy("seq").agg(*[F.any_value(c).alias(c) for c in ("table", "type", "ts", "data")])


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------

EXAM_FIELDS = ("user_id", "paper_id", "score", "duration_sec", "submit_time")
ANSWER_FIELDS = ("exam_id", "paper_id", "question_id", "user_id", "answer", "is_correct", "score", "create_time")


def fact_rows(
    raw: DataFrame,
    table: str,
    id_name: str,
    fields: tuple[str, ...],
    ts_range: tuple[int, int] | None = None,
    with_arrival: bool = False,
) -> DataFrame:
    """Inserted rows of one table as an append-only fact table.

    Only plain ``insert`` changes count (no snapshot rows, updates or
    deletes). One row per ``data.id``: the same row repeated under another
    seq keeps its lowest seq. Fields stay text, as sent. ``ts_range``
    (epoch seconds, end exclusive) keeps only changes committed in it; it is
    applied before the de-duplication, which repeats of one message share.
    ``with_arrival`` adds the record's ``kafka_ts``.
    """
    df = site_changes(raw, tables=[table], types=("insert",)).where(
        (F.size("data") > 0) & F.col("data")["id"].isNotNull()
    )
    if ts_range is not None:
        df = df.where((F.col("ts") >= ts_range[0]) & (F.col("ts") < ts_range[1]))
    arrival = ["kafka_ts"] if with_arrival else []
    df = df.select(
        "seq",
        *arrival,
        "ts",
        F.col("data")["id"].alias(id_name),
        *[F.col("data")[f].alias(f) for f in fields],
    )
    return keep_lowest_seq(df, [id_name], [id_name, *arrival, "ts", *fields])


def exam_rows(raw: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Submitted exams: ``seq, ts, exam_id, user_id, paper_id, score, duration_sec, submit_time`` (and ``kafka_ts``)."""
    return fact_rows(raw, "test_exam", "exam_id", EXAM_FIELDS, with_arrival=with_arrival)


def answer_rows(raw: DataFrame, ts_range: tuple[int, int] | None = None) -> DataFrame:
    """Answered questions: ``seq, ts, answer_id`` and the answer fields."""
    return fact_rows(raw, "test_exam_question", "answer_id", ANSWER_FIELDS, ts_range)


def order_rows(raw: DataFrame) -> DataFrame:
    """Course orders placed at a known time by a known user, one per order: ``seq, ts, user_id``."""
    df = site_changes(raw, tables=["order_info"], types=("insert",)).select(
        "seq", "ts", F.col("data")["id"].alias("order_id"), F.col("data")["user_id"].alias("user_id")
    ).where("ts is not null and order_id is not null and user_id is not null")
    return keep_lowest_seq(df, ["order_id"], ["ts", "user_id"])


# --------------------------------------------------------------------------
# Current rows of source tables
# --------------------------------------------------------------------------


def latest_rows(raw: DataFrame, tables: list[str], types: tuple[str, ...] = UPSERT_TYPES) -> DataFrame:
    """Latest change per (table, id) by (ts, seq): ``table, id, type, data``.

    ``max_by`` is an ordinary aggregate, so it is computed partially before
    the shuffle and no key, however hot, lands whole in one task.
    """
    df = site_changes(raw, tables=tables, types=types).where(F.col("data")["id"].isNotNull())
    df = df.select("table", F.col("data")["id"].alias("id"), "seq", "ts", "type", "data")
    return df.groupBy("table", "id").agg(
        F.max_by(F.struct("type", "data"), F.struct("ts", "seq")).alias("_w")
    ).select("table", "id", "_w.type", "_w.data")


def latest_rows_with_order(raw: DataFrame, tables: list[str] | None, types: tuple[str, ...] = UPSERT_TYPES) -> DataFrame:
    """Latest change per (table, id) with its ordering: ``table, id, ts, seq, type, data``."""
    df = site_changes(raw, tables=tables, types=types).where(F.col("data")["id"].isNotNull())
    df = df.select("table", F.col("data")["id"].alias("id"), "seq", "ts", "type", "data")
    return df.groupBy("table", "id").agg(
        F.max_by(F.struct("ts", "seq", "type", "data"), F.struct("ts", "seq")).alias("_w")
    ).select("table", "id", "_w.ts", "_w.seq", "_w.type", "_w.data")


def dimension_attribute(raw: DataFrame, table: str, field: str, name: str) -> DataFrame:
    """One attribute of a dimension table: ``id, <name>`` from the latest change per id."""
    return latest_rows(raw, [table]).select("id", F.col("data")[field].alias(name))


def replay_tables(raw: DataFrame) -> DataFrame:
    """Current state of every site-database table, deletes applied: ``table, id, fields``."""
    latest = latest_rows(raw, tables=None, types=ROW_TYPES)
    return latest.where(F.col("type") != "delete").select("table", "id", F.col("data").alias("fields"))


# --------------------------------------------------------------------------
# Routing rules
# --------------------------------------------------------------------------


def rule_changes(raw_rules: DataFrame) -> DataFrame:
    """One rule row per change: ``seq, kafka_ts, op`` and the rule fields.

    Fields come from ``before`` for deletes and from ``after`` otherwise. An
    update that moves a rule to another (source_table, source_type) also
    yields a delete of the old key under the same seq.
    """
    record = parse_object(F.col("value"), RULE_CHANGE_SCHEMA)
    parsed, is_object = record["j"], record["ok"]
    df = raw_rules.select("seq", "kafka_ts", parsed.alias("_j"), is_object.alias("_ok")).where(
        F.col("_ok") & F.col("_j.op").isin("r", "c", "u", "d")
    )
    b, a = F.col("_j.before"), F.col("_j.after")
    main = df.select(
        "seq", "kafka_ts",
        F.col("_j.op").alias("op"),
        *[F.when(F.col("_j.op") == "d", b[f]).otherwise(a[f]).alias(f) for f in RULE_FIELDS],
    )
    moved = df.where(
        (F.col("_j.op") == "u")
        & b.isNotNull()
        & ~(b["source_table"].eqNullSafe(a["source_table"]) & b["source_type"].eqNullSafe(a["source_type"]))
    ).select("seq", "kafka_ts", F.lit("d").alias("op"), *[b[f].alias(f) for f in RULE_FIELDS])
    return main.unionByName(moved)


def current_rules(raw_rules: DataFrame) -> DataFrame:
    """Rules in force: latest change per (source_table, source_type), deletes removed."""
    rules = rule_changes(raw_rules)
    rest = [f for f in RULE_FIELDS if f not in ("source_table", "source_type")]
    latest = rules.groupBy("source_table", "source_type").agg(
        F.max_by(F.struct("op", "seq", *rest), F.struct("seq", F.col("op") == "d")).alias("_w")
    )
    return latest.where(F.col("_w.op") != "d").select(
        "source_table", "source_type", *[F.col(f"_w.{f}").alias(f) for f in rest], F.col("_w.seq").alias("rule_seq")
    )


def rule_column_list(sink_columns: Column) -> Column:
    """The rule's comma-separated column names, each trimmed of spaces."""
    return F.transform(F.split(sink_columns, ","), lambda c: F.trim(c))


def routing_rules(raw_rules: DataFrame, sink_type: str | None = None) -> DataFrame:
    """Rules that route changes: source type ``ALL``, optionally of one sink type.

    Columns: ``source_table, sink_table, sink_type, columns, pk_name, rule_seq``.
    """
    rules = current_rules(raw_rules).where(F.col("source_type") == ROUTED_SOURCE_TYPE)
    if sink_type is not None:
        rules = rules.where(F.col("sink_type") == sink_type)
    return rules.select(
        "source_table",
        "sink_table",
        "sink_type",
        rule_column_list(F.col("sink_columns")).alias("columns"),
        F.coalesce(F.trim("sink_pk"), F.lit("id")).alias("pk_name"),
        "rule_seq",
    )


def rule_periods(raw_rules: DataFrame) -> DataFrame:
    """When each dimension rule was in force, by arrival, and when its table was last emptied.

    A rule made anew (``r`` or ``c``) makes its table unless that exists; an
    update drops the table and makes it again. Columns: ``source_table,
    sink_table, columns, pk_name, starts, ends`` (null: still in force),
    ``emptied_at`` and ``emptied_by``, the seq of the rule change that did it.
    """
    rules = rule_changes(raw_rules).withColumn("gone", F.col("op") == "d")
    by_key = Window.partitionBy("source_table", "source_type").orderBy("seq", "gone")
    rules = rules.withColumns({
        "ends": F.lead("kafka_ts").over(by_key),
        "life": F.count_if("gone").over(by_key.rowsBetween(Window.unboundedPreceding, 0)),
    })
    so_far = Window.partitionBy("source_table", "source_type", "life").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    change = F.struct("kafka_ts", "seq")
    updated = F.last(F.when(F.col("op") == "u", change), ignorenulls=True).over(so_far)
    made = F.first(F.when(~F.col("gone"), change), ignorenulls=True).over(so_far)
    rules = rules.withColumn("emptied", F.coalesce(updated, made)).where(
        ~F.col("gone") & (F.col("source_type") == ROUTED_SOURCE_TYPE) & (F.col("sink_type") == "dim")
    )
    return rules.select(
        "source_table", "sink_table", F.array_distinct(rule_column_list(F.col("sink_columns"))).alias("columns"),
        F.coalesce(F.trim("sink_pk"), F.lit("id")).alias("pk_name"), F.col("kafka_ts").alias("starts"), "ends",
        F.col("emptied.kafka_ts").alias("emptied_at"), F.col("emptied.seq").alias("emptied_by"),
    )


def live_table_periods(raw_rules: DataFrame) -> DataFrame:
    """:func:`rule_periods` of the rules whose table, key and column names are plain identifiers."""
    return rule_periods(raw_rules).where(_identifiers_ok("pk_name"))


def route_as_arrived(changes: DataFrame, periods: DataFrame) -> DataFrame:
    """Pair each change with the dimension rule in force when it arrived; changes that met none are dropped."""
    in_force = (F.col("kafka_ts") >= F.col("starts")) & (F.col("ends").isNull() | (F.col("kafka_ts") < F.col("ends")))
    return route(changes, periods).where(in_force & F.col("pk").isNotNull())


def lost_dimension_rows(raw: DataFrame, raw_rules: DataFrame) -> DataFrame:
    """Rows that a table kept by arrival lacks, since all their changes came before it was last emptied.

    Columns: ``sink_table, pk, emptied_at, fields``, and ``emptied_by, ts,
    seq`` of the latest change to put the row back in its place.
    """
    routed = route(candidate_changes(raw), rule_periods(raw_rules).where("ends is null")).where("pk is not null")
    latest = routed.groupBy("sink_table", "pk", "emptied_at", "emptied_by").agg(
        F.max("kafka_ts").alias("last"), F.max_by(F.struct("columns", "data", "ts", "seq"), F.struct("ts", "seq")).alias("_w")
    ).where("last < emptied_at")
    fields = configured_fields(F.col("_w.columns"), F.col("_w.data")).alias("fields")
    return latest.select("sink_table", "pk", "emptied_at", fields, "emptied_by", "_w.ts", "_w.seq")


def route(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each change with its table's rule and keep only the rule's columns.

    ``pk`` is the value of the rule's key column, which need not be among the
    kept columns. Changes without a rule are dropped.
    """
    joined = candidates.join(rules, candidates["table"] == rules["source_table"])
    return joined.withColumn("pk", F.col("data")[F.col("pk_name")]).withColumn(
        "data", F.map_filter("data", lambda k, _v: F.array_contains(F.col("columns"), k))
    )


def routed_changes(raw: DataFrame, raw_rules: DataFrame, sink_type: str | None = None) -> DataFrame:
    """Routed, pruned changes, one per seq: ``seq, table, sink_table, sink_type, op_type, ts, data``."""
    routed = route(candidate_changes(raw), routing_rules(raw_rules, sink_type)).withColumnRenamed("type", "op_type")
    columns = ("table", "sink_table", "sink_type", "op_type", "ts", "data")
    return routed.groupBy("seq").agg(*[F.any_value(c).alias(c) for c in columns])


def dimension_table_specs(raw_rules: DataFrame) -> DataFrame:
    """Dimension tables that exist after all rule changes: ``sink_table, pk, columns, sink_extend``.

    Any source type counts here: a rule whose type never routes still owns
    its table. Names that are not plain identifiers are left out; see
    :func:`invalid_dimension_specs`.
    """
    rules = current_rules(raw_rules).where(F.col("sink_type") == "dim")
    specs = rules.select(
        "sink_table",
        F.coalesce(F.col("sink_pk"), F.lit("id")).alias("pk"),
        rule_column_list(F.col("sink_columns")).alias("columns"),
        "sink_extend",
        "rule_seq",
    )
    return specs.where(_identifiers_ok()).drop("rule_seq")


def invalid_dimension_specs(raw_rules: DataFrame) -> DataFrame:
    """Dimension rules whose table, key or column names are not plain identifiers."""
    rules = current_rules(raw_rules).where(F.col("sink_type") == "dim")
    specs = rules.select(
        "sink_table",
        F.coalesce(F.col("sink_pk"), F.lit("id")).alias("pk"),
        rule_column_list(F.col("sink_columns")).alias("columns"),
    )
    return specs.where(~_identifiers_ok())


def _identifiers_ok(pk: str = "pk") -> Column:
    return (
        F.coalesce(F.col("sink_table").rlike(PLAIN_IDENTIFIER), F.lit(False))
        & F.coalesce(F.trim(pk).rlike(PLAIN_IDENTIFIER), F.lit(False))
        & F.coalesce(F.forall("columns", lambda c: c.rlike(PLAIN_IDENTIFIER)), F.lit(False))
    )


def dimension_rows(raw: DataFrame, raw_rules: DataFrame) -> DataFrame:
    """Current dimension rows, one per (sink_table, pk): ``sink_table, pk, fields``.

    Every rule change applies before the data. Each routed change is keyed by
    its rule's key column; the latest change per key by (ts, seq) gives the
    row, with every configured column present (null when the change lacks it).
    """
    keyed = keyed_changes(raw, raw_rules)
    latest = keyed.groupBy("sink_table", "pk").agg(
        F.max_by(F.struct("columns", "data"), F.struct("ts", "seq")).alias("_w")
    )
    return latest.select("sink_table", "pk", configured_fields(F.col("_w.columns"), F.col("_w.data")).alias("fields"))


def keyed_changes(raw: DataFrame, raw_rules: DataFrame) -> DataFrame:
    """Changes routed to dimension tables that have a key: ``sink_table, columns, pk, ts, seq, data``, copies still in."""
    routed = route(candidate_changes(raw), routing_rules(raw_rules, "dim"))
    return routed.select("sink_table", F.array_distinct("columns").alias("columns"), "pk", "ts", "seq", "data").where("pk is not null")


def configured_fields(columns: Column, data: Column) -> Column:
    """Each configured column with its value in ``data``, null where it has none."""
    return F.map_from_arrays(columns, F.transform(columns, lambda c: data[c]))


def dimension_history(raw: DataFrame, raw_rules: DataFrame) -> DataFrame:
    """Every version of each dimension row: ``sink_table, pk, valid_from, valid_to, fields``.

    A version is valid from its change time (epoch seconds) until the next
    version of the key begins; the last one has no end. Of changes of one key
    in the same second the one with the highest seq counts. Changes without an
    integer time have no place in the history.
    """
    keyed = keyed_changes(raw, raw_rules).where("ts is not null")
    versions = keyed.groupBy("sink_table", "pk", "ts").agg(F.max_by(F.struct("columns", "data"), "seq").alias("_w"))
    following = F.lead("ts").over(Window.partitionBy("sink_table", "pk").orderBy("ts"))
    return versions.select(
        "sink_table", "pk", F.col("ts").alias("valid_from"), following.alias("valid_to"),
        configured_fields(F.col("_w.columns"), F.col("_w.data")).alias("fields"),
    )
