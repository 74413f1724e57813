"""App behaviour logs: validation, new-visitor repair and the six-way split.

A valid log record is a JSON object whose ``common`` object holds a
non-empty ``mid`` (the device) and whose ``ts`` is a JSON integer in epoch
milliseconds. Records are de-duplicated by their text, keeping the lowest
seq, since replays and producer retries repeat messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnflow.functions import day_of_millis, overlay, read_whole, single
from learnflow.operators.sequence import scan_earlier
from learnflow.sources.feeds import (
    LOG_SCHEMA,
    VALUE_KEY_COLUMNS,
    array_objects,
    array_texts,
    keep_lowest_seq,
    may_mention,
    once,
    parse_object,
    value_key,
)

MIN_EPOCH_MILLIS = 10**12
NOT_JSON, NO_MID, BAD_TS = "not_json", "no_mid", "bad_ts"
JSON_PARTS = ("common", "ts", "start", "page", "displays", "actions", "appVideo", "err")
# Values that count only with the right JSON type, which the text maps of the parts no longer show, and their parts.
TYPED_FIELDS = {"loading_ms": "start", "during_ms": "page", "action_ts": "actions", "search_text": "page"}
LOG_PARTS = (*JSON_PARTS, *TYPED_FIELDS)
_WHOLE_FIELDS = "start struct<loading_time: long>, page struct<during_time: long>"
# Texts that may quote one of those numbers, or give an item that is no string.
_QUOTED_NUMBER = r'"(?:loading_time|during_time|ts)"\s*:\s*"|\\u'
_BARE_ITEM = r'"item"\s*:\s*[^"\s]|\\u'
# Chunk length of the per-device ordered scans: one hour of event time.
SCAN_CHUNK_MILLIS = 3_600_000


def json_schema(columns=LOG_PARTS) -> StructType:
    """The part of the log schema that ``columns`` are read from; the device and time always are."""
    needed = {"common", "ts", *columns, *(TYPED_FIELDS[c] for c in columns if c in TYPED_FIELDS)}
    return StructType([field for field in LOG_SCHEMA if field.name in needed])


def log_parts(value: Column, parsed: str, columns=LOG_PARTS) -> list[Column]:
    """Those of the :data:`LOG_PARTS` that ``columns`` names, from a valid record's text and the name of its parsed struct.

    ``loading_ms``, ``during_ms`` and ``action_ts`` (one per action) hold JSON
    integers, ``search_text`` the item of a keyword page when it is a string;
    null otherwise. Only the few texts that may hold another type are parsed
    a second time. Elements of ``displays`` and ``actions`` that are no
    objects are null.
    """
    def part(name: str) -> Column:
        return F.col(f"{parsed}.{name}")

    def objects(name: str) -> Column:
        named = value.contains(f'"{name}"') | value.contains("\\u")
        return F.coalesce(part(name), F.when(named, array_objects(value, name)))

    doubtful = value.rlike(_QUOTED_NUMBER)

    def whole(name: str, field: str) -> Column:
        return F.when(doubtful, F.from_json(value, _WHOLE_FIELDS)[name][field]).otherwise(read_whole(part(name)[field]))

    def action_times() -> Column:
        strict = F.transform(array_texts(value, "actions"), lambda a: F.from_json(a, "ts long")["ts"])
        return F.when(doubtful, strict).otherwise(F.transform(objects("actions"), lambda a: read_whole(a["ts"])))

    def search_text() -> Column:
        item_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.page.item", "variant"))
        is_text = F.when(value.rlike(_BARE_ITEM), F.coalesce(item_type == "STRING", F.lit(True))).otherwise(True)
        return F.when(part("page")["item_type"] == "keyword", F.when(is_text, part("page")["item"]))

    readers = {
        "displays": lambda: objects("displays"),
        "actions": lambda: objects("actions"),
        "loading_ms": lambda: whole("start", "loading_time"),
        "during_ms": lambda: whole("page", "during_time"),
        "action_ts": action_times,
        "search_text": search_text,
    }
    return [readers.get(c, lambda c=c: part(c))().alias(c) for c in LOG_PARTS if c in columns]


def parse_log_records(raw: DataFrame, keep_value: bool = False, columns=LOG_PARTS) -> DataFrame:
    """Every feed record with its parsed parts and the first reason it is invalid.

    Columns: ``seq, kafka_ts, _vk*, reason, mid`` and those log parts that
    ``columns`` names (and the raw ``value`` when asked); nothing else is
    parsed. ``reason`` is null for valid records, else ``not_json``,
    ``no_mid`` or ``bad_ts``.
    """
    kept = ["value"] if keep_value else []
    parsed = once(parse_object(F.col("value"), json_schema(columns)), "_p")
    df = raw.select("seq", "kafka_ts", "value", *value_key("value"), parsed)
    df = df.select("seq", "kafka_ts", "value", *VALUE_KEY_COLUMNS, F.col("_p.j").alias("_j"), F.col("_p.ok").alias("_ok"))
    mid = F.col("_j.common")["mid"]
    ts = F.col("_j.ts")
    reason = (
        F.when(~F.col("_ok"), F.lit(NOT_JSON))
        .when(mid.isNull() | (mid == ""), F.lit(NO_MID))
        .when(ts.isNull() | (ts < MIN_EPOCH_MILLIS), F.lit(BAD_TS))
    )
    return df.select(
        "seq", "kafka_ts", *kept, *VALUE_KEY_COLUMNS, reason.alias("reason"), mid.alias("mid"),
        *log_parts(F.col("value"), "_j", columns),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid records, one per seq, with the first reason: ``seq, reason, kafka_ts``."""
    bad = parse_log_records(raw, columns=()).where(F.col("reason").isNotNull())
    return bad.groupBy("seq").agg(F.any_value("reason").alias("reason"), F.any_value("kafka_ts").alias("kafka_ts"))


def log_records(raw: DataFrame, columns: list[str], mentions: tuple[str, ...] | None = None) -> DataFrame:
    """Valid records, identical texts once (lowest seq), with ``seq`` and ``columns``.

    Only the requested columns travel through the de-duplicating shuffle. A
    table of records already validated and de-duplicated by
    :func:`learnflow.plans.ods.run_ods` (no ``value`` column) is only projected.
    ``mentions`` names words one of which a record must hold for the caller
    to use it (e.g. ``appVideo``); other records are skipped before parsing.
    """
    valid = valid_records(raw, columns, mentions)
    return keep_lowest_seq(valid, VALUE_KEY_COLUMNS, ["seq", *columns]) if "value" in raw.columns else valid


def valid_records(raw: DataFrame, columns: list[str], mentions: tuple[str, ...] | None = None) -> DataFrame:
    """:func:`log_records` with copies still in, for jobs that copies can't change: it shuffles nothing."""
    if "value" not in raw.columns:
        return raw.select("seq", *columns)
    if mentions:
        raw = raw.where(may_mention(mentions))
    return parse_log_records(raw, columns=columns).where(F.col("reason").isNull())


def no_start(df: DataFrame) -> DataFrame:
    """Records that are not start records (start records feed only the start output)."""
    return df.where(F.col("start").isNull())


def _ts_map(ts: Column) -> Column:
    return single("ts", ts)


# --------------------------------------------------------------------------
# The six outputs
# --------------------------------------------------------------------------


def start_output(records: DataFrame) -> DataFrame:
    """Start records: ``seq, mid, ts, fields`` with common, then ts, then start."""
    df = records.where(F.col("start").isNotNull())
    return df.select("seq", "mid", "ts", overlay(F.col("common"), _ts_map(F.col("ts")), F.col("start")).alias("fields"))


def start_output_compat(records: DataFrame) -> DataFrame:
    """As-coded start output: the start payload alone."""
    return records.where(F.col("start").isNotNull()).select("seq", F.col("start").alias("fields"))


def page_output(records: DataFrame) -> DataFrame:
    """Page records: ``seq, mid, ts, fields`` with common, then ts, then page."""
    df = no_start(records).where(F.col("page").isNotNull())
    return df.select("seq", "mid", "ts", overlay(F.col("common"), _ts_map(F.col("ts")), F.col("page")).alias("fields"))


def page_output_compat(records: DataFrame) -> DataFrame:
    """As-coded page output: common and ts, without the page payload."""
    df = no_start(records).where(F.col("page").isNotNull())
    return df.select("seq", "mid", overlay(F.col("common"), _ts_map(F.col("ts"))).alias("fields"))


def display_output(records: DataFrame) -> DataFrame:
    """One row per displayed item: ``seq, pos, mid, ts, fields`` (item, then ts, then common)."""
    df = no_start(records).select("seq", "mid", "ts", "common", F.posexplode("displays").alias("pos", "item"))
    df = df.where("item is not null")
    return df.select(
        "seq", "pos", "mid", "ts", overlay(F.col("item"), _ts_map(F.col("ts")), F.col("common")).alias("fields")
    )


def _fold(items: Column) -> Column:
    """All maps of an array merged in order, later items winning."""
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(items, empty, lambda acc, x: overlay(acc, x))


def display_output_compat(records: DataFrame) -> DataFrame:
    """As-coded display output: all items folded into one row per record."""
    df = no_start(records).where(F.col("displays").isNotNull())
    return df.select(
        "seq", "mid", "ts", overlay(_fold(F.col("displays")), _ts_map(F.col("ts")), F.col("common")).alias("fields")
    )


def action_output(records: DataFrame) -> DataFrame:
    """One row per action: ``seq, pos, mid, ts, log_ts, fields``; ts is the action's own when it has one."""
    df = no_start(records).select("seq", "mid", F.col("ts").alias("log_ts"), "common", "action_ts",
                                  F.posexplode("actions").alias("pos", "action"))
    df = df.where("action is not null").withColumn("ts", F.coalesce(F.get("action_ts", F.col("pos")), F.col("log_ts")))
    return df.select(
        "seq", "pos", "mid", "ts", "log_ts", overlay(F.col("action"), _ts_map(F.col("ts")), F.col("common")).alias("fields")
    )


def action_output_compat(records: DataFrame) -> DataFrame:
    """As-coded action output: all actions folded into one row, no log ts added."""
    df = no_start(records).where(F.col("actions").isNotNull())
    return df.select("seq", "mid", overlay(_fold(F.col("actions")), F.col("common")).alias("fields"))


def video_output(records: DataFrame) -> DataFrame:
    """Video heartbeats: ``seq, mid, ts, fields`` with common, then ts, then appVideo."""
    df = no_start(records).where(F.col("appVideo").isNotNull())
    return df.select(
        "seq", "mid", "ts", overlay(F.col("common"), _ts_map(F.col("ts")), F.col("appVideo")).alias("fields")
    )


def error_output(records: DataFrame) -> DataFrame:
    """Error records of non-start logs: ``seq, mid, ts, common, err``."""
    df = no_start(records).where(F.col("err").isNotNull())
    return df.select("seq", "mid", "ts", "common", "err")


# --------------------------------------------------------------------------
# New-visitor repair
# --------------------------------------------------------------------------


def _flag_mark(df: DataFrame) -> DataFrame:
    """Add ``is_new_sent``, ``day`` and ``mark``: the day for '1', the day before for '0'."""
    sent = F.col("common")["is_new"]
    day = day_of_millis("ts")
    mark = F.when(sent == "1", day).when(sent == "0", F.date_sub(day, 1))
    return df.withColumn("is_new_sent", sent).withColumn("day", day).withColumn("mark", mark)


def _repaired(sent: Column, day: Column, reference_mark: Column) -> Column:
    return (
        F.when(sent == "1", F.when(reference_mark == day, F.lit("1")).otherwise(F.lit("0")))
        .when(sent == "0", F.lit("0"))
        .otherwise(sent)
    )


def first_dates(raw: DataFrame) -> DataFrame:
    """``mid, first_mark``: the date fixed by the first flagged record of each device.

    Repeated texts share their time and flag and so change nothing here: they
    are left in, which saves the shuffle that removes them.
    """
    valid = parse_log_records(raw, columns=("common", "ts")).where(F.col("reason").isNull()) if "value" in raw.columns else raw
    flagged = _flag_mark(valid.select("seq", "mid", "ts", "common")).where(F.col("mark").isNotNull())
    return flagged.groupBy("mid").agg(F.min_by("mark", F.struct("ts", "seq")).alias("first_mark"))


def repair_new_visitors(records: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Correct ``is_new`` so that only the device's first day counts as new.

    The first flagged record of a device fixes its first date. That is an
    aggregate per device (``min_by``), partial before the shuffle, and joined
    back; adaptive execution broadcasts it when small and splits a hot
    device's partition otherwise. ``first`` gives the :func:`first_dates` of
    the feed; without it they are taken from ``records``.
    """
    df = _flag_mark(records)
    out = df.join(first_dates(records) if first is None else first, "mid", "left")
    return out.withColumn("is_new", _repaired(F.col("is_new_sent"), F.col("day"), F.col("first_mark")))


def repair_new_visitors_compat(records: DataFrame, chunk_millis: int = SCAN_CHUNK_MILLIS) -> DataFrame:
    """As-coded repair: compare with the previous flagged record of the device."""
    df = _flag_mark(records)
    df = scan_earlier(
        df,
        key=["mid"],
        order=["ts", "seq"],
        chunk=F.floor(F.col("ts") / chunk_millis),
        lasts={"prev_mark": (F.col("mark"), F.col("mark").isNotNull())},
    )
    return df.withColumn("is_new", _repaired(F.col("is_new_sent"), F.col("day"), F.col("prev_mark")))


# --------------------------------------------------------------------------
# The whole split
# --------------------------------------------------------------------------

SPLIT_OUTPUTS = ("start", "page", "display", "action", "video", "error")


def with_repaired_flag(records: DataFrame) -> DataFrame:
    """Put the repaired ``is_new`` back into ``common`` (records from :func:`repair_new_visitors`)."""
    return records.withColumn(
        "common",
        F.when(F.col("common").isNotNull(), overlay(F.col("common"), single("is_new", F.col("is_new")))),
    )


def split_outputs(records: DataFrame) -> dict[str, DataFrame]:
    """The six outputs of validated (and repaired) log records."""
    return {
        "start": start_output(records),
        "page": page_output(records),
        "display": display_output(records),
        "action": action_output(records),
        "video": video_output(records),
        "error": error_output(records),
    }


def tagged_split(records: DataFrame) -> DataFrame:
    """All six outputs of validated records as one table: ``output, seq, pos, mid, ts, fields``.

    One pass: each record builds the array of its output rows (a start row;
    or a page, video and error row and one row per display and action), and
    a single ``explode`` turns them into rows (items that are no objects give none), so the records are read,
    parsed and repaired once for all six outputs. Error rows carry common,
    then ts, then the error payload in ``fields``; ``pos`` is the item
    position for displays and actions, else null; ``ts`` is an action's own
    time when it has one.
    """
    ts = F.col("ts")
    common = F.col("common")
    none = F.lit(None).cast("int")

    def row(name, pos, at, fields):
        return F.struct(F.lit(name).alias("output"), pos.alias("pos"), at.alias("ts"), fields.alias("fields"))

    def one(cond, name, fields):
        return F.when(cond, F.array(row(name, none, ts, fields)))

    not_start = F.col("start").isNull()
    displays = F.transform(
        F.coalesce(F.col("displays"), F.array().cast("array<map<string,string>>")),
        lambda d, i: F.when(d.isNotNull(), row("display", i, ts, overlay(d, _ts_map(ts), common))),
    )

    def action_row(a, i):
        at = F.coalesce(F.get("action_ts", i), ts)
        return F.when(a.isNotNull(), row("action", i, at, overlay(a, _ts_map(at), common)))

    actions = F.transform(F.coalesce(F.col("actions"), F.array().cast("array<map<string,string>>")), action_row)
    parts = [
        one(~not_start, "start", overlay(common, _ts_map(ts), F.col("start"))),
        one(not_start & F.col("page").isNotNull(), "page", overlay(common, _ts_map(ts), F.col("page"))),
        F.when(not_start, displays),
        F.when(not_start, actions),
        one(not_start & F.col("appVideo").isNotNull(), "video", overlay(common, _ts_map(ts), F.col("appVideo"))),
        one(not_start & F.col("err").isNotNull(), "error", overlay(common, _ts_map(ts), F.col("err"))),
    ]
    rows = F.filter(F.flatten(F.filter(F.array(*parts), lambda x: x.isNotNull())), lambda x: x.isNotNull())
    out = records.select("seq", "mid", F.explode(rows).alias("r"))
    return out.select(F.col("r.output").alias("output"), "seq", F.col("r.pos").alias("pos"), "mid",
                      F.col("r.ts").alias("ts"), F.col("r.fields").alias("fields"))


def split_counts(records: DataFrame) -> DataFrame:
    """Rows that the log split must write: ``day, output, row_count, records``.

    A start record gives one start row and nothing else; other records give a
    row for each part they have and for each displayed item and action.
    ``records`` counts the log records behind the rows.
    """
    def rows(output: str, n: Column, of_start: bool = False) -> Column:
        applies = F.col("start").isNotNull() if of_start else F.col("start").isNull()
        return F.struct(F.lit(output).alias("output"), F.when(applies, n).otherwise(0).cast("long").alias("n"))

    def items(column: str) -> Column:
        return F.coalesce(F.size(F.filter(column, lambda x: x.isNotNull())), F.lit(0))

    parts = F.array(
        rows("start", F.lit(1), of_start=True),
        *[rows(output, F.col(c).isNotNull().cast("int")) for output, c in (("page", "page"), ("video", "appVideo"), ("error", "err"))],
        rows("display", items("displays")), rows("action", items("actions")),
    )
    counted = records.select(day_of_millis("ts").alias("day"), F.inline(parts)).where("n > 0")
    return counted.groupBy("day", "output").agg(F.sum("n").alias("row_count"), F.count("*").alias("records"))
