"""Raw feeds and their JSON payloads.

Every feed table (or topic) has the columns ``seq, src_partition, kafka_ts,
value``: one JSON message per record plus its position. This module reads
them and turns the message text into typed columns with one ``from_json``
per record. A record counts as a JSON object when Spark's permissive JSON
reader accepts it as an object. When a field has an unexpected type (a
quoted number for ``ts``, say) the reader still returns the other fields but
flags the record, so such records are re-checked with a schema-free probe.
That second parse runs only for the flagged few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_COLUMNS = ("seq", "src_partition", "kafka_ts", "value")

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
_PROBE = T.StructType([T.StructField("_probe", T.StringType())])
# Outside strings such a number follows a colon, comma or bracket.
_MAY_HOLD_DECIMAL = r"[:,\[]\s*-?[0-9]+[.eE]"
# Text up to a number with a fraction or exponent, outside strings, and that number.
_DECIMAL = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE0-9]))*+)'
    r'(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
)

TEXT = T.StringType()
TEXT_MAP = T.MapType(T.StringType(), T.StringType())

# Row-change message of the site database (binlog style).
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("database", TEXT),
        T.StructField("table", TEXT),
        T.StructField("type", TEXT),
        T.StructField("ts", T.LongType()),
        T.StructField("data", TEXT_MAP),
        T.StructField("old", TEXT_MAP),
    ]
)

RULE_FIELDS = (
    "source_table",
    "source_type",
    "sink_table",
    "sink_type",
    "sink_columns",
    "sink_pk",
    "sink_extend",
)
_RULE = T.StructType([T.StructField(f, TEXT) for f in RULE_FIELDS])
# Change-capture envelope of the routing-rule table.
RULE_CHANGE_SCHEMA = T.StructType(
    [T.StructField("op", TEXT), T.StructField("before", _RULE), T.StructField("after", _RULE)]
)

# App behaviour log. Nested objects are read as maps because their keys are
# open-ended; ``ts`` must be a JSON integer.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("common", TEXT_MAP),
        T.StructField("ts", T.LongType()),
        T.StructField("start", TEXT_MAP),
        T.StructField("page", TEXT_MAP),
        T.StructField("displays", T.ArrayType(TEXT_MAP)),
        T.StructField("actions", T.ArrayType(TEXT_MAP)),
        T.StructField("appVideo", TEXT_MAP),
        T.StructField("err", TEXT_MAP),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _wrapped(element: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("r", T.ArrayType(element)), T.StructField(_CORRUPT, TEXT)])


def parse_object(value: Column, schema: T.StructType) -> Column:
    """Parse JSON text against ``schema``.

    Gives a struct of ``j``, the parsed struct (fields of the wrong type are
    null), and ``ok``, whether the text is a JSON object at all. White space
    around it is allowed, anything else is not: the reader stops after the
    first value it finds, so the text is read as the only element of an array,
    where trailing text or a second object shows. Decimal numbers are quoted
    first, since the reader would round or reformat them. The text and the
    parsed result are bound by ``transform``, so each is computed once though
    several expressions read them.
    """
    text = F.concat(F.lit('{"r":['), _exact_numbers(value), F.lit("]}"))

    def checked(parsed: Column, text: Column) -> Column:
        first = F.get(parsed["r"], F.lit(0))
        probe = F.from_json(text, _wrapped(_PROBE), _JSON_OPTIONS)
        is_object = (F.size(parsed["r"]) == 1) & first.isNotNull() & (
            parsed[_CORRUPT].isNull() | ((F.size(probe["r"]) == 1) & probe[_CORRUPT].isNull())
        )
        return F.struct(first.alias("j"), F.coalesce(is_object, F.lit(False)).alias("ok"))

    def read(text: Column) -> Column:
        return _bind(F.from_json(text, _wrapped(schema), _JSON_OPTIONS), lambda parsed: checked(parsed, text))

    return _bind(text, read)


def _exact_numbers(value: Column) -> Column:
    """JSON text with its decimal numbers quoted."""
    return F.when(value.rlike(_MAY_HOLD_DECIMAL), F.regexp_replace(value, _DECIMAL, '$1"$2"')).otherwise(value)


def array_texts(value: Column, part: str) -> Column:
    """The elements of the array ``part`` of a JSON object, as JSON text; strings without their quotes."""
    schema = T.StructType([T.StructField(part, T.ArrayType(TEXT))])
    return F.from_json(_exact_numbers(value), schema, _JSON_OPTIONS)[part]


def array_objects(value: Column, part: str) -> Column:
    """The objects in the array ``part`` of a JSON object as text maps, null in the place of other elements.

    One number or string in an array of objects makes the reader give up the
    whole array; here each element is read by itself.
    """
    kinds = F.transform(F.try_variant_get(F.try_parse_json(value), f"$.{part}", "array<variant>"), F.schema_of_variant)

    def read(text: Column, kind: Column) -> Column:
        return F.when(F.coalesce(kind.startswith("OBJECT"), F.lit(True)), F.from_json(text, TEXT_MAP))

    return F.zip_with(array_texts(value, part), F.coalesce(kinds, F.array().cast("array<string>")), read)


def _bind(column: Column, use) -> Column:
    """``use(column)`` with ``column`` computed once."""
    return F.get(F.transform(F.array(column), lambda x: use(x)), F.lit(0))


def once(column: Column, name: str) -> Column:
    """``column`` computed once per row: filters above read the result and don't get a copy of the expression."""
    return F.explode(F.array(column)).alias(name)


def value_key(value: Column | str = "value") -> list[Column]:
    """Grouping key that identifies a message text.

    Two independent 64-bit hashes plus the length: identical texts always
    share the key, and different texts collide with negligible probability
    (about 2^-128 per pair). Grouping on the key instead of the text keeps
    multi-kilobyte messages out of the shuffle.
    """
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.xxhash64(v).alias("_vk1"),
        F.xxhash64(F.lit("value-key"), v).alias("_vk2"),
        F.length(v).alias("_vk3"),
    ]


VALUE_KEY_COLUMNS = ["_vk1", "_vk2", "_vk3"]


def keep_lowest_seq(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the ``columns`` of the row with the lowest seq.

    Used for feeds where replays and producer retries repeat a message. The
    aggregate is partial on the map side, so repeats that sit close together
    are folded before the shuffle.
    """
    payload = [c for c in columns if c != "seq"]
    agg = [F.min("seq").alias("seq")]
    if payload:
        agg.append(F.min_by(F.struct(*payload), F.col("seq")).alias("_row"))
    out = df.groupBy(*keys).agg(*agg)
    return out.select("seq", *[F.col(f"_row.{c}").alias(c) for c in payload])


def may_mention(words) -> Column:
    """A cheap necessary condition for a message to hold any of ``words`` as JSON text.

    A JSON text can spell a word without its literal characters only with
    ``\\u`` escapes, so a value that contains neither a word nor an escape
    cannot parse to it. Filtering on this before ``from_json`` skips parsing
    most records of a feed without dropping any that could match.
    """
    value = F.col("value")
    cond = value.contains("\\u")
    for w in words:
        cond = cond | value.contains(w)
    return cond
