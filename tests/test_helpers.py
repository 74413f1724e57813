"""Column helpers, the keyed-changelog read-back and column renaming."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnflow.functions.columns import (
    day_to_epoch_millis,
    format_datetime,
    format_day,
    overlay,
    read_decimal,
    read_whole,
)
from learnflow.sources.jdbc import camel_case, with_camel_case_columns


def test_time_text_round_trip(spark):
    df = spark.createDataFrame([(1756684799999,), (1756684800000,), (0,)], "ms long")
    rows = df.select(format_day("ms").alias("d"), format_datetime("ms").alias("t")).collect()
    assert [(r.d, r.t) for r in rows] == [
        ("2025-08-31", "2025-08-31 23:59:59"), ("2025-09-01", "2025-09-01 00:00:00"), ("1970-01-01", "1970-01-01 00:00:00")
    ]
    days = spark.createDataFrame([("2025-09-01",), ("2025-9-1",), ("N/A",), (None,)], "d string")
    assert [r.ms for r in days.select(day_to_epoch_millis("d").alias("ms")).collect()] == [1756684800000, None, None, None]


def test_number_reading(spark):
    df = spark.createDataFrame([(" 81.5 ",), ("1e2",), ("N/A",), ("",), ("NaN",), ("-3",), ("7.0",)], "t string")
    rows = df.select(read_decimal("t").alias("d"), read_whole("t").alias("w")).collect()
    assert [r.d for r in rows] == [81.5, 100.0, None, None, None, -3.0, 7.0]
    assert [r.w for r in rows] == [None, None, None, None, None, -3, None]


def test_overlay_later_keys_win(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"}, {"b": "3"}, None)], "x map<string,string>, y map<string,string>, z map<string,string>")
    assert df.select(overlay(F.col("x"), F.col("y"), F.col("z")).alias("m")).first().m == {"a": "1", "b": "3"}


def test_camel_case(spark):
    assert camel_case("user_id") == "userId" and camel_case("id") == "id" and camel_case("sink_pk_name") == "sinkPkName"
    df = spark.createDataFrame([(1, "x")], "source_table int, sink_columns string")
    assert with_camel_case_columns(df).columns == ["sourceTable", "sinkColumns"]
