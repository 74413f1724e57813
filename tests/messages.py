"""Feed rows made from message texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def feed(spark, values) -> DataFrame:
    """A feed DataFrame from message texts; seq is the position, arrival one second apart."""
    base = dt.datetime(2025, 9, 1)
    rows = [(i, 0, base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, src_partition int, kafka_ts timestamp, value string")
