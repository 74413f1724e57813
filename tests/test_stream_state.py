"""Stream state: how it is dealt over partitions and entries."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import Row
from pyspark.sql import functions as F

from learnflow.streaming import jobs, state


def test_one_device_is_split_by_several_tasks(spark):
    """The repair leaves a device's records in one partition; the split spreads them again."""
    log = '{"common":{"mid":"load-test"},"ts":1756684800000,"page":{"page_id":"home"}}'
    records = spark.range(200).coalesce(1).select(F.col("id").alias("seq"), F.lit("0").alias("is_new"), F.lit(log).alias("value"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = jobs.split_stream(records).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 200


class Entry:
    """A value state that counts its calls."""

    def __init__(self):
        self.value, self.calls = None, 0

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def run(processor, entry, records, watermark=0):
    processor.init(SimpleNamespace(getValueState=lambda name, schema: entry, registerTimer=lambda at: None))
    times = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark)
    return [tuple(r) for r in processor.handleInputRows((0,), iter(records), times)]


def test_devices_share_state_calls_and_keep_their_own_memory():
    log = Row("share", "event_time", "mid", "seq", "ts", "is_new_sent", "value")
    day = state.MILLIS_PER_DAY
    entry = Entry()
    first = run(state.Repair(), entry, [log(0, None, f"m{i}", i, 5 * day, "1" if i % 2 else "0", None) for i in range(100)])
    assert {r[0]: r[4] for r in first} == {f"m{i}": str(i % 2) for i in range(100)}
    assert entry.calls == 2
    later = run(state.Repair(), entry, [log(0, None, f"m{i}", 100 + i, 4 * day if i == 1 else 5 * day, "1", None) for i in range(100)])
    assert {r[0]: r[4] for r in later} == {f"m{i}": str(int(i % 2 and i != 1)) for i in range(100)}
    assert entry.calls == 3
