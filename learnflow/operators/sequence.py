"""Ordered scans per key that stay parallel when one key is huge.

Several jobs need, for each record, something about the *earlier* records of
the same key (a device, a whole feed): the previous qualifying record, or the
largest value seen so far. A window partitioned by the key alone would put a
hot key (a load-test device with a tenth of all logs) into a single task.

Instead each key's records are cut into chunks (by time bucket). Windows run
per (key, chunk), in parallel. A small summary table with one row per
(key, chunk) carries the state across chunk boundaries: a window over that
table, ordered by chunk, gives what every chunk inherits from the chunks
before it. Joining it back on (key, chunk) reuses the partitioning of the
record side, so the records are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scan_earlier(
    df: DataFrame,
    key: list[str],
    order: list[str],
    chunk: Column,
    lasts: dict[str, tuple[Column, Column]] | None = None,
    maxes: dict[str, Column] | None = None,
) -> DataFrame:
    """Add, per record, facts about the strictly earlier records of its key.

    ``lasts`` maps an output name to ``(value, condition)``: the value of the
    latest earlier record (by ``order``) that meets the condition, or null.
    ``maxes`` maps an output name to a value: the largest value among the
    earlier records, or null. Records are ordered by ``order`` within a key;
    ``chunk`` must not decrease along that order.
    """
    lasts = lasts or {}
    maxes = maxes or {}
    df = df.withColumn("_chunk", chunk)
    for name, (value, cond) in lasts.items():
        df = df.withColumn(f"_l_{name}", F.when(cond, F.struct(value.alias("v"))))
    for name, value in maxes.items():
        df = df.withColumn(f"_m_{name}", value)

    before = Window.partitionBy(*key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df
    for name in lasts:
        inner = inner.withColumn(f"_il_{name}", F.last(f"_l_{name}", ignorenulls=True).over(before))
    for name in maxes:
        inner = inner.withColumn(f"_im_{name}", F.max(f"_m_{name}").over(before))

    order_key = F.struct(*order)
    summary_aggs = [
        F.max_by(F.col(f"_l_{name}"), F.when(F.col(f"_l_{name}").isNotNull(), order_key)).alias(f"_sl_{name}")
        for name in lasts
    ] + [F.max(f"_m_{name}").alias(f"_sm_{name}") for name in maxes]
    summary = df.groupBy(*key, "_chunk").agg(*summary_aggs)
    prior = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *key,
        "_chunk",
        *[F.last(f"_sl_{name}", ignorenulls=True).over(prior).alias(f"_cl_{name}") for name in lasts],
        *[F.max(f"_sm_{name}").over(prior).alias(f"_cm_{name}") for name in maxes],
    )

    out = inner.join(carried, [*key, "_chunk"])
    for name in lasts:
        out = out.withColumn(name, F.coalesce(F.col(f"_il_{name}"), F.col(f"_cl_{name}"))["v"])
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col(f"_im_{name}"), F.col(f"_cm_{name}")))
    helper = [f"_{p}_{n}" for n in lasts for p in ("l", "il", "cl")]
    helper += [f"_{p}_{n}" for n in maxes for p in ("m", "im", "cm")]
    return out.drop(*helper, "_chunk")
