"""Mix sources of a corpus to target weights, with a limit on repetition.

Targets come from capped water-filling: sources share a budget by weight, a
source that would repeat more than ``max_epochs`` times stops there, and what
it leaves over goes to the others by weight until none is above its limit.
Documents are then taken whole: as many full passes as fit, and for the rest a
seeded selection whose size comes as close to the target as whole documents
allow. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.llm.common import materialise

WORD = r"[^\x20\x09-\x0D]+"
# Slices of each source's seeded order; only the slice in which the target falls is ordered row by row.
SLICES = 4096


def word_count(text: str) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources (source, weight, source_size)``.

    The targets add up to ``share`` times all sizes, or to what the limits
    allow if that is less. Sources reach their limit in the order of limit by
    weight, so running sums in that order give the final water level directly.
    Expects one row per source, a table that fits one task.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        sources.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("used", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("used")) / F.col("open_weight"))
    )
    # Levels rise along the order until the first source that stays below its limit, and fall after it.
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return filled.withColumn("target", target).select(*sources.columns, "target")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``(id, size, source, source_size, target, copies)`` for every row of ``docs``.

    ``weights`` go to the sources in code-point order, null last, and repeat.
    ``copies`` says how often the mix takes the row: the whole passes over its
    source, plus one if the seeded selection for the last, partial pass has
    it. Sizes count words; a row without words costs nothing and follows its
    place in the seeded order. An empty table gives no rows.
    """
    place = F.pmod(F.xxhash64(F.col(id_col), F.col(source_col), F.lit(seed)), F.lit(1 << 40))
    rows = materialise(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), place.alias("place")
        )
    ).withColumn("slice", F.shiftright("place", 40 - (SLICES.bit_length() - 1)))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))

    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")).withColumn("weight", weight)
    targets = water_fill(sources, share, max_epochs).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    ).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(so_far), F.lit(0)))
    plan = plan.withColumnRenamed("source", "of").withColumnRenamed("slice", "in_slice").join(
        targets, F.col("of").eqNullSafe(F.col("source"))
    ).drop("source")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in_slice")))

    cut = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("slice_size") > F.col("rest"))
    columns = ["id", "size", "source", "source_size", "target"]
    outside = joined.where(~cut).select(
        *columns, (F.col("passes") + (F.col("before") + F.col("slice_size") <= F.col("rest")).cast("int")).alias("copies")
    )
    # In the slice where the target falls, a document is taken while at least half of it fits.
    in_order = Window.partitionBy("source", "slice").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    inside = joined.where(cut).withColumn("ahead", ahead).select(
        *columns, (F.col("passes") + (F.col("ahead") + F.col("size") / 2 <= F.col("rest")).cast("int")).alias("copies")
    )
    return outside.unionByName(inside)


def take_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`mix` says, or not at all.

    Rows that share an id follow the first decision for that id. Rows without
    an id are taken once.
    """
    taken = mix(docs, id_col=id_col, **options).where("id is not null")
    taken = taken.groupBy(F.col("id").alias("_mix_id")).agg(F.min("copies").alias("_mix_copies"))
    rows = docs.join(taken, docs[id_col] == taken["_mix_id"], "left")
    times = F.array_repeat(F.lit(1), F.coalesce("_mix_copies", F.lit(1)))
    return rows.withColumn("_mix_copy", F.explode(times)).select(*[docs[c] for c in docs.columns])
