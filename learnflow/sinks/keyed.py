"""Current rows of many source tables, kept by merges that rewrite only what they change.

The rows of each table are dealt into buckets by key. A merge reads the buckets
that its changes fall into, keeps the newest change of every key, and writes
these buckets anew to ``merge=<number>/table=<name>/bucket=<bucket>``. The small
table ``places=<number>``, written last, tells which merge holds each bucket now.
Older files are never touched, so readers go on undisturbed, and a merge that
failed or is repeated changes nothing twice.

A deleted row stays as a mark without data: an older change of it that arrives
late can't bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.sinks.changelog import complete, newest
from learnflow.sinks.files import write_batch

#: Enough for one bucket of the largest table to be merged by one task. A table keeps the number it began with.
BUCKETS = 64
BUCKET = ["table", "bucket"]
ROWS = "id string, ts long, seq long, type string, data map<string,string>, merge long, table string, bucket int"
PLACES = "table string, bucket int, merge long"


def _places(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The merge that holds each bucket, after all merges or those ``before`` one."""
    found = {n: folder for n, folder in complete(spark, path, "places").items() if before is None or n < before}
    return spark.read.schema(PLACES).parquet(found[max(found)]) if found else spark.createDataFrame([], PLACES)


def _stored(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The rows of some buckets; no other files are opened."""
    wanted = places.collect()  # At most one row for each table and bucket.
    if not wanted:
        return spark.createDataFrame([], ROWS)
    folders = [f"{path}/merge={n}" for n in sorted({r.merge for r in wanted})]
    rows = spark.read.schema(ROWS).option("basePath", path).parquet(*folders)
    return rows.where(F.concat_ws("/", "merge", "bucket", "table").isin([f"{r.merge}/{r.bucket}/{r.table}" for r in wanted]))


def next_merge(spark: SparkSession, path: str) -> int:
    """A number above those of all merges so far."""
    return max(complete(spark, path, "places"), default=-1) + 1


def merge(changes: DataFrame, path: str, number: int, buckets: int = BUCKETS) -> None:
    """Merge ``table, id, ts, seq, type, data`` into the tables below ``path``; the highest (ts, seq) of a key wins.

    Changes that name no table have no place and are left out.
    """
    spark = changes.sparkSession
    if number in complete(spark, path, "places"):
        return
    data = F.when(F.col("type") != "delete", F.col("data"))
    changes = changes.where("table <> ''").withColumns(
        {"data": data, "merge": F.lit(number).cast("long"), "bucket": F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")}
    ).persist()
    touched, before = changes.select(*BUCKET).distinct(), _places(spark, path, number)
    rows = _stored(spark, path, before.join(touched, BUCKET, "left_semi")).unionByName(changes).drop("merge")
    # Each bucket meets in one task, which finds the newest rows and writes one file.
    write_batch(newest(rows.repartition(*BUCKET), [*BUCKET, "id"], ["ts", "seq"]), f"{path}/merge={number}", BUCKET)
    places = before.join(touched, BUCKET, "left_anti").unionByName(touched.withColumn("merge", F.lit(number).cast("long")))
    write_batch(places.coalesce(1), f"{path}/places={number}")
    changes.unpersist()


def current(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of all tables: ``table, id, fields``."""
    rows = _stored(spark, path, _places(spark, path)).where("type <> 'delete'")
    return rows.select("table", "id", F.col("data").alias("fields"))


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Current rows of one table as ``row_key`` and a text column for every field that they have."""
    rows = _stored(spark, path, _places(spark, path).where(F.col("table") == name)).where("type <> 'delete'")
    fields = sorted(r[0] for r in rows.select(F.explode(F.map_keys("data"))).distinct().collect())  # The table's columns.
    return rows.select(F.col("id").alias("row_key"), *[F.col("data")[f].alias(f) for f in fields])
