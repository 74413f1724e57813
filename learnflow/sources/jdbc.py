"""Reading a relational table or query over JDBC."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def camel_case(name: str) -> str:
    """``user_id`` → ``userId``."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def with_camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename snake-case columns to camel case."""
    return df.toDF(*[camel_case(c) for c in df.columns])


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    to_camel: bool = False,
) -> DataFrame:
    """Run a query over JDBC, read in parallel ranges of ``partition_column`` when given.

    Filters applied to the result are pushed into the database by the JDBC
    source. Needs the database's JDBC driver on the cluster's class path.
    """
    if not re.match(r"^\s*select\b", query, re.IGNORECASE):
        raise ValueError("only SELECT queries are read")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    df = reader.load()
    return with_camel_case_columns(df) if to_camel else df
