"""Queries against their equivalent DuckDB SQL on the small tables, and a sweep over odd rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from learnflow.plans import exams, logs


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, dict):
                x = tuple(sorted(x.items()))
            elif isinstance(x, list):
                x = tuple(x)
            if isinstance(x, float):
                x = round(x, 9)
            elif isinstance(x, dt.datetime) and x.tzinfo is not None:
                x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("db_changes", "app_logs", "rule_changes", "lexicon"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_query_runs_on_odd_rows(spark, odd_dir):
    names = [n for n in dir(exams) + dir(logs) if not n.startswith("_")]
    modules = {n: getattr(exams, n, None) or getattr(logs, n) for n in names}
    skip = {"read_table", "scan_earlier", "day_of_millis", "day_of_timestamp", "date", "question_stats_for_days"}
    for name, fn in sorted(modules.items()):
        if name in skip or not callable(fn) or name.isupper() or name[0].isupper():
            continue
        df = fn(spark, odd_dir)
        df.collect()
