"""Source tables kept by merges (all messages are made up for the tests)."""

from __future__ import annotations

import json
import random

from learnflow.operators import changes as ch
from learnflow.sinks import keyed


def change(table, kind, ts, **data):
    return json.dumps({"database": "edu", "table": table, "type": kind, "ts": ts, "data": data})


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    rows = "table string, id string, ts long, seq long, type string, data map<string,string>"
    first = [("t", str(i), 1, i, "insert", {"id": str(i)}) for i in range(50)]
    out = str(tmp_path)
    keyed.merge(spark.createDataFrame(first, rows), out, 0, buckets=8)
    later = spark.createDataFrame([("t", "7", 2, 90, "delete", {"id": "7"})], rows)
    for _ in range(2):  # The second time changes nothing.
        keyed.merge(later, out, 1, buckets=8)
    places = [r.merge for r in keyed._places(spark, out).collect()]
    assert sorted(places) == [0] * 7 + [1]
    keyed.merge(spark.createDataFrame([("t", "7", 1, 95, "update", {"id": "7"})], rows), out, 2, buckets=8)
    assert {r.id for r in keyed.current(spark, out).collect()} == {str(i) for i in range(50)} - {"7"}
