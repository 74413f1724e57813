"""Dimension tables kept by arrival, with rules that change halfway (all messages are made up for the tests)."""

from __future__ import annotations

import json

from messages import feed

from learnflow.operators import changes as ch


def change(i, name, ts):
    return json.dumps({"database": "edu", "table": "course_info", "type": "insert", "ts": ts, "data": {"id": i, "name": name, "price": 9}})


def rule(op, columns):
    body = {"source_table": "course_info", "source_type": "ALL", "sink_table": "dim_course", "sink_type": "dim", "sink_columns": columns}
    return json.dumps({"op": op, "before": body if op == "d" else None, "after": None if op == "d" else body})


def test_rule_deleted_and_made_again(spark):
    rules = feed(spark, [rule("r", "id"), rule("r", "id"), rule("d", "id"), rule("c", "id,name"), rule("c", "name")])
    found = sorted((r.starts.second, r.ends and r.ends.second, r.emptied_by) for r in ch.rule_periods(rules).collect())
    assert found == [(0, 1, 0), (1, 2, 0), (3, 4, 3), (4, None, 3)]
