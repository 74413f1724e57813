"""Change-feed operators on small hand-made feeds (all values are made up for the tests)."""

from __future__ import annotations

import json

from messages import feed

from learnflow.operators import changes as ch
from learnflow.operators import exams as ex

DAY1 = 1756684800  # 2025-09-01 00:00:00 UTC
DAY2 = DAY1 + 86400


def change(table, type_, ts, data, database="edu"):
    return json.dumps({"database": database, "table": table, "type": type_, "ts": ts, "data": data})


def exam(i, user, paper, score, duration, ts):
    return change("test_exam", "insert", ts, {"id": i, "user_id": user, "paper_id": paper, "score": score,
                                               "duration_sec": duration, "submit_time": "2025-09-01 08:00:00"})


def test_parse_rejects_non_objects(spark):
    values = [exam(1, 7, 3, 81.5, 640, DAY1), "", None, "plain text", "[1,2]", "null", '{"database":"edu"',
              '  {"database":"edu","table":"t","type":"insert","ts":"12","data":{}}  ']
    raw = feed(spark, values)
    parsed = {r.seq: r for r in ch.parsed_changes(raw).collect()}
    assert set(parsed) == {0, 7}
    assert parsed[0].data["score"] == "81.5" and parsed[0].data["id"] == "1"
    assert parsed[7].ts is None and parsed[7].data == {}
    rejects = {r.seq for r in ch.change_rejects(raw).collect()}
    assert rejects == {1, 2, 3, 4, 5, 6}


def test_exam_facts_keep_lowest_seq_and_plain_inserts(spark):
    values = [
        exam(1, 7, 3, 81.5, 640, DAY1),
        exam(1, 7, 3, 81.5, 640, DAY1),  # producer retry under a later seq
        change("test_exam", "bootstrap-insert", DAY1, {"id": 2, "paper_id": 3}),
        change("test_exam", "update", DAY1, {"id": 3, "paper_id": 3}),
        change("test_exam", "insert", DAY1, {}),
        change("test_exam", "insert", DAY1, {"id": 4}, database="EDU"),
        change("test_exam", "insert", DAY1, {"id": None, "paper_id": 3}),
    ]
    rows = ch.exam_rows(feed(spark, values)).collect()
    assert [(r.exam_id, r.seq, r.score) for r in rows] == [("1", 0, "81.5")]


def test_score_bands_edges(spark):
    scores = [-1, 0, 74.9, 75, 94.9, 95, 101, "NaN", "N/A", "", None, " 80 "]
    values = [exam(i, 1, 3, s, 10, DAY1) for i, s in enumerate(scores)]
    rows = {r.exam_id: r.band for r in ex.score_bands(ch.exam_rows(feed(spark, values))).collect()}
    assert rows == {"1": "cheer_up", "2": "cheer_up", "3": "better_up", "4": "better_up", "5": "super_up",
                    "6": "super_up", "11": "better_up"}
    dist = ex.paper_score_distribution(ch.exam_rows(feed(spark, values))).collect()
    assert [(d.cheer_up, d.better_up, d.super_up) for d in dist] == [(2, 3, 2)]
    assert dist[0].stt == "2025-09-01 00:00:00" and dist[0].edt == "2025-09-02 00:00:00"


def answer(i, user, question, correct, ts):
    return change("test_exam_question", "insert", ts, {"id": i, "exam_id": 1, "paper_id": 3, "question_id": question,
                                                       "user_id": user, "is_correct": correct})


def test_question_stats_default_and_compat(spark):
    values = [answer(1, "u1", 9, "0", DAY1), answer(2, "u1", 9, "1", DAY1 + 1), answer(3, "u2", 9, "1", DAY1 + 2),
              answer(4, "u3", 9, "0", DAY1 + 3), answer(5, "u3", 9, "0", DAY1 + 4), answer(6, "u4", 9, None, DAY1 + 5)]
    answers = ch.answer_rows(feed(spark, values[:5]))
    (d,) = ex.question_daily_stats(answers).collect()
    assert (d.correct_count, d.answer_times, d.correct_uct, d.answer_uct) == (2, 5, 2, 3)
    assert abs(d.rate - 2 / 3) < 1e-12 and abs(d.accuracy - 0.4) < 1e-12
    (c,) = ex.question_daily_stats_compat(answers).collect()
    assert (c.correct_uct, c.answer_uct, c.rate) == (2, 5, 0.4)
    flags = {r.answer_id: (r.is_first, r.is_first_correct) for r in
             ex.first_answer_flags(ch.answer_rows(feed(spark, values))).collect()}
    assert flags == {"1": (True, False), "2": (False, True), "3": (True, True), "4": (True, False),
                     "5": (False, False), "6": (True, False)}


def paper(i, course, ts=DAY1 - 100):
    return change("test_paper", "bootstrap-insert", ts, {"id": i, "course_id": course})


def test_course_stats_last_attempt_and_compat(spark):
    values = [paper(3, 40), change("course_info", "insert", DAY1 - 50, {"id": 40, "course_name": "Spark "}),
              exam(1, "u1", 3, 60, 100, DAY1 + 10), exam(2, "u1", 3, 80, 200, DAY1 + 20),
              exam(3, "u2", 3, 90, 300, DAY1 + 30), exam(4, "u1", 3, 70, 50, DAY2 + 10),
              exam(5, "u9", 999, 70, 50, DAY2 + 10)]
    raw = feed(spark, values)
    out = {r.stt[:10]: r for r in ex.course_daily_stats(ch.exam_rows(raw), raw).collect()}
    assert (out["2025-09-01"].number_exam, out["2025-09-01"].average_score, out["2025-09-01"].average_duration) == (2, 85.0, 250.0)
    assert (out["2025-09-02"].number_exam, out["2025-09-02"].average_score) == (1, 70.0)
    assert out["2025-09-01"].course_name == "Spark "
    compat = {r.stt[:10]: r for r in ex.course_daily_stats_compat(ch.exam_rows(raw), raw).collect()}
    assert (compat["2025-09-01"].number_exam, compat["2025-09-01"].average_score, compat["2025-09-01"].average_duration) == (2, 115.0, 250.0)
    assert (compat["2025-09-02"].number_exam, compat["2025-09-02"].average_score) == (0, None)
    rejected = [r.exam_id for r in ex.exams_without_course(ch.exam_rows(raw), raw).collect()]
    assert rejected == ["5"]


def rule(op, before, after, seq_note=None):
    return json.dumps({"op": op, "before": before, "after": after, "source": {"ts_ms": 0}, "ts_ms": 1})


def spec(table, sink, cols, source_type="ALL", sink_type="dim", pk="id"):
    return {"source_table": table, "source_type": source_type, "sink_table": sink, "sink_type": sink_type,
            "sink_columns": cols, "sink_pk": pk, "sink_extend": None}


def test_rules_and_dimension_sync(spark):
    user = spec("user_info", "dim_user_info", "id, name ,level")
    moved = spec("course_info", "dim_course", "id,course_name")
    rules = feed(spark, [
        rule("r", None, user),
        rule("r", None, spec("course_info", "dim_course_info", "id,course_name")),
        rule("u", spec("course_info", "dim_course_info", "id,course_name"), moved),
        rule("r", None, spec("favor_info", "dwd_favor", "id,user_id", source_type="insert", sink_type="dwd")),
        rule("r", None, spec("test_paper", "dim_paper", "id,course_id", source_type="all")),
        rule("u", spec("test_paper", "dim_paper", "id,course_id", source_type="all"),
             spec("test_paper", "dim_paper", "id,course_id")),
        rule("r", None, spec("chapter_info", "dim_chapter", "id")),
        rule("d", spec("chapter_info", "dim_chapter", "id"), None),
        "",
    ])
    current = {(r.source_table, r.source_type) for r in ch.current_rules(rules).collect()}
    assert current == {("user_info", "ALL"), ("course_info", "ALL"), ("favor_info", "insert"), ("test_paper", "ALL")}
    specs = {r.sink_table: (r.pk, r.columns) for r in ch.dimension_table_specs(rules).collect()}
    assert specs["dim_user_info"] == ("id", ["id", "name", "level"]) and "dim_chapter" not in specs
    assert "dim_course_info" not in specs and "dim_course" in specs

    changes = feed(spark, [
        change("user_info", "bootstrap-insert", DAY1, {"id": 1, "name": "bootstrap-css", "level": 2, "extra": "x"}),
        change("user_info", "update", DAY1 + 5, {"id": 1, "name": "b"}),
        change("user_info", "delete", DAY1 + 9, {"id": 1, "name": "b", "level": 2}),
        change("user_info", "insert", DAY1, {"id": 2, "name": "c", "level": 1}, database="crm"),
        change("order_info", "insert", DAY1, {"id": 5}),
        change("test_paper", "insert", DAY1, {"id": 3, "course_id": 40}),
        change("user_info", "insert", DAY1, {}),
    ])
    rows = {(r.sink_table, r.pk): r.fields for r in ch.dimension_rows(changes, rules).collect()}
    assert rows == {("dim_user_info", "1"): {"id": "1", "name": "b", "level": None},
                    ("dim_paper", "3"): {"id": "3", "course_id": "40"}}
    cands = {r.seq: (r.type, r.data.get("name")) for r in ch.dimension_candidates(changes).collect()}
    assert cands[0] == ("insert", "bootstrap-css") and 2 not in cands and 6 not in cands
    replay = {(r.table, r.id) for r in ch.replay_tables(changes).collect()}
    assert replay == {("order_info", "5"), ("test_paper", "3")}
