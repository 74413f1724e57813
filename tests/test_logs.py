"""Log operators on small hand-made feeds (all values are made up for the tests)."""

from __future__ import annotations

import json

from messages import feed
from pyspark.sql import functions as F

from learnflow.operators import activity as act
from learnflow.operators import keywords as kw
from learnflow.operators import logs as lg
from learnflow.operators import video as vd

DAY1_MS = 1756684800000  # 2025-09-01 00:00:00 UTC
DAY_MS = 86_400_000


def log(mid="m1", ts=DAY1_MS, is_new="0", **parts):
    common = {"mid": mid, "is_new": is_new, "ch": "web", "vc": "v1"}
    return json.dumps({"common": common, "ts": ts, **parts})


def test_quarantine_reasons(spark):
    values = [log(), "", "null", "[1]", '{"common":', '{"ts": 1756684800000}', log(mid=""),
              json.dumps({"common": {"mid": "m"}, "ts": "1756684800000"}), json.dumps({"common": {"mid": "m"}, "ts": 1756684800}),
              json.dumps({"common": "m", "ts": DAY1_MS}), "  " + log() + "\n", None]
    raw = feed(spark, values)
    reasons = {r.seq: r.reason for r in lg.quarantine(raw).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "no_mid", 6: "no_mid",
                       7: "bad_ts", 8: "bad_ts", 9: "no_mid", 11: "not_json"}
    records = lg.log_records(raw, ["mid"]).collect()
    assert [(r.seq, r.mid) for r in sorted(records)] == [(0, "m1"), (10, "m1")]


def test_identical_values_count_once(spark):
    raw = feed(spark, [log(ts=DAY1_MS + 5), log(ts=DAY1_MS + 5), log(ts=DAY1_MS + 6)])
    assert sorted(r.seq for r in lg.log_records(raw, ["ts"]).collect()) == [0, 2]


def test_new_visitor_repair_default_and_compat(spark):
    flags = [(1, "1"), (1, "1"), (2, "1"), (2, "1"), (2, "0"), (2, "1")]
    values = [log(ts=DAY1_MS + (d - 1) * DAY_MS + i * 1000, is_new=f) for i, (d, f) in enumerate(flags)]
    values.append(log(ts=DAY1_MS + 5 * DAY_MS, is_new="true"))
    values.append(log(mid="m2", ts=DAY1_MS))
    raw = feed(spark, values)
    records = lg.log_records(raw, ["mid", "ts", "common"])
    default = [r.is_new for r in lg.repair_new_visitors(records).where("mid = 'm1'").orderBy("ts").collect()]
    assert default == ["1", "1", "0", "0", "0", "0", "true"]
    # A one-minute chunk puts every record of the device in its own chunk.
    compat = [r.is_new for r in lg.repair_new_visitors_compat(records, chunk_millis=60_000).where("mid = 'm1'").orderBy("ts").collect()]
    assert compat == ["0", "1", "0", "1", "0", "0", "true"]
    daily = {r.day.day: (r.active_devices, r.new_devices, r.claimed_new_devices)
             for r in act.daily_new_visitors(lg.repair_new_visitors(records)).collect()}
    assert daily[1] == (2, 1, 1) and daily[2] == (1, 0, 1)


def beats(spark, rows, chunk=None):
    values = [log(mid=m, ts=DAY1_MS + i * 1000, appVideo={"video_id": v, "play_sec": s}) for i, (m, v, s) in enumerate(rows)]
    hb = vd.timed_heartbeats(vd.heartbeats(feed(spark, values)))
    return vd.play_flags(hb, chunk_millis=chunk) if chunk else vd.play_flags(hb)


def test_play_flags_rule_across_chunks(spark):
    rows = [("m", "A", 10), ("m", "B", 10), ("m", "B", 21), ("m", "C", 20), ("m", "D", 5), ("m", "D", 5), ("m", "E", 30),
            ("n", "A", "x"), ("n", "A", 25)]
    for chunk in (1000, 2000, 3_600_000):
        got = [r.is_play for r in beats(spark, rows, chunk).where("mid = 'm'").orderBy("ts").collect()]
        assert got == [0, 0, 1, 0, 1, 0, 1], chunk
    flagged = beats(spark, rows).withColumn("chapter_id", F.lit("c1"))
    stats = vd.video_daily_stats(flagged).collect()
    per_video = {r.video_id: (r.plays, r.watch_sec, r.devices) for r in stats}
    assert per_video["A"] == (1, 35, 2)


def test_split_outputs(spark):
    values = [
        log(start={"entry": "icon", "loading_time": 120}, err={"error_code": 1}),
        log(ts=DAY1_MS + 1, page={"page_id": "home", "during_time": 50}, displays=[{"item": "4", "pos": "1"}, {"item": "9"}],
            actions=[{"action_id": "share", "ts": DAY1_MS - 5}, {"action_id": "like"}], err={"error_code": 2, "msg": "a\nb"}),
        log(ts=DAY1_MS + 2, page={"page_id": "home"}, displays=[], actions=[]),
        log(ts=DAY1_MS + 3, appVideo={"video_id": 12, "play_sec": "30"}),
    ]
    records = lg.log_records(feed(spark, values), list(lg.LOG_PARTS) + ["mid"])
    start = lg.start_output(records).collect()
    assert len(start) == 1 and start[0].fields["entry"] == "icon" and start[0].fields["mid"] == "m1"
    assert start[0].fields["ts"] == str(DAY1_MS)
    assert [r.fields for r in lg.start_output_compat(records).collect()] == [{"entry": "icon", "loading_time": "120"}]
    disp = sorted((r.seq, r.pos, r.fields["item"]) for r in lg.display_output(records).collect())
    assert disp == [(1, 0, "4"), (1, 1, "9")]
    comp = {r.seq: r.fields for r in lg.display_output_compat(records).collect()}
    assert comp[1]["item"] == "9" and comp[1]["pos"] == "1" and "item" not in comp[2] and comp[2]["mid"] == "m1"
    acts = sorted((r.pos, r.ts) for r in lg.action_output(records).collect())
    assert acts == [(0, DAY1_MS - 5), (1, DAY1_MS + 1)]
    acomp = {r.seq: r.fields for r in lg.action_output_compat(records).collect()}
    assert acomp[1]["action_id"] == "like" and acomp[1]["ts"] == str(DAY1_MS - 5) and "ts" not in acomp[2]
    video = lg.video_output(records).collect()
    assert video[0].fields["video_id"] == "12" and video[0].fields["play_sec"] == "30"
    errors = lg.error_output(records).collect()
    assert [(r.seq, r.err["msg"]) for r in errors] == [(1, "a\nb")]
    pages = {r.seq: r.fields["page_id"] for r in lg.page_output(records).collect()}
    assert pages == {1: "home", 2: "home"}
    views = act.page_views_daily(records).collect()
    assert [(r.views, r.devices, r.during_ms) for r in views] == [(2, 1, 50)]
    starts = act.start_daily(records).collect()
    assert [(r.entry, r.starts, r.avg_loading_ms) for r in starts] == [("icon", 1, 120.0)]
    actions = {(r.day.day, r.action_id): r.actions for r in act.action_daily(records).collect()}
    assert actions == {(31, "share"): 1, (1, "like"): 1}


def test_keywords_plain_and_dictionary(spark):
    texts = ["ＳＰＡＲＫ　大数据实战", "Flink和kafka 的", "  数据仓库入门教程  "]
    values = [log(ts=DAY1_MS + i, page={"page_id": "search", "item_type": "keyword", "item": t}) for i, t in enumerate(texts)]
    records = lg.log_records(feed(spark, values), ["mid", "ts", "start", "search_text"])
    searched = kw.searches(records)
    plain = sorted((r.seq, r.keyword) for r in kw.search_keywords(searched).collect())
    assert plain == [(0, "spark"), (0, "大数据实战"), (1, "flink"), (1, "kafka"), (1, "和"), (1, "的"), (2, "数据仓库入门教程")]
    lexicon = spark.createDataFrame(
        [(1, "大数据", "term", 1), (2, "大数据开发", "term", 1), (3, "实战", "term", 1), (4, "和", "stop", 1),
         (5, "数据仓库", "term", 1), (6, "数据", "term", 1), (7, "入门教程", "term", 1), (8, "的", "stop", 1)],
        "word_id bigint, word string, kind string, freq int",
    )
    cut = sorted((r.seq, r.keyword) for r in kw.dictionary_keywords(searched, lexicon).collect())
    assert cut == [(0, "spark"), (0, "大数据"), (0, "实战"), (1, "flink"), (1, "kafka"), (2, "入门教程"), (2, "数据仓库")]


def test_tagged_split_equals_the_six_outputs(spark, small_dir):
    from learnflow.plans import logs as plans

    tagged = plans.log_split(spark, small_dir)
    counts = {r.output: r.n for r in tagged.groupBy("output").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["display"] == plans.log_display(spark, small_dir).count()
    assert counts["action"] == plans.log_action(spark, small_dir).count()
    assert counts["start"] == plans.log_start(spark, small_dir).count()
    assert counts["error"] == plans.log_error(spark, small_dir).count()
    actions = {(r.seq, r.pos): r.ts for r in plans.log_action(spark, small_dir).collect()}
    for r in tagged.where("output = 'action'").collect():
        assert actions[(r.seq, r.pos)] == r.ts
    repaired = {r.seq: r.is_new for r in plans.new_visitor_repair(spark, small_dir).collect()}
    for r in tagged.where("output = 'page'").collect():
        assert r.fields.get("is_new") == repaired[r.seq]


def test_arrays_keep_their_objects_beside_other_elements(spark):
    """Made-up arrays with numbers, strings and nulls among their objects."""
    item = {"item": "2", "nested": {"b": 1, "a": 1.50}}
    values = [log(displays=[5, item], actions=["x", {"action_id": "a", "ts": 7}]), log(ts=DAY1_MS + 1, displays=[None, item], actions=[3]),
              log(ts=DAY1_MS + 2, displays="none", actions=['{"action_id": "text"}', {"action_id": "b", "ts": "8"}])]
    raw = feed(spark, values)
    records = lg.log_records(raw, ["mid", *lg.LOG_PARTS])
    displays = sorted((r.seq, r.pos, r.fields["item"]) for r in lg.display_output(records).collect())
    assert displays == [(0, 1, "2"), (1, 1, "2")]
    actions = sorted((r.seq, r.pos, r.ts, r.fields["action_id"]) for r in lg.action_output(records).collect())
    assert actions == [(0, 1, 7, "a"), (2, 1, DAY1_MS + 2, "b")]
    split = lg.tagged_split(records).groupBy("output").count().collect()
    counted = lg.split_counts(records).groupBy("output").agg(F.sum("row_count")).collect()
    assert dict(map(tuple, split)) == dict(map(tuple, counted)) == {"display": 2, "action": 2}
    assert sum(r.displays for r in act.display_daily(records).collect()) == 2
    assert sum(r.actions for r in act.action_daily(records).collect()) == 2
