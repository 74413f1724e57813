"""Properties: the chunked scans against a row-by-row model, summary laws, partition independence.

Feeds here are random and made up for the tests.
"""

from __future__ import annotations

import json

from messages import feed
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from learnflow.operators import changes as ch
from learnflow.operators import exams as ex
from learnflow.operators import logs as lg
from learnflow.operators import video as vd
from learnflow.plans import exams, logs

DAY1_MS = 1756684800000

beat = st.tuples(st.sampled_from(["m1", "m2"]), st.integers(0, 400), st.sampled_from(["A", "B", "C"]), st.integers(0, 40))


def _model_play_flags(rows):
    """Row-by-row play rule per device, in (ts, seq) order."""
    out = {}
    by_mid = {}
    for seq, (mid, t, video, sec) in enumerate(rows):
        by_mid.setdefault(mid, []).append((t, seq, video, sec))
    for items in by_mid.values():
        armed, prev = False, None
        for t, seq, video, sec in sorted(items):
            after_long = armed and prev is not None and prev[0] != video and prev[1] <= 20
            out[seq] = 1 if sec > 20 or after_long else 0
            armed = armed or sec > 20
            prev = (video, sec)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(beat, min_size=1, max_size=30), chunk=st.sampled_from([1, 7, 50, 1000, 3_600_000]))
def test_play_flags_match_row_by_row_model(spark, rows, chunk):
    values = [json.dumps({"common": {"mid": m}, "ts": DAY1_MS + t, "appVideo": {"video_id": v, "play_sec": s}})
              for m, t, v, s in rows]
    beats = vd.timed_heartbeats(vd.heartbeats(feed(spark, values)))
    got = {r.seq: r.is_play for r in vd.play_flags(beats, chunk_millis=chunk).collect()}
    # identical texts count once, under their lowest seq
    first = {}
    for seq, v in enumerate(values):
        first.setdefault(v, seq)
    kept = sorted(first.values())
    want = _model_play_flags([rows[s] for s in kept])
    assert got == {kept[i]: f for i, f in want.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(flags=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["0", "1", "x"])), min_size=1, max_size=25),
       chunk=st.sampled_from([1, 3_600_000, 86_400_000]))
def test_compat_repair_matches_row_by_row_model(spark, flags, chunk):
    values = [json.dumps({"common": {"mid": "m", "is_new": f}, "ts": DAY1_MS + d * 86_400_000 + i}) for i, (d, f) in enumerate(flags)]
    records = lg.log_records(feed(spark, values), ["mid", "ts", "common"])
    got = {r.seq: r.is_new for r in lg.repair_new_visitors_compat(records, chunk_millis=chunk).collect()}
    prev, want = None, {}
    ordered = sorted(enumerate(flags), key=lambda x: (x[1][0] * 86_400_000 + x[0], x[0]))
    for seq, (d, f) in ordered:
        mark = d if f == "1" else d - 1 if f == "0" else None
        want[seq] = ("1" if prev == d else "0") if f == "1" else "0" if f == "0" else f
        if mark is not None:
            prev = mark
    assert got == want


def test_summary_laws(spark, small_dir):
    for r in exams.question_daily_stats(spark, small_dir).collect():
        assert r.correct_uct <= r.answer_uct <= r.answer_times and r.correct_count <= r.answer_times
    bands = exams.paper_score_distribution(spark, small_dir).agg(
        F.sum(F.col("cheer_up") + F.col("better_up") + F.col("super_up"))).first()[0]
    usable = ex.usable_score(ch.exam_rows(spark.read.parquet(f"{small_dir}/db_changes.parquet"))).where(
        F.col("paper_id").isNotNull()).count()
    assert bands == usable
    for r in exams.paper_daily_attempts(spark, small_dir).collect():
        assert r.users <= r.attempts and r.retake_users <= r.users


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        base = sorted(map(tuple, logs.play_flags(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert sorted(map(tuple, logs.play_flags(spark, small_dir).collect())) == base
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert sorted(map(tuple, logs.play_flags(spark, small_dir).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
