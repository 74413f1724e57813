"""What counts as a JSON object, and how its values read."""

from __future__ import annotations

from messages import feed

from learnflow.operators import activity as act
from learnflow.operators import changes as ch
from learnflow.operators import exams as ex
from learnflow.operators import keywords as kw
from learnflow.operators import logs as lg


def change(ts, data, table="test_exam", kind="insert"):
    return '{"database":"edu","table":"%s","type":"%s","ts":%s,"data":%s}' % (table, kind, ts, data)


def rule(columns, pk='"id"', table="course_info", sink="dim_course"):
    return ('{"op":"c","after":{"source_table":"%s","source_type":"ALL","sink_table":"%s","sink_type":"dim",'
            '"sink_columns":%s,"sink_pk":%s}}' % (table, sink, columns, pk))


def test_only_single_objects_are_accepted(spark):
    good = change(5, '{"id":1}')
    texts = [good, f" {good}\n", f"{good} junk", good + good, f"{good},{good}", f'{good},"x":1', "{'ts':5}", "[1]", "null", "", None]
    rows = ch.parse_change_records(feed(spark, texts)).where("is_object").collect()
    assert sorted(r.seq for r in rows) == [0, 1]


def test_numbers_keep_their_text(spark):
    data = '{"a":81.50,"b":1e2,"c":12345678901234567890.123,"d":"x 1.50, -2.0","e":-7}'
    row = ch.parsed_changes(feed(spark, [change(5, data)])).first()
    assert row.data == {"a": "81.50", "b": "1e2", "c": "12345678901234567890.123", "d": "x 1.50, -2.0", "e": "-7"}


def test_filters_read_the_parsed_record(spark):
    plan = ch.site_changes(feed(spark, [change(5, '{"id":1}')]))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_quantiles_are_scores_as_read(spark):
    exams = spark.createDataFrame([("1", "81.3", 1757000000)], "paper_id string, score string, ts long")
    row = ex.paper_score_quantiles(exams).first()
    assert (row.p50, row.p90) == (81.3, 81.3)


def test_key_column_need_not_be_kept(spark):
    changes = feed(spark, [change(5, '{"id":1,"name":"a"}', "course_info")])
    row = ch.dimension_rows(changes, feed(spark, [rule('"name"')])).first()
    assert (row.pk, row.fields) == ("1", {"name": "a"})


def test_rule_without_columns_is_a_reject(spark):
    rules = feed(spark, [rule("null")])
    assert ch.dimension_table_specs(rules).count() == 0
    assert ch.invalid_dimension_specs(rules).count() == 1


def test_history_of_a_dimension_row(spark):
    changes = feed(spark, [change(ts, '{"id":1,"name":"%s"}' % name, "course_info", "update")
                           for ts, name in ((5, "a"), (9, "b"), (9, "c"), (20, "d"))])
    rows = ch.dimension_history(changes, feed(spark, [rule('"name"')])).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.fields["name"]) for r in rows] == [(5, 9, "a"), (9, 20, "c"), (20, None, "d")]


def test_rows_the_log_split_must_write(spark):
    head = '{"common":{"mid":"m"},"ts":1757000000000'
    logs = feed(spark, [
        head + ',"start":{"entry":"icon"},"err":{"error_code":1}}',
        head + ',"page":{"page_id":"home"},"displays":[{"a":1},{"a":2}],"actions":[],"err":{"error_code":1}}',
    ])
    columns = ["ts", "start", "page", "displays", "actions", "appVideo", "err"]
    rows = lg.split_counts(lg.log_records(logs, columns)).collect()
    assert {(r.output, r.row_count, r.records) for r in rows} == {("start", 1, 1), ("page", 1, 1), ("error", 1, 1), ("display", 2, 1)}


def test_only_json_integers_count_as_integers(spark):
    def record(ts, rest):
        return '{"common":{"mid":"m"},"ts":%d,%s}' % (1757000000000 + ts, rest)

    day = 86_400_000
    logs = feed(spark, [
        record(0, '"page":{"page_id":"p","during_time":5}'),
        record(1, '"page":{"page_id":"p","during_time":"7"}'),
        record(2, '"page":{"page_id":"p","during_t\\u0069me": "9"}'),
        record(3, '"start":{"entry":"icon","loading_time":"8"}'),
        record(4, '"start":{"entry":"icon","loading_time":10}'),
        record(5, '"actions":[{"action_id":"a","ts":"%d"},{"action_id":"a","ts":%d}]' % ((1757000000000 + day,) * 2)),
    ])
    records = lg.log_records(logs, ["mid", *lg.LOG_PARTS])
    assert [(r.views, r.during_ms) for r in act.page_views_daily(records).collect()] == [(3, 5)]
    assert [(r.starts, r.avg_loading_ms) for r in act.start_daily(records).collect()] == [(2, 10.0)]
    assert [r.actions for r in act.action_daily(records).collect()] == [1, 1]
    for output in (lg.action_output(records), lg.tagged_split(records).where("output = 'action'")):
        rows = output.orderBy("pos").collect()
        assert [r.ts - 1757000000000 for r in rows] == [5, day]
        assert [int(r.fields["ts"]) for r in rows] == [r.ts for r in rows]


def test_search_text_is_a_string(spark):
    items = ['"spark 3"', "7", '{"a":"b"}', "null", '"12"', "true", '["x"]']
    logs = feed(spark, ['{"common":{"mid":"m"},"ts":1757000000000,"page":{"item_type":"keyword","item": %s}}' % i for i in items])
    found = kw.searches(lg.log_records(logs, ["mid", "ts", "start", "search_text"])).collect()
    assert {r.seq: r.text for r in found} == {0: "spark 3", 4: "12"}
