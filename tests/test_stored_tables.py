"""Table versions, retention, column comments and the history of weekly reviews."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators import forms, privacy
from storelens.plans import customers, retail
from storelens.sources import feed, versions
from storelens.sources.tables import evolve


def test_a_stopped_write_leaves_the_table_as_it_was(spark, scratch):
    table = f"{scratch}/t"
    assert versions.read_version(spark, table) is None
    versions.publish(spark.range(3), table)
    # A version folder that never made it to the list of versions.
    spark.range(99).write.parquet(f"{table}/v2-stopped")
    assert versions.read_version(spark, table).count() == 3
    versions.publish(versions.read_version(spark, table).where("id > 0"), table, "two rows")
    assert versions.read_version(spark, table).count() == 2
    assert versions.latest_version(spark, table)[::2] == (2, "two rows")
    versions.replace_where(spark.range(5, 7), table, F.col("id") == 1)
    assert sorted(r.id for r in versions.read_version(spark, table).collect()) == [2, 5, 6]


def test_comments_are_stored_with_the_shopper_table(spark, sf0001, scratch):
    stored = customers.public_shoppers(spark, sf0001, f"{scratch}/shoppers")
    assert all(f.metadata.get("comment") for f in stored.schema)
    assert versions.latest_version(spark, f"{scratch}/shoppers").comment
    assert not {"email", "full_name", "phone"} & set(stored.columns) and stored.columns[-1] == "loyalty_tier"


def test_evolve_refuses_unknown_and_repeated_names(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert evolve(df, drop=["a"], rename={"b": "a"}, add={"c": "date"}).dtypes == [("a", "string"), ("c", "date")]
    for wrong in ({"drop": ["z"]}, {"rename": {"b": "a"}}, {"comments": {"z": "?"}}, {"add": {"a": "int"}}):
        with pytest.raises(ValueError):
            evolve(df, **wrong)


def test_retention_edges_and_repetition(spark):
    day = lambda *d: dt.datetime(*d, 23, 59)
    rows = [(1, 7, day(2022, 2, 27)), (2, 7, day(2022, 2, 28)), (3, 1, day(2023, 2, 27)), (4, 7, day(2023, 2, 28)),
            (4, 7, day(2023, 2, 28)), (5, 7, day(2024, 2, 29))]
    touches = spark.createDataFrame([(i, v, t, "s", "d", 9, "page_view") for i, v, t in rows],
                                    "touch_id long, visitor_id long, occurred_at timestamp_ntz, session_id string, "
                                    "device_id string, order_id long, event_type string")
    once = privacy.retained(touches)
    found = {r.touch_id: (r.visitor_id, r.session_id, r.device_id, r.order_id, r.event_type) for r in once.collect()}
    gone = (None, None, None, None, "page_view")
    assert found == {2: gone, 3: gone, 4: (7, "s", "d", 9, "page_view"), 5: (7, "s", "d", 9, "page_view")}
    again = privacy.retained(once, dt.date(2024, 2, 29))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert privacy.retained(touches.limit(0)).count() == 0


def test_reviews_keep_a_history_and_replace_a_repeated_week(spark, sf0001, scratch):
    history = f"{scratch}/reviews"
    last = retail.dashboard_inputs(spark, sf0001)[2].anchor
    before = last - dt.timedelta(days=7)
    retail.weekly_review(spark, sf0001, history, before)
    first = retail.weekly_review(spark, sf0001, history, last)
    tables = {name: versions.read_version(spark, f"{history}/{name}") for name in ("weeks", "stores", "ratings", "actions")}
    assert {r.week_start for r in tables["weeks"].collect()} == {d - dt.timedelta(days=d.weekday()) for d in (before, last)}
    # The actions of the earlier review are rated by the later one, beside those noted by hand.
    issued = {(r.store_name, r.issue) for r in tables["actions"].where(F.col("week_start") < last - dt.timedelta(days=7)).collect()}
    rated = {(r.store_name, r.issue): r.status for r in tables["ratings"].where(
        F.col("week_start") > before).collect()}
    assert issued <= set(rated) and set(rated.values()) <= {"Done", "Improving", "No change", "Worse", "No data"}
    again = retail.weekly_review(spark, sf0001, history, last)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    for name, table in tables.items():
        assert versions.read_version(spark, f"{history}/{name}").count() == table.count()


def test_unreadable_payloads_are_set_aside(spark):
    # Made-up payloads, some of them damaged on purpose.
    texts = ['{"rows":[{"a":" x ","b":"","c":null},{"a":"ü"}]}', '{"rows":[{"a":"1"}', '{"rows":{"a":"1"}}', '{"rows":null}',
             '{"rows":[]}', '{"n":1}', '', 'nothing', None, '{"rows":[{"a":"1"}]} x']
    payloads = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "delivery_id long, payload string")
    rows, unread = feed.unpack_payloads(payloads, "rows")
    assert [(r.delivery_id, r.fields) for r in rows.collect()] == [(0, {"a": " x ", "b": "", "c": None}), (0, {"a": "ü"})]
    assert {r.delivery_id: r.reason for r in unread.collect()} == {
        1: "not_json", 2: "not_a_list", 6: "not_json", 7: "not_json", 8: "not_json", 9: "not_json"}


def test_one_failure_rejects_a_whole_submission(spark):
    # Made-up answers: field 2 takes only its options, and its first definition counts.
    fields = [(1, 1, "text", None), (2, 1, "choice", ["a", "b"]), (2, 9, "text", None)]
    answers = [(1, 10, 1, 1, "any"), (2, 10, 2, 1, "a"), (3, 11, 1, 1, "x"), (4, 11, 2, 1, "A"), (5, 12, 3, 1, None),
               (6, 13, 2, 9, None), (7, 14, 2, 1, None)]
    rows = spark.createDataFrame([(1, fields, answers), (2, [], [])], (
        "form_id long, fields array<struct<field_id:long,page_number:int,field_type:string,options:array<string>>>, "
        "answers array<struct<answer_id:long,submission_id:long,field_id:long,page_number:int,value:string>>"))
    checked = forms.checked_answers(rows)
    assert {r.answer_id: r.failure for r in checked.collect() if r.failure} == {
        4: "invalid_value", 5: "unknown_field", 6: "wrong_page"}
    accepted, rejected = forms.by_acceptance(checked)
    assert [{r.answer_id for r in part.collect()} for part in (accepted, rejected)] == [{1, 2, 7}, {3, 4, 5, 6}]
