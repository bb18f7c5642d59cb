"""Matching of opens to deliveries: where its rows are moved."""

import re

from openrank.operators.messages import deliveries, fatigue


def test_events_are_dealt_once_for_all_steps_within_a_day(spark):
    # Made-up events: a delivery that comes twice, and its open.
    rows = [("ana", "tea", f"2025-02-10T0{hour}:00:00", action) for hour, action in ((7, "MESSAGE_DELIVERED"), (7, "MESSAGE_DELIVERED"), (8, "MESSAGE_OPENED"))]
    found = deliveries(spark.createDataFrame(rows, "userId string, campaign string, eventTimestamp string, action string"))
    assert [(r.delivered_at.hour, r.opened_at.hour) for r in found.collect()] == [(7, 8)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*event_ts", plan)


def test_records_are_dealt_once_to_count_earlier_messages(spark):
    # Made-up events: an open belongs to a delivery of days before, and the third delivery comes exactly a week after the first.
    rows = [
        ("ana", "tea", "2025-02-01T07:00:00", "MESSAGE_DELIVERED"),
        ("ana", "jam", "2025-02-03T07:00:00", "MESSAGE_DELIVERED"),
        ("ana", "tea", "2025-02-06T09:00:00", "MESSAGE_OPENED"),
        ("ana", "tea", "2025-02-08T07:00:00", "MESSAGE_DELIVERED"),
        ("ana", "jam", "2025-02-08T07:00:01", "MESSAGE_DELIVERED"),
    ]
    found = fatigue(spark.createDataFrame(rows, "userId string, campaign string, eventTimestamp string, action string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.earlier_messages, r.deliveries, r.opened) for r in found.collect()) == [(0, 1, 1), (1, 1, 0), (2, 2, 0)]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["earlier_messages", "userId"]
