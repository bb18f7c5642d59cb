"""Operator rules on small hand-built rows, including malformed and repeated input."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from openrank.functions.dates import file_date_pattern, run_date_from_file_name
from openrank.operators import campaigns as camp
from openrank.operators import events as ev
from openrank.operators import scoring as sc
from openrank.operators.state import merge_state
from openrank.schemas import RAW_CAMPAIGN, SNAPSHOT, USER_STATE
from openrank.sources.tables import CAMPAIGN_FEED, ENGAGEMENT_EVENTS

D = dt.date


def mar(day):
    return D(2025, 3, day)


def events(spark, rows, feed_date=mar(20)):
    """Rows of (userId, campaign, eventTimestamp, action) delivered in one file."""
    data = [(feed_date, "f.json", *r) for r in rows]
    return spark.createDataFrame(data, ENGAGEMENT_EVENTS)


def state(spark, rows):
    return spark.createDataFrame(rows, USER_STATE)


def snapshots(spark, rows):
    """Rows of (campaign_id, name, steps, snapshot_date)."""
    return spark.createDataFrame([(c, n, s, None, None, d) for c, n, s, d in rows], SNAPSHOT)


# ------------------------------------------------------------------ flatten


def test_flattened_campaigns_keep_every_element(spark):
    """A newsletter that reuses a template, one not planned out yet, and elements with parts missing."""
    letter = [("welcome",), ("offer",), ("welcome",), (None,), ("goodbye",)]
    delivered = [
        ("letter", ("Weekly letter ", ["2026-11-30", "2027-02-28"]), letter),
        ("letter", ("Weekly letter ", ["2026-11-30", "2027-02-28"]), letter[:2]),
        ("draft", ("Draft", [None, "2027-01-05", "2027-01-09"]), []),
        ("typo", ("Über", ["2026-02-29", "30.11.2026"]), None),
        ("open-ended", (None, ["2026-12-24"]), [None]),
        (None, None, None),
    ]
    flat = camp.flatten_campaigns(spark.createDataFrame(delivered, RAW_CAMPAIGN))
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted([
        ("letter", "Weekly letter ", 5, D(2026, 11, 30), D(2027, 2, 28)),
        ("letter", "Weekly letter ", 2, D(2026, 11, 30), D(2027, 2, 28)),
        ("draft", "Draft", 0, None, D(2027, 1, 5)),
        ("typo", "Über", None, None, None),
        ("open-ended", None, 1, D(2026, 12, 24), None),
        (None, None, None, None, None),
    ], key=repr)
    assert flat.columns == camp.OVERVIEW_COLUMNS


def test_validation_lists_sorted_problem_codes(spark):
    feed = spark.createDataFrame(
        [
            (mar(1), "x.json", None, ("A", ["2025-03-01", "2025-03-02"]), [("t",)]),
            (mar(1), "x.json", "b", None, None),
            (mar(1), "x.json", "c", ("C", ["2025-03-05", "2025-03-01"]), []),
            (mar(1), "x.json", "d", ("D", ["2023/07/05", "2023-02-30"]), [("t",)]),
            (mar(1), "x.json", "e", ("E", ["2025-03-01", "2025-03-09"]), [("t",)]),
            (mar(1), "x.json", "e", ("E", ["2025-03-01", "2025-03-09"]), [("t",)]),
            (mar(1), "x.json", "ok", ("OK", ["2025-03-01", "2025-03-09"]), [("t",)]),
        ],
        CAMPAIGN_FEED,
    )
    got = sorted((r.id or "", tuple(r.problems)) for r in camp.validate_campaigns(feed).collect())
    assert got == [
        ("", ("null_id",)),
        ("b", ("null_details", "null_name", "null_steps", "schedule_missing")),
        ("c", ("end_before_start", "no_steps")),
        ("d", ("bad_end", "bad_start")),
        ("e", ("repeated",)),
        ("e", ("repeated",)),
    ]


# ------------------------------------------------------------------- events


def test_dedup_is_exact_text_and_per_date(spark):
    sent = ("kim", "autumn", "2025-03-02T17:45:00.25", "MESSAGE_DELIVERED")
    padded = ("kim", "autumn", "2025-03-02T17:45:00.250", "MESSAGE_DELIVERED")
    blank = (None, "autumn", None, None)
    df = events(spark, [sent, padded, sent, blank, sent, blank]).unionByName(events(spark, [sent], mar(21)))
    assert ev.dedup_events(df).count() == 4
    assert ev.dedup_events(df, per=()).count() == 3


def test_only_the_exact_failure_is_dropped(spark):
    """Each user reports one action; those of a bounced message and of a record without action go."""
    actions = {"ida": "DELIVERY_FAILED", "jon": "delivery_failed", "kai": " DELIVERY_FAILED", "lea": "", "mia": None, "noa": "MESSAGE_OPENED", "ole": "SNOOZED"}
    sent = events(spark, [(user, None, None, action) for user, action in actions.items()])
    assert {r.userId: r.action for r in ev.drop_failed(sent).collect()} == {u: a for u, a in actions.items() if u not in ("ida", "mia")}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2028-02-29T00:00:00", dt.datetime(2028, 2, 29)),
        ("1999-12-31T23:59:59.9", dt.datetime(1999, 12, 31, 23, 59, 59, 900000)),
        ("2026-06-30T12:00:01.0000019", dt.datetime(2026, 6, 30, 12, 0, 1, 1)),
        ("2026-06-30T00:10:00+14:00", dt.datetime(2026, 6, 30, 0, 10)),
        ("2026-06-30T23:50:00.25Z", dt.datetime(2026, 6, 30, 23, 50, 0, 250000)),
        ("2026-06-30T12:00:01\n", None),
        ("2026-06-30T12:00:01Z\r\n", None),
        (" 2026-06-30T12:00:01", None),
        ("unknown", None),
        ("", None),
        (None, None),
        ("1782820801", None),
        ("30.06.2026 12:00:01", None),
        ("2026-06-30T12:00", None),
        ("2026-00-10T12:00:01", None),
        ("2027-02-29T12:00:01", None),
        ("2026-06-30 12:00:01", None),
        ("2026-06-30T12:60:00", None),
        ("2026-06-30T12:00:01.1234567890", None),
    ],
)
def test_event_time_parsing(spark, text, expected):
    df = events(spark, [("u", "c", text, "MESSAGE_OPENED")])
    row = ev.with_event_time(df).select("event_ts", "event_date", "valid").first()
    assert row.event_ts == expected
    assert row.valid == (expected is not None)
    assert row.event_date == (expected.date() if expected else None)


def test_event_time_ignores_session_zone(spark):
    df = events(spark, [("u", "c", "2024-01-04T23:30:00-05:00", "MESSAGE_OPENED")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert ev.with_event_time(df).first().event_date == D(2024, 1, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def rollup_of(spark, rows):
    prepared = ev.prepare_events(events(spark, rows))
    return {(r.userId, r.campaign): (r.open_count, r.last_event_date) for r in ev.rollup_activity(ev.accepted_events(prepared)).collect()}


def test_rollup_counts_opens_and_latest_date(spark):
    """Only exact opens count; any action that is kept moves the date, in whatever order rows come."""
    opened, sent = "MESSAGE_OPENED", "MESSAGE_DELIVERED"
    assert rollup_of(
        spark,
        [
            ("kim", "autumn", "2025-03-08T23:59:59", opened),
            ("kim", "autumn", "2025-03-03T06:00:00", opened),
            ("kim", "autumn", "2025-03-05T06:00:00", opened),
            ("kim", "winter", "2025-03-04T06:00:00", sent),
            ("lee", "winter", "2025-03-04T06:00:00", opened),
            ("lee", "winter", "2025-03-09T00:00:00", "UNSUBSCRIBED"),
            ("lee", "winter", "2025-03-06T06:00:00", "Message_Opened"),
            ("max", "winter", "2025-03-07T06:00:00", "DELIVERY_FAILED"),
        ],
    ) == {("kim", "autumn"): (3, mar(8)), ("kim", "winter"): (0, mar(4)), ("lee", "winter"): (1, mar(9))}


def test_quarantine_reasons_and_accounting(spark):
    rows = [
        (None, "A", "2025-03-11T10:00:00", "MESSAGE_OPENED"),
        ("u", None, "2025-03-11T10:00:00", "MESSAGE_OPENED"),
        ("u", "A", "N/A", "MESSAGE_OPENED"),
        ("u", "A", "2025-03-11T10:00:00", "MESSAGE_OPENED"),
        (None, None, "N/A", "DELIVERY_FAILED"),
    ]
    prepared = ev.prepare_events(events(spark, rows))
    reasons = sorted(r.reason for r in ev.rejected_events(prepared).collect())
    assert reasons == ["bad_timestamp", "null_campaign", "null_user"]
    assert ev.accepted_events(prepared).count() == 1


# -------------------------------------------------------------------- state


def test_merge_inserts_carries_adds_and_keeps_later_date(spark):
    stored = state(spark, [("kim", "autumn", 5, mar(18)), ("lee", "autumn", 2, mar(3)), ("max", "winter", 7, D(1900, 1, 1)), ("kim", "winter", 0, mar(6))])
    today = state(spark, [("kim", "autumn", 4, mar(9)), ("lee", "autumn", 0, mar(20)), ("max", "winter", 1, mar(2)), ("ida", "autumn", 6, mar(20))])
    got = {(r.userId, r.campaign): (r.open_count, r.last_event_date) for r in merge_state(stored, today).collect()}
    assert got == {
        ("kim", "autumn"): (9, mar(18)),
        ("lee", "autumn"): (2, mar(20)),
        ("max", "winter"): (8, mar(2)),
        ("kim", "winter"): (0, mar(6)),
        ("ida", "autumn"): (6, mar(20)),
    }


def test_merge_treats_null_keys_as_one_pair_and_is_order_free(spark):
    a = state(spark, [(None, "A", 1, mar(11)), (None, "A", 2, mar(12))])
    b = state(spark, [(None, "A", 4, mar(10)), ("u", None, 1, mar(9))])
    c = state(spark, [("u", None, 1, mar(13))])
    one = {(r.userId, r.campaign): (r.open_count, r.last_event_date) for r in merge_state(merge_state(a, b), c).collect()}
    two = {(r.userId, r.campaign): (r.open_count, r.last_event_date) for r in merge_state(a, merge_state(c, b)).collect()}
    assert one == two
    got = one
    assert got == {(None, "A"): (7, mar(12)), ("u", None): (2, mar(13))}


# ------------------------------------------------------------------ scoring


def test_exact_lookup_uses_step_count_on_last_active_date(spark):
    history = snapshots(spark, [("autumn", "Autumn", 2, mar(5)), ("autumn", "Autumn", 7, mar(9)), ("winter", "Winter", 3, mar(9))])
    users = state(spark, [("kim", "autumn", 1, mar(5)), ("lee", "autumn", 1, mar(9)), ("kim", "winter", 2, mar(9)), ("max", "autumn", 1, mar(7)), ("ida", "winter", 1, mar(5)), ("ida", None, 1, mar(9))])
    got = {(r.userId, r.campaign_id): r.number_of_steps for r in sc.lookup_exact(users, history).collect()}
    assert got == {("kim", "autumn"): 2, ("lee", "autumn"): 7, ("kim", "winter"): 3}
    reasons = {(r.userId, r.campaign): r.reason for r in sc.unmatched_state(users, history).collect()}
    assert reasons == {("max", "autumn"): "gap", ("ida", "winter"): "before_first", ("ida", None): "null_campaign"}


def test_as_of_lookup_fills_days_without_snapshot(spark):
    history = snapshots(spark, [("A", "A", 4, mar(10)), ("A", "A", 4, mar(11)), ("A", "A", 6, mar(14))])
    versions = camp.change_history(history)
    assert sorted((r.number_of_steps, r.valid_from, r.valid_to) for r in versions.collect()) == [
        (4, mar(10), mar(13)),
        (6, mar(14), None),
    ]
    users = state(spark, [("u1", "A", 3, mar(12)), ("u2", "A", 3, mar(20)), ("u3", "A", 1, mar(9))])
    got = {r.userId: r.number_of_steps for r in sc.lookup_as_of(users, versions).collect()}
    assert got == {"u1": 4, "u2": 6}
    carried = camp.carry_forward(versions, history)
    assert sorted((r.snapshot_date, r.number_of_steps) for r in carried.collect()) == [
        (mar(10), 4), (mar(11), 4), (mar(12), 4), (mar(13), 4), (mar(14), 6)
    ]


def completion_rows(spark, rows):
    """Rows of (userId, campaign_id, campaign_name, open_count, number_of_steps)."""
    df = spark.createDataFrame(rows, "userId string, campaign_id string, campaign_name string, open_count bigint, number_of_steps int")
    return sc.user_completion(df)


def test_completion_ratio_is_uncapped_and_null_without_steps(spark):
    df = completion_rows(spark, [("kim", "W", "Winter", 9, 6), ("lee", "W", "Winter", 0, 6), ("max", "W", "Winter", 3, 8), ("kim", "N", "None", 1, 0), ("lee", "U", "Unknown", 1, None)])
    got = {(r.userId, r.campaign_id): r.percent_completion for r in df.collect()}
    assert got == {("kim", "W"): 1.5, ("lee", "W"): 0.0, ("max", "W"): 0.375, ("kim", "N"): None, ("lee", "U"): None}


def ranking(spark, rows):
    return [tuple(r) for r in sc.rank_report(spark.createDataFrame(rows, "userId string, campaign_id string, campaign_name string, open_count bigint, number_of_steps int")).collect()]


def test_mean_is_unweighted_and_ties_share_dense_ranks(spark):
    rows = [
        ("kim", "P", "Post", 1, 8), ("lee", "P", "Post", 5, 8),
        ("kim", "M", "Mail", 3, 8), ("max", "M", "Mail", 6, 16),
        ("ida", "T", "Text", 1, 5),
        ("kim", "X", "Xmas", 4, 0),
    ]
    assert ranking(spark, rows) == [("Mail", 0.38, 1), ("Post", 0.38, 1), ("Text", 0.2, 2), ("Xmas", None, 3)]


def test_rank_precedes_rounding_and_rounds_half_up(spark):
    rows = [("u", "A", "A", 284, 1000), ("u", "B", "B", 281, 1000), ("u", "C", "C", 2, 3), ("u", "E", "E", 145, 1000)]
    assert ranking(spark, rows) == [("C", 0.67, 1), ("A", 0.28, 2), ("B", 0.28, 3), ("E", 0.15, 4)]


def test_equal_means_from_different_ratios_tie(spark):
    rows = [("u1", "A", "A", 1, 10), ("u2", "A", "A", 2, 10), ("u1", "B", "B", 3, 20)]
    assert ranking(spark, rows) == [("A", 0.15, 1), ("B", 0.15, 1)]


def test_renamed_campaign_gives_two_rows(spark):
    rows = [("u1", "A", "old", 1, 2), ("u2", "A", "new", 1, 1)]
    assert ranking(spark, rows) == [("new", 1.0, 1), ("old", 0.5, 2)]


def test_bands_and_top_users(spark):
    df = completion_rows(spark, [("u1", "A", "A", 0, 4), ("u2", "A", "A", 1, 4), ("u3", "A", "A", 3, 4), ("u4", "A", "A", 5, 4), ("u5", "A", "A", 4, 4), ("u6", "A", "A", 2, 0)])
    bands = sorted((r.band, r.users) for r in sc.completion_bands(df).collect())
    assert bands == [("over", 1), ("q1", 1), ("q3", 1), ("q4", 1), ("zero", 1)]
    users = state(spark, [(f"u{i:02d}", "A", i % 4, mar(1)) for i in range(15)] + [(None, "A", 9, mar(1))])
    top = [(r.position, r.userId, r.open_count) for r in sc.top_users(users).orderBy("position").collect()]
    assert top[:3] == [(1, "u03", 3), (2, "u07", 3), (3, "u11", 3)]
    assert len(top) == 10


def test_name_changes(spark):
    history = snapshots(spark, [("A", "x", 1, mar(1)), ("A", "x ", 1, mar(2)), ("B", "y", 1, mar(1)), ("C", "y", 1, mar(2)), ("D", "z", 1, mar(1))])
    got = sorted((r.campaign_id, r.campaign_name, r.names_for_id, r.ids_with_name) for r in camp.name_changes(history).collect())
    assert got == [("A", "x", 2, 1), ("A", "x ", 2, 1), ("B", "y", 1, 2), ("C", "y", 1, 2)]


def test_unique_snapshots_drop_null_ids_and_repeats(spark):
    rows = spark.createDataFrame(
        [(mar(1), "a.json", "A", ("A", ["2025-03-01", "2025-03-02"]), [("t",)]),
         (mar(1), "a_resend.json", "A", ("A", ["2025-03-01", "2025-03-02"]), [("t",)]),
         (mar(1), "a.json", None, ("N", None), [("t",)])],
        CAMPAIGN_FEED,
    )
    got = camp.unique_snapshots(camp.stamp_snapshots(rows)).collect()
    assert [(r.campaign_id, r.snapshot_date) for r in got] == [("A", mar(1))]


def test_plans_have_no_python_udf_or_cartesian_product(spark, small_folder):
    from openrank import catalog

    for name in ["engagement_ranking_report", "snapshot_lookup", "rank_movement", "approx_top_openers"]:
        plan = getattr(catalog, name)(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan, name
    lookup = catalog.snapshot_lookup(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in lookup
    top = catalog.top_users_per_campaign(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top and "Partial" in top


@pytest.mark.parametrize(
    "name,day",
    [
        ("acme_engagement_20260630.json", D(2026, 6, 30)),
        ("acme_engagement_20260630235959_retry2.json", D(2026, 6, 30)),
        ("acme_engagement_v2_20260630.json", D(2026, 6, 30)),
        ("acme-engagement-part1-of12-20260630.json", D(2026, 6, 30)),
        ("engagement20260630.json", D(2026, 6, 30)),
        ("engagement_99999999_20260630.json", D(2026, 6, 30)),
        ("20260630_engagement.json", None),
        ("acme_engagement_20261330.json", None),
        ("acme_engagement_20260630.json.gz", None),
        ("acme_campaign_20260630.json", None),
    ],
)
def test_run_date_of_a_file_name(spark, name, day):
    row = spark.createDataFrame([(name,)], "name string").select(run_date_from_file_name(F.col("name"), "engagement").alias("day")).first()
    found = re.search(file_date_pattern("engagement"), name)
    assert row.day == day and (found and found[1]) == (day and day.strftime("%Y%m%d"))
