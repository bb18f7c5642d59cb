"""The daily job end to end on small landing files.

All campaigns, users and events here are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from openrank.plans.daily import MissingCampaignFeed, run_daily
from openrank.sources.store import StateError, Warehouse

MON, TUE, WED = dt.date(2025, 2, 10), dt.date(2025, 2, 11), dt.date(2025, 2, 12)
OPENED, SENT, FAILED = "MESSAGE_OPENED", "MESSAGE_DELIVERED", "DELIVERY_FAILED"


def campaign(cid, steps):
    return {"id": cid, "details": {"name": cid.title(), "schedule": ["2025-02-01", "2025-04-30"]}, "steps": [{"templateId": f"{cid}-{k}"} for k in range(steps)]}


def event(user, cid, day, hour, action):
    return {"userId": user, "campaign": cid, "eventTimestamp": f"{day}T{hour:02d}:30:00.5", "action": action}


def write_text(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def deliver(landing, day, campaigns=None, events=None):
    token = day.strftime("%Y%m%d")
    for feed, records in (("campaign", campaigns), ("engagement", events)):
        if records is not None:
            write_text(landing, f"vendor_{feed}_{token}.json", json.dumps(records, indent=1, ensure_ascii=False))


@pytest.fixture()
def world():
    """Tea reminders grow from two to four steps on the second day; a running course keeps five."""
    root = tempfile.mkdtemp(prefix="openrank-daily-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    deliver(landing, MON, [campaign("tea", 2), campaign("run", 5)], [
        event("ana", "tea", MON, 7, SENT), event("ana", "tea", MON, 8, OPENED),
        event("ben", "tea", MON, 7, OPENED), event("ben", "tea", MON, 9, OPENED), event("ben", "tea", MON, 9, OPENED),
        event("cai", "run", MON, 6, OPENED), event("cai", "run", MON, 12, OPENED), event("eli", "run", MON, 6, FAILED),
        event(None, "run", MON, 6, OPENED), event("fay", "gone", MON, 6, OPENED),
    ])
    deliver(landing, TUE, [campaign("tea", 4), campaign("run", 5)], [event("cai", "run", TUE, 6, OPENED), event("dora", "tea", TUE, 6, OPENED)])
    return root, landing


MONDAY = [("Tea", 0.75, 1), ("Run", 0.4, 2)]
TUESDAY = [("Run", 0.6, 1), ("Tea", 0.58, 2)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def ranking(store, day):
    return [tuple(r) for r in store.read_report("ranking", day).collect()]


def stored(store, days):
    """Everything that a store holds for some days."""
    by_day = [(ranking(store, d), rows(store.read_report("overview", d)), rows(store.read_state_as_of(d)), rows(store.read_unmatched(d))) for d in days]
    return by_day, rows(store.read_history())


def test_added_steps_leave_earlier_completion_alone(spark, world):
    root, landing = world
    store = Warehouse(spark, f"{root}/store")
    assert [tuple(r) for r in run_daily(spark, store, landing, MON).ranking.collect()] == MONDAY
    run_daily(spark, store, landing, TUE)
    assert ranking(store, MON) == MONDAY and ranking(store, TUE) == TUESDAY
    assert {r.campaign_id: r.number_of_steps for r in store.read_report("overview", TUE).collect()} == {"tea": 4, "run": 5}


@pytest.mark.parametrize("content", [None, []])
def test_day_without_events_carries_state(spark, world, content):
    root, landing = world
    deliver(landing, WED, [campaign("tea", 4)], content)
    store = Warehouse(spark, f"{root}/store")
    for day in (MON, TUE, WED):
        run_daily(spark, store, landing, day)
    assert rows(store.read_state_as_of(WED)) == rows(store.read_state_as_of(TUE))
    assert ranking(store, WED) == TUESDAY
    assert store.read_report("overview", WED).count() == 1


def test_missing_campaign_file_fails_before_any_write(spark, world):
    root, landing = world
    with pytest.raises(MissingCampaignFeed):
        run_daily(spark, Warehouse(spark, f"{root}/store"), landing, WED)
    assert not os.path.exists(f"{root}/store")


def test_unusable_state_is_an_error_and_nothing_is_written(spark, world):
    root, landing = world
    store, version = Warehouse(spark, f"{root}/store"), f"{root}/store/internal/user_state/as_of=2025-02-09"
    os.makedirs(version)
    with pytest.raises(StateError):
        run_daily(spark, store, landing, MON)
    # A deliberately wrong schema, made up for the test.
    spark.createDataFrame([("ana", "tea", "many")], "userId string, campaign string, open_count string").write.mode("overwrite").parquet(version)
    with pytest.raises(StateError):
        run_daily(spark, store, landing, MON)
    assert store.snapshot_dates() == {} and store.runs() == {}


def test_campaign_names_survive_csv_round_trip(spark, world):
    root, landing = world
    # Made-up names with commas, quotes, blanks, non-ASCII letters, a null and an empty one.
    odd = ["", "one, two", 'the "best"', "blank after ", " blank before", "Größe ñ", None, "z" * 300]
    deliver(landing, MON, [campaign("tea", 1) | {"id": f"c{k}", "details": {"name": n, "schedule": None}} for k, n in enumerate(odd)])
    store = Warehouse(spark, f"{root}/store")
    run_daily(spark, store, landing, MON)
    assert {r.campaign_id: r.campaign_name for r in store.read_report("overview", MON).collect()} == {f"c{k}": n for k, n in enumerate(odd)}


def test_later_activity_moves_a_user_to_the_new_step_count(spark, world):
    root, landing = world
    deliver(landing, TUE, events=[event("ben", "tea", TUE, 5, SENT), event("cai", "run", MON, 12, OPENED)])
    store = Warehouse(spark, f"{root}/store")
    run_daily(spark, store, landing, MON)
    run_daily(spark, store, landing, TUE)
    state = {(r.userId, r.campaign): (r.open_count, r.last_event_date) for r in store.read_state_as_of(TUE).collect()}
    assert state[("ben", "tea")] == (2, TUE)
    assert state[("cai", "run")] == (3, MON)
    assert ranking(store, TUE) == [("Run", 0.6, 1), ("Tea", 0.5, 2)]
