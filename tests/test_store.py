"""The dated store: partitions per date, completion markers, replacement on rerun."""

import datetime as dt
import os
import tempfile
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from openrank.plans.backfill import backfill
from openrank.schemas import SNAPSHOT, USER_STATE
from openrank.sources.scratch import stored_once
from openrank.sources.store import StateError, Warehouse
from openrank.sources.tables import CAMPAIGN_FEED, ENGAGEMENT_EVENTS

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def snaps(spark, rows):
    return spark.createDataFrame([(c, c, s, None, None, d) for c, s, d in rows], SNAPSHOT)


def test_snapshot_dates_replace_only_themselves_even_when_empty(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="openrank-store-"))
    store.write_snapshot_history(snaps(spark, [("A", 1, D1), ("B", 2, D1), ("A", 3, D2)]), [D1, D2])
    assert sorted(store.snapshot_dates()) == [D1, D2]
    store.write_snapshot_date(snaps(spark, [("C", 4, D1)]), D1)
    assert sorted((r.campaign_id, r.snapshot_date) for r in store.read_history().collect()) == [("A", D2), ("C", D1)]
    store.write_snapshot_date(spark.createDataFrame([], SNAPSHOT), D1)
    assert [(r.campaign_id, r.snapshot_date) for r in store.read_history().collect()] == [("A", D2)]
    assert [r.campaign_id for r in store.read_history(through=D1).collect()] == []


def test_state_versions_are_read_by_date_and_need_a_marker(spark):
    root = tempfile.mkdtemp(prefix="openrank-store-")
    store = Warehouse(spark, root)
    v1 = spark.createDataFrame([("u", "A", 1, D1)], USER_STATE)
    v2 = spark.createDataFrame([("u", "A", 3, D2)], USER_STATE)
    store.write_state_version(v1, D1)
    store.write_state_version(v2, D2)
    assert store.read_state_as_of(D2).first().open_count == 3
    assert store.read_state_before(D2)[1] == D1
    os.remove(os.path.join(root, "internal", "user_state", "as_of=2024-03-02", "_SUCCESS"))
    assert store.read_state_as_of(D2).first().open_count == 1
    assert sorted(store.state_versions()) == [D1]


def test_ranking_file_keeps_rank_then_name_order(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="openrank-store-"))
    rows = [("b", 0.5, 2), (None, 0.1, 3), ("a", 0.9, 1), ("c", 0.5, 2), ("a2", 0.9, 1)]
    ranking = spark.createDataFrame(rows, "campaign_name string, average_percent_completion double, rank int").repartition(4)
    folder = store.write_ranking(ranking, D1)
    parts = [n for n in os.listdir(folder) if n.endswith(".csv")]
    assert len(parts) == 1
    back = [tuple(r) for r in store.read_report("ranking", D1).collect()]
    assert back == [("a", 0.9, 1), ("a2", 0.9, 1), ("b", 0.5, 2), ("c", 0.5, 2), (None, 0.1, 3)]


def test_a_rebuild_stores_only_changed_state_rows_between_whole_versions(spark):
    """Made-up users: many that are active once, and one that is active daily."""
    root = tempfile.mkdtemp(prefix="openrank-store-")
    store, days = Warehouse(spark, root), [dt.date(2024, 3, 30) + dt.timedelta(days=k) for k in range(4)]
    campaigns = spark.createDataFrame([(d, "c.json", "A", None, None) for d in days], CAMPAIGN_FEED)
    seen = [(days[0], f"u{k}") for k in range(50)] + [(d, "daily") for d in days]
    events = spark.createDataFrame([(d, "e.json", u, "A", f"{d}T08:00:00", "MESSAGE_OPENED") for d, u in seen], ENGAGEMENT_EVENTS)
    backfill(spark, store, campaigns, events, days[0], days[-1])
    held = {str(r.as_of): r["count"] for r in spark.read.parquet(store.state).groupBy("as_of").count().collect()}
    assert held == {"2024-03-30": 51, "2024-03-31": 1, "2024-04-01": 51, "2024-04-02": 1}
    for k, day in enumerate(days):
        state = {r.userId: (r.open_count, r.last_event_date) for r in store.read_state_as_of(day).collect()}
        assert len(state) == 51 and state["u7"] == (1, days[0]) and state["daily"] == (k + 1, day)


def test_a_version_that_rests_on_an_incomplete_one_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="openrank-store-")
    store, days = Warehouse(spark, root), [D1, D2, D2 + dt.timedelta(days=1)]
    for k, day in enumerate(days):
        store.write_state_version(spark.createDataFrame([(f"u{k}", "A", 1, day)], USER_STATE), day, whole=k == 0)
    assert {r.userId for r in store.read_state_as_of(days[2]).collect()} == {"u0", "u1", "u2"}
    os.remove(os.path.join(root, "internal", "user_state", f"as_of={D2}", "_SUCCESS"))
    assert store.read_state_before(D2)[1] == D1 and sorted(store.state_versions()) == [D1]
    with pytest.raises(StateError):
        store.read_state_as_of(days[2])


def test_work_that_several_jobs_share_is_kept_as_a_table(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 7 = 0, null, repeat('tea ', 50)) AS text")
    kept = stored_once(rows)
    assert kept.exceptAll(rows).count() == 0 and kept.count() == 1000
    files = [f.removeprefix("file:").replace("///", "/") for f in kept.inputFiles()]
    assert all(f.endswith(".parquet") for f in files) and sum(map(os.path.getsize, files)) < 100_000


def test_stored_tables_take_less_room_than_their_user_ids(spark):
    # Made-up users with random ids, as real ones are.
    n = 50_000
    state = spark.range(n).selectExpr("md5(cast(id as string)) as userId", "'tea' as campaign", "id as open_count", "date'2024-03-01' as last_event_date")
    store = Warehouse(spark, tempfile.mkdtemp(prefix="openrank-store-"))
    day = dt.date(2024, 3, 1)
    store.write_state_version(state, day)
    store.write_dated(state.withColumn("report_date", F.lit(day)), store.unmatched, "report_date", [day])
    for rows in (store.read_state_as_of(day), spark.read.parquet(store.unmatched), stored_once(state)):
        assert rows.count() == n
        assert sum(os.path.getsize(urlparse(f).path) for f in rows.inputFiles()) < 32 * n
