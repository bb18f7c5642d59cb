"""How rows move between tasks: what keeps a job's memory and disk use in step with its input.

All users and events here are made up for the tests.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from openrank import catalog
from openrank.plans import daily
from openrank.schemas import USER_STATE
from openrank.sources.store import Warehouse, deal_by_week
from openrank.sources.tables import TABLE_SCHEMAS
from tests.test_daily import MON, TUE, world

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_records_are_sorted_only_after_they_were_dealt(spark):
    folder = tempfile.mkdtemp(prefix="openrank-feeds-")
    event = (D1, "b.json", "ana", "tea", "2024-03-01T08:00:00", "MESSAGE_OPENED")
    tables = {name: [] for name in TABLE_SCHEMAS} | {"engagement_events": [event, (D1, "a.json", *event[2:]), (D2, *event[1:])]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    found = catalog.events_dedup(spark, folder)
    assert sorted((r.feed_date, r.source_file) for r in found.collect()) == [(D1, "a.json"), (D2, "b.json")]
    dealt, as_read = plan(catalog.events_dedup(spark, folder)).split("Exchange", 1)
    assert "Sort" in dealt and "Sort" not in as_read


def test_users_are_erased_without_dealing_or_copying_the_other_rows(spark, monkeypatch):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="openrank-store-"))
    for day in (D1, D2):
        store.write_state_version(spark.createDataFrame([("ana", "tea", 1, day), ("ben", "tea", 2, day)], USER_STATE), day)
    store.list_erased(spark.createDataFrame([("ana",)], "userId string"))
    written = []
    write = Warehouse._write_partitions
    monkeypatch.setattr(Warehouse, "_write_partitions", lambda self, df, *a, **k: written.append((plan(df), k)) or write(self, df, *a, **k))
    assert store.erase_stored(store.state, "as_of") == [D1, D2]
    assert [(r.userId, r.open_count) for r in store.read_state_as_of(D2).collect()] == [("ben", 2)]
    (rest, options), = written
    assert "FileScan parquet [userId" in rest and options == {"gathered": True}


def test_the_state_is_put_together_once_after_a_daily_run(spark, world):
    root, landing = world
    store = Warehouse(spark, f"{root}/store")
    for day in (MON, TUE):
        run = daily.run_daily(spark, store, landing, day)
    assert "Exchange" not in plan(run.state)
    assert sorted(map(tuple, run.state.collect())) == sorted(map(tuple, store.read_state_as_of(TUE).collect()))


def test_a_users_rows_of_one_week_are_dealt_together(spark):
    monday = dt.date(2024, 3, 4)
    rows = spark.createDataFrame([("ana", monday + dt.timedelta(days=i)) for i in range(14)], "userId string, report_date date").repartition(3)
    joining = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joining, "false")
    try:
        dealt = deal_by_week(rows, "report_date")
        assert dealt.columns == rows.columns
        tasks = dealt.select("report_date", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(joining)
    assert len(tasks) == 14
    for week in (0, 1):
        assert len({r.task for r in tasks if (r.report_date - monday).days // 7 == week}) == 1
