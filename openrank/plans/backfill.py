"""Multi-day rebuilds that leave the store exactly as daily runs in date order would.

Instead of looping the daily job over dates, a rebuild computes every run
date's outputs in a few distributed jobs: one partitioned write of all
snapshot dates, one of all state versions, one of all rejected events, and
small per-date report files. The state merge is associative, so the result
equals running the days one by one.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from openrank.operators.campaigns import flatten_campaigns, stamp_snapshots, unique_snapshots
from openrank.operators.events import accepted_events, judge_events, prepare_events, rejected_events, rollup_activity
from openrank.operators.scoring import present_ranking, unmatched_by_date
from openrank.operators.state import changed_versions, merge_state, state_changes
from openrank.plans.rebuild import as_date, in_range, run_date_list
from openrank.plans.timeline import ranking_timeline
from openrank.schemas import STATE_KEYS
from openrank.sources.scratch import shared_folder, stored_once
from openrank.sources.store import Warehouse


def date_table(spark: SparkSession, dates, column: str) -> DataFrame:
    """A one-column table of dates (one row per day)."""
    schema = StructType([StructField(column, DateType())])
    return spark.createDataFrame([(as_date(d),) for d in dates], schema)


def seed(warehouse: Warehouse, state: DataFrame, history: DataFrame, as_of) -> None:
    """Store a starting state as version ``as_of`` and a starting snapshot history.

    The state is normalised to one row per pair and the history to one row
    per campaign and date, as every stored version is.
    """
    day = as_date(as_of)
    warehouse.write_state_version(merge_state(state), day)
    unique = unique_snapshots(history)
    dates = sorted(r.snapshot_date for r in unique.select("snapshot_date").distinct().collect())
    if dates:
        warehouse.write_snapshot_history(unique, dates)


def backfill(
    spark: SparkSession,
    warehouse: Warehouse,
    campaigns: DataFrame,
    events: DataFrame,
    start,
    end,
    reports: bool = True,
    count_once: bool = False,
) -> list[dt.date]:
    """Rebuild history, state versions, rejects and reports for every run date in [start, end].

    ``campaigns`` and ``events`` carry ``feed_date`` (the run date of their
    file), for example as read from the landing folder or from parquet
    copies of the feeds. The rebuild starts from the latest complete state
    version and history before ``start``. Dates without campaign rows are
    failed runs: nothing is stored for them and their events are not merged.
    With ``count_once``, a record counts only in the first run ever that takes it
    in; all runs of a store should agree on this. Users erased from the store stay out.
    Later runs than ``end`` are marked incomplete, as the state that they built on changes.
    Returns the run dates written.
    """
    start, end = as_date(start), as_date(end)
    shared_folder(spark)
    dates = run_date_list(campaigns, start, end)
    if not dates:
        return []
    prior_state, prior_date = warehouse.read_state_before(dates[0])
    first = dates[0] if prior_date is None else None
    warehouse.distrust_after(dates[-1])
    warehouse.log_runs(dates, first, complete=False)
    scoped = in_range(campaigns, "feed_date", start, end)
    runs = date_table(spark, dates, "feed_date")
    as_of = runs.withColumnRenamed("feed_date", "as_of")
    delivered = warehouse.without_erased(in_range(events, "feed_date", start, end).join(F.broadcast(runs), "feed_date", "left_semi"))
    # Records taken in are distinct already. Dealt by user and campaign, all steps up to the changes need no further shuffle.
    prepared = judge_events(warehouse.take_in(delivered, dates).repartition(*STATE_KEYS)) if count_once else prepare_events(delivered.repartition(*STATE_KEYS))

    # Independent writes run as concurrent Spark jobs; each waits only for what it reads.
    with ThreadPoolExecutor(max_workers=3) as pool:
        snapshots = pool.submit(
            warehouse.write_snapshot_history, unique_snapshots(stamp_snapshots(scoped)), dates
        )
        rejects = pool.submit(
            warehouse.write_dated, rejected_events(prepared), warehouse.quarantine, "feed_date", dates
        )
        base_date = prior_date or (start - dt.timedelta(days=1))
        changes = stored_once(state_changes(prior_state, rollup_activity(accepted_events(prepared)), base_date))
        whole = warehouse.whole_dates(dates, prior_date)
        versions = pool.submit(warehouse.write_state_versions, changed_versions(changes, dates, whole), dates, whole)
        snapshots.result()
        left_out = unmatched_by_date(changes, warehouse.read_history(through=end), as_of, end)
        unmatched = pool.submit(warehouse.write_dated, left_out, warehouse.unmatched, "report_date", dates)
        if reports:
            write_reports(spark, warehouse, scoped, changes, dates, end)
        versions.result()
        unmatched.result()
        rejects.result()
    warehouse.log_runs(dates, first, complete=True)
    return dates


def write_reports(spark, warehouse: Warehouse, campaigns: DataFrame, changes: DataFrame, dates, end) -> None:
    """Overview and ranking CSVs of every run date, from one materialised table each."""
    history = warehouse.read_history(through=end)
    report_dates = date_table(spark, dates, "report_date")
    ranked = ranking_timeline(changes, history, report_dates, end).checkpoint()
    overview = flatten_campaigns(campaigns, "feed_date").checkpoint()
    frames = {}
    for day in dates:
        frames[("ranking", day)] = present_ranking(ranked.where(F.col("report_date") == F.lit(day)))
        frames[("overview", day)] = overview.where(F.col("feed_date") == F.lit(day)).drop("feed_date")
    warehouse.write_reports_by_date(frames)


def resume(
    spark: SparkSession, warehouse: Warehouse, campaigns: DataFrame, events: DataFrame, end, count_once: bool = False
) -> list[dt.date]:
    """Carry on after a stopped run: rebuild from the first run date that lacks any of its outputs.

    Dates before the store's starting state are left alone.
    """
    versions, runs = warehouse.state_versions(), warehouse.runs()
    starts = [day + dt.timedelta(days=1) for day in versions if day not in runs] or list(runs)
    if not starts:
        raise RuntimeError(f"no complete state version under {warehouse.state}")
    complete = warehouse.complete_runs()
    missing = [day for day in run_date_list(campaigns, min(starts), as_date(end)) if day not in complete]
    return backfill(spark, warehouse, campaigns, events, missing[0], end, count_once=count_once) if missing else []


def reprocess(
    spark: SparkSession, warehouse: Warehouse, campaigns: DataFrame, events: DataFrame, start, end, count_once: bool = False
) -> list[dt.date]:
    """Recompute from ``start`` onward after a corrected delivery, from the state stored before it."""
    return backfill(spark, warehouse, campaigns, events, start, end, count_once=count_once)
