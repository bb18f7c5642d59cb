"""Erase users from everything that daily runs stored, and reissue the rankings."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openrank.operators.scoring import present_ranking
from openrank.plans.backfill import date_table
from openrank.plans.timeline import ranking_timeline
from openrank.sources.scratch import shared_folder
from openrank.sources.store import Warehouse


def erase_users(spark: SparkSession, warehouse: Warehouse, users: DataFrame) -> None:
    """Erase the ids in column ``userId``, compared exactly, and write every stored ranking again.

    The ids go on a stored list first, by their hashes, so that no later run
    brings them back and an erasure that stopped part-way can be repeated.
    State versions, set-aside events, unmatched users and the records that
    runs took in lose their rows; only folders that hold any are rewritten.
    """
    shared_folder(spark)
    warehouse.list_erased(users)
    tables = {warehouse.state: "as_of", warehouse.quarantine: "feed_date", warehouse.unmatched: "report_date", warehouse.taken_in: "run_date"}
    for base, column in tables.items():
        warehouse.erase_stored(base, column)
    reissue_rankings(warehouse, warehouse.ranking_dates())


def reissue_rankings(warehouse: Warehouse, dates: list[dt.date]) -> None:
    """Write the rankings of some run dates again, from the state versions and the history as they are stored."""
    if not dates or not warehouse.state_versions():
        return
    report_dates = date_table(warehouse.spark, dates, "report_date")
    ranked = ranking_timeline(warehouse.read_state_values(), warehouse.read_history(), report_dates, max(dates)).checkpoint()
    warehouse.write_reports_by_date({("ranking", day): present_ranking(ranked.where(F.col("report_date") == F.lit(day))) for day in dates})
