"""Multi-day results as single declarative plans.

Because the state merge is a sum and a maximum, the state after any run
date is the stored starting state merged with the rollups of every run date
up to it. These helpers build those plans directly from the feeds, with no
loop over dates: Catalyst sees one plan, and the shuffles are keyed by
(run date, user, campaign), never by date alone.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.operators.campaigns import append_history, stamp_snapshots
from openrank.operators.events import accepted_events, prepare_events, rollup_activity


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    text = str(value)
    return dt.datetime.strptime(text, "%Y%m%d" if len(text) == 8 else "%Y-%m-%d").date()


def in_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows whose ``column`` lies in [start, end] (either bound optional)."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(as_date(end)))
    return df


def run_dates(campaigns: DataFrame, start=None, end=None) -> DataFrame:
    """Dates that have campaign rows: the runs that succeed. One row per day."""
    return in_range(campaigns, "feed_date", start, end).select("feed_date").distinct()


def run_date_list(campaigns: DataFrame, start=None, end=None) -> list[dt.date]:
    """The run dates on the driver; one value per day, so the list stays small."""
    return sorted(r.feed_date for r in run_dates(campaigns, start, end).collect())


def history_through(campaigns: DataFrame, stored: DataFrame, start=None, end=None) -> DataFrame:
    """Stored history plus the snapshot rows of every run date in the range."""
    return append_history(stored, stamp_snapshots(in_range(campaigns, "feed_date", start, end)))


def daily_rollups(events: DataFrame, dates: DataFrame | None = None, start=None, end=None) -> DataFrame:
    """Per-run-date rollups: events deduplicated within their date, cleaned and counted.

    With ``dates`` (a ``feed_date`` table), only those run dates are kept, so
    events of a failed run are not merged. The date table holds one row per
    day and is broadcast.
    """
    scoped = in_range(events, "feed_date", start, end)
    if dates is not None:
        scoped = scoped.join(F.broadcast(dates.select("feed_date")), "feed_date", "left_semi")
    return rollup_activity(accepted_events(prepare_events(scoped)))


def rollups_by_event_date(events: DataFrame, start, end) -> DataFrame:
    """Rollups of distinct records by the date they happened, whichever files brought them.

    ``feed_date`` is that date, or ``start`` for earlier events; those after ``end`` are left out.
    """
    accepted = in_range(accepted_events(prepare_events(events, per=())), "event_date", end=end)
    return rollup_activity(accepted.withColumn("feed_date", F.greatest("event_date", F.lit(as_date(start)))))
