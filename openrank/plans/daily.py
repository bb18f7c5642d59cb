"""The daily job: one run date's files in, history and state advanced, reports out.

Order of work for run date D:

1. Pick D's campaign and event files by name and read them with declared
   schemas. No campaign rows means the run fails here, before any write.
2. Load the latest complete state version before D (an absent state folder
   means a first run) and the complete history before D. Unusable stored
   state is an error and nothing is written.
3. Store, as concurrent jobs, D's snapshot rows (replacing D's partition),
   the overview CSV, unusable campaign elements, rejected events, and the
   state merged with D's rollup as version D (the changed rows, once a month all).
4. Read version D and the history through D back, score, rank, and write
   the ranking CSV and the unmatched state rows.

Every write replaces only D's own folders and none of them is read by the
same run, so rerunning D after a failure or a correction gives the same
result as running it once.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openrank.operators.campaigns import flatten_campaigns, stamp_snapshots, unique_snapshots, validate_campaigns
from openrank.operators.events import accepted_events, prepare_events, rejected_events, rollup_activity
from openrank.operators.scoring import lookup_exact, rank_report, unmatched_state
from openrank.operators.state import merge_changed, merge_state
from openrank.plans.rebuild import as_date
from openrank.schemas import STATE_KEYS
from openrank.sources.landing import (
    CAMPAIGN_FEED,
    EVENT_FEED,
    files_for_date,
    read_campaign_files,
    read_event_files,
)
from openrank.sources.scratch import stored_once
from openrank.sources.store import Warehouse


class MissingCampaignFeed(RuntimeError):
    """The run date has no campaign rows, so the run cannot go ahead."""


@dataclass
class DailyRun:
    """Lazy views of what one daily run stored."""

    run_date: object
    state: DataFrame
    history: DataFrame
    ranking: DataFrame
    unmatched: DataFrame


def run_daily(
    spark: SparkSession,
    warehouse: Warehouse,
    landing: str,
    run_date,
    lines: bool = False,
    element_per_line: bool = False,
    count_once: bool = False,
) -> DailyRun:
    """Run the daily job for ``run_date`` over the files in ``landing``.

    Event files are JSON arrays by default; ``lines`` reads JSON Lines and
    ``element_per_line`` reads arrays written one element per line with a
    splittable scan, for daily files too large for one task. With ``count_once``,
    records that earlier runs took in are ignored, so files that repeat them change
    nothing; all runs of a store should agree on this. Users erased from the store stay out.
    """
    day = as_date(run_date)
    token = day.strftime("%Y%m%d")
    campaign_paths = files_for_date(spark, landing, CAMPAIGN_FEED, token)
    if not campaign_paths:
        raise MissingCampaignFeed(f"no campaign file for {day} in {landing}")
    campaigns = read_campaign_files(spark, campaign_paths)
    if campaigns.limit(1).count() == 0:
        raise MissingCampaignFeed(f"the campaign files for {day} hold no campaigns")
    events = read_event_files(spark, files_for_date(spark, landing, EVENT_FEED, token), lines, element_per_line)

    prior_state, prior_date = warehouse.read_state_before(day)
    first = day if prior_date is None else None
    warehouse.distrust_after(day)
    warehouse.log_runs([day], first, complete=False)
    events = warehouse.without_erased(events)
    if count_once:
        events = warehouse.take_in(events.withColumn("feed_date", F.lit(day)), [day])

    snapshots = unique_snapshots(stamp_snapshots(campaigns, F.lit(day)))
    # Dealt by user and campaign, the events need no further shuffle up to the merge, nor does the state.
    prepared = prepare_events(events.repartition(*STATE_KEYS))
    rollup = rollup_activity(accepted_events(prepared))
    whole = bool(warehouse.whole_dates([day], prior_date))
    merged = (merge_state if whole else merge_changed)(prior_state, rollup)

    # The day's writes are independent Spark jobs; they run concurrently.
    with ThreadPoolExecutor(max_workers=5) as pool:
        writes = [
            pool.submit(warehouse.write_snapshot_date, snapshots, day),
            pool.submit(warehouse.write_overview, flatten_campaigns(campaigns), day),
            pool.submit(
                warehouse.write_one_date, validate_campaigns(campaigns), warehouse.campaign_rejects, "feed_date", day
            ),
            pool.submit(warehouse.write_one_date, rejected_events(prepared), warehouse.quarantine, "feed_date", day),
            pool.submit(warehouse.write_state_version, merged, day, whole),
        ]
        for write in writes:
            write.result()

        state = stored_once(warehouse.read_state_as_of(day))
        history = warehouse.read_history(through=day)
        ranking = rank_report(lookup_exact(state, history))
        unmatched = unmatched_state(state, history)
        reports = [
            pool.submit(warehouse.write_ranking, ranking, day),
            pool.submit(
                warehouse.write_one_date,
                unmatched.withColumn("report_date", F.lit(day)),
                warehouse.unmatched,
                "report_date",
                day,
            ),
        ]
        for write in reports:
            write.result()
    warehouse.log_runs([day], first, complete=True)
    return DailyRun(day, state, history, ranking, unmatched)
