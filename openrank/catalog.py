"""Named analyses over a folder of feed tables.

Each function takes a SparkSession and the folder holding the parquet
tables ``campaign_feed``, ``engagement_events``, ``campaign_snapshot_base``
and ``user_state_base``, and returns a DataFrame. Multi-day results are
computed as single plans (see :mod:`openrank.plans.rebuild` and
:mod:`openrank.plans.timeline`); jobs that must leave files behind write them
under a fresh folder in the shared checkpoint folder.

Run dates default to the whole range that the campaign feed covers; ``start`` and
``end`` narrow it. The stored tables are taken as they stood before ``start``.
"""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openrank.operators import campaigns as camp
from openrank.operators import events as ev
from openrank.operators import certainty, messages
from openrank.operators import scoring as sc
from openrank.operators import sketches
from openrank.operators.state import merge_state, merge_summary, state_changes
from openrank.plans import rebuild, timeline
from openrank.plans.backfill import backfill, date_table, seed
from openrank.plans.erase import erase_users as erase_stored_users
from openrank.schemas import EVENT_KEYS
from openrank.sources.scratch import new_work_folder
from openrank.sources.store import Warehouse
from openrank.sources.tables import read_table


class Feeds:
    """The four tables of one folder, read with declared schemas, and the run dates to cover.

    Without ``start`` or ``end``, that bound is the first or last date of the campaign feed.
    """

    def __init__(self, spark: SparkSession, folder: str, start=None, end=None):
        self.spark = spark
        self.campaigns = read_table(spark, folder, "campaign_feed")
        self.events = read_table(spark, folder, "engagement_events")
        self.stored_history = read_table(spark, folder, "campaign_snapshot_base")
        self.stored_state = read_table(spark, folder, "user_state_base")
        self._bounds = start, end

    @cached_property
    def window(self) -> tuple[dt.date, dt.date]:
        """First and last run date."""
        start, end = self._bounds
        if start is None or end is None:
            first, last = self.campaigns.agg(F.min("feed_date"), F.max("feed_date")).first()
            if first is None:
                raise ValueError("the campaign feed is empty: give the first and last run date")
            start, end = start or first, end or last
        return rebuild.as_date(start), rebuild.as_date(end)

    @property
    def start(self) -> dt.date:
        return self.window[0]

    @property
    def end(self) -> dt.date:
        return self.window[1]

    @property
    def stored_as_of(self) -> dt.date:
        """The date the stored tables are taken to stand for: the day before the first run."""
        return self.start - dt.timedelta(days=1)

    def history(self, through=None) -> DataFrame:
        """Stored history plus every run date's snapshot rows up to ``through``."""
        return rebuild.history_through(self.campaigns, self.stored_history, None, through)

    def rollups(self, through=None) -> DataFrame:
        """Per-date rollups of the successful run dates up to ``through``."""
        through = through or self.end
        dates = rebuild.run_dates(self.campaigns, self.start, through)
        return rebuild.daily_rollups(self.events, dates, self.start, through)

    def state(self, through=None) -> DataFrame:
        """The user state after the run of ``through``, or of the last run date."""
        return merge_state(self.stored_state, self.rollups(through))

    def changes(self) -> DataFrame:
        return state_changes(self.stored_state, self.rollups(), self.stored_as_of)

    def completion(self) -> DataFrame:
        return sc.user_completion(sc.lookup_exact(self.state(), self.history(self.end)))

    def cleaned_per_date(self) -> DataFrame:
        """Every feed date's counted events: deduplicated within the date, cleaned."""
        return ev.accepted_events(ev.prepare_events(self.events))


# ---------------------------------------------------------------- campaigns


def campaign_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every campaign element flattened to id, name, step count, start and end date."""
    return camp.flatten_campaigns(Feeds(spark, folder).campaigns)


def snapshot_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened campaigns stamped with the run date of their file."""
    return camp.stamp_snapshots(Feeds(spark, folder).campaigns).select(*camp.SNAPSHOT_COLUMNS)


def snapshot_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history plus every run date's snapshot, one row per campaign and date."""
    return Feeds(spark, folder).history()


def snapshot_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per campaign version with the dates it held, stored as a change-only table."""
    warehouse = Warehouse(spark, new_work_folder(spark, "versions"))
    return warehouse.write_versions(camp.change_history(Feeds(spark, folder).history()))


def snapshot_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Change-only history expanded back to one row per campaign and day."""
    history = Feeds(spark, folder).history()
    return camp.carry_forward(camp.change_history(history), history)


def campaign_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that changed name and names shared by several ids."""
    return camp.name_changes(Feeds(spark, folder).history())


def campaign_step_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a campaign gained steps, and how many."""
    feeds = Feeds(spark, folder)
    return camp.step_changes(feeds.stored_history.unionByName(camp.stamp_snapshots(feeds.campaigns).select(*feeds.stored_history.columns)))


def campaign_schedule_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign snapshots listed before their start or after their end date."""
    return camp.schedule_drift(Feeds(spark, folder).history())


def campaign_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign elements that cannot be used, with problem codes, stored per run date apart from the history."""
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark, new_work_folder(spark, "campaign-rejects"))
    dates = [r.feed_date for r in feeds.campaigns.select("feed_date").distinct().collect()]
    return _stored_by_date(warehouse, warehouse.campaign_rejects, camp.validate_campaigns(feeds.campaigns), dates)


def _stored_by_date(warehouse: Warehouse, base: str, rows: DataFrame, dates) -> DataFrame:
    """Store ``rows`` one folder per ``feed_date`` under ``base`` and read the stored table back."""
    warehouse.write_dated(rows, base, "feed_date", dates)
    stored = warehouse.spark.read.schema(rows.schema).option("basePath", base).parquet(base)
    return stored.select(*rows.columns)


def campaign_overview_report(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Overview of one run date's campaign files (the last, unless given), also written as that date's CSV folder."""
    feeds = Feeds(spark, folder)
    day = rebuild.as_date(run_date or feeds.end)
    overview = camp.flatten_campaigns(feeds.campaigns.where(F.col("feed_date") == F.lit(day)))
    warehouse = Warehouse(spark, new_work_folder(spark, "overview"))
    warehouse.write_overview(overview, day)
    return overview


# ------------------------------------------------------------------- events


def events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Event records deduplicated within each run date."""
    # A least file name is found by sorting. Dealt first, records are sorted in small parts, not once more in each part of the table as read.
    return ev.dedup_events(Feeds(spark, folder).events.repartition("feed_date", *EVENT_KEYS)).select(
        "feed_date", "userId", "campaign", "action", "eventTimestamp", "source_file"
    )


def events_drop_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated events without failed deliveries or null actions."""
    return ev.drop_failed(ev.dedup_events(Feeds(spark, folder).events)).select(
        "feed_date", "userId", "campaign", "action", "eventTimestamp"
    )


def event_timestamp_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's timestamp text as a local date-time and date, or nulls."""
    return ev.with_event_time(Feeds(spark, folder).events).select(
        "eventTimestamp", "event_ts", "event_date", "valid"
    )


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Event records set aside because they cannot be attributed or dated, stored per run date."""
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark, new_work_folder(spark, "quarantine"))
    dates = [r.feed_date for r in feeds.events.select("feed_date").distinct().collect()]
    return _stored_by_date(warehouse, warehouse.quarantine, ev.rejected_events(ev.prepare_events(feeds.events)), dates)


def activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Opens and latest event date per run date, user and campaign."""
    return ev.rollup_activity(Feeds(spark, folder).cleaned_per_date())


def cross_day_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered on more than one run date."""
    return ev.cross_day_resends(Feeds(spark, folder).events)


def late_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records per run date by days between event date and file date."""
    return ev.late_event_profile(Feeds(spark, folder).events)


def daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and distinct records and files per run date and action."""
    return ev.daily_action_counts(Feeds(spark, folder).events)


def campaign_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active users, deliveries, opens and other actions per campaign and event date."""
    return ev.campaign_daily_activity(Feeds(spark, folder).cleaned_per_date())


def time_to_open(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, opened ones and the median time to open per campaign."""
    return messages.time_to_open(Feeds(spark, folder).events)


def campaign_drop_off(spark: SparkSession, folder: str) -> DataFrame:
    """Users who got, opened and dropped out after each message of a campaign."""
    return messages.drop_off(Feeds(spark, folder).events)


def message_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Share of opened messages by how many a user had already got in the week before."""
    return messages.fatigue(Feeds(spark, folder).events)


# -------------------------------------------------------------------- state


def state_merge(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """The stored state merged with one run date's rollup (the first, unless given)."""
    feeds = Feeds(spark, folder)
    day = rebuild.as_date(run_date or feeds.start)
    rollup = ev.rollup_activity(feeds.cleaned_per_date()).where(F.col("feed_date") == F.lit(day))
    return merge_state(feeds.stored_state, rollup)


def final_user_state(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The user state after every run date of the window, as one plan."""
    return Feeds(spark, folder, start, end).state()


def user_state_as_of(spark: SparkSession, folder: str, as_of: str = "2024-04-15") -> DataFrame:
    """The user state as it stood at the end of ``as_of``, read from the stored version of that date."""
    return rebuild_window(spark, folder, end=as_of, reports=False).read_state_as_of(as_of)


def state_merge_summary(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Per calendar date of the window: pairs inserted, updated and carried, opens added."""
    feeds = Feeds(spark, folder, start, end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(feeds.start), F.lit(feeds.end))).alias("feed_date")
    )
    return merge_summary(feeds.changes(), days)


def top_users_per_campaign(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The ten users with most opens per campaign in the final state."""
    return sc.top_users(Feeds(spark, folder, start, end).state())


# ---------------------------------------------------------------- matching


def snapshot_lookup(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Final state rows with the step count their campaign had on their last active date."""
    feeds = Feeds(spark, folder, start, end)
    return sc.lookup_exact(feeds.state(), feeds.history())


def snapshot_asof_lookup(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Final state rows matched to the campaign version in force on their last active date."""
    feeds = Feeds(spark, folder, start, end)
    return sc.lookup_as_of(feeds.state(), camp.change_history(feeds.history()))


def unmatched_users(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Final state rows that exact-date matching drops, with the reason, as stored beside the last run's report."""
    feeds, warehouse = Feeds(spark, folder, start, end), Warehouse(spark, new_work_folder(spark, "unmatched"))
    warehouse.write_one_date(sc.unmatched_state(feeds.state(), feeds.history()), warehouse.unmatched, "report_date", feeds.end)
    return warehouse.read_unmatched(feeds.end)


def unmatched_users_by_date(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The state rows that each run date's ranking left out, as the rebuild stored them per date."""
    warehouse = rebuild_window(spark, folder, start, end, reports=False)
    return warehouse.read_unmatched_history()


def never_reached_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whom a campaign never reached, because every delivery failed."""
    feeds = Feeds(spark, folder)
    return ev.never_reached(feeds.events, feeds.stored_state)


def feed_coverage_gaps(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Campaign and date pairs with last-active users but no snapshot."""
    feeds = Feeds(spark, folder, start, end)
    return sc.coverage_gaps(feeds.state(), feeds.history())


def user_completion(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Each matched user's opens over the step count on their last active date."""
    return Feeds(spark, folder, start, end).completion()


def campaign_average(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Unweighted mean completion per campaign name and id."""
    return sc.campaign_means(Feeds(spark, folder, start, end).completion()).select(
        "campaign_name", "campaign_id", "average_percent_completion"
    )


def campaign_dense_rank(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Campaigns ranked by mean completion, dense, highest first."""
    ranked = sc.dense_rank_campaigns(sc.campaign_means(Feeds(spark, folder, start, end).completion()))
    return ranked.select("campaign_name", "campaign_id", "average_percent_completion", "rank")


def rank_certainty(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Each campaign's rank and the range it would lie in had chance picked other users."""
    return certainty.rank_certainty(Feeds(spark, folder, start, end).completion())


def ranking_order(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The presented ranking: name, two-place mean, rank, in rank then name order."""
    return sc.present_ranking(sc.dense_rank_campaigns(sc.campaign_means(Feeds(spark, folder, start, end).completion())))


def completion_distribution(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Users per campaign and completion band."""
    return sc.completion_bands(Feeds(spark, folder, start, end).completion())


def retroactive_penalty_check(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Point-in-time mean against a naive mean on the latest step count."""
    feeds = Feeds(spark, folder, start, end)
    return sc.retroactive_penalty(feeds.completion(), feeds.history())


def engagement_report_asof(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Ranking with each user scored against the version in force on their last active date."""
    feeds = Feeds(spark, folder, start, end)
    matched = sc.lookup_as_of(feeds.state(), camp.change_history(feeds.history()))
    return sc.rank_report(matched)


def engagement_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """All events taken as one run with no stored state, ranked against the full history."""
    feeds = Feeds(spark, folder)
    prepared = ev.prepare_events(feeds.events, per=())
    activity = ev.rollup_activity(ev.accepted_events(prepared), per=())
    return sc.rank_report(sc.lookup_exact(activity, feeds.history()))


# ---------------------------------------------------------------- timelines


def _ranking_timeline(feeds: Feeds, changes: DataFrame | None = None) -> DataFrame:
    dates = rebuild.run_dates(feeds.campaigns, feeds.start, feeds.end).withColumnRenamed("feed_date", "report_date")
    return timeline.ranking_timeline(changes or feeds.changes(), feeds.history(feeds.end), dates, feeds.end)


def _stored_rankings(feeds: Feeds, ranked: DataFrame, name: str) -> DataFrame:
    """The rankings of all run dates, after each was written as the CSV of its date."""
    warehouse, ranked = Warehouse(feeds.spark, new_work_folder(feeds.spark, name)), ranked.checkpoint()
    days = rebuild.run_date_list(feeds.campaigns, feeds.start, feeds.end)
    warehouse.write_reports_by_date(
        {("ranking", d): sc.present_ranking(ranked.where(F.col("report_date") == F.lit(d))) for d in days}
    )
    return sc.present_ranking(ranked, "report_date")


def ranking_history(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Every run date's ranking as that day's run reported it; also written as dated CSVs."""
    feeds = Feeds(spark, folder, start, end)
    return _stored_rankings(feeds, _ranking_timeline(feeds), "ranking-history")


def restated_rankings(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Every run date's ranking with each event counted once, on the day it happened; also written as dated CSVs.

    Late files thus correct the reports that they missed. Events from before the first run date count from that date on.
    """
    feeds = Feeds(spark, folder, start, end)
    rollups = rebuild.rollups_by_event_date(feeds.events, feeds.start, feeds.end)
    changes = state_changes(feeds.stored_state, rollups, feeds.stored_as_of)
    return _stored_rankings(feeds, _ranking_timeline(feeds, changes), "restated-rankings")


def rank_movement(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Each report's rank per campaign and its move since the campaign's previous report."""
    return timeline.rank_moves(_ranking_timeline(Feeds(spark, folder, start, end)))


def report_day_over_day(spark: SparkSession, folder: str, date_a=None, date_b=None) -> DataFrame:
    """Step counts and mean completion per campaign on two run dates: the last and 30 days before, unless given."""
    feeds = Feeds(spark, folder)
    date_b = rebuild.as_date(date_b or feeds.end)
    date_a = rebuild.as_date(date_a or date_b - dt.timedelta(days=30))
    history = feeds.history(feeds.end)
    dates = date_table(spark, [date_a, date_b], "report_date")
    means = timeline.campaign_timeline(feeds.changes(), history, dates, feeds.end)
    return timeline.day_over_day(means, history, date_a, date_b)


def completion_dates(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The run date on which each user first had completed a campaign."""
    feeds = Feeds(spark, folder, start, end)
    return timeline.completion_dates(feeds.changes(), feeds.history(feeds.end), feeds.stored_as_of)


def score_change_causes(spark: SparkSession, folder: str, date_a=None, date_b=None) -> DataFrame:
    """Why each campaign's mean completion moved between two run dates: the last and 30 days before, unless given."""
    feeds = Feeds(spark, folder)
    date_b = rebuild.as_date(date_b or feeds.end)
    date_a = rebuild.as_date(date_a or date_b - dt.timedelta(days=30))
    before, after = (sc.user_completion(sc.lookup_exact(feeds.state(d), feeds.history(d))) for d in (date_a, date_b))
    return timeline.change_causes(before, after)


def resumed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date of the run log, what its run did not store and whether a resume repeats it."""
    return timeline.runs_to_resume(read_table(spark, folder, "run_log"))


def run_reconciliation(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Row counts at each stage of every run date, so every input record is accounted for."""
    feeds = Feeds(spark, folder, start, end)
    events = rebuild.in_range(feeds.events, "feed_date", feeds.start, feeds.end)
    campaigns = rebuild.in_range(feeds.campaigns, "feed_date", feeds.start, feeds.end)
    runs = rebuild.run_dates(campaigns).withColumn("ran", F.lit(True))

    copies = events.groupBy("feed_date", *EVENT_KEYS).agg(F.count("*").alias("copies"))
    records = ev.reject_reason(ev.with_event_time(copies)).checkpoint()
    failed = F.col("action").isNull() | (F.col("action") == ev.FAILED)
    stages = records.groupBy("feed_date").agg(
        F.sum("copies").alias("raw_events"),
        F.count("*").alias("deduped"),
        F.count_if(failed).alias("failed_dropped"),
        F.count_if(~failed & F.col("reason").isNotNull()).alias("quarantined"),
    )
    rollups = ev.rollup_activity(ev.accepted_events(ev.drop_failed(records))).checkpoint()
    rolled = rollups.groupBy("feed_date").agg(F.count("*").alias("rollup_rows"))
    listed = campaigns.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("campaign_rows"),
        F.count_distinct("id").alias("snapshot_rows"),
    )
    days = stages.select("feed_date").unionByName(listed.select("feed_date")).distinct()
    merged = rollups.join(F.broadcast(runs.select("feed_date")), "feed_date", "left_semi")
    changes = state_changes(feeds.stored_state, merged, feeds.stored_as_of)
    report_days = days.withColumnRenamed("feed_date", "report_date")
    matched = timeline.matched_counts(changes, feeds.history(feeds.end), report_days, feeds.end)
    sizes = merge_summary(changes, days).select("feed_date", "state_rows")

    table = (
        days.join(runs, "feed_date", "left")
        .join(stages, "feed_date", "left")
        .join(rolled, "feed_date", "left")
        .join(listed, "feed_date", "left")
        .join(sizes, "feed_date", "left")
        .join(matched.withColumnRenamed("report_date", "feed_date"), "feed_date", "left")
    )
    ran = F.col("ran").isNotNull()

    def only_if_ran(name):
        return F.when(ran, F.coalesce(F.col(name), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(name)

    return table.select(
        "feed_date",
        F.coalesce("raw_events", F.lit(0)).cast("bigint").alias("raw_events"),
        only_if_ran("deduped"),
        only_if_ran("failed_dropped"),
        only_if_ran("quarantined"),
        only_if_ran("rollup_rows"),
        only_if_ran("campaign_rows"),
        only_if_ran("snapshot_rows"),
        F.coalesce("state_rows", F.lit(0)).cast("bigint").alias("state_rows"),
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
    )


# ----------------------------------------------------------------- sketches


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per campaign over all counted events."""
    return sketches.approx_distinct_users(Feeds(spark, folder).cleaned_per_date())


def approx_completion_quantiles(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Approximate completion quartiles and 90th percentile per campaign."""
    return sketches.approx_completion_quantiles(Feeds(spark, folder, start, end).completion())


def approx_top_openers(spark: SparkSession, folder: str) -> DataFrame:
    """Users holding a large share of all open events, with their counts."""
    return sketches.heavy_openers(Feeds(spark, folder).cleaned_per_date())


# ------------------------------------------------------------ stored runs


def rebuild_window(spark: SparkSession, folder: str, start=None, end=None, reports: bool = True, count_once: bool = False) -> Warehouse:
    """Seed a fresh store with the stored tables and rebuild every run date from ``start`` through ``end``."""
    feeds = Feeds(spark, folder, start, end)
    warehouse = Warehouse(spark, new_work_folder(spark, "store"))
    seed(warehouse, feeds.stored_state, feeds.stored_history, feeds.stored_as_of)
    backfill(spark, warehouse, feeds.campaigns, feeds.events, feeds.start, feeds.end, reports, count_once)
    return warehouse


def multi_day_backfill(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Rebuild the store for the whole window and return the final stored state version."""
    warehouse = rebuild_window(spark, folder, start, end)
    return warehouse.read_state_as_of(max(warehouse.state_versions()))


def overlapping_delivery_run(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The final state of a rebuild in which each event record counts once ever, however many dates' files repeat it."""
    warehouse = rebuild_window(spark, folder, start, end, count_once=True)
    return warehouse.read_state_as_of(max(warehouse.state_versions()))


# An internal account that tests every campaign.
TEST_ACCOUNT = "u-00000000000000a1"


def erase_users(spark: SparkSession, folder: str, users=(TEST_ACCOUNT,)) -> DataFrame:
    """Rebuild the store, erase some users from all of it and return the reissued rankings of every date."""
    warehouse = rebuild_window(spark, folder)
    erase_stored_users(spark, warehouse, spark.createDataFrame([(u,) for u in users], "userId string"))
    return warehouse.read_ranking_history()


def sink_state_parquet(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The last stored state version of a rebuilt window, read back."""
    warehouse = rebuild_window(spark, folder, start, end, reports=False)
    return warehouse.read_state_as_of(max(warehouse.state_versions()))


def sink_snapshot_parquet(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The stored snapshot history of a rebuilt window, read back in full."""
    warehouse = rebuild_window(spark, folder, start, end, reports=False)
    return warehouse.read_history()


def report_read_back(spark: SparkSession, folder: str, report: str = "ranking", run_date=None) -> DataFrame:
    """A dated report folder of a rebuilt window, read back with declared types."""
    warehouse = rebuild_window(spark, folder)
    return warehouse.read_report(report, run_date or max(warehouse.ranking_dates()))


def sink_overview_csv(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """One run date's overview written as CSV, then read back."""
    feeds = Feeds(spark, folder)
    day = rebuild.as_date(run_date or feeds.end)
    warehouse = Warehouse(spark, new_work_folder(spark, "overview"))
    overview = camp.flatten_campaigns(feeds.campaigns.where(F.col("feed_date") == F.lit(day)))
    warehouse.write_overview(overview, day)
    return warehouse.read_report("overview", day)


def sink_ranking_csv(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """One run date's ranking CSV of a rebuilt window, read back in file order."""
    warehouse = rebuild_window(spark, folder)
    return warehouse.read_report("ranking", run_date or max(warehouse.ranking_dates()))
