"""Engagement event operators: dedup, failure filter, quarantine, rollup and profiles.

Per-date operators group on ``feed_date`` together with their own keys, so a
record delivered again on a later date is handled again there, as a daily run
would. Passing ``per=()`` treats the whole input as one run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.functions.dates import event_time
from openrank.schemas import EVENT_KEYS

OPENED = "MESSAGE_OPENED"
DELIVERED = "MESSAGE_DELIVERED"
FAILED = "DELIVERY_FAILED"
PER_DATE = ("feed_date",)


def dedup_events(events: DataFrame, per: Sequence[str] = PER_DATE) -> DataFrame:
    """One row per distinct (user, campaign, action, timestamp text) within each run date.

    Texts compare exactly and a null equals a null. ``source_file`` is the
    least file name among the copies, so the choice is the same on every run.
    Nothing is parsed or filtered before this step.
    """
    keys = [*per, *EVENT_KEYS]
    if "source_file" not in events.columns:
        return events.select(*keys).distinct()
    return events.groupBy(*keys).agg(F.min("source_file").alias("source_file"))


def drop_failed(events: DataFrame) -> DataFrame:
    """Keep rows whose action is not null and not exactly DELIVERY_FAILED."""
    return events.where(F.col("action").isNotNull() & (F.col("action") != FAILED))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` (local date-time as written), ``event_date`` and ``valid``."""
    ts = event_time(F.col("eventTimestamp"))
    return (
        events.withColumn("event_ts", ts)
        .withColumn("event_date", F.to_date("event_ts"))
        .withColumn("valid", F.col("event_ts").isNotNull())
    )


def reject_reason(events: DataFrame) -> DataFrame:
    """Add ``reason``: null_user, null_campaign or bad_timestamp, null for a usable row.

    Expects the columns of :func:`with_event_time`.
    """
    reason = (
        F.when(F.col("userId").isNull(), "null_user")
        .when(F.col("campaign").isNull(), "null_campaign")
        .when(~F.col("valid"), "bad_timestamp")
    )
    return events.withColumn("reason", reason)


def prepare_events(events: DataFrame, per: Sequence[str] = PER_DATE) -> DataFrame:
    """Deduplicated, failure-free events with their parsed time and a reject reason."""
    return judge_events(dedup_events(events, per))


def judge_events(distinct: DataFrame) -> DataFrame:
    """Failure-free events of distinct records with their parsed time and a reject reason."""
    return reject_reason(with_event_time(drop_failed(distinct)))


def rejected_events(prepared: DataFrame) -> DataFrame:
    """Rows of :func:`prepare_events` that cannot be attributed or dated."""
    return prepared.where(F.col("reason").isNotNull()).select(
        "feed_date", "userId", "campaign", "action", "eventTimestamp", "reason"
    )


def accepted_events(prepared: DataFrame) -> DataFrame:
    """Rows of :func:`prepare_events` that are counted."""
    return prepared.where(F.col("reason").isNull())


def rollup_activity(accepted: DataFrame, per: Sequence[str] = PER_DATE) -> DataFrame:
    """Opens and latest event date per user and campaign (and run date).

    Only the exact action MESSAGE_OPENED counts as an open, so two opens of
    one message count two; any kept action moves the latest date.
    """
    return accepted.groupBy(*per, "userId", "campaign").agg(
        F.count_if(F.col("action") == OPENED).alias("open_count"),
        F.max("event_date").alias("last_event_date"),
    )


def cross_day_resends(events: DataFrame) -> DataFrame:
    """Records delivered on two or more run dates, with first and last date and copies."""
    per_date = events.groupBy(*EVENT_KEYS, "feed_date").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_date.groupBy(*EVENT_KEYS)
        .agg(
            F.min("feed_date").alias("first_feed_date"),
            F.max("feed_date").alias("last_feed_date"),
            F.count(F.lit(1)).alias("feed_dates"),
            F.sum("n").alias("copies"),
        )
        .where(F.col("feed_dates") >= 2)
    )


def late_event_profile(events: DataFrame) -> DataFrame:
    """Records per run date and lag in days between file date and event date."""
    timed = with_event_time(events).where(F.col("valid"))
    return (
        timed.select("feed_date", F.datediff("feed_date", "event_date").alias("lag_days"))
        .groupBy("feed_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def daily_action_counts(events: DataFrame) -> DataFrame:
    """Raw rows, distinct records and files per run date and exact action text."""
    per_record = events.groupBy(
        "feed_date", "action", "userId", "campaign", "eventTimestamp"
    ).agg(F.count(F.lit(1)).alias("n"))
    records = per_record.groupBy("feed_date", "action").agg(
        F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    files = (
        events.groupBy("feed_date", "action", "source_file")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("feed_date", "action")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    joined = records.join(
        files,
        (records.feed_date == files.feed_date) & records.action.eqNullSafe(files.action),
    )
    return joined.select(
        records.feed_date, records.action, "raw_rows", "distinct_rows", "files"
    )


def campaign_daily_activity(accepted: DataFrame) -> DataFrame:
    """Active users and deliveries, opens and other actions per campaign and event date."""
    action = F.col("action")
    return accepted.groupBy("campaign", "event_date").agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_if(action == DELIVERED).alias("deliveries"),
        F.count_if(action == OPENED).alias("opens"),
        F.count_if((action != DELIVERED) & (action != OPENED)).alias("other_actions"),
    )


def never_reached(events: DataFrame, state: DataFrame) -> DataFrame:
    """Users and campaigns with failed deliveries only, over all events and the stored state.

    The same failure delivered again, in any file, counts once by its timestamp text.
    """
    known = events.where("userId is not null and campaign is not null and action is not null")
    failed = F.col("action") == FAILED
    dated = with_event_time(known)
    pairs = dated.groupBy("userId", "campaign", F.when(failed, F.col("eventTimestamp")).alias("text"), failed.alias("failed")).agg(F.max("event_date").alias("day"))
    only_failed = pairs.groupBy("userId", "campaign").agg(
        F.count("*").alias("failed_deliveries"), F.max("day").alias("last_failed_date"), F.bool_and("failed").alias("only_failed")
    )
    found = only_failed.where("only_failed").drop("only_failed")
    return found.join(state.select("userId", "campaign"), ["userId", "campaign"], "left_anti")
