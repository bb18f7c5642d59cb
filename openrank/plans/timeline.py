"""Results for every run date at once, without materialising one state per date.

A pair's state changes only on dates it has activity, so a run of dates is
described by the pair's successive values (see ``state_changes``). Each
value contributes to a campaign's report from the first run at which both
the value and its campaign snapshot exist until the pair's next change.
Adding each contribution on its first date and removing it on its last, then
taking running sums per campaign over the (few) run dates, yields every
date's means and counts from one pass over the changes. Ratios are summed as
decimals, which add and subtract exactly, so the running sums carry no drift.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openrank.functions.scores import completion_ratio, display_round, exact_mean, rank_key
from openrank.operators.scoring import dense_rank_campaigns
from openrank.operators.sizing import broadcast_if_small

GROUP = ["campaign_name", "campaign_id"]


def campaign_timeline(changes: DataFrame, history: DataFrame, dates: DataFrame, last_date) -> DataFrame:
    """Per report date and campaign: matched users, the exact 12-place mean and its parts.

    ``dates`` is a one-column (``report_date``) table of the dates to report;
    a date reports the state and history as they stood after that date's run.
    """
    h = broadcast_if_small(history.select("campaign_id", "snapshot_date", "campaign_name", "number_of_steps"))
    matched = changes.join(
        h,
        (changes["campaign"] == h["campaign_id"]) & (changes["last_event_date"] == h["snapshot_date"]),
    )
    start, stop = F.greatest("valid_from", "snapshot_date"), F.col("valid_until")
    ratio = completion_ratio(F.col("open_count"), F.col("number_of_steps"))
    share = F.coalesce(rank_key(ratio), F.lit(0).cast("decimal(38,18)"))
    rated = ratio.isNotNull().cast("int")

    def change(day, sign: int):
        return F.struct(day.alias("day"), (share * sign).cast("decimal(38,18)").alias("r"), (rated * sign).alias("n"), F.lit(sign).alias("users"))

    # Both ends of a value in one pass over the matched rows.
    ends = F.filter(F.array(change(start, 1), change(stop, -1)), lambda x: x["day"].isNotNull())
    spans = matched.where(stop.isNull() | (start < stop)).select(*GROUP, F.inline(ends))
    deltas = spans.groupBy(*GROUP, "day").agg(F.sum("r").alias("r"), F.sum("n").alias("n"), F.sum("users").alias("users"))
    by_day = Window.partitionBy(*GROUP).orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = deltas.select(
        *GROUP,
        "day",
        F.lead("day").over(by_day).alias("next_day"),
        F.sum("r").over(running).alias("ratio_sum"),
        F.sum("n").over(running).alias("ratio_count"),
        F.sum("users").over(running).alias("users"),
    )
    last = F.lit(last_date).cast("date")
    held = levels.where(F.col("users") > 0).select(
        *GROUP,
        "ratio_sum",
        "ratio_count",
        "users",
        F.explode(F.sequence("day", F.coalesce(F.date_sub("next_day", 1), F.greatest("day", last)))).alias("report_date"),
    )
    on_dates = held.join(F.broadcast(dates.select("report_date")), "report_date")
    return on_dates.withColumn("mean_12", exact_mean(F.col("ratio_sum"), F.col("ratio_count")))


def ranking_timeline(changes: DataFrame, history: DataFrame, dates: DataFrame, last_date) -> DataFrame:
    """Each report date's ranking rows, with the campaign id still present."""
    timeline = campaign_timeline(changes, history, dates, last_date)
    return dense_rank_campaigns(timeline, "report_date")


def matched_counts(changes: DataFrame, history: DataFrame, dates: DataFrame, last_date) -> DataFrame:
    """Matched state rows per report date."""
    timeline = campaign_timeline(changes, history, dates, last_date)
    return timeline.groupBy("report_date").agg(F.sum("users").cast("bigint").alias("matched_rows"))


def rank_moves(ranked: DataFrame) -> DataFrame:
    """Each report row with the campaign's rank on its previous report and the change."""
    previous = F.lag("rank").over(Window.partitionBy("campaign_id", "campaign_name").orderBy("report_date"))
    return ranked.select(
        "report_date",
        "campaign_id",
        "campaign_name",
        display_round(F.col("mean_12")).alias("average_percent_completion"),
        "rank",
        previous.alias("previous_rank"),
    ).withColumn("rank_change", (F.col("previous_rank") - F.col("rank")).cast("int"))


def day_over_day(timeline: DataFrame, history: DataFrame, date_a, date_b) -> DataFrame:
    """Step counts and rounded means of each campaign on two report dates, side by side."""
    a, b = F.lit(date_a).cast("date"), F.lit(date_b).cast("date")
    both = timeline.where(F.col("report_date").isin(a, b)).groupBy("campaign_id", "campaign_name").agg(
        F.max(F.when(F.col("report_date") == a, display_round(F.col("mean_12")))).alias("completion_a"),
        F.max(F.when(F.col("report_date") == b, display_round(F.col("mean_12")))).alias("completion_b"),
    )
    steps_a = history.where(F.col("snapshot_date") == a).select("campaign_id", F.col("number_of_steps").alias("steps_a"))
    steps_b = history.where(F.col("snapshot_date") == b).select("campaign_id", F.col("number_of_steps").alias("steps_b"))
    joined = both.join(broadcast_if_small(steps_a), "campaign_id", "left").join(
        broadcast_if_small(steps_b), "campaign_id", "left"
    )
    return joined.select(
        "campaign_id",
        "campaign_name",
        "steps_a",
        "steps_b",
        "completion_a",
        "completion_b",
        (F.col("steps_b") - F.col("steps_a")).cast("int").alias("steps_added"),
    )


def completion_dates(changes: DataFrame, history: DataFrame, base_date) -> DataFrame:
    """The run date on which each user first had completed a campaign, with the opens and steps of that day.

    Returns ``userId, campaign_id, completed_on, open_count, number_of_steps``. ``changes`` starts from a
    state dated ``base_date``; pairs complete by then are left out, as are null users. Each value of a pair
    counts from the first run that has both it and its snapshot, so later steps and runs change nothing.
    """
    h = broadcast_if_small(history.select("campaign_id", "snapshot_date", "number_of_steps").where("number_of_steps > 0"))
    complete = changes.where(F.col("userId").isNotNull()).join(
        h,
        (changes["campaign"] == h["campaign_id"])
        & (changes["last_event_date"] == h["snapshot_date"])
        & (changes["open_count"] >= h["number_of_steps"]),
    )
    since = F.greatest("valid_from", "snapshot_date")
    held = complete.where(F.col("valid_until").isNull() | (since < F.col("valid_until")))
    first = held.groupBy("userId", "campaign_id").agg(F.min(F.struct(since.alias("completed_on"), "open_count", "number_of_steps")).alias("first"))
    return first.select("userId", "campaign_id", "first.*").where(F.col("completed_on") > F.lit(base_date))


def change_causes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Split each campaign's change in mean completion into changed users, new opens and added steps.

    Both sides hold completion rows of one date. Returns ``campaign_id, campaign_name, mean_a, mean_b,
    change, from_users, from_opens, from_steps`` for campaigns with rated users on both. For users on both
    dates, opens count against the old steps and steps against the new opens; the rest is due to users who came or left.
    """
    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        kept = rows.where(F.col("percent_completion").isNotNull())
        own = [F.col(c).alias(f"{c[0]}{name}") for c in ("open_count", "number_of_steps", "percent_completion")]
        missing = [F.lit(None).cast(kind).alias(f"{c}{other}") for c, kind in (("o", "long"), ("n", "int"), ("p", "double"))]
        return kept.select("campaign_id", "campaign_name", "userId", *own, *missing)

    users = side(before, "a", "b").unionByName(side(after, "b", "a")).groupBy("campaign_id", "campaign_name", "userId").agg(*[F.max(c).alias(c) for c in ("oa", "na", "pa", "ob", "nb", "pb")])
    stayed = F.col("pa").isNotNull() & F.col("pb").isNotNull()
    means = users.groupBy("campaign_id", "campaign_name").agg(
        F.avg("pa").alias("mean_a"), F.avg("pb").alias("mean_b"),
        F.coalesce(F.avg(F.when(stayed, (F.col("ob") - F.col("oa")) / F.col("na"))), F.lit(0.0)).alias("from_opens"),
        F.coalesce(F.avg(F.when(stayed, F.col("ob") / F.col("nb") - F.col("ob") / F.col("na"))), F.lit(0.0)).alias("from_steps"),
    ).where("mean_a is not null and mean_b is not null")
    split = means.withColumn("change", F.col("mean_b") - F.col("mean_a")).withColumn("from_users", F.col("change") - F.col("from_opens") - F.col("from_steps"))
    return split.select("campaign_id", "campaign_name", *[F.round(c, 12).alias(c) for c in ("mean_a", "mean_b", "change", "from_users", "from_opens", "from_steps")])


RUN_OUTPUTS = ("campaign_overview", "campaign_snapshot", "current_campaign_engagement_report", "user_state")


def runs_to_resume(log: DataFrame) -> DataFrame:
    """``run_date, missing, complete, repeated``: what each date's latest run did not store, and what a resume repeats.

    ``log`` holds ``run_date``, ``started_at`` and ``entry``, one row for each output stored. States build on
    one another, so a resume begins at the first date whose run is incomplete, or began before
    that of an earlier date, and repeats all dates from there on. One row per run date is compared in one window.
    """
    runs = log.groupBy("run_date", "started_at").agg(F.collect_set("entry").alias("stored"))
    latest = runs.groupBy("run_date").agg(F.max_by("stored", "started_at").alias("stored"), F.max("started_at").alias("started_at"))
    missing = F.array_except(F.array(*map(F.lit, RUN_OUTPUTS)), "stored")
    by_date = Window.orderBy("run_date")
    outdated = F.col("started_at") < F.max("started_at").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    judged = latest.withColumn("missing", missing).withColumn("complete", F.size("missing") == 0)
    judged = judged.withColumn("broken", ~F.col("complete") | F.coalesce(outdated, F.lit(False)))
    return judged.select("run_date", "missing", "complete", F.max("broken").over(by_date).alias("repeated"))
