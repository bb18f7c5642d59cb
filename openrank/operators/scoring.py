"""Point-in-time scoring: match state to campaign versions, score, average, rank, present."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openrank.functions.scores import completion_ratio, display_round, exact_mean, rank_key
from openrank.operators.sizing import broadcast_if_small
from openrank.operators.state import expand_changes

MATCHED_COLUMNS = ["userId", "campaign_id", "campaign_name", "open_count", "number_of_steps"]


def lookup_exact(state: DataFrame, history: DataFrame, *keep: str) -> DataFrame:
    """Give each state row the campaign as stored on exactly its last active date.

    Equi-join on campaign = campaign_id and last_event_date = snapshot_date.
    The history is unique per campaign and date, so a state row matches at
    most once; rows without such a snapshot are dropped. The history side is
    broadcast only after its size is checked. ``keep`` names further state columns to return.
    """
    h = broadcast_if_small(history.select("campaign_id", "snapshot_date", "campaign_name", "number_of_steps"))
    joined = state.join(
        h,
        (state["campaign"] == h["campaign_id"]) & (state["last_event_date"] == h["snapshot_date"]),
    )
    return joined.select(*keep, *MATCHED_COLUMNS)


def lookup_as_of(state: DataFrame, versions: DataFrame) -> DataFrame:
    """Give each state row the campaign version in force on its last active date.

    A version is in force from ``valid_from`` through ``valid_to`` (open when
    null), so dates without a snapshot still match. Dates before a campaign's
    first version, unknown campaigns and null campaigns match nothing.
    """
    v = broadcast_if_small(
        versions.select("campaign_id", "campaign_name", "number_of_steps", "valid_from", "valid_to")
    )
    d = state["last_event_date"]
    joined = state.join(
        v,
        (state["campaign"] == v["campaign_id"])
        & (v["valid_from"] <= d)
        & (v["valid_to"].isNull() | (v["valid_to"] >= d)),
    )
    return joined.select(*MATCHED_COLUMNS)


def user_completion(matched: DataFrame) -> DataFrame:
    """Add ``percent_completion``: opens over steps, uncapped, null for zero or null steps."""
    return matched.withColumn(
        "percent_completion", completion_ratio(F.col("open_count"), F.col("number_of_steps"))
    )


def campaign_means(completion: DataFrame, *by: str) -> DataFrame:
    """Unweighted mean completion per campaign name and id (and any ``by`` columns).

    ``average_percent_completion`` is the double mean of non-null ratios;
    ``mean_12`` is the same mean from an exact decimal sum, rounded to 12
    places, which is what ranks and reports use.
    """
    ratio = F.col("percent_completion")
    grouped = completion.groupBy(*by, "campaign_name", "campaign_id").agg(
        F.avg(ratio).alias("average_percent_completion"),
        F.sum(rank_key(ratio)).alias("ratio_sum"),
        F.count(ratio).alias("ratio_count"),
    )
    return grouped.withColumn("mean_12", exact_mean(F.col("ratio_sum"), F.col("ratio_count"))).drop(
        "ratio_sum", "ratio_count"
    )


def dense_rank_campaigns(means: DataFrame, *per: str) -> DataFrame:
    """Dense rank of ``mean_12``, highest first, ties sharing a rank, null means last.

    Runs once per ``per`` group (for example per report date); a group holds
    one row per campaign, so its size is bounded by the campaign count.
    """
    order = Window.partitionBy(*per).orderBy(F.col("mean_12").desc_nulls_last())
    return means.withColumn("rank", F.dense_rank().over(order).cast("int"))


def present_ranking(ranked: DataFrame, *per: str) -> DataFrame:
    """Drop the id, show the mean rounded to two places, sort by rank then name."""
    return ranked.select(
        *per,
        "campaign_name",
        display_round(F.col("mean_12")).alias("average_percent_completion"),
        "rank",
    ).orderBy(*per, "rank", F.col("campaign_name").asc_nulls_last())


def rank_report(matched: DataFrame) -> DataFrame:
    """Ranking report from matched state rows: score, average, rank and present."""
    return present_ranking(dense_rank_campaigns(campaign_means(user_completion(matched))))


def _campaign_bounds(history: DataFrame) -> DataFrame:
    return history.groupBy("campaign_id").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date")
    )


def unmatched_state(state: DataFrame, history: DataFrame) -> DataFrame:
    """State rows that exact-date matching drops, with the reason.

    Reasons: null_campaign, unknown_campaign (never in the history),
    before_first, after_last, or gap (a date inside the campaign's history
    with no snapshot). Together with :func:`lookup_exact` these rows cover
    every state row exactly once.
    """
    keys = broadcast_if_small(history.select("campaign_id", "snapshot_date"))
    missing = state.join(
        keys,
        (state["campaign"] == keys["campaign_id"]) & (state["last_event_date"] == keys["snapshot_date"]),
        "left_anti",
    )
    bounds = broadcast_if_small(_campaign_bounds(history))
    located = missing.join(bounds, missing["campaign"] == bounds["campaign_id"], "left")
    d = F.col("last_event_date")
    reason = (
        F.when(F.col("campaign").isNull(), "null_campaign")
        .when(F.col("first_date").isNull(), "unknown_campaign")
        .when(d < F.col("first_date"), "before_first")
        .when(d > F.col("last_date"), "after_last")
        .otherwise("gap")
    )
    return located.select("userId", "campaign", "open_count", "last_event_date", reason.alias("reason"))


def unmatched_by_date(changes: DataFrame, history: DataFrame, run_dates: DataFrame, last_date) -> DataFrame:
    """Per run date, the state rows that date's exact-date matching drops, with the reason.

    ``changes`` comes from :func:`openrank.operators.state.state_changes`; only
    unmatched values are spread over the run dates they hold. A date
    sees only snapshots stored up to it. The reasons are those of
    :func:`unmatched_state`, judged against the history as it stood on the
    date: a campaign's last stored date on D is the latest snapshot on or
    before D, found by spreading each snapshot date over the days until the
    next one (campaigns times days, joined by equality).
    """
    keys = broadcast_if_small(history.select("campaign_id", "snapshot_date").distinct())
    looked_up = changes.join(
        keys,
        (changes["campaign"] == keys["campaign_id"]) & (changes["last_event_date"] == keys["snapshot_date"]),
        "left",
    )
    # A value stays unmatched until the snapshot it needs is stored, if ever.
    unmatched = looked_up.withColumn("valid_until", F.least("valid_until", "snapshot_date"))
    missing = expand_changes(unmatched, run_dates, last_date)
    by_date = Window.partitionBy("campaign_id").orderBy("snapshot_date")
    end = F.lit(last_date).cast("date")
    spans = keys.select(
        "campaign_id",
        F.min("snapshot_date").over(Window.partitionBy("campaign_id")).alias("first_date"),
        F.col("snapshot_date").alias("last_date"),
        F.coalesce(F.date_sub(F.lead("snapshot_date").over(by_date), 1), F.greatest("snapshot_date", end)).alias("until"),
    )
    bounds = spans.select(
        "campaign_id", "first_date", "last_date", F.explode(F.sequence("last_date", "until")).alias("as_of")
    ).join(F.broadcast(run_dates.select("as_of")), "as_of")
    located = missing.join(
        broadcast_if_small(bounds),
        (missing["campaign"] == bounds["campaign_id"]) & (missing["as_of"] == bounds["as_of"]),
        "left",
    )
    d = F.col("last_event_date")
    reason = (
        F.when(F.col("campaign").isNull(), "null_campaign")
        .when(F.col("first_date").isNull(), "unknown_campaign")
        .when(d < F.col("first_date"), "before_first")
        .when(d > F.col("last_date"), "after_last")
        .otherwise("gap")
    )
    return located.select(
        missing["as_of"].alias("report_date"), "userId", "campaign", "open_count", "last_event_date", reason.alias("reason")
    )


def coverage_gaps(state: DataFrame, history: DataFrame) -> DataFrame:
    """Campaign and date pairs where users were last active but no snapshot exists."""
    unmatched = unmatched_state(state.where(F.col("campaign").isNotNull()), history)
    return unmatched.groupBy("campaign", "last_event_date", "reason").agg(
        F.count(F.lit(1)).alias("users")
    ).select("campaign", "last_event_date", "reason", "users")


def retroactive_penalty(completion: DataFrame, history: DataFrame) -> DataFrame:
    """Point-in-time mean against a naive mean that uses each campaign's latest step count."""
    latest = broadcast_if_small(
        history.groupBy("campaign_id").agg(
            F.max_by("number_of_steps", "snapshot_date").alias("latest_steps")
        )
    )
    scored = completion.join(latest, "campaign_id", "left").withColumn(
        "naive", completion_ratio(F.col("open_count"), F.col("latest_steps"))
    )
    return scored.groupBy("campaign_name", "campaign_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("percent_completion").alias("pit_mean"),
        F.avg("naive").alias("naive_mean"),
        F.count_if(F.col("naive") < F.col("percent_completion")).alias("penalised"),
    )


def completion_bands(completion: DataFrame) -> DataFrame:
    """Users per campaign and completion band, bounds compared exactly in integers.

    Bands: zero, q1 (0-0.25], q2 (0.25-0.5], q3 (0.5-0.75], q4 (0.75-1], over (>1).
    """
    opens, steps = F.col("open_count"), F.col("number_of_steps").cast("bigint")
    band = (
        F.when(opens == 0, "zero")
        .when(opens * 4 <= steps, "q1")
        .when(opens * 2 <= steps, "q2")
        .when(opens * 4 <= steps * 3, "q3")
        .when(opens <= steps, "q4")
        .otherwise("over")
    )
    return (
        completion.where(F.col("percent_completion").isNotNull())
        .groupBy("campaign_id", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def top_users(state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most opens per campaign, ties broken by user id.

    Filtering a row number lets Spark keep only the top ``k`` per group in
    each task before the shuffle, so a campaign holding a large share of the
    state does not send all its rows to one task.
    """
    order = Window.partitionBy("campaign").orderBy(F.col("open_count").desc(), F.col("userId").asc())
    ranked = state.where(F.col("userId").isNotNull() & F.col("campaign").isNotNull()).withColumn(
        "position", F.row_number().over(order)
    )
    return ranked.where(F.col("position") <= k).select(
        "campaign", F.col("position").cast("int"), "userId", "open_count"
    )
