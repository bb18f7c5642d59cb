"""User state: running open counts and latest activity per user and campaign.

The merge is a union followed by one aggregation (sum of opens, latest
date), which is associative and commutative: merging daily rollups one by
one, in any order or grouping, gives the same state as merging them all at
once. That lets a multi-day rebuild run as a single distributed job.
Grouping treats a null key as equal to a null key, as the stored state does.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openrank.schemas import STATE_KEYS, USER_STATE

STATE_COLUMNS = [f.name for f in USER_STATE.fields]


def merge_state(state: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Merge rollups into a state: opens add up, the later date wins, new pairs are inserted.

    Pairs present only in the state are carried unchanged, and a pair stored
    twice becomes one row.
    """
    combined = state.select(*STATE_COLUMNS)
    for rollup in rollups:
        combined = combined.unionByName(rollup.select(*STATE_COLUMNS))
    return combined.groupBy(*STATE_KEYS).agg(
        F.sum("open_count").cast("bigint").alias("open_count"),
        F.max("last_event_date").alias("last_event_date"),
    )


def state_changes(base: DataFrame, rollups: DataFrame, base_date) -> DataFrame:
    """Every value a state row takes over a run of dates, with the dates it holds.

    ``rollups`` has one row per (feed_date, userId, campaign) for the run
    dates to apply; ``base`` is the state before the first of them and is
    treated as dated ``base_date``. Each output row is the merged value of a
    pair from ``valid_from`` (a run date, or ``base_date``) up to but not
    including ``valid_until`` (null for the latest value). ``is_new`` marks
    the date a pair first appears.

    The window runs per user and campaign over at most one row per date, so
    no group grows with event volume.
    """
    start = F.lit(base_date).cast("date")
    stored = merge_state(base).withColumn("feed_date", start)
    steps = stored.unionByName(rollups.select("feed_date", *STATE_COLUMNS))
    by_date = Window.partitionBy(*STATE_KEYS).orderBy("feed_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        *STATE_KEYS,
        F.col("feed_date").alias("valid_from"),
        F.lead("feed_date").over(by_date).alias("valid_until"),
        F.sum("open_count").over(so_far).cast("bigint").alias("open_count"),
        F.max("last_event_date").over(so_far).alias("last_event_date"),
        F.col("open_count").alias("opens_added"),
        (F.row_number().over(by_date) == 1).alias("is_new"),
    )


def merge_changed(state: DataFrame, rollup: DataFrame) -> DataFrame:
    """The merged rows of :func:`merge_state` for the pairs in ``rollup`` only."""
    both = state.select(*STATE_COLUMNS, F.lit(False).alias("active")).unionByName(rollup.select(*STATE_COLUMNS, F.lit(True).alias("active")))
    merged = both.groupBy(*STATE_KEYS).agg(
        F.sum("open_count").cast("bigint").alias("open_count"),
        F.max("last_event_date").alias("last_event_date"),
        F.max("active").alias("active"),
    )
    return merged.where("active").drop("active")


def changed_versions(changes: DataFrame, dates: list[dt.date], whole: list[dt.date]) -> DataFrame:
    """State versions of some run dates (``as_of``): every row in force on the dates of ``whole``, else those that changed."""
    changed = changes.where(F.col("valid_from").isin([d for d in dates if d not in whole]))
    in_force = F.filter(
        F.array(*map(F.lit, whole)).cast("array<date>"),
        lambda d: (d >= F.col("valid_from")) & (F.col("valid_until").isNull() | (d < F.col("valid_until"))),
    )
    return changed.select(F.col("valid_from").alias("as_of"), *STATE_COLUMNS).unionByName(
        changes.select(F.explode(in_force).alias("as_of"), *STATE_COLUMNS)
    )


def latest_rows(versions: DataFrame, by: str) -> DataFrame:
    """Each pair's row of the latest date in column ``by``."""
    return versions.groupBy(*STATE_KEYS).agg(*[F.max_by(c, by).alias(c) for c in ("open_count", "last_event_date")])


def value_spans(versions: DataFrame, by: str) -> DataFrame:
    """Each row of dated versions with the dates it holds, as in :func:`state_changes`."""
    until = F.lead(by).over(Window.partitionBy(*STATE_KEYS).orderBy(by))
    return versions.select(*STATE_COLUMNS, F.col(by).alias("valid_from"), until.alias("valid_until"))


def expand_changes(changes: DataFrame, run_dates: DataFrame, last_date) -> DataFrame:
    """Full state versions: one row per run date and pair in force on that date.

    ``run_dates`` is a one-column (``as_of``) table of the run dates to
    materialise; it is small (one row per day) and joined by equality after
    each value is spread over the days it holds.
    """
    end = F.coalesce(F.date_sub("valid_until", 1), F.lit(last_date).cast("date"))
    spread = changes.where(F.col("valid_from") <= end).select(
        *STATE_COLUMNS, F.explode(F.sequence("valid_from", end)).alias("as_of")
    )
    return spread.join(F.broadcast(run_dates), "as_of").select("as_of", *STATE_COLUMNS)


def merge_summary(changes: DataFrame, dates: DataFrame) -> DataFrame:
    """Per run date: pairs inserted, updated and carried by the merge, opens added, state size.

    ``changes`` comes from :func:`state_changes`; ``dates`` (``feed_date``)
    lists every date to report, including dates with nothing to merge, which
    get zeros. State size on a date is a running count of first appearances,
    so the summary is one pass over the changes plus a window over the days.
    """
    per_date = changes.groupBy(F.col("valid_from").alias("feed_date")).agg(
        F.count_if(F.col("is_new")).alias("inserted"),
        F.count_if(~F.col("is_new")).alias("updated"),
        F.sum("opens_added").cast("bigint").alias("opens_added"),
    )
    reported = dates.select("feed_date").distinct().withColumn("reported", F.lit(True))
    filled = per_date.join(reported, "feed_date", "full").na.fill(
        0, ["inserted", "updated", "opens_added"]
    )
    running = Window.orderBy("feed_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = filled.withColumn("state_rows", F.sum("inserted").over(running))
    return sized.where(F.col("reported")).select(
        "feed_date",
        "inserted",
        "updated",
        (F.col("state_rows") - F.col("inserted") - F.col("updated")).alias("carried"),
        "opens_added",
        "state_rows",
    )


def state_differences(stored: DataFrame, expected: DataFrame, parts: int = 4096) -> DataFrame:
    """Pairs whose values differ between two states, or that only one of them holds.

    Returns ``userId, campaign, stored_open_count, expected_open_count,
    stored_last_event_date, expected_last_event_date``, null on a side without the pair.
    Each side is taken as one row per pair. Both are first summed up in ``parts`` checksums, which
    costs no shuffle of rows; only parts that differ are compared pair by pair.
    """
    keys, values = STATE_KEYS, ["open_count", "last_event_date"]
    part = F.pmod(F.xxhash64(*keys), F.lit(parts))

    def checksums(state: DataFrame, sign: int) -> DataFrame:
        row = F.xxhash64(*STATE_COLUMNS)
        return state.groupBy(part.alias("part")).agg(
            F.count("*").alias("n"), F.bit_xor(row).alias("x"), F.sum(row.cast("decimal(20,0)")).alias("total")
        ).withColumn("sign", F.lit(sign))

    both = checksums(stored, 1).unionByName(checksums(expected, -1)).groupBy("part", "n", "x", "total").agg(F.sum("sign").alias("sign"))
    differing = [r.part for r in both.where("sign <> 0").select("part").distinct().collect()]
    if not differing:
        differing = [-1]

    def side(state: DataFrame, name: str, other: str) -> DataFrame:
        own = merge_state(state.where(part.isin(differing)))
        found = [F.col(v).alias(f"{name}_{v}") for v in values]
        missing = [F.lit(None).cast(USER_STATE[v].dataType).alias(f"{other}_{v}") for v in values]
        return own.select(*keys, *found, *missing)

    columns = [f"{name}_{v}" for v in values for name in ("stored", "expected")]
    sides = side(stored, "stored", "expected").unionByName(side(expected, "expected", "stored"))
    pairs = sides.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])
    equal = F.col(columns[0]).eqNullSafe(F.col(columns[1])) & F.col(columns[2]).eqNullSafe(F.col(columns[3]))
    return pairs.where(~equal)
