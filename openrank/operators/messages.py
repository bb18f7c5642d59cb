"""Messages and how users respond: each open belongs to the latest delivery before it.

Events name no message, so two sequences are matched by time. Records are dealt
once, by user and campaign or by user, and each later step works where they lie. Steps run
in order of time with running values, so their cost grows with the records of a
user, never with their square.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openrank.operators.events import DELIVERED, OPENED, with_event_time

PAIR = ["userId", "campaign"]


def deliveries(events: DataFrame, dealt_by: Sequence[str] = PAIR) -> DataFrame:
    """``userId, campaign, delivered_at, opened_at``: every delivery with its earliest open, if any.

    Deliveries and opens are distinct by user, campaign and time, so repeated records
    count once. An open at the moment of a delivery belongs to it; one without a
    delivery before it is ignored, as are rows without user, campaign or usable time.
    ``dealt_by`` names the columns of ``PAIR`` that later steps group by.
    """
    timed = with_event_time(events).where("valid and userId is not null and campaign is not null")
    opens = F.col("action") == OPENED
    sent_or_opened = timed.where(opens | (F.col("action") == DELIVERED)).select(*PAIR, "event_ts", opens.alias("opens"))
    rows = sent_or_opened.repartition(*dealt_by).distinct()
    so_far = Window.partitionBy(*PAIR).orderBy("event_ts", "opens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(~F.col("opens"), F.col("event_ts")), ignorenulls=True).over(so_far)
    matched = rows.select(*PAIR, latest.alias("delivered_at"), F.when(F.col("opens"), F.col("event_ts")).alias("opened_at"))
    return matched.where("delivered_at is not null").groupBy(*PAIR, "delivered_at").agg(F.min("opened_at").alias("opened_at"))


def exact_median(rows: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """``group, median`` of whole numbers, exactly, with an even number's middle two averaged.

    Values are first counted in spans of ``width``; only the spans that hold
    the middle are looked at one by one, so no group has to fit one task.
    """
    span = F.floor(F.col(value) / width)
    counts = rows.groupBy(group, span.alias("span")).agg(F.count("*").alias("n"))
    inside = Window.partitionBy(group)
    placed = counts.withColumn("before", F.sum("n").over(inside.orderBy("span")) - F.col("n")).withColumn("total", F.sum("n").over(inside))
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = placed.where((F.col("before") <= high) & (F.col("before") + F.col("n") > low)).drop("n")
    values = rows.withColumn("span", span).join(middle, [group, "span"]).groupBy(group, "span", "before", "total", value).agg(F.count("*").alias("n"))
    at = F.col("before") + F.sum("n").over(Window.partitionBy(group, "span").orderBy(value)) - F.col("n")
    values = values.withColumn("at", at)
    ranks = [((F.col("at") <= r) & (F.col("at") + F.col("n") > r)).cast("int") for r in (low, high)]
    hits = values.withColumn("hits", ranks[0] + ranks[1]).where("hits > 0")
    return hits.groupBy(group).agg((F.sum(F.col(value) * F.col("hits")) / 2).alias("median"))


def time_to_open(events: DataFrame) -> DataFrame:
    """``campaign, deliveries, opened, median_seconds`` per campaign; the median is over opened deliveries."""
    messages = deliveries(events).withColumn("waited", F.timestamp_diff("MICROSECOND", F.col("delivered_at"), F.col("opened_at")))
    counts = messages.groupBy("campaign").agg(F.count("*").alias("deliveries"), F.count("opened_at").alias("opened"))
    medians = exact_median(messages.where("waited is not null"), "campaign", "waited", 60_000_000)
    return counts.join(medians, "campaign", "left").select("campaign", "deliveries", "opened", (F.col("median") / 1_000_000).alias("median_seconds"))


def drop_off(events: DataFrame) -> DataFrame:
    """``campaign, position, delivered, opened, dropped``: users by their message's place in the campaign.

    ``dropped`` counts users who opened that message, got later ones and opened none of them.
    """
    per_user = Window.partitionBy(*PAIR)
    position = F.row_number().over(per_user.orderBy("delivered_at"))
    messages = deliveries(events).withColumn("position", position).withColumn("last", F.count("*").over(per_user))
    opened = F.col("opened_at").isNotNull()
    messages = messages.withColumn("last_opened", F.max(F.when(opened, F.col("position"))).over(per_user))
    dropped = opened & (F.col("position") == F.col("last_opened")) & (F.col("position") < F.col("last"))
    return messages.groupBy("campaign", "position").agg(F.count("*").alias("delivered"), F.count_if(opened).alias("opened"), F.count_if(dropped).alias("dropped"))


DAY = 86_400_000_000


def fatigue(events: DataFrame, days: int = 7) -> DataFrame:
    """``earlier_messages, deliveries, opened, open_share``: how opens depend on messages of the past ``days`` days.

    A delivery's earlier messages are those of any campaign to the same user, at most ``days`` days older;
    those of the same moment don't count for each other. Each delivery adds one to a user's running count and
    takes it back when it is too old.
    """
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("delivered_at"))
    moments = deliveries(events, ["userId"]).groupBy("userId", at.alias("at")).agg(F.count("*").alias("n"), F.count("opened_at").alias("opened"))
    ends = F.array(
        F.struct("at", F.col("n").alias("change"), "n", "opened"),
        F.struct((F.col("at") + days * DAY).alias("at"), (-F.col("n")).alias("change"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("opened")),
    )
    before = Window.partitionBy("userId").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("change").over(before), F.lit(0))
    placed = moments.select("userId", F.inline(ends)).withColumn("earlier_messages", earlier).where("n > 0")
    counts = placed.groupBy("earlier_messages").agg(F.sum("n").alias("deliveries"), F.sum("opened").alias("opened"))
    return counts.withColumn("open_share", F.col("opened") / F.col("deliveries"))
