"""Campaign feed operators: flatten, stamp, history, versions and checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openrank.functions.dates import iso_date
from openrank.schemas import SNAPSHOT, SNAPSHOT_VALUES

OVERVIEW_COLUMNS = ["campaign_id", "campaign_name", "number_of_steps", "start_date", "end_date"]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]


def flatten_campaigns(raw: DataFrame, *keep: str) -> DataFrame:
    """Campaign elements as id, name, step count, start date and end date, in that order.

    Every step counts, a template used twice included; an empty list counts 0
    and a null list gives null. The schedule is read by position, and a
    missing element or text that is not a yyyy-MM-dd date gives a null date.
    Columns named in ``keep`` are carried in front.
    """
    schedule = F.col("details.schedule")
    return raw.select(
        *keep,
        F.col("id").alias("campaign_id"),
        F.col("details.name").alias("campaign_name"),
        F.array_size("steps").cast("int").alias("number_of_steps"),
        iso_date(F.get(schedule, 0)).alias("start_date"),
        iso_date(F.get(schedule, 1)).alias("end_date"),
    )


def stamp_snapshots(raw: DataFrame, run_date: Column | str = "feed_date") -> DataFrame:
    """Flattened campaigns with ``snapshot_date`` set to the run date of their file.

    The run date comes from the file (its ``feed_date`` by default, or a
    literal), never from dates inside the data. The file name is kept, when
    present, so that copies of a campaign can be told apart.
    """
    run = F.col(run_date) if isinstance(run_date, str) else run_date
    keep = ["snapshot_date"] + (["source_file"] if "source_file" in raw.columns else [])
    flat = flatten_campaigns(raw.withColumn("snapshot_date", run), *keep)
    return flat.select(*SNAPSHOT_COLUMNS, *keep[1:])


def _filled(name: str, empty) -> list[Column]:
    """A column as (is present, value with nulls filled), which orders nulls first in any engine."""
    return [F.col(name).isNotNull(), F.coalesce(F.col(name), F.lit(empty))]


def unique_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (campaign_id, snapshot_date), leaving out rows without an id.

    Copies of an id on one date (a repeated element, a resend file, a date
    stored twice) collapse to one. When they differ, the copy from the
    greatest file name wins (a ``_resend`` file sorts after the day's main
    file), then the greatest values, so every run makes the same choice.
    """
    source = F.coalesce(F.col("source_file"), F.lit("")) if "source_file" in snapshots.columns else F.lit("")
    order = F.struct(
        source,
        *_filled("campaign_name", ""),
        *_filled("number_of_steps", 0),
        *_filled("start_date", "0001-01-01"),
        *_filled("end_date", "0001-01-01"),
    )
    values = F.struct(*SNAPSHOT_VALUES)
    return (
        snapshots.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "snapshot_date")
        .agg(F.max_by(values, order).alias("v"))
        .select("campaign_id", *[F.col("v." + c).alias(c) for c in SNAPSHOT_VALUES], "snapshot_date")
    )


def append_history(stored: DataFrame, new_snapshots: DataFrame) -> DataFrame:
    """Stored history plus new snapshot rows, unique per campaign and date."""
    def with_source(df: DataFrame) -> DataFrame:
        source = F.col("source_file") if "source_file" in df.columns else F.lit(None).cast("string")
        return df.select(*SNAPSHOT_COLUMNS, source.alias("source_file"))

    return unique_snapshots(with_source(stored).unionByName(with_source(new_snapshots)))


def _same_values(left: str, right: str) -> Column:
    """True when two snapshot value structs agree field by field, a null equal to a null."""
    checks = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in SNAPSHOT_VALUES]
    result = checks[0]
    for check in checks[1:]:
        result = result & check
    return result


def change_history(history: DataFrame) -> DataFrame:
    """Compress daily snapshots to one row per campaign version with its validity dates.

    A version starts on a campaign's first stored date and on each stored date
    whose values differ from the previous stored date's. ``valid_to`` is the
    day before the next version starts, null for the latest; days on which a
    campaign is not listed do not end a version.
    """
    by_date = Window.partitionBy("campaign_id").orderBy("snapshot_date")
    marked = (
        history.select("campaign_id", "snapshot_date", F.struct(*SNAPSHOT_VALUES).alias("cur"))
        .withColumn("prev", F.lag("cur").over(by_date))
        .withColumn("first", F.lag("snapshot_date").over(by_date).isNull())
        .where(F.col("first") | ~_same_values("cur", "prev"))
    )
    next_start = F.lead("snapshot_date").over(by_date)
    return marked.select(
        "campaign_id",
        *[F.col("cur." + c).alias(c) for c in SNAPSHOT_VALUES],
        F.col("snapshot_date").alias("valid_from"),
        F.date_sub(next_start, 1).alias("valid_to"),
    )


def carry_forward(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Expand versions back to one row per campaign and day, through its last stored date.

    Days a campaign was not listed take the version in force; no row lies
    after the campaign's last stored snapshot date.
    """
    last_dates = history.groupBy("campaign_id").agg(F.max("snapshot_date").alias("last_stored"))
    spans = versions.join(last_dates, "campaign_id").withColumn(
        "span_end", F.coalesce("valid_to", "last_stored")
    )
    return spans.where(F.col("valid_from") <= F.col("span_end")).select(
        "campaign_id",
        *SNAPSHOT_VALUES,
        F.explode(F.sequence("valid_from", "span_end")).alias("snapshot_date"),
    )


def name_changes(history: DataFrame) -> DataFrame:
    """Campaign and name pairs where an id had several names or a name several ids.

    Names compare exactly, so a trailing blank or other case is another name.
    """
    pairs = (
        history.where(F.col("campaign_name").isNotNull())
        .groupBy("campaign_id", "campaign_name")
        .agg(F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"))
    )
    counted = pairs.withColumn(
        "names_for_id", F.count(F.lit(1)).over(Window.partitionBy("campaign_id"))
    ).withColumn("ids_with_name", F.count(F.lit(1)).over(Window.partitionBy("campaign_name")))
    return counted.where((F.col("names_for_id") > 1) | (F.col("ids_with_name") > 1)).select(
        "campaign_id",
        "campaign_name",
        "first_date",
        "last_date",
        F.col("names_for_id").cast("bigint"),
        F.col("ids_with_name").cast("bigint"),
    )


def validate_campaigns(feed: DataFrame) -> DataFrame:
    """Feed rows whose id, name, steps or schedule cannot be used, with sorted problem codes.

    Codes: null_id, null_details, null_name, null_steps, no_steps,
    schedule_missing (null or fewer than two elements), bad_start and bad_end
    (element present but not a yyyy-MM-dd date), end_before_start, and
    repeated (another row with the same date, file, id, details and steps).
    Copies of a row each give a row.
    """
    schedule = F.col("details.schedule")
    first, second = F.get(schedule, 0), F.get(schedule, 1)
    start, end = iso_date(first), iso_date(second)
    copies = F.count(F.lit(1)).over(
        Window.partitionBy("feed_date", "source_file", "id", "details", "steps")
    )
    checks = [
        (F.col("id").isNull(), "null_id"),
        (F.col("details").isNull(), "null_details"),
        (F.col("details.name").isNull(), "null_name"),
        (F.col("steps").isNull(), "null_steps"),
        (F.array_size("steps") == 0, "no_steps"),
        (schedule.isNull() | (F.array_size(schedule) < 2), "schedule_missing"),
        (first.isNotNull() & start.isNull(), "bad_start"),
        (second.isNotNull() & end.isNull(), "bad_end"),
        (start.isNotNull() & end.isNotNull() & (end < start), "end_before_start"),
        (copies > 1, "repeated"),
    ]
    codes = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in checks])))
    return (
        feed.select("feed_date", "source_file", "id", codes.alias("problems"))
        .where(F.array_size("problems") > 0)
    )


def schedule_drift(history: DataFrame) -> DataFrame:
    """Snapshot rows of campaigns listed outside their own schedule.

    ``position`` is before_start or after_end and ``days_outside`` the
    distance to the nearer schedule bound; rows with a missing or unusable
    bound are not judged. Campaigns listed after their end still collect
    users and still appear in the ranking, so this shows where that happens.
    """
    day = F.col("snapshot_date")
    position = (
        F.when(day < F.col("start_date"), "before_start").when(day > F.col("end_date"), "after_end")
    )
    outside = F.when(day < F.col("start_date"), F.datediff("start_date", day)).otherwise(
        F.datediff(day, "end_date")
    )
    return (
        history.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .withColumn("position", position)
        .where(F.col("position").isNotNull())
        .select(
            "campaign_id",
            "campaign_name",
            "snapshot_date",
            "start_date",
            "end_date",
            "position",
            outside.cast("int").alias("days_outside"),
        )
    )


def step_changes(snapshots: DataFrame) -> DataFrame:
    """Each date on which a campaign had more steps than on the date it was last listed before.

    A campaign listed more than once on a date counts with its greatest step
    count; rows without id or step count are left out.
    """
    counts = (
        snapshots.where("campaign_id is not null and number_of_steps is not null")
        .groupBy("campaign_id", F.col("snapshot_date").alias("change_date"))
        .agg(F.max("number_of_steps").alias("steps_after"))
    )
    before = F.lag("steps_after").over(Window.partitionBy("campaign_id").orderBy("change_date"))
    risen = counts.withColumn("steps_before", before).where("steps_after > steps_before")
    added = (F.col("steps_after") - F.col("steps_before")).alias("steps_added")
    return risen.select("campaign_id", "change_date", "steps_before", "steps_after", added)
