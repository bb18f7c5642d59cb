"""The stored tables of the daily job and its report folders.

Layout under one root (any URI Spark can write)::

    internal/campaign_snapshot/snapshot_date=YYYY-MM-DD/   one partition per run date
    internal/user_state/as_of=YYYY-MM-DD/                  one state version per run date
    internal/event_quarantine/feed_date=YYYY-MM-DD/        rejected event records
    internal/unmatched_users/report_date=YYYY-MM-DD/       state rows the report could not match
    internal/campaign_rejects/feed_date=YYYY-MM-DD/        unusable campaign elements
    internal/campaign_versions/                            change-only campaign history
    internal/taken_in/run_date=YYYY-MM-DD/                 records first counted on a date, if runs count each once ever
    internal/erased_users/                                 hashes of user ids that no run may store again
    internal/runs/run_date=YYYY-MM-DD/                     whether a date's run stored all of these
    output/reports/campaign_overview/campaign_overview_yyyyMMdd/
    output/reports/current_campaign_engagement_report/current_campaign_engagement_report_yyyyMMdd/

A dated folder counts only once it holds a completion marker, so a run that
stopped part-way is ignored and later rewritten. A run for date D reads the
latest complete state version before D and writes version D; it never writes
into a folder it reads.

A state version holds the rows of the pairs that its run changed; those of all
others are found in earlier versions. The first version of each month is whole, so
that a read goes back no further than that, and what is stored grows with
activity instead of with users times days.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from openrank.functions.dates import event_time
from openrank.operators.sizing import broadcast_if_small
from openrank.operators.state import latest_rows, value_spans
from openrank.schemas import EVENT_KEYS, OVERVIEW, RANKING, SNAPSHOT, TAKEN_IN, USER_STATE
from openrank.sources import fs


RUN = StructType([StructField("first_run", BooleanType()), StructField("complete", BooleanType()), StructField("run_date", DateType())])


class StateError(RuntimeError):
    """Stored state exists but cannot be used; nothing is overwritten."""


def _date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    text = str(value)
    return dt.datetime.strptime(text, "%Y%m%d" if len(text) == 8 else "%Y-%m-%d").date()


def _compact(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def deal_by_week(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the rows of a week's dates together, so that each date is written to few files.

    Most of a row is its user's id. Rows that repeat one over several dates lie side by side in
    the shuffle, which compresses them to less than half of what it takes date by date. The rebalance hint lets
    adaptive execution join small weeks and split a large one across many tasks.
    """
    return df.withColumn("week", F.trunc(column, "week")).hint("rebalance", "week").drop("week")


class Warehouse:
    """Paths and typed access to the stored tables and reports under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshots = f"{self.root}/internal/campaign_snapshot"
        self.state = f"{self.root}/internal/user_state"
        self.quarantine = f"{self.root}/internal/event_quarantine"
        self.unmatched = f"{self.root}/internal/unmatched_users"
        self.campaign_rejects = f"{self.root}/internal/campaign_rejects"
        self.versions = f"{self.root}/internal/campaign_versions"
        self.taken_in = f"{self.root}/internal/taken_in"
        self.erased = f"{self.root}/internal/erased_users"
        self.run_log = f"{self.root}/internal/runs"
        self.reports = f"{self.root}/output/reports"

    # dated folders ---------------------------------------------------------
    def _dated(self, base: str, column: str, complete_only: bool = True, marker: str = fs.MARKER) -> dict[dt.date, str]:
        names = (
            fs.complete_children(self.spark, base, marker)
            if complete_only
            else set(fs.list_names(self.spark, base, directories=True))
        )
        return {
            _date(name.split("=", 1)[1]): f"{base}/{name}"
            for name in sorted(names)
            if name.startswith(column + "=")
        }

    def state_versions(self) -> dict[dt.date, str]:
        """State versions by date that are complete, as are the earlier ones that they rest on."""
        complete, whole = self._dated(self.state, "as_of"), self._whole_versions()
        usable, sound = {}, True
        for day, folder in self._dated(self.state, "as_of", complete_only=False).items():
            sound = day in complete and (sound or day in whole)
            if sound:
                usable[day] = folder
        return usable

    def _whole_versions(self) -> dict[dt.date, str]:
        return self._dated(self.state, "as_of", marker=fs.WHOLE)

    def whole_dates(self, dates: list[dt.date], prior: dt.date | None) -> list[dt.date]:
        """Of some run dates in order, those to store the whole state for; ``prior`` is the version that they start from.

        These are the first of each month, or of all, and any that follows a version that a stopped run left incomplete.
        """
        stopped = self._dated(self.state, "as_of", complete_only=False).keys() - self._dated(self.state, "as_of").keys() - set(dates)
        return [
            day
            for before, day in zip([prior, *dates], dates)
            if before is None or (before.year, before.month) != (day.year, day.month) or any(before < d < day for d in stopped)
        ]

    def snapshot_dates(self) -> dict[dt.date, str]:
        """Complete snapshot partitions by date."""
        return self._dated(self.snapshots, "snapshot_date")

    # runs ------------------------------------------------------------------
    def runs(self) -> dict[dt.date, dict]:
        """For each date a run began on: whether it was the store's first, and whether every output was written."""
        if not fs.exists(self.spark, self.run_log):
            return {}
        rows = self.spark.read.schema(RUN).parquet(self.run_log).collect()
        return {r.run_date: {"first": r.first_run, "complete": r.complete} for r in rows}

    def log_runs(self, dates, first: dt.date | None, complete: bool) -> None:
        """Record that the runs of ``dates`` begin, or that all their outputs are stored."""
        rows = [(_date(d) == first, complete, _date(d)) for d in dates]
        table = self.spark.createDataFrame(rows, RUN).coalesce(1)
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(self.run_log)

    def distrust_after(self, run_date) -> None:
        """Mark the complete runs of later dates incomplete: they built on a state that is being replaced."""
        later = [day for day, run in self.runs().items() if day > _date(run_date) and run["complete"]]
        if later:
            self.log_runs(later, None, complete=False)

    def complete_runs(self) -> set[dt.date]:
        """Dates whose run wrote every output and whose state and snapshot are still complete."""
        done = {day for day, run in self.runs().items() if run["complete"]}
        return done & self.state_versions().keys() & self.snapshot_dates().keys()

    # state -----------------------------------------------------------------
    def read_state_before(self, run_date) -> tuple[DataFrame, dt.date | None]:
        """The latest complete state version before ``run_date`` and its date.

        An absent state folder means a first run (empty state), and so does
        running the store's recorded first date again. Otherwise a folder
        with no complete version before the date, a version whose stored
        schema differs from the declared one, or one that rests on a version
        left incomplete by a later run of its date, is an error.
        """
        day = _date(run_date)
        if not fs.exists(self.spark, self.state):
            return self.spark.createDataFrame([], USER_STATE), None
        earlier = {d: p for d, p in self.state_versions().items() if d < day}
        if not earlier and self.runs().get(day, {}).get("first"):
            return self.spark.createDataFrame([], USER_STATE), None
        if not earlier:
            raise StateError(f"{self.state} exists but holds no complete version before {day}")
        version = max(earlier)
        if stranded := [d for d in self._dated(self.state, "as_of") if version < d < day]:
            raise StateError(f"the version of {min(stranded)} in {self.state} rests on an incomplete one: run the dates after {version} again")
        self._check_state_schema(earlier[version])
        whole = max(self._whole_versions().keys() & earlier.keys(), default=min(earlier))
        rows = self._read_versions([folder for d, folder in earlier.items() if d >= whole])
        return (rows.drop("as_of") if whole == version else latest_rows(rows, "as_of")), version

    def _read_versions(self, folders: list[str]) -> DataFrame:
        schema = StructType([*USER_STATE.fields, StructField("as_of", DateType())])
        return self.spark.read.schema(schema).option("basePath", self.state).parquet(*folders)

    def read_state_values(self) -> DataFrame:
        """Every value that the stored versions give a pair, with the dates it holds: ``valid_from`` up to before ``valid_until``."""
        return value_spans(self._read_versions(list(self.state_versions().values())), "as_of")

    def _check_state_schema(self, folder: str) -> None:
        data_files = [n for n in fs.list_names(self.spark, folder, directories=False) if not n.startswith(("_", "."))]
        if not data_files:
            return
        stored = self.spark.read.parquet(folder).schema
        expected = {f.name: f.dataType for f in USER_STATE.fields}
        actual = {f.name: f.dataType for f in stored.fields}
        if any(actual.get(name) != kind for name, kind in expected.items()):
            raise StateError(f"{folder} does not have the user state schema: {stored.simpleString()}")

    def read_state_as_of(self, run_date) -> DataFrame:
        """The state as it stood at the end of ``run_date``: the latest complete version on or before it."""
        day = _date(run_date)
        return self.read_state_before(day + dt.timedelta(days=1))[0]

    def write_state_version(self, state: DataFrame, run_date, whole: bool = True) -> str:
        """Write a date's version: the whole state, or else the rows of the pairs that changed since the version before."""
        folder = f"{self.state}/as_of={_date(run_date).isoformat()}"
        state.write.mode("overwrite").options(**fs.PACKED).parquet(folder)
        if whole:
            fs.mark_complete(self.spark, folder, fs.WHOLE)
        return folder

    def write_state_versions(self, versions: DataFrame, dates, whole=()) -> list[dt.date]:
        """Write many dated versions (column ``as_of``) in one job, then mark each complete, and those of ``whole`` as such."""
        written = self._write_partitions(versions, self.state, "as_of", dates)
        for day in whole:
            fs.mark_complete(self.spark, f"{self.state}/as_of={_date(day).isoformat()}", fs.WHOLE)
        return written

    # snapshot history ------------------------------------------------------
    def read_unmatched(self, run_date) -> DataFrame:
        """The state rows a run date's report could not match, as stored beside its report."""
        folder = f"{self.unmatched}/report_date={_date(run_date).isoformat()}"
        schema = StructType(USER_STATE.fields + [StructField("reason", StringType())])
        return self.spark.read.schema(schema).parquet(folder)

    def read_unmatched_history(self) -> DataFrame:
        """The unmatched state rows of every run date, with their ``report_date``."""
        schema = StructType([StructField("report_date", DateType()), *USER_STATE.fields, StructField("reason", StringType())])
        stored = self.spark.read.schema(schema).option("basePath", self.unmatched).parquet(self.unmatched)
        return stored.select(*schema.fieldNames())

    def read_history(self, through=None, before=None) -> DataFrame:
        """Complete snapshot partitions on or before ``through`` / strictly before ``before``."""
        dates = self.snapshot_dates()
        chosen = [
            p
            for d, p in dates.items()
            if (through is None or d <= _date(through)) and (before is None or d < _date(before))
        ]
        if not chosen:
            return self.spark.createDataFrame([], SNAPSHOT)
        return (
            self.spark.read.schema(SNAPSHOT)
            .option("basePath", self.snapshots)
            .parquet(*chosen)
            .select(*[f.name for f in SNAPSHOT.fields])
        )

    def write_snapshot_date(self, snapshots: DataFrame, run_date) -> str:
        """Replace one run date's snapshot partition, even with zero rows."""
        folder = f"{self.snapshots}/snapshot_date={_date(run_date).isoformat()}"
        snapshots.drop("snapshot_date").write.mode("overwrite").parquet(folder)
        return folder

    def write_snapshot_history(self, history: DataFrame, dates) -> list[dt.date]:
        """Write snapshot rows of many dates in one job, replacing only those dates."""
        return self._write_partitions(history, self.snapshots, "snapshot_date", dates)

    def write_versions(self, versions: DataFrame) -> DataFrame:
        """Store the change-only campaign history (one row per version) and read it back."""
        versions.write.mode("overwrite").parquet(self.versions)
        return self.spark.read.schema(versions.schema).parquet(self.versions)

    # records taken in ------------------------------------------------------
    def take_in(self, events: DataFrame, dates) -> DataFrame:
        """Store which records the runs of ``dates`` are the first to take in, and return those.

        A record is its four texts, a null being equal to a null. Among the given dates the
        first one with a record takes it in. Files are sorted by event date, so a
        run reads of earlier runs only the parts that hold its own records' dates.
        """
        first = events.groupBy(*EVENT_KEYS).agg(F.min("feed_date").alias("run_date"))
        first = first.withColumn("event_date", F.to_date(event_time(F.col("eventTimestamp"))))
        earlier = [path for day, path in self._dated(self.taken_in, "run_date").items() if day < min(map(_date, dates))]
        if earlier:
            days = [r.event_date for r in first.select("event_date").distinct().collect()]
            same_day = F.col("event_date").isin([d for d in days if d is not None])
            known = self.spark.read.schema(TAKEN_IN).parquet(*earlier).where(same_day | F.col("event_date").isNull()).alias("known")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in EVENT_KEYS]
            first = first.alias("new").join(known, same, "left_anti")
        self._write_partitions(first, self.taken_in, "run_date", dates, "event_date")
        folders = [f"{self.taken_in}/run_date={_date(d).isoformat()}" for d in dates]
        stored = self.spark.read.schema(StructType([*TAKEN_IN.fields, StructField("run_date", DateType())])).option("basePath", self.taken_in).parquet(*folders)
        return stored.select(F.col("run_date").alias("feed_date"), *EVENT_KEYS)

    # erased users ----------------------------------------------------------
    def list_erased(self, users: DataFrame) -> None:
        """Remember the ids in column ``userId`` as erased, by their hashes only."""
        hashes = users.where(F.col("userId").isNotNull()).select(F.sha2("userId", 256).alias("user_hash")).distinct()
        hashes.write.mode("append").parquet(self.erased)

    def _of_erased(self, rows: DataFrame, how: str) -> DataFrame:
        erased = broadcast_if_small(self.spark.read.schema("user_hash string").parquet(self.erased).distinct())
        return rows.join(erased, F.sha2(rows["userId"], 256) == erased["user_hash"], how)

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of erased users; rows with a null ``userId`` stay."""
        return self._of_erased(rows, "left_anti") if fs.exists(self.spark, self.erased) else rows

    def erase_stored(self, base: str, column: str) -> list[dt.date]:
        """Take erased users out of the dated folders under ``base``; returns the dates that held any.

        Their other rows are written apart before a folder is replaced, by the tasks that read them, as
        each file holds one date only. A folder that a stopped run left incomplete is emptied and stays incomplete.
        """
        folders = self._dated(base, column, complete_only=False)
        filled = {day: f for day, f in folders.items() if any(not n.startswith(("_", ".")) for n in fs.list_names(self.spark, f, directories=False))}
        if not filled:
            return []
        stored = self.spark.read.option("basePath", base).parquet(*filled.values()).withColumn(column, F.col(column).cast("date"))
        dates = sorted(r[column] for r in self._of_erased(stored, "left_semi").select(column).distinct().collect())
        complete, whole = self._dated(base, column), self._dated(base, column, marker=fs.WHOLE)
        if replaced := [d for d in dates if d in complete]:
            rest = self.without_erased(stored.where(F.col(column).isin(replaced)))
            self._write_partitions(rest, base, column, replaced, gathered=True)
            for day in whole.keys() & set(replaced):
                fs.mark_complete(self.spark, whole[day], fs.WHOLE)
        for day in set(dates) - set(replaced):
            no_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
            stored.drop(column).limit(0).write.options(**no_marker).mode("overwrite").parquet(folders[day])
        return dates

    # side tables -----------------------------------------------------------
    def write_dated(self, df: DataFrame, base: str, column: str, dates) -> list[dt.date]:
        return self._write_partitions(df, base, column, dates)

    def write_one_date(self, df: DataFrame, base: str, column: str, run_date) -> str:
        folder = f"{base}/{column}={_date(run_date).isoformat()}"
        df.drop(column).write.mode("overwrite").options(**fs.PACKED).parquet(folder)
        return folder

    def _write_partitions(self, df: DataFrame, base: str, column: str, dates, *sort: str, gathered: bool = False) -> list[dt.date]:
        """Replace the partitions of ``dates`` in one job, then mark each of them complete.

        Only the given dates are marked, so an incomplete folder left by an
        earlier stopped run is never promoted by accident. A date with no rows
        gets an empty complete folder, also where an earlier run left rows:
        Spark replaces only partitions that have new ones, so folders whose
        files are still the old ones are overwritten on their own. Rows that are ``gathered`` by date already are not dealt again.
        """
        days = sorted({_date(d) for d in dates})
        folders = {day: f"{base}/{column}={day.isoformat()}" for day in days}

        def data_files() -> dict[dt.date, list[str]]:
            there = set(fs.list_names(self.spark, base, directories=True))
            kept = {day: f for day, f in folders.items() if f.rpartition("/")[2] in there}
            return {day: [n for n in fs.list_names(self.spark, f) if not n.startswith(("_", "."))] for day, f in kept.items()}

        before = data_files()
        dealt = df if gathered else deal_by_week(df, column)
        (
            (dealt.sortWithinPartitions(column, *sort) if sort else dealt)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **fs.PACKED)
            .partitionBy(column)
            .parquet(base)
        )
        after = data_files() if before else {}
        for day in days:
            if before.get(day) and before[day] == after.get(day):
                df.drop(column).limit(0).write.mode("overwrite").parquet(folders[day])
            fs.mark_complete(self.spark, folders[day])
        return days

    # reports ---------------------------------------------------------------
    def overview_folder(self, run_date) -> str:
        return f"{self.reports}/campaign_overview/campaign_overview_{_compact(_date(run_date))}"

    def ranking_folder(self, run_date) -> str:
        name = "current_campaign_engagement_report"
        return f"{self.reports}/{name}/{name}_{_compact(_date(run_date))}"

    def ranking_dates(self) -> list[dt.date]:
        """Dates that have a ranking report."""
        folder = self.ranking_folder(dt.date.min).rpartition("/")[0]
        return sorted(_date(name.rpartition("_")[2]) for name in fs.complete_children(self.spark, folder))

    def read_ranking_history(self) -> DataFrame:
        """The ranking of every date that has one, with its ``report_date``."""
        folders = [self.ranking_folder(day) for day in self.ranking_dates()]
        rows = self.spark.read.schema(RANKING).options(**CSV_OPTIONS, nullValue="\0").csv(folders)
        token = F.regexp_extract(F.col("_metadata.file_path"), r"_([0-9]{8})/[^/]*$", 1)
        return rows.select(F.to_date(token, "yyyyMMdd").alias("report_date"), *RANKING.fieldNames())

    def write_overview(self, overview: DataFrame, run_date) -> str:
        folder = self.overview_folder(run_date)
        write_csv(overview.select(*[f.name for f in OVERVIEW.fields]), folder)
        return folder

    def write_ranking(self, ranking: DataFrame, run_date) -> str:
        """Write the ranking as one CSV file whose lines keep rank-then-name order."""
        folder = self.ranking_folder(run_date)
        ordered = ranking.select(*[f.name for f in RANKING.fields]).coalesce(1).sortWithinPartitions(
            "rank", F.col("campaign_name").asc_nulls_last()
        )
        write_csv(ordered, folder)
        return folder

    def read_report(self, report: str, run_date) -> DataFrame:
        """All part files of a dated report folder, typed; a missing folder is an error."""
        if report == "overview":
            folder, schema = self.overview_folder(run_date), OVERVIEW
        elif report == "ranking":
            folder, schema = self.ranking_folder(run_date), RANKING
        else:
            raise ValueError(f"unknown report {report!r}")
        if not fs.exists(self.spark, folder):
            raise FileNotFoundError(folder)
        return read_csv(self.spark, folder, schema)

    def write_reports_by_date(self, frames: dict, threads: int = 16) -> None:
        """Write many small dated report folders concurrently.

        ``frames`` maps (report, date) to a DataFrame. Each write is its own
        small Spark job; running them from several threads lets the scheduler
        overlap them instead of paying each job's latency in turn.
        """
        writers = {"overview": self.write_overview, "ranking": self.write_ranking}

        def one(item):
            (report, day), frame = item
            return writers[report](frame, day)

        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(one, frames.items()))


CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """CSV with a header that reads back unchanged: blanks kept, quotes escaped, nulls empty."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read every part file of a CSV folder with a declared schema, in file order.

    An unquoted empty field is null. As ``nullValue`` is some other text, a quoted one stays an empty text.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS, nullValue="\0").csv(folder)
