"""Parquet tables of the feeds and of previously stored state, read with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from openrank.schemas import RAW_CAMPAIGN, RAW_EVENT, SNAPSHOT, USER_STATE

_FILE_COLUMNS = [StructField("feed_date", DateType()), StructField("source_file", StringType())]

# A feed table keeps each record with the run date and name of its file.
CAMPAIGN_FEED = StructType(_FILE_COLUMNS + RAW_CAMPAIGN.fields)
ENGAGEMENT_EVENTS = StructType(_FILE_COLUMNS + RAW_EVENT.fields)

# What the daily runs logged: that they started, and each output that they stored.
RUN_LOG = StructType([StructField("run_date", DateType()), StructField("started_at", TimestampNTZType()), StructField("entry", StringType())])

TABLE_SCHEMAS = {
    "campaign_feed": CAMPAIGN_FEED,
    "engagement_events": ENGAGEMENT_EVENTS,
    "campaign_snapshot_base": SNAPSHOT,
    "user_state_base": USER_STATE,
    "run_log": RUN_LOG,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
