"""Declared schemas of the feeds, the stored tables and the reports.

Reading with these schemas skips inference passes and keeps date and time
text as text until the library parses it on its own terms.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# One element of a daily campaign file.
RAW_CAMPAIGN = StructType([
    StructField("id", StringType()),
    StructField("details", StructType([
        StructField("name", StringType()),
        StructField("schedule", ArrayType(StringType())),
    ])),
    StructField("steps", ArrayType(StructType([
        StructField("templateId", StringType()),
    ]))),
])

# One record of a daily engagement file; the timestamp stays text.
RAW_EVENT = StructType([
    StructField("userId", StringType()),
    StructField("campaign", StringType()),
    StructField("eventTimestamp", StringType()),
    StructField("action", StringType()),
])

OVERVIEW = StructType([
    StructField("campaign_id", StringType()),
    StructField("campaign_name", StringType()),
    StructField("number_of_steps", IntegerType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
])

SNAPSHOT = StructType(OVERVIEW.fields + [StructField("snapshot_date", DateType())])

USER_STATE = StructType([
    StructField("userId", StringType()),
    StructField("campaign", StringType()),
    StructField("open_count", LongType()),
    StructField("last_event_date", DateType()),
])

RANKING = StructType([
    StructField("campaign_name", StringType()),
    StructField("average_percent_completion", DoubleType()),
    StructField("rank", IntegerType()),
])

QUARANTINE = StructType([
    StructField("feed_date", DateType()),
    StructField("userId", StringType()),
    StructField("campaign", StringType()),
    StructField("action", StringType()),
    StructField("eventTimestamp", StringType()),
    StructField("reason", StringType()),
])

# A record that a run took in; event_date is null where the timestamp is unusable.
TAKEN_IN = StructType([*RAW_EVENT.fields, StructField("event_date", DateType())])

STATE_KEYS = ["userId", "campaign"]
EVENT_KEYS = ["userId", "campaign", "action", "eventTimestamp"]
SNAPSHOT_VALUES = ["campaign_name", "number_of_steps", "start_date", "end_date"]
