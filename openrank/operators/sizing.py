"""Broadcast a join side only after checking that it is small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound, in rows, for a side that may be copied to every executor.
# Campaign history grows with campaigns and days, never with event volume.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, else leave the choice to Spark.

    The check counts at most ``max_rows + 1`` rows of the side (a side that
    is itself an aggregate, like the snapshot history, is computed once for
    it); a large side then goes through a shuffle join, which adaptive
    execution can still split on skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
