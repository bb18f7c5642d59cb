"""Deal rows out to partitions in the order of their ids, with bounds known beforehand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many ranges the bounds would make the plan unwieldy.
MAX_RANGES = 2_000


def lower_bounds(df: DataFrame, column: str) -> list[int]:
    """Ids that cut the rows into about as many equal ranges as there are shuffle partitions."""
    n = min(MAX_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = df.select(F.col(column).cast("long").alias("id")).approxQuantile("id", [k / n for k in range(1, n)], 0.1 / n)
    return sorted({int(x) for x in found})


def range_of(column: Column, bounds: list[int]) -> Column:
    """The number of bounds at or below the id, as a balanced tree of comparisons; null ids go first."""

    def tree(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(column >= F.lit(bounds[middle]), tree(middle + 1, high)).otherwise(tree(low, middle))

    return tree(0, len(bounds))
