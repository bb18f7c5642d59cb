"""Connected components of a graph given as rows, by label passing with pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``a`` or ``b``; a component is named by its smallest id.

    Each round takes the least label among an id and its neighbours, then the
    label of that label, so long chains shrink fast. Rounds are stored as
    checkpoints; only the number of changed labels reaches the driver.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).toDF("id", "near").where("id <> near").distinct().checkpoint()
    labels = edges.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("component")).checkpoint()
    while True:
        of = labels.select(F.col("id").alias("near"), F.col("component").alias("offered"))
        least = edges.join(of, "near").groupBy("id").agg(F.min("offered").alias("offered"))
        passed = labels.join(least, "id").select("id", "component", F.least("component", "offered").alias("found"))
        jump = labels.select(F.col("id").alias("found"), F.col("component").alias("further"))
        labels = passed.join(jump, "found").select("id", F.least("found", "further").alias("new"), (F.col("component") != F.least("found", "further")).alias("changed")).checkpoint()
        done = labels.where("changed").isEmpty()
        labels = labels.select("id", F.col("new").alias("component"))
        if done:
            return labels
