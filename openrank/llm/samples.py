"""Bounded, repeatable samples of labelled documents for fitting small models on the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int | None = None, rows: int | None = None) -> list[tuple[str, str]]:
    """``(text, label)`` of at most ``rows`` rows, or ``per_value`` rows of each of the label's values.

    Rows come in the order of a hash of ``doc_id``, so the choice is random
    and the same on every run. Null ids, labels and texts are left out. Only
    the chosen ids, a number that the caller bounds, are broadcast.
    """
    known = labels.select("doc_id", F.col(label).cast("string").alias("value")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "value")
    if per_value is None:
        chosen = known.limit(rows)
    else:
        values = sorted(r["value"] for r in known.select("value").distinct().collect())
        parts = [known.where(F.col("value") == v).limit(per_value) for v in values]
        chosen = parts[0] if parts else known.limit(0)
        for part in parts[1:]:
            chosen = chosen.union(part)
    found = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").collect()
    return [(r["text"], r["value"]) for r in sorted(found, key=lambda r: (r["doc_id"], r["value"], r["text"]))]
