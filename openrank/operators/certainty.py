"""How far a campaign's rank depends on which users chance picked: a bootstrap in one pass.

A redraw takes users at random with replacement, so each user is picked about
once on average. Here every user gets its number of picks in each redraw from a
hash of its id, which follows a Poisson distribution with mean one. No user
waits for another, and the same rows give the same result in any order.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.functions.scores import exact_mean
from openrank.operators.scoring import dense_rank_campaigns

REDRAWS = 1000
# The middle 90% of ranks lies between these shares of the redraws.
LOW, HIGH = 0.05, 0.95
CAMPAIGN = ["campaign_name", "campaign_id"]
GROUP = [*CAMPAIGN, "number_of_steps"]
# Users taken at once, so that their picks stay in a processor's cache.
BLOCK = 64
# The constants of xxHash.
PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
# A user is picked as often as there are bounds that its evenly spread 64-bit number reaches.
POISSON_BOUNDS = [int(p * 2**64) - 2**63 for p in accumulate(math.exp(-1) / math.factorial(k) for k in range(20)) if p < 1 - 1e-12]


def picks_by_redraw(seeds: np.ndarray, redraws: int) -> np.ndarray:
    """Per user (row) and redraw (column) a Poisson count with mean one; redraw 0 picks every user once.

    The count is read off the 64-bit xxHash of the redraw's number, seeded with the user's own hash.
    """
    number = np.arange(redraws + 1, dtype=np.uint64) * PRIMES[0]
    mixed = (seeds.view(np.uint64) + PRIMES[3] + np.uint64(4))[:, None] ^ number
    mixed = ((mixed << np.uint64(23)) | (mixed >> np.uint64(41))) * PRIMES[1] + PRIMES[2]
    for shift, prime in ((33, PRIMES[1]), (29, PRIMES[2])):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= prime
    mixed ^= mixed >> np.uint64(32)
    evenly, picks = mixed.view(np.int64), np.zeros(mixed.shape, np.int8)
    for bound in POISSON_BOUNDS:
        picks += evenly >= bound
    picks[:, 0] = 1
    return picks


def _sum_redraws(batches: Iterator[pa.RecordBatch], redraws: int) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows with equal ``GROUP``: picks and picked opens in every redraw."""
    def row(group, picked, opens):
        lists = [pa.array([x], pa.list_(pa.int64())) for x in (picked, opens)]
        return pa.RecordBatch.from_arrays([*(pa.array([v], kind) for v, kind in zip(group, (pa.string(), pa.string(), pa.int32()))), *lists], [*GROUP, "n", "opens"])

    group = None
    for batch in batches:
        codes = [np.asarray(batch[c].dictionary_encode("encode").indices) for c in GROUP]
        starts = np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in codes], axis=0))
        seeds, counts = (batch[c].to_numpy() for c in ("seed", "open_count"))
        for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
            if (found := [batch[c][start].as_py() for c in GROUP]) != group:
                if group is not None:
                    yield row(group, picked, opens)
                group, picked, opens = found, np.zeros(redraws + 1, np.int64), np.zeros(redraws + 1, np.int64)
            for k in range(start, stop, BLOCK):
                block = slice(k, min(k + BLOCK, stop))
                picks = picks_by_redraw(seeds[block], redraws)
                picked += picks.sum(axis=0, dtype=np.int64)
                opens += (picks * counts[block][:, None]).sum(axis=0)
    if group is not None:
        yield row(group, picked, opens)


def rank_certainty(completion: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """``campaign_name, campaign_id, users, rank, low_rank, high_rank`` per campaign with a rated user.

    All rows of a user are picked together; null users are one user. A redraw
    in which a campaign has no user does not count for it. Opens are summed as
    whole numbers for each step count. Rows are gathered by campaign, a large one over several tasks,
    and summed for all redraws at once, so no row is ever multiplied by the redraws.
    """
    rated = completion.where(F.col("percent_completion").isNotNull())
    rows = rated.select(*GROUP, "open_count", F.xxhash64(F.xxhash64("userId")).alias("seed"))
    gathered = rows.hint("rebalance", *GROUP).sortWithinPartitions(*GROUP)
    schema = "campaign_name string, campaign_id string, number_of_steps int, n array<long>, opens array<long>"
    summed = gathered.mapInArrow(lambda batches: _sum_redraws(batches, redraws), schema)
    # Redraw 0 is the ranking itself: every user once. One shuffle by redraw serves all steps up to the ranks.
    drawn = summed.select(*GROUP, F.posexplode(F.arrays_zip("n", "opens")).alias("redraw", "drawn")).select("redraw", *GROUP, "drawn.*")
    sums = drawn.where("n > 0").repartition("redraw").groupBy("redraw", *GROUP).agg(F.sum("n").alias("n"), F.sum("opens").alias("opens"))
    ratios = F.sum(F.col("opens").cast("decimal(38,18)") / F.col("number_of_steps").cast("decimal(10,0)"))
    means = sums.groupBy("redraw", *CAMPAIGN).agg(F.sum("n").alias("users"), ratios.alias("ratios"))
    ranked = dense_rank_campaigns(means.withColumn("mean_12", exact_mean(F.col("ratios"), F.col("users"))), "redraw")
    own, redrawn = F.col("redraw") == 0, F.when(F.col("redraw") > 0, F.col("rank"))
    bounds = ranked.withColumn("redrawn", redrawn).groupBy(*CAMPAIGN).agg(
        F.max(F.when(own, F.col("users"))).alias("users"),
        F.max(F.when(own, F.col("rank"))).alias("rank"),
        *(F.expr(f"percentile_disc({share}) within group (order by redrawn)").cast("int").alias(name) for share, name in ((LOW, "low_rank"), (HIGH, "high_rank"))),
    )
    return bounds.select(*CAMPAIGN, "users", "rank", "low_rank", "high_rank")
