"""Rank ranges against direct redraws of the users of a small, made-up table."""

import random
from collections import defaultdict

import numpy as np

from openrank.operators.certainty import picks_by_redraw, rank_certainty

SCHEMA = "userId string, campaign_name string, campaign_id string, open_count long, number_of_steps int, percent_completion double"


def made_up_completion() -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for k in range(60):
        user = f"reader-{k}" if k else None
        for campaign, typical in (("spring", 3), ("autumn", 3), ("winter", 5), (None, 1)):
            if draw.random() < 0.5:
                opens = max(0, round(draw.gauss(typical, 2)))
                rows.append((user, campaign, f"id-{campaign}", opens, 6, opens / 6))
    return rows + [("reader-1", "spring", "id-spring", 4, 0, None)]


def direct_ranks(rows: list[tuple], redraws: int) -> dict:
    """Ranks of each campaign over redraws of as many users as there are."""
    by_user, draw, found = defaultdict(list), random.Random(9), defaultdict(list)
    for row in rows:
        if row[5] is not None:
            by_user[row[0]].append(row)
    users = list(by_user)
    for _ in range(redraws):
        ratios = defaultdict(list)
        for user in draw.choices(users, k=len(users)):
            for row in by_user[user]:
                ratios[row[1]].append(row[5])
        means = {c: round(sum(r) / len(r), 12) for c, r in ratios.items()}
        order = sorted(set(means.values()), reverse=True)
        for campaign, mean in means.items():
            found[campaign].append(order.index(mean) + 1)
    return found


def test_ranges_hold_the_middle_of_direct_redraws(spark):
    rows = made_up_completion()
    result = {r.campaign_name: r for r in rank_certainty(spark.createDataFrame(rows, SCHEMA)).collect()}
    ranks = direct_ranks(rows, 5000)
    assert result.keys() == ranks.keys()
    for campaign, drawn in ranks.items():
        row, n = result[campaign], len(drawn)
        assert row.users == sum(r[1] == campaign and r[5] is not None for r in rows)
        assert sum(x < row.low_rank for x in drawn) <= 0.1 * n and sum(x <= row.low_rank for x in drawn) >= 0.02 * n
        assert sum(x > row.high_rank for x in drawn) <= 0.1 * n and sum(x >= row.high_rank for x in drawn) >= 0.02 * n


def test_order_of_rows_changes_nothing_and_no_rows_give_none(spark):
    rows = made_up_completion()
    first, second = (sorted(map(str, rank_certainty(spark.createDataFrame(r, SCHEMA).repartition(n), 50).collect())) for r, n in ((rows, 1), (rows[::-1], 5)))
    assert first == second
    assert rank_certainty(spark.createDataFrame([], SCHEMA), 50).count() == 0


def test_redraws_are_summed_per_campaign_before_they_are_told_apart(spark):
    rows = [(f"reader-{k}", f"c{k % 3}", None, k % 5, 4 + k % 2, 0.5) for k in range(600)]
    plan = rank_certainty(spark.createDataFrame(rows, SCHEMA), 50)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("MapInArrow")
    seeds = np.arange(4000, dtype=np.int64) * 0x1E3779B97F4A7C15 % 2**62
    picks = picks_by_redraw(seeds, 50)
    assert (picks[:, 0] == 1).all() and abs(picks[:, 1:].mean() - 1) < 0.02 and abs(picks[:, 1:].var() - 1) < 0.04
    assert (picks_by_redraw(seeds[7:9], 50) == picks[7:9]).all()
