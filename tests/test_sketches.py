"""Approximate statistics checked against exact brute-force counts on the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from openrank import catalog


def test_distinct_users_within_five_percent(spark, small_folder):
    feeds = catalog.Feeds(spark, small_folder)
    exact = {r.campaign: r.n for r in feeds.cleaned_per_date().groupBy("campaign").agg(F.count_distinct("userId").alias("n")).collect()}
    approx = {r.campaign: r.approx_users for r in catalog.approx_distinct_users(spark, small_folder).collect()}
    assert approx.keys() == exact.keys()
    for campaign, n in exact.items():
        assert abs(approx[campaign] - n) <= 0.05 * n, (campaign, n, approx[campaign])


def test_completion_quantiles_within_rank_error(spark, small_folder):
    ratios = {}
    for r in catalog.Feeds(spark, small_folder).completion().where(F.col("percent_completion").isNotNull()).collect():
        ratios.setdefault(r.campaign_id, []).append(r.percent_completion)
    got = {r.campaign_id: r for r in catalog.approx_completion_quantiles(spark, small_folder).collect()}
    assert got.keys() == ratios.keys()
    for campaign, values in ratios.items():
        values.sort()
        n = len(values)
        row = got[campaign]
        assert row.users == n
        for q, value in zip([0.25, 0.5, 0.75, 0.9], [row.p25, row.p50, row.p75, row.p90]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (campaign, q, value)
            allowed = max(1, 0.01 * n)
            assert min(abs(p - target) for p in positions) <= allowed, (campaign, q)


def test_heavy_openers_meet_the_listing_rules(spark, small_folder):
    opens = catalog.Feeds(spark, small_folder).cleaned_per_date().where(F.col("action") == "MESSAGE_OPENED")
    exact = {r.userId: r["count"] for r in opens.groupBy("userId").count().collect()}
    total = sum(exact.values())
    listed = {r.userId: r.approx_opens for r in catalog.approx_top_openers(spark, small_folder).collect()}
    for user, c in exact.items():
        if c > 0.005 * total:
            assert user in listed, user
        if c < 0.0025 * total:
            assert user not in listed, user
    for user, approx in listed.items():
        assert abs(approx - exact[user]) <= 0.001 * total
