"""Laws of the merge and of the one-pass timeline, on small random inputs."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from openrank.operators import scoring as sc
from openrank.operators.state import merge_state, merge_summary, state_changes
from openrank.plans.timeline import campaign_timeline
from openrank.schemas import SNAPSHOT, USER_STATE

USERS = [None, "u1", "u2", "u3"]
CAMPAIGNS = [None, "A", "B"]
DAYS = [dt.date(2024, 3, d) for d in range(1, 6)]

rows = st.lists(
    st.tuples(st.sampled_from(USERS), st.sampled_from(CAMPAIGNS), st.integers(0, 5), st.sampled_from(DAYS)),
    max_size=8,
)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_dict(df):
    return {(r.userId, r.campaign): (r.open_count, r.last_event_date) for r in df.collect()}


@SLOW
@given(a=rows, b=rows, c=rows)
def test_merge_is_associative_and_commutative(spark, a, b, c):
    da, db, dc = (spark.createDataFrame(x, USER_STATE) for x in (a, b, c))
    left = as_dict(merge_state(merge_state(da, db), dc))
    right = as_dict(merge_state(da, merge_state(dc, db)))
    flat = as_dict(merge_state(dc, da, db))
    assert left == right == flat


def brute_force_means(base, rollups, history, day):
    """Per (name, id): mean of ratios over the state after ``day``, matched exactly, in plain Python."""
    state = {}
    for u, c, n, d in base + [(u, c, n, d) for f, u, c, n, d in rollups if f <= day]:
        opens, last = state.get((u, c), (0, None))
        state[(u, c)] = (opens + n, d if last is None or d > last else last)
    snaps = {(cid, sd): (name, steps) for cid, name, steps, sd in history if sd <= day}
    groups = {}
    for (u, c), (opens, last) in state.items():
        if (c, last) in snaps:
            name, steps = snaps[(c, last)]
            ratio = opens / steps if steps else None
            groups.setdefault((name, c), []).append(ratio)
    out = {}
    for key, ratios in groups.items():
        rated = [r for r in ratios if r is not None]
        out[key] = (len(ratios), round(sum(rated) / len(rated), 9) if rated else None)
    return out


def test_timeline_equals_per_date_brute_force(spark):
    rng = random.Random(7)
    for trial in range(3):
        base = [(rng.choice(USERS[1:]), rng.choice("AB"), rng.randint(0, 3), dt.date(2024, 2, 28 + rng.randint(0, 1))) for _ in range(5)]
        rollups = [
            (f, rng.choice(USERS[1:]), rng.choice("AB"), rng.randint(0, 3), f - dt.timedelta(days=rng.randint(0, 2)))
            for f in DAYS
            for _ in range(rng.randint(0, 4))
        ]
        history = [(c, f"{c}-{rng.randint(0, 1)}", rng.randint(0, 4), d) for c in "AB" for d in [dt.date(2024, 2, 28), dt.date(2024, 2, 29)] + DAYS if rng.random() < 0.8]
        base_df = spark.createDataFrame(base, USER_STATE)
        roll_df = spark.createDataFrame(rollups, "feed_date date, userId string, campaign string, open_count bigint, last_event_date date")
        hist_df = spark.createDataFrame([(c, n, s, None, None, d) for c, n, s, d in history], SNAPSHOT)
        dates = spark.createDataFrame([(d,) for d in DAYS], "report_date date")
        changes = state_changes(base_df, roll_df, dt.date(2024, 2, 29))
        got = {}
        for r in campaign_timeline(changes, hist_df, dates, DAYS[-1]).collect():
            mean = None if r.mean_12 is None else round(float(r.mean_12), 9)
            got.setdefault(r.report_date, {})[(r.campaign_name, r.campaign_id)] = (r.users, mean)
        for day in DAYS:
            assert got.get(day, {}) == brute_force_means(base, rollups, history, day), (trial, day)
        summary = {r.feed_date: r.state_rows for r in merge_summary(changes, dates.withColumnRenamed("report_date", "feed_date")).collect()}
        for day in DAYS:
            expected = {(u, c) for u, c, *_ in base} | {(u, c) for f, u, c, *_ in rollups if f <= day}
            assert summary[day] == len(expected)
        final = {(r.userId, r.campaign_id) for r in sc.lookup_exact(merge_state(base_df, roll_df), hist_df).collect()}
        assert len(final) == sum(n for n, _ in brute_force_means(base, rollups, history, DAYS[-1]).values())
