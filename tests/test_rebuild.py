"""A rebuilt window leaves per-date results equal to computing each date directly."""

import os

from openrank import catalog
from openrank.operators import scoring as sc


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rebuilt_store_matches_per_date_plans(spark, tiny_folder):
    store = catalog.rebuild_window(spark, tiny_folder)
    feeds = catalog.Feeds(spark, tiny_folder)
    for day in ["2024-03-01", "2024-04-10", "2024-04-28", "2024-05-30"]:
        state = feeds.state(day)
        assert rows(store.read_state_as_of(day)) == rows(state), day
        if day != "2024-04-28":
            assert rows(store.read_unmatched(day)) == rows(sc.unmatched_state(state, feeds.history(day))), day
    ranking = store.read_report("ranking", "2024-05-30")
    assert [tuple(r) for r in ranking.collect()] == [tuple(r) for r in catalog.ranking_order(spark, tiny_folder).collect()]
    # 2024-04-28 has no campaign file: its run fails and stores nothing.
    assert not os.path.exists(store.ranking_folder("2024-04-28"))
    assert "2024-04-28" not in " ".join(os.listdir(store.unmatched))


def test_analyses_cover_only_the_run_dates_asked_for(spark, tiny_folder):
    feeds = catalog.Feeds(spark, tiny_folder)
    assert rows(catalog.final_user_state(spark, tiny_folder, end="2024-04-10")) == rows(feeds.state("2024-04-10"))
    summary = catalog.state_merge_summary(spark, tiny_folder, start="2024-04-01", end="2024-04-10").collect()
    assert sorted(str(r.feed_date) for r in summary) == [f"2024-04-{day:02}" for day in range(1, 11)]
