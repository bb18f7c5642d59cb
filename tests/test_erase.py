"""Records counted once ever, erased users and audited states, on small landing files.

All campaigns, users and events here are made up for the tests.
"""

import json
import os

import pytest

from openrank import catalog
from openrank import reference_sql as sql
from openrank.operators.state import merge_state, state_differences
from openrank.plans.daily import run_daily
from openrank.plans.erase import erase_users
from tests.compare import assert_same
from tests.test_daily import MON, OPENED, SENT, TUE, WED, campaign, deliver, event, ranking, rows, world  # noqa: F401

STATE = "userId string, campaign string, open_count long, last_event_date date"


@pytest.fixture()
def repeated(world):
    """Tuesday's and Wednesday's files bring Monday's records again; Wednesday has one event of its own."""
    root, landing = world
    with open(os.path.join(landing, f"vendor_engagement_{MON:%Y%m%d}.json"), encoding="utf-8") as file:
        monday = json.load(file)
    deliver(landing, TUE, events=[event("cai", "run", TUE, 6, OPENED), event("dora", "tea", TUE, 6, OPENED), *monday])
    deliver(landing, WED, [campaign("tea", 4), campaign("run", 5)], [*monday, event("ana", "tea", WED, 9, OPENED)])
    return root, landing


def test_erased_rankings_equal_a_run_without_the_account(spark, tiny_folder):
    found = catalog.erase_users(spark, tiny_folder).orderBy("report_date", "rank", "campaign_name")
    assert_same(found, tiny_folder, sql.ERASED_RANKINGS)


def test_audit_finds_exactly_the_pairs_that_differ(spark):
    rows_a = [("ana", "tea", 3, MON), ("ben", "tea", 2, MON), (None, "tea", 1, MON), ("cai", None, 1, TUE), ("eli", "run", 0, MON)] + [(f"u{k}", "run", k, MON) for k in range(300)]
    rows_b = [("ana", "tea", 2, MON), ("ben", "tea", 2, TUE), (None, "tea", 4, MON), ("cai", None, 1, TUE), ("fay", "run", 1, None)] + rows_a[5:]
    a, b = (spark.createDataFrame(r, STATE) for r in (rows_a, rows_b))
    assert sorted(map(tuple, state_differences(a, b).collect()), key=repr) == sorted([
        ("ana", "tea", 3, 2, MON, MON), ("ben", "tea", 2, 2, MON, TUE), (None, "tea", 1, 4, MON, MON),
        ("eli", "run", 0, None, MON, None), ("fay", "run", None, 1, None, None),
    ], key=repr)
    assert state_differences(a, merge_state(a)).count() == 0 and state_differences(a, a.limit(0)).count() == len(rows_a)
