"""Each analysis against an independent SQL statement of its result, on the sf0.01 tables."""

import pytest

from openrank import catalog
from openrank import reference_sql as sql
from tests.compare import assert_same

CASES = [
    ("campaign_flatten", sql.CAMPAIGN_FLATTEN, False),
    ("snapshot_stamp", sql.SNAPSHOT_STAMP, False),
    ("snapshot_append", sql.SNAPSHOT_APPEND, False),
    ("snapshot_change_history", sql.SNAPSHOT_CHANGE_HISTORY, False),
    ("snapshot_carry_forward", sql.SNAPSHOT_CARRY_FORWARD, False),
    ("campaign_name_changes", sql.CAMPAIGN_NAME_CHANGES, False),
    ("campaign_feed_validation", sql.CAMPAIGN_FEED_VALIDATION, False),
    ("campaign_schedule_drift", sql.CAMPAIGN_SCHEDULE_DRIFT, False),
    ("campaign_overview_report", sql.CAMPAIGN_OVERVIEW_END, False),
    ("events_dedup", sql.EVENTS_DEDUP, False),
    ("events_drop_failed", sql.EVENTS_DROP_FAILED, False),
    ("event_quarantine", sql.EVENT_QUARANTINE, False),
    ("event_timestamp_parse", sql.EVENT_TIMESTAMP_PARSE, False),
    ("activity_rollup", sql.ACTIVITY_ROLLUP, False),
    ("state_merge", sql.STATE_MERGE, False),
    ("final_user_state", sql.FINAL_USER_STATE, False),
    ("user_state_as_of", sql.USER_STATE_AS_OF, False),
    ("cross_day_resends", sql.CROSS_DAY_RESENDS, False),
    ("late_event_profile", sql.LATE_EVENT_PROFILE, False),
    ("daily_action_counts", sql.DAILY_ACTION_COUNTS, False),
    ("campaign_daily_activity", sql.CAMPAIGN_DAILY_ACTIVITY, False),
    ("snapshot_lookup", sql.SNAPSHOT_LOOKUP, False),
    ("user_completion", sql.USER_COMPLETION, False),
    ("campaign_average", sql.CAMPAIGN_AVERAGE, False),
    ("campaign_dense_rank", sql.CAMPAIGN_DENSE_RANK, False),
    ("ranking_order", sql.RANKING_ORDER, True),
    ("engagement_ranking_report", sql.ENGAGEMENT_RANKING_REPORT, True),
    ("unmatched_users", sql.UNMATCHED_USERS, False),
    ("feed_coverage_gaps", sql.FEED_COVERAGE_GAPS, False),
    ("snapshot_asof_lookup", sql.SNAPSHOT_ASOF_LOOKUP, False),
    ("engagement_report_asof", sql.ENGAGEMENT_REPORT_ASOF, True),
    ("retroactive_penalty_check", sql.RETROACTIVE_PENALTY_CHECK, False),
    ("completion_distribution", sql.COMPLETION_DISTRIBUTION, False),
    ("top_users_per_campaign", sql.TOP_USERS_PER_CAMPAIGN, False),
    ("state_merge_summary", sql.STATE_MERGE_SUMMARY, False),
    ("campaign_step_changes", sql.CAMPAIGN_STEP_CHANGES, False),
    ("never_reached_users", sql.NEVER_REACHED_USERS, False),
    ("time_to_open", sql.TIME_TO_OPEN, False),
    ("campaign_drop_off", sql.CAMPAIGN_DROP_OFF, False),
    ("message_fatigue", sql.MESSAGE_FATIGUE, False),
    ("restated_rankings", sql.RESTATED_RANKINGS, True),
    ("completion_dates", sql.COMPLETION_DATES, False),
    ("score_change_causes", sql.SCORE_CHANGE_CAUSES, False),
    ("resumed_dates", sql.RESUMED_DATES, False),
    ("overlapping_delivery_run", sql.OVERLAPPING_DELIVERY_RUN, False),
]


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_folder, name, statement, ordered):
    result = getattr(catalog, name)(spark, small_folder)
    assert_same(result, small_folder, statement, ordered)


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_folder, name, statement, ordered):
    """The same checks on a copy of the tables with nulls, repeated rows and repeated keys."""
    result = getattr(catalog, name)(spark, odd_folder)
    assert_same(result, odd_folder, statement, ordered)


TIMELINE_CASES = [
    ("ranking_history", sql.RANKING_HISTORY, True),
    ("rank_movement", sql.RANK_MOVEMENT, False),
    ("report_day_over_day", sql.REPORT_DAY_OVER_DAY, False),
    ("run_reconciliation", sql.RUN_RECONCILIATION, False),
]


@pytest.mark.parametrize("name,statement,ordered", TIMELINE_CASES, ids=[c[0] for c in TIMELINE_CASES])
def test_timeline_matches_sql(spark, small_folder, name, statement, ordered):
    result = getattr(catalog, name)(spark, small_folder)
    assert_same(result, small_folder, statement, ordered)


def test_unmatched_users_by_date_end_with_the_final_ones(spark, small_folder):
    """Every run date's stored rows are read back, and the last date's are those of the final state."""
    stored = catalog.unmatched_users_by_date(spark, small_folder)
    assert stored.select("report_date").distinct().count() > 80
    assert_same(stored.where("report_date = '2024-05-30'").drop("report_date"), small_folder, sql.UNMATCHED_USERS)
