"""Independent SQL statements of what the analyses return, for cross-checking.

Each constant is one self-contained query over tables named
``campaign_feed``, ``engagement_events``, ``campaign_snapshot_base`` and
``user_state_base``, written for DuckDB. The tests run them next to the
Spark implementations and compare the results. They restate the rules from
scratch (per-date dedup, the failure filter, timestamp validity, the
sum-and-max merge, exact-date matching, the dense rank of the 12-place mean)
rather than mirroring the Spark plans.
"""

# Window of run dates and the date of the stored tables.
START = "DATE '2024-03-01'"
END = "DATE '2024-05-30'"

# An event time as the library accepts it (zone suffix ignored).
TS_PATTERN = (
    "'^([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"
    "(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$'"
)

EVENT_DATE = f"""CASE WHEN regexp_matches(eventTimestamp, {TS_PATTERN})
         THEN TRY_CAST(substr(eventTimestamp, 1, 10) AS DATE) END"""


def _iso_date(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({expr} AS DATE) END"


FLAT_COLUMNS = f"""id AS campaign_id, details.name AS campaign_name,
       CAST(len(steps) AS INTEGER) AS number_of_steps,
       {_iso_date("details.schedule[1]")} AS start_date,
       {_iso_date("details.schedule[2]")} AS end_date"""

# History: stored rows plus every feed date's snapshot, one row per campaign and date.
def _history_cte(through: str | None = None, feed: str = "campaign_feed") -> str:
    limit = f"AND snapshot_date <= {through}" if through else ""
    return f"""history AS (
  SELECT campaign_id, campaign_name, number_of_steps, start_date, end_date, snapshot_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY campaign_id, snapshot_date
      ORDER BY coalesce(source_file, '') DESC,
               campaign_name IS NOT NULL DESC, campaign_name DESC,
               number_of_steps IS NOT NULL DESC, number_of_steps DESC,
               start_date IS NOT NULL DESC, start_date DESC,
               end_date IS NOT NULL DESC, end_date DESC) AS copy
    FROM (
      SELECT campaign_id, campaign_name, number_of_steps, start_date, end_date, snapshot_date,
             CAST(NULL AS VARCHAR) AS source_file
      FROM campaign_snapshot_base
      UNION ALL
      SELECT {FLAT_COLUMNS}, feed_date AS snapshot_date, source_file FROM {feed}
    ) WHERE campaign_id IS NOT NULL {limit}
  ) WHERE copy = 1
)"""


HISTORY_CTE = _history_cte()

# Per feed date: distinct records, failures dropped, unusable rows set aside.
def _clean_cte(source: str = "engagement_events") -> str:
    return f"""deduped AS (
  SELECT DISTINCT feed_date, userId, campaign, action, eventTimestamp FROM {source}
),
kept AS (
  SELECT *, {EVENT_DATE} AS event_date FROM deduped
  WHERE action IS NOT NULL AND action <> 'DELIVERY_FAILED'
),
accepted AS (
  SELECT * FROM kept WHERE userId IS NOT NULL AND campaign IS NOT NULL AND event_date IS NOT NULL
),
rollups AS (
  SELECT feed_date, userId, campaign,
         CAST(count(*) FILTER (WHERE action = 'MESSAGE_OPENED') AS BIGINT) AS open_count,
         max(event_date) AS last_event_date
  FROM accepted GROUP BY feed_date, userId, campaign
)"""


CLEAN_CTE = _clean_cte()


def _state_cte(through: str = END) -> str:
    return f"""run_dates AS (
  SELECT DISTINCT feed_date FROM campaign_feed WHERE feed_date BETWEEN {START} AND {END}
),
state AS (
  SELECT userId, campaign, CAST(sum(open_count) AS BIGINT) AS open_count, max(last_event_date) AS last_event_date
  FROM (
    SELECT userId, campaign, open_count, last_event_date FROM user_state_base
    UNION ALL
    SELECT userId, campaign, open_count, last_event_date FROM rollups
    WHERE feed_date IN (SELECT feed_date FROM run_dates) AND feed_date <= {through}
  ) GROUP BY userId, campaign
)"""


MATCHED_CTE = """matched AS (
  SELECT s.userId, h.campaign_id, h.campaign_name, s.open_count, h.number_of_steps,
         CASE WHEN h.number_of_steps <> 0 THEN s.open_count / h.number_of_steps END AS percent_completion
  FROM state s JOIN history h ON s.campaign = h.campaign_id AND s.last_event_date = h.snapshot_date
)"""

RANKED_CTE = """means AS (
  SELECT campaign_name, campaign_id, avg(percent_completion) AS average_percent_completion,
         round(CAST(avg(percent_completion) AS DECIMAL(38,18)), 12) AS m12
  FROM matched GROUP BY campaign_name, campaign_id
),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY m12 DESC NULLS LAST) AS INTEGER) AS rank FROM means
)"""

PRESENTED = """SELECT campaign_name, CAST(round(m12, 2) AS DOUBLE) AS average_percent_completion, rank
FROM ranked ORDER BY rank, campaign_name NULLS LAST"""

CAMPAIGN_FLATTEN = f"SELECT {FLAT_COLUMNS} FROM campaign_feed"

SNAPSHOT_STAMP = f"SELECT {FLAT_COLUMNS}, feed_date AS snapshot_date FROM campaign_feed"

SNAPSHOT_APPEND = f"""WITH {HISTORY_CTE}
SELECT campaign_id, campaign_name, number_of_steps, start_date, end_date, snapshot_date FROM history"""

EVENTS_DEDUP = """SELECT feed_date, userId, campaign, action, eventTimestamp, min(source_file) AS source_file
FROM engagement_events GROUP BY feed_date, userId, campaign, action, eventTimestamp"""

EVENTS_DROP_FAILED = """SELECT DISTINCT feed_date, userId, campaign, action, eventTimestamp
FROM engagement_events WHERE action IS NOT NULL AND action <> 'DELIVERY_FAILED'"""

EVENT_QUARANTINE = f"""WITH {CLEAN_CTE}
SELECT feed_date, userId, campaign, action, eventTimestamp,
       CASE WHEN userId IS NULL THEN 'null_user' WHEN campaign IS NULL THEN 'null_campaign'
            ELSE 'bad_timestamp' END AS reason
FROM kept WHERE userId IS NULL OR campaign IS NULL OR event_date IS NULL"""

ACTIVITY_ROLLUP = f"""WITH {CLEAN_CTE}
SELECT feed_date, userId, campaign, open_count, last_event_date FROM rollups"""

STATE_MERGE = f"""WITH {CLEAN_CTE}
SELECT userId, campaign, CAST(sum(open_count) AS BIGINT) AS open_count, max(last_event_date) AS last_event_date
FROM (
  SELECT userId, campaign, open_count, last_event_date FROM user_state_base
  UNION ALL
  SELECT userId, campaign, open_count, last_event_date FROM rollups WHERE feed_date = {START}
) GROUP BY userId, campaign"""

FINAL_USER_STATE = f"""WITH {CLEAN_CTE}, {_state_cte()}
SELECT userId, campaign, open_count, last_event_date FROM state"""

USER_STATE_AS_OF = f"""WITH {CLEAN_CTE}, {_state_cte("DATE '2024-04-15'")}
SELECT userId, campaign, open_count, last_event_date FROM state"""

CROSS_DAY_RESENDS = """SELECT userId, campaign, action, eventTimestamp,
       min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date,
       CAST(count(DISTINCT feed_date) AS BIGINT) AS feed_dates, CAST(count(*) AS BIGINT) AS copies
FROM engagement_events GROUP BY userId, campaign, action, eventTimestamp
HAVING count(DISTINCT feed_date) >= 2"""

LATE_EVENT_PROFILE = f"""SELECT feed_date, CAST(feed_date - event_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT feed_date, {EVENT_DATE} AS event_date FROM engagement_events)
WHERE event_date IS NOT NULL GROUP BY ALL"""

DAILY_ACTION_COUNTS = """SELECT feed_date, action, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT (coalesce(userId, chr(0)) || chr(1) || coalesce(campaign, chr(0)) || chr(1) ||
                            coalesce(eventTimestamp, chr(0)) || chr(1) ||
                            CAST(userId IS NULL AS VARCHAR) || CAST(campaign IS NULL AS VARCHAR) ||
                            CAST(eventTimestamp IS NULL AS VARCHAR))) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM engagement_events GROUP BY feed_date, action"""

CAMPAIGN_DAILY_ACTIVITY = f"""WITH {CLEAN_CTE}
SELECT campaign, event_date, CAST(count(DISTINCT userId) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE action = 'MESSAGE_DELIVERED') AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE action = 'MESSAGE_OPENED') AS BIGINT) AS opens,
       CAST(count(*) FILTER (WHERE action NOT IN ('MESSAGE_DELIVERED', 'MESSAGE_OPENED')) AS BIGINT) AS other_actions
FROM accepted GROUP BY campaign, event_date"""

SNAPSHOT_LOOKUP = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {MATCHED_CTE}
SELECT userId, campaign_id, campaign_name, open_count, number_of_steps FROM matched"""

USER_COMPLETION = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {MATCHED_CTE}
SELECT userId, campaign_id, campaign_name, open_count, number_of_steps, percent_completion FROM matched"""

CAMPAIGN_AVERAGE = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {MATCHED_CTE}
SELECT campaign_name, campaign_id, avg(percent_completion) AS average_percent_completion
FROM matched GROUP BY campaign_name, campaign_id"""

CAMPAIGN_DENSE_RANK = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {MATCHED_CTE}, {RANKED_CTE}
SELECT campaign_name, campaign_id, average_percent_completion, rank FROM ranked"""

RANKING_ORDER = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {MATCHED_CTE}, {RANKED_CTE}
{PRESENTED}"""

DAILY_RANKING_END = RANKING_ORDER

RANKING_APRIL_10 = f"""WITH {CLEAN_CTE}, {_state_cte("DATE '2024-04-10'")}, {_history_cte("DATE '2024-04-10'")},
{MATCHED_CTE}, {RANKED_CTE}
{PRESENTED}"""

ENGAGEMENT_RANKING_REPORT = f"""WITH {HISTORY_CTE},
deduped AS (SELECT DISTINCT userId, campaign, action, eventTimestamp FROM engagement_events),
accepted AS (
  SELECT *, {EVENT_DATE} AS event_date FROM deduped
  WHERE action IS NOT NULL AND action <> 'DELIVERY_FAILED'
),
state AS (
  SELECT userId, campaign, CAST(count(*) FILTER (WHERE action = 'MESSAGE_OPENED') AS BIGINT) AS open_count,
         max(event_date) AS last_event_date
  FROM accepted WHERE userId IS NOT NULL AND campaign IS NOT NULL AND event_date IS NOT NULL
  GROUP BY userId, campaign
),
{MATCHED_CTE}, {RANKED_CTE}
{PRESENTED}"""

UNMATCHED_USERS = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE},
bounds AS (SELECT campaign_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date FROM history GROUP BY 1)
SELECT s.userId, s.campaign, s.open_count, s.last_event_date,
       CASE WHEN s.campaign IS NULL THEN 'null_campaign'
            WHEN b.campaign_id IS NULL THEN 'unknown_campaign'
            WHEN s.last_event_date < b.first_date THEN 'before_first'
            WHEN s.last_event_date > b.last_date THEN 'after_last'
            ELSE 'gap' END AS reason
FROM state s LEFT JOIN bounds b ON s.campaign = b.campaign_id
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.campaign_id = s.campaign AND h.snapshot_date = s.last_event_date)"""

FEED_COVERAGE_GAPS = f"""SELECT campaign, last_event_date, reason, CAST(count(*) AS BIGINT) AS users
FROM ({UNMATCHED_USERS}) WHERE campaign IS NOT NULL GROUP BY campaign, last_event_date, reason"""

VERSIONS_CTE = """marked AS (
  SELECT *, lag(snapshot_date) OVER w IS NULL
            OR lag(campaign_name) OVER w IS DISTINCT FROM campaign_name
            OR lag(number_of_steps) OVER w IS DISTINCT FROM number_of_steps
            OR lag(start_date) OVER w IS DISTINCT FROM start_date
            OR lag(end_date) OVER w IS DISTINCT FROM end_date AS starts
  FROM history WINDOW w AS (PARTITION BY campaign_id ORDER BY snapshot_date)
),
versions AS (
  SELECT campaign_id, campaign_name, number_of_steps, start_date, end_date, snapshot_date AS valid_from,
         CAST(lead(snapshot_date) OVER (PARTITION BY campaign_id ORDER BY snapshot_date) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM marked WHERE starts
)"""

SNAPSHOT_CHANGE_HISTORY = f"""WITH {HISTORY_CTE}, {VERSIONS_CTE}
SELECT * FROM versions"""

SNAPSHOT_CARRY_FORWARD = f"""WITH {HISTORY_CTE}, {VERSIONS_CTE},
last_stored AS (SELECT campaign_id, max(snapshot_date) AS last_date FROM history GROUP BY 1)
SELECT v.campaign_id, v.campaign_name, v.number_of_steps, v.start_date, v.end_date, CAST(d.day AS DATE) AS snapshot_date
FROM versions v JOIN last_stored l USING (campaign_id),
     LATERAL (SELECT unnest(generate_series(v.valid_from, coalesce(v.valid_to, l.last_date), INTERVAL 1 DAY)) AS day) d"""

ASOF_MATCHED_CTE = """matched AS (
  SELECT s.userId, v.campaign_id, v.campaign_name, s.open_count, v.number_of_steps,
         CASE WHEN v.number_of_steps <> 0 THEN s.open_count / v.number_of_steps END AS percent_completion
  FROM state s JOIN versions v ON s.campaign = v.campaign_id AND v.valid_from <= s.last_event_date
       AND (v.valid_to IS NULL OR v.valid_to >= s.last_event_date)
)"""

SNAPSHOT_ASOF_LOOKUP = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {VERSIONS_CTE}, {ASOF_MATCHED_CTE}
SELECT userId, campaign_id, campaign_name, open_count, number_of_steps FROM matched"""

ENGAGEMENT_REPORT_ASOF = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {VERSIONS_CTE}, {ASOF_MATCHED_CTE}, {RANKED_CTE}
{PRESENTED}"""

CAMPAIGN_NAME_CHANGES = f"""WITH {HISTORY_CTE},
pairs AS (
  SELECT campaign_id, campaign_name, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
  FROM history WHERE campaign_name IS NOT NULL GROUP BY 1, 2
),
counted AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY campaign_id) AS BIGINT) AS names_for_id,
         CAST(count(*) OVER (PARTITION BY campaign_name) AS BIGINT) AS ids_with_name
  FROM pairs
)
SELECT * FROM counted WHERE names_for_id > 1 OR ids_with_name > 1"""

RETROACTIVE_PENALTY_CHECK = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {MATCHED_CTE},
latest AS (
  SELECT h.campaign_id, h.number_of_steps AS latest_steps FROM history h
  JOIN (SELECT campaign_id, max(snapshot_date) AS d FROM history GROUP BY 1) m
    ON h.campaign_id = m.campaign_id AND h.snapshot_date = m.d
)
SELECT campaign_name, campaign_id, CAST(count(*) AS BIGINT) AS users, avg(percent_completion) AS pit_mean,
       avg(CASE WHEN latest_steps <> 0 THEN open_count / latest_steps END) AS naive_mean,
       CAST(count(*) FILTER (WHERE CASE WHEN latest_steps <> 0 THEN open_count / latest_steps END < percent_completion) AS BIGINT) AS penalised
FROM matched LEFT JOIN latest USING (campaign_id) GROUP BY campaign_name, campaign_id"""

COMPLETION_DISTRIBUTION = f"""WITH {CLEAN_CTE}, {_state_cte()}, {HISTORY_CTE}, {MATCHED_CTE}
SELECT campaign_id,
       CASE WHEN open_count = 0 THEN 'zero' WHEN open_count * 4 <= number_of_steps THEN 'q1'
            WHEN open_count * 2 <= number_of_steps THEN 'q2' WHEN open_count * 4 <= number_of_steps * 3 THEN 'q3'
            WHEN open_count <= number_of_steps THEN 'q4' ELSE 'over' END AS band,
       CAST(count(*) AS BIGINT) AS users
FROM matched WHERE percent_completion IS NOT NULL GROUP BY ALL"""

TOP_USERS_PER_CAMPAIGN = f"""WITH {CLEAN_CTE}, {_state_cte()},
ranked AS (
  SELECT campaign, userId, open_count,
         row_number() OVER (PARTITION BY campaign ORDER BY open_count DESC, userId) AS position
  FROM state WHERE userId IS NOT NULL AND campaign IS NOT NULL
)
SELECT campaign, CAST(position AS INTEGER) AS position, userId, open_count FROM ranked WHERE position <= 10"""

CAMPAIGN_FEED_VALIDATION = f"""WITH f AS (
  SELECT *, details.schedule AS sch,
         {_iso_date("details.schedule[1]")} AS s, {_iso_date("details.schedule[2]")} AS e,
         count(*) OVER (PARTITION BY feed_date, source_file, id, details, steps) AS copies
  FROM campaign_feed
),
coded AS (
  SELECT feed_date, source_file, id, list_sort(list_filter([
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN details IS NULL THEN 'null_details' END,
    CASE WHEN details.name IS NULL THEN 'null_name' END,
    CASE WHEN steps IS NULL THEN 'null_steps' END,
    CASE WHEN len(steps) = 0 THEN 'no_steps' END,
    CASE WHEN sch IS NULL OR len(sch) < 2 THEN 'schedule_missing' END,
    CASE WHEN sch[1] IS NOT NULL AND s IS NULL THEN 'bad_start' END,
    CASE WHEN sch[2] IS NOT NULL AND e IS NULL THEN 'bad_end' END,
    CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e < s THEN 'end_before_start' END,
    CASE WHEN copies > 1 THEN 'repeated' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM f
)
SELECT * FROM coded WHERE len(problems) > 0"""

CAMPAIGN_OVERVIEW_END = f"SELECT {FLAT_COLUMNS} FROM campaign_feed WHERE feed_date = {END}"

SNAPSHOT_HISTORY_STORED = SNAPSHOT_APPEND

STATE_MERGE_SUMMARY = f"""WITH {CLEAN_CTE}, run_dates AS (
  SELECT DISTINCT feed_date FROM campaign_feed WHERE feed_date BETWEEN {START} AND {END}
),
applied AS (SELECT * FROM rollups WHERE feed_date IN (SELECT feed_date FROM run_dates)),
base AS (SELECT DISTINCT userId, campaign FROM user_state_base),
firsts AS (
  SELECT userId, campaign, min(feed_date) AS first_date FROM applied a
  WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.userId IS NOT DISTINCT FROM a.userId AND b.campaign IS NOT DISTINCT FROM a.campaign)
  GROUP BY userId, campaign
),
days AS (SELECT CAST(unnest(generate_series({START}, {END}, INTERVAL 1 DAY)) AS DATE) AS feed_date),
per_day AS (
  SELECT d.feed_date,
         (SELECT count(*) FROM firsts f WHERE f.first_date = d.feed_date) AS inserted,
         (SELECT count(*) FROM applied a WHERE a.feed_date = d.feed_date) AS touched,
         (SELECT coalesce(sum(open_count), 0) FROM applied a WHERE a.feed_date = d.feed_date) AS opens_added,
         (SELECT count(*) FROM base) + (SELECT count(*) FROM firsts f WHERE f.first_date <= d.feed_date) AS state_rows
  FROM days d
)
SELECT feed_date, CAST(inserted AS BIGINT) AS inserted, CAST(touched - inserted AS BIGINT) AS updated,
       CAST(state_rows - touched AS BIGINT) AS carried, CAST(opens_added AS BIGINT) AS opens_added,
       CAST(state_rows AS BIGINT) AS state_rows
FROM per_day"""

# State after every run date, by brute force: each run date joined with all earlier merges.
DATED_STATES_CTE = f"""run_dates AS (
  SELECT DISTINCT feed_date FROM campaign_feed WHERE feed_date BETWEEN {START} AND {END}
),
merges AS (
  SELECT DATE '2024-02-29' AS applied, userId, campaign, open_count, last_event_date FROM user_state_base
  UNION ALL
  SELECT feed_date, userId, campaign, open_count, last_event_date FROM rollups
  WHERE feed_date IN (SELECT feed_date FROM run_dates)
),
report_days AS (
  SELECT DISTINCT feed_date AS report_date FROM (
    SELECT feed_date FROM campaign_feed UNION ALL SELECT feed_date FROM engagement_events
  ) WHERE feed_date BETWEEN {START} AND {END}
),
states AS (
  SELECT d.report_date, m.userId, m.campaign, sum(m.open_count) AS open_count, max(m.last_event_date) AS last_event_date
  FROM report_days d JOIN merges m ON m.applied <= d.report_date
  GROUP BY d.report_date, m.userId, m.campaign
),
dated_matched AS (
  SELECT s.report_date, h.campaign_id, h.campaign_name, h.number_of_steps,
         CASE WHEN h.number_of_steps <> 0 THEN s.open_count / h.number_of_steps END AS percent_completion
  FROM states s JOIN history h ON s.campaign = h.campaign_id AND s.last_event_date = h.snapshot_date
       AND h.snapshot_date <= s.report_date
),
dated_ranked AS (
  SELECT report_date, campaign_name, campaign_id,
         round(CAST(avg(percent_completion) AS DECIMAL(38,18)), 12) AS m12,
         CAST(dense_rank() OVER (PARTITION BY report_date
              ORDER BY round(CAST(avg(percent_completion) AS DECIMAL(38,18)), 12) DESC NULLS LAST) AS INTEGER) AS rank
  FROM dated_matched WHERE report_date IN (SELECT feed_date FROM run_dates)
  GROUP BY report_date, campaign_name, campaign_id
)"""

RANKING_HISTORY = f"""WITH {CLEAN_CTE}, {HISTORY_CTE}, {DATED_STATES_CTE}
SELECT report_date, campaign_name, CAST(round(m12, 2) AS DOUBLE) AS average_percent_completion, rank
FROM dated_ranked ORDER BY report_date, rank, campaign_name NULLS LAST"""

# Each distinct record once, on the date it happened, with no regard to the file that brought it.
_BY_EVENT_DATE = CLEAN_CTE.replace("SELECT DISTINCT feed_date, ", "SELECT DISTINCT ").replace("SELECT feed_date, userId", "SELECT event_date AS feed_date, userId").replace("GROUP BY feed_date", "GROUP BY event_date")
_ALL_DATES = DATED_STATES_CTE.replace("  WHERE feed_date IN (SELECT feed_date FROM run_dates)\n", "", 1)

RESTATED_RANKINGS = f"""WITH {_BY_EVENT_DATE}, {HISTORY_CTE}, {_ALL_DATES}
SELECT report_date, campaign_name, CAST(round(m12, 2) AS DOUBLE) AS average_percent_completion, rank
FROM dated_ranked ORDER BY report_date, rank, campaign_name NULLS LAST"""

RANK_MOVEMENT = f"""WITH {CLEAN_CTE}, {HISTORY_CTE}, {DATED_STATES_CTE}
SELECT report_date, campaign_id, campaign_name, CAST(round(m12, 2) AS DOUBLE) AS average_percent_completion, rank,
       lag(rank) OVER (PARTITION BY campaign_id, campaign_name ORDER BY report_date) AS previous_rank,
       CAST(lag(rank) OVER (PARTITION BY campaign_id, campaign_name ORDER BY report_date) - rank AS INTEGER) AS rank_change
FROM dated_ranked"""

REPORT_DAY_OVER_DAY = f"""WITH {CLEAN_CTE}, {HISTORY_CTE}, {DATED_STATES_CTE},
a AS (SELECT campaign_id, campaign_name, CAST(round(m12, 2) AS DOUBLE) AS c FROM dated_ranked WHERE report_date = DATE '2024-04-30'),
b AS (SELECT campaign_id, campaign_name, CAST(round(m12, 2) AS DOUBLE) AS c FROM dated_ranked WHERE report_date = {END}),
pairs AS (SELECT campaign_id, campaign_name FROM a UNION SELECT campaign_id, campaign_name FROM b),
joined AS (
SELECT p.campaign_id, p.campaign_name,
       (SELECT number_of_steps FROM history h WHERE h.campaign_id = p.campaign_id AND h.snapshot_date = DATE '2024-04-30') AS steps_a,
       (SELECT number_of_steps FROM history h WHERE h.campaign_id = p.campaign_id AND h.snapshot_date = {END}) AS steps_b,
       (SELECT c FROM a WHERE a.campaign_id = p.campaign_id AND a.campaign_name IS NOT DISTINCT FROM p.campaign_name) AS completion_a,
       (SELECT c FROM b WHERE b.campaign_id = p.campaign_id AND b.campaign_name IS NOT DISTINCT FROM p.campaign_name) AS completion_b
FROM pairs p)
SELECT *, CAST(steps_b - steps_a AS INTEGER) AS steps_added FROM joined"""

RUN_RECONCILIATION = f"""WITH {CLEAN_CTE}, {HISTORY_CTE}, {DATED_STATES_CTE},
ran AS (SELECT feed_date FROM run_dates)
SELECT d.report_date AS feed_date,
  CAST((SELECT count(*) FROM engagement_events e WHERE e.feed_date = d.report_date) AS BIGINT) AS raw_events,
  CAST(CASE WHEN d.report_date IN (SELECT * FROM ran) THEN (SELECT count(*) FROM deduped x WHERE x.feed_date = d.report_date) ELSE 0 END AS BIGINT) AS deduped,
  CAST(CASE WHEN d.report_date IN (SELECT * FROM ran) THEN (SELECT count(*) FROM deduped x WHERE x.feed_date = d.report_date
       AND (action IS NULL OR action = 'DELIVERY_FAILED')) ELSE 0 END AS BIGINT) AS failed_dropped,
  CAST(CASE WHEN d.report_date IN (SELECT * FROM ran) THEN (SELECT count(*) FROM kept x WHERE x.feed_date = d.report_date
       AND (userId IS NULL OR campaign IS NULL OR event_date IS NULL)) ELSE 0 END AS BIGINT) AS quarantined,
  CAST(CASE WHEN d.report_date IN (SELECT * FROM ran) THEN (SELECT count(*) FROM rollups x WHERE x.feed_date = d.report_date) ELSE 0 END AS BIGINT) AS rollup_rows,
  CAST((SELECT count(*) FROM campaign_feed c WHERE c.feed_date = d.report_date) AS BIGINT) AS campaign_rows,
  CAST((SELECT count(DISTINCT id) FROM campaign_feed c WHERE c.feed_date = d.report_date) AS BIGINT) AS snapshot_rows,
  CAST((SELECT count(*) FROM states s WHERE s.report_date = d.report_date) AS BIGINT) AS state_rows,
  CAST((SELECT count(*) FROM dated_matched m WHERE m.report_date = d.report_date) AS BIGINT) AS matched_rows
FROM report_days d"""

EVENT_TIMESTAMP_PARSE = f"""WITH parsed AS (
  SELECT eventTimestamp,
         CASE WHEN regexp_matches(eventTimestamp, {TS_PATTERN}) THEN TRY_CAST(
           substr(eventTimestamp, 1, 10) || ' ' || substr(eventTimestamp, 12, 8) || '.' ||
           rpad(substr(regexp_extract(eventTimestamp, '^.{{19}}\\.([0-9]{{1,9}})', 1), 1, 6), 6, '0')
         AS TIMESTAMP) END AS event_ts
  FROM engagement_events
)
SELECT eventTimestamp, event_ts, CAST(event_ts AS DATE) AS event_date, event_ts IS NOT NULL AS valid FROM parsed"""

CAMPAIGN_SCHEDULE_DRIFT = f"""WITH {HISTORY_CTE}
SELECT campaign_id, campaign_name, snapshot_date, start_date, end_date,
       CASE WHEN snapshot_date < start_date THEN 'before_start' ELSE 'after_end' END AS position,
       CAST(CASE WHEN snapshot_date < start_date THEN start_date - snapshot_date ELSE snapshot_date - end_date END AS INTEGER) AS days_outside
FROM history
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND (snapshot_date < start_date OR snapshot_date > end_date)"""

CAMPAIGN_STEP_CHANGES = f"""WITH rows AS (
  SELECT campaign_id, number_of_steps, snapshot_date FROM campaign_snapshot_base
  UNION ALL SELECT campaign_id, number_of_steps, snapshot_date FROM ({SNAPSHOT_STAMP})
),
counts AS (
  SELECT campaign_id, snapshot_date, max(number_of_steps) AS steps FROM rows
  WHERE campaign_id IS NOT NULL AND number_of_steps IS NOT NULL GROUP BY ALL
),
compared AS (SELECT *, lag(steps) OVER (PARTITION BY campaign_id ORDER BY snapshot_date) AS earlier FROM counts)
SELECT campaign_id, snapshot_date AS change_date, earlier AS steps_before, steps AS steps_after, CAST(steps - earlier AS INT) AS steps_added
FROM compared WHERE steps > earlier"""

NEVER_REACHED_USERS = f"""WITH known AS (
  SELECT userId, campaign, action, eventTimestamp FROM engagement_events
  WHERE userId IS NOT NULL AND campaign IS NOT NULL AND action IS NOT NULL
),
parsed AS (SELECT DISTINCT eventTimestamp, event_date FROM ({EVENT_TIMESTAMP_PARSE}))
SELECT k.userId, k.campaign, count(DISTINCT coalesce(k.eventTimestamp, '(null)')) AS failed_deliveries, max(p.event_date) AS last_failed_date
FROM known k LEFT JOIN parsed p ON k.eventTimestamp = p.eventTimestamp
WHERE NOT EXISTS (SELECT 1 FROM user_state_base s WHERE s.userId = k.userId AND s.campaign = k.campaign)
GROUP BY k.userId, k.campaign HAVING bool_and(k.action = 'DELIVERY_FAILED')"""

# Each record only on the first run date whose files hold it.
FIRST_TAKEN = f"""(SELECT min(feed_date) AS feed_date, userId, campaign, action, eventTimestamp FROM engagement_events
  WHERE feed_date IN (SELECT feed_date FROM campaign_feed) AND feed_date BETWEEN {START} AND {END}
  GROUP BY userId, campaign, action, eventTimestamp)"""

OVERLAPPING_DELIVERY_RUN = f"""WITH {_clean_cte(FIRST_TAKEN)}, {_state_cte()}
SELECT userId, campaign, open_count, last_event_date FROM state"""

# The rankings as they would be if one account had never been there.
ERASED_RANKINGS = RANKING_HISTORY.replace("WITH ", """WITH
engagement_events AS (SELECT * FROM main.engagement_events WHERE userId IS DISTINCT FROM 'u-00000000000000a1'),
user_state_base AS (SELECT * FROM main.user_state_base WHERE userId IS DISTINCT FROM 'u-00000000000000a1'),
""", 1)

# Every pair's state after every run date, searched for the first complete one.
COMPLETION_DATES = f"""WITH {CLEAN_CTE}, {HISTORY_CTE}, {DATED_STATES_CTE},
complete AS (
  SELECT s.report_date, s.userId, s.campaign, s.open_count, h.number_of_steps
  FROM states s JOIN history h ON s.campaign = h.campaign_id AND s.last_event_date = h.snapshot_date AND h.snapshot_date <= s.report_date
  WHERE s.open_count >= h.number_of_steps AND h.number_of_steps > 0 AND s.report_date IN (SELECT feed_date FROM run_dates)
),
before AS (
  SELECT b.userId, b.campaign
  FROM (SELECT userId, campaign, sum(open_count) AS opens, max(last_event_date) AS last_date FROM user_state_base GROUP BY ALL) b
  JOIN history h ON b.campaign = h.campaign_id AND b.last_date = h.snapshot_date AND h.snapshot_date < {START}
  WHERE b.opens >= h.number_of_steps AND h.number_of_steps > 0
)
SELECT userId, campaign AS campaign_id, min(report_date) AS completed_on,
       CAST(arg_min(open_count, report_date) AS BIGINT) AS open_count, arg_min(number_of_steps, report_date) AS number_of_steps
FROM complete WHERE userId IS NOT NULL AND (userId, campaign) NOT IN (SELECT (userId, campaign) FROM before WHERE userId IS NOT NULL)
GROUP BY userId, campaign"""


def _opened_cte() -> str:
    """Deliveries with their earliest open, from every open joined with every delivery before it."""
    parsed = EVENT_TIMESTAMP_PARSE.partition("SELECT eventTimestamp, event_ts")[0].replace("SELECT eventTimestamp,", "SELECT userId, campaign, action, eventTimestamp,", 1)
    return f"""{parsed.rstrip()},
timed AS (SELECT DISTINCT userId, campaign, action, event_ts FROM parsed WHERE userId IS NOT NULL AND campaign IS NOT NULL AND event_ts IS NOT NULL),
sent AS (SELECT * FROM timed WHERE action = 'MESSAGE_DELIVERED'),
belongs AS (
  SELECT o.userId, o.campaign, o.event_ts AS opened_at, max(s.event_ts) AS event_ts
  FROM timed o JOIN sent s ON o.userId = s.userId AND o.campaign = s.campaign AND s.event_ts <= o.event_ts
  WHERE o.action = 'MESSAGE_OPENED' GROUP BY ALL
),
messages AS (
  SELECT s.userId, s.campaign, s.event_ts AS delivered_at, min(b.opened_at) AS opened_at
  FROM sent s LEFT JOIN belongs b USING (userId, campaign, event_ts) GROUP BY ALL
)"""


TIME_TO_OPEN = f"""{_opened_cte()}
SELECT campaign, count(*) AS deliveries, count(opened_at) AS opened,
       median(CAST(date_diff('microsecond', delivered_at, opened_at) AS DOUBLE)) / 1000000 AS median_seconds
FROM messages GROUP BY campaign"""

CAMPAIGN_DROP_OFF = f"""{_opened_cte()},
placed AS (SELECT *, row_number() OVER (PARTITION BY userId, campaign ORDER BY delivered_at) AS position FROM messages)
SELECT campaign, CAST(position AS INTEGER) AS position, count(*) AS delivered, count(opened_at) AS opened,
       count(*) FILTER (WHERE opened_at IS NOT NULL
         AND EXISTS (SELECT 1 FROM placed q WHERE q.userId = p.userId AND q.campaign = p.campaign AND q.position > p.position)
         AND NOT EXISTS (SELECT 1 FROM placed q WHERE q.userId = p.userId AND q.campaign = p.campaign AND q.position > p.position AND q.opened_at IS NOT NULL)) AS dropped
FROM placed p GROUP BY campaign, position"""

MESSAGE_FATIGUE = f"""{_opened_cte()},
counted AS (
  SELECT m.userId, m.campaign, m.delivered_at, m.opened_at, count(e.userId) AS earlier_messages
  FROM messages m LEFT JOIN messages e
    ON e.userId = m.userId AND e.delivered_at < m.delivered_at AND e.delivered_at >= m.delivered_at - INTERVAL 168 HOUR
  GROUP BY ALL
)
SELECT earlier_messages, count(*) AS deliveries, count(opened_at) AS opened, count(opened_at) / count(*) AS open_share
FROM counted GROUP BY earlier_messages"""

def _completion_on(day: str, name: str) -> str:
    return f"""{name} AS (
  SELECT s.userId, h.campaign_id, h.campaign_name, s.open_count AS o, h.number_of_steps AS n, s.open_count / h.number_of_steps AS p
  FROM states s JOIN history h ON s.campaign = h.campaign_id AND s.last_event_date = h.snapshot_date AND h.snapshot_date <= s.report_date
  WHERE s.report_date = {day} AND h.number_of_steps <> 0
)"""


SCORE_CHANGE_CAUSES = f"""WITH {CLEAN_CTE}, {HISTORY_CTE}, {DATED_STATES_CTE}, {_completion_on("DATE '2024-04-30'", "a")}, {_completion_on(END, "b")},
means AS (
  SELECT * FROM (SELECT campaign_id, campaign_name, avg(p) AS mean_a FROM a GROUP BY ALL) x
  JOIN (SELECT campaign_id AS id_b, campaign_name AS name_b, avg(p) AS mean_b FROM b GROUP BY ALL) y ON campaign_id = id_b AND campaign_name IS NOT DISTINCT FROM name_b
),
stayed AS (
  SELECT a.campaign_id AS id_s, a.campaign_name AS name_s, avg((b.o - a.o) / a.n) AS opens, avg(b.o / b.n - b.o / a.n) AS steps
  FROM a JOIN b ON a.campaign_id = b.campaign_id AND a.campaign_name IS NOT DISTINCT FROM b.campaign_name AND a.userId IS NOT DISTINCT FROM b.userId GROUP BY ALL
)
SELECT campaign_id, campaign_name, round(mean_a, 12) AS mean_a, round(mean_b, 12) AS mean_b, round(mean_b - mean_a, 12) AS change,
       round(mean_b - mean_a - coalesce(opens, 0) - coalesce(steps, 0), 12) AS from_users, round(coalesce(opens, 0), 12) AS from_opens, round(coalesce(steps, 0), 12) AS from_steps
FROM means LEFT JOIN stayed ON campaign_id = id_s AND campaign_name IS NOT DISTINCT FROM name_s"""

RESUMED_DATES = """WITH runs AS (
  SELECT run_date, max(started_at) AS began FROM run_log GROUP BY run_date
),
outputs AS (
  SELECT unnest(['campaign_overview', 'campaign_snapshot', 'current_campaign_engagement_report', 'user_state']) AS output
),
judged AS (
  SELECT r.run_date, began, coalesce(list(output ORDER BY output) FILTER (l.entry IS NULL), []) AS missing
  FROM runs r CROSS JOIN outputs
  LEFT JOIN (SELECT DISTINCT run_date, started_at, entry FROM run_log) l
    ON l.run_date = r.run_date AND l.started_at = r.began AND l.entry = output
  GROUP BY r.run_date, began
),
broken AS (
  SELECT min(run_date) AS since FROM judged j
  WHERE len(missing) > 0 OR EXISTS (SELECT 1 FROM runs e WHERE e.run_date < j.run_date AND e.began > j.began)
)
SELECT run_date, missing, len(missing) = 0 AS complete, coalesce(run_date >= (SELECT since FROM broken), false) AS repeated FROM judged"""
