"""Reference SQL (DuckDB dialect) stating what the call queries return.

``KEYED_CALLS`` restates the keyed load in SQL: reject lines with no
``call_id`` or a duration an unsigned 32-bit column cannot hold, collapse
exact repeats, and reject every line of a ``call_id`` left with two or more
different lines.  Tests compare the Spark queries with these statements.
"""

from lendlake.plans.applications_sql import TYPED_APPLICATIONS, r2

_CALL_COLS = (
    "call_id, call_time, client_id, region_code, campaign_type, call_status, client_response, "
    "duration_sec, follow_up_required"
)

_VALID_DURATION = (
    "(duration_sec IS NULL OR trim(duration_sec) = '' OR coalesce(regexp_full_match(trim(duration_sec), '[0-9]+') "
    "AND TRY_CAST(trim(duration_sec) AS HUGEINT) <= 4294967295, false))"
)

_STORED_DURATION = (
    "CASE WHEN regexp_full_match(trim(duration_sec), '[0-9]+') "
    "AND TRY_CAST(trim(duration_sec) AS HUGEINT) <= 4294967295 "
    "THEN CAST(TRY_CAST(trim(duration_sec) AS HUGEINT) AS BIGINT) END"
)

CALL_TS = (
    "CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
    "THEN try_strptime(call_time, '%Y-%m-%dT%H:%M:%SZ') END"
)

KEYED_CALLS = f"""
call_lines AS (
  SELECT {_CALL_COLS}, CAST(count(*) AS BIGINT) AS lines_count,
    CASE WHEN call_id IS NULL THEN 'null_call_id'
         WHEN NOT {_VALID_DURATION} THEN 'invalid_duration' END AS reason
  FROM call_records GROUP BY {_CALL_COLS}
),
call_candidates AS (SELECT * FROM call_lines WHERE reason IS NULL),
call_versions AS (SELECT call_id, count(*) AS versions FROM call_candidates GROUP BY call_id),
keyed AS (
  SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
    {_STORED_DURATION} AS duration_sec, follow_up_required
  FROM call_candidates JOIN call_versions USING (call_id)
  WHERE versions = 1
)"""

CALLS_KEYED_LOAD_SQL = f"WITH {KEYED_CALLS}\nSELECT * FROM keyed"

CALLS_REJECTED_LINES_SQL = f"""
WITH {KEYED_CALLS}
SELECT reason, lines_count, {_CALL_COLS} FROM call_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'key_conflict', lines_count, {_CALL_COLS} FROM call_candidates
WHERE call_id IN (SELECT call_id FROM call_versions WHERE versions > 1)
"""

CALLS_TOTAL_SQL = f"WITH {KEYED_CALLS}\nSELECT CAST(count(call_id) AS BIGINT) AS calls_count FROM keyed"

CALLS_BY_REGION_SQL = f"""WITH {KEYED_CALLS}
SELECT region_code, CAST(count(call_id) AS BIGINT) AS calls_count FROM keyed GROUP BY region_code"""

CALLS_BY_STATUS_SQL = f"""WITH {KEYED_CALLS}
SELECT call_status, CAST(count(call_id) AS BIGINT) AS calls_count FROM keyed GROUP BY call_status"""

CALLS_BY_CAMPAIGN_RESPONSE_SQL = f"""WITH {KEYED_CALLS}
SELECT campaign_type, client_response, CAST(count(call_id) AS BIGINT) AS calls_count
FROM keyed GROUP BY campaign_type, client_response"""

CALL_DURATION_BY_REGION_CAMPAIGN_SQL = f"""WITH {KEYED_CALLS}
SELECT region_code, campaign_type, avg(duration_sec) AS avg_duration_sec, CAST(count(call_id) AS BIGINT) AS calls_count
FROM keyed GROUP BY region_code, campaign_type"""

_CHARTS = """
SELECT 'total' AS chart, CAST(NULL AS VARCHAR) AS dim1, CAST(NULL AS VARCHAR) AS dim2,
  CAST(count(call_id) AS BIGINT) AS calls_count, CAST(NULL AS DOUBLE) AS avg_duration_sec FROM keyed
UNION ALL
SELECT 'by_region', region_code, NULL, CAST(count(call_id) AS BIGINT), NULL FROM keyed GROUP BY region_code
UNION ALL
SELECT 'by_status', call_status, NULL, CAST(count(call_id) AS BIGINT), NULL FROM keyed GROUP BY call_status
UNION ALL
SELECT 'by_campaign_response', campaign_type, client_response, CAST(count(call_id) AS BIGINT), NULL
FROM keyed GROUP BY campaign_type, client_response
UNION ALL
SELECT 'duration_by_region_campaign', region_code, campaign_type, CAST(count(call_id) AS BIGINT), avg(duration_sec)
FROM keyed GROUP BY region_code, campaign_type
"""

CALLS_DASHBOARD_REFRESH_SQL = f"WITH {KEYED_CALLS}{_CHARTS}"

CALLS_TABLE_PREVIEW_SQL = f"WITH {KEYED_CALLS}\nSELECT * FROM keyed ORDER BY call_id LIMIT 10"

CALL_RESPONSE_RULE_VIOLATIONS_SQL = f"""WITH {KEYED_CALLS}
SELECT call_id, call_status, client_response FROM keyed
WHERE client_response IS DISTINCT FROM (CASE WHEN call_status = 'answered' THEN client_response ELSE 'no_response' END)
"""

_VOCAB = {
    "region_code": "'DE-NW', 'DE-SN', 'FR-ARA', 'ES-CT', 'IT-LOM', 'PL-MA'",
    "campaign_type": "'credit_card_offer', 'cash_loan', 'mortgage', 'insurance', 'deposit'",
    "call_status": "'answered', 'missed', 'busy', 'failed'",
    "client_response": "'interested', 'not_interested', 'callback', 'no_response'",
    "follow_up_required": "'true', 'false'",
}

CALLS_UNKNOWN_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS lines_count
FROM call_records WHERE {c} IS NOT NULL AND {c} NOT IN ({words}) GROUP BY {c}"""
    for c, words in _VOCAB.items()
)

CAMPAIGN_FUNNEL_SQL = f"""WITH {KEYED_CALLS},
f AS (
  SELECT campaign_type, CAST(count(*) AS BIGINT) AS calls_count,
    CAST(count(*) FILTER (WHERE call_status = 'answered') AS BIGINT) AS answered_count,
    CAST(count(*) FILTER (WHERE client_response = 'interested') AS BIGINT) AS interested_count,
    CAST(count(*) FILTER (WHERE client_response = 'callback') AS BIGINT) AS callback_count
  FROM keyed GROUP BY campaign_type
)
SELECT *, {r2('answered_count * 100 / calls_count')} AS answer_rate_percent,
  CASE WHEN answered_count > 0 THEN {r2('interested_count * 100 / answered_count')} END AS interest_rate_percent
FROM f
"""

CLIENT_CONTACT_SUMMARY_SQL = f"""WITH {KEYED_CALLS},
t AS (SELECT *, {CALL_TS} AS call_ts FROM keyed)
SELECT client_id, CAST(count(*) AS BIGINT) AS calls_count,
  CAST(count(*) FILTER (WHERE call_status = 'answered') AS BIGINT) AS answered_count,
  CAST(count(*) FILTER (WHERE lower(trim(follow_up_required)) = 'true') AS BIGINT) AS follow_up_count,
  CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec,
  min(call_ts) AS first_call_ts, max(call_ts) AS last_call_ts
FROM t WHERE client_id IS NOT NULL GROUP BY client_id
"""

CALLS_HOURLY_PROFILE_SQL = f"""WITH {KEYED_CALLS},
t AS (SELECT *, {CALL_TS} AS call_ts FROM keyed)
SELECT CAST(hour(call_ts) AS INTEGER) AS hour_of_day, call_status, CAST(count(*) AS BIGINT) AS calls_count,
  avg(duration_sec) AS avg_duration_sec
FROM t WHERE call_ts IS NOT NULL GROUP BY 1, 2
"""

FOLLOW_UP_WORKLIST_SQL = f"""WITH {KEYED_CALLS},
t AS (SELECT *, {CALL_TS} AS call_ts FROM keyed),
r AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY call_ts DESC, call_id DESC) AS rn
  FROM t WHERE client_id IS NOT NULL AND call_ts IS NOT NULL
)
SELECT client_id, call_id, call_ts, campaign_type, call_status FROM r
WHERE rn = 1 AND lower(trim(follow_up_required)) = 'true'
"""

_RELOAD_WINNERS = f"""
reload_winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
      {_STORED_DURATION} AS duration_sec, follow_up_required, loaded_at, file_name,
      row_number() OVER (PARTITION BY call_id ORDER BY loaded_at DESC, file_name DESC,
        call_time DESC NULLS LAST, client_id DESC NULLS LAST, region_code DESC NULLS LAST,
        campaign_type DESC NULLS LAST, call_status DESC NULLS LAST, client_response DESC NULLS LAST,
        duration_sec DESC NULLS LAST, follow_up_required DESC NULLS LAST) AS rn
    FROM call_reloads WHERE {_VALID_DURATION}
  ) WHERE rn = 1
)"""

CALLS_RELOAD_UPSERT_SQL = f"""WITH {KEYED_CALLS},{_RELOAD_WINNERS}
SELECT {_CALL_COLS}, CAST(NULL AS TIMESTAMPTZ) AS loaded_at FROM keyed
WHERE call_id NOT IN (SELECT call_id FROM reload_winners)
UNION ALL
SELECT {_CALL_COLS}, loaded_at FROM reload_winners
"""

# The charts counted anew over the merged call table.
CALLS_DASHBOARD_INCREMENTAL_SQL = f"""WITH {KEYED_CALLS},{_RELOAD_WINNERS},
merged AS (
  SELECT {_CALL_COLS} FROM keyed WHERE call_id NOT IN (SELECT call_id FROM reload_winners)
  UNION ALL SELECT {_CALL_COLS} FROM reload_winners
)
{_CHARTS.replace("FROM keyed", "FROM merged")}"""

CALLS_RELOAD_CHANGES_SQL = f"""WITH {KEYED_CALLS},{_RELOAD_WINNERS},
j AS (
  SELECT w.call_id,
    CASE WHEN k.call_id IS NULL THEN 'added'
         WHEN w.call_time IS DISTINCT FROM k.call_time OR w.client_id IS DISTINCT FROM k.client_id
           OR w.region_code IS DISTINCT FROM k.region_code OR w.campaign_type IS DISTINCT FROM k.campaign_type
           OR w.call_status IS DISTINCT FROM k.call_status OR w.client_response IS DISTINCT FROM k.client_response
           OR w.duration_sec IS DISTINCT FROM k.duration_sec
           OR w.follow_up_required IS DISTINCT FROM k.follow_up_required THEN 'changed' END AS change_type,
    k.call_status AS before_call_status, w.call_status AS after_call_status,
    k.duration_sec AS before_duration_sec, w.duration_sec AS after_duration_sec
  FROM reload_winners w LEFT JOIN keyed k ON w.call_id = k.call_id
)
SELECT * FROM j WHERE change_type IS NOT NULL
"""

CAMPAIGN_TO_APPLICATION_CONVERSION_SQL = f"""WITH {KEYED_CALLS}, {TYPED_APPLICATIONS.strip()},
calls AS (
  SELECT call_id, campaign_type, CAST(regexp_extract(client_id, '^client_([0-9]+)$', 1) AS HUGEINT) AS person,
    {CALL_TS} AS call_ts
  FROM keyed WHERE call_status = 'answered' AND regexp_full_match(client_id, 'client_[0-9]+')
),
apps AS (
  SELECT CAST(regexp_extract(customer_id, '^cust_([0-9]+)$', 1) AS HUGEINT) AS person, event_ts
  FROM typed WHERE regexp_full_match(customer_id, 'cust_[0-9]+') AND event_ts IS NOT NULL
),
c AS (
  SELECT call_id, campaign_type,
    EXISTS (SELECT 1 FROM apps a WHERE a.person = calls.person AND a.event_ts > calls.call_ts
            AND a.event_ts <= calls.call_ts + INTERVAL 1209600 SECOND) AS converted
  FROM calls WHERE call_ts IS NOT NULL
)
SELECT campaign_type, CAST(count(*) AS BIGINT) AS answered_calls,
  CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted_calls,
  {r2('count(*) FILTER (WHERE converted) * 100 / count(*)')} AS conversion_rate_percent
FROM c GROUP BY campaign_type
"""

CALLS_SNAPSHOT_EXPORT_SQL = CALLS_KEYED_LOAD_SQL

CALLS_STREAM_STATUS_COUNTS_SQL = """
SELECT region_code, call_status, CAST(count(*) AS BIGINT) AS lines_count FROM call_records GROUP BY 1, 2
"""

CALLS_LOAD_SUMMARY_SQL = f"""WITH {KEYED_CALLS},
classified AS (
  SELECT lines_count, reason FROM call_lines WHERE reason IS NOT NULL
  UNION ALL
  SELECT lines_count, CASE WHEN call_id IN (SELECT call_id FROM call_versions WHERE versions > 1)
    THEN 'key_conflict' END FROM call_candidates
)
SELECT coalesce(reason, 'loaded') AS outcome, CAST(sum(lines_count) AS BIGINT) AS lines_count,
  CAST(count(*) AS BIGINT) AS distinct_lines
FROM classified GROUP BY 1
"""

CALLS_RELOAD_APPLIED_FILES_SQL = f"""WITH {_RELOAD_WINNERS},
r AS (SELECT file_name, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS lines_read
      FROM call_reloads GROUP BY file_name),
w AS (SELECT file_name, CAST(count(*) AS BIGINT) AS calls_applied FROM reload_winners GROUP BY file_name)
SELECT r.file_name, r.loaded_at, r.lines_read, CAST(coalesce(w.calls_applied, 0) AS BIGINT) AS calls_applied
FROM r LEFT JOIN w USING (file_name)
"""
