"""Reference SQL (DuckDB dialect) stating what the queries over the order of events return.

These statements compare or order all events of a key directly; the Spark
queries reach the same rows by way of seconds and days.
"""

from lendlake.plans.applications_sql import TYPED_APPLICATIONS, r2
from lendlake.plans.calls_sql import CALL_TS, KEYED_CALLS
from lendlake.plans.messages_sql import _SUBMITTED_TS as SUBMITTED_TS
from lendlake.plans.messages_sql import PARSED_MESSAGES

TYPED, KEYED, PARSED = TYPED_APPLICATIONS.strip(), KEYED_CALLS.strip(), PARSED_MESSAGES.strip()

CALLS_PEAK_CONCURRENCY_SQL = f"""WITH {KEYED},
busy AS (
  SELECT region_code, call_ts AS s, call_ts + to_seconds(duration_sec) AS e
  FROM (SELECT *, {CALL_TS} AS call_ts FROM keyed) WHERE call_ts IS NOT NULL AND duration_sec BETWEEN 1 AND 86400
),
changes AS (
  SELECT region_code, s AS moment, 1 AS change FROM busy
  UNION ALL SELECT region_code, e, -1 FROM busy
  UNION ALL SELECT region_code, CAST(CAST(s AS DATE) + 1 AS TIMESTAMP), 0 FROM busy WHERE CAST(s AS DATE) + 1 < e
),
running AS (
  SELECT region_code, moment, sum(sum(change)) OVER (PARTITION BY region_code ORDER BY moment) AS calls FROM changes GROUP BY region_code, moment
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_code, CAST(moment AS DATE) ORDER BY calls DESC, moment) AS place FROM running
)
SELECT region_code, CAST(moment AS DATE) AS call_date, CAST(calls AS BIGINT) AS peak_calls, moment AS peak_ts FROM ranked
WHERE place = 1 AND calls > 0
"""

APPLICANT_PRIOR_HISTORY_SQL = f"""WITH {TYPED}, {KEYED},
a AS (
  SELECT row_number() OVER () AS line, *, CAST(regexp_extract(customer_id, '^cust_([0-9]+)$', 1) AS HUGEINT) AS n
  FROM typed WHERE regexp_full_match(customer_id, 'cust_[0-9]+') AND event_ts IS NOT NULL
),
c AS (
  SELECT *, CAST(regexp_extract(client_id, '^client_([0-9]+)$', 1) AS HUGEINT) AS n, {CALL_TS} AS call_ts
  FROM keyed WHERE regexp_full_match(client_id, 'client_[0-9]+')
),
lines AS (
  SELECT x.line, count(DISTINCT y.application_id) AS prior_applications,
    count(DISTINCT y.application_id) FILTER (WHERE y.is_approved = 1) AS prior_approved
  FROM a x LEFT JOIN a y ON x.n = y.n AND y.event_ts < x.event_ts AND y.application_id IS DISTINCT FROM x.application_id
  GROUP BY x.line
),
calls AS (
  SELECT x.line, count(c.call_id) AS prior_calls, count(c.call_id) FILTER (WHERE c.call_status = 'answered') AS prior_answered_calls,
    max(c.call_ts) AS last_call
  FROM a x LEFT JOIN c ON x.n = c.n AND c.call_ts < x.event_ts GROUP BY x.line
)
SELECT application_id, customer_id, event_ts, prior_applications, prior_approved, prior_calls, prior_answered_calls,
  date_diff('second', last_call, event_ts) AS sec_since_last_call
FROM a JOIN lines USING (line) JOIN calls USING (line)
"""

MESSAGES_APPLICATION_HISTORY_SQL = f"""WITH {PARSED},
states AS (
  SELECT application_id, "timestamp" AS ts, "partition" AS p, "offset" AS o,
    row(customer_id, region_code, amount, term_months, score, risk_level, decision_status) AS state,
    customer_id, region_code, amount, term_months, score, risk_level, decision_status
  FROM parsed WHERE application_id IS NOT NULL
),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(state) OVER w AS previous FROM states WINDOW w AS (PARTITION BY application_id ORDER BY ts, p, o)
),
versions AS (SELECT * FROM compared WHERE place = 1 OR previous IS DISTINCT FROM state)
SELECT application_id, CAST(row_number() OVER w AS INTEGER) AS version_no, ts AS valid_from, lead(ts) OVER w AS valid_to,
  lead(ts) OVER w IS NULL AS is_current, customer_id, region_code, amount, term_months, score, risk_level, decision_status
FROM versions WINDOW w AS (PARTITION BY application_id ORDER BY place)
"""

CUSTOMER_CONTACT_SESSIONS_SQL = f"""WITH {TYPED}, {KEYED}, {PARSED},
contacts AS (
  SELECT CAST(regexp_extract(customer_id, '^cust_([0-9]+)$', 1) AS BIGINT) AS n, event_ts AS ts, 1 AS a, 0 AS m, 0 AS c
  FROM typed WHERE regexp_full_match(customer_id, 'cust_[0-9]+')
  UNION ALL
  SELECT CAST(regexp_extract(customer_id, '^cust_([0-9]+)$', 1) AS BIGINT), {SUBMITTED_TS}, 0, 1, 0
  FROM parsed WHERE regexp_full_match(customer_id, 'cust_[0-9]+')
  UNION ALL
  SELECT CAST(regexp_extract(client_id, '^client_([0-9]+)$', 1) AS BIGINT), {CALL_TS}, 0, 0, 1
  FROM keyed WHERE regexp_full_match(client_id, 'client_[0-9]+')
),
paused AS (
  SELECT *, coalesce(date_diff('second', lag(ts) OVER w, ts) > 86400, true) AS opens
  FROM contacts WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY n ORDER BY ts)
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY n ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM paused
)
SELECT n AS customer_number, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(a) AS BIGINT) AS application_lines,
  CAST(sum(m) AS BIGINT) AS message_records, CAST(sum(c) AS BIGINT) AS calls_count
FROM numbered GROUP BY n, session
"""

CALLS_CALLBACK_FOLLOWTHROUGH_SQL = f"""WITH {KEYED},
c AS (SELECT * FROM (SELECT *, {CALL_TS} AS call_ts FROM keyed) WHERE call_ts IS NOT NULL AND client_id IS NOT NULL),
asked AS (
  SELECT campaign_type, EXISTS (
    SELECT 1 FROM c WHERE c.client_id = r.client_id AND date_diff('second', r.call_ts, c.call_ts) BETWEEN 1 AND 259200) AS followed
  FROM c r WHERE call_status = 'answered' AND client_response = 'callback'
)
SELECT campaign_type, count(*) AS callback_calls, count(*) FILTER (WHERE followed) AS followed_up_calls,
  {r2('100.0 * count(*) FILTER (WHERE followed) / count(*)')} AS followthrough_rate_percent
FROM asked GROUP BY campaign_type
"""

MANUAL_REVIEW_OVERDUE_SQL = f"""WITH {PARSED},
r AS (
  SELECT application_id, customer_id, "timestamp" AS ts, "partition" AS p, "offset" AS o, lower(trim(decision_status)) = 'manual_review' AS in_review
  FROM parsed WHERE application_id IS NOT NULL AND decision_status IS NOT NULL
),
turns AS (
  SELECT * FROM (SELECT *, lag(in_review) OVER (PARTITION BY application_id ORDER BY ts, p, o) AS previous FROM r)
  WHERE previous IS DISTINCT FROM in_review
),
reviews AS (SELECT *, lead(ts) OVER (PARTITION BY application_id ORDER BY ts, p, o) AS ended FROM turns)
SELECT application_id, customer_id, ts AS review_since, ts + INTERVAL 48 HOUR AS overdue_since FROM reviews
WHERE in_review AND (ended IS NULL OR ended > ts + INTERVAL 48 HOUR) AND ts + INTERVAL 48 HOUR < (SELECT max("timestamp") FROM loan_messages)
"""

CALLS_THEN_APPLICATIONS_SQL = f"""WITH {TYPED},
a AS (
  SELECT CAST(regexp_extract(customer_id, '^cust_([0-9]+)$', 1) AS HUGEINT) AS n, event_ts, min(application_id) AS application_id
  FROM typed WHERE regexp_full_match(customer_id, 'cust_[0-9]+') AND event_ts IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT DISTINCT call_id, client_id, campaign_type, {CALL_TS} AS call_ts, CAST(regexp_extract(client_id, '^client_([0-9]+)$', 1) AS HUGEINT) AS n
  FROM call_records WHERE regexp_full_match(client_id, 'client_[0-9]+') AND call_status = 'answered'
)
SELECT call_id, client_id, campaign_type, call_ts, a.event_ts AS first_application_ts, a.application_id
FROM c ASOF JOIN a ON c.n = a.n AND c.call_ts < a.event_ts WHERE date_diff('second', call_ts, a.event_ts) <= 1209600
"""

CALLS_ANSWER_RATE_BY_ATTEMPT_SQL = f"""WITH {KEYED},
c AS (
  SELECT client_id, coalesce(call_status = 'answered', false) AS answered, row_number() OVER (PARTITION BY client_id ORDER BY call_ts, call_id) AS n
  FROM (SELECT *, {CALL_TS} AS call_ts FROM keyed) WHERE call_ts IS NOT NULL AND client_id IS NOT NULL
),
attempts AS (
  SELECT answered, n - coalesce(max(CASE WHEN answered THEN n END) OVER (
    PARTITION BY client_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS attempt_no FROM c
)
SELECT attempt_no, count(*) AS calls_count, count(*) FILTER (WHERE answered) AS answered_count,
  {r2('100.0 * count(*) FILTER (WHERE answered) / count(*)')} AS answer_rate_percent
FROM attempts GROUP BY attempt_no
"""

# Facts of the star schema without their keys, which are free to choose.
CONTACT_FACTS_SQL = f"""WITH {TYPED}, {KEYED}, {PARSED},
facts AS (
  SELECT 'application' AS source, application_id AS source_id, event_ts AS contact_ts, regexp_extract(customer_id, '^cust_([0-9]+)$', 1) AS n, region_code
  FROM typed
  UNION ALL SELECT 'message', application_id, {SUBMITTED_TS}, regexp_extract(customer_id, '^cust_([0-9]+)$', 1), region_code FROM parsed WHERE o IS NOT NULL
  UNION ALL SELECT 'call', call_id, {CALL_TS}, regexp_extract(client_id, '^client_([0-9]+)$', 1), region_code FROM keyed
)
SELECT source, source_id, contact_ts, TRY_CAST(n AS BIGINT) AS customer_number, nullif(upper(trim(region_code)), '') AS region_code FROM facts
"""
