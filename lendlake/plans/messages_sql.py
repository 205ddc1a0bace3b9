"""Reference SQL (DuckDB dialect) stating what the message queries return.

``PARSED_MESSAGES`` restates the parsing rules with DuckDB's JSON functions:
only JSON objects parse; a whole-number field holds a JSON integer within
int range, else NULL; a text field holds the JSON text of any non-NULL
value; ``documents`` must be an array, whose elements may be anything.  ``FLAT_MESSAGES``
has one row per document.  Times of the topic are compared as UTC.
"""

from lendlake.plans.applications_sql import TYPED_APPLICATIONS, r2
from lendlake.plans.calls_sql import CALL_TS, KEYED_CALLS


def _int_leaf(path: str) -> str:
    return (
        f"CASE WHEN json_type(o, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(o, '{path}') AS INTEGER) END"
    )


def _text_leaf(path: str) -> str:
    return f"json_extract_string(o, '{path}')"


PARSED_MESSAGES = f"""
records AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts_utc, "timestamp",
    decode(value) AS json_value
  FROM loan_messages
),
objects AS (
  SELECT *, CASE WHEN json_valid(json_value) AND json_type(json_value) = 'OBJECT' THEN json_value END AS o
  FROM records
),
parsed AS (
  SELECT topic, "partition", "offset", ts_utc, "timestamp", json_value, o,
    {_text_leaf('$.application_id')} AS application_id,
    {_text_leaf('$.customer.customer_id')} AS customer_id,
    {_text_leaf('$.customer.region')} AS region_code,
    {_int_leaf('$.loan.amount')} AS amount,
    {_int_leaf('$.loan.term_months')} AS term_months,
    {_int_leaf('$.scoring.score')} AS score,
    {_text_leaf('$.scoring.risk_level')} AS risk_level,
    {_text_leaf('$.decision_status')} AS decision_status,
    {_text_leaf('$.submitted_at')} AS submitted_at,
    CASE WHEN json_type(o, '$.documents') = 'ARRAY' THEN json_extract(o, '$.documents[*]') END AS documents
  FROM objects
)"""

FLAT_MESSAGES = f"""{PARSED_MESSAGES},
flat AS (
  SELECT "partition", "offset", application_id, customer_id, region_code, amount, term_months, score, risk_level,
    json_extract_string(d, '$.type') AS document_type, json_extract_string(d, '$.status') AS document_status,
    decision_status, submitted_at
  FROM parsed, unnest(documents) AS u(d)
  WHERE documents IS NOT NULL
)"""

_SUBMITTED_TS = (
    "CASE WHEN regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
    "THEN try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ') END"
)

_DELAY = "CAST(trunc((epoch_us(ts_utc) - epoch_us(submitted_ts)) / 1000000.0) AS BIGINT)"

MESSAGE_ANALYTICS_SQL = f"""WITH {FLAT_MESSAGES}
SELECT region_code, risk_level, decision_status, CAST(count(*) AS BIGINT) AS applications_count,
  {r2('avg(amount)')} AS avg_amount, CAST(sum(amount) AS BIGINT) AS total_amount,
  {r2('avg(score)')} AS avg_score, {r2('avg(term_months)')} AS avg_term_months
FROM flat GROUP BY 1, 2, 3
"""

MESSAGE_QUALITY_REPORT_SQL = f"""WITH {FLAT_MESSAGES},
m AS (
  SELECT CAST(count(*) AS BIGINT) AS flat_rows_count,
    (SELECT count(*) FROM (SELECT DISTINCT application_id FROM flat)) AS unique_applications_count,
    (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM flat)) AS unique_customers_count,
    (SELECT count(*) FROM (SELECT DISTINCT region_code FROM flat)) AS regions_count,
    (SELECT count(*) FROM (SELECT DISTINCT risk_level FROM flat)) AS risk_levels_count
  FROM flat
)
SELECT 'flat_rows_count' AS metric_name, CAST(flat_rows_count AS VARCHAR) AS metric_value FROM m
UNION ALL SELECT 'unique_applications_count', CAST(unique_applications_count AS VARCHAR) FROM m
UNION ALL SELECT 'unique_customers_count', CAST(unique_customers_count AS VARCHAR) FROM m
UNION ALL SELECT 'regions_count', CAST(regions_count AS VARCHAR) FROM m
UNION ALL SELECT 'risk_levels_count', CAST(risk_levels_count AS VARCHAR) FROM m
"""

MESSAGE_DOCUMENT_STATUS_SUMMARY_SQL = f"""WITH {FLAT_MESSAGES}
SELECT document_type, document_status, CAST(count(*) AS BIGINT) AS documents_count,
  CAST(count(DISTINCT application_id) AS BIGINT) AS applications_count
FROM flat GROUP BY 1, 2
"""

MESSAGE_PARSE_QUARANTINE_SQL = f"""WITH {PARSED_MESSAGES}
SELECT "partition", "offset",
  CASE WHEN o IS NULL THEN 'not_json' WHEN documents IS NULL THEN 'no_documents' ELSE 'empty_documents' END AS reason,
  application_id
FROM parsed WHERE o IS NULL OR documents IS NULL OR len(documents) = 0
"""

MESSAGES_REPUBLISHED_COPIES_SQL = f"""WITH {PARSED_MESSAGES}
SELECT max(application_id) AS application_id, CAST(count(*) AS BIGINT) AS copies_count,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp, sha256(json_value) AS value_sha256
FROM parsed GROUP BY json_value HAVING count(*) >= 2
"""

MESSAGES_LATEST_PER_APPLICATION_SQL = f"""WITH {PARSED_MESSAGES},
r AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY ts_utc DESC, "partition" DESC, "offset" DESC) AS rn,
    count(*) OVER (PARTITION BY application_id) AS messages_count
  FROM parsed WHERE application_id IS NOT NULL
)
SELECT application_id, "partition", "offset", "timestamp", decision_status, customer_id, amount, score,
  CAST(CASE WHEN json_type(o, '$.documents') = 'ARRAY' THEN json_array_length(o, '$.documents') END AS INTEGER)
    AS documents_count,
  CAST(messages_count AS BIGINT) AS messages_count
FROM r WHERE rn = 1
"""

MESSAGES_DOCUMENT_COMPLETENESS_SQL = f"""WITH {PARSED_MESSAGES},
latest AS (
  SELECT * FROM parsed WHERE application_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ts_utc DESC, "partition" DESC, "offset" DESC) = 1
),
verified AS (
  SELECT *, list_transform(list_filter(coalesce(documents, []), lambda d: json_type(d, '$.status') = 'VARCHAR'
    AND json_extract_string(d, '$.status') = 'verified'), lambda d: json_extract_string(d, '$.type')) AS kinds
  FROM latest
)
SELECT application_id, "partition", "offset", decision_status,
  list_contains(kinds, 'passport') AS has_verified_passport,
  list_has_any(kinds, ['payslip', 'income_statement']) AS has_verified_income,
  list_contains(kinds, 'passport') AND list_has_any(kinds, ['payslip', 'income_statement']) AS is_complete
FROM verified
"""

MESSAGES_FIRST_PER_APPLICATION_SQL = f"""WITH {PARSED_MESSAGES},
r AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY ts_utc, "partition", "offset") AS rn
  FROM parsed WHERE application_id IS NOT NULL
)
SELECT application_id, "partition", "offset", "timestamp", decision_status FROM r WHERE rn = 1
"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records_count, min("offset") AS min_offset,
  max("offset") AS max_offset, max("offset") + 1 AS next_offset,
  max("offset") - min("offset") + 1 - count(*) AS gaps_count,
  min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM loan_messages GROUP BY topic, "partition"
"""

MESSAGES_LATE_ARRIVALS_SQL = f"""WITH {PARSED_MESSAGES},
t AS (SELECT *, {_SUBMITTED_TS} AS submitted_ts FROM parsed),
d AS (SELECT *, {_DELAY} AS delay_sec FROM t WHERE submitted_ts IS NOT NULL)
SELECT "partition", "offset", application_id, submitted_ts, "timestamp", delay_sec FROM d WHERE delay_sec > 3600
"""

MESSAGES_DECISION_CHANGES_SQL = f"""WITH {PARSED_MESSAGES},
r AS (
  SELECT application_id, decision_status,
    first(decision_status) OVER w_asc AS first_decision,
    first(decision_status) OVER w_desc AS last_decision
  FROM parsed WHERE application_id IS NOT NULL
  WINDOW w_asc AS (PARTITION BY application_id ORDER BY ts_utc, "partition", "offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
         w_desc AS (PARTITION BY application_id ORDER BY ts_utc DESC, "partition" DESC, "offset" DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT application_id, any_value(first_decision) AS first_decision, any_value(last_decision) AS last_decision,
  CAST(count(*) AS BIGINT) AS records_count,
  CAST(count(DISTINCT decision_status) + max(CASE WHEN decision_status IS NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS decisions_count
FROM r GROUP BY application_id
HAVING count(DISTINCT decision_status) + max(CASE WHEN decision_status IS NULL THEN 1 ELSE 0 END) >= 2
"""

MESSAGES_CUSTOMER_REGION_CONFLICTS_SQL = f"""WITH {PARSED_MESSAGES}
SELECT customer_id, CAST(count(DISTINCT region_code) AS BIGINT) AS regions_count,
  CAST(count(*) AS BIGINT) AS records_count, min(region_code) AS first_region
FROM parsed WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT region_code) >= 2
"""

MESSAGES_HOURLY_DECISIONS_SQL = f"""WITH {PARSED_MESSAGES},
t AS (SELECT *, {_SUBMITTED_TS} AS submitted_ts FROM parsed)
SELECT date_trunc('hour', submitted_ts) AS window_start, date_trunc('hour', submitted_ts) + INTERVAL 1 HOUR AS window_end,
  decision_status, CAST(count(*) AS BIGINT) AS messages_count
FROM t WHERE submitted_ts IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_CONTACT_360_SQL = f"""WITH {TYPED_APPLICATIONS.strip()}, {KEYED_CALLS.strip()}, {PARSED_MESSAGES.strip()},
a AS (
  SELECT CAST(regexp_extract(customer_id, '^cust_([0-9]+)$', 1) AS BIGINT) AS n,
    count(*) AS application_lines, count(DISTINCT application_id) AS applications_count, max(event_ts) AS last_event_ts
  FROM typed WHERE regexp_full_match(customer_id, 'cust_[0-9]+') GROUP BY 1
),
m AS (
  SELECT CAST(regexp_extract(customer_id, '^cust_([0-9]+)$', 1) AS BIGINT) AS n, count(*) AS message_records
  FROM parsed WHERE regexp_full_match(customer_id, 'cust_[0-9]+') GROUP BY 1
),
c AS (
  SELECT CAST(regexp_extract(client_id, '^client_([0-9]+)$', 1) AS BIGINT) AS n, count(*) AS calls_count,
    count(*) FILTER (WHERE call_status = 'answered') AS answered_calls, max({CALL_TS}) AS last_call_ts
  FROM keyed WHERE regexp_full_match(client_id, 'client_[0-9]+') GROUP BY 1
),
people AS (SELECT n FROM a UNION SELECT n FROM m UNION SELECT n FROM c)
SELECT p.n AS customer_number,
  CAST(coalesce(a.application_lines, 0) AS BIGINT) AS application_lines,
  CAST(coalesce(a.applications_count, 0) AS BIGINT) AS applications_count,
  CAST(coalesce(m.message_records, 0) AS BIGINT) AS message_records,
  CAST(coalesce(c.calls_count, 0) AS BIGINT) AS calls_count,
  CAST(coalesce(c.answered_calls, 0) AS BIGINT) AS answered_calls,
  a.last_event_ts, c.last_call_ts
FROM people p LEFT JOIN a ON a.n = p.n LEFT JOIN m ON m.n = p.n LEFT JOIN c ON c.n = p.n
"""

MESSAGES_FLATTEN_JOB_SQL = f"""WITH {FLAT_MESSAGES}
SELECT application_id, customer_id, region_code, amount, term_months, score, risk_level, document_type,
  document_status, decision_status, submitted_at
FROM flat
"""

MESSAGES_OFFSET_RANGE_READ_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS json_value FROM loan_messages
"""

MESSAGES_STREAM_FLATTEN_SQL = f"""WITH {FLAT_MESSAGES}
SELECT "partition", "offset", application_id, customer_id, region_code, amount, term_months, score, risk_level,
  document_type, document_status, decision_status, submitted_at
FROM flat
"""

MESSAGES_STREAM_MART_SQL = MESSAGE_ANALYTICS_SQL

MESSAGES_HOURLY_DECISIONS_STREAM_SQL = MESSAGES_HOURLY_DECISIONS_SQL

MESSAGES_STREAM_DEDUP_SQL = MESSAGES_FIRST_PER_APPLICATION_SQL
