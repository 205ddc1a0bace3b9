"""Reference SQL (DuckDB dialect) stating what the application queries return.

Each constant is an independent statement of a query's result over the raw
``loan_applications`` table registered as a view; tests compare the Spark
query with it.  ``TYPED_APPLICATIONS`` restates the typing rules of the
batch job in SQL.  Rounding goes through text and DECIMAL so that halves
round away from zero on the shortest decimal form, as Spark's ``round`` does.
"""

DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _decimal(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_RE}') "
        f"AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _int(c: str) -> str:
    return f"TRY_CAST(trunc({_decimal(c)}) AS INTEGER)"


def r2(x: str) -> str:
    """Round to 2 places, halves away from zero, on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


TYPED_APPLICATIONS = f"""
typed AS (
  SELECT application_id, event_time, customer_id, region_code, product_type,
    {_decimal('requested_amount')} AS requested_amount,
    {_int('term_months')} AS term_months,
    {_int('credit_score')} AS credit_score,
    risk_level, decision_status,
    {_decimal('approved_amount')} AS approved_amount,
    channel,
    CASE WHEN lower(trim(employee_review_flag)) IN ('true','t','yes','y','1') THEN true
         WHEN lower(trim(employee_review_flag)) IN ('false','f','no','n','0') THEN false END AS employee_review_flag,
    {_int('processing_time_sec')} AS processing_time_sec,
    CASE WHEN regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS event_ts,
    CASE WHEN decision_status = 'approved' THEN 1 ELSE 0 END AS is_approved,
    CASE WHEN decision_status = 'manual_review' THEN 1 ELSE 0 END AS is_manual_review,
    CASE WHEN decision_status = 'rejected' THEN 1 ELSE 0 END AS is_rejected,
    credit_score AS credit_score_text
  FROM loan_applications
)"""

DM_REGION_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT region_code,
  CAST(count(*) AS BIGINT) AS applications_count,
  sum(requested_amount) AS total_requested_amount,
  sum(approved_amount) AS total_approved_amount,
  {r2('avg(credit_score)')} AS avg_credit_score,
  {r2('avg(processing_time_sec)')} AS avg_processing_time_sec,
  {r2('sum(is_approved) * 100 / count(*)')} AS approval_rate_percent,
  {r2('sum(is_manual_review) * 100 / count(*)')} AS manual_review_rate_percent
FROM typed GROUP BY region_code
"""

DM_PRODUCT_RISK_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT product_type, risk_level,
  CAST(count(*) AS BIGINT) AS applications_count,
  sum(requested_amount) AS total_requested_amount,
  sum(approved_amount) AS total_approved_amount,
  {r2('avg(credit_score)')} AS avg_credit_score,
  {r2('sum(is_approved) * 100 / count(*)')} AS approval_rate_percent,
  {r2('sum(is_rejected) * 100 / count(*)')} AS rejection_rate_percent
FROM typed GROUP BY product_type, risk_level
"""

DM_DECISION_CHANNEL_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT channel, decision_status,
  CAST(count(*) AS BIGINT) AS applications_count,
  {r2('avg(requested_amount)')} AS avg_requested_amount,
  {r2('avg(approved_amount)')} AS avg_approved_amount,
  {r2('avg(processing_time_sec)')} AS avg_processing_time_sec
FROM typed GROUP BY channel, decision_status
"""

APPLICATIONS_QUALITY_REPORT_SQL = f"""
WITH {TYPED_APPLICATIONS},
m AS (
  SELECT
    CAST(count(*) AS BIGINT) AS input_rows,
    CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) AS null_application_id,
    CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id,
    CAST(count(*) FILTER (WHERE requested_amount < 0) AS BIGINT) AS negative_requested_amount,
    CAST(count(*) FILTER (WHERE approved_amount < 0) AS BIGINT) AS negative_approved_amount,
    CAST(count(*) FILTER (WHERE credit_score < 300 OR credit_score > 850) AS BIGINT) AS invalid_credit_score,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT application_id FROM typed)) AS BIGINT)
      AS duplicate_application_id,
    strftime(min(event_ts), '%Y-%m-%d %H:%M:%S') AS min_event_time,
    strftime(max(event_ts), '%Y-%m-%d %H:%M:%S') AS max_event_time
  FROM typed
)
SELECT 'input_rows' AS metric_name, CAST(input_rows AS VARCHAR) AS metric_value FROM m
UNION ALL SELECT 'null_application_id', CAST(null_application_id AS VARCHAR) FROM m
UNION ALL SELECT 'null_customer_id', CAST(null_customer_id AS VARCHAR) FROM m
UNION ALL SELECT 'negative_requested_amount', CAST(negative_requested_amount AS VARCHAR) FROM m
UNION ALL SELECT 'negative_approved_amount', CAST(negative_approved_amount AS VARCHAR) FROM m
UNION ALL SELECT 'invalid_credit_score', CAST(invalid_credit_score AS VARCHAR) FROM m
UNION ALL SELECT 'duplicate_application_id', CAST(duplicate_application_id AS VARCHAR) FROM m
UNION ALL SELECT 'min_event_time', min_event_time FROM m
UNION ALL SELECT 'max_event_time', max_event_time FROM m
"""

RISK_LEVEL_MISMATCHES_SQL = f"""
WITH {TYPED_APPLICATIONS},
e AS (
  SELECT application_id, credit_score, risk_level,
    CASE WHEN credit_score >= 720 THEN 'low' WHEN credit_score >= 580 THEN 'medium' ELSE 'high' END
      AS expected_risk_level
  FROM typed WHERE credit_score IS NOT NULL
)
SELECT * FROM e WHERE risk_level IS DISTINCT FROM expected_risk_level
"""

APPROVED_AMOUNT_MISMATCHES_SQL = f"""
WITH {TYPED_APPLICATIONS},
e AS (
  SELECT application_id, decision_status, requested_amount, approved_amount,
    CASE WHEN decision_status = 'approved' THEN requested_amount ELSE 0.0 END AS expected_approved_amount
  FROM typed
)
SELECT * FROM e WHERE approved_amount IS DISTINCT FROM expected_approved_amount
"""

DUPLICATE_APPLICATION_IDS_SQL = """
SELECT application_id, CAST(sum(n) AS BIGINT) AS rows_count, CAST(count(*) AS BIGINT) AS versions_count
FROM (
  SELECT application_id, count(*) AS n FROM loan_applications WHERE application_id IS NOT NULL
  GROUP BY application_id, event_time, customer_id, region_code, product_type, requested_amount, term_months,
    credit_score, risk_level, decision_status, approved_amount, channel, employee_review_flag, processing_time_sec
) GROUP BY application_id HAVING sum(n) >= 2
"""

_PROFILE_COLUMNS = [
    "application_id", "event_time", "customer_id", "region_code", "product_type", "requested_amount",
    "term_months", "credit_score", "risk_level", "decision_status", "approved_amount", "channel",
    "employee_review_flag", "processing_time_sec",
]

APPLICATIONS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS BIGINT) AS blank_count,
  CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count,
  CAST(min(length({c})) AS INTEGER) AS min_length,
  CAST(max(length({c})) AS INTEGER) AS max_length
FROM loan_applications"""
    for c in _PROFILE_COLUMNS
)

APPLICATIONS_DAILY_TREND_SQL = f"""
WITH {TYPED_APPLICATIONS},
d AS (
  SELECT CAST(event_ts AS DATE) AS event_date, region_code,
    CAST(count(*) AS BIGINT) AS applications_count,
    CAST(sum(is_approved) AS BIGINT) AS approved_count,
    sum(requested_amount) AS requested_total
  FROM typed WHERE event_ts IS NOT NULL GROUP BY 1, 2
)
SELECT *, {r2('approved_count * 100 / applications_count')} AS approval_rate_percent FROM d
"""

CUSTOMER_APPLICATION_SUMMARY_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT customer_id,
  CAST(count(*) AS BIGINT) AS lines_count,
  CAST(count(DISTINCT application_id) AS BIGINT) AS applications_count,
  sum(requested_amount) AS requested_total,
  sum(approved_amount) AS approved_total,
  CAST(sum(is_approved) AS BIGINT) AS approved_count,
  min(event_ts) AS first_event_ts,
  max(event_ts) AS last_event_ts
FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_REQUESTED_SQL = f"""
WITH {TYPED_APPLICATIONS},
t AS (
  SELECT customer_id, sum(requested_amount) AS requested_total, CAST(count(*) AS BIGINT) AS applications_count
  FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY requested_total DESC NULLS LAST, customer_id) AS INTEGER) AS rank_no,
  customer_id, requested_total, applications_count
FROM t ORDER BY requested_total DESC NULLS LAST, customer_id LIMIT 100
"""

REGION_PRODUCT_ROLLUP_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT CAST(grouping(region_code) + grouping(product_type) AS INTEGER) AS grouping_level,
  region_code, product_type,
  CAST(count(*) AS BIGINT) AS applications_count,
  sum(requested_amount) AS requested_total
FROM typed GROUP BY ROLLUP (region_code, product_type)
"""

APPLICATION_NULL_KEYS_SQL = """
SELECT 'application_id' AS null_column, application_id, customer_id, event_time
FROM loan_applications WHERE application_id IS NULL
UNION ALL
SELECT 'customer_id', application_id, customer_id, event_time
FROM loan_applications WHERE customer_id IS NULL
"""

APPLICATION_NEGATIVE_AMOUNTS_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT application_id, customer_id, requested_amount, approved_amount,
  CASE WHEN requested_amount < 0 AND approved_amount < 0 THEN 'both'
       WHEN requested_amount < 0 THEN 'requested_amount' ELSE 'approved_amount' END AS negative_column
FROM typed WHERE requested_amount < 0 OR approved_amount < 0
"""

APPLICATION_SCORE_OUT_OF_RANGE_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT application_id, credit_score, credit_score_text
FROM typed WHERE credit_score < 300 OR credit_score > 850
"""

_CAST_CHECKED = [
    ("requested_amount", "requested_amount"),
    ("approved_amount", "approved_amount"),
    ("term_months", "term_months"),
    ("credit_score", "credit_score"),
    ("processing_time_sec", "processing_time_sec"),
    ("employee_review_flag", "employee_review_flag"),
    ("event_time", "event_ts"),
]

_RAW_AND_TYPED = f"""
{TYPED_APPLICATIONS.replace("credit_score AS credit_score_text", ", ".join(f"{c} AS raw_{c}" for c, _ in _CAST_CHECKED))}"""

APPLICATION_CAST_FAILURES_SQL = f"""
WITH {_RAW_AND_TYPED}
""" + "\nUNION ALL\n".join(
    f"""SELECT application_id, '{c}' AS column_name, raw_{c} AS raw_value FROM typed
WHERE raw_{c} IS NOT NULL AND trim(raw_{c}) <> '' AND {t} IS NULL"""
    for c, t in _CAST_CHECKED
)

_ANY_CAST_FAILURE = " OR ".join(f"(raw_{c} IS NOT NULL AND trim(raw_{c}) <> '' AND {t} IS NULL)" for c, t in _CAST_CHECKED)

APPLICATIONS_QUALITY_BY_DAY_SQL = f"""
WITH {_RAW_AND_TYPED}
SELECT CAST(event_ts AS DATE) AS event_date,
  CAST(count(*) AS BIGINT) AS lines_count,
  CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) AS null_application_id,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id,
  CAST(count(*) FILTER (WHERE requested_amount < 0 OR approved_amount < 0) AS BIGINT) AS negative_amount_lines,
  CAST(count(*) FILTER (WHERE credit_score < 300 OR credit_score > 850) AS BIGINT) AS invalid_credit_score,
  CAST(count(*) FILTER (WHERE {_ANY_CAST_FAILURE}) AS BIGINT) AS cast_failure_lines
FROM typed GROUP BY 1
"""

APPLICATIONS_RISK_DECISION_MATRIX_SQL = """
SELECT risk_level,
  CAST(count(*) FILTER (WHERE decision_status = 'approved') AS BIGINT) AS approved_count,
  CAST(count(*) FILTER (WHERE decision_status = 'rejected') AS BIGINT) AS rejected_count,
  CAST(count(*) FILTER (WHERE decision_status = 'manual_review') AS BIGINT) AS manual_review_count,
  CAST(count(*) FILTER (WHERE decision_status IS NULL
    OR decision_status NOT IN ('approved', 'rejected', 'manual_review')) AS BIGINT) AS other_count,
  CAST(count(*) AS BIGINT) AS total_count
FROM loan_applications GROUP BY risk_level
"""

APPROVAL_RATE_BY_SCORE_BAND_SQL = f"""
WITH {TYPED_APPLICATIONS},
b AS (
  SELECT CAST(floor(credit_score / 50) * 50 AS INTEGER) AS band_start,
    CAST(count(*) AS BIGINT) AS applications_count,
    CAST(sum(is_approved) AS BIGINT) AS approved_count
  FROM typed WHERE credit_score IS NOT NULL GROUP BY 1
)
SELECT band_start, band_start + 49 AS band_end, applications_count, approved_count,
  {r2('approved_count * 100 / applications_count')} AS approval_rate_percent
FROM b
"""

REGION_CUMULATIVE_REQUESTED_SQL = f"""
WITH {TYPED_APPLICATIONS},
d AS (
  SELECT region_code, CAST(event_ts AS DATE) AS event_date, coalesce(sum(requested_amount), 0.0) AS daily_requested
  FROM typed WHERE event_ts IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(daily_requested) OVER (PARTITION BY region_code ORDER BY event_date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_requested
FROM d
"""

PROCESSING_TIME_MEDIAN_BY_CHANNEL_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT channel, CAST(count(*) AS BIGINT) AS values_count,
  CAST(quantile_cont(processing_time_sec, 0.5) AS DOUBLE) AS median_sec
FROM typed WHERE processing_time_sec IS NOT NULL GROUP BY channel
"""

_INT_RE = "[+-]?[0-9]+"
_TS_PLAIN_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TS_ISO_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?"


def _inference_flags(c: str) -> str:
    v = f"v_{c}"

    def every(check: str) -> str:
        return f"coalesce(bool_and(CASE WHEN {v} IS NOT NULL THEN {check} END), true)"

    plain_ts = f"(regexp_full_match({v}, '{_TS_PLAIN_RE}') AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
    iso_ts = (
        f"(regexp_full_match({v}, '{_TS_ISO_RE}') "
        f"AND try_strptime(replace({v}, 'Z', ''), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)"
    )
    return f"""
  count({v}) AS {c}__n,
  {every(f"regexp_full_match({v}, '{_INT_RE}') AND TRY_CAST({v} AS INTEGER) IS NOT NULL")} AS {c}__int,
  {every(f"regexp_full_match({v}, '{_INT_RE}') AND TRY_CAST({v} AS BIGINT) IS NOT NULL")} AS {c}__bigint,
  {every(f"regexp_full_match({v}, '{DECIMAL_RE}') AND isfinite(TRY_CAST({v} AS DOUBLE))")} AS {c}__double,
  {every(f"lower({v}) IN ('true', 'false')")} AS {c}__boolean,
  {every(f"{plain_ts} OR {iso_ts}")} AS {c}__timestamp"""


APPLICATIONS_SCHEMA_INFERENCE_SQL = (
    "WITH v AS (SELECT "
    + ", ".join(f"CASE WHEN {c} <> '' THEN {c} END AS v_{c}" for c in _PROFILE_COLUMNS)
    + " FROM loan_applications),\nf AS (SELECT "
    + ",".join(_inference_flags(c) for c in _PROFILE_COLUMNS)
    + "\nFROM v)\n"
    + "\nUNION ALL\n".join(
        f"""SELECT CAST({i} AS INTEGER) AS column_position, '{c}' AS column_name,
  CASE WHEN {c}__n = 0 THEN 'string' WHEN {c}__int THEN 'int' WHEN {c}__bigint THEN 'bigint'
       WHEN {c}__double THEN 'double' WHEN {c}__boolean THEN 'boolean' WHEN {c}__timestamp THEN 'timestamp'
       ELSE 'string' END AS inferred_type
FROM f"""
        for i, c in enumerate(_PROFILE_COLUMNS, start=1)
    )
)

APPLICATIONS_BATCH_ETL_SQL = f"""
WITH {TYPED_APPLICATIONS}
SELECT application_id, event_time, customer_id, region_code, product_type, requested_amount, term_months,
  credit_score, risk_level, decision_status, approved_amount, channel, employee_review_flag, processing_time_sec,
  event_ts, is_approved, is_manual_review, is_rejected
FROM typed
"""

REPEAT_APPLICANTS_30D_SQL = f"""
WITH {TYPED_APPLICATIONS},
t AS (SELECT * FROM typed WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT DISTINCT customer_id, event_ts FROM t),
p AS (SELECT customer_id, event_ts, lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) AS prev FROM d)
SELECT t.customer_id, t.application_id, t.event_ts, p.prev AS previous_event_ts,
  CAST(epoch(t.event_ts) - epoch(p.prev) AS BIGINT) AS gap_sec
FROM t JOIN p ON t.customer_id = p.customer_id AND t.event_ts = p.event_ts
WHERE p.prev IS NOT NULL AND epoch(t.event_ts) - epoch(p.prev) <= 2592000
"""


def _code(c: str, case: str = "lower") -> str:
    return f"nullif({case}(trim({c})), '')"


APPLICATIONS_CURATED_LAYER_SQL = f"""WITH {TYPED_APPLICATIONS.strip()},
lines AS (
  SELECT {_code('application_id')} AS application_id, event_ts, {_code('customer_id')} AS customer_id,
    {_code('region_code', 'upper')} AS region_code, {_code('product_type')} AS product_type, requested_amount, term_months,
    credit_score, {_code('risk_level')} AS risk_level, {_code('decision_status')} AS decision_status, approved_amount,
    {_code('channel')} AS channel, employee_review_flag, processing_time_sec
  FROM typed
)
SELECT DISTINCT * FROM lines
WHERE application_id IS NOT NULL AND customer_id IS NOT NULL
  AND coalesce(requested_amount >= 0, true) AND coalesce(approved_amount >= 0, true)
  AND coalesce(credit_score BETWEEN 300 AND 850, true)
  AND coalesce(region_code IN ('DE-NW', 'DE-SN', 'FR-ARA', 'ES-CT', 'IT-LOM', 'PL-MA', 'NL-ZH', 'AT-9'), true)
  AND coalesce(product_type IN ('cash_loan', 'credit_card', 'mortgage', 'car_loan', 'business_loan'), true)
  AND coalesce(risk_level IN ('low', 'medium', 'high'), true)
  AND coalesce(decision_status IN ('approved', 'rejected', 'manual_review'), true)
  AND coalesce(channel IN ('mobile', 'web', 'branch', 'call_center', 'partner'), true)
"""

APPLICATIONS_MARTS_STACKED_SQL = f"""
SELECT grouping_id, region_code, product_type, risk_level, channel, decision_status, applications_count, total_requested_amount,
  total_approved_amount, avg_requested_amount, avg_approved_amount, avg_credit_score, avg_processing_time_sec,
  approval_rate_percent, manual_review_rate_percent, rejection_rate_percent
FROM (
  SELECT 1 AS grouping_id, * FROM ({DM_REGION_SQL})
  UNION ALL BY NAME SELECT 2 AS grouping_id, * FROM ({DM_PRODUCT_RISK_SQL})
  UNION ALL BY NAME SELECT 3 AS grouping_id, * FROM ({DM_DECISION_CHANNEL_SQL})
)
"""

APPLICANT_WEEKLY_COHORTS_SQL = f"""
WITH {TYPED_APPLICATIONS},
weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM typed WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL),
firsts AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active_customers,
  {r2('100.0 * count(*) / cohort_size')} AS active_rate_percent
FROM weeks JOIN firsts USING (customer_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

CREDIT_SCORE_POPULATION_SHIFT_SQL = f"""
WITH {TYPED_APPLICATIONS},
s AS (
  SELECT coalesce('=' || product_type, '') AS product, product_type, CAST(date_trunc('week', event_ts) AS DATE) AS week_start, credit_score // 50 AS band
  FROM typed WHERE event_ts IS NOT NULL AND credit_score BETWEEN 300 AND 850
),
weeks AS (SELECT product, product_type, week_start, count(*) AS n FROM s GROUP BY ALL),
grid AS (SELECT * FROM weeks, (SELECT unnest(range(6, 18)) AS band)),
shares AS (
  SELECT g.product, g.product_type, g.week_start, g.n, g.band, CASE WHEN count(s.band) = 0 THEN 0.0001 ELSE count(s.band) / g.n END AS share
  FROM grid g LEFT JOIN s ON s.product = g.product AND s.week_start = g.week_start AND s.band = g.band
  GROUP BY g.product, g.product_type, g.week_start, g.n, g.band
),
firsts AS (SELECT product, min(week_start) AS week_start FROM weeks GROUP BY product)
SELECT p.product_type, p.week_start, p.n AS scores_count, sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p JOIN firsts f ON f.product = p.product JOIN shares q ON q.product = p.product AND q.week_start = f.week_start AND q.band = p.band
WHERE p.week_start > f.week_start GROUP BY p.product, p.product_type, p.week_start, p.n
"""
