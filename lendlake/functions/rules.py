"""Business rules of the lending domain, as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit-score thresholds of the risk bands: low from 720, medium from 580,
# high below that.
LOW_RISK_MIN_SCORE = 720
MEDIUM_RISK_MIN_SCORE = 580

# Score range a bureau can report; values outside are data errors.
MIN_VALID_SCORE = 300
MAX_VALID_SCORE = 850

# Decision words of the loan workflow.
APPROVED = "approved"
REJECTED = "rejected"
MANUAL_REVIEW = "manual_review"

# The only call status that may carry a client response, and the response
# every other call must have.
ANSWERED = "answered"
NO_RESPONSE = "no_response"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_band(score: str | Column) -> Column:
    """Risk level implied by a credit score; NULL score gives NULL."""
    s = _col(score)
    return (
        F.when(s >= LOW_RISK_MIN_SCORE, F.lit("low"))
        .when(s >= MEDIUM_RISK_MIN_SCORE, F.lit("medium"))
        .when(s.isNotNull(), F.lit("high"))
    )


def approved_amount_rule(status: str | Column, requested: str | Column) -> Column:
    """Amount an application should carry as approved: all of it when approved, else 0."""
    return F.when(_col(status) == APPROVED, _col(requested)).otherwise(F.lit(0.0))


def call_response_rule(status: str | Column, response: str | Column) -> Column:
    """Response a call may carry: its own when answered, else ``no_response``."""
    return F.when(_col(status) == ANSWERED, _col(response)).otherwise(F.lit(NO_RESPONSE))


def decision_flag(status: str | Column, value: str) -> Column:
    """1 when the status equals ``value`` exactly, else 0 (also for NULL)."""
    return F.when(_col(status) == value, F.lit(1)).otherwise(F.lit(0))


def score_out_of_range(score: str | Column) -> Column:
    """True for a non-NULL score outside the valid range; NULL scores are not errors."""
    s = _col(score)
    return s.isNotNull() & ((s < MIN_VALID_SCORE) | (s > MAX_VALID_SCORE))


def rounded_percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator * 100 / denominator`` rounded to 2 places, halves away from zero."""
    return F.round(_col(numerator) * F.lit(100) / _col(denominator), 2)


def round2(value: str | Column) -> Column:
    """Round to 2 places, halves away from zero."""
    return F.round(_col(value), 2)


def person_digits(customer_id: str | Column, prefix: str) -> Column:
    """Digits of a person, without leading zeros, from an id of the exact form ``<prefix><digits>``; NULL otherwise."""
    return F.nullif(F.regexp_extract(_col(customer_id), "^" + prefix + "0*([0-9]+)\\z", 1), F.lit(""))


def person_number(customer_id: str | Column, prefix: str) -> Column:
    """Number of a person from an id of the exact form ``<prefix><digits>``; NULL otherwise."""
    c = _col(customer_id)
    digits = c.substr(len(prefix) + 1, 1 << 30)
    number = digits.cast("decimal(20,0)")
    return F.when(
        c.rlike("^" + prefix + "0*[0-9]{1,19}\\z"),
        F.when(number.between(F.lit(-(2**63)), F.lit(2**63 - 1)), number.cast("bigint")),
    )
