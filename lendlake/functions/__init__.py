"""Column-level functions: typing rules for raw text and the domain's business rules."""

from lendlake.functions.parsing import (
    parse_decimal,
    parse_flag,
    parse_iso_timestamp,
    parse_iso_z_timestamp,
    parse_plain_timestamp,
    parse_truncated_int,
    parse_uint32,
    whole_seconds_between,
)
from lendlake.functions.rules import (
    approved_amount_rule,
    call_response_rule,
    decision_flag,
    person_digits,
    person_number,
    risk_band,
    rounded_percent,
    score_out_of_range,
)

__all__ = [
    "approved_amount_rule",
    "call_response_rule",
    "decision_flag",
    "parse_decimal",
    "parse_flag",
    "parse_iso_timestamp",
    "parse_iso_z_timestamp",
    "parse_plain_timestamp",
    "parse_truncated_int",
    "parse_uint32",
    "person_digits",
    "person_number",
    "risk_band",
    "rounded_percent",
    "score_out_of_range",
    "whole_seconds_between",
]
