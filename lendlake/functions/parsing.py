"""Typing rules for raw text columns, as Spark Column expressions.

Raw files arrive as text.  These helpers turn one text column into a typed
value and yield NULL, never an error, when the text does not fit, so a bad
line can never fail a job.  Each is a pure built-in expression and stays
inside whole-stage code generation.

Text is checked against a pattern before any cast, and range checks are
made on the typed value, so a cast only ever sees text it can convert: a
cast that fails costs an exception per value, which dominates the run time
of a column full of words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.  Thousands separators and words fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole decimal number without sign.
UNSIGNED_PATTERN = r"^[0-9]+\z"
# Timestamp layouts checked character by character before parsing, so the
# parser never sees trailing text, single-digit fields or other layouts.
PLAIN_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_Z_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"

PLAIN_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_Z_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Words read as a yes/no flag (compared after trimming, ignoring case).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

UINT32_MAX = 4294967295


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


INT_MIN = -2147483648
INT_MAX = 2147483647
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Whole numbers with at most 10 and 19 significant digits (leading zeros
# allowed): every int, and every bigint, fits these; range checks follow.
WHOLE_10_PATTERN = r"^[+-]?0*[0-9]{1,10}\z"
WHOLE_19_PATTERN = r"^[+-]?0*[0-9]{1,19}\z"
UNSIGNED_10_PATTERN = r"^0*[0-9]{1,10}\z"

# Each helper evaluates its pattern once per value; only cheap casts of the
# already matched text are repeated.


def parse_decimal(c: str | Column) -> Column:
    """Double value of text holding a finite decimal number, ignoring surrounding spaces."""
    text = F.trim(_col(c))
    number = text.cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN), F.when(F.abs(number) < F.lit(float("inf")), number))


def parse_truncated_int(c: str | Column) -> Column:
    """Integer part (toward zero) of a decimal number; NULL outside the int range."""
    text = F.trim(_col(c))
    number = text.cast("double")
    in_range = (number > F.lit(INT_MIN - 1.0)) & (number < F.lit(INT_MAX + 1.0))
    return F.when(text.rlike(DECIMAL_PATTERN), F.when(in_range, number.cast("int")))


def parse_whole_number(c: str | Column) -> Column:
    """bigint of text that is an optionally signed whole number within the 64-bit range; else NULL."""
    text = _col(c)
    number = text.cast("decimal(20,0)")
    return F.when(
        text.rlike(WHOLE_19_PATTERN),
        F.when(number.between(F.lit(LONG_MIN), F.lit(LONG_MAX)), number.cast("bigint")),
    )


def parse_flag(c: str | Column) -> Column:
    """Boolean from yes/no words, ignoring case and surrounding spaces; NULL otherwise."""
    word = F.lower(F.trim(_col(c)))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def parse_plain_timestamp(c: str | Column) -> Column:
    """Timestamp of text laid out exactly as ``yyyy-MM-dd HH:mm:ss`` (session time zone, UTC)."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_TIMESTAMP_PATTERN), F.try_to_timestamp(text, F.lit(PLAIN_TIMESTAMP_FORMAT)))


def parse_iso_z_timestamp(c: str | Column) -> Column:
    """Timestamp of text laid out exactly as ``yyyy-MM-ddTHH:mm:ssZ``."""
    text = _col(c)
    return F.when(text.rlike(ISO_Z_TIMESTAMP_PATTERN), F.try_to_timestamp(text, F.lit(ISO_Z_TIMESTAMP_FORMAT)))


def parse_iso_timestamp(c: str | Column) -> Column:
    """Timestamp of ``yyyy-MM-ddTHH:mm:ss`` with an optional trailing ``Z``."""
    text = _col(c)
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.try_to_timestamp(F.regexp_replace(text, r"Z\z", ""), F.lit(ISO_TIMESTAMP_FORMAT)),
    )


def parse_uint32(c: str | Column) -> Column:
    """Unsigned 32-bit value of a whole decimal number as bigint; NULL when it does not fit."""
    text = _col(c)
    number = text.cast("bigint")
    return F.when(text.rlike(UNSIGNED_10_PATTERN), F.when(number <= F.lit(UINT32_MAX), number))


def is_blank(c: str | Column) -> Column:
    """True for text that is empty or only spaces."""
    return F.trim(_col(c)) == F.lit("")


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in whole seconds, fractions dropped toward zero."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (micros / F.lit(1_000_000)).try_cast("bigint")
