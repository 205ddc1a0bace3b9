"""Reproducible stratified sampling of raw lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def uniform_from(seed: int, *identity: Column) -> Column:
    """A uniform draw in [0, 1) fixed by ``seed`` and the identity columns of a line."""
    h = F.xxhash64(F.lit(seed), *identity)
    return F.abs(h % F.lit(2**62)).cast("double") / F.lit(2.0**62)


def rate_column(by: str, rates: dict[str | None, float] | None, default_rate: float) -> Column:
    """Sampling rate of each line from its stratum value (a NULL key means the NULL stratum)."""
    rate = None
    for value, r in (rates or {}).items():
        hit = F.col(by).isNull() if value is None else F.col(by) == F.lit(value)
        rate = F.when(hit, F.lit(float(r))) if rate is None else rate.when(hit, F.lit(float(r)))
    return F.lit(float(default_rate)) if rate is None else rate.otherwise(F.lit(float(default_rate)))


def stratified_sample(lines: DataFrame, by: str, rates: dict[str | None, float] | None = None,
                      default_rate: float = 0.01, seed: int = 0,
                      identity: list[str] | None = None) -> DataFrame:
    """Keep each line independently with the rate of its stratum ``by``.

    With ``identity`` columns that name a line's place in its input (file
    and row position), the draw is a seeded hash of them, so the same input,
    rates and seed give the same sample on any cluster and any split of the
    files; repeated lines sit at different places and are drawn
    independently.  Without them the draw is ``rand(seed)``, reproducible
    for the same input splits.  No shuffle either way; lines are returned
    unchanged, without the identity columns.
    """
    if identity:
        draw = uniform_from(seed, *[F.col(c) for c in identity])
    else:
        draw = F.rand(seed)
    kept = lines.where(draw < rate_column(by, rates, default_rate))
    return kept.drop(*(identity or []))
