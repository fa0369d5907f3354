"""Rounding, clamping and exact aggregation helpers.

Rounded values feed later rules (overall health, severity, window summaries), so
rounding must be stable: ``r2`` rounds half to even on ``x * 100`` exactly as
NumPy's ``round`` does, and means are summed exactly (as decimals) so that the
result does not depend on how rows are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inputs are cast to this type before exact sums. Readings carry at most a few
# decimals; 24 integer digits leave room for any sum of sensor values.
EXACT_SUM_TYPE = "decimal(30,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, NumPy style (``rint(x*10^d)/10^d``)."""
    scale = float(10**digits)
    return F.rint(col(c) * scale) / scale


def r2(c: str | Column) -> Column:
    return round_even(c, 2)


def clamp(c: str | Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Limit to [lo, hi] with ``least``/``greatest``, which skip nulls.

    A null input therefore gives ``lo``, as ``min(hi, max(lo, nan))`` does in Python.
    """
    return F.least(F.lit(hi), F.greatest(F.lit(lo), col(c)))


def cap(c: str | Column, hi: float = 100.0) -> Column:
    """``min(hi, x)``; a null input gives ``hi``."""
    return F.least(F.lit(hi), col(c))


def exact_sum(c: str | Column) -> Column:
    return F.sum(col(c).cast(EXACT_SUM_TYPE))


def exact_avg(c: str | Column) -> Column:
    """Mean of non-null values, summed exactly; null when there are none. Infinite values, which no decimal holds, decide it."""
    infinite = F.sum(F.when(F.abs(col(c)) == float("inf"), col(c)))
    return F.try_divide(F.coalesce(infinite, exact_sum(c).cast("double")), F.count(col(c)).cast("double"))


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))
