"""Day-over-week trend label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trend_label(current: Column, previous: Column) -> Column:
    """Percent change of a day's count against the mean of the previous 7 days.

    The baseline is ``previous / 7`` (the divisor stays 7 with short history),
    or 1 when ``previous`` is 0.  The label is ``Stable`` only for an exact
    zero; otherwise the sign is chosen before rounding, and the magnitude is
    rounded half to even (``rint``), giving ``+0%`` and ``-0%`` as well.
    """
    base = F.when(previous > 0, previous.cast("double") / F.lit(7.0)).otherwise(F.lit(1.0))
    pct = (current.cast("double") - base) / base * F.lit(100.0)
    magnitude = F.rint(F.abs(pct)).cast("bigint").cast("string")
    return (
        F.when(pct == 0, F.lit("Stable"))
        .when(pct > 0, F.concat(F.lit("+"), magnitude, F.lit("%")))
        .otherwise(F.concat(F.lit("-"), magnitude, F.lit("%")))
    )
