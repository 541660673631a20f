"""Prorate an integer total across the subintervals of a period."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, try_divide

from flowslice.functions.clock import duration_ms
from flowslice.functions.columns import ColumnOrName, as_column, int_div
from flowslice.functions.periods import Period


def round_half_away(value: Column) -> Column:
    """Round a double to the nearest long, with ties away from zero.

    Equivalent to ``F.round``, which is several times slower because it allocates a decimal per row.
    """
    truncated = value.cast("long")
    return truncated + ((value - truncated) * 2).cast("long")


def prorate(
    total: ColumnOrName, weight: ColumnOrName, total_weight: ColumnOrName
) -> Column:
    """Compute ``total * weight / total_weight`` in doubles and round; null on division by zero.

    Shares are rounded independently, so their sum can be off by up to half a unit per share.
    """
    return round_half_away(
        try_divide(as_column(total).cast("double") * as_column(weight), total_weight)
    )


def prorate_exactly(total: ColumnOrName, subinterval: Period, period: Period) -> Column:
    """Prorate ``total`` so the shares of subintervals that partition ``period`` sum to it exactly.

    Each share is the difference between the rounded cumulative shares at the subinterval's bounds.
    """
    amount = as_column(total).cast("decimal(19,0)")
    period_ms = period.milliseconds().cast("decimal(15,0)")

    def cumulative_share(timestamp: Column) -> Column:
        elapsed_ms = duration_ms(period.start, timestamp).cast("decimal(15,0)")
        return int_div(F.abs(amount) * elapsed_ms * 2 + period_ms, period_ms * 2)

    return (
        cumulative_share(subinterval.end) - cumulative_share(subinterval.start)
    ) * signum(amount).cast("long")
