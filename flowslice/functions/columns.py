"""Shared column expression helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, concat, lit

ColumnOrName = Column | str

WIDE_DECIMAL_TYPE = "decimal(38,0)"


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def to_decimal(column: ColumnOrName) -> Column:
    """Cast a long to ``decimal(38,0)`` so it can be summed without overflow."""
    return as_column(column).cast(WIDE_DECIMAL_TYPE)


def decimal_sum(column: ColumnOrName) -> Column:
    """Sum longs as ``decimal(38,0)``, returning 0 for empty or all-null input."""
    return sum_or_zero(to_decimal(column))


def try_cast_long(column: ColumnOrName) -> Column:
    """Cast a decimal to long, returning null on overflow."""
    return as_column(column).try_cast("long")


def narrow_totals(rows: DataFrame) -> DataFrame:
    """Apply `try_cast_long` to every ``decimal(38,0)`` column."""
    return rows.withColumns(
        {
            name: try_cast_long(name)
            for name, dtype in rows.dtypes
            if dtype == WIDE_DECIMAL_TYPE
        }
    )


def lineage_id(parent: ColumnOrName, *indexes: ColumnOrName) -> Column:
    """Return ``parent-index-index...``, or null for a null parent (``concat_ws`` would skip it)."""
    parts = [as_column(parent)]
    for index in indexes:
        parts += [lit("-"), as_column(index).cast("string")]
    return concat(*parts)
