"""Top-N selection that prunes rows before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans a filtered ``row_number`` as a window group limit on both sides of the shuffle, so
    a large group is pruned in every input partition before it is shuffled to one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def top_n_overall(
    df: DataFrame, order_cols: list[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1. Only those rows reach the global window."""
    top_df = df.orderBy(*order_cols).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias(rank_col), "*"
    )
