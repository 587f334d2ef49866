"""Top-n lists: global and within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows by ``order``; planned as a partial top-n per task and
    one small merge (TakeOrderedAndProject), never a full sort."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Rows numbered 1..n within each group of ``by``.

    The filter on row_number lets Spark keep only the first n rows per group
    in every task before the shuffle (WindowGroupLimit), so a group holding
    most of the rows never travels whole to one task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
