"""Trailing moving averages over rows of a per-slice time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def moving_average(
    df: DataFrame,
    slice_col: str,
    order_col: str,
    value: str,
    n: int,
    out: str = "agg_value_ma",
) -> DataFrame:
    """Mean of ``value`` over this row and the n-1 rows before it within the slice.

    The frame counts rows, not calendar days, so missing dates are skipped;
    the result is NULL while fewer than n rows exist.  The window is
    partitioned by slice, so each task holds one slice's series (one row per
    date after aggregation), never the raw request rows.
    """
    if n < 1:
        raise ValueError("window size must be at least 1")
    w = Window.partitionBy(slice_col).orderBy(order_col).rowsBetween(1 - n, 0)
    return df.withColumn(
        out,
        F.when(F.count(F.lit(1)).over(w) == n, F.avg(F.col(value)).over(w)),
    )
