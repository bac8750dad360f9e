"""Aggregation, reshaping and scaling building blocks for dashboard panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AGGREGATES = {
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "mean": F.avg,
}


def aggregate(df: DataFrame, keys: list[str], how: str, value: str, out: str = "agg_value") -> DataFrame:
    """Sum or mean of ``value`` per key group; rows with a NULL key are dropped.

    Unknown aggregate names are rejected instead of silently meaning "mean".
    """
    if how not in AGGREGATES:
        raise ValueError(f"unknown aggregate {how!r}; expected one of {sorted(AGGREGATES)}")
    kept = df.dropna(subset=keys)
    return kept.groupBy(*keys).agg(AGGREGATES[how](F.col(value)).alias(out))


def pivot_wide(df: DataFrame, index: list[str], column: str, value: str, values: list[str]) -> DataFrame:
    """Long to wide: one column per listed value; a missing cell is NULL.

    Two rows for the same cell fail the query, as ``first`` alone would hide them.
    """
    cell = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("duplicate pivot cell"))).otherwise(F.first(value))
    return df.groupBy(*index).pivot(column, values).agg(cell)


def zscore(value: Column, partition: list[str]) -> Column:
    """Population z-score within each partition; NULLs are ignored and kept; zero spread gives 0."""
    w = Window.partitionBy(*partition)
    mean = F.avg(value).over(w)
    sd = F.stddev_pop(value).over(w)
    return F.when(value.isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise(
        (value - mean) / sd
    )


def dense_position(value: Column, descending: bool = True) -> Column:
    """1 + number of rows with a strictly larger (or smaller) value; ties share a position."""
    order = value.desc() if descending else value.asc()
    return F.rank().over(Window.orderBy(order))


def sort_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Ascending output order with NULLs last (for presentation only, never below an aggregate)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in columns])
