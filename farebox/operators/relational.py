"""Generic filters, grouped aggregates and ordered results used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import col_of, day_of_week, hour_of_day, mean_parts, with_rounded_means


def filter_hour_range(df: DataFrame, ts: str, start: int = 6, end: int = 10) -> DataFrame:
    """Keep rows whose wall-clock hour of ``ts`` lies in [start, end)."""
    h = hour_of_day(ts)
    return df.filter((h >= start) & (h < end))


def filter_weekdays(df: DataFrame, ts: str, first: int = 1, last: int = 5) -> DataFrame:
    """Keep rows whose day (Sunday 0 .. Saturday 6) lies in [first, last]."""
    return df.filter(day_of_week(ts).between(first, last))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "trip_count") -> DataFrame:
    """Rows per group; NULL is a group of its own, empty groups are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def average_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    means: dict[str, str | Column],
    count_name: str | None = None,
    scale: int = 2,
) -> DataFrame:
    """Per group: exact decimal means (rounded half away from zero) and a row count.

    ``means`` maps output names to measure columns; NULL and NaN values are
    skipped, zeros and negatives kept.  Sums and counts combine map-side.
    """
    aggs = []
    for name, c in means.items():
        aggs.extend(mean_parts(c, name))
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    return with_rounded_means(out, list(means), scale)


def top_k(df: DataFrame, by: str, tie_break: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties ascending on ``tie_break``, NULLs last.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k``
    and only those rows reach the final merge.
    """
    order = [F.desc(by)] + [F.asc_nulls_last(c) for c in tie_break]
    return df.orderBy(*order).limit(k)


def sort_ascending(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in by])


def sort_descending(df: DataFrame, by: str, tie_break: Sequence[str]) -> DataFrame:
    return df.orderBy(F.desc_nulls_first(by), *[F.asc_nulls_last(c) for c in tie_break])


def group_by_derived(df: DataFrame, key_expr: Column, name: str, aggs: Sequence[Column]) -> DataFrame:
    """Group on a computed column under its alias, so equal derived values merge."""
    return df.groupBy(col_of(key_expr).alias(name)).agg(*aggs)
