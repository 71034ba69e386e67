"""Helpers that spell the reports' exact rounding rule in DuckDB SQL.

Each report's SQL statement (a constant beside the report) is run by the
tests on DuckDB over the same Parquet tables.  DuckDB's ``avg`` of a decimal
is a double, so the exact rule -- decimal mean rounded half away from zero --
is written out in integer arithmetic on millionths.
"""

from __future__ import annotations


def duck_value(x: str) -> str:
    """A measure as DECIMAL(18,6), NaN as NULL."""
    return f"CAST(CASE WHEN isnan({x}) THEN NULL ELSE {x} END AS DECIMAL(18,6))"


def duck_rounded_mean(x: str, scale: int = 2) -> str:
    """Exact decimal mean of ``x`` rounded half away from zero, as DOUBLE."""
    v = duck_value(x)
    s = f"CAST(sum({v}) * 1000000 AS HUGEINT)"
    n = f"count({v})"
    unit = 10 ** (6 - scale)
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"CAST(sign({s}) * ((abs({s}) + {unit // 2} * {n}) // ({unit} * {n})) AS DOUBLE) / {10 ** scale} END)"
    )


def duck_rounded_sum(x: str, scale: int = 2) -> str:
    """Exact decimal sum of ``x`` rounded half away from zero, as DOUBLE."""
    return f"CAST(round(sum({duck_value(x)}), {scale}) AS DOUBLE)"


def duck_payment_label(c: str) -> str:
    return (
        f"CASE {c} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
        f"WHEN 4 THEN 'Dispute' ELSE 'Unknown' END"
    )


def duck_weekday_morning(ts: str) -> str:
    return f"(hour({ts}) >= 6 AND hour({ts}) < 10 AND dayofweek({ts}) BETWEEN 1 AND 5)"
