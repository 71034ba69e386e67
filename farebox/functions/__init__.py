"""Column expressions shared by the cleaning rules and the reports.

Everything here returns a :class:`~pyspark.sql.Column` built from Spark's
built-in functions, so the expressions stay JVM-side and inside whole-stage
code generation.  No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schema import PAYMENT_LABELS, UNKNOWN_PAYMENT

__all__ = [
    "col_of",
    "nan_to_null",
    "is_missing",
    "hour_of_day",
    "day_of_week",
    "is_weekday_morning",
    "decode_labels",
    "payment_label",
    "decimal6",
    "mean_parts",
    "finish_rounded_mean",
    "with_rounded_means",
    "rounded_decimal_sum",
    "round_half_up",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes unchanged."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True for NULL and for NaN: both mean "no value" in the raw feed."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def hour_of_day(ts: str | Column) -> Column:
    """Wall-clock hour 0..23 of a TIMESTAMP_NTZ; no time-zone shift."""
    return F.hour(col_of(ts))


def hour_start(ts: str | Column) -> Column:
    """The first instant of a wall-clock hour; no zone takes part, unlike in ``date_trunc``."""
    ts = col_of(ts)
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def day_of_week(ts: str | Column) -> Column:
    """Day of week numbered Sunday 0 to Saturday 6.

    Spark's ``dayofweek`` counts Sunday as 1, so the value is shifted down.
    """
    return F.dayofweek(col_of(ts)) - 1


def is_weekday_morning(
    ts: str | Column, start_hour: int = 6, end_hour: int = 10, first_day: int = 1, last_day: int = 5
) -> Column:
    """Pickup hour in [start_hour, end_hour) on days first_day..last_day.

    Days use the Sunday-0 numbering of :func:`day_of_week`; holidays count as
    ordinary weekdays.  A NULL timestamp is never a weekday morning.
    """
    h = hour_of_day(ts)
    d = day_of_week(ts)
    cond = (h >= start_hour) & (h < end_hour) & d.between(first_day, last_day)
    return F.coalesce(cond, F.lit(False))


def decode_labels(c: str | Column, mapping: Mapping[int, str], default: str) -> Column:
    """Map codes to labels with a ``CASE`` chain; NULL and unlisted codes get ``default``."""
    c = col_of(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def payment_label(c: str | Column) -> Column:
    """Report label of a payment code: Credit card, Cash, No charge, Dispute or Unknown."""
    return decode_labels(c, PAYMENT_LABELS, UNKNOWN_PAYMENT)


def decimal6(c: str | Column) -> Column:
    """Value as DECIMAL(28,6), with NaN as NULL.

    Six places hold every cent value exactly; sums then stay exact and do
    not depend on the order partitions are combined in, unlike double sums.
    """
    return nan_to_null(c).cast("decimal(28,6)")


def mean_parts(c: str | Column, name: str) -> list[Column]:
    """Aggregate columns holding the exact sum and the count of a measure.

    Use inside ``agg`` and finish with :func:`finish_rounded_mean`.  Both
    parts are plain ``sum``/``count`` aggregates, so Spark combines them
    map-side before the shuffle.
    """
    x = decimal6(c)
    return [F.sum(x).alias(f"_{name}__sum"), F.count(x).alias(f"_{name}__n")]


def finish_rounded_mean(name: str, scale: int = 2) -> Column:
    """Exact mean from :func:`mean_parts`, rounded half away from zero.

    The sum is taken in millionths as an integer, so the rounding is done
    in integer arithmetic: ``sign(S) * ((|S| + d/2) div d)`` with
    ``d = n * 10^(6 - scale)``.  NULL when no value was counted.
    """
    s, n = f"_{name}__sum", f"_{name}__n"
    unit = 10 ** (6 - scale)
    return F.expr(
        f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) ELSE "
        f"CAST(sign({s}) * ((CAST(abs({s}) * 1000000 AS DECIMAL(38,0)) + {unit // 2} * {n}) "
        f"div ({unit} * {n})) AS DOUBLE) / {10 ** scale} END"
    ).alias(name)


def with_rounded_means(df: DataFrame, names: list[str], scale: int = 2) -> DataFrame:
    """Replace the ``mean_parts`` columns of ``names`` by their rounded means."""
    out = df
    for name in names:
        out = out.withColumn(name, finish_rounded_mean(name, scale))
    drop = [f"_{n}__sum" for n in names] + [f"_{n}__n" for n in names]
    return out.drop(*drop)


def rounded_decimal_sum(c: str | Column, scale: int = 2) -> Column:
    """Exact decimal sum of non-missing values, rounded half away from zero, as DOUBLE."""
    return F.round(F.sum(decimal6(c)), scale).cast("double")


def round_half_up(x: str | Column, scale: int = 2) -> Column:
    """Round a value half away from zero on its decimal digits, as DOUBLE.

    Rounding the double directly would act on its binary value (1.005 is
    stored just below 1.005); the decimal cast first fixes six places.
    """
    return F.round(decimal6(x), scale).cast("double")
