"""Inspection of a table: shape, numeric profiles, missing values, previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import col_of, nan_to_null
from farebox.operators.quantiles import exact_quantiles
from farebox.sources.files import data_columns

PROFILE_QUANTILES = (0.25, 0.5, 0.75)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count`` of the data columns.

    Position columns added by the scan are not counted.  The count is a
    plain ``count(*)``; Spark answers it without reading data columns.
    """
    n_cols = len(data_columns(df))
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(n_cols).cast("int").alias("column_count")
    )


def _long_form(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    cells = F.array(
        *[F.struct(F.lit(name).alias("column_name"), v.cast("double").alias("value")) for name, v in values.items()]
    )
    return df.select(F.inline(cells))


def profile_numeric(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, one row each.

    NULL and NaN are skipped (pass a mapping of name -> column to mark more
    values as missing, e.g. a sentinel).  ``exact=True`` gives quartiles with
    linear interpolation at position ``q * (count - 1)``, computed by
    :func:`farebox.operators.quantiles.exact_quantiles` over range-partitioned
    value counts, so no task holds a whole column.  ``exact=False`` uses
    ``percentile_approx`` (rank error below ``1/accuracy``) in one pass.

    The table is unpivoted to (column_name, value) pairs and grouped by
    column name, so each column's statistics are finished in its own task.
    """
    if not isinstance(columns, Mapping):
        columns = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    else:
        columns = {k: nan_to_null(col_of(v).cast("double")) for k, v in columns.items()}
    qs = list(PROFILE_QUANTILES)
    long = _long_form(df, columns)
    aggs = [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if exact:
        stats = long.groupBy("column_name").agg(*aggs)
        quartiles = exact_quantiles(long, "column_name", "value", qs).withColumnRenamed("quantiles", "_q")
        stats = stats.join(quartiles, "column_name", "left")
    else:
        stats = long.groupBy("column_name").agg(*aggs, F.percentile_approx(F.col("value"), qs, accuracy).alias("_q"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _ord int")
    out = names.join(stats, "column_name", "left")
    return out.orderBy("_ord").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        F.col("std").cast("double").alias("std"),
        F.col("min").cast("double").alias("min"),
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
        F.col("max").cast("double").alias("max"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per data column: total rows, NULLs, and NaNs (floating columns only).

    One aggregate pass computes every count; the single result row is then
    unpivoted to one row per column.  A NaN is not a NULL.
    """
    cols = data_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"_x{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_x{i}"))
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_x{i}").alias("nan_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(cells))


def preview_rows(df: DataFrame, position: str = "row_position", n: int = 5) -> DataFrame:
    """The first ``n`` and last ``n`` rows by ``position``, each once.

    Two ``TakeOrderedAndProject`` plans: every task keeps its own ``n``
    candidates, so nothing but ``2 n`` rows per task is moved.
    """
    head = df.orderBy(F.asc(position)).limit(n)
    tail = df.orderBy(F.desc(position)).limit(n)
    return head.unionByName(tail).dropDuplicates([position]).orderBy(position)
