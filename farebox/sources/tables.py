"""Catalog tables that readers always see whole.

A plain ``mode("overwrite")`` deletes the old data before the new data is
complete, so a failed load leaves readers with nothing.  Here every load
writes a new, uniquely named *part* table first; only when that write has
committed is the public name, a view, repointed at the parts in one catalog
operation.  Readers of the view see either the previous parts or the new
ones, never a mix, and a stopped run leaves only an unreferenced part that a
rerun ignores (it writes a part with a new name).

The view records its parts in a table property, so an append can add a part
without rewriting or even reading the rows already stored.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import nan_to_null

PARTS_PROPERTY = "farebox.parts"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _new_part_name(name: str) -> str:
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{name}__part_{stamp}_{uuid.uuid4().hex[:8]}"


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by position and coerce each value.

    Floating NaN becomes NULL first; a floating value bound to an integer
    column is rounded half away from zero, as a database does on insert,
    instead of being truncated by a bare cast.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}")
    out = []
    for source, field in zip(df.schema.fields, schema.fields):
        c = df[source.name]
        if isinstance(source.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
            if isinstance(field.dataType, T.IntegralType):
                c = F.round(c, 0)
        out.append(c.cast(field.dataType).alias(field.name))
    return df.select(out)


def current_parts(spark: SparkSession, name: str) -> list[str]:
    """Part tables the view ``name`` currently reads; empty if it does not exist."""
    if not spark.catalog.tableExists(name):
        return []
    for row in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect():
        if row[0] == PARTS_PROPERTY:
            return [p for p in row[1].split(",") if p]
    raise ValueError(f"{name} exists but was not published by farebox; refusing to replace it")


def _write_part(df: DataFrame, part: str, fmt: str) -> None:
    spark = df.sparkSession
    try:
        df.write.format(fmt).saveAsTable(_quote(part))
    except BaseException:
        # The part was created by this call only; never leave it half written.
        spark.sql(f"DROP TABLE IF EXISTS {_quote(part)}")
        raise


def _point_view(spark: SparkSession, name: str, parts: list[str]) -> None:
    body = " UNION ALL ".join(f"SELECT * FROM {_quote(p)}" for p in parts)
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote(name)} "
        f"TBLPROPERTIES ('{PARTS_PROPERTY}' = '{','.join(parts)}') AS {body}"
    )


def publish_atomic(df: DataFrame, name: str, schema: T.StructType | None = None, fmt: str = "parquet") -> str:
    """Replace the contents behind ``name`` with ``df``, all or nothing.

    Returns the name of the part table that now holds the data.  Earlier
    parts stay in place for readers that are still running; dropping them
    is a retention decision left to the table's owner.
    """
    return publish_together([(df, name, schema)], fmt)[0]


def publish_together(tables: list[tuple[DataFrame, str, T.StructType | None]], fmt: str = "parquet") -> list[str]:
    """:func:`publish_atomic` for several (rows, name, schema) at once: all are replaced or none.

    Every part is written before the first name is repointed.  If repointing
    one fails, those before it go back to their previous parts.  Only one
    writer may publish a name at a time.
    """
    spark = tables[0][0].sparkSession
    before = {name: current_parts(spark, name) for _, name, _ in tables}  # refuses to shadow a foreign table before any write
    parts = []
    for df, name, schema in tables:
        parts.append(_new_part_name(name))
        _write_part(df if schema is None else conform_schema(df, schema), parts[-1], fmt)
    done: list[str] = []
    try:
        for (_, name, _), part in zip(tables, parts):
            _point_view(spark, name, [part])
            done.append(name)
    except BaseException:
        for name in done:
            if before[name]:
                _point_view(spark, name, before[name])
            else:
                spark.sql(f"DROP VIEW {_quote(name)}")  # made by this call
        raise
    return parts


def append_atomic(df: DataFrame, name: str, schema: T.StructType | None = None, fmt: str = "parquet") -> str:
    """Add the rows of ``df`` to ``name`` by position, all or nothing.

    Existing rows are neither rewritten nor read: the new rows go to a new
    part and the view is widened to include it.  Only one writer may append
    to a name at a time.
    """
    spark = df.sparkSession
    parts = current_parts(spark, name)
    if schema is not None:
        df = conform_schema(df, schema)
    elif parts:
        df = conform_schema(df, spark.table(_quote(parts[0])).schema)
    part = _new_part_name(name)
    _write_part(df, part, fmt)
    _point_view(spark, name, parts + [part])
    return part


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The published contents of ``name``."""
    return spark.table(_quote(name))


def publish_existing(spark: SparkSession, path: str, name: str, schema: T.StructType, fmt: str = "parquet") -> str:
    """Publish files already in place as the contents of ``name``, without copying them.

    The files become an external part: dropping it never deletes them.
    """
    current_parts(spark, name)
    part = _new_part_name(name)
    spark.catalog.createTable(part, path=path, source=fmt, schema=schema)
    _point_view(spark, name, [part])
    return part


def replace_table(df: DataFrame, target: str, schema: T.StructType | None = None) -> str:
    """Full refresh of ``target`` with ``df``; readers see old or new contents whole."""
    return publish_atomic(df, target, schema)


def bulk_insert(df: DataFrame, target: str) -> str:
    """Insert all rows of ``df`` into ``target`` by position, all or nothing."""
    return append_atomic(df, target)


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a published table by name (see :func:`farebox.sources.jdbc.read_jdbc` for databases)."""
    return read_table(spark, source)
