"""Bounded-memory summaries for tables too large for exact group-bys.

``heavy_hitters`` is a mergeable Misra-Gries summary.  Every task keeps at
most ``counters`` (key, count) pairs for its split: counts of an Arrow batch
are added, and whenever more than ``counters`` keys are held, the
``counters + 1``-th largest count is subtracted from all and the keys that
reach zero are dropped.  Each split's counts are then under the true counts
by at most ``split_rows / (counters + 1)``; adding the split summaries with
an ordinary (map-side combined) aggregate keeps every estimate within
``N / (counters + 1)`` below the true count, for any number of keys.  Only
``counters`` rows per task are shuffled, however large or skewed the input.

A first pass counts distinct keys with HyperLogLog; when they fit in the
counter budget, Spark's exact hash aggregate is used instead (bounded by the
same budget, and JVM-side).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _partition_summary(column: str, counters: int, integral: bool):
    def run(batches):
        held: dict = {}
        nulls = 0
        for pdf in batches:
            values = pdf[column]
            nulls += int(values.isna().sum())
            for key, n in values.dropna().value_counts(sort=False).items():
                key = int(key) if integral else key
                held[key] = held.get(key, 0) + int(n)
            size = len(held) + (1 if nulls else 0)
            if size > counters:
                counts = sorted(list(held.values()) + ([nulls] if nulls else []), reverse=True)
                cut = counts[counters]
                held = {k: v - cut for k, v in held.items() if v > cut}
                nulls = nulls - cut if nulls > cut else 0
        keys = list(held.keys())
        counts = list(held.values())
        if nulls:
            keys.append(None)
            counts.append(nulls)
        yield pd.DataFrame({"key": pd.Series(keys, dtype="object"), "count": pd.Series(counts, dtype="int64")})

    return run


def heavy_hitters(df: DataFrame, column: str, counters: int = 2000) -> DataFrame:
    """Estimated row count per frequent value of ``column`` (NULL is a value).

    Estimates never exceed the true count and are below it by at most
    ``rows / (counters + 1)``.  Values with a true count above that bound are
    always present.
    """
    ndv = df.agg(F.approx_count_distinct(column, 0.05)).first()[0]
    if ndv is not None and (ndv + 1) * 1.2 <= counters:
        # Few distinct keys (NULL included): an exact map-side combined count
        # is already within the memory budget, and its estimates are exact.
        return df.groupBy(column).agg(F.count(F.lit(1)).alias("estimated_count"))
    key_type = df.schema[column].dataType
    out_schema = T.StructType([T.StructField("key", key_type), T.StructField("count", T.LongType())])
    summaries = df.select(column).mapInPandas(
        _partition_summary(column, counters, isinstance(key_type, T.IntegralType)), out_schema
    )
    return summaries.groupBy("key").agg(F.sum("count").cast("long").alias("estimated_count")).withColumnRenamed(
        "key", column
    )
