"""Jobs over raw trip files: cleaning, quarantine, checks and end-to-end reports.

All of them start from :func:`farebox.sources.scan_parquet`, which records
each row's file and row index; rules that speak of "the first row" use that
order, so results do not depend on how files are split into tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import (
    clean_trips_by_position,
    cleaning_counts,
    fare_ok,
    interval_ok,
    keep_first_by_position,
    rejected_rows,
)
from farebox.operators.profiling import null_counts, preview_rows, profile_numeric, table_shape
from farebox.operators.relational import top_k
from farebox.plans import RAW_TABLE, read_stored, table_path
from farebox.plans.reports import hourly_fare_tip, hourly_fare_tip_by_month, payment_type_breakdown, top_pickup_zones
from farebox.schema import RAW_KEY, RAW_SCHEMA, STORED_SCHEMA
from farebox.sources.files import (
    data_columns,
    merge_scans,
    raw_schema_report,
    require_raw_columns,
    scan_by_schema,
    with_row_position,
)
from farebox.sources.tables import publish_atomic, read_table

RAW_PROFILE_COLUMNS = ["VendorID", "passenger_count", "payment_type", "PULocationID", "DOLocationID"]
REJECT_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
]


def read_raw(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw trip files with their own schemas plus file position columns."""
    return merge_scans(scan_by_schema(spark, paths), RAW_SCHEMA)


def read_loadable(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """:func:`read_raw`, failing before any data is read if a file lacks a required column."""
    scans = scan_by_schema(spark, paths)
    for scan in scans:
        require_raw_columns(scan.schema, (scan.inputFiles() or ["raw trip input"])[0])
    return merge_scans(scans, RAW_SCHEMA)


def cleaned_from_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Clean the raw files, failing at once on an unusable schema.

    An unusable payment type fails whatever is computed from the result.
    """
    return clean_trips_by_position(with_row_position(read_loadable(spark, paths)))


def dedup_raw(raw: DataFrame) -> DataFrame:
    """First raw row per (VendorID, pickup) in file order, all raw columns unchanged."""
    cols = data_columns(raw)
    return keep_first_by_position(with_row_position(raw)).select(cols)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaning drops, with their position and first failed rule."""
    pos = with_row_position(raw)
    return rejected_rows(pos).select("row_position", "reject_reason", *REJECT_COLUMNS)


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys with two or more raw rows: row count, distinct whole rows, first position.

    Two plain aggregates, both combined map-side: rows are first counted per
    whole row (all raw columns; NULL equals NULL and Spark normalises NaN in
    grouping keys, so NaN equals NaN), then the whole-row groups are counted
    per key.  A key with many copies is spread over its distinct rows before
    the second step.
    """
    cols = data_columns(raw)
    pos = with_row_position(raw)
    rows = pos.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.min("row_position").alias("_first"))
    g = rows.groupBy(*RAW_KEY).agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.min("_first").alias("first_position"),
    )
    return g.filter(F.col("row_count") >= 2).select(
        "VendorID", "tpep_pickup_datetime", "row_count", "distinct_rows", "first_position"
    )


def pickup_month_counts(raw: DataFrame) -> DataFrame:
    """Raw rows and kept rows per pickup month (first day); NULL pickups one group.

    All rows of a key share its pickup time and so its month: per key, the
    row count and whether the key's first row survives are aggregated
    map-side, then rolled up to months.
    """
    pos = with_row_position(raw)
    ok = (fare_ok() & interval_ok()).cast("int")
    per_key = pos.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by(ok, F.col("row_position")).alias("_kept")
    )
    return per_key.groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("pickup_month")).agg(
        F.sum("_rows").cast("long").alias("raw_rows"), F.sum("_kept").cast("long").alias("clean_rows")
    )


def approx_distinct_keys(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: exact raw rows, HyperLogLog++ estimate of distinct keys.

    The relative standard deviation ``rsd`` of 1% keeps estimates well
    inside a 5% error band; the sketch is a fixed few kilobytes per group.
    """
    key = F.struct(F.col("VendorID"), F.col("tpep_pickup_datetime"))
    return raw.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.approx_count_distinct(key, rsd).alias("distinct_keys")
    )


def approx_top_pickup_zones(raw: DataFrame, k: int = 10, counters: int = 2000) -> DataFrame:
    """Approximate ten busiest pickup zones over all raw rows, in one pass.

    Spark's ``approx_top_k`` keeps at least ``counters`` zones (NULL is one);
    counts are exact up to so many distinct values.
    """
    found = raw.select(F.expr(f"inline(approx_top_k(PULocationID, {counters}, {counters}))"))
    est = found.select(F.col("item").alias("PULocationID"), F.col("count").alias("estimated_count"))
    return top_k(est, "estimated_count", ["PULocationID"], k)


def flag_class(c: str = "store_and_fwd_flag"):
    """Class of a raw store-and-forward flag: Y, N, padded, lower_case, empty, corrupt or missing."""
    v = F.col(c)
    t = F.trim(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(v.isin("Y", "N"), v)
        .when(t == "", F.lit("empty"))
        .when(t.isin("Y", "N"), F.lit("padded"))
        .when(F.upper(t).isin("Y", "N"), F.lit("lower_case"))
        .otherwise(F.lit("corrupt"))
    )


def store_and_fwd_flag_quality(raw: DataFrame) -> DataFrame:
    """Raw rows per flag class, the value each class reads as, and the longest raw value.

    ``reads_as`` is the flag after trimming and upper-casing when that gives
    Y or N, else NULL -- what a cleaning of this column would keep.
    """
    t = F.upper(F.trim(F.col("store_and_fwd_flag")))
    reads_as = F.when(t.isin("Y", "N"), t)
    return (
        raw.groupBy(flag_class().alias("flag_class"), reads_as.alias("reads_as"))
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.max(F.length("store_and_fwd_flag")).alias("max_length"))
        .orderBy(F.desc("raw_rows"), "flag_class", F.asc_nulls_last("reads_as"))
    )


# --- entry points: (spark, data_dir) -> DataFrame ------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, RAW_TABLE))


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_from_files(spark, table_path(data_dir, RAW_TABLE))


def dedup_raw_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_raw(_raw(spark, data_dir))


def cleaning_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_counts(with_row_position(_raw(spark, data_dir)))


QUARANTINE_TABLE = "yellow_trips_rejected"


def rejected_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quarantine of the raw month beside the clean table and read it back."""
    publish_atomic(quarantine(_raw(spark, data_dir)), QUARANTINE_TABLE)
    return read_table(spark, QUARANTINE_TABLE)


def duplicate_trip_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(_raw(spark, data_dir))


def pickup_month_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_month_counts(_raw(spark, data_dir))


def store_and_fwd_flag_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_and_fwd_flag_quality(_raw(spark, data_dir))


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_shape(_raw(spark, data_dir))


def profile_raw_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_numeric(_raw(spark, data_dir), RAW_PROFILE_COLUMNS, exact=True)


def preview_raw_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    cols = data_columns(raw)
    return preview_rows(with_row_position(raw)).select("row_position", *cols)


def raw_null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(_raw(spark, data_dir))


def validate_raw_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_schema_report(spark, *(scan.schema for scan in scan_by_schema(spark, table_path(data_dir, RAW_TABLE))))


def approx_distinct_trip_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_keys(_raw(spark, data_dir))


def approx_top_pickup_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_pickup_zones(_raw(spark, data_dir))


def top_pickup_zones_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zones(clean_trips_job(spark, data_dir))


def hourly_fare_tip_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_fare_tip(clean_trips_job(spark, data_dir))


def payment_type_breakdown_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_breakdown(clean_trips_job(spark, data_dir))


def hourly_fare_tip_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored month plus the newly cleaned raw month, split by pickup month."""
    stored = read_stored(spark, data_dir).select([F.col(f.name).cast(f.dataType) for f in STORED_SCHEMA.fields])
    both = stored.unionByName(clean_trips_job(spark, data_dir))
    return hourly_fare_tip_by_month(both)


STORE_AND_FWD_FLAG_QUALITY_SQL = """
WITH f AS (
  SELECT store_and_fwd_flag AS v, upper(trim(store_and_fwd_flag)) AS t FROM yellow_trip_raw
)
SELECT CASE WHEN v IS NULL THEN 'missing' WHEN v IN ('Y', 'N') THEN v WHEN trim(v) = '' THEN 'empty'
            WHEN trim(v) IN ('Y', 'N') THEN 'padded' WHEN t IN ('Y', 'N') THEN 'lower_case' ELSE 'corrupt' END AS flag_class,
       CASE WHEN t IN ('Y', 'N') THEN t END AS reads_as,
       count(*) AS raw_rows, CAST(max(length(v)) AS INTEGER) AS max_length
FROM f
GROUP BY 1, 2
ORDER BY raw_rows DESC, flag_class, reads_as NULLS LAST
"""
