"""Publishing is all or nothing; appends keep existing rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.plans import raw
from farebox.plans.load import append_trips, ingest_trips
from farebox.schema import STORED_SCHEMA
from farebox.sources.tables import publish_atomic, publish_existing, read_table


def raw_path(d):
    return os.path.join(d, "yellow_trip_raw.parquet")


def test_load_twice_equals_once_and_failure_keeps_old(spark, sf001):
    table = "t_load_once"
    first = ingest_trips(spark, raw_path(sf001), table)
    assert first.clean_rows == read_table(spark, table).count() == raw.clean_trips_job(spark, sf001).count()
    assert first.raw_rows == pq.read_metadata(raw_path(sf001)).num_rows
    ingest_trips(spark, raw_path(sf001), table)
    assert read_table(spark, table).exceptAll(raw.clean_trips_job(spark, sf001)).count() == 0
    assert read_table(spark, table).count() == first.clean_rows

    failing = raw.clean_trips_job(spark, sf001).repartition(3).withColumn(
        "fare_amount", F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("fare_amount"))
    )
    with pytest.raises(Exception):
        publish_atomic(failing, table, STORED_SCHEMA)
    assert read_table(spark, table).count() == first.clean_rows


def test_missing_column_fails_before_writing(spark, sf001, scratch_dir):
    t = pq.read_table(raw_path(sf001)).drop(["payment_type"])
    path = os.path.join(scratch_dir, "bad.parquet")
    pq.write_table(t, path)
    table = "t_load_missing"
    ingest_trips(spark, raw_path(sf001), table)
    before = read_table(spark, table).count()
    with pytest.raises(ValueError, match="payment_type"):
        ingest_trips(spark, path, table)
    assert read_table(spark, table).count() == before


def test_append_keeps_existing_rows(spark, sf001):
    table = "t_append"
    publish_existing(spark, os.path.join(sf001, "stored_trips.parquet"), table, STORED_SCHEMA)
    before = read_table(spark, table).count()
    result = append_trips(spark, raw_path(sf001), table)
    after = read_table(spark, table)
    assert after.count() == before + result.clean_rows
    stored = spark.read.parquet(os.path.join(sf001, "stored_trips.parquet"))
    assert stored.exceptAll(after).count() == 0


def test_load_with_quarantine_splits_every_raw_row(spark, sf001):
    result = ingest_trips(spark, raw_path(sf001), "t_load_q", quarantine_table="t_load_q_rejected")
    table = read_table(spark, "t_load_q")
    rejected = read_table(spark, "t_load_q_rejected")
    clean = raw.clean_trips_job(spark, sf001)
    assert table.exceptAll(clean).count() == 0 and clean.exceptAll(table).count() == 0
    want = raw.rejected_trips_job(spark, sf001)
    assert rejected.exceptAll(want).count() == 0 and want.exceptAll(rejected).count() == 0
    assert result.raw_rows == pq.read_metadata(raw_path(sf001)).num_rows
    assert result.clean_rows + rejected.count() == result.raw_rows


def test_command_line_load_reports_failure_with_status(spark, sf001, scratch_dir):
    from farebox.plans.load import main

    assert main(["--raw", raw_path(sf001), "--table", "t_cli"]) == 0
    before = read_table(spark, "t_cli").count()
    bad = os.path.join(scratch_dir, "bad.parquet")
    pq.write_table(pq.read_table(raw_path(sf001)).drop(["fare_amount"]), bad)
    assert main(["--raw", bad, "--table", "t_cli"]) == 1
    assert read_table(spark, "t_cli").count() == before
