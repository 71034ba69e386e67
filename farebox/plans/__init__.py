"""The jobs: loads, raw-file checks and reports over stored trips.

Each report exists twice: a ``DataFrame -> DataFrame`` function for use in
larger pipelines, and a ``*_job(spark, data_dir)`` entry point that reads the
tables it needs from ``data_dir`` (one ``<table>.parquet`` per table).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE = "yellow_trip_raw"
STORED_TABLE = "stored_trips"
ZONES_TABLE = "taxi_zones"


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trips table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, STORED_TABLE))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, ZONES_TABLE))
