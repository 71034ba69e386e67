"""Loading a raw month into the stored trips table.

``ingest_trips`` is the whole load: read the raw files, check their schema
before anything is written, clean them, and publish the result so readers
see either the previous table or the new one whole
(:func:`farebox.sources.tables.publish_atomic`).  Raw and cleaned row counts
are observed during the single write job, not by extra passes.

Run it from the command line::

    spark-submit farebox/plans/load.py --raw /landing/2026-01/ --table yellow_trips

The process exits with status 1 on any error.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel

from farebox.operators.cleaning import clean_trips_by_position, label_first_rows, reject_reason, to_stored_columns
from farebox.plans import RAW_TABLE, STORED_TABLE, table_path
from farebox.plans.raw import QUARANTINE_TABLE, REJECT_COLUMNS, read_loadable
from farebox.schema import STORED_SCHEMA
from farebox.sources.files import with_row_position
from farebox.sources.jdbc import write_jdbc_replace
from farebox.sources.tables import append_atomic, publish_atomic, publish_existing, publish_together, read_table

log = logging.getLogger("farebox.load")


@dataclass
class LoadResult:
    table: str
    part: str
    raw_rows: int
    clean_rows: int
    quarantine_part: str | None = None


def load_cleaned(spark: SparkSession, raw_paths: str | Iterable[str]) -> tuple[DataFrame, Observation, Observation]:
    """Cleaned rows of the raw files, with observations counting raw and cleaned rows.

    Fails before reading any data when a required raw column is missing or
    mistyped.
    """
    raw = read_loadable(spark, raw_paths)
    seen_raw = Observation("raw_rows")
    seen_clean = Observation("clean_rows")
    raw = with_row_position(raw).observe(seen_raw, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_trips_by_position(raw).observe(seen_clean, F.count(F.lit(1)).alias("rows"))
    return cleaned, seen_raw, seen_clean


def ingest_trips(
    spark: SparkSession,
    raw_paths: str | Iterable[str],
    table: str,
    quarantine_table: str | None = None,
) -> LoadResult:
    """Replace ``table`` with the cleaned raw files, all or nothing.

    With ``quarantine_table``, the rows the cleaning drops are published
    together with it, each with its position and the first rule it failed.  Both
    outputs then come from one labelling of the raw rows (first-of-key found
    by a map-side aggregate and joined back on the row position), so the raw
    month is shuffled once for both tables.
    """
    if not quarantine_table:
        cleaned, seen_raw, seen_clean = load_cleaned(spark, raw_paths)
        part = publish_atomic(cleaned, table, STORED_SCHEMA)
        result = LoadResult(table, part, seen_raw.get["rows"], seen_clean.get["rows"])
        log.info("loaded %s: %d raw rows, %d cleaned rows", table, result.raw_rows, result.clean_rows)
        return result

    raw = with_row_position(read_loadable(spark, raw_paths)).select("row_position", *REJECT_COLUMNS)
    labelled = label_first_rows(raw).withColumn("reject_reason", reject_reason(F.col("_is_first")))
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seen_clean = Observation("clean_rows")
        kept = to_stored_columns(labelled.filter(F.col("reject_reason").isNull()))
        seen_rejected = Observation("rejected_rows")
        rejects = labelled.filter(F.col("reject_reason").isNotNull()).select("row_position", "reject_reason", *REJECT_COLUMNS)
        rows = F.count(F.lit(1)).alias("rows")
        part, q_part = publish_together(
            [(kept.observe(seen_clean, rows), table, STORED_SCHEMA), (rejects.observe(seen_rejected, rows), quarantine_table, None)]
        )
    finally:
        labelled.unpersist()
    clean_rows = seen_clean.get["rows"]
    result = LoadResult(table, part, clean_rows + seen_rejected.get["rows"], clean_rows, q_part)
    log.info("loaded %s: %d raw rows, %d cleaned rows", table, result.raw_rows, result.clean_rows)
    return result


def append_trips(spark: SparkSession, raw_paths: str | Iterable[str], table: str) -> LoadResult:
    """Append the cleaned raw files to ``table`` by position, all or nothing.

    Existing rows are not rewritten and nothing is deduplicated against
    them.
    """
    cleaned, seen_raw, seen_clean = load_cleaned(spark, raw_paths)
    part = append_atomic(cleaned, table, STORED_SCHEMA)
    return LoadResult(table, part, seen_raw.get["rows"], seen_clean.get["rows"])


def ingest_trips_jdbc(
    spark: SparkSession,
    raw_paths: str | Iterable[str],
    url: str,
    user: str,
    password: str,
    table: str = "yellow_trips",
    driver: str | None = None,
) -> LoadResult:
    """Load the cleaned raw files into a database table, replacing it in one transaction.

    The raw schema is checked before any connection is opened.  Rows are
    written in parallel to a staging table with the declared column types
    (INTEGER, TIMESTAMP without time zone, DOUBLE PRECISION); the target is
    swapped in by one transaction, so a failure anywhere leaves the previous
    table and its rows intact.  Credentials are arguments only.
    """
    cleaned, seen_raw, seen_clean = load_cleaned(spark, raw_paths)
    write_jdbc_replace(cleaned, url, table, user, password, driver)
    return LoadResult(table, table, seen_raw.get["rows"], seen_clean.get["rows"])


# --- entry points: (spark, data_dir) -> DataFrame ------------------------------------

LOAD_TABLE = "yellow_trips"
HISTORY_TABLE = "yellow_trips_history"


def ingest_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw month of ``data_dir`` into ``yellow_trips`` and read it back."""
    ingest_trips(spark, table_path(data_dir, RAW_TABLE), LOAD_TABLE, quarantine_table=QUARANTINE_TABLE)
    return read_table(spark, LOAD_TABLE)


def append_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of ``data_dir`` plus the newly cleaned raw month, read back."""
    publish_existing(spark, table_path(data_dir, STORED_TABLE), HISTORY_TABLE, STORED_SCHEMA)
    append_trips(spark, table_path(data_dir, RAW_TABLE), HISTORY_TABLE)
    return read_table(spark, HISTORY_TABLE)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Load raw trip Parquet files into the stored trips table.")
    parser.add_argument("--raw", nargs="+", required=True, help="raw trip Parquet files or folders")
    parser.add_argument("--table", default=LOAD_TABLE, help="published table name")
    parser.add_argument("--quarantine", default=None, help="table for the rows the cleaning drops")
    parser.add_argument("--append", action="store_true", help="append instead of replacing")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(message)s")
    spark = SparkSession.builder.appName("farebox-load").getOrCreate()
    try:
        if args.append:
            result = append_trips(spark, args.raw, args.table)
        else:
            result = ingest_trips(spark, args.raw, args.table, args.quarantine)
        log.info("raw rows %d, cleaned rows %d, part %s", result.raw_rows, result.clean_rows, result.part)
        return 0
    except Exception:
        log.exception("load failed; the previous table is unchanged")
        return 1


if __name__ == "__main__":
    sys.exit(main())
