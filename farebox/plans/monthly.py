"""The monthly run: load into a table that lasts, correct single months, report later.

The load and the reports are separate processes that share only a storage
place and a table's name:

    spark-submit farebox/plans/monthly.py load --raw /landing/2026-01/ --place /tables --table yellow_trips
    spark-submit farebox/plans/monthly.py refresh --raw /landing/2026-01b/ --place /tables --table yellow_trips --month 2026-01
    spark-submit farebox/plans/monthly.py report --place /tables --table yellow_trips --out /reports/2026-01

A process that fails exits with status 1 and leaves the table as it was.
"""

from __future__ import annotations

import argparse
import logging
import os
import posixpath
import subprocess
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import RAW_TABLE, read_stored, table_path
from farebox.plans.load import LOAD_TABLE, load_cleaned
from farebox.plans.reports import hourly_fare_tip, payment_type_breakdown, top_pickup_zones
from farebox.schema import STORED_SCHEMA
from farebox.session import run_folder, shared_dir
from farebox.sources.lasting import point, read_lasting, replace_lasting, table_parts, write_parts

log = logging.getLogger("farebox.monthly")

DELIVERED_MONTH = "2026-01"
DATE = "pickup_datetime"
#: What a table's name gets for the rows that a refresh sets aside.
OUTSIDE = "_outside_month"

# Settings that a process started here takes over from the session; the rest is each process's own.
_SHARED_SETTINGS = ("spark.master", "spark.checkpoint.dir", "spark.driver.memory", "spark.executor.", "spark.hadoop.", "spark.jars", "spark.sql.", "spark.ui.enabled")


def load_month(spark: SparkSession, raw_paths: str | Iterable[str], place: str, table: str = LOAD_TABLE) -> tuple[int, int]:
    """Replace the lasting table by the cleaned raw files; return the raw and the cleaned row count."""
    cleaned, seen_raw, seen_clean = load_cleaned(spark, raw_paths)
    replace_lasting(cleaned, place, table, STORED_SCHEMA, DATE)
    counts = seen_raw.get["rows"], seen_clean.get["rows"]
    log.info("loaded %s: %d raw rows, %d cleaned rows", table, *counts)
    return counts


def refresh_month(spark: SparkSession, raw_paths: str | Iterable[str], place: str, table: str = LOAD_TABLE, month: str = DELIVERED_MONTH) -> tuple[int, int]:
    """Replace one month of the lasting table by that month's cleaned rows of the raw files.

    Other months are neither read nor written.  Cleaned rows outside the month
    become the table named with ``OUTSIDE``.  Returns the raw and the cleaned row count.
    """
    cleaned, seen_raw, seen_clean = load_cleaned(spark, raw_paths)
    delivered = write_parts(cleaned, place, table, STORED_SCHEMA, DATE)
    parts = table_parts(spark, place, table)
    outside = {m: [posixpath.join("..", table, p) for p in folders] for m, folders in delivered.items() if m != month}
    point(spark, place, table, {m: p for m, p in parts.items() if m != month} | {m: p for m, p in delivered.items() if m == month})
    point(spark, place, table + OUTSIDE, outside)
    counts = seen_raw.get["rows"], seen_clean.get["rows"]
    log.info("refreshed %s of %s: %d raw rows, %d cleaned rows", month, table, *counts)
    return counts


def standing_reports(trips: DataFrame) -> DataFrame:
    """The three standing reports in one table: report, item, trip_count and the reports' averages."""
    measures = ["average_fare", "average_tips", "average_trip_distance"]

    def rows(name: str, report: DataFrame, item: str, count: str = "trip_count") -> DataFrame:
        own = [F.col(m) if m in report.columns else F.lit(None).cast("double").alias(m) for m in measures]
        return report.select(F.lit(name).alias("report"), F.col(item).cast("string").alias("item"), F.col(count).cast("long").alias("trip_count"), *own)

    parts = [
        rows("top_pickup_zones", top_pickup_zones(trips), "pu_location_id"),
        rows("hourly_fare_tip", hourly_fare_tip(trips), "pickup_hours"),
        rows("payment_type_breakdown", payment_type_breakdown(trips), "payment_type_name", "total_trips"),
    ]
    return reduce(DataFrame.unionByName, parts)


@contextmanager
def executors_released(spark: SparkSession) -> Iterator[None]:
    """Leave the session's executors to another application for a while.

    On a standalone cluster a session holds all cores unless it is told not
    to, so a second application would wait for it forever.  Cached rows are
    computed again afterwards.  Other cluster managers are left alone.
    """
    sc = spark.sparkContext
    dynamic = spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    if dynamic or not sc.master.startswith(("spark://", "local-cluster[")):
        yield
        return
    context, none = sc._jsc.sc(), sc._jvm.PythonUtils.toScalaMap(sc._jvm.java.util.HashMap())
    context.requestTotalExecutors(0, 0, none)
    context.killExecutors(context.getExecutorIds())
    try:
        yield
    finally:
        context.requestTotalExecutors(2**31 - 1, 0, none)  # as many as the cluster and spark.cores.max allow, as at the start


def in_own_process(spark: SparkSession, *args: str) -> None:
    """Run this module's command line as a process of its own, with the session's settings and its executors' place."""
    settings = [x for k, v in spark.sparkContext.getConf().getAll() if k.startswith(_SHARED_SETTINGS) for x in ("--conf", f"{k}={v}")]
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = os.environ | {"PYTHONPATH": os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))}
    for name in ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET"):
        env.pop(name, None)  # the process starts its own JVM
    with executors_released(spark):
        done = subprocess.run([sys.executable, "-m", "farebox.plans.monthly", *args, *settings], env=env, capture_output=True, text=True)
    if done.returncode:
        raise RuntimeError(f"{args[0]} failed:\n{done.stderr[-4000:]}")


def monthly_load_and_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw month in a process of its own, then report from the table it left."""
    place = posixpath.join(shared_dir(spark), "tables")
    in_own_process(spark, "load", "--raw", table_path(data_dir, RAW_TABLE), "--place", place, "--table", LOAD_TABLE)
    return standing_reports(read_lasting(spark, place, LOAD_TABLE, STORED_SCHEMA))


def refresh_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered month into a copy of the stored table, and return the table."""
    place = run_folder(spark, "refresh", "tables")
    replace_lasting(read_stored(spark, data_dir), place, LOAD_TABLE, STORED_SCHEMA, DATE)
    refresh_month(spark, table_path(data_dir, RAW_TABLE), place)
    return read_lasting(spark, place, LOAD_TABLE, STORED_SCHEMA)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Load, refresh or report a lasting table of trips.")
    parser.add_argument("step", choices=["load", "refresh", "report"])
    parser.add_argument("--raw", nargs="+", help="raw trip Parquet files or folders")
    parser.add_argument("--place", required=True, help="storage folder of the tables")
    parser.add_argument("--table", default=LOAD_TABLE)
    parser.add_argument("--month", default=DELIVERED_MONTH, help="month to refresh, such as 2026-01")
    parser.add_argument("--out", help="new folder for the reports")
    parser.add_argument("--conf", action="append", default=[], help="a Spark setting, as key=value")
    args = parser.parse_args(argv)
    if (args.out if args.step == "report" else args.raw) is None:
        parser.error("report needs --out, load and refresh need --raw")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(message)s")
    builder = SparkSession.builder.appName(f"farebox-{args.step}")
    for setting in args.conf:
        builder = builder.config(*setting.split("=", 1))
    running = SparkSession.getActiveSession()
    spark = builder.getOrCreate()
    try:
        if args.step == "load":
            load_month(spark, args.raw, args.place, args.table)
        elif args.step == "refresh":
            refresh_month(spark, args.raw, args.place, args.table, args.month)
        else:
            standing_reports(read_lasting(spark, args.place, args.table, STORED_SCHEMA)).write.parquet(args.out)
        return 0
    except Exception:
        log.exception("%s failed; the table is as it was", args.step)
        return 1
    finally:
        if running is None:
            spark.stop()  # gives its executors back before the process ends


if __name__ == "__main__":
    sys.exit(main())
