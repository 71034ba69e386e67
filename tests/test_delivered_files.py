"""Folders whose files differ, unusable payment types, and loads that fail midway."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.functions import finish_rounded_mean, mean_parts
from farebox.operators.graph import stationary_ranks
from farebox.operators.quantiles import exact_quantiles
from farebox.plans import load, raw, reports
from farebox.sources.tables import bulk_insert, publish_atomic, publish_together, read_table


def month(sf001) -> pa.Table:
    return pq.read_table(os.path.join(sf001, "yellow_trip_raw.parquet"))


def deliver(folder: str, *tables: pa.Table) -> str:
    """Write the tables as files of the raw month in ``folder``."""
    path = os.path.join(folder, "yellow_trip_raw.parquet")
    os.makedirs(path)
    for i, table in enumerate(tables):
        pq.write_table(table, os.path.join(path, f"part {i}.parquet"))
    return path


def test_files_that_only_spark_can_reach(spark, sf001, scratch_dir):
    trips = month(sf001)
    path = deliver(scratch_dir, trips.slice(0, 100), trips.slice(100))
    # A mount table of Hadoop's own stands for an object store.
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("fs.viewfs.mounttable.store.link./month", f"file://{path}")
    far = raw.cleaned_from_files(spark, "viewfs://store/month")
    near = raw.cleaned_from_files(spark, path)
    assert near.count() > 0 and far.exceptAll(near).count() == 0 == near.exceptAll(far).count()
    pq.write_table(trips.slice(0, 10).drop(["fare_amount"]), os.path.join(path, "part 2.parquet"))
    with pytest.raises(ValueError, match="part%202.*fare_amount"):
        raw.cleaned_from_files(spark, "viewfs://store/month")


def test_a_file_without_a_required_column_fails_by_name(spark, sf001, scratch_dir):
    trips = month(sf001)
    path = deliver(scratch_dir, trips.slice(0, 100), trips.slice(100).drop(["fare_amount"]))
    with pytest.raises(ValueError, match="part%201.*fare_amount"):
        raw.cleaned_from_files(spark, path)
    report = {r.column_name: r for r in raw.validate_raw_schema_job(spark, scratch_dir).collect()}
    assert not report["fare_amount"].present and not report["fare_amount"].usable
    assert report["trip_distance"].present and report["trip_distance"].usable


def test_files_with_other_number_types_load_together(spark, sf001, scratch_dir):
    trips = month(sf001)
    at = trips.schema.get_field_index("passenger_count")
    second = trips.slice(100)
    whole = pc.cast(pc.round(pc.if_else(pc.is_nan(second["passenger_count"]), None, second["passenger_count"])), pa.int64())
    path = deliver(scratch_dir, trips.slice(0, 100), second.set_column(at, "passenger_count", whole))
    cleaned = raw.cleaned_from_files(spark, path)
    want = raw.clean_trips_job(spark, sf001)
    drop = "passenger_count"
    assert cleaned.count() == want.count()
    assert cleaned.drop(drop).exceptAll(want.drop(drop)).count() == 0


def test_unusable_payment_type_fails_reports_that_do_not_read_it(spark, sf001, odd_dir, scratch_dir):
    for job in (raw.clean_trips_job, raw.top_pickup_zones_from_raw_job, raw.hourly_fare_tip_from_raw_job, raw.hourly_fare_tip_by_month_job):
        with pytest.raises(Exception, match="payment_type is NULL"):
            job(spark, odd_dir).collect()
    # A row that the cleaning drops may lack it.
    trips = month(sf001)
    fares, at = trips["fare_amount"], trips.schema.get_field_index("payment_type")
    lacking = pc.if_else(pc.fill_null(pc.less_equal(fares, 0), False), None, trips["payment_type"])
    deliver(scratch_dir, trips.set_column(at, "payment_type", lacking))
    assert raw.top_pickup_zones_from_raw_job(spark, scratch_dir).count() == 10


def test_failed_quarantine_leaves_both_tables(spark, sf001, monkeypatch):
    path = os.path.join(sf001, "yellow_trip_raw.parquet")
    publish_atomic(spark.range(3), "t_both")
    spark.range(1).write.saveAsTable("t_both_rejected")  # not published here, so it is refused
    with pytest.raises(ValueError, match="not published"):
        load.ingest_trips(spark, path, "t_both", quarantine_table="t_both_rejected")
    assert read_table(spark, "t_both").count() == 3
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    publish_atomic(spark.range(2), "t_both_second")
    with pytest.raises(Exception, match="stop"):
        publish_together([(spark.range(9), "t_both", None), (broken, "t_both_second", None)])
    assert (read_table(spark, "t_both").count(), read_table(spark, "t_both_second").count()) == (3, 2)


def test_inserts_round_and_store_nan_as_null(spark):
    publish_atomic(spark.createDataFrame([(1,)], "n int"), "t_round")
    bulk_insert(spark.createDataFrame([(2.5,), (float("nan"),)], "x double"), "t_round")
    assert sorted((r.n for r in read_table(spark, "t_round").collect()), key=str) == [1, 3, None]


def test_large_fares_are_averaged(spark):
    df = spark.createDataFrame([(1e12,), (3e12,)], "x double")
    assert df.agg(*mean_parts("x", "m")).select(finish_rounded_mean("m")).first()[0] == 2e12
    trips = spark.createDataFrame([(dt.datetime(2026, 1, 5, 7), 1e12, 1.0)], "pickup_datetime timestamp_ntz, fare_amount double, tip_amount double")
    assert reports.hourly_fare_tip(trips).first()["average_fare"] == 1e12


def test_quantiles_keep_the_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    for limit in (0, 100):
        got = {r.g: r.quantiles for r in exact_quantiles(df, "g", "v", [0.5], single_task_limit=limit).collect()}
        assert got == {None: [2.0], "a": [5.0]}


def test_unconverged_ranks_fail(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (1, 3, 5.0)], "src int, dst int, weight double")
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node int")
    with pytest.raises(RuntimeError, match="still change"):
        stationary_ranks(edges, nodes, tol=0.0, max_iter=2, steps_per_check=2)


def test_database_types_need_no_declaration(spark):
    jvm = spark.sparkContext._jvm
    kind = jvm.org.apache.spark.sql.types.DataType.fromDDL
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get("jdbc:postgresql://unused/none")
    assert dialect.getJDBCType(kind("double")).get().databaseTypeDefinition() == "FLOAT8"
    common = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.getCommonJDBCType
    assert common(kind("int")).get().databaseTypeDefinition() == "INTEGER"
