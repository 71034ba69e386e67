"""Publication helpers: named parts, positional appends, refusal to shadow foreign tables."""

import os

import pytest
from pyspark.sql import functions as F

from farebox.schema import STORED_SCHEMA
from farebox.sources import bulk_insert, current_parts, publish_existing, replace_table, scan_table


def test_replace_then_insert_by_position(spark):
    a = spark.createDataFrame([(1, "x")], "id int, label string")
    part = replace_table(a, "t_src_basic")
    assert current_parts(spark, "t_src_basic") == [part]
    # columns bind by position, whatever they are called
    b = spark.createDataFrame([(2, "y")], "other int, name string")
    bulk_insert(b, "t_src_basic")
    rows = sorted(tuple(r) for r in scan_table(spark, "t_src_basic").collect())
    assert rows == [(1, "x"), (2, "y")]
    assert len(current_parts(spark, "t_src_basic")) == 2
    assert scan_table(spark, "t_src_basic").columns == ["id", "label"]


def test_refuses_to_shadow_a_table_it_did_not_publish(spark):
    spark.createDataFrame([(1,)], "id int").write.saveAsTable("t_src_foreign")
    with pytest.raises(ValueError, match="not published"):
        replace_table(spark.createDataFrame([(2,)], "id int"), "t_src_foreign")
    assert [r.id for r in spark.table("t_src_foreign").collect()] == [1]


def test_external_registration_reads_files_in_place(spark, sf001):
    path = os.path.join(sf001, "stored_trips.parquet")
    before = os.path.getmtime(path)
    publish_existing(spark, path, "t_src_external", STORED_SCHEMA)
    stored = spark.read.parquet(path)
    got = scan_table(spark, "t_src_external")
    assert got.count() == stored.count()
    assert got.exceptAll(stored).count() == 0
    # replacing the contents drops nothing on disk
    replace_table(got.filter(F.col("fare_amount") > 10), "t_src_external", STORED_SCHEMA)
    assert os.path.exists(path) and os.path.getmtime(path) == before
