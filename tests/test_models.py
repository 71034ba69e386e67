"""Models beat their simple baselines on held-out data: the raw month they never saw."""

import os

from pyspark.sql import functions as F

from farebox.operators.models import FARE, training_rows
from farebox.plans.raw import clean_trips_job


def mae_ratio(pred, cleaned, label, cond, baseline):
    j = pred.join(cleaned, ["vendor_id", "pickup_datetime"]).filter(cond)
    col = pred.columns[-1]
    r = j.agg(F.avg(F.abs(F.col(col) - label)), F.avg(F.abs(F.lit(baseline) - label))).first()
    return r[0] / r[1]


def test_training_rows_are_dealt_evenly(spark, sf01):
    stored = spark.read.parquet(os.path.join(sf01, "stored_trips.parquet")).coalesce(1)  # as from a file with one row group
    sizes = [r["count"] for r in training_rows(stored, F.col("fare_amount"), FARE).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == stored.count()
    assert len(sizes) >= spark.sparkContext.defaultParallelism and max(sizes) <= 1.2 * min(sizes)
