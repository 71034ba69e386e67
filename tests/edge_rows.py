"""A small raw-trip fixture whose cleaning and report results are worked out by hand.

The rows are made up for the tests; 2026-01-05 is a Monday.  ``row_id``
stands for the position in the file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NAN = float("nan")


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


# row_id, VendorID, pickup, dropoff, passengers, distance, fare, tip, total, payment, PU, DO
ROWS = [
    (0, 1, "2026-01-05 06:00:00", "2026-01-05 06:10:00", 1.0, 1.0, 10.00, 1.00, 11.00, 1, 100, 1),
    (1, 1, "2026-01-05 06:00:00", "2026-01-05 06:20:00", 2.0, 9.0, 99.00, 9.00, 108.00, 2, 200, 2),
    (2, 2, "2026-01-05 06:00:00", "2026-01-05 06:15:00", None, 2.0, 10.15, 1.01, 11.16, 1, 100, 3),
    (3, 1, "2026-01-05 07:00:00", "2026-01-05 07:10:00", 1.0, 1.0, -5.00, 0.00, -5.00, 4, 100, 4),
    (4, 1, "2026-01-05 07:00:00", "2026-01-05 07:10:00", 1.0, 1.0, 5.00, 0.00, 5.00, 4, 100, 4),
    (5, 1, "2026-01-05 07:01:00", "2026-01-05 07:10:00", 1.0, 1.0, 0.00, 0.00, 0.00, 3, 100, 5),
    (6, 1, "2026-01-05 07:02:00", "2026-01-05 07:10:00", 1.0, 1.0, None, 0.00, 0.00, None, 100, 6),
    (7, 1, "2026-01-05 07:03:00", "2026-01-05 07:10:00", 1.0, 1.0, NAN, 0.00, 0.00, 1, 100, 7),
    (8, 1, "2026-01-05 07:04:00", "2026-01-05 07:04:00", 1.0, 1.0, 5.00, 0.00, 5.00, 1, 100, 8),
    (9, 1, "2026-01-05 07:05:00", "2026-01-05 07:00:00", 1.0, 1.0, 5.00, 0.00, 5.00, 1, 100, 9),
    (10, 1, "2026-01-05 07:06:00", None, 1.0, 1.0, 5.00, 0.00, 5.00, 1, 100, 10),
    (11, 1, None, "2026-01-05 07:10:00", 1.0, 1.0, 5.00, 0.00, 5.00, 1, 100, 11),
    (12, 1, "2026-01-09 09:59:59", "2026-01-09 10:20:00", 0.0, 4.0, 20.00, 0.00, 20.00, 2, 200, 12),
    (13, 1, "2026-01-09 10:00:00", "2026-01-09 10:20:00", NAN, 5.0, 30.00, 0.00, 30.00, 3, 200, 13),
    (14, 1, "2026-01-05 05:59:59", "2026-01-05 06:20:00", 1.0, 0.0, 0.01, 0.00, 0.01, 4, 200, 14),
    (15, 2, "2026-01-04 08:00:00", "2026-01-04 08:30:00", None, 10.0, 40.00, 4.00, 44.00, 0, 250, 15),
    (16, 2, "2026-01-10 08:00:00", "2026-01-10 08:30:00", 3.0, 15.0, 50.00, None, 50.00, 5, 250, 16),
    (17, None, "2026-01-06 09:00:00", "2026-01-06 09:30:00", 1.0, 4.0, 15.00, 3.00, 18.00, 1, 50, 17),
    (18, None, "2026-01-06 09:00:00", "2026-01-06 09:40:00", 1.0, 8.0, 25.00, 5.00, 30.00, 1, 50, 18),
]

SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
    ]
)


def edge_frame(spark: SparkSession, rows=ROWS) -> DataFrame:
    data = [(r[0], r[1], ts(r[2]), ts(r[3]), *r[4:]) for r in rows]
    return spark.createDataFrame(data, SCHEMA)
