"""Names, types and coded values of raw and stored trip records."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns the load needs, in the order they are stored.
RAW_REQUIRED = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "PULocationID",
    "DOLocationID",
]

# Stored (curated) column names, position by position with RAW_REQUIRED.
STORED_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "pu_location_id",
    "do_location_id",
]

RAW_TO_STORED = dict(zip(RAW_REQUIRED, STORED_COLUMNS))

RAW_TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
RAW_KEY = ["VendorID", "tpep_pickup_datetime"]
STORED_KEY = ["vendor_id", "pickup_datetime"]

STORED_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
    ]
)

# The full raw trip file layout, declared for streaming reads.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

# Payment codes and their report labels; every other code, NULL included,
# is reported as UNKNOWN_PAYMENT.
PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
UNKNOWN_PAYMENT = "Unknown"

# Sentinel stored for a missing passenger count or payment type.
MISSING_SENTINEL = -1

# Raw columns that must be numeric, and those that must be timestamps.
RAW_NUMERIC = [c for c in RAW_REQUIRED if c not in RAW_TIME_COLUMNS]
