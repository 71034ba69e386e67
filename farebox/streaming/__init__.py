"""Structured Streaming versions of the cleaning and the running reports.

The ``*_job(spark, data_dir)`` entry points stream the raw trip files of
``data_dir`` through :func:`farebox.streaming.trips.run_to_completion` into a
fresh folder under the session's shared checkpoint folder, then read the
output back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farebox.session import run_folder

RAW_GLOB = "yellow_trip_raw*.parquet"
