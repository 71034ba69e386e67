"""Supervised models of fare, duration and tip, trained and scored with Spark MLlib.

Features are plain columns computed by Spark (distance, duration, pickup
hour and weekday, zones, vendor); missing values become -1 so every row gets
a finite prediction.  Gradient-boosted trees are trained on the stored
table, saved as a pipeline under the given folder, loaded back and applied
to the cleaned raw month, so scoring never depends on the training session.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import day_of_week, hour_of_day, nan_to_null


def duration_seconds() -> Column:
    """Dropoff minus pickup in seconds, on wall-clock values (no zone, so no DST jumps)."""
    return F.expr("timestampdiff(SECOND, pickup_datetime, dropoff_datetime)")


def _filled(c: Column) -> Column:
    return F.coalesce(nan_to_null(c.cast("double")), F.lit(-1.0))


# Feature columns each model may use, as expressions over stored trip rows.
FEATURES = {
    "distance": lambda: _filled(F.col("trip_distance")),
    "duration_min": lambda: _filled(duration_seconds() / 60.0),
    "hour": lambda: _filled(hour_of_day("pickup_datetime")),
    "weekday": lambda: _filled(day_of_week("pickup_datetime")),
    "pu_zone": lambda: _filled(F.col("pu_location_id")),
    "do_zone": lambda: _filled(F.col("do_location_id")),
    "vendor": lambda: _filled(F.col("vendor_id")),
    "fare": lambda: _filled(F.col("fare_amount")),
}


@dataclass
class ModelSpec:
    features: Sequence[str]
    loss: str = "squared"
    max_iter: int = 40
    max_depth: int = 6


FARE = ModelSpec(["distance", "duration_min", "hour", "weekday", "pu_zone", "do_zone", "vendor"], loss="absolute")
DURATION = ModelSpec(["distance", "hour", "weekday", "pu_zone", "do_zone", "vendor"], loss="absolute")
TIP = ModelSpec(["fare", "distance", "hour", "weekday", "pu_zone", "do_zone", "vendor"], loss="absolute")


def with_features(df: DataFrame, spec: ModelSpec) -> DataFrame:
    return df.select("*", *[FEATURES[f]().alias(f"_f_{f}") for f in spec.features])


def training_rows(train: DataFrame, label: Column, spec: ModelSpec) -> DataFrame:
    """Features and label of all rows of ``train``, dealt evenly over the session's cores.

    Training passes over the rows hundreds of times.  A file is read in as
    many parts as it has row groups, often only one, and without an even deal
    each pass would wait for the task that has them.  Rows are sorted in each
    part, so that their order doesn't depend on when they arrive.
    """
    names = [f"_f_{f}" for f in spec.features]
    data = with_features(train, spec).select(*names, label.cast("double").alias("_label"))
    return data.repartition(2 * train.sparkSession.sparkContext.defaultParallelism).sortWithinPartitions(*names, "_label")


def fit_and_save(train: DataFrame, label: Column, spec: ModelSpec, path: str, seed: int = 7) -> PipelineModel:
    """Fit a GBT pipeline on ``train`` and save it to ``path`` (overwriting)."""
    data = training_rows(train, label, spec)
    assembler = VectorAssembler(inputCols=[f"_f_{f}" for f in spec.features], outputCol="_features")
    gbt = GBTRegressor(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        lossType=spec.loss,
        maxIter=spec.max_iter,
        maxDepth=spec.max_depth,
        maxBins=64,
        seed=seed,
    )
    model = Pipeline(stages=[assembler, gbt]).fit(data)
    model.write().overwrite().save(path)
    return model


def score(path: str, rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """Load the pipeline saved at ``path`` and add ``_prediction`` to ``rows``."""
    model = PipelineModel.load(path)
    return model.transform(with_features(rows, spec))
