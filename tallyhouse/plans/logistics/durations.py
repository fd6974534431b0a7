"""Trip duration prediction.

Actual durations differ from planned ones by a fairly constant factor per vehicle type and
warehouse, so the model is a linear regression on the log ratio of actual to planned hours.
"""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    lower,
    struct,
)

from tallyhouse.functions.text import strip
from tallyhouse.plans.logistics.legs import aggregate_leg_totals
from tallyhouse.plans.logistics.network import Network
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize

CUTOFF = datetime.date(2025, 1, 1)

# Feature hashing keeps the model size fixed and handles unseen categories.
FEATURES = ["vehicle_type", "warehouse"]
_NUM_HASH_FEATURES = 1 << 15


def build_examples(network: Network) -> DataFrame:
    """Build examples from single-leg shipments that have a ship date and an expected duration."""
    trip = struct(
        "ship_date",
        "expected_duration",
        "actual_duration",
        lower(strip("vehicle_type")).alias("vehicle_type"),
        col("warehouse_id").cast("string").alias("warehouse"),
    )
    by_shipment = aggregate_leg_totals(network).groupBy("shipment_id")
    single_leg = by_shipment.agg(
        F.sum("legs").alias("legs"), F.max(trip).alias("trip")
    ).filter("legs = 1")
    trips = single_leg.select("shipment_id", "trip.*")
    return trips.filter("ship_date IS NOT NULL AND expected_duration IS NOT NULL")


def train(examples: DataFrame) -> PipelineModel:
    """Fit the regression on the completed trips from :func:`build_examples`.

    Trips with identical features are averaged into one weighted row, so solver cost does not grow
    with shipment count. One on-plan trip is added as a prior, so even empty input can be fitted.
    """
    log_ratio = _log_hours("actual_duration") - _log_hours("expected_duration")
    by_features = examples.filter("actual_duration IS NOT NULL").groupBy(FEATURES)
    weighted_examples = by_features.agg(
        avg(log_ratio).alias("label"), count("*").cast("double").alias("weight")
    )
    prior = examples.sparkSession.sql("SELECT 0D AS label, 1D AS weight")
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        LinearRegression(weightCol="weight", regParam=1e-3, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        materialize(weighted_examples.unionByName(prior, allowMissingColumns=True))
    )


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_duration``, in hours, to rows with features and an expected duration."""
    hours = expm1(_log_hours("expected_duration") + col("prediction"))
    predicted_duration = greatest(hours, lit(0.0)).alias("predicted_duration")
    return model.transform(trips).select(*trips.columns, predicted_duration)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of predicted and planned durations on completed trips."""
    return predictions.selectExpr(
        "count(actual_duration) AS trips",
        "avg(abs(predicted_duration - actual_duration)) AS model_error",
        "avg(abs(bigint(expected_duration) - actual_duration)) AS plan_error",
    )


def train_and_predict(
    network: Network, output: str | None = None, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Train on trips before ``cutoff``, score the rest; publish model, predictions and metrics."""
    trips = materialize(build_examples(network))
    before_cutoff = col("ship_date") < cutoff
    with publishing(trips.sparkSession, output) as run:
        train(trips.filter(before_cutoff)).save(run.path("model"))
        predictions = predict(
            PipelineModel.load(run.path("model")), trips.filter(~before_cutoff)
        )
        predictions = run.write_table(
            "predictions", predictions.drop("ship_date", *FEATURES)
        )
        run.write_table("held_out_error", evaluate_predictions(predictions))
    return predictions


def _log_hours(column: str) -> Column:
    return log1p(greatest(column, lit(0)))
