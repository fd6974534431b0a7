"""Predict at order time whether an order will ship later than scheduled."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayname, to_date, when

from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize

CUTOFF = datetime.date(2025, 1, 1)

# All known at order time. Feature hashing keeps the model size fixed and handles unseen values.
FEATURES = ["shipping_mode", "scheduled_days", "market", "weekday"]
_NUM_HASH_FEATURES = 1 << 12


def build_examples(orders: DataFrame) -> DataFrame:
    """Build features and the ``delayed`` label for orders with a date and a known outcome."""
    order_date = to_date("order_datetime")
    return orders.select(
        "order_id",
        order_date.alias("day"),
        "shipping_mode",
        col("days_ship_scheduled").cast("string").alias("scheduled_days"),
        "market",
        dayname(order_date).alias("weekday"),
        (col("days_ship_real") > col("days_ship_scheduled")).alias("delayed"),
    ).filter("day IS NOT NULL AND delayed IS NOT NULL")


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of :func:`build_examples`.

    Identical examples are aggregated into one weighted row, so iteration cost does not grow with
    order volume. A pseudocount of 0.5 per class ensures that any training set can be fitted.
    """
    label = col("delayed").cast("double").alias("label")
    weighted = train_df.groupBy(*FEATURES, label).agg(
        count("*").cast("double").alias("weight")
    )
    prior = train_df.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        LogisticRegression(
            weightCol="weight", regParam=1e-3, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(weighted.unionByName(prior, allowMissingColumns=True))
    )


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add ``late_probability`` to rows that have the model's features."""
    probability = vector_to_array(col("probability"))[1].alias("late_probability")
    return model.transform(orders).select(*orders.columns, probability)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, mean predicted probability and observed delay rate."""
    labelled = predictions.withColumn("label", col("delayed").cast("double"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", numBins=0
    )
    auc = when(F.min("label") < F.max("label"), evaluator.evaluate(labelled))
    return labelled.agg(
        count("*").alias("orders"),
        auc.alias("area_under_roc"),
        avg("late_probability").alias("mean_probability"),
        avg("label").alias("delayed_share"),
    )


def train_and_score(
    orders: DataFrame, output: str | None = None, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Train on orders before ``cutoff``, score the rest, and publish model, scores and metrics."""
    examples = materialize(build_examples(orders))
    is_train = col("day") < cutoff
    with publishing(orders.sparkSession, output) as run:
        train(examples.filter(is_train)).save(run.path("model"))
        scores = score(
            PipelineModel.load(run.path("model")), examples.filter(~is_train)
        )
        scores = run.write_table(
            "scores", scores.select("order_id", "delayed", "late_probability")
        )
        run.write_table("held_out_quality", evaluate_predictions(scores))
    return scores
