"""Predict cancellation risk and delivery time when an order is placed.

To avoid data leakage, features come only from an order's earliest extract and the train/test split is
by time. Models are evaluated as they would be used: on later orders with unknown outcomes.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    timestamp_literal,
)
from chronomart.functions.vocabulary import CANCELLED, DELIVERED
from chronomart.model import CUSTOMER, ORDER, PRODUCT
from chronomart.operators.joins import join_dimension
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import EXTRACTED_AT
from chronomart.storage.scratch import materialise

TRAIN, TEST = "train", "test"
NUMERIC_FEATURES = ("quantity", "unit_price", "total_amount")
CATEGORICAL_FEATURES = {CUSTOMER: ("tier", "country"), PRODUCT: ("category",)}

# Categories are hashed into this many features, which bounds the model size and handles unseen values.
FEATURE_COUNT = 2**14
MAX_ITERATIONS = 30

# Regularisation strength per coefficient, expressed as an equivalent number of training orders.
PRIOR_STRENGTH = 5.0

# Clip predictions so they stay finite for any input; e ** 20 hours far exceeds any real delivery time.
MAX_LOG_HOURS = 20.0

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Prediction:
    """Scores for all orders and the model's test set metric, which is None if it cannot be computed."""

    scores: DataFrame
    test_metric: float | None


def build_order_examples(extracts: Extracts, cut_off: datetime) -> DataFrame:
    """Return one row per order with its features, `split`, cancellation `label` and `actual_hours`."""
    order_fields = F.struct(
        "customer_id", "product_id", *NUMERIC_FEATURES, "created_at", EXTRACTED_AT
    )
    status = F.col("status")
    orders = (
        extracts[ORDER]
        .groupBy("order_id")
        .agg(
            F.min_by(order_fields, EXTRACTED_AT).alias("first"),
            F.max_by(
                F.when(status == CANCELLED, 1).when(status == DELIVERED, 0),
                EXTRACTED_AT,
            ).alias("label"),
            F.min_by(
                "updated_at", F.when(status == DELIVERED, F.col(EXTRACTED_AT))
            ).alias("delivered_at"),
        )
    )
    examples = orders.select("order_id", "first.*", "label", "delivered_at")
    for entity, columns in CATEGORICAL_FEATURES.items():
        join_keys = [entity.source.id_column, EXTRACTED_AT]
        examples = join_dimension(
            examples,
            extracts[entity].select(*join_keys, *columns).distinct(),
            join_keys,
            "left",
        )
    placed_at = F.col("created_at")
    targets = {
        "split": F.when(placed_at < timestamp_literal(cut_off), TRAIN).otherwise(TEST),
        "actual_hours": seconds_between(placed_at, F.col("delivered_at")).cast("double")
        / SECONDS_PER_HOUR,
    }
    return materialise(examples.withColumns(targets), "examples")


def predict_cancellation(examples: DataFrame, model_dir: str) -> Prediction:
    """Fit and save a logistic regression, then score each order's cancellation `risk`. The metric is ROC AUC."""
    labelled = examples.filter(F.col("label").isNotNull())
    estimator = LogisticRegression(family="binomial")
    model = _fit_and_store(labelled, NUMERIC_FEATURES, estimator, model_dir)
    if model:
        scored = model.transform(examples).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn("risk", F.lit(0.5))
    scores = scored.select("order_id", "split", "label", "risk")

    test_scores = scores.filter((F.col("split") == TEST) & F.col("label").isNotNull())
    has_both_labels = test_scores.select(F.min("label") < F.max("label")).first()[0]
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_scores)
        if has_both_labels
        else None
    )
    logger.info("Area under the ROC curve on the test orders: %s", auc)
    return Prediction(scores, auc)


def predict_delivery(examples: DataFrame, model_dir: str) -> Prediction:
    """Fit and save a linear regression, then compute each order's `predicted_hours`. The metric is mean absolute error.

    The target is log-transformed, so predictions are close to the median and robust to a few very slow orders.
    """
    delivered = examples.filter(F.col("actual_hours").isNotNull())
    labelled = delivered.withColumn(
        "log_hours", F.log1p(F.greatest("actual_hours", F.lit(0.0)))
    )
    estimator = LinearRegression(labelCol="log_hours", solver="l-bfgs")
    model = _fit_and_store(labelled, ("quantity", "total_amount"), estimator, model_dir)
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", F.lit(0.0))
    )
    log_hours = F.greatest(F.least("prediction", F.lit(MAX_LOG_HOURS)), F.lit(0.0))
    scores = scored.select(
        "order_id", "split", "actual_hours", F.expm1(log_hours).alias("predicted_hours")
    )

    test_scores = scores.filter(F.col("split") == TEST)
    mae = test_scores.select(
        F.avg(F.abs(F.col("actual_hours") - F.col("predicted_hours")))
    ).first()[0]
    logger.info("Mean absolute error on the test orders: %s hours", mae)
    return Prediction(scores, mae)


def _fit_and_store(
    labelled: DataFrame,
    numeric_columns: Sequence[str],
    estimator: Estimator,
    model_dir: str,
) -> PipelineModel | None:
    """Fit the pipeline on the training split, save it and return the reloaded model, or None if the split is empty."""
    training = labelled.filter(F.col("split") == TRAIN)
    training_count = training.count()
    if not training_count:
        logger.warning(
            "There are no training orders, so no model is fitted and all orders score alike."
        )
        return None
    log_features = {
        f"log_{name}": f"signum({name}) * log1p(abs(CAST({name} AS double)))"
        for name in numeric_columns
    }
    log_features_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in log_features.items()
    )
    categorical_columns = [
        column for columns in CATEGORICAL_FEATURES.values() for column in columns
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_features_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=[*log_features, *categorical_columns],
            outputCol="features",
            numFeatures=FEATURE_COUNT,
        ),
        estimator.setMaxIter(MAX_ITERATIONS)
        .setStandardization(False)
        .setRegParam(PRIOR_STRENGTH / training_count),
    ]
    Pipeline(stages=stages).fit(training).save(model_dir)
    return PipelineModel.load(model_dir)
