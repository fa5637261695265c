"""Entry points that fit models on the extracts in a source directory.

Models are saved to `model_dir`, which must be a new path. It defaults to the shared scratch space.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart import settings
from chronomart.functions.times import timestamp_literal
from chronomart.learning import predictions, recommendations, segments
from chronomart.learning.outcomes import compute_outcome_probabilities
from chronomart.marts.orders import build_status_spells
from chronomart.model import ORDER
from chronomart.operators.extracts import get_latest_extract
from chronomart.sources.reader import Extracts, read_source
from chronomart.sources.schemas import EXTRACTED_AT, ORDERS
from chronomart.storage.scratch import materialise, new_scratch_path
from chronomart.storage.store import open_store
from chronomart.vault.views import ReplayedVault


def order_outcome_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the probability that an order in each status is eventually delivered or cancelled."""
    return compute_outcome_probabilities(
        build_status_spells(ReplayedVault.read(spark, source_dir, ORDER))
    )


def predict_order_cancellation(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cut_off: datetime = settings.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each order's cancellation risk, training on orders placed before `cut_off`."""
    examples = predictions.build_order_examples(
        Extracts.read(spark, source_dir), cut_off
    )
    return predictions.predict_cancellation(
        examples, model_dir or new_scratch_path(spark, "cancellation-model")
    ).scores


def predict_delivery_hours(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cut_off: datetime = settings.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each order's hours from placement to delivery, training on orders placed before `cut_off`."""
    examples = predictions.build_order_examples(
        Extracts.read(spark, source_dir), cut_off
    )
    return predictions.predict_delivery(
        examples, model_dir or new_scratch_path(spark, "delivery-model")
    ).scores


def segment_customers(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Cluster the buyers in the latest extract into four segments by recency, frequency and monetary value (RFM)."""
    rfm_features = segments.compute_rfm_features(
        get_latest_extract(read_source(spark, source_dir, ORDERS)), now.date()
    )
    return segments.assign_segments(
        rfm_features, model_dir or new_scratch_path(spark, "segment-model")
    )


def recommend_products(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cut_off: datetime = settings.TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend ten products to each customer who ordered before `cut_off`. Later orders are held out for evaluation."""
    earliest_records = (
        read_source(spark, source_dir, ORDERS)
        .groupBy("order_id")
        .agg(
            *[
                F.min_by(name, EXTRACTED_AT).alias(name)
                for name in ("customer_id", "product_id", "created_at")
            ]
        )
    )
    is_training = (F.col("created_at") < timestamp_literal(cut_off)).alias(
        "is_training"
    )
    purchases = materialise(
        earliest_records.select("customer_id", "product_id", is_training).distinct(),
        "purchases",
    )
    training_pairs = purchases.filter("is_training").drop("is_training")

    model = recommendations.fit_preference_clusters(
        training_pairs, open_store(spark, model_dir, "taste-model")
    )
    recommended = recommendations.recommend(model, training_pairs)
    baseline = recommendations.recommend_popular(model, training_pairs)
    recommendations.count_hits(
        {"model": recommended, "baseline": baseline},
        purchases.filter("NOT is_training"),
    )
    return recommended
