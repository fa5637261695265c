"""Customer segmentation by recency, frequency and monetary value (RFM), as a check on manually assigned tiers."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.amounts import money_sum
from chronomart.functions.vocabulary import is_uncancelled
from chronomart.storage.scratch import materialise

NUM_SEGMENTS = 4
SEED = 7

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002
MAX_ITERATIONS = 100


def compute_rfm_features(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's days since last order, order count and revenue from one extract's uncancelled orders."""
    deduplicated = (
        orders.filter(is_uncancelled())
        .select("order_id", "customer_id", "order_date", "total_amount")
        .distinct()
    )
    return deduplicated.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("revenue"),
    )


def assign_segments(rfm_features: DataFrame, model_dir: str) -> DataFrame:
    """Add a k-means `segment` column and save the fitted scaler and centroids as a pipeline in `model_dir`."""
    rfm_features = materialise(rfm_features, "habits")
    if rfm_features.isEmpty():
        return rfm_features.withColumn("segment", F.lit(0))
    feature_array = F.array(
        "recency_days", F.log1p("order_count"), F.log1p(F.greatest("revenue", F.lit(0)))
    )
    vectorised = rfm_features.withColumn("point", array_to_vector(feature_array))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=NUM_SEGMENTS,
            predictionCol="segment",
            seed=SEED,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        ),
    ]
    model = Pipeline(stages=stages).fit(vectorised)
    model.save(model_dir)
    return model.transform(vectorised).select(*rfm_features.columns, "segment")
