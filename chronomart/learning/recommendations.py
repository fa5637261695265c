"""Product recommendations from customer preference clusters, learned from purchase history.

Each customer belongs to one of a few clusters. A cluster's product probabilities blend its members'
purchases with global popularity, and customers are iteratively reassigned to the cluster that maximises
the likelihood of their purchases. The cost scales with the number of purchases: no product-product or
customer-customer pairs are generated, yet each customer gets the model's exact top K over all products.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.operators.ordered import with_running_totals
from chronomart.running import run_concurrently
from chronomart.storage.scratch import workspace
from chronomart.storage.store import Snapshot, Table, TableStore

NUM_CLUSTERS = 12
NUM_ITERATIONS = 3
TOP_K = 10

# Weight of a cluster's own purchases in its product probabilities; the remainder goes to global popularity.
CLUSTER_WEIGHT = 0.4

# The popularity baseline is stored alongside the real clusters under this id.
GLOBAL_CLUSTER_ID = NUM_CLUSTERS

# Candidate ranks are generated in chunks of this size to spread a high-volume customer across tasks.
RANKS_PER_CHUNK = 1_000

# Every customer joins to the top ranks, so the join is salted to avoid skew: those rows are replicated this many
# times and customers are hashed across the replicas. Deeper ranks match fewer customers and get fewer replicas.
TOP_CHUNK_REPLICAS = 64

MEMBERS = Table(
    "taste_members",
    {
        "customer_id": "bigint",
        "taste": "int",
        "confidence": "double",
        "purchases": "bigint",
    },
    ("customer_id",),
)
RANKINGS = Table(
    "taste_rankings",
    {"taste": "int", "rank": "bigint", "product_id": "bigint", "chance": "double"},
    ("taste", "rank"),
)

logger = logging.getLogger(__name__)


def fit_preference_clusters(pairs: DataFrame, store: TableStore) -> Snapshot:
    """Fit clusters on distinct (`customer_id`, `product_id`) pairs and save the memberships and product rankings."""
    # MinHash initialisation: customers who share a product tend to share a minimum hash and start in the same cluster.
    initial_cluster = F.pmod(F.min(F.xxhash64("product_id")), F.lit(NUM_CLUSTERS)).cast(
        "int"
    )
    members = pairs.groupBy("customer_id").agg(
        initial_cluster.alias("taste"), F.count("*").alias("purchases")
    )
    with workspace(store.spark, "taste-passes") as checkpoint:
        for _ in range(NUM_ITERATIONS):
            members = checkpoint(_reassign_clusters(pairs, members))
        return _store_model(store, pairs, members)


def _store_model(store: TableStore, pairs: DataFrame, members: DataFrame) -> Snapshot:
    probabilities = [
        *(_product_probability_sql(cluster) for cluster in range(NUM_CLUSTERS)),
        "popularity",
    ]
    products = _count_product_buyers(
        join_dimension(pairs, members, "customer_id"), members
    )
    scored = products.selectExpr(
        "product_id",
        f"posexplode(array({', '.join(probabilities)})) AS (taste, chance)",
    )
    rankings = with_running_totals(
        scored, [F.desc("chance"), "product_id"], {"rank": F.lit(1)}, groups=["taste"]
    )
    transaction = store.begin(from_empty=True)
    outputs = {MEMBERS: members, RANKINGS: rankings}
    run_concurrently(
        store.spark,
        {
            table: partial(transaction.append, table, df)
            for table, df in outputs.items()
        },
    )
    return transaction.commit()


def recommend(model: Snapshot, pairs: DataFrame) -> DataFrame:
    """Return each customer's top-ranked products, excluding their purchases in `pairs`.

    `score` is the joint probability that the customer belongs to the assigned cluster and picks the product.
    """
    return _get_top_unpurchased(model.read(MEMBERS), model.read(RANKINGS), pairs)


def recommend_popular(model: Snapshot, pairs: DataFrame) -> DataFrame:
    """Return the popularity baseline: the products with the most buyers that each customer has not purchased."""
    return _get_top_unpurchased(
        model.read(MEMBERS).withColumn("taste", F.lit(GLOBAL_CLUSTER_ID)),
        model.read(RANKINGS),
        pairs,
    )


def count_hits(
    recommendations: dict[str, DataFrame], test_pairs: DataFrame
) -> dict[str, int]:
    """For each recommender, count the recommendations that match a held-out purchase in `test_pairs`."""
    combined = union_by_name(
        df.withColumn("kind", F.lit(kind)) for kind, df in recommendations.items()
    )
    counts = (
        combined.join(test_pairs, ["customer_id", "product_id"], "left_semi")
        .groupBy("kind")
        .count()
        .collect()
    )
    hits = {**dict.fromkeys(recommendations, 0), **dict(counts)}
    logger.info("Hits among the later orders: %s", hits)
    return hits


def _per_cluster_array(template: str) -> Column:
    """Build an array column by formatting the SQL `template` with each cluster id."""
    return F.expr(
        f"array({', '.join(template.format(group=cluster) for cluster in range(NUM_CLUSTERS))})"
    )


def _product_probability_sql(cluster: int | str, left_out: str = "0") -> str:
    """Return SQL for the probability of the row's product in `cluster`, subtracting `left_out` from its buyer count."""
    cluster_share = (
        f"(buyers[{cluster}] - {left_out}) / greatest(group_purchases[{cluster}], 1)"
    )
    return f"{1 - CLUSTER_WEIGHT} * popularity + {CLUSTER_WEIGHT} * ({cluster_share})"


def _count_product_buyers(clustered_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return each product's `buyers` per cluster and global `popularity`, with cluster totals as `group_purchases`."""
    cluster_totals = _per_cluster_array("sum(if(taste = {group}, purchases, 0))")
    totals = members.select(
        F.struct(F.sum("purchases").alias("all"), cluster_totals.alias("by_group"))
    ).scalar()
    buyer_counts = clustered_pairs.groupBy("product_id").agg(
        _per_cluster_array("count_if(taste = {group})").alias("buyers"),
        F.count("*").alias("all_buyers"),
    )
    popularity = F.col("all_buyers") / totals["all"]
    return buyer_counts.withColumns(
        {"popularity": popularity, "group_purchases": totals["by_group"]}
    )


def _reassign_clusters(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Assign customers to their most likely cluster. Counts are leave-one-out, or customers would never switch."""
    clustered_pairs = join_dimension(
        pairs, members.select("customer_id", "taste"), "customer_id"
    )
    log_likelihood = f"sum(ln({_product_probability_sql('{group}', left_out='int(taste = {group})')}))"
    pairs_with_counts = join_dimension(
        clustered_pairs, _count_product_buyers(clustered_pairs, members), "product_id"
    )
    cluster_scores = pairs_with_counts.groupBy("customer_id", "taste").agg(
        _per_cluster_array(log_likelihood).alias("fit"), F.count("*").alias("purchases")
    )
    max_score = F.array_max("fit")
    is_unchanged = F.col("fit")[F.col("taste")] == max_score
    return cluster_scores.select(
        "customer_id",
        F.when(is_unchanged, F.col("taste"))
        .otherwise(F.array_position("fit", max_score).cast("int") - 1)
        .alias("taste"),
        (
            1
            / F.aggregate(
                "fit", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
            )
        ).alias("confidence"),
        "purchases",
    )


def _get_top_unpurchased(
    members: DataFrame, rankings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return each customer's TOP_K unpurchased products. With n purchases, only the top n + TOP_K ranks are needed."""
    max_rank = F.col("purchases") + TOP_K
    start = F.col("first_rank")
    chunks = members.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_CHUNK)))
    )
    ranks = F.explode(
        F.sequence(start, F.least(start + (RANKS_PER_CHUNK - 1), max_rank))
    )
    num_replicas = F.ceil(TOP_CHUNK_REPLICAS * TOP_K / F.greatest("rank", F.lit(TOP_K)))
    candidate_ranks = chunks.repartition("customer_id", start).withColumn("rank", ranks)
    candidates = join_dimension(
        candidate_ranks.withColumn(
            "copy", F.pmod(F.xxhash64("customer_id"), num_replicas)
        ),
        rankings.withColumn("copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))),
        ["taste", "rank", "copy"],
    )
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    unpurchased = candidates.join(
        pairs, ["customer_id", "product_id"], "left_anti"
    ).select(
        "customer_id",
        position.alias("position"),
        "product_id",
        (F.col("confidence") * F.col("chance")).alias("score"),
    )
    return unpurchased.filter(F.col("position") <= TOP_K)
