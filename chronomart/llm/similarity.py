"""Cluster near-duplicate texts into connected components without enumerating all pairs in a cluster.

1. Identical texts are deduplicated into one node, and nodes are bucketed by MinHash band (LSH).
2. Oversized buckets, caused by boilerplate or heavily copied texts, skip pairwise comparison. Their members are
   rebucketed by their rarest shingles. This prefix filter is exact and bounds each member's possible overlap.
3. Each member is compared with two leaders per bucket, which links nearly all duplicates in linear time.
4. Members outside a bucket's largest component are compared with its other components. If there are many, the
   comparisons run within sub-buckets, which grow only while many members remain outside that component.

Each comparison checks a size bound, then the b-bit MinHash estimate, and finally the full shingle sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.batches import set_default_arrow_batch_size
from chronomart.llm.columns import text_hash_key
from chronomart.llm.minhash import MinHash
from chronomart.llm.prefixes import find_shared_prefixes
from chronomart.operators.components import merge_linked_nodes
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import Materialiser, materialise, workspace

CROWDED_BUCKET = 64
# Initial comparisons per member against nodes outside the bucket's largest component, and the growth factor per pass.
FIRST_PARTNERS = 64
PARTNER_GROWTH = 8


def cluster_similar_texts(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each distinct `text`'s `key`, shingle set `size`, and its cluster's minimum `origin` as `first`.

    `origin` can be any orderable column. Texts without words are never linked to other texts.
    """
    with workspace(texts.sparkSession, "similarity") as materialiser:
        nodes, _, components = _find_similarity_components(texts, minhash, materialiser)
        return materialise(
            _with_min_origin(nodes, components).select("key", "size", "first"),
            "text-classes",
        )


def later_copies(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each `origin` that is not first in its cluster (see `cluster_similar_texts`), skipping unique texts."""
    with workspace(texts.sparkSession, "similarity") as materialiser:
        _, candidates, components = _find_similarity_components(
            texts, minhash, materialiser
        )
        return materialise(
            _with_min_origin(candidates, components)
            .filter("origin != first")
            .select("origin"),
            "later-copies",
        )


def _find_similarity_components(
    texts: DataFrame, minhash: MinHash, materialiser: Materialiser
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all nodes, the rows with duplicate or colliding texts, and the components of the linked nodes."""
    set_default_arrow_batch_size(texts.sparkSession)
    keyed_texts = texts.select(text_hash_key("text").alias("key"), "origin", "text")
    nodes = materialiser(_build_distinct_sketches(keyed_texts, minhash))
    collisions = materialiser(_find_bucket_collisions(nodes))
    candidates = materialiser(_select_candidate_rows(nodes, collisions, keyed_texts))
    colliding_nodes = materialiser(
        candidates.dropna(subset="text").drop("origin").dropDuplicates(["node"])
    )
    members = materialiser(
        _get_bucket_members(collisions, colliding_nodes, minhash, materialiser)
    )
    return (
        nodes,
        candidates,
        _find_linked_nodes(members, colliding_nodes, minhash, materialiser),
    )


def _with_min_origin(rows: DataFrame, components: DataFrame) -> DataFrame:
    clustered = _with_component(rows, components)
    return join_dimension(
        clustered,
        clustered.groupBy("component").agg(F.min("origin").alias("first")),
        "component",
    )


def _build_distinct_sketches(keyed_texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a `node` ID and sketch per distinct text. Sketching before grouping avoids shuffling the texts."""
    sketches = keyed_texts.select(
        "key", "origin", minhash.sketch("text").alias("sketch")
    )
    distinct_sketches = sketches.groupBy("key").agg(
        F.min("origin").alias("origin"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    return distinct_sketches.select(
        F.monotonically_increasing_id().alias("node"),
        "key",
        "origin",
        "copies",
        "sketch.*",
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`) pairs for buckets with multiple nodes, along with each bucket's node `count`."""
    node_buckets = nodes.filter(F.col("size") > 0).select(
        "node", F.explode("bands").alias("bucket")
    )
    return join_dimension(
        node_buckets,
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1),
        "bucket",
    )


def _select_candidate_rows(
    nodes: DataFrame, collisions: DataFrame, keyed_texts: DataFrame
) -> DataFrame:
    """Select the rows of duplicated or colliding nodes, so later steps do not rescan the corpus.

    Only the first row of a colliding node keeps its `text`.
    """
    colliding_nodes = collisions.groupBy("node").agg(
        (F.max("count") > CROWDED_BUCKET).alias("crowded")
    )
    candidate_nodes = nodes.join(colliding_nodes, "node", "left").filter(
        "copies > 1 OR crowded IS NOT NULL"
    )
    candidates = join_dimension(
        keyed_texts,
        candidate_nodes.drop("bands").withColumnRenamed("origin", "earliest"),
        "key",
    )
    text = F.when(F.expr("crowded IS NOT NULL AND origin = earliest"), F.col("text"))
    return candidates.select(
        "node", "origin", "size", "packed", "crowded", text.alias("text")
    )


def _get_bucket_members(
    collisions: DataFrame,
    colliding_nodes: DataFrame,
    minhash: MinHash,
    materialiser: Materialiser,
) -> DataFrame:
    """Return each `member` that could have a match in its `bucket`, along with the bucket's `leaders`.

    `reach` is an upper bound on a member's shingle overlap with a node it first collides with in this bucket.
    One leader has the fewest skipped shingles, such as the text that adds the least to a shared passage.
    The other has the highest centrality, such as the original among edited copies. A node from an oversized
    bucket is flagged `is_guest` in its other band buckets. Pairs of flagged nodes can be skipped there because
    the prefix filter already covers them.
    """
    band_members = collisions.filter(F.col("count") <= CROWDED_BUCKET).select(
        "bucket", "node", F.lit(0).alias("passed")
    )
    prefix_members = find_shared_prefixes(
        colliding_nodes.filter("crowded"), minhash
    ).withColumnRenamed("shingle", "bucket")
    assignments = union_by_name([band_members, prefix_members])
    max_overlap = F.col("size") - F.col("passed")
    covered_by_prefix = F.col("crowded") & F.col("centrality").isNull()
    member = F.struct(
        "passed",
        "size",
        "node",
        max_overlap.alias("reach"),
        covered_by_prefix.alias("is_guest"),
        "packed",
    )
    members = materialiser(
        assignments.join(colliding_nodes, "node").select(
            "bucket", "centrality", member.alias("member")
        )
    )
    most_central = F.min(F.struct(-F.col("centrality"), "member"))["member"]
    bucket_stats = members.groupBy("bucket").agg(
        F.array(F.min("member"), most_central).alias("leaders"),
        F.min("member.size").alias("smallest"),
    )
    can_meet_threshold = minhash.suffices(
        F.col("member.reach"), F.col("member.size"), F.col("smallest")
    )
    return (
        join_dimension(members, bucket_stats, "bucket")
        .filter(can_meet_threshold)
        .select("bucket", "member.node", "member", "leaders")
    )


def _find_linked_nodes(
    members: DataFrame, texts: DataFrame, minhash: MinHash, materialiser: Materialiser
) -> DataFrame:
    """Return the `component` of each `node` that is connected to a node with a smaller ID."""
    components = merge_linked_nodes(
        _confirmed(_pairs_with_leaders(members, minhash), texts, minhash), materialiser
    )
    pending = members.filter(~F.array_contains("leaders.node", F.col("node")))
    num_comparisons = FIRST_PARTNERS
    while True:
        sub_buckets = materialiser(
            _split_buckets(
                _with_component(pending.select("bucket", "node", "member"), components),
                num_comparisons,
            )
        )
        cross_edges = _confirmed(
            _pairs_across_components(sub_buckets, minhash), texts, minhash
        )
        component_merges = merge_linked_nodes(
            cross_edges.select("one_component", "other_component"), materialiser
        )
        relabelled = _with_component(
            components.toDF("follower", "node"), component_merges
        ).selectExpr("follower AS node", "component")
        components = materialiser(union_by_name([relabelled, component_merges]))
        pending = sub_buckets.filter(F.col("parts") > 1)
        num_comparisons = num_comparisons * PARTNER_GROWTH
        if pending.isEmpty():
            return components


def _is_candidate_pair(one: Column, other: Column, minhash: MinHash) -> Column:
    can_meet_threshold = minhash.suffices(
        F.least(one["reach"], other["reach"]), one["size"], other["size"]
    )
    passes_estimate = (
        minhash.estimate(one["packed"], other["packed"]) > minhash.least_estimate
    )
    return ~(one["is_guest"] & other["is_guest"]) & can_meet_threshold & passes_estimate


def _pairs_with_leaders(members: DataFrame, minhash: MinHash) -> DataFrame:
    endpoints = (F.col("member.node"), F.col("leader.node"))
    member_leaders = members.withColumn("leader", F.explode("leaders"))
    pairs = member_leaders.filter(
        (endpoints[0] != endpoints[1])
        & _is_candidate_pair(F.col("member"), F.col("leader"), minhash)
    )
    return pairs.select(
        F.least(*endpoints).alias("one"), F.greatest(*endpoints).alias("other")
    ).distinct()


def _split_buckets(members: DataFrame, num_comparisons: int) -> DataFrame:
    """Assign each member of a multi-component bucket to one of `parts` sub-buckets.

    Each sub-bucket holds about `num_comparisons` members from outside the bucket's largest component.
    Sub-bucket counts are powers of two, so a node is paired with mostly the same nodes in all its buckets.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    num_sub_buckets = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("outsiders") / num_comparisons)))
    ).cast("long")
    members_with_stats = join_dimension(
        members,
        bucket_stats.filter(F.col("outsiders") > 0).withColumn(
            "parts", num_sub_buckets
        ),
        "bucket",
    )
    return members_with_stats.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))


def _pairs_across_components(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the candidate pairs within each sub-bucket that would connect two components."""
    minority_members = members.filter(F.col("component") != F.col("largest"))
    minority_members = minority_members.selectExpr(
        "bucket", "part", "component AS outside", "member AS outsider"
    )
    is_cross_candidate = (F.col("component") != F.col("outside")) & _is_candidate_pair(
        F.col("member"), F.col("outsider"), minhash
    )
    endpoints = F.struct("member.node", "component"), F.struct(
        "outsider.node", F.col("outside").alias("component")
    )
    pairs = members.join(minority_members, ["bucket", "part"]).filter(
        is_cross_candidate
    )
    ordered_pairs = pairs.select(
        F.least(*endpoints).alias("one"), F.greatest(*endpoints).alias("other")
    ).select("one.*", "other.*")
    return ordered_pairs.toDF(
        "one", "one_component", "other", "other_component"
    ).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the `pairs` whose nodes `one` and `other` pass the exact similarity check on their full shingle sets."""
    for side in ("one", "other"):
        pairs = join_dimension(
            pairs,
            texts.select(
                F.col("node").alias(side), F.col("text").alias(f"{side}_text")
            ),
            side,
        )
    return pairs.filter(minhash.confirms("one_text", "other_text")).drop(
        "one_text", "other_text"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node's own ID if it was not merged."""
    return join_dimension(rows, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
