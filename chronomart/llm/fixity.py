"""Audit replicated WARC files against the originals by comparing their Merkle trees.

Each site hashes its own files, and only the trees are compared. Matching root hashes verify a whole file;
otherwise the audit traverses the mismatched branches down to the individual records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.llm.warc import scan_archives
from chronomart.operators.frames import union_by_name
from chronomart.storage.scratch import materialise, workspace

# Size of the byte range covered by a node at each level. Level 0 holds the records; the last level is the root.
RANGE_BYTES = (1, 1 << 16, 1 << 21, 1 << 26, 1 << 62)
ROOT_LEVEL = len(RANGE_BYTES) - 1


def build_merkle_trees(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a Merkle tree for each file under `archive_dir`, as rows of `archive`, `level`, `offset` and `digest`.

    Level 0 includes all columns from `scan_archives`. Each parent node hashes the ordered offsets and digests of
    the children that start in its byte range. The trees can be stored and used as the original in later audits.
    """
    records = materialise(
        scan_archives(spark, archive_dir).withColumn("level", F.lit(0)),
        "archive-records",
    )
    # Partition by the widest bounded range so that all levels below the root share a single shuffle.
    children = records.select(
        "archive", "offset", "digest", _range_start(ROOT_LEVEL - 1).alias("branch")
    )
    children = children.repartition("archive", "branch")
    levels = []
    for level in range(1, ROOT_LEVEL + 1):
        sorted_children = F.sort_array(
            F.collect_list(F.struct("offset", F.hex("digest").alias("digest")))
        )
        serialised = F.transform(
            sorted_children,
            lambda child: F.concat_ws(":", child["offset"], child["digest"]),
        )
        digest = F.unhex(F.sha2(F.concat_ws(",", F.lit(level), serialised), 256))
        branch = ["branch"] if level < ROOT_LEVEL else []
        children = children.groupBy(
            "archive", *branch, _range_start(level).alias("start")
        ).agg(digest.alias("digest"))
        children = children.withColumnRenamed("start", "offset")
        levels.append(children.drop("branch").withColumn("level", F.lit(level)))
    return union_by_name([records, materialise(union_by_name(levels), "archive-trees")])


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare two `build_merkle_trees` outputs, returning one row per fault and one `intact` row per matching file.

    An original record's `status` is `moved` if the replica has its bytes at another offset, `altered` or
    `unreadable` if the replica has different content at its offset, and `missing` otherwise. Records found only
    in the replica are `unexpected`. `offset`, `length`, `record_id` and `url` come from the original if available.
    A file missing from one side has a null root on that side. Duplicate records are matched one to one.
    """
    trees = union_by_name(
        [
            original.withColumn("copied", F.lit(False)),
            replica.withColumn("copied", F.lit(True)),
        ]
    )
    roots = trees.filter(F.col("level") == ROOT_LEVEL).groupBy("archive")
    roots = roots.agg(
        *_aggregate_by_side(F.lower(F.hex("digest")), "root", "replica_root")
    )
    with workspace(trees.sparkSession, "descent") as persist:
        unmatched = _find_unmatched_nodes(trees.filter(F.col("level") == ROOT_LEVEL))
        for level in reversed(range(ROOT_LEVEL)):
            parents = persist(
                unmatched.select("archive", F.col("offset").alias("parent")).distinct()
            )
            children = trees.filter(F.col("level") == level).withColumn(
                "parent", _range_start(level + 1)
            )
            unmatched = _find_unmatched_nodes(
                children.join(parents, ["archive", "parent"])
            )
        faults = materialise(_classify_faults(unmatched), "archive-faults")
    return roots.join(faults, "archive", "left").fillna("intact", "status")


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes of a single level that have no match in the other tree."""
    side_count = F.count("*").over(Window.partitionBy("archive", "offset", "digest"))
    return nodes.withColumn("sides", side_count).filter(F.col("sides") == 1)


def _classify_faults(records: DataFrame) -> DataFrame:
    """Pair mismatched original and replica records by digest, then by offset, and assign a fault status."""
    occurrence = F.row_number().over(
        Window.partitionBy("archive", "digest", "copied").orderBy("offset")
    )
    pair_window = Window.partitionBy("archive", "digest", "repetition")
    # A replica record that matches an original by digest is grouped under the original's offset.
    pair_offset = F.coalesce(
        F.min(F.when(~F.col("copied"), F.col("offset"))).over(pair_window), "offset"
    )
    keyed = records.repartition("archive", "digest").withColumn(
        "repetition", occurrence
    )
    keyed = keyed.withColumns(
        {"place": pair_offset, "moved": F.count("*").over(pair_window) == 2}
    )
    record = F.struct("offset", "length", "record_id", "url", "readable")
    paired = keyed.groupBy("archive", "place", "moved").agg(
        *_aggregate_by_side(record, "expected", "found")
    )
    status = (
        F.when(F.col("moved"), "moved")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("found").isNull(), "missing")
        .when(F.col("found.readable"), "altered")
        .otherwise("unreadable")
    )
    metadata = F.coalesce("expected", "found")
    return paired.select(
        "archive",
        status.alias("status"),
        *[
            metadata[name].alias(name)
            for name in ("offset", "length", "record_id", "url")
        ],
        F.col("found.offset").alias("replica_offset"),
    )


def _aggregate_by_side(
    value: Column, original_alias: str, replica_alias: str
) -> tuple[Column, Column]:
    """Return aggregate expressions that pivot `value` into an original column and a replica column."""
    is_replica = F.col("copied")
    return F.max(F.when(~is_replica, value)).alias(original_alias), F.max(
        F.when(is_replica, value)
    ).alias(replica_alias)


def _range_start(level: int) -> Column:
    return F.col("offset") - F.col("offset") % RANGE_BYTES[level]
