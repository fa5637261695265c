"""Report queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.bpe import Vocabulary, with_tokens
from chronomart.llm.columns import or_empty
from chronomart.llm.decontamination import with_contamination
from chronomart.llm.identifiers import IDENTIFIER_KINDS
from chronomart.llm.near_duplicates import with_duplicate_groups
from chronomart.llm.sanitisation import sanitise_documents
from chronomart.llm.sharding import with_shards
from chronomart.llm.substrings import remove_repeated_passages
from chronomart.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    build_training_sample,
    with_toxicity,
)

NUM_SHARDS = 8
NUM_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample of the labelled documents, excluding the holdout fold."""
    return fit_toxicity(build_training_sample(docs, labels.filter(~is_held_out())))


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's direct identifier counts by kind, digests, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return sanitise_documents(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2(or_empty("sanitised_text"), 256).alias("sanitised_sha256"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's toxicity score, prediction and holdout flag."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, corpus_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (five-word shingles, Jaccard >= 0.75) and whether it is kept."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return with_duplicate_groups(docs).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report each document's cleaned text and removed spans."""
    cleaned = remove_repeated_passages(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    has_repeats = (F.col("n_removed_words") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", has_repeats, "n_removed_words", "removed_spans", "cleaned_text"
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return with_tokens(docs, Vocabulary.read(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, matched item count and digest, and contamination flag."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return with_contamination(docs, read_table(spark, corpus_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's shard, slot, size (bytes plus a separator) and checksum. Null text is treated as empty.

    Shards are balanced by row count. Adding a shard would redistribute all rows, so `grown_shard` is null.
    """
    content = or_empty("text").cast("binary")
    docs = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return with_shards(docs, NUM_SHARDS).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
