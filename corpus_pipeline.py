"""Convert raw documents to token ids: filter, deduplicate, decontaminate, sanitise and encode.

Each stage takes the session, the output of the previous stage, and the directory containing `documents`,
`labels` and `benchmark`. All but the last preserve their input columns, regardless of how extra columns are named.
Null and empty texts pass every filter unchanged and have no tokens. Duplicate rows remain until deduplication,
which keeps one. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.bpe import Vocabulary, with_tokens
from chronomart.llm.columns import or_empty, unique_column_name
from chronomart.llm.decontamination import with_contamination
from chronomart.llm.near_duplicates import drop_near_duplicates
from chronomart.llm.queries import read_table, train_toxicity_model
from chronomart.llm.sanitisation import sanitise_documents
from chronomart.llm.toxicity import with_toxicity
from chronomart.storage.scratch import materialise, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents and drop those it classifies as toxic."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _apply_preserving_columns(
        docs, lambda df: with_toxicity(df, model).filter(F.col("predicted") == 0)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs,
        lambda df: with_contamination(df, benchmark).filter(~F.col("contaminated")),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the words that disclose them, and update `n_chars`. No documents are dropped."""
    n_chars = F.when(F.size("spans") > 0, F.length("sanitised_text")).otherwise(
        F.col("n_chars")
    )
    updates = {
        "text": F.col("sanitised_text"),
        **({"n_chars": n_chars} if "n_chars" in docs.columns else {}),
    }
    return _apply_preserving_columns(
        docs, lambda df: sanitise_documents(df).withColumns(updates)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, its token count, and whether the round trip is lossless."""
    encoded = with_tokens(
        docs.select("doc_id", "text"), Vocabulary.read(), round_trip=True
    )
    is_lossless = F.col("decoded") == or_empty("text").cast("binary")
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus-stages") as checkpoint:
        for _, stage in filters:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(last_stage(spark, docs, sf_dir), last_name)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return only the columns of `docs`, aliasing passthrough columns to avoid name collisions."""
    exposed_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in exposed_columns else unique_column_name(docs, str(index))
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)
