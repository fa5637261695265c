"""Remove duplicate passages from documents, keeping the first occurrence of each.

Paragraphs are clustered using MinHash bands, exact Jaccard similarity and connected components, which also
detects near-duplicates. Paragraph matching misses passages embedded in a longer paragraph or split across
short lines. These are detected by taking the MinHash of a sliding window of words (winnowing,
Schleimer et al. 2003), which selects the same anchor in every occurrence regardless of line breaks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.batches import slice_batches
from chronomart.llm.columns import (
    select_evaluated_once,
    document_key,
    unique_column_name,
    with_struct_fields,
    with_lookup_columns,
)
from chronomart.llm.hashing import (
    MIX_MULTIPLIERS,
    polynomial_coefficients,
    hash_ngrams,
    hash_words,
)
from chronomart.llm.minhash import MinHash
from chronomart.llm.similarity import later_copies
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import Materialiser, materialise, workspace

SLICE_BYTES = 1 << 20
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("removed_spans", SPANS),
        ("n_removed_words", pa.int64()),
        ("cleaned_text", pa.string()),
    ]
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for detecting duplicate passages.

    Passages shorter than `min_words` are ignored, which preserves headings and stock phrases. A paragraph (one
    line) is a duplicate if the `paragraphs` MinHash matches it to an earlier one. Every exact duplicate of at least
    `sure_words` words that does not overlap its original is removed, leaving at most `sure_words - min_words`
    words at either end.
    """

    min_words: int = 32
    sure_words: int = 50
    paragraphs: MinHash = MinHash(miss_rate=1e-4, hashes=128)

    def __post_init__(self):
        if not 0 < self.min_words <= self.sure_words:
            raise ValueError("`min_words` must be positive and at most `sure_words`.")


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Deduplicate passages in `docs` (`doc_id`, `text`), adding `removed_spans`, `n_removed_words` and `cleaned_text`.

    Spans are end-exclusive code point offsets. Occurrences are ordered by `doc_id` (nulls last) and then by
    position, so duplicates within a document are also removed. Rows with the same ID and text count as one
    document and get the same result. All rows are kept, and texts without duplicates, including null and empty
    texts, are unchanged. Output columns overwrite existing ones of the same name.
    """
    with workspace(docs.sparkSession, "repeats") as materialiser:
        duplicates = [
            _find_duplicate_paragraphs(docs, config),
            _find_duplicate_anchors(docs, config, materialiser),
        ]
        position_aggs = F.collect_set("paragraph").alias("paragraphs"), F.collect_set(
            "word"
        ).alias("words")
        removals = materialise(
            union_by_name(duplicates).groupBy("key").agg(*position_aggs), "cuts"
        )

    @F.arrow_udf(
        "removed_spans array<struct<start: int, end: int>>, n_removed_words long, cleaned_text string"
    )
    def remove_duplicates(
        texts: pa.Array, paragraph_indices: pa.Array, anchor_starts: pa.Array
    ) -> pa.Array:
        rows = zip(texts, paragraph_indices.to_pylist(), anchor_starts.to_pylist())
        return pa.array(
            [
                _remove_marked_spans(text.as_py(), lines, starts, config.min_words)
                for text, lines, starts in rows
            ],
            REMOVAL_RESULT_TYPE,
        )

    def build_result_columns(lookup: Column) -> dict[str, Column]:
        return {
            result_col: remove_duplicates(
                F.when(lookup.isNotNull(), F.col("text")),
                lookup["paragraphs"],
                lookup["words"],
            )
        }

    result_col = unique_column_name(docs, "cut")
    cleaned_docs = with_struct_fields(
        with_lookup_columns(docs, document_key(), removals, build_result_columns),
        F.col(result_col),
    ).drop(result_col)
    return cleaned_docs.withColumn("cleaned_text", F.coalesce("cleaned_text", "text"))


def _find_duplicate_paragraphs(
    docs: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return the document `key` and line index of each `paragraph` that is not first in its similarity cluster."""
    lines = select_evaluated_once(
        docs, document_key().alias("document"), "text"
    ).select("document", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    eligible_lines = lines.filter(
        F.col("text").rlike(rf"^(?:\s*+\S++){{{config.min_words}}}")
    )
    paragraphs = eligible_lines.select(
        F.struct(F.col("document").alias("key"), "paragraph").alias("origin"), "text"
    )
    return later_copies(paragraphs, config.paragraphs).select("origin.*")


def _find_duplicate_anchors(
    docs: DataFrame, config: PassageDedupConfig, materialiser: Materialiser
) -> DataFrame:
    """Return the document `key` and starting `word` index of each anchor with an earlier, non-overlapping occurrence."""

    @F.arrow_udf("array<struct<anchor: long, check: long, word: int>>")
    def winnowed_anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, SLICE_BYTES):
            batch_anchors = [
                _select_anchors(text, config) for text in texts.to_pylist()
            ]
            offsets = np.cumsum(
                [0, *(len(starts) for *_, starts in batch_anchors)], dtype=np.int32
            )
            structs = pa.StructArray.from_arrays(
                map(np.concatenate, zip(*batch_anchors)), ["anchor", "check", "word"]
            )
            yield pa.ListArray.from_arrays(offsets, structs)

    doc_anchors = materialiser(
        docs.select(
            document_key().alias("key"), winnowed_anchors("text").alias("anchors")
        )
    )
    anchors = doc_anchors.select("key", F.inline("anchors"))
    duplicate_hashes = materialiser(
        anchors.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    candidates = materialiser(join_dimension(anchors, duplicate_hashes, "anchor"))
    first_occurrences = candidates.groupBy("anchor", "check").agg(
        F.min(F.struct("key", "word")).alias("first")
    )
    is_non_overlapping = (F.col("key") != F.col("first.key")) | (
        F.col("word") >= F.col("first.word") + config.min_words
    )
    return (
        join_dimension(candidates, first_occurrences, ["anchor", "check"])
        .filter(is_non_overlapping)
        .select("key", "word")
    )


def _select_anchors(
    text: str | None, config: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, checksum and start of the minimum-hash `min_words`-gram in each window of `sure_words` words."""
    word_hashes = hash_words(text)
    ngram_hashes = hash_ngrams(word_hashes, config.min_words)
    window_size = min(len(ngram_hashes), config.sure_words - config.min_words + 1)
    is_anchor = np.zeros(len(ngram_hashes), bool)
    if window_size:
        is_anchor[
            np.arange(len(ngram_hashes) - window_size + 1)
            + sliding_window_view(ngram_hashes, window_size).argmin(1)
        ] = True
    starts = np.flatnonzero(is_anchor).astype(np.int32)
    checksums = word_hashes[
        starts[:, None] + np.arange(config.min_words)
    ] @ polynomial_coefficients(config.min_words, MIX_MULTIPLIERS[0])
    return ngram_hashes[starts].view(np.int64), checksums.view(np.int64), starts


def _remove_marked_spans(
    text: str | None,
    paragraph_indices: list[int],
    anchor_starts: list[int],
    words_per_anchor: int,
) -> tuple:
    """Remove the given paragraphs and anchors, returning the removed spans, removed word count and cleaned text."""
    if text is None:
        return [], 0, None
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_spans = _find_true_runs(
        (code_points != ord(" "))
        & ((code_points < ord("\t")) | (code_points > ord("\r")))
    )
    is_removed = np.isin(
        np.searchsorted(np.flatnonzero(code_points == ord("\n")), word_spans[:, 0]),
        paragraph_indices,
    )
    for start in anchor_starts:
        is_removed[start : start + words_per_anchor] = True
    spans = [
        (int(word_spans[start_word, 0]), int(word_spans[end_word - 1, 1]))
        for start_word, end_word in _find_true_runs(is_removed)
    ]
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return (
        spans,
        int(is_removed.sum()),
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
