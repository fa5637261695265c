"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

The SVM assigns each word a margin, and a sentence takes the maximum margin of its words. Labels may apply to
whole documents in which most sentences are non-toxic, so training alternates between fitting the SVM
and selecting a witness word to represent each sentence (Andrews et al., "Support Vector Machines for
Multiple-Instance Learning", 2002). Scores depend only on the text.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.batches import (
    BatchCache,
    set_default_arrow_batch_size,
    slice_batches,
)
from chronomart.llm.columns import or_empty
from chronomart.llm.string_kernel import KernelMachine, SubsequenceKernel
from chronomart.operators.frames import union_by_name

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
SPELLED_OUT = re.compile(r" \w(?: \w){2,}(?!\w)")
NON_ALPHANUMERIC = re.compile(r"[\W_]+")
# Longer words are split into overlapping pieces of this length to bound the cost of the kernel.
PIECE_LENGTH = 16
TOP_K_WORDS = 3
SLICE_BYTES = 1 << 20
REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and its logistic calibration: weights for a text's top margins, then an intercept."""

    machine: KernelMachine | None
    calibration: np.ndarray

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margin_cache = BatchCache(
            partial(_compute_token_margins, self.machine), REMEMBERED_WORDS
        )
        for texts in slice_batches(batches, SLICE_BYTES):
            yield pa.array(
                _sigmoid(
                    _build_margin_features(texts.to_pylist(), margin_cache)
                    @ self.calibration
                )
            )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, and `predicted`: 1 if the score is at least 0.5, else 0.

    Null or empty text scores the same as clearly non-toxic text, and text length does not dilute a toxic word.
    All rows are preserved, and existing columns with the same names are overwritten.
    """

    @F.arrow_udf("double")
    def toxicity_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from model.scores(batches)

    set_default_arrow_batch_size(docs.sparkSession)
    scored = docs.withColumn("score", toxicity_scores("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def build_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    max_bytes: int = 32 << 20,
) -> DataFrame:
    """Sample distinct, untruncated texts from `docs` by hash and label them from `labels` (`doc_id`, `toxic`).

    The sample is capped at `rows_per_label` ids per label and `max_bytes` of text. Null ids and labels are
    ignored, and an id or text with conflicting labels is treated as toxic.
    """
    valid_labels = labels.filter(
        F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    ids_by_label = (
        valid_labels.filter(F.col("toxic") == label) for label in (False, True)
    )
    sampled_ids = union_by_name(
        ids.orderBy(F.xxhash64("doc_id")).limit(rows_per_label) for ids in ids_by_label
    )
    text_hash = F.xxhash64("text")
    text_bytes = F.octet_length("text")
    texts = docs.select("doc_id", or_empty("text").alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    texts = texts.filter(text_bytes <= max_bytes)
    sizes = (
        texts.select(text_hash.alias("draw"), text_bytes)
        .distinct()
        .orderBy("draw")
        .take(2 * rows_per_label)
    )
    num_within_budget = np.searchsorted(
        np.cumsum([text_bytes for _, text_bytes in sizes]), max_bytes, "right"
    )
    hash_cutoff = sizes[num_within_budget - 1].draw if sizes else None
    return (
        texts.filter(text_hash <= hash_cutoff)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def fit_toxicity(
    sample: DataFrame,
    num_landmarks: int = 512,
    decay: float = 0.6,
    cost: float = 10.0,
    num_iterations: int = 4,
) -> ToxicityModel:
    """Fit a model in a single task on a bounded `sample` of sentences or longer texts (`text`, `toxic`).

    Rows containing nulls are ignored. If either class has no words, no classifier is trained and every
    score is close to 0.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted(
            (row["text"], row["toxic"])
            for batch in batches
            for row in batch.to_pylist()
        )
        if svm := _fit_kernel_machine(
            examples, num_landmarks, decay, cost, num_iterations
        ):
            params = (
                svm.kernel.landmarks,
                svm.table.tobytes(),
                svm.bias,
                _fit_calibration(svm, examples),
            )
            yield pa.record_batch(
                [[param] for param in params],
                ["landmarks", "table", "bias", "calibration"],
            )

    labelled = (
        sample.select("text", F.col("toxic").cast("boolean")).dropna().repartition(1)
    )
    model_params = labelled.mapInArrow(
        fit_partition,
        "landmarks array<string>, table binary, bias double, calibration array<double>",
    )
    if row := model_params.first():
        svm = KernelMachine(
            SubsequenceKernel(row.landmarks, decay),
            np.frombuffer(row.table, np.float32),
            row.bias,
        )
        return ToxicityModel(svm, np.array(row.calibration))
    return ToxicityModel(None, np.array([*[0.0] * TOP_K_WORDS, -10.0]))


def _fit_kernel_machine(
    examples: Sequence[tuple[str, bool]],
    num_landmarks: int,
    decay: float,
    cost: float,
    num_iterations: int,
) -> KernelMachine | None:
    """Fit the SVM iteratively, using each toxic sentence's top word as a positive and mining hard negatives."""
    sentences = _Sentences(examples)
    if not sentences.has_both_labels:
        return None
    margins = sentences.suspicion()
    toxic_mask = sentences.suspected(margins)
    negatives = np.zeros(0, np.int64)
    for _ in range(num_iterations):
        top_words = sentences.worst_words(margins)
        positives, counts = np.unique(top_words[toxic_mask], return_counts=True)
        negative_candidates = np.setdiff1d(
            top_words[~sentences.from_toxic_text], negatives
        )
        negatives = np.concatenate(
            [
                negatives,
                _top_words_by_margin(negative_candidates, margins, 2 * num_landmarks),
            ]
        )
        landmarks = positives[np.argsort(-counts, kind="stable")[: num_landmarks // 2]]
        landmarks = np.concatenate(
            [
                landmarks,
                _top_words_by_margin(
                    negatives, margins, num_landmarks - len(landmarks)
                ),
            ]
        )
        svm = KernelMachine.fit(
            SubsequenceKernel(sentences.words[landmarks].tolist(), decay),
            sentences.words[np.concatenate([positives, negatives])],
            np.repeat([1.0, -1.0], [len(positives), len(negatives)]),
            cost
            * np.sqrt(np.concatenate([counts, sentences.harmless_texts[negatives]])),
        )
        margins = svm.margins(sentences.words)
    return svm


class _Sentences:
    """Labelled texts split into sentences and encoded as indices into the `words` vocabulary."""

    def __init__(self, examples: Sequence[tuple[str, bool]]):
        vocab: dict[str, int] = {}
        lengths, text_ids, self._texts = [], [], []
        for text_id, (text, _) in enumerate(examples):
            sentences = map(_tokenise, SENTENCE_END.split(text))
            tokenised = [
                [piece for token in tokens for piece in _split_token(token)]
                for tokens in sentences
            ]
            lengths += [len(words) for words in tokenised if words]
            text_ids += [text_id for words in tokenised if words]
            self._texts.append(
                np.int32(
                    [
                        vocab.setdefault(word, len(vocab))
                        for words in tokenised
                        for word in words
                    ]
                )
            )
        self.words = np.array(list(vocab), object)
        self._labels = np.array([is_toxic for _, is_toxic in examples], bool)
        self._text_of = np.array(text_ids, int)
        self._starts = np.cumsum([0, *lengths[:-1]])
        self.from_toxic_text = self._labels[self._text_of]
        self.has_both_labels = len(np.unique(self.from_toxic_text)) == 2
        self.harmless_texts, self._toxic_weight = np.zeros((2, len(vocab)))
        for text, is_toxic in zip(self._texts, self._labels):
            words, counts = np.unique(text, return_counts=True)
            self.harmless_texts[words] += not is_toxic
            self._toxic_weight[words] += is_toxic * (1 + np.log(counts))

    def suspicion(self) -> np.ndarray:
        """Return initial word scores: the highest toxic to non-toxic frequency ratio of a word or its 4-grams."""
        toxic_freq, non_toxic_freq = Counter(), Counter()
        for word, weight, doc_freq in zip(
            self.words, map(float, self._toxic_weight), map(float, self.harmless_texts)
        ):
            for ngram in _char_ngrams(word):
                toxic_freq[ngram] += weight
                non_toxic_freq[ngram] += doc_freq
        odds = {
            ngram: weight / (non_toxic_freq[ngram] + 1)
            for ngram, weight in toxic_freq.items()
        }
        ngram_scores = np.fromiter(
            (max(map(odds.get, _char_ngrams(word)), default=0) for word in self.words),
            float,
        )
        return np.maximum(ngram_scores, self._toxic_weight / (self.harmless_texts + 1))

    def suspected(self, word_scores: np.ndarray) -> np.ndarray:
        """Return a mask of the sentences in toxic texts that score at least half of their text's maximum."""
        sentence_scores = word_scores[self.worst_words(word_scores)]
        text_scores = np.zeros(len(self._labels))
        np.maximum.at(text_scores, self._text_of, sentence_scores)
        return self.from_toxic_text & (
            2 * sentence_scores >= text_scores[self._text_of]
        )

    def worst_words(self, margins: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of the highest-margin word in each sentence."""
        order = np.argsort(margins, kind="stable")
        ranks = np.argsort(order).astype(np.int32)
        return order[
            np.maximum.reduceat(ranks[np.concatenate(self._texts)], self._starts)
        ]


def _tokenise(text: str | None) -> list[str]:
    """Split text on whitespace, merging spaced-out letters such as "o n e" into a single token."""
    return SPELLED_OUT.sub(
        lambda match: " " + match[0].replace(" ", ""),
        " " + (text or "").replace("\n", " "),
    ).split()


def _split_token(token: str) -> list[str]:
    """Lowercase a token, strip non-alphanumeric characters and split it into overlapping pieces if too long."""
    word = NON_ALPHANUMERIC.sub("", token.lower())
    stride = PIECE_LENGTH // 2
    if len(word) <= PIECE_LENGTH:
        return [word] if word else []
    return [
        word[start : start + PIECE_LENGTH]
        for start in range(0, len(word) - stride, stride)
    ]


def _char_ngrams(word: str) -> set[str]:
    padded = f" {word} "
    return {padded[start : start + 4] for start in range(len(padded) - 3)}


def _top_words_by_margin(
    word_ids: np.ndarray, margins: np.ndarray, top_k: int
) -> np.ndarray:
    return word_ids[np.argsort(-margins[word_ids], kind="stable")[:top_k]]


def _compute_token_margins(
    svm: KernelMachine | None, tokens: Sequence[str]
) -> pa.Array:
    """Return the maximum margin over each token's pieces, clipped to [-1, 1]."""
    margins = np.full(len(tokens), -1, np.float32)
    if svm:
        token_pieces = [_split_token(token) for token in tokens]
        token_indices = np.repeat(
            np.arange(len(tokens)), [len(pieces) for pieces in token_pieces]
        )
        np.maximum.at(
            margins,
            token_indices,
            svm.margins([piece for pieces in token_pieces for piece in pieces]),
        )
    return pa.array(margins.clip(max=1))


def _build_margin_features(
    texts: Sequence[str | None], margin_cache: BatchCache
) -> np.ndarray:
    """Build one feature row per text: its top word margins, padded with -1, and a constant 1 for the intercept."""
    tokens = pa.array(map(_tokenise, texts), pa.list_(pa.string()), size=len(texts))
    features = np.tile([*[-1.0] * TOP_K_WORDS, 1.0], (len(texts), 1))
    for row, margins in zip(
        features,
        np.split(
            margin_cache.values_of(tokens.values).to_numpy(),
            tokens.offsets.to_numpy()[1:-1],
        ),
    ):
        top_margins = -np.sort(-margins)[:TOP_K_WORDS]
        row[: len(top_margins)] = top_margins
    return features


def _fit_calibration(
    svm: KernelMachine, examples: Sequence[tuple[str, bool]]
) -> np.ndarray:
    """Fit an L2-regularised logistic regression of labels on margin features using Newton's method."""
    margin_cache = BatchCache(partial(_compute_token_margins, svm), REMEMBERED_WORDS)
    texts, labels = zip(*examples)
    features = np.vstack(
        [
            _build_margin_features(batch.to_pylist(), margin_cache)
            for batch in slice_batches([pa.array(texts)], SLICE_BYTES)
        ]
    )
    weights = np.zeros(features.shape[1])
    l2_penalty = 0.1
    for _ in range(30):
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))
