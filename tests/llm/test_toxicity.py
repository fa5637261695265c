"""Tests for the toxicity classifier. The insults and surrounding sentences are synthetic."""

from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronomart.llm.queries import (
    is_held_out,
    read_table,
    train_toxicity_model,
    toxicity_scores,
)
from chronomart.llm.string_kernel import SubsequenceKernel
from chronomart.llm.toxicity import fit_toxicity, build_training_sample, with_toxicity
from chronomart.operators.frames import from_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column_by_id,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

INSULTS = ["nincompoop", "blockhead", "dimwit", "numbskull"]


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    toxic_texts = [
        f"{generator.text(4)} {generator.choice(INSULTS)} {generator.text(3)}."
        for _ in range(100)
    ]
    return fit_toxicity_model(
        spark,
        [(text, True) for text in toxic_texts]
        + [(generator.text(8) + ".", False) for _ in range(600)],
    )


def fit_toxicity_model(spark, examples):
    rows = [{"text": text, "toxic": toxic} for text, toxic in examples]
    return fit_toxicity(from_records(spark, rows, "text string, toxic boolean"))


def make_labels_df(spark, labels):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    return from_records(spark, rows, "doc_id long, toxic int")


def test_kernel_equals_cosine_similarity_of_gap_weighted_subsequence_counts():
    def extract_features(string):
        padded, counts = f" {string} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            counts[tuple(padded[i] for i in indices)] += 0.6 ** (
                indices[2] - indices[0] + 1
            )
        return {
            subsequence: count / np.linalg.norm(list(counts.values()))
            for subsequence, count in counts.items()
        }

    landmarks = ["dimwit", "banana", "a", "émoi"]
    strings = ["dimwit", "dxiqmwit", "ananas", "a", "漢é🌿moi", "zzzz"]
    expected = [
        [
            sum(
                weight * extract_features(landmark).get(subsequence, 0)
                for subsequence, weight in extract_features(string).items()
            )
            for landmark in landmarks
        ]
        for string in strings
    ]
    kernel = SubsequenceKernel(landmarks)
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    assert kernel.gram(strings) == pytest.approx(np.array(expected), abs=1e-5)
    assert kernel.apply(kernel.folded(coefficients), strings) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    obfuscated_insults = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "nincomxpoop",
        "blockheaad",
        "numb-skulls",
        "nincmpoop",
    ]
    toxic_texts = [
        f"you are such an utter {insult} today" for insult in obfuscated_insults
    ] + ["all is well. " * 20_000 + "dimwit"]
    non_toxic_texts = [
        "you are such an utter delight today",
        "with dim light",
        "all is well. " * 20_000,
    ]
    predictions = collect_column_by_id(
        with_toxicity(make_documents(spark, toxic_texts + non_toxic_texts), model),
        "predicted",
    )
    assert predictions == dict(
        enumerate([1] * len(toxic_texts) + [0] * len(non_toxic_texts))
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(corpus_dir, "labels")
    }
    rows = toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    baseline_model = train_toxicity_model(docs, labels)
    flipped_model = train_toxicity_model(docs.repartition(5), flipped_labels)
    assert np.array_equal(baseline_model.machine.table, flipped_model.machine.table)
    assert np.array_equal(baseline_model.calibration, flipped_model.calibration)


def test_training_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [f"text {doc_id:03}" for doc_id in range(100)]), "toxic"
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(100)]
    )
    assert (
        to_sorted_tuples(
            build_training_sample(docs, labels, rows_per_label=20), "toxic"
        )
        == [(False,)] * 20 + [(True,)] * 10
    )
    assert build_training_sample(docs, labels, max_bytes=85).count() == 10
    edge_case_labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0), (777, 1)]
    )
    assert to_sorted_tuples(build_training_sample(docs, edge_case_labels)) == [
        ("text 001", True),
        ("text 003", False),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS)),
        "score",
        "predicted",
    )
    scores = to_sorted_tuples(with_toxicity(docs, model), "score", "predicted")
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 < score < 0.5 and not predicted for score, predicted in scores
    )
    assert with_toxicity(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "examples", [[], [("fine", False), (None, True)], [("dimwit", True), ("", False)]]
)
def test_model_trained_without_both_classes_predicts_non_toxic(spark, examples):
    scored = with_toxicity(
        make_documents(spark, ["dimwit", None]), fit_toxicity_model(spark, examples)
    )
    assert to_sorted_tuples(scored, "predicted") == [(0,), (0,)]
