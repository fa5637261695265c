"""End-to-end pipeline tests. The corpus, including its insults and addresses, is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chronomart.llm.bpe import Vocabulary
from chronomart.llm.queries import read_table
from chronomart.operators.frames import from_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def write_corpus(spark, corpus_path, rows, labels, benchmark_texts):
    docs = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_with_metadata = docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    tables = {
        "documents": with_conflicting_columns(
            docs_with_metadata, "score", "predicted", "kept", "contaminated", "spans"
        ),
        "labels": from_records(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_documents(spark, benchmark_texts).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_path}/{name}.parquet")
    return str(corpus_path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(1)
    base_text = generator.text(200)
    benchmark_text = generator.text(20)
    non_toxic_rows = [(doc_id, generator.text(30)) for doc_id in range(100, 200)]
    toxic_rows = [
        (doc_id, f"{generator.text(15)} nincompoop {generator.text(15)} nincompoop")
        for doc_id in range(200, 230)
    ]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 300), (None, generator.text(9))]
    target_rows = [
        (1, f"{base_text} nincompoop nincompoop"),
        (2, base_text),
        (2, base_text),
        (3, generator.edited(base_text, 2)),
    ]
    target_rows += [
        (4, f"{generator.text(50)} {benchmark_text}"),
        (5, "Write to mira@example.test today"),
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 200)}
        for doc_id, _ in non_toxic_rows + toxic_rows
    ]
    corpus_path = write_corpus(
        spark,
        tmp_path,
        target_rows + non_toxic_rows + toxic_rows + edge_case_rows,
        labels,
        [benchmark_text],
    )

    docs = original = read_table(spark, corpus_path, "documents")
    unchanged_rows = to_sorted_tuples(
        original.filter("doc_id IS NULL OR doc_id >= 300 OR doc_id BETWEEN 100 AND 199")
    )
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[2, 2, 3, 4, 5], [2, 4, 5], [2, 5], [2, 5]]
    ):
        stage(spark, docs, corpus_path).write.parquet(f"{corpus_path}/{name}.parquet")
        docs = read_table(spark, corpus_path, name)
        assert docs.schema == original.schema
        assert to_sorted_tuples(docs.filter("doc_id < 100"), "doc_id") == [
            (doc_id,) for doc_id in expected_ids
        ]
        assert (
            to_sorted_tuples(docs.filter("doc_id IS NULL OR doc_id >= 100"))
            == unchanged_rows
        )
    assert to_sorted_tuples(docs.filter("doc_id = 5"), "text", "n_chars") == [
        ("Write to [EMAIL] today", 22)
    ]

    tokens_by_rank = {rank: token for token, rank in Vocabulary.read().ranks.items()}
    encoded = to_sorted_tuples(
        corpus_pipeline.run(spark, corpus_path), "doc_id", "token_ids", "lossless"
    )
    decoded = [
        (
            doc_id,
            b"".join(map(tokens_by_rank.get, np.frombuffer(token_ids, "<u4"))),
            lossless,
        )
        for doc_id, token_ids, lossless in encoded
    ]
    assert decoded == [
        (doc_id, (text or "").encode(), True)
        for doc_id, text in to_sorted_tuples(docs, "doc_id", "text")
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows):
    encoded = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert to_sorted_tuples(encoded, "doc_id", "n_tokens") == [(None, 0)] * len(rows)
