import random
import re

import pytest

from chronomart.definitions import get_definition
from chronomart.llm import decontamination
from chronomart.llm.decontamination import with_contamination
from chronomart.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    run_sql,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def items(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def words_of(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(text, benchmark):
    words = words_of(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(words_of, benchmark)):
        length = min(13, len(item))
        ngrams = {
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if item
        }
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_item_ids),
        0 < len(words) <= 20 * len(hit_positions),
    )


def test_sample_corpus_matches_sql_definition_without_python_udfs(spark, corpus_dir):
    result = benchmark_contamination(spark, corpus_dir)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        run_sql(corpus_dir, get_definition("benchmark_contamination"))
    )
    assert not result.filter("contaminated").isEmpty()
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "cells", [1, decontamination.SIEVE_CELLS], ids=["saturated sieve", "sparse sieve"]
)
def test_handles_overlapping_short_and_near_miss_ngrams(spark, monkeypatch, cells):
    monkeypatch.setattr(decontamination, "SIEVE_CELLS", cells)
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    benchmark = [
        *map(generate_text, [30, 30, 14, 13, 12, 8]),
        "É",
        "x",
        "🌿 漢字 é",
        "word " * 14,
        "...",
        "",
        None,
    ]
    texts = [
        *(generate_text(rng.randint(1, 300)) for _ in range(100)),
        *benchmark,
        "é",
        *EDGE_CASE_TEXTS,
    ]
    result = with_contamination(make_documents(spark, texts), items(spark, benchmark))
    assert to_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (doc_id, *brute_force_contamination(text, benchmark))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_threshold_boundary_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    generator = TextGenerator(2)
    item = generator.text(13)
    texts = [
        f"{generator.text(247)} {item}",
        f"{item} {generator.text(248)}",
        item,
        item,
        "unnamed item",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [1, 1, None, None, 2]),
        "n_hit",
        "window",
        "item_id",
    )
    result = with_contamination(
        docs,
        with_conflicting_columns(
            items(spark, [item, item, "Unnamed item"], [9, 9, None])
        ),
    )
    assert sorted(
        result.select(
            "n_words", "hit_spans", "item_ids", "contaminated", "item_id"
        ).collect()
    ) == [
        (2, [(0, 2)], [], True, "item_id"),
        (13, [(0, 13)], [9], True, "item_id"),
        (13, [(0, 13)], [9], True, "item_id"),
        (260, [(247, 260)], [9], True, "item_id"),
        (261, [(0, 13)], [9], False, "item_id"),
    ]


def test_handles_empty_tables(spark):
    without_items = with_contamination(make_documents(spark, ["a b"]), items(spark, []))
    assert to_sorted_tuples(without_items, "n_hit", "contaminated") == [(0, False)]
    assert with_contamination(
        make_documents(spark, []), items(spark, ["a b"])
    ).isEmpty()
