import numpy as np
import pytest
from pyspark.sql import functions as F

from chronomart.definitions import get_definition
from chronomart.llm import similarity
from chronomart.llm.minhash import MinHash
from chronomart.llm.near_duplicates import drop_near_duplicates, with_duplicate_groups
from chronomart.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column_by_id,
    make_documents,
    brute_force_components,
    run_sql,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def components_by_all_pairs(texts):
    shingles = [shingle_set(text) for text in texts]
    return brute_force_components(
        range(len(shingles)),
        lambda a, b: 4 * len(shingles[a] & shingles[b])
        >= 3 * len(shingles[a] | shingles[b])
        > 0,
    )


def make_near_duplicate_corpus():
    """Generate near-duplicates, transitive chains and shared passages, with many pairs just above and below the Jaccard threshold."""
    generator = TextGenerator(3)
    template = generator.text(120)
    passage = generator.text(80)
    words = generator.words(400)
    texts = [generator.edited(template, generator.randint(1, 5)) for _ in range(150)]
    texts += [
        f"{generator.text(generator.randint(8, 40))} {passage}" for _ in range(150)
    ]
    texts += [generator.edited(text, 2) for text in generator.sample(texts, 80)]
    texts += [
        " ".join(words[start : start + 39])
        for start in [*range(0, 150, 5), *range(151, 300, 6)]
    ]
    generator.shuffle(texts)
    return texts


def test_sample_corpus_matches_sql_definition(spark, corpus_dir):
    expected = run_sql(corpus_dir, get_definition("near_duplicate_groups"))
    assert to_sorted_tuples(
        near_duplicate_groups(spark, corpus_dir)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("crowded", [1, similarity.CROWDED_BUCKET, 10**6])
def test_components_are_independent_of_bucket_size_threshold(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded)
    texts = make_near_duplicate_corpus()
    expected = components_by_all_pairs(texts)
    assert 100 < len(set(expected.values())) < 300
    assert (
        collect_column_by_id(
            with_duplicate_groups(make_documents(spark, texts)), "component_id"
        )
        == expected
    )


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs have their full shingle sets compared in each pass."""
    pair_counts = []
    original_confirmed = similarity._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(similarity, "_confirmed", count_and_confirm)
    return pair_counts


def test_avoids_all_pairs_comparison_when_original_is_missing(
    spark, monkeypatch, compared
):
    monkeypatch.setattr(similarity, "FIRST_PARTNERS", 8)
    generator = TextGenerator(6)
    template = generator.text(60)
    texts = [generator.edited(template, 1) for _ in range(2000)]
    texts = [
        text
        for text in texts
        if text[:40] == template[:40] and text[-40:] == template[-40:]
    ]
    groups = with_duplicate_groups(make_documents(spark, texts))
    assert collect_column_by_id(groups, "component_id") == components_by_all_pairs(
        texts
    )
    assert len(compared) > 2 and sum(compared) < len(texts) ** 2 / 10


def test_large_component_needs_few_comparisons_per_document(spark, compared):
    generator = TextGenerator(4)
    template = generator.text(150)
    texts = [template] * 1000 + [
        generator.edited(template, generator.randint(1, 6)) for _ in range(3000)
    ]
    template_shingles = shingle_set(template)
    n_matches = sum(
        4 * len(shingles & template_shingles) >= 3 * len(shingles | template_shingles)
        for shingles in map(shingle_set, texts)
    )
    assert (
        with_duplicate_groups(make_documents(spark, texts))
        .filter("component_id = 0")
        .count()
        >= n_matches
    )
    assert sum(compared) < 3 * len(texts)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(spark, bits):
    generator = TextGenerator(5)
    minhash = MinHash(bits=bits)
    pairs = [
        (text, generator.edited(text, n_edits))
        for n_edits in (0, 3, 12, 100)
        for text in map(generator.text, [100] * 50)
    ]
    docs = make_documents(spark, ["|".join(pair) for pair in pairs])
    left_sketch, right_sketch = (
        minhash.sketch(F.split("text", r"\|")[side])["packed"] for side in (0, 1)
    )
    sketches = docs.select(
        "doc_id", left_sketch.alias("one"), right_sketch.alias("other")
    )
    assert sketches.select(F.size("one")).first()[0] * 64 == minhash.hashes * bits
    estimates = collect_column_by_id(
        sketches.withColumn("estimate", minhash.estimate(F.col("one"), F.col("other"))),
        "estimate",
    )
    shingle_pairs = [tuple(map(shingle_set, pair)) for pair in pairs]
    errors = np.array(
        [
            estimates[doc_id] - len(a & b) / len(a | b)
            for doc_id, (a, b) in enumerate(shingle_pairs)
        ]
    )
    assert np.abs(errors.reshape(4, -1).mean(axis=1)).max() < 0.025
    assert np.abs(errors).max() < 0.25


def test_band_count_is_tuned_to_miss_rate():
    assert (
        MinHash().bands,
        MinHash(miss_rate=1e-2).bands,
        MinHash(min_percent=90).bands,
    ) == (37, 13, 13)
    with pytest.raises(ValueError, match="bands"):
        MinHash(min_percent=30)


def test_handles_edge_case_and_short_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two\tTHREE",
        "one two three",
        "one two",
        "É",
        "é",
    ]
    groups = with_duplicate_groups(make_documents(spark, texts))
    assert collect_column_by_id(groups, "component_id") == components_by_all_pairs(
        texts
    )
    assert collect_column_by_id(groups, "n_shingles") == {
        doc_id: len(shingle_set(text)) for doc_id, text in enumerate(texts)
    }


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    texts = ["a b", "a b", "c d", "c d", "e f", "", ""]
    ids = [1, 1, 1, None, None, 7, 8]
    docs = with_conflicting_columns(make_documents(spark, texts, ids), "kept")
    assert to_sorted_tuples(
        with_duplicate_groups(docs), "doc_id", "text", "component_id", "kept", "key"
    ) == [
        (None, "c d", 1, False, "key"),
        (None, "e f", None, True, "key"),
        (1, "a b", 1, True, "key"),
        (1, "a b", 1, True, "key"),
        (1, "c d", 1, True, "key"),
        (7, "", 7, True, "key"),
        (8, "", 8, True, "key"),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == [
        (None, "e f"),
        (1, "a b"),
        (1, "c d"),
        (7, ""),
        (8, ""),
    ]


def test_handles_empty_input(spark):
    assert with_duplicate_groups(make_documents(spark, [])).isEmpty()
