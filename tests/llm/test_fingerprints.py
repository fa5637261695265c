import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronomart.llm.fingerprints import (
    compute_fingerprints,
    estimate_similarity,
    log_frequency,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

WEIGHTS = {
    "logarithmic": (log_frequency, lambda count: 1 + math.log(count)),
    "linear": (lambda count: count, float),
    "fractional": (lambda count: count / 50, lambda count: count / 50),
}


@pytest.mark.parametrize("name", WEIGHTS)
def test_sample_collision_rate_matches_generalised_jaccard_similarity(spark, name):
    generator, (spark_weight, python_weight) = TextGenerator(1), WEIGHTS[name]
    cases = [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([20, 1, 1], [1, 1, 20]),
        ([1, 2, 3], [2, 4, 6]),
    ]
    cases += [([1], [9]), ([1, 0], [0, 1])]
    texts, pairs_per_case = [], 200
    for count_pair in cases:
        for _ in range(pairs_per_case):
            terms = generator.words(4)
            texts += [
                " ".join(Counter(dict(zip(terms, counts))).elements())
                for counts in count_pair
            ]
    fingerprints = collect_column_by_id(
        compute_fingerprints(
            make_documents(spark, texts), samples=32, weight=spark_weight
        ),
        "fingerprint",
    )
    samples = np.array(
        [re.findall("....", fingerprints[doc_id]) for doc_id in range(len(texts))]
    )
    collision_rates = (
        (samples[::2] == samples[1::2]).reshape(len(cases), -1).mean(axis=1)
    )
    weights = [
        np.array(
            [
                [count and python_weight(count) for count in counts]
                for counts in count_pair
            ]
        )
        for count_pair in cases
    ]
    assert collision_rates == pytest.approx(
        [pair.min(axis=0).sum() / pair.max(axis=0).sum() for pair in weights], abs=0.025
    )


def test_handles_edge_case_rows_and_equivalent_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One, two; two", "two one TWO"]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "term", "terms", "weight", "keys", "fingerprint"
    )
    result = compute_fingerprints(docs.unionByName(docs))
    fingerprints = [fingerprint for _, fingerprint in to_sorted_tuples(result)]
    assert len(fingerprints) == len(texts) and all(
        re.fullmatch("[0-9a-f]{256}", fingerprint) for fingerprint in fingerprints
    )
    assert (
        fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) : -2]
    )
    assert fingerprints[0] == fingerprints[1] and fingerprints[-2] == fingerprints[-1]
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS)
    plan = result._jdf.queryExecution().sparkPlan().toString()
    assert "Python" not in plan and plan.count("HashAggregate") == 2


def test_handles_null_ids_and_empty_input_and_estimates_similarity(spark):
    assert (
        compute_fingerprints(
            make_documents(spark, ["a", "b"], [None, None]), samples=2
        ).count()
        == 2
    )
    assert compute_fingerprints(make_documents(spark, []), samples=2).isEmpty()
    assert (
        spark.range(1)
        .select(
            estimate_similarity(F.lit("00001111abcd2222"), F.lit("00001112abcd2222"))
        )
        .first()[0]
        == 0.75
    )
