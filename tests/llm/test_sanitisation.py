"""Tests for PII detection and redaction. All addresses, numbers and people are fictitious."""

import math
import re
from hashlib import sha256

from hypothesis import given, settings, strategies

from chronomart.llm.identifiers import find_identifier_spans
from chronomart.llm.queries import personal_data
from chronomart.llm.sanitisation import SanitisationPolicy, sanitise_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column_by_id,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"a_@. -(🌿٣",
    "@b.c",
    "1.2",
    ".0255",
    "256",
    "0000",
    "000000",
    "4242 4242",
    "+1",
]


@settings(max_examples=2000, database=None, deadline=None)
@given(strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_identifier_spans_match_reference_patterns(text):
    assert find_identifier_spans(text) == find_reference_pii_spans(text)


def test_sample_corpus_matches_reference_pii_spans(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    rows = personal_data(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_reference_pii_spans(texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in REFERENCE_PII_RULES
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialised_spans
        assert (
            row.sanitised_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
        ) == (not spans)


def test_generalises_or_redacts_only_identifying_terms(spark):
    texts = [
        "The beekeeper of Zorvath, mira@example.test, has glaucoma.",
        "MIRA@example.test is the Beekeeper from Zorvath with glaucoma and a cat.",
        "Write to once@example.test about the oboe.",
        "Quillon plays the theremin.",
        "The theremin of quillon",
        *(f"The beetle has an illness {'x' * i}" for i in range(30)),
    ]
    policy = SanitisationPolicy(
        protected_words=frozenset({"quillon"}), broader={"glaucoma": "illness"}
    )
    sanitised = collect_column_by_id(
        sanitise_documents(make_documents(spark, texts), policy), "sanitised_text"
    )
    assert [sanitised[doc_id] for doc_id in range(len(texts))] == [
        "The bee* of [TERM], [EMAIL], has illness.",
        "[EMAIL] is the bee* from [TERM] with illness and a cat.",
        "Write to [EMAIL] about the oboe.",
        "[NAME] plays the the*.",
        "The the* of [NAME]",
        *texts[5:],
    ]


def test_flags_terms_whose_pmi_exceeds_disclosure_threshold(spark):
    generator = TextGenerator(1)
    vocabulary = [f"w{word}" for word in generator.words(150)]
    emails = [f"p{i}@example.test" for i in range(8)]
    doc_tokens = [
        generator.sample(vocabulary, 9)
        + generator.sample(emails, generator.choice([0, 0, 1, 2]))
        for _ in range(60)
    ]
    doc_tokens += doc_tokens[:10]

    def probability(*words):
        return sum(set(words) <= set(tokens) for tokens in doc_tokens) / len(doc_tokens)

    def is_risky(word, email):
        distinct_docs = {
            tuple(tokens) for tokens in doc_tokens if word in tokens and email in tokens
        }
        lift = probability(word, email) / (probability(word) * probability(email))
        return len(distinct_docs) >= 2 and math.log(lift) > 0.61 * -math.log(
            probability(email)
        )

    docs = make_documents(spark, [" ".join(tokens) for tokens in doc_tokens])
    n_flagged = 0
    for row in sanitise_documents(
        docs, SanitisationPolicy(max_disclosure=0.61)
    ).collect():
        words, doc_emails = doc_tokens[row.doc_id][:9], doc_tokens[row.doc_id][9:]
        expected = [
            word for word in words if any(is_risky(word, email) for email in doc_emails)
        ]
        assert [
            row.text[span.start : span.end] for span in row.spans if span.kind == "term"
        ] == expected
        n_flagged += len(expected)
    assert n_flagged > 10


def test_handles_edge_case_rows_overlapping_spans_and_conflicting_columns(spark):
    pii_texts = [
        "🌿 +4242 4242 4242 42 and 10.0.0.1@example.test",
        "a" * 100_000 + " @ a@b.c",
    ]
    texts = [*EDGE_CASE_TEXTS, *pii_texts, pii_texts[0]]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "spans", "terms"
    )
    sanitised = sanitise_documents(docs)
    redacted_texts = ["🌿 [PHONE] and [EMAIL]"] * 2 + ["a" * 100_000 + " @ [EMAIL]"]
    assert to_sorted_tuples(sanitised, "sanitised_text") == to_sorted_tuples(
        make_documents(spark, [*EDGE_CASE_TEXTS, *redacted_texts]), "text"
    )
    assert set(to_sorted_tuples(sanitised, "terms", "odd.name")) == {
        ("terms", "odd.name")
    }
    spans = sanitised.filter(sanitised.text == pii_texts[0]).first().spans
    assert spans == [
        ("phone", 2, 20),
        ("card", 3, 20),
        ("email", 25, 46),
        ("ip", 25, 33),
    ]


def test_handles_entity_in_every_document_and_empty_input(spark):
    docs = make_documents(spark, ["ask a@b.c now", "ask a@b.c later"])
    assert to_sorted_tuples(sanitise_documents(docs), "sanitised_text") == [
        ("ask [EMAIL] later",),
        ("ask [EMAIL] now",),
    ]
    assert sanitise_documents(make_documents(spark, [])).isEmpty()
