"""Mask personal data and the terms that could disclose it.

Based on Sánchez and Batet, "C-sanitized: A privacy model for document redaction and sanitization" (2016).
An entity c has information content IC(c) = -log p(c), and a term t reveals PMI(c; t) = log(p(c | t) / p(c))
of it, with probabilities estimated from document frequencies. PMI / IC is the term's disclosure risk:
0 if it is independent of the entity, and 1 if it never occurs without it.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.batches import set_default_arrow_batch_size
from chronomart.llm.columns import (
    unique_column_name,
    text_hash_key,
    with_struct_fields,
    with_lookup_columns,
)
from chronomart.llm.identifiers import Span, find_identifier_spans
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import Materialiser, materialise, workspace

WORD = re.compile(r"\w+")
NAME, TERM = "name", "term"
SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
COUNT_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for protected entities, disclosure thresholds and term generalisation.

    Every direct identifier is a protected entity, as is each lower-case word in `protected_words`. A word is
    risky if its disclosure risk exceeds `max_disclosure` and it co-occurs with the entity in at least `min_texts`
    distinct texts; with a single text, every rare word would appear to fully disclose the entity. A word is
    generalised to its entry in `broader`, falling back to its first `stem_length` characters plus `*`.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    protected_words: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_length: int = 3

    def entity_spans(self, text: str) -> list[Span]:
        matches = WORD.finditer(text) if self.protected_words else ()
        name_spans = [
            Span(NAME, *match.span())
            for match in matches
            if match[0].lower() in self.protected_words
        ]
        return sorted(
            find_identifier_spans(text) + name_spans, key=lambda span: span.start
        )

    def generalised(self, term: str) -> str:
        return self.broader.get(term) or term[: self.stem_length] + "*"

    def terms(self, text: str) -> set[str]:
        """Return the distinct lower-cased words in `text` and their generalisations."""
        words = set(map(str.lower, WORD.findall(text)))
        return words.union(map(self.generalised, words))


def sanitise_documents(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Mask personal data in the `text` column, adding `spans` (sorted by start) and `sanitised_text`.

    Each entity is replaced by a tag such as `[EMAIL]`. In texts that mention it, each of its risky words gets
    a span of kind `term` and is generalised, or replaced by `[TERM]` if the generalisation is also risky.
    Texts without entities, including null and empty texts, are unchanged.

    Every row is kept and counts as a document, including duplicates. An entity that occurs in every document
    has no information content and so no risky words. Output columns overwrite existing ones of the same name.
    """

    @F.arrow_udf(SPANS_DDL)
    def entity_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [policy.entity_spans(text.as_py() or "") for text in texts], SPANS
        )

    @F.arrow_udf(f"spans {SPANS_DDL}, sanitised_text string")
    def mask_spans(texts: pa.Array, risky_terms: pa.Array) -> pa.Array:
        results = [
            _mask_text(text.as_py(), set(terms.as_py() or ()), policy)
            for text, terms in zip(texts, risky_terms)
        ]
        return pa.array(
            results, pa.struct([("spans", SPANS), ("sanitised_text", pa.string())])
        )

    set_default_arrow_batch_size(docs.sparkSession)
    has_entity = F.size(entity_spans("text")) > 0
    # Only documents that contain an entity are shuffled.
    pii_docs = materialise(docs.filter(has_entity), "personal-documents")
    with workspace(docs.sparkSession, "disclosure") as materialiser:
        risky_terms = materialise(
            _find_risky_terms(docs, pii_docs, policy, materialiser), "risky-terms"
        )
    result_col = unique_column_name(docs, "masked")
    masked_docs = with_lookup_columns(
        pii_docs,
        text_hash_key("text"),
        risky_terms,
        lambda lookup: {result_col: mask_spans("text", lookup["terms"])},
    )
    passthrough_columns = {
        "spans": F.array().cast(SPANS_DDL),
        "sanitised_text": F.col("text"),
    }
    non_pii_docs = docs.filter(~has_entity).withColumns(passthrough_columns)
    return non_pii_docs.unionByName(
        with_struct_fields(masked_docs, F.col(result_col)).drop(result_col)
    )


def disclosure_risk(
    joint_count: Column, term_count: Column, entity_count: Column, num_docs: int
) -> Column:
    """Compute PMI(c; t) / IC(c) from document counts, or null if the entity occurs in every document."""
    return 1 - F.try_divide(
        F.log(term_count / joint_count), F.log(num_docs / entity_count)
    )


def _find_risky_terms(
    docs: DataFrame,
    pii_docs: DataFrame,
    policy: SanitisationPolicy,
    materialiser: Materialiser,
) -> DataFrame:
    """Return, per text `key`, the `terms` that exceed the disclosure threshold for any entity in that text."""

    @F.arrow_udf("entities array<string>, terms array<string>")
    def entities_and_terms(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("entities", pa.list_(pa.string())), ("terms", pa.list_(pa.string()))]
        )
        return pa.concat_arrays(
            [
                pa.array(
                    [_extract_entities_and_terms(text.as_py(), policy)], result_type
                )
                for text in texts
            ]
        )

    by_text = pii_docs.groupBy(text_hash_key("text").alias("key"))
    distinct_texts = by_text.agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )
    parsed_texts = materialiser(
        distinct_texts.select("key", "copies", entities_and_terms("text").alias("has"))
    )
    entity_terms = (
        _find_recurring_entities(parsed_texts, policy, materialiser)
        .join(parsed_texts, "key")
        .withColumn("term", F.explode("has.terms"))
    )
    cooccurrences = entity_terms.groupBy("entity", "with_entity", "term").agg(
        F.sum("copies").alias("together"), F.count("*").alias("texts")
    )
    pair_counts = join_dimension(
        cooccurrences.filter(F.col("texts") >= policy.min_texts),
        _compute_document_frequencies(docs, policy),
        "term",
    )
    risk = disclosure_risk(
        F.col("together"), F.col("with_term"), F.col("with_entity"), docs.count()
    )
    risky_pairs = pair_counts.filter(risk > policy.max_disclosure).select(
        "entity", "term"
    )
    risky_terms = join_dimension(
        entity_terms.select("key", "entity", "term"), risky_pairs, ["entity", "term"]
    )
    return risky_terms.groupBy("key").agg(F.collect_set("term").alias("terms"))


def _find_recurring_entities(
    texts: DataFrame, policy: SanitisationPolicy, materialiser: Materialiser
) -> DataFrame:
    """Return (`entity`, text `key`) pairs and document counts for entities in at least `min_texts` texts.

    Entities that occur in exactly the same texts have the same risky terms, so only one representative is kept.
    Otherwise a duplicated address list would produce a cross product of its addresses and words.
    """
    mentions = texts.select("key", "copies", F.explode("has.entities").alias("entity"))
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("key")).alias("which"),
    )
    recurring = entity_stats.filter(F.col("texts") >= policy.min_texts)
    representatives = (
        recurring.groupBy("which", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("which")
    )
    return materialiser(
        join_dimension(mentions.drop("copies"), representatives, "entity")
    )


def _compute_document_frequencies(
    docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the document frequency of each `term` in the corpus, pre-aggregating within each partition."""

    def to_record_batch(counts: Counter) -> pa.RecordBatch:
        columns = {
            "term": pa.array(list(counts), pa.string()),
            "part": pa.array(list(counts.values()), pa.int64()),
        }
        return pa.record_batch(columns)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(policy.terms(text.as_py() or ""))
                if len(counts) > COUNT_BATCH_SIZE:
                    yield to_record_batch(counts)
                    counts.clear()
        yield to_record_batch(counts)

    partial_counts = docs.select("text").mapInArrow(
        count_terms, "term string, part long"
    )
    return partial_counts.groupBy("term").agg(F.sum("part").alias("with_term"))


def _extract_entities_and_terms(
    text: str, policy: SanitisationPolicy
) -> tuple[list[str], list[str]]:
    """Return the normalised entities in `text` and the terms outside their spans."""
    spans = policy.entity_spans(text)
    values = ((kind, text[start:end].lower()) for kind, start, end in spans)
    entities = {
        re.sub(r"\D", "", value) if kind in ("card", "phone") else value
        for kind, value in values
    }
    return list(entities), list(policy.terms(_blank_spans(text, spans)))


def _mask_text(
    text: str, risky_terms: set[str], policy: SanitisationPolicy
) -> tuple[list[Span], str]:
    """Return the spans of all entities and risky terms, and the text with those spans masked."""
    entity_spans = policy.entity_spans(text)
    replacements = {span: f"[{span.kind.upper()}]" for span in entity_spans}
    for match in WORD.finditer(_blank_spans(text, entity_spans)) if risky_terms else ():
        if (term := match[0].lower()) in risky_terms:
            generalised = policy.generalised(term)
            replacements[Span(TERM, *match.span())] = (
                "[TERM]"
                if generalised in risky_terms or generalised == term + "*"
                else generalised
            )
    spans = sorted(replacements, key=lambda span: span.start)
    parts, offset = [], 0
    for span in spans:
        if span.end > offset:
            parts += [text[offset : span.start], replacements[span]]
            offset = span.end
    return spans, "".join([*parts, text[offset:]])


def _blank_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with spaces, preserving character offsets."""
    characters = list(text)
    for _, start, end in spans:
        characters[start:end] = " " * (end - start)
    return "".join(characters)
