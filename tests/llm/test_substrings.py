from collections import Counter

from chronomart.llm.queries import repeated_passages
from chronomart.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column_by_id,
    make_documents,
    shingle_set,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def word_ngrams(text, n):
    words = text.encode().lower().split()
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def test_keeps_first_near_duplicate_paragraph_per_component(spark):
    generator = TextGenerator(1)
    original = generator.words(60)
    one_edit = [*original[:20], "changed", *original[21:]]
    two_edits = [*one_edit[:40], "changed", *one_edit[41:]]
    dissimilar = [
        word if position % 12 else "other" for position, word in enumerate(original)
    ]
    texts = [
        f"Title {doc_id}\n{' '.join(words)}\nEnd"
        for doc_id, words in enumerate([original, two_edits, one_edit, dissimilar])
    ]
    cleaned = collect_column_by_id(
        remove_repeated_passages(make_documents(spark, texts)), "cleaned_text"
    )
    assert cleaned == {
        0: texts[0],
        1: "Title 1\n\nEnd",
        2: "Title 2\n\nEnd",
        3: texts[3],
    }


def test_detects_repeated_passages_within_paragraphs_and_across_lines(spark):
    generator = TextGenerator(2)
    passages = [generator.text(50) for _ in range(20)]
    passage_copies = [
        *passages,
        *passages,
        *(passage.replace(" ", "\n") for passage in passages),
    ]
    contexts = [(generator.text(70), generator.text(70)) for _ in passage_copies]
    texts = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(passage_copies, contexts)
    ]
    short_passage = generator.text(31)
    texts += [
        f"{generator.text(40)}\n{short_passage}\n{generator.text(40)}" for _ in range(5)
    ]
    for row in remove_repeated_passages(make_documents(spark, texts)).collect():
        if 20 <= row.doc_id < 60:
            prefix, suffix = contexts[row.doc_id]
            assert 32 <= row.n_removed_words <= 50
            assert row.cleaned_text.startswith(prefix) and row.cleaned_text.endswith(
                suffix
            )
        else:
            assert (row.removed_spans, row.cleaned_text) == ([], row.text)


def test_deduplicates_long_passages_and_preserves_unique_text_in_sample_corpus(
    spark, corpus_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    ngram_counts = Counter(
        ngram for text in texts.values() for ngram in word_ngrams(text, 5)
    )
    retained_ngram_counts = Counter()
    n_removed_spans = 0
    for row in repeated_passages(spark, corpus_dir).collect():
        text = texts[row.doc_id]
        boundaries = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            len(text),
        ]
        retained_segments = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        assert "".join(retained_segments) == row.cleaned_text
        assert row.n_removed_words == len(word_ngrams(text, 1)) - len(
            word_ngrams(row.cleaned_text, 1)
        )
        retained_ngram_counts.update(
            {
                hash(ngram)
                for segment in retained_segments
                for ngram in word_ngrams(segment, 50)
            }
        )
        for start, end in row.removed_spans:
            span_ngrams, n_removed_spans = (
                word_ngrams(text[start:end], 5),
                n_removed_spans + 1,
            )
            assert sum(ngram_counts[ngram] > 1 for ngram in span_ngrams) >= 0.7 * len(
                shingle_set(text[start:end])
            )
    assert n_removed_spans > 100
    assert max(retained_ngram_counts.values()) == 1


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    passage = TextGenerator(3).text(40)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"🌿\n{passage}",
        f"{passage}\n{passage}",
    ]
    docs = make_documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, 30]
    )
    cleaned = remove_repeated_passages(
        with_conflicting_columns(docs, "cleaned_text", "paragraphs")
    )
    actual = to_sorted_tuples(cleaned, "doc_id", "cleaned_text", "paragraphs")
    assert actual[0] == (None, "🌿\n", "paragraphs")
    assert [text for _, text, _ in actual[-3:]] == [passage, passage, ""]
    for (_, text, _), original in zip(actual[1:], EDGE_CASE_TEXTS):
        # A text of one repeated word keeps its first 32 words (the first occurrence) and last 18 (the duplicate span's boundary).
        assert text == original or text.split() == ["word"] * (32 + 18)
    assert cleaned.filter("doc_id IS NULL").first().removed_spans == [
        (2, 2 + len(passage))
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
