import random
import unicodedata
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from chronomart.llm import bpe
from chronomart.llm.bpe import Vocabulary, with_decoded, with_tokens
from chronomart.llm.queries import bpe_round_trip
from chronomart.operators.frames import from_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

BYTE_VOCABULARY = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


def encode_with_tiktoken(vocabulary, texts):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def test_sample_corpus_encoding_matches_tiktoken(spark, corpus_dir, vocabulary):
    rows = read_table_rows(corpus_dir, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row, ids in zip(
            rows, encode_with_tiktoken(vocabulary, [row["text"] for row in rows])
        )
    ]
    assert to_sorted_tuples(bpe_round_trip(spark, corpus_dir)) == sorted(expected)


def test_edge_case_texts_round_trip_with_small_slices_and_cache(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 2000)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    alphabet = "ab e'sT'll  \n\t\r\x1c\x85  ​﻿01²٣Ⅷ.!é́ß漢か🌿"
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " " * 3000 + "x",
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
    ]
    encoded = with_tokens(
        with_conflicting_columns(make_documents(spark, texts), "token_ids", "decoded"),
        vocabulary,
    )
    assert collect_column_by_id(encoded, "token_ids") == dict(
        enumerate(encode_with_tiktoken(vocabulary, texts))
    )
    decoded = collect_column_by_id(with_decoded(encoded, vocabulary), "decoded")
    assert decoded == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(texts)
    }


def test_tokenisation_matches_tiktoken_for_assigned_code_points(spark, vocabulary):
    code_points = [
        code_point
        for code_point in range(0xE0200)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 256]
        )
        for start in range(0, len(code_points), 256)
    ]
    encoded = collect_column_by_id(
        with_tokens(make_documents(spark, texts), vocabulary), "token_ids"
    )
    assert [
        doc_id
        for doc_id, ids in enumerate(encode_with_tiktoken(vocabulary, texts))
        if encoded[doc_id] != ids
    ] == []


def test_merges_leftmost_lowest_rank_pair_first_at_any_word_length(spark):
    rng = random.Random(2)
    tokens = list(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(60)}
    )
    random_vocabulary = Vocabulary(
        BYTE_VOCABULARY | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    lengths = [
        *range(1, 40),
        *range(bpe.LONGEST_RECURSIVE_WORD - 2, bpe.LONGEST_RECURSIVE_WORD + 3),
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "ab", "aaab")
    ]
    encoded = with_tokens(make_documents(spark, texts), random_vocabulary)
    assert collect_column_by_id(encoded, "token_ids") == dict(
        enumerate(encode_with_tiktoken(random_vocabulary, texts))
    )


def test_handles_unknown_token_ids_duplicate_rows_and_empty_input(spark):
    byte_vocabulary = Vocabulary(BYTE_VOCABULARY)
    records = [{"token_ids": ids} for ids in (None, b"a\0\0\0", b"a\0\0\0\0\1\0\0")]
    decoded = with_decoded(
        from_records(spark, records, "token_ids binary"), byte_vocabulary
    )
    assert to_sorted_tuples(decoded, "decoded") == [(None,), (b"",), (b"a",)]
    assert to_sorted_tuples(
        with_tokens(make_documents(spark, ["ab", "ab"], [None, None]), byte_vocabulary),
        "n_tokens",
    ) == [(2,), (2,)]
    assert with_tokens(make_documents(spark, []), byte_vocabulary).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
