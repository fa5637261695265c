"""Byte-level BPE encoding and decoding, implemented as SQL that each task runs in an in-process DuckDB.

Token ids are packed into one binary value per text as unsigned 32-bit little-endian integers, the layout
that training data loaders memory-map. Unpack them with `numpy.frombuffer(token_ids, "<u4")`.
"""

import base64
import heapq
import itertools
import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.batches import (
    BatchCache,
    set_default_arrow_batch_size,
    slice_batches,
)
from chronomart.llm.columns import with_struct_fields

# Pre-tokenises text into words: contractions, letters, digits, symbols and whitespace. Merges never cross words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SLICE_BYTES = 1 << 20
REMEMBERED_WORDS = 400_000
# The recursive CTE rewrites the whole word for each merge, so its cost is quadratic in word length.
LONGEST_RECURSIVE_WORD = 512

# Each row holds a token, its byte range within a word and the next token. Each iteration merges one pair per
# word: the left row is dropped, the right row becomes the merged token, and the preceding row points to it.
# A word with no mergeable pair is marked `settled` and exits the recursion.
ENCODE_WORDS = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH choices AS (
            SELECT word, min((merged::BIGINT << 32) + (start << 16) + stop) AS choice
            FROM tokens JOIN merges USING (token, following)
            GROUP BY word
        ), marked AS (
            SELECT tokens.*, (choice >> 32)::INT AS merged,
                   ((choice >> 16) & 65535)::INT AS pair_start, (choice & 65535)::INT AS pair_middle
            FROM tokens LEFT JOIN choices USING (word)
            WHERE NOT settled
        )
        SELECT word, if(start = pair_middle, pair_start, start), stop, if(start = pair_middle, merged, token),
               if(stop = pair_start, merged, following), merged IS NULL
        FROM marked
        WHERE start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

DECODE_TEXTS = """
SELECT text, list(bytes ORDER BY position) AS parts
FROM text_tokens LEFT JOIN vocabulary USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """Maps byte strings to ranks. A rank is both the token's id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local file with one base64 token and its rank per line. Defaults to the file in $TOKENIZER_DIR."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )

    def merges(self) -> np.ndarray:
        """Return the merge rules as rows of (left, right, merged) token ids."""
        ranks = self.ranks
        rules = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        return np.array(rules, np.int32).reshape(-1, 3)


def with_tokens(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenise `text` without truncation or special tokens, adding `token_ids` and `n_tokens`.

    With `round_trip`, the same task decodes the ids and adds the bytes as `decoded`. Null text is treated as
    empty and has no tokens. All rows are preserved, and existing columns with the same names are overwritten.
    """

    def encode(codec: _Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        fields = (
            {"token_ids": ids, "decoded": codec.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    set_default_arrow_batch_size(docs.sparkSession)
    return_type = (
        "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    )
    encoded = with_struct_fields(
        docs, _make_bpe_udf(encode, vocabulary, return_type)("text")
    )
    return encoded.withColumn(
        "n_tokens", F.shiftright(F.length("token_ids"), 2).cast("long")
    )


def with_decoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is empty for null input and null if any id is unknown."""
    set_default_arrow_batch_size(rows.sparkSession)
    return rows.withColumn(
        "decoded", _make_bpe_udf(_Codec.decode, vocabulary, "binary")("token_ids")
    )


def _make_bpe_udf(
    func: Callable[["_Codec", pa.Array], pa.Array],
    vocabulary: Vocabulary,
    return_type: str,
) -> Callable:
    merges = vocabulary.merges()

    @F.arrow_udf(return_type)
    def byte_pair_coding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary, merges)) as codec:
            for values in slice_batches(batches, SLICE_BYTES):
                yield func(codec, values)

    return byte_pair_coding


class _Codec:
    """Per-task BPE codec with its own DuckDB connection and a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary, merges: np.ndarray):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._byte_tokens = np.array(
            [self._ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._encoded = BatchCache(self._encode_words, REMEMBERED_WORDS)
        self._store("merges", dict(zip(("token", "following", "merged"), merges.T)))
        self._store(
            "vocabulary",
            {
                "token": np.fromiter(self._ranks.values(), np.uint32),
                "bytes": list(self._ranks),
            },
        )

    def close(self) -> None:
        """Free memory now. The cache and codec form a reference cycle that would outlive the task in a reused worker."""
        self._database.close()
        del self._encoded

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pa.array(
            [self._split(text or "") for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, self._encoded.values_of(words.values)
            ),
            b"",
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        packed = [ids or b"" for ids in token_ids.to_pylist()]
        counts, trailing_bytes = np.divmod([len(ids) for ids in packed], 4)
        if trailing_bytes.any():
            raise ValueError("Token ids take four bytes each.")
        text_indices, positions = _sequence_indices_and_positions(counts)
        columns = {
            "text": text_indices,
            "position": positions,
            "token": np.frombuffer(b"".join(packed), "<u4"),
        }
        result = self._run(DECODE_TEXTS, "text_tokens", columns)
        decoded = dict(
            zip(
                result["text"].to_pylist(),
                pc.binary_join(result["parts"], b"").to_pylist(),
            )
        )
        return pa.array(
            [decoded.get(index, b"") for index in range(len(packed))], pa.binary()
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Return the packed token ids for each word. A word in the vocabulary is encoded as a single token."""
        to_merge = [
            word
            for word in words
            if word not in self._ranks and len(word) <= LONGEST_RECURSIVE_WORD
        ]
        merged = dict(zip(to_merge, self._contract(to_merge)))
        ids = [
            merged.get(word)
            or np.array(_merge_pairs_with_heap(word, self._ranks), "<u4").tobytes()
            for word in words
        ]
        return pa.array(ids, pa.binary())

    def _contract(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_indices, starts = _sequence_indices_and_positions(lengths)
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.where(
            starts + 1 < lengths[word_indices], np.roll(tokens, -1), -1
        )
        columns = {
            "word": word_indices,
            "start": starts,
            "token": tokens,
            "following": next_tokens,
        }
        result = self._run(ENCODE_WORDS, "word_bytes", columns)
        ids = result["token"].to_numpy().astype("<u4").tobytes()
        offsets = 4 * np.searchsorted(
            result["word"].to_numpy(), np.arange(len(words) + 1)
        )
        return [ids[start:stop] for start, stop in itertools.pairwise(offsets.tolist())]

    def _store(self, table_name: str, columns: Mapping) -> None:
        self._database.register("incoming", pa.table(columns))
        self._database.execute(f"CREATE TABLE {table_name} AS SELECT * FROM incoming")

    def _run(self, query: str, view_name: str, columns: Mapping) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(query).to_arrow_table()


def _sequence_indices_and_positions(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each element of the concatenated sequences, return its sequence index and its position in that sequence."""
    indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return indices, (
        np.arange(len(indices)) - (lengths.cumsum() - lengths)[indices]
    ).astype(np.int32)


def _merge_pairs_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges in the same order as `ENCODE_WORDS`, using a heap for words too long for the recursive CTE."""
    if word in ranks:
        return [ranks[word]]
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int | None) -> None:
        stop = stop_by_start.get(stop_by_start.get(start))
        if stop and word[start:stop] in ranks:
            heapq.heappush(heap, (ranks[word[start:stop]], start, stop))

    for start in stop_by_start:
        push_pair(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        if stop_by_start.get(middle := stop_by_start.get(start)) == stop:
            stop_by_start[start], start_by_stop[stop] = stop_by_start.pop(middle), start
            push_pair(start)
            push_pair(start_by_stop.get(start))
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
