"""Byte-level BPE tokenization using tiktoken ranks, implemented with Spark higher-order functions.

Merges are applied by a fold (`aggregate`) over each word's bytes, with the ranks embedded in the plan
as a map literal. The fold is expensive and words repeat, so each task tokenizes a word only once: it
dictionary-encodes its words before the fold and reassembles each document's tokens afterwards.
Nothing is shuffled, joined or persisted, so frequent words cause no skew.
"""

import base64
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.chunks import chunks
from tripmill.llm.documents import select_id_and_text

# Pre-tokenization pattern used by the 50k byte-level vocabularies to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# A task resets its word cache once the cached words total this many bytes.
MAX_CACHED_BYTES = 6 << 20
# The fold is quadratic in word length. Longer words fall back to an equivalent heap-based implementation.
MAX_FOLDED_BYTES = 256

# Each word part is packed into one integer: the rank of its merge with the next part, its position and its token.
# The minimum is therefore the lowest-rank merge, with ties broken by leftmost position.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_POSITION_MASK = _FIELD_MASK << _FIELD_BITS
_NO_MERGE = _FIELD_MASK
# Spark map lookups are linear scans, so the rank map is hash-bucketed into an array of this many small maps.
_MAP_BUCKETS = 1 << 15
_BUCKET_SHIFT = 6


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pre-tokenization pattern.

    As in any trained BPE vocabulary, every byte must be a token and each token's bytes must merge into that token.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if (
            any(bytes([byte]) not in self.ranks for byte in range(256))
            or max(self.ranks.values()) >= _NO_MERGE
        ):
            raise ValueError(
                f"a vocabulary needs a token for every byte, and ranks below {_NO_MERGE}"
            )

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (left, right, rank) for every pair of tokens whose concatenation is also a token."""
        for token, rank in self.ranks.items():
            for split_at in range(1, len(token)):
                if token[:split_at] in self.ranks and token[split_at:] in self.ranks:
                    yield self.ranks[token[:split_at]], self.ranks[
                        token[split_at:]
                    ], rank


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a local file of `base64-token rank` lines, by default `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_remembered_bytes: int = MAX_CACHED_BYTES,
) -> DataFrame:
    """Tokenize each document into (`doc_id`, `ids`, `packed`), without special tokens.

    Null or empty text produces no IDs. `packed` holds the IDs as little-endian uint32, the format trainers read.
    """
    pattern = vocabulary.pattern
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    dictionary_encoded = select_id_and_text(docs).mapInArrow(
        lambda batches: _dictionary_encode_words(
            batches, pattern, max_remembered_bytes
        ),
        "known int, words array<array<smallint>>, doc_ids array<bigint>, sizes binary, numbers binary",
    )

    def tokenize_words(rank_map: Column) -> Column:
        return F.transform(
            "words",
            lambda word: F.when(
                F.size(word) <= MAX_FOLDED_BYTES,
                _apply_bpe_merges(word, vocabulary, rank_map),
            ),
        )

    tokenized = dictionary_encoded.withColumn(
        "tokens", _let(_build_rank_map(vocabulary), tokenize_words)
    )
    schema = "doc_id bigint, ids array<int>, packed binary"
    return tokenized.mapInArrow(
        lambda batches: _assemble_token_ids(batches, broadcast_ranks.value), schema
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes, skipping null and out-of-vocabulary IDs."""
    base64_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    # Only strings can be concatenated in linear time. Casting between string and binary preserves the bytes.
    token_lookup = _large_literal(
        [base64_by_rank.get(rank) for rank in range(max(base64_by_rank) + 1)],
        "array<binary>",
    ).cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token: F.get(token_lookup, token)), ""
    ).cast("binary")


def _apply_bpe_merges(word: Column, vocabulary: Vocabulary, rank_map: Column) -> Column:
    """Tokenize a word by folding over its bytes, applying the lowest-rank remaining merge at each step."""
    byte_tokens = _large_literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )

    def unpack_token(part: Column) -> Column:
        return part.bitwiseAND(_FIELD_MASK)

    def pack_part(token: Column, position: Column, next_token: Column) -> Column:
        bucket = (
            F.shiftleft(token, _BUCKET_SHIFT)
            .bitwiseXOR(token)
            .bitwiseXOR(next_token)
            .bitwiseAND(_MAP_BUCKETS - 1)
        )
        rank = F.ifnull(
            rank_map[bucket][F.shiftleft(token, _FIELD_BITS).bitwiseOR(next_token)],
            F.lit(_NO_MERGE),
        )
        return F.shiftleft(rank, 2 * _FIELD_BITS).bitwiseOR(position).bitwiseOR(token)

    def init_part(byte: Column, index: Column) -> Column:
        return pack_part(
            byte_tokens[byte],
            F.shiftleft(index, _FIELD_BITS),
            byte_tokens[F.get(word, index + 1)],
        )

    def merge_at(parts: Column, merge_index: Column) -> Column:
        token = F.shiftright(parts[merge_index], 2 * _FIELD_BITS)

        def update_part(part: Column, index: Column) -> Column:
            position = part.bitwiseAND(_POSITION_MASK)
            merged = pack_part(
                token, position, unpack_token(F.get(parts, merge_index + 2))
            )
            return _if(
                index == merge_index,
                merged,
                _if(
                    index + 1 == merge_index,
                    pack_part(unpack_token(part), position, token),
                    part,
                ),
            )

        return _if(
            token < _NO_MERGE,
            F.transform(F.array_remove(parts, parts[merge_index + 1]), update_part),
            parts,
        )

    def apply_best_merge(parts: Column, _: Column) -> Column:
        return _let(
            (F.array_position(parts, F.array_min(parts)) - 1).cast("int"),
            lambda index: merge_at(parts, index),
        )

    return F.transform(
        F.aggregate(word, F.transform(word, init_part), apply_best_merge),
        lambda part: unpack_token(part),
    )


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Build a SQL `if`, which is faster than `when` inside higher-order functions, where Spark skips codegen."""
    return F.call_function("if", condition, then, otherwise)


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    buckets = [{} for _ in range(_MAP_BUCKETS)]
    for left, right, rank in vocabulary.merges():
        buckets[(left << _BUCKET_SHIFT ^ left ^ right) % _MAP_BUCKETS][
            left << _FIELD_BITS | right
        ] = rank
    return _large_literal(buckets, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal by sending it to the JVM as one JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however many times `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], pattern: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode words, yielding one row per chunk of documents.

    `numbers` holds the word IDs, `known` the dictionary size before the chunk, and `words` the new entries.
    """
    splitter = regex.compile(pattern)
    word_to_id, cached_bytes = {}, max_bytes
    for batch in batches:
        for rows, chunk in chunks(batch["text"]):
            if cached_bytes >= max_bytes:
                word_to_id, cached_bytes = defaultdict(count().__next__), 0
            num_cached = len(word_to_id)
            doc_words = [
                splitter.findall(text, concurrent=False) for text in chunk.strings()
            ]
            word_counts = np.fromiter(map(len, doc_words), np.int32)
            word_ids = np.fromiter(
                map(word_to_id.__getitem__, chain.from_iterable(doc_words)), np.int32
            )
            new_words = [
                word.encode()
                for word in islice(reversed(word_to_id), len(word_to_id) - num_cached)
            ][::-1]
            word_bytes = np.frombuffer(b"".join(new_words), np.uint8).astype(np.int16)
            cached_bytes += len(word_bytes)
            yield pa.record_batch(
                {
                    "known": pa.array([num_cached], pa.int32()),
                    "words": arrays.to_list_array(
                        arrays.to_list_array(word_bytes, list(map(len, new_words))),
                        [len(new_words)],
                    ),
                    "doc_ids": arrays.to_list_array(
                        batch["doc_id"][rows], [len(chunk)]
                    ),
                    "sizes": [word_counts.tobytes()],
                    "numbers": [word_ids.tobytes()],
                }
            )


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Assemble each document's token IDs. Relies on chunks arriving in the order this task dictionary-encoded them."""
    token_cache = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        for row in range(batch.num_rows):
            num_cached, new_words, doc_ids, word_counts, word_ids, tokens = (
                column[row] for column in batch.columns
            )
            tokens = tokens.values.cast(token_cache.type)
            if tokens.null_count:
                pairs = zip(tokens.to_pylist(), map(bytes, new_words.as_py()))
                tokens = pa.array(
                    [
                        word_tokens or _apply_bpe_merges_with_heap(word, ranks)
                        for word_tokens, word in pairs
                    ],
                    token_cache.type,
                )
            token_cache = pa.concat_arrays([token_cache[: num_cached.as_py()], tokens])
            tokens_by_word = token_cache.take(
                np.frombuffer(word_ids.as_buffer(), np.int32)
            )
            offsets = tokens_by_word.offsets.take(
                arrays.sizes_to_offsets(
                    np.frombuffer(word_counts.as_buffer(), np.int32)
                )
            )
            ids = pa.ListArray.from_arrays(offsets, tokens_by_word.values)
            packed = arrays.to_binary_array(
                tokens_by_word.values.to_numpy().astype("<u4"), 4 * offsets.to_numpy()
            )
            yield pa.record_batch(
                {"doc_id": doc_ids.values, "ids": ids, "packed": packed}
            )


def _apply_bpe_merges_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokenize a very long word using a min-heap of candidate merges.

    Parts are keyed by start offset. Stale candidates are skipped when popped.
    """
    end_by_start = dict(zip(range(len(word)), count(1)))
    start_by_end = {end: start for start, end in end_by_start.items()}
    candidates = []

    def push_candidate(start: int | None) -> None:
        end = end_by_start.get(end_by_start.get(start))
        if end and word[start:end] in ranks:
            heapq.heappush(candidates, (ranks[word[start:end]], start, end))

    for start in range(len(word)):
        push_candidate(start)
    while candidates:
        _, start, end = heapq.heappop(candidates)
        if end_by_start.get(end_by_start.get(start)) == end:
            del end_by_start[end_by_start[start]]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(start_by_end.get(start))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
