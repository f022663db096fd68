"""Encode texts as one symbol per word, so a repeated-substring search finds passages shared across documents.

A *window* is `size` consecutive words. Windows are deduplicated within each text during encoding,
so a window that the search finds twice must occur in two documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmill.llm import arrays
from tripmill.llm.chunks import Chunk, SpanHasher, Spans, chunks, hash_spans

SYMBOL = np.dtype(np.int64)
PASSAGES_TYPE = "array<struct<start: bigint, end: bigint, n_words: bigint>>"
# Separator after each run of windows, so that non-adjacent words cannot form a window.
_GAP = 0


class _EncodedTexts(NamedTuple):
    """A batch of encoded texts, where text `i` is `symbols[offsets[i]:offsets[i + 1]]`.

    For each window, `owner` is its text index, `first_word` its start in `words`, and `place` its start in `symbols`.
    """

    words: Spans
    symbols: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray
    first_word: np.ndarray
    place: np.ndarray


def encode(chunk: Chunk, size: int) -> pa.Array:
    """Encode each text's symbols as a binary value, which is empty for texts with fewer than `size` words."""
    encoded = _encode_texts(chunk, size)
    return arrays.to_binary_array(encoded.symbols, encoded.offsets * SYMBOL.itemsize)


def locate(texts: pa.Array, repeated_ranges: pa.Array, size: int) -> pa.Array:
    """Return each text's shared passages by merging the windows whose first symbol lies in its `repeated_ranges`."""
    results = []
    for rows, chunk in chunks(texts):
        encoded = _encode_texts(chunk, size)
        text_ids, flat_ranges = (
            arrays.segment_ids(arrays.list_sizes(repeated_ranges[rows])),
            repeated_ranges[rows].flatten(),
        )
        starts, ends = (
            flat_ranges.field(name).to_numpy() + encoded.offsets[text_ids]
            for name in ("start", "end")
        )
        starts, ends = arrays.merge_spans(starts, ends, touching=True)
        is_repeated = np.zeros(len(encoded.symbols), bool)
        is_repeated[arrays.concat_ranges(starts, ends - starts)] = True

        # Leave a gap after each text so that passages from adjacent texts are not merged.
        words = encoded.words
        shared_starts = (encoded.first_word + encoded.owner)[is_repeated[encoded.place]]
        passage_starts, passage_ends = arrays.merge_spans(
            shared_starts, shared_starts + size, touching=True
        )
        text_ids = (
            np.searchsorted(
                words.offsets + np.arange(len(chunk) + 1), passage_starts, "right"
            )
            - 1
        )
        passages = arrays.to_struct_array(
            start=words.starts[passage_starts - text_ids] - chunk.offsets[text_ids],
            end=words.ends[passage_ends - text_ids - 1] - chunk.offsets[text_ids],
            n_words=passage_ends - passage_starts,
        )
        results.append(
            arrays.to_list_array(passages, np.bincount(text_ids, minlength=len(chunk)))
        )
    return pa.concat_arrays(results)


def _encode_texts(chunk: Chunk, size: int) -> _EncodedTexts:
    words = chunk.words()
    word_hashes = hash_spans(chunk.data, words)
    window_counts = np.maximum(words.counts - size + 1, 0)
    text_ids = arrays.segment_ids(window_counts)
    first_word = arrays.concat_ranges(words.offsets[:-1], window_counts)
    window_hashes = arrays.chain(
        SpanHasher(word_hashes)(first_word, first_word + size),
        text_ids.astype(np.uint64),
    )
    _, first_indices, inverse = np.unique(
        window_hashes, return_index=True, return_inverse=True
    )

    unique_indices = np.sort(first_indices)
    run_starts, run_lengths = arrays.find_runs(
        text_ids[unique_indices], unique_indices - np.arange(len(unique_indices))
    )
    run_starts = unique_indices[run_starts]
    run_offsets = arrays.sizes_to_offsets(run_lengths + size)
    symbols = (
        word_hashes.take(
            arrays.concat_ranges(first_word[run_starts], run_lengths + size),
            mode="clip",
        )
        >> 1
    ).view(SYMBOL)
    symbols[run_offsets[1:] - 1] = _GAP
    offsets = run_offsets[
        np.searchsorted(text_ids[run_starts], np.arange(len(chunk) + 1))
    ]
    symbol_starts = np.zeros(len(window_hashes), np.int64)
    symbol_starts[unique_indices] = arrays.concat_ranges(run_offsets[:-1], run_lengths)
    return _EncodedTexts(
        words,
        symbols,
        offsets,
        text_ids,
        first_word,
        symbol_starts[first_indices][inverse],
    )
