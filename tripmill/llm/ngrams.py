"""Corpus-wide n-gram counting, keyed by 64-bit hashes.

Each word produces several n-grams, too many to shuffle as individual rows. Each task pre-aggregates a few
million at a time into a sorted, packed *run*, with one row per *slice* of the hash range. A frequent
n-gram therefore takes one entry per run, and slices stay balanced even when the text is skewed.

Higher-order n-gram counts take twice the space of the text, so they are never materialised. They are
re-aggregated from the shuffled runs on each use.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.chunks import Chunk, chunks, hash_spans
from tripmill.llm.documents import (
    select_id_and_text,
    get_shuffle_partitions,
    text_or_empty,
)
from tripmill.toolkit.scratch import materialize

LEVELS = 64

_BEGIN, _END = 1, 2
_PACKED_SCHEMA = "slice bigint, order bigint, packed binary"
_COUNTS_SCHEMA = "slice bigint, order bigint, keys array<bigint>, counts array<bigint>"
_TOKENS_PER_RUN = 1_400_000
# Text bytes per slice and order, which gives about a million n-grams per slice.
_BYTES_PER_SLICE = 12 << 20


class SliceCounts(NamedTuple):
    """Distinct n-gram keys and their counts for one `slice` and `order`."""

    slice: int
    order: int
    keys: np.ndarray
    counts: np.ndarray

    def as_row(self) -> tuple:
        return (
            self.slice,
            self.order,
            self.keys.view(np.int64).tolist(),
            self.counts.tolist(),
        )


@dataclass(frozen=True)
class NgramCounts:
    """Corpus n-gram counts. `parts` holds all `SliceCounts`, grouped by slice. Only `unigrams` is materialised.

    `levels[n - 1, q]` is the number of n-grams with quantised count q.
    """

    parts: RDD
    unigrams: DataFrame
    slices: int
    levels: np.ndarray
    documents: int
    tokens: int

    @property
    def order(self) -> int:
        return len(self.levels)

    @property
    def vocabulary(self) -> int:
        return int(self.levels[0].sum())

    @property
    def table(self) -> DataFrame:
        """One row per `slice` and `order`, with the n-grams' `keys` and `counts` as arrays."""
        return self.unigrams.sparkSession.createDataFrame(
            self.parts.map(SliceCounts.as_row), _COUNTS_SCHEMA
        )

    def words(self) -> DataFrame:
        """Return one (`key`, `count`) row per distinct token."""
        return self.unigrams.select(F.inline(F.arrays_zip("keys", "counts"))).toDF(
            "key", "count"
        )

    def release(self) -> None:
        """Delete the shuffle files. Any later use of `parts` or `table` recomputes the counts from the texts."""
        self.parts.cleanShuffleDependencies(blocking=True)


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Return 1 + floor(log2(count)) for each count, or 0 for a count of 0."""
    return np.frexp(counts)[1]


def slice_index(keys: np.ndarray, num_slices: int) -> np.ndarray:
    return ((keys >> 32) * num_slices >> 32).astype(np.int64)


def unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that reconstruct the input.

    Sorting values is several times faster than argsort, so each key's index is packed into its low bits.
    A second pass over the nearly sorted result orders the keys that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sort_indices = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sort_indices = sort_indices[np.argsort(keys[sort_indices], kind="stable")]
    keys, inverse = keys[sort_indices], np.empty(
        len(keys), np.min_scalar_type(index_mask)
    )
    is_first = arrays.mark_run_starts(keys)
    inverse[sort_indices] = is_first.cumsum(dtype=inverse.dtype) - 1
    return keys[is_first], inverse


def lag_tokens(
    values: np.ndarray, offsets: np.ndarray, fill_value: float
) -> np.ndarray:
    """Lag `values` by one token within each text, using `fill_value` for the first token."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def ngram_keys(chunk: Chunk, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token (one row per n) and each text's token offset.

    Texts are tokenised on ASCII whitespace, ASCII-lowercased and terminated with an end token.
    The leading n-grams of each text are padded with a start marker.
    """
    words = chunk.words()
    keys = [np.insert(hash_spans(chunk.lowered(), words), words.offsets[1:], _END)]
    offsets = words.offsets + np.arange(len(chunk) + 1)
    while len(keys) < order:
        keys.append(
            arrays.chain(lag_tokens(keys[-1], offsets, _BEGIN + 2 * len(keys)), keys[0])
        )
    return np.stack(keys), offsets


def count_ngrams(docs: DataFrame, order: int, min_count: int) -> NgramCounts:
    """Count the n-grams in all rows of `docs`, pruning those of order 2 or higher with a count below `min_count`."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    num_documents, total_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(text_or_empty())))
    ).first()
    num_slices = max(
        math.ceil(total_bytes * order / _BYTES_PER_SLICE), get_shuffle_partitions(docs)
    )

    texts_df = select_id_and_text(docs).select("text")
    packed_df = texts_df.mapInArrow(
        lambda batches: _count_runs(batches, order, num_slices), _PACKED_SCHEMA
    )
    # Jobs on the same RDD reuse its shuffle output, whereas each DataFrame query would shuffle again.
    runs_rdd = packed_df.repartitionById(num_slices, F.col("slice").cast("int")).rdd
    parts_rdd = runs_rdd.mapPartitions(lambda rows: _merge_runs(rows, min_count))
    schema = f"{_COUNTS_SCHEMA}, levels array<bigint>, total bigint"
    summary_df = materialize(
        docs.sparkSession.createDataFrame(
            parts_rdd.map(_build_summary_row), schema, verifySchema=False
        ),
        "ngrams",
    )

    levels = np.zeros((order, LEVELS), np.int64)
    for n, level, num_ngrams in (
        summary_df.select("order", F.posexplode("levels"))
        .groupBy("order", "pos")
        .sum("col")
        .collect()
    ):
        levels[n - 1, level] = num_ngrams
    unigrams_df = summary_df.filter(F.col("order") == 1)
    num_tokens = unigrams_df.agg(F.zeroifnull(F.sum("total"))).first()[0]
    return NgramCounts(
        parts_rdd, unigrams_df, num_slices, levels, num_documents, num_tokens
    )


def _count_runs(
    batches: Iterator[pa.RecordBatch], order: int, num_slices: int
) -> Iterator[pa.RecordBatch]:
    run, num_tokens = [], 0
    for batch in batches:
        for _, chunk in chunks(batch["text"]):
            run.append(ngram_keys(chunk, order)[0])
            num_tokens += run[-1].shape[1]
            if num_tokens >= _TOKENS_PER_RUN:
                yield from _pack_slices(run, num_slices)
                run, num_tokens = [], 0
    yield from _pack_slices(run, num_slices)


def _pack_slices(run: list[np.ndarray], num_slices: int) -> Iterator[pa.RecordBatch]:
    for order, key_arrays in enumerate(zip(*run), 1):
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        slice_starts, _ = arrays.find_runs(slice_index(keys, num_slices))
        packed = list(
            map(
                pack,
                np.split(keys, slice_starts[1:]),
                np.split(counts, slice_starts[1:]),
            )
        )
        yield pa.record_batch(
            {
                "slice": slice_index(keys[slice_starts], num_slices),
                "order": [order] * len(slice_starts),
                "packed": packed,
            }
        )


def pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with their value columns, byte-shuffled for better compression."""
    matrix = np.stack(
        (
            np.diff(keys, prepend=np.uint64(0)),
            *(column.view(np.uint64) for column in columns),
        ),
        axis=1,
    )
    return zstandard.compress(matrix.view(np.uint8).T.flatten(), 1)


def unpack(packed: bytes, columns: int = 0) -> tuple[np.ndarray, ...]:
    """Decode the output of `pack` into its keys and value arrays. `columns` is the number of value arrays."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        8 * (1 + columns), -1
    )
    deltas, *value_columns = byte_planes.T.copy().view(np.uint64).T
    return deltas.cumsum(), *(column.astype(np.int64) for column in value_columns)


def _merge_runs(rows: Iterable[Row], min_count: int) -> Iterator[SliceCounts]:
    """Sum the partial counts in a partition, which holds the runs of one slice."""
    slice_and_order = itemgetter(0, 1)
    for (slice_id, order), runs in groupby(
        sorted(rows, key=slice_and_order), slice_and_order
    ):
        keys, counts = map(
            np.concatenate, zip(*(unpack(run.packed, columns=1) for run in runs))
        )
        sort_indices = np.argsort(keys)
        group_starts, _ = arrays.find_runs(keys[sort_indices])
        keys = keys[sort_indices[group_starts]]
        counts = np.add.reduceat(counts[sort_indices], group_starts)
        meets_min_count = counts >= (min_count if order > 1 else 1)
        yield SliceCounts(
            slice_id, order, keys[meets_min_count], counts[meets_min_count]
        )


def _build_summary_row(part: SliceCounts) -> tuple:
    """Build a row with the part's `levels` histogram and `total` count, including keys and counts only for unigrams."""
    stored_part = (
        part
        if part.order == 1
        else part._replace(keys=part.keys[:0], counts=part.counts[:0])
    )
    return (
        *stored_part.as_row(),
        np.bincount(quantise_counts(part.counts)).tolist(),
        int(part.counts.sum()),
    )
