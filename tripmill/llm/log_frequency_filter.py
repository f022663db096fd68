"""A log-frequency Bloom filter that stores n-gram counts in a few bits each, without storing the n-grams.

An n-gram with quantised count q is inserted q times, paired with 1, 2, ... q. A lookup probes these pairs
until one is absent. Counts are never underestimated, and about 1% are overestimated by one level.
See Talbot and Osborne, "Smoothed Bloom filter language models" (2007).

All bits of an n-gram lie in one block, so each slice of the filter can be built in a separate task.
A filter that is too large to broadcast can be probed by tasks that each hold a *shard* of a few slices.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.chunks import chunks
from tripmill.llm.documents import get_shuffle_partitions
from tripmill.llm.ngrams import (
    LEVELS,
    NgramCounts,
    SliceCounts,
    pack,
    quantise_counts,
    slice_index,
    unpack,
)
from tripmill.toolkit.scratch import materialize

BITS_PER_INSERTION = 10
BLOCK_BYTES = 128
# Approximate upper bound on the filter bytes held by one task.
SHARD_BYTES = 16 << 20

_HASHES = 5
_ADDRESS_BITS = 10


@dataclass(frozen=True)
class FilterShape:
    slices: int
    blocks_per_slice: int

    @property
    def size(self) -> int:
        return self.slices * self.blocks_per_slice * BLOCK_BYTES

    def block_of(self, keys: np.ndarray) -> np.ndarray:
        block_in_slice = ((keys & 0xFFFFFFFF) * self.blocks_per_slice >> 32).astype(
            np.int64
        )
        return slice_index(keys, self.slices) * self.blocks_per_slice + block_in_slice


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A distributed Bloom filter whose `table` stores the `bits` of each non-empty `slice`."""

    table: DataFrame
    shape: FilterShape

    def collected(self) -> np.ndarray:
        """Collect the filter to the driver as a flat array of `shape.size` bytes."""
        bits = np.zeros(
            (self.shape.slices, self.shape.blocks_per_slice * BLOCK_BYTES), np.uint8
        )
        for slice_id, slice_bits in self.table.toLocalIterator(prefetchPartitions=True):
            bits[slice_id] = np.frombuffer(slice_bits, np.uint8)
        return bits.ravel()

    def look_up(
        self, requests_df: DataFrame, extract_keys: Callable[[pa.Buffer], np.ndarray]
    ) -> DataFrame:
        """Map (`request`, `payload`) rows to (`request`, `codes`) without collecting or broadcasting the filter.

        `extract_keys` converts a payload to sorted distinct keys, and `codes` holds a one-byte quantised count
        per key. Each request sends one packed row per shard it probes, so hot keys do not cause skew.
        """
        shape = self.shape
        num_shards = max(
            math.ceil(shape.size / SHARD_BYTES), get_shuffle_partitions(requests_df)
        )
        slices_per_shard = math.ceil(shape.slices / num_shards)

        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request_id, payload in zip(
                    batch["request"].to_pylist(), batch["payload"]
                ):
                    keys = extract_keys(payload.as_buffer())
                    shard_ids = slice_index(keys, shape.slices) // slices_per_shard
                    shard_starts, _ = arrays.find_runs(shard_ids)
                    packed = list(map(pack, np.split(keys, shard_starts[1:])))
                    yield pa.record_batch(
                        {
                            "shard": shard_ids[shard_starts],
                            "number": [request_id] * len(shard_starts),
                            "data": packed,
                        }
                    )

        probes_df = requests_df.mapInArrow(
            split_by_shard, "shard bigint, number bigint, data binary"
        ).withColumn("asks", F.lit(True))
        slices_df = self.table.select(
            F.floor(F.col("slice") / slices_per_shard), "slice", "bits", F.lit(False)
        )
        sharded_df = (
            probes_df.union(slices_df)
            .repartitionById(num_shards, F.col("shard").cast("int"))
            .sortWithinPartitions("asks")
        )
        results_df = sharded_df.mapInArrow(
            lambda batches: _probe_shard(batches, shape, slices_per_shard),
            "request bigint, shard bigint, codes binary",
        )
        ordered_codes = F.sort_array(F.collect_list(F.struct("shard", "codes")))[
            "codes"
        ]
        # Only strings can be concatenated in linear time. Casting between string and binary preserves the bytes.
        codes = F.array_join(ordered_codes.cast("array<string>"), "").cast("binary")
        return results_df.groupBy("request").agg(codes.alias("codes"))


def build_filter(
    counts: NgramCounts, bits_per_insertion: int = BITS_PER_INSERTION
) -> LogFrequencyFilter:
    """Build a filter from the n-gram counts, sized so that its error rate is independent of the corpus."""
    required_bits = (
        int(counts.levels.sum(axis=0) @ np.arange(LEVELS)) * bits_per_insertion
    )
    shape = FilterShape(
        counts.slices,
        max(math.ceil(required_bits / (counts.slices * BLOCK_BYTES * 8)), 1),
    )

    def build_slices(parts: Iterable[SliceCounts]) -> Iterator[tuple[int, bytes]]:
        for slice_id, slice_parts in groupby(parts, lambda part: part.slice):
            bits = np.zeros(shape.blocks_per_slice * BLOCK_BYTES * 8, bool)
            for part in slice_parts:
                keys = part.keys
                codes = quantise_counts(part.counts)
                first_bit = (
                    shape.block_of(keys) % shape.blocks_per_slice * (BLOCK_BYTES * 8)
                )
                for level in range(1, codes.max(initial=0) + 1):
                    level_mask = codes >= level
                    keys = keys[level_mask]
                    codes = codes[level_mask]
                    first_bit = first_bit[level_mask]
                    for address in _bit_addresses(keys, level):
                        bits[first_bit + address] = True
            yield slice_id, np.packbits(bits, bitorder="little").tobytes()

    slices_df = counts.unigrams.sparkSession.createDataFrame(
        counts.parts.mapPartitions(build_slices), "slice bigint, bits binary"
    )
    return LogFrequencyFilter(materialize(slices_df, "filter"), shape)


def probe_filter(
    bits: np.ndarray, block_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the quantised count of each key, looking up `keys[i]` in block `block_ids[i]` of `bits`."""
    codes = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    first_bit = block_ids * (BLOCK_BYTES * 8)
    for level in range(1, LEVELS):
        present = np.ones(len(active_indices), np.uint8)
        for address in _bit_addresses(keys, level):
            present &= bits.take((first_bit + address) >> 3) >> (address & 7).astype(
                np.uint8
            )
        present = np.flatnonzero(present)
        if not len(present):
            break
        active_indices = active_indices[present]
        keys = keys[present]
        first_bit = first_bit[present]
        codes[active_indices] = level
    return codes


def _probe_shard(
    batches: Iterator[pa.RecordBatch], shape: FilterShape, slices_per_shard: int
) -> Iterator[pa.RecordBatch]:
    """Load a shard from its slice rows, which must come first, then probe it for each row where `asks` is true."""
    bits = np.zeros((slices_per_shard, shape.blocks_per_slice * BLOCK_BYTES), np.uint8)
    for batch in batches:
        num_slice_rows = batch["asks"].false_count
        for slice_id, slice_bits in zip(
            batch["number"][:num_slice_rows].to_pylist(), batch["data"]
        ):
            bits[slice_id % slices_per_shard] = np.frombuffer(
                slice_bits.as_buffer(), np.uint8
            )
        for rows, _ in chunks(batch["data"][num_slice_rows:]):
            probes = batch[num_slice_rows:][rows]
            keys_by_row = [unpack(packed)[0] for packed in probes["data"].to_pylist()]
            keys = np.concatenate(keys_by_row)
            codes = probe_filter(
                bits.ravel(),
                shape.block_of(keys) % (slices_per_shard * shape.blocks_per_slice),
                keys,
            )
            codes_by_row = arrays.to_binary_array(
                codes, arrays.sizes_to_offsets(list(map(len, keys_by_row)))
            )
            yield pa.record_batch(
                {
                    "request": probes["number"],
                    "shard": probes["shard"],
                    "codes": codes_by_row,
                }
            )


def _bit_addresses(keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """Yield the keys' block-relative bit positions at `level`, one array per hash function."""
    hashes = arrays.chain(keys, level)
    for hash_index in range(_HASHES):
        yield (hashes >> hash_index * _ADDRESS_BITS).astype(np.int16) & (
            (1 << _ADDRESS_BITS) - 1
        )
