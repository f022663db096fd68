"""Small batches of texts stored as flat byte arrays for vectorised word and line processing."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.llm.arrays import mix64, sizes_to_offsets, slices

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))


class Spans(NamedTuple):
    """Half-open byte ranges within a chunk. The spans of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class SpanHasher:
    """Compute the 64-bit Karp-Rabin hash of any range in a sequence of 64-bit values in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, _BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._rewind = powers[::-1] * pow(_BASE, -len(values), 1 << 64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._rewind[starts]

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of `window_size` values."""
        return (self._sums[window_size:] - self._sums[:-window_size]) * self._rewind[
            :-window_size
        ]


class Chunk:
    """A batch of UTF-8 texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = self.texts.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.texts.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.texts)

    def strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self.texts.to_pylist()]

    def lowered(self) -> np.ndarray:
        """Return `data` with ASCII letters lowercased."""
        return self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5)

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
        return (self.data != 0x20) & (self.data - 0x09 > 4)

    def words(self) -> Spans:
        """Return the spans of the whitespace-delimited words in each text."""
        word_mask = self.in_word()
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return Spans(
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )


def build_byte_hasher(data: np.ndarray) -> SpanHasher:
    return SpanHasher(_BYTE_CODES.take(data))


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Return a 64-bit hash of the bytes in each span."""
    return mix64(build_byte_hasher(data)(spans.starts, spans.ends))


def chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Chunk]]:
    """Split `texts` into chunks of about `chunk_bytes` bytes, yielding (row slice, chunk) pairs."""
    for row_slice in slices(
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), chunk_bytes
    ):
        yield row_slice, Chunk(texts[row_slice])


def apply_chunk_udf(
    func: Callable[[Chunk], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply `func` to chunks of `text_col` as an Arrow UDF. `func` must return one value per text.

    Spark broadcasts the function together with any model it captures.
    """

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in chunks(texts)])

    return F.arrow_udf(apply_to_chunks, return_type)(
        text_col.cast("string").cast("binary")
    )
