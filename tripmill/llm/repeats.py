"""Suffix-array deduplication: find the maximal repeats of a corpus and remove them from its texts.

A maximal repeat is a byte string that occurs at least twice, and that loses an occurrence if it is
extended to either side. Repeats are found with an enhanced suffix array (`suffix_array`). For a whole corpus
this would not fit on one machine, so it is built in buckets that can be scanned independently:

1. A *band* is a range of repeat lengths, from `shortest` up to but excluding `limit`. Its suffixes are
   compared only up to that limit, which bounds the text that is shuffled with them.
2. A suffix is assigned to a *bucket* by its minimizer: the smallest fingerprint among `stride` overlapping
   windows of its first `shortest` bytes. All occurrences of a repeat thus land in one bucket, as do most
   adjacent suffixes. Such a run of suffixes, a *segment*, is one row of a `stretches` DataFrame.
3. A maximal repeat must be both left- and right-diverse. Buckets whose segments all have the same head or
   the same tail, which includes all unique text, are filtered out using a partial aggregate.
4. Identical segments are deduplicated into one *variant*, whose text is fetched and scanned only once.
5. A bucket with too many variants for one task is split repeatedly until all parts fit. To list repeats, it
   is split into finer bands. But among many near duplicates almost every substring is a maximal repeat, and
   the list is far longer than the text. So to remove repeats, the bucket's documents are instead split into
   short overlapping *excerpts*, whose maximal repeats cover the same bytes at a linear cost.
6. An excerpt with more suffixes than its stride is periodic, and would split into a few segments per
   period. It is scanned separately for internal repeats, and emits only one copy of each finer segment.

Strings are compared by 64-bit fingerprints. To find the `passages` that documents share, the same search
runs over words instead of bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays, passages
from tripmill.llm.chunks import CHUNK_BYTES, Chunk, chunks, apply_chunk_udf
from tripmill.llm.documents import (
    KEY_TYPE,
    join_by_document_key,
    document_key,
    select_id_and_text,
    get_shuffle_partitions,
)
from tripmill.llm.suffix_array import (
    DIVERSE,
    GRAM_BYTES,
    Fingerprints,
    SuffixArray,
    build_suffix_array,
    widen_symbols,
)
from tripmill.toolkit.joins import broadcast_if_small
from tripmill.toolkit.scratch import Workspace, materialize

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51
# A scan needs about 60 bytes of memory for each byte of a bucket's text.
MAX_BUCKET_BYTES = 4 << 20

_BAND_RATIO = 4
# Splitting a bucket below this size, or with at most this many variants, is not worth an extra pass.
_SMALL_BUCKET_BYTES, _FEW_VARIANTS = 1 << 19, 8
_MAX_TEXT_LENGTH = 1 << 31
# Bit flags that make a segment count as diverse even among identical copies: it includes its document's
# start or end, or contains the minimizer more than once.
_AT_START, _AT_END, _PERIODIC = 1, 2, 4

_POSITION_COLUMNS = ("first", "count", "shortest", "limit", "stride")
_VARIANT_COLUMNS = ("bucket", "head", "tail", "count", "marks")
_SEGMENT_SCHEMA = f"doc {KEY_TYPE}, " + ", ".join(
    f"{name} bigint" for name in (*_POSITION_COLUMNS, "bucket", "head", "tail", "marks")
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class Band(NamedTuple):
    """A range of repeat lengths. If `limit` equals `shortest`, segments are excerpts, treated as separate documents."""

    shortest: int
    limit: int
    stride: int

    def finer(self) -> list["Band"]:
        """Split into bands that cover the same lengths with shorter segments, which have fewer variants."""
        edges = np.unique(
            np.linspace(self.shortest, self.limit, _BAND_RATIO + 1).astype(int)
        ).tolist()
        length_ranges = list(pairwise(edges)) or [(self.shortest, self.limit)]
        return [
            Band(low, high, max(self.stride // _BAND_RATIO, 1))
            for low, high in length_ranges
        ]


class _Alphabet(NamedTuple):
    """The unit of comparison and length for a search: raw bytes, or the symbols produced by `encode`."""

    symbol: np.dtype
    encode: Callable[[Chunk], pa.Array] | None = None

    def column(self, text: Column) -> Column:
        return (
            apply_chunk_udf(self.encode, "binary", text)
            if self.encode
            else text.cast("binary")
        )

    def array(self, texts: pa.Array) -> pa.Array:
        return (
            pa.concat_arrays([self.encode(chunk) for _, chunk in chunks(texts)])
            if self.encode
            else texts
        )

    def read(self, encoded: pa.Array) -> Chunk:
        """Return a chunk whose `data` and `offsets` are in symbols."""
        chunk = Chunk(encoded)
        chunk.data, chunk.offsets = (
            chunk.data.view(self.symbol),
            chunk.offsets // self.symbol.itemsize,
        )
        return chunk

    def chunks(self, encoded: pa.Array) -> Iterator[tuple[slice, Chunk]]:
        return (
            (rows, self.read(chunk.texts))
            for rows, chunk in chunks(encoded, CHUNK_BYTES * self.symbol.itemsize)
        )


_BYTE_ALPHABET = _Alphabet(np.dtype(np.uint8))


def maximal_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Return (`repeat_id`, `length`, `doc_id`, `start`) for each occurrence of a maximal repeat of `min_bytes` or more.

    `repeat_id` is the XXH64 of the repeated bytes, and `start` is a zero-based UTF-8 byte offset. Occurrences
    may overlap and may lie in one document, but never cross documents. Duplicate rows count as copies.
    """
    with Workspace("repeats") as work:
        search = _RepeatSearch(
            work, select_id_and_text(docs), _BYTE_ALPHABET, min_bytes, max_bucket_bytes
        )
        oversized = search.add_documents()
        while oversized:
            oversized = search.add_finer(oversized.stretches)
        occurrences = search.scan(_find_occurrences, "repeat_id bigint")
        return materialize(
            occurrences.select("repeat_id", "length", "doc.doc_id", "start"), "repeats"
        )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every occurrence of the `maximal_repeats` from the texts, including the first.

    This removes exactly the bytes inside a substring of `min_bytes` bytes that also occurs elsewhere.
    Each row of `docs` yields `doc_id`, `n_bytes`, the merged removed ranges as `spans` (`start`, `end`),
    and the remaining bytes as `kept`. That column is binary, since a span may split a multi-byte character.
    Duplicate rows count as copies of each other. Null and short texts have no spans.

    A copied passage of many short words may not reach `min_bytes`. If `passage_words` is set, a final column
    `passages` (`start`, `end`, `n_words`) therefore lists the ranges covered by sequences of that many words
    that also occur in another document, ignoring whitespace differences. This does not affect what is removed.
    """
    texts = select_id_and_text(docs)
    repeat_spans = _find_spans_by_document(
        texts, _BYTE_ALPHABET, min_bytes, max_bucket_bytes, _find_covered_spans
    )
    joined = join_by_document_key(texts, repeat_spans, "covered", 32 * F.size("spans"))
    passage_columns = {}
    if passage_words is not None:
        shared_windows = _find_shared_windows(texts, passage_words, max_bucket_bytes)
        joined = join_by_document_key(
            joined, shared_windows, "shared", 32 * F.size("spans")
        )
        passage_columns = {
            "passages": _locate_passages(F.col("shared.spans"), passage_words)
        }

    data = F.col("text").cast("binary")
    spans = F.col("covered.spans")
    deduped = F.arrow_udf(_remove_spans, f"spans {_SPANS_TYPE}, kept binary")(
        F.when(spans.isNotNull(), data), spans
    )
    return joined.withColumns({"cut": deduped, **passage_columns}).select(
        "doc_id",
        F.octet_length(data).cast("long").alias("n_bytes"),
        "cut.spans",
        F.when(spans.isNull(), data).otherwise(F.col("cut.kept")).alias("kept"),
        *passage_columns,
    )


class _Shard(NamedTuple):
    """Complete buckets and their suffix array. `row` and `start`, indexed by rank, locate each suffix in `chunk`."""

    chunk: Chunk
    array: SuffixArray
    row: np.ndarray
    start: np.ndarray
    limit: np.ndarray


# Yields columns that describe spans of a shard's chunk: `start`, `length` and any extra columns.
_SpanReporter = Callable[[_Shard], Iterator[dict[str, np.ndarray]]]


class _Buckets(NamedTuple):
    """All segments (`stretches`) of a set of buckets, and their distinct `variants` with a `copies` count."""

    stretches: DataFrame
    variants: DataFrame


class _RepeatSearch:
    """Accumulates and scans buckets that fit in one task. Adding segments returns the oversized buckets, if any."""

    def __init__(
        self,
        work: Workspace,
        texts: DataFrame,
        alphabet: _Alphabet,
        min_length: int,
        max_bucket_bytes: int,
    ):
        if min_length < 2 * GRAM_BYTES:
            raise ValueError(
                f"{'passage_words' if alphabet.encode else 'min_bytes'} must be at least {2 * GRAM_BYTES}"
            )
        self._work = work
        self._texts = texts.filter(F.octet_length("text") >= min_length)
        self._alphabet = alphabet
        self._shortest = min_length
        self._max_bucket_bytes = max_bucket_bytes
        self._gathered: list[_Buckets] = []

    def add_documents(self) -> _Buckets | None:
        lengths = [self._shortest]
        while lengths[-1] < _MAX_TEXT_LENGTH:
            lengths.append(lengths[-1] * _BAND_RATIO)
        return self._add_whole(
            self._texts,
            [Band(length, length * _BAND_RATIO, length // 2) for length in lengths],
        )

    def add_excerpts(self, stretches: DataFrame) -> _Buckets | None:
        """Re-add the documents that contain these segments, split into excerpts."""
        doc_keys = self._work.materialize(stretches.select("doc").distinct())
        texts = join_by_document_key(self._texts, doc_keys, "holder", F.lit(0), "inner")
        return self._add_whole(
            texts, [Band(self._shortest, self._shortest, self._shortest // 2)]
        )

    def add_finer(self, stretches: DataFrame) -> _Buckets | None:
        segments = stretches.select("doc", *_POSITION_COLUMNS).distinct()
        segments = _with_text(self._work, self._texts, self._alphabet, segments)
        return self._add(
            segments.mapInArrow(
                partial(_refine_segments, self._alphabet), _SEGMENT_SCHEMA
            )
        )

    def add_apart(self, buckets: _Buckets) -> None:
        """Put each duplicated or periodic variant in its own bucket."""
        repeated_variants = buckets.variants.filter(
            (F.col("copies") > 1) | (F.col("count") > F.col("stride"))
        )
        self._gathered.append(
            _Buckets(
                buckets.stretches,
                repeated_variants.withColumn("bucket", F.col("variant")),
            )
        )

    def scan(self, reporter: _SpanReporter, *extra_columns: str) -> DataFrame:
        """Scan each variant with `reporter`, and join its spans to every copy as `doc`, `start` and `length`."""
        alphabet = self._alphabet

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_group(batches, "bucket"):
                bounds = np.append(
                    arrays.find_runs(batch["bucket"].to_numpy())[0], batch.num_rows
                )
                for buckets in arrays.slices(
                    Chunk(batch["text"]).offsets[bounds], CHUNK_BYTES
                ):
                    yield from _scan_buckets(
                        alphabet,
                        batch[bounds[buckets.start] : bounds[buckets.stop]],
                        reporter,
                    )

        segments, variants = (
            reduce(DataFrame.union, dfs) for dfs in zip(*self._gathered)
        )
        variant_spans = (
            _with_text(self._work, self._texts, alphabet, variants)
            .drop("doc")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                scan_partition,
                ", ".join(
                    ("variant bigint, offset bigint, length bigint", *extra_columns)
                ),
            )
        )
        copies = segments.select("variant", "doc", "first")
        return copies.join(variant_spans, "variant").withColumn(
            "start", F.col("first") + F.col("offset")
        )

    def _add_whole(self, texts: DataFrame, bands: list[Band]) -> _Buckets | None:
        keyed_texts = texts.select(
            document_key().alias("doc"), F.col("text").cast("binary")
        )
        return self._add(
            keyed_texts.mapInArrow(
                partial(_segment_documents, self._alphabet, bands), _SEGMENT_SCHEMA
            )
        )

    def _add(self, stretches: DataFrame) -> _Buckets | None:
        stretches = _in_varied_buckets(self._work, stretches)
        by_variant = stretches.groupBy("bucket", "variant")
        variants = by_variant.agg(
            F.min(F.struct("doc", *_POSITION_COLUMNS)).alias("one"),
            F.count("*").alias("copies"),
        )
        variants = self._work.materialize(
            variants.select("bucket", "variant", "copies", "one.*")
        )
        text_bytes = (F.col("count") + F.col("limit")) * self._alphabet.symbol.itemsize
        if not self._gathered:
            self._max_bucket_bytes = min(
                self._max_bucket_bytes, _skew_threshold_bytes(variants, text_bytes)
            )
        oversized = self._work.materialize(
            _find_oversized_buckets(variants, text_bytes, self._max_bucket_bytes)
        )
        oversized_count = oversized.count()

        def filter_buckets(join_type: str) -> _Buckets:
            bucket_ids = broadcast_if_small(oversized, oversized_count)
            return _Buckets(
                stretches.join(bucket_ids, "bucket", join_type),
                variants.join(bucket_ids, "bucket", join_type),
            )

        self._gathered.append(filter_buckets("anti"))
        return filter_buckets("semi") if oversized_count else None


def _find_spans_by_document(
    texts: DataFrame,
    alphabet: _Alphabet,
    min_length: int,
    max_bucket_bytes: int,
    reporter: _SpanReporter,
) -> DataFrame:
    """Return (`doc`, `spans`) with the spans that `reporter` yields for repeats of `min_length` symbols or more."""
    with Workspace("repeats") as work:
        search = _RepeatSearch(work, texts, alphabet, min_length, max_bucket_bytes)
        oversized = search.add_documents()
        oversized = oversized and search.add_excerpts(oversized.stretches)
        while oversized:
            # Copies of an excerpt match each other in full, so only one needs comparing with the other variants.
            search.add_apart(oversized)
            oversized = search.add_finer(oversized.variants)
        span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
        return materialize(
            search.scan(reporter)
            .groupBy("doc")
            .agg(F.collect_set(span).alias("spans")),
            "repeats",
        )


def _find_shared_windows(
    texts: DataFrame, size: int, max_bucket_bytes: int
) -> DataFrame:
    """Return (`doc`, `spans`) with the start offsets, in symbols, of `size`-word windows shared between documents."""
    word_alphabet = _Alphabet(passages.SYMBOL, partial(passages.encode, size=size))
    return _find_spans_by_document(
        texts,
        word_alphabet,
        size,
        max_bucket_bytes,
        partial(_find_covered_spans, trim=size - 1),
    )


def _locate_passages(windows: Column, size: int) -> Column:
    def locate_batch(texts: pa.Array, shared_windows: pa.Array) -> pa.Array:
        return passages.locate(texts, shared_windows, size)

    data = F.when(windows.isNotNull(), F.col("text").cast("binary"))
    return F.arrow_udf(locate_batch, passages.PASSAGES_TYPE)(data, windows)


def _skew_threshold_bytes(variants: DataFrame, text_bytes: Column) -> float:
    """Return the bucket size above which one task would run several times as long as the others."""
    total_bytes = variants.agg(F.zeroifnull(F.sum(text_bytes))).first()[0]
    return max(2 * total_bytes / get_shuffle_partitions(variants), _SMALL_BUCKET_BYTES)


def _find_oversized_buckets(
    variants: DataFrame, text_bytes: Column, max_bytes: int
) -> DataFrame:
    """Return the buckets over `max_bytes`, except those that have only a few very long variants or cannot be split."""
    is_splittable = (F.col("stride") > 1) | (F.col("limit") > F.col("shortest") + 1)
    is_oversized = (F.sum(text_bytes) > max_bytes) & (F.count("*") > _FEW_VARIANTS)
    return (
        variants.filter(is_splittable)
        .groupBy("bucket")
        .agg(is_oversized.alias("heavy"))
        .filter("heavy")
        .select("bucket")
    )


def _in_varied_buckets(work: Workspace, stretches: DataFrame) -> DataFrame:
    """Filter to the segments of buckets that are both left- and right-diverse, and add their `variant` hash."""

    def has_flag(flag: int) -> Column:
        return F.bit_or("marks").bitwiseAND(flag) != 0

    def differs(column_name: str) -> Column:
        return F.min(column_name) != F.max(column_name)

    is_diverse = (
        (differs("head") | has_flag(_AT_START))
        & (differs("tail") | has_flag(_AT_END))
        & (F.count("*") > 1)
    )
    stretches = work.materialize(stretches)
    buckets = stretches.groupBy("bucket").agg(
        (is_diverse | has_flag(_PERIODIC)).alias("varied")
    )
    diverse_ids = work.materialize(buckets.filter("varied").select("bucket"))
    candidates = stretches.join(
        broadcast_if_small(diverse_ids, diverse_ids.count(), row_bytes=32),
        "bucket",
        "semi",
    )
    variant = F.xxhash64(*_VARIANT_COLUMNS).alias("variant")
    return work.materialize(
        candidates.select("bucket", variant, "doc", *_POSITION_COLUMNS),
        replacing=stretches,
    )


def _with_text(
    work: Workspace, texts: DataFrame, alphabet: _Alphabet, stretches: DataFrame
) -> DataFrame:
    """Join each segment to every row of its document, adding the `text` from the preceding byte to the band's limit."""
    fields = [name for name in stretches.columns if name != "doc"]
    by_doc = work.materialize(
        stretches.groupBy("doc").agg(
            F.collect_list(F.struct(*fields)).alias("stretches")
        )
    )

    def attach_text(segment: Column) -> Column:
        start = F.greatest(segment["first"] - 1, F.lit(0)) * alphabet.symbol.itemsize
        end = (
            segment["first"] + segment["count"] - 1 + segment["limit"]
        ) * alphabet.symbol.itemsize
        size = F.least(end, F.octet_length("data")) - start
        return segment.withField(
            "text", F.substring("data", (start + 1).cast("int"), size.cast("int"))
        )

    joined = join_by_document_key(
        texts, by_doc, "wanted", 8 * (len(fields) + 2) * F.size("stretches"), "inner"
    )
    # The explode makes Spark convert a text to binary once, instead of once per segment.
    joined = joined.select(
        "wanted.*", F.explode(F.array(alphabet.column(F.col("text")))).alias("data")
    )
    return joined.select("doc", F.inline(F.transform("stretches", attach_text)))


def _segment_documents(
    alphabet: _Alphabet, bands: list[Band], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split whole documents into segments, for each of the ascending `bands` that a document is long enough for."""
    for batch in batches:
        batch = pa.record_batch(
            {"doc": batch["doc"], "text": alphabet.array(batch["text"])}
        )
        for band in bands:
            min_bytes = band.shortest * alphabet.symbol.itemsize
            batch = batch.filter(
                pc.greater_equal(pc.binary_length(batch["text"]), min_bytes)
            )
            for rows, chunk in alphabet.chunks(batch["text"]):
                yield _build_segments(
                    batch["doc"][rows],
                    chunk,
                    np.zeros(len(chunk), np.int64),
                    _MAX_TEXT_LENGTH,
                    band,
                )


def _refine_segments(
    alphabet: _Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup the suffixes of the given segments into segments of the next finer bands."""
    for batch in batches:
        bands, band_ids = np.unique(
            np.stack(arrays.columns_to_numpy(batch, *Band._fields), 1),
            axis=0,
            return_inverse=True,
        )
        for band_id, band in enumerate(map(Band._make, bands.tolist())):
            band_batch = batch.filter(band_ids == band_id)
            for rows, chunk in alphabet.chunks(band_batch["text"]):
                first, count = arrays.columns_to_numpy(
                    band_batch[rows], "first", "count"
                )
                is_periodic_excerpt = (count > band.stride) & (
                    band.limit == band.shortest
                )
                for sub_band in band.finer():
                    if len(chunk.data) >= sub_band.shortest:
                        yield _build_segments(
                            band_batch["doc"][rows],
                            chunk,
                            first,
                            count,
                            sub_band,
                            is_periodic_excerpt,
                        )


def _build_segments(
    docs: pa.Array,
    chunk: Chunk,
    first: np.ndarray,
    count: np.ndarray | int,
    band: Band,
    dedup: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Group `count` suffixes of each text into segments. A text starts one byte before offset `first` of its document.

    `head` and `tail` are fingerprints of a segment's text up to and from its minimizer. A text for which
    `dedup` is true emits only the first copy of each variant.
    """
    fingerprints = Fingerprints(chunk.data)
    window_hashes = fingerprints.sliding(band.shortest - band.stride + 1)
    minimizers = _sliding_minimum(window_hashes, band.stride)

    begins = chunk.offsets[:-1] + (first > 0)
    ends = np.maximum(
        np.minimum(begins + count, chunk.offsets[1:] - band.shortest + 1), begins
    )
    bounds = np.unique(
        np.concatenate(
            (np.flatnonzero(arrays.mark_run_starts(minimizers)), begins, ends)
        )
    )
    row = np.searchsorted(chunk.offsets, bounds[:-1], "right") - 1
    in_range = (bounds[:-1] >= begins[row]) & (bounds[:-1] < ends[row])
    row, start, last = row[in_range], bounds[:-1][in_range], bounds[1:][in_range] - 1

    minimizer = minimizers[start]
    minimizer_positions = np.flatnonzero(window_hashes[: len(minimizers)] == minimizers)
    occurrences = np.searchsorted(minimizer_positions, last) - np.searchsorted(
        minimizer_positions, start
    )
    occurrences += np.count_nonzero(
        sliding_window_view(window_hashes, band.stride)[last] == minimizer[:, None],
        axis=1,
    )
    text_start = chunk.offsets[row]
    text_end = chunk.offsets[row + 1]
    is_excerpt = band.limit == band.shortest
    at_start = (start == text_start) | is_excerpt
    at_end = (last + band.limit > text_end) | is_excerpt
    flags = _AT_START * at_start + _AT_END * at_end + _PERIODIC * (occurrences > 1)
    head_end = np.where(occurrences > 1, last, start) + band.shortest
    segments = pa.record_batch(
        {
            "doc": docs.take(row),
            "first": start - begins[row] + first[row],
            "count": last - start + 1,
            **{
                name: np.full(len(row), value) for name, value in band._asdict().items()
            },
            "bucket": reduce(arrays.chain, band, minimizer).view(np.int64),
            "head": fingerprints(np.maximum(start - 1, text_start), head_end).view(
                np.int64
            ),
            "tail": fingerprints(last, np.minimum(last + band.limit, text_end)).view(
                np.int64
            ),
            "marks": flags,
        }
    )
    if dedup is None or not dedup[row].any():
        return segments
    keep_mask = ~dedup[row]
    variant_keys = np.stack(
        (row, *arrays.columns_to_numpy(segments, *_VARIANT_COLUMNS)), 1
    )
    keep_mask[np.unique(variant_keys, axis=0, return_index=True)[1]] = True
    return segments.filter(keep_mask)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _scan_buckets(
    alphabet: _Alphabet, variants: pa.RecordBatch, reporter: _SpanReporter
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array over complete buckets, and yield the spans from `reporter` as offsets into the variants."""
    variants = variants.take(
        np.unique(variants["variant"].to_numpy(), return_index=True)[1]
    )
    first, count, shortest, limit, bucket, copies = arrays.columns_to_numpy(
        variants, *_POSITION_COLUMNS[:4], "bucket", "copies"
    )
    chunk = alphabet.read(variants["text"])
    begins = chunk.offsets[:-1] + (first > 0)
    at_doc_start = (first == 0) | (limit == shortest)
    limit = np.where(limit == shortest, _MAX_TEXT_LENGTH, limit)
    # Copies share their preceding byte, except at a document start. There, one extra suffix represents the other copies.
    duplicate_rows = np.flatnonzero(at_doc_start & (copies > 1))
    row = np.concatenate((arrays.segment_ids(count), duplicate_rows))
    starts = np.concatenate(
        (arrays.concat_ranges(begins, count), begins[duplicate_rows])
    )
    ends = np.minimum(starts + limit[row], chunk.offsets[row + 1])
    left_symbols = np.where(
        (starts == begins[row]) & at_doc_start[row],
        DIVERSE,
        widen_symbols(chunk.data[starts - 1]),
    )
    array = build_suffix_array(
        chunk.data, starts, ends, left_symbols, shortest[row], bucket[row]
    )
    for spans in reporter(
        _Shard(
            chunk,
            array,
            row[array.suffix],
            starts[array.suffix],
            limit[row[array.suffix]],
        )
    ):
        start = spans.pop("start")
        span_rows = np.searchsorted(chunk.offsets, start, "right") - 1
        yield pa.record_batch(
            {
                "variant": variants["variant"].take(span_rows),
                "offset": start - begins[span_rows],
                **spans,
            }
        )


def _find_occurrences(shard: _Shard) -> Iterator[dict[str, np.ndarray]]:
    """Yield all occurrences of each maximal repeat."""
    intervals = np.array(list(shard.array.maximal_intervals()), np.int64).reshape(-1, 3)
    length, first, last = intervals[intervals[:, 0] < shard.limit[intervals[:, 1]]].T
    texts = (
        shard.chunk.data[start : start + size]
        for start, size in zip(shard.start[first], length)
    )
    repeat_id = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64).view(
        np.int64
    )
    sizes = last - first + 1
    for batch in arrays.slices(arrays.sizes_to_offsets(sizes), CHUNK_BYTES):
        pairs = (
            arrays.segment_ids(sizes[batch]) + batch.start,
            shard.start[arrays.concat_ranges(first[batch], sizes[batch])],
        )
        repeat_index, start = np.unique(np.stack(pairs), axis=1)
        yield {
            "start": start,
            "length": length[repeat_index],
            "repeat_id": repeat_id[repeat_index],
        }


def _find_covered_spans(
    shard: _Shard, trim: int = 0
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the union of all maximal repeat occurrences, which is much smaller than listing them individually.

    The last `trim` symbols of each occurrence are excluded.
    """
    max_lengths = shard.array.longest_repeats(shard.limit)
    starts = shard.start[max_lengths > 0]
    starts, ends = arrays.merge_spans(
        starts, starts + max_lengths[max_lengths > 0] - trim, touching=False
    )
    yield {"start": starts, "length": ends - starts}


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text, returning the merged `spans` and the remaining bytes as `kept`."""
    results = []
    for rows, chunk in chunks(texts):
        span_rows, flat_spans = (
            arrays.segment_ids(arrays.list_sizes(spans[rows])),
            spans[rows].flatten(),
        )
        # Leave a gap after each text so that the spans of adjacent texts are not merged.
        padded_offsets = chunk.offsets + np.arange(len(chunk) + 1)
        starts, ends = (
            flat_spans.field(name).to_numpy() + padded_offsets[span_rows]
            for name in ("start", "end")
        )
        starts, ends = arrays.merge_spans(starts, ends, touching=True)
        span_rows = np.searchsorted(padded_offsets, starts, "right") - 1
        span_counts = np.bincount(span_rows, minlength=len(chunk))
        data = np.delete(
            chunk.data, arrays.concat_ranges(starts - span_rows, ends - starts)
        )
        offsets = (
            chunk.offsets
            - arrays.sizes_to_offsets(ends - starts)[
                arrays.sizes_to_offsets(span_counts)
            ]
        )
        merged = arrays.to_struct_array(
            start=starts - padded_offsets[span_rows],
            end=ends - padded_offsets[span_rows],
        )
        remaining_bytes = arrays.to_binary_array(data, offsets)
        results.append(
            arrays.to_struct_array(
                spans=arrays.to_list_array(merged, span_counts), kept=remaining_bytes
            )
        )
    return pa.concat_arrays(results)
