"""Benchmark decontamination by approximate matching of benchmark passages against documents.

If a passage of m characters matches some text with at most k edits, the two share at least
m + 1 - q(k + 1) q-grams (the q-gram lemma), and these lie on k + 1 adjacent diagonals of the
alignment matrix. Shared q-grams are therefore counted in overlapping diagonal bands. In bands that reach
this threshold, the passages at every offset are filtered again with shorter q-grams, and the remaining
candidates are verified by alignment. There are no false negatives within the edit budget. See Rasmussen,
Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).

Spark tasks index the benchmark in blocks of bounded size, and each pass over the documents broadcasts one
block. A single block needs no document shuffle. With multiple blocks, matches are joined back to the documents.
"""

import functools
import math
import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.chunks import Chunk, apply_chunk_udf
from tripmill.llm.documents import (
    join_by_document_key,
    document_key,
    unique_column_name,
    select_id_and_text,
    repartition_small_input,
)
from tripmill.toolkit.scratch import Workspace, materialize

# An index uses about 40 bytes per character in its block.
MAX_BLOCK_CHARS = 1_000_000

_MATCHES_TYPE = "array<struct<item_id: bigint, edits: int, end: int>>"
_SPACE = ord(" ")
_HIT_BATCH_SIZE = 1 << 18
_BAND_BATCH_SIZE = 1 << 9
_ALIGNMENT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class MatchRules:
    """Matching thresholds for contamination detection.

    Lengths are measured after lowercasing and collapsing runs of non-alphanumeric characters to one space.

    A passage is any substring of a benchmark item with between `passage_chars` and twice that many
    characters, or the whole item if it is shorter. The default is about 13 words. The edit budget is
    `edit_rate` times the passage length, capped so that at least one q-gram stays intact. Items shorter
    than `min_chars` are ignored because they would match by chance.
    """

    q: int = 8
    edit_rate: float = 0.1
    passage_chars: int = 60
    min_chars: int = 24

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.edit_rate < 1
        ):
            raise ValueError(
                "the rules need 1 <= q <= min_chars <= passage_chars and 0 <= edit_rate < 1"
            )

    def edit_budget(self, length: np.ndarray) -> np.ndarray:
        return np.minimum(
            (length * self.edit_rate + 1e-9).astype(np.int64), length // self.q - 1
        )

    @property
    def longest_passage(self) -> int:
        return 2 * self.passage_chars

    @property
    def section_chars(self) -> int:
        """Length of an indexed section. Sections overlap by half, so every passage is fully contained in one."""
        return 2 * self.longest_passage

    def section_starts(self, length: int) -> range:
        stop = max(length - self.longest_passage, 1) if length >= self.min_chars else 0
        return range(0, stop, self.longest_passage)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    max_block_chars: int = MAX_BLOCK_CHARS,
) -> DataFrame:
    """Match `docs` against `benchmark` (`item_id`, `text`) and return (`doc_id`, `contaminated`, `matches`) per row.

    `matches` has one entry per matched item: its `item_id`, the minimum edit distance over its passages
    (`edits`), and the code point offset in the document where the first such match ends (`end`). Items
    with a null id or text are ignored, and an empty benchmark matches nothing.
    """
    matched_docs = _with_matches(
        select_id_and_text(docs), "matches", benchmark, rules, max_block_chars
    )
    return matched_docs.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    max_block_chars: int = MAX_BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, preserving all columns."""
    matches_col = unique_column_name(docs, "matches")
    matched_docs = _with_matches(
        repartition_small_input(docs), matches_col, benchmark, rules, max_block_chars
    )
    return matched_docs.filter(F.size(matches_col) == 0).drop(matches_col)


def _with_matches(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    rules: MatchRules,
    max_block_chars: int,
) -> DataFrame:
    """Add a column `name` containing each document's benchmark matches."""
    empty_matches = F.array().cast(_MATCHES_TYPE)
    with Workspace("benchmark") as workspace:
        indexes = _build_block_indexes(benchmark, rules, max_block_chars, workspace)
        blocks = [
            indexes.filter(F.col("block") == block_id)
            for (block_id,) in indexes.select("block").collect()
        ]
        if not blocks:
            return docs.withColumn(name, empty_matches)
        if len(blocks) == 1:
            return docs.withColumn(
                name,
                apply_chunk_udf(
                    _loaded(blocks[0]).search, _MATCHES_TYPE, F.col("text")
                ),
            )

        all_matches = functools.reduce(
            DataFrame.union,
            [_find_block_matches(docs, block, workspace) for block in blocks],
        )
        best_matches = all_matches.groupBy("doc", "match.item_id").agg(
            F.min("match").alias("match")
        )
        matches_by_doc = materialize(
            best_matches.groupBy("doc").agg(
                F.sort_array(F.collect_list("match")).alias("matches")
            ),
            "leaks",
        )
    matched_docs = join_by_document_key(
        docs, matches_by_doc, name, 40 * F.size("matches")
    )
    return matched_docs.withColumn(
        name, F.coalesce(F.col(name)["matches"], empty_matches)
    )


def _build_block_indexes(
    benchmark: DataFrame, rules: MatchRules, max_chars: int, workspace: Workspace
) -> DataFrame:
    """Build a scratch table with one pickled `index` per `block` of about `max_chars`. Items may span blocks."""
    normalization_table = _build_normalization_table()

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sections_by_item = [
                _split_into_sections(text, rules, normalization_table)
                for text in Chunk(batch["text"]).strings()
            ]
            chars = pa.array(
                [
                    section.tobytes()
                    for sections in sections_by_item
                    for section in sections
                ],
                pa.binary(),
            )
            item_ids = batch["item_id"].take(
                arrays.segment_ids(np.fromiter(map(len, sections_by_item), np.int64))
            )
            yield pa.record_batch({"item_id": item_ids, "chars": chars})

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if sections := [
            (row["item_id"], np.frombuffer(row["chars"], np.uint32)) for row in rows
        ]:
            # Workers receive the class by value and cannot pickle it by reference, so store only its attributes.
            yield pa.record_batch(
                {
                    "index": [
                        pickle.dumps(
                            vars(_PassageIndex(sections, rules, normalization_table))
                        )
                    ]
                }
            )

    items = (
        benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .dropna()
        .distinct()
    )
    sections_df = workspace.materialize(
        items.mapInArrow(split_items, "item_id bigint, chars binary")
    )
    num_blocks = max(
        math.ceil(sections_df.count() / max(max_chars // rules.longest_passage, 1)), 1
    )
    indexes = sections_df.repartition(num_blocks).mapInArrow(
        build_index, "index binary"
    )
    return workspace.materialize(indexes.withColumn("block", F.spark_partition_id()))


def _loaded(block: DataFrame) -> "_PassageIndex":
    index = object.__new__(_PassageIndex)
    vars(index).update(pickle.loads(block.select("index").collect()[0][0]))
    return index


def _find_block_matches(
    docs: DataFrame, block: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write one block's (`doc`, `match`) rows to a scratch table, then destroy its broadcast index."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(_loaded(block))
    try:
        matches = apply_chunk_udf(
            lambda chunk: broadcast_index.value.search(chunk),
            _MATCHES_TYPE,
            F.col("text"),
        )
        matches_by_doc = docs.select(
            document_key().alias("doc"), matches.alias("matches")
        )
        return workspace.materialize(
            matches_by_doc.select("doc", F.explode("matches").alias("match"))
        )
    finally:
        broadcast_index.destroy()


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps all others to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    alphanumeric = np.flatnonzero(np.char.isalnum(code_points.view("U1")))
    table = np.full(len(code_points), _SPACE, np.uint32)
    table[alphanumeric] = [
        ord(chr(code_point).lower()[0]) for code_point in alphanumeric.tolist()
    ]
    return table


class _NormalizedTexts:
    """Normalised texts in one code point array, each surrounded by `gap` zeros of padding that never matches."""

    def __init__(self, texts: list[str], normalization_table: np.ndarray, gap: int):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self._origins = arrays.sizes_to_offsets(sizes + gap) + gap
        padding = " " * gap
        chars = normalization_table.take(
            np.frombuffer(padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        )
        keep_mask = chars != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        padding_positions = arrays.concat_ranges(
            self._origins - gap, np.full(len(self._origins), gap)
        )
        chars[padding_positions], keep_mask[padding_positions] = 0, True
        self._sources = np.flatnonzero(keep_mask)
        self.chars = chars[self._sources]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in `chars` to text indices and offsets in the original texts."""
        source_positions = self._sources[positions]
        text_idx = np.searchsorted(self._origins, source_positions, "right") - 1
        return text_idx, source_positions - self._origins[text_idx]


def _split_into_sections(
    item: str, rules: MatchRules, normalization_table: np.ndarray
) -> list[np.ndarray]:
    chars = _NormalizedTexts([item], normalization_table, gap=0).chars
    chars = chars[:-1] if len(chars) and chars[-1] == _SPACE else chars
    return [
        chars[start : start + rules.section_chars]
        for start in rules.section_starts(len(chars))
    ]


class _PassageIndex:
    """Benchmark sections with an inverted index from q-gram hashes to their positions."""

    def __init__(
        self,
        sections: list[tuple[int, np.ndarray]],
        rules: MatchRules,
        normalization_table: np.ndarray,
    ):
        self.q = rules.q
        self.folding = normalization_table
        self.item_ids = np.array([item_id for item_id, _ in sections], np.int64)
        self.lengths = np.array([len(chars) for _, chars in sections], np.int64)
        self.chars = np.zeros((len(sections), rules.section_chars), np.uint32)
        for row, (_, chars) in zip(self.chars, sections):
            row[: len(chars)] = chars

        # Edit budget by passage length. Among lengths with the same budget, the shortest matches first.
        self.budgets = rules.edit_budget(np.arange(rules.longest_passage + 1))
        self.passage_lengths = (
            rules.passage_chars
            + arrays.find_runs(self.budgets[rules.passage_chars :])[0]
        )
        self.short_q = (self.q + 1) // 2
        self.needed_hits, self.needed_short_hits = self._least_shared(
            self.q
        ), self._least_shared(self.short_q)
        # A band spans two adjacent cells of diagonals, so any budget + 1 consecutive diagonals fit in some band.
        self.cell_bits = int(self.budgets.max(initial=1) - 1).bit_length()
        self.band_width = 2 << self.cell_bits
        self.reach = rules.section_chars + self.band_width

        qgram_counts = self.lengths - self.q + 1
        section = arrays.segment_ids(qgram_counts)
        offset = arrays.concat_ranges(np.zeros_like(qgram_counts), qgram_counts)
        self.slot_bits = max(len(section).bit_length() + 1, 18)
        slots = self._slots(self.chars.ravel())[section * rules.section_chars + offset]
        # Adding a text position to a posting gives the section in the high 32 bits and the diagonal in the low 32.
        self.postings = ((section << 32) - offset)[np.argsort(slots, kind="stable")]
        self.slot_offsets = arrays.sizes_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)

    def search(self, chunk: Chunk) -> pa.Array:
        """Return the best match for every benchmark item found in each text."""
        normalized = _NormalizedTexts(chunk.strings(), self.folding, self.reach)
        candidates = self._promising_starts(
            normalized.chars, *self._promising_bands(normalized.chars)
        )
        alignments = [np.zeros((3, 0), np.int64)]
        for offset in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
            alignments += self._align(
                normalized.chars,
                *candidates[:, offset : offset + _ALIGNMENT_BATCH_SIZE],
            )

        item_id, edits, last_pos = np.hstack(alignments)
        text_idx, last_pos = normalized.locate(last_pos)
        order = np.lexsort((last_pos, edits, item_id, text_idx))
        best_idx = order[arrays.mark_run_starts(text_idx[order], item_id[order])]
        matches = arrays.to_struct_array(
            item_id=item_id[best_idx],
            edits=edits[best_idx].astype(np.int32),
            end=(last_pos[best_idx] + 1).astype(np.int32),
        )
        return arrays.to_list_array(
            matches, np.bincount(text_idx[best_idx], minlength=len(chunk))
        )

    def _least_shared(self, q: int) -> np.ndarray:
        """Return, per section, the minimum number of q-grams any passage shares with a matching text."""
        lengths = np.minimum(self.lengths, self.passage_lengths[:, None])
        return (lengths + 1 - q * (self.budgets[lengths] + 1)).min(axis=0)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Return the hash table slot of every q-gram. Collisions can add false positives but no false negatives."""
        num_qgrams = max(len(chars) - self.q + 1, 0)
        hashes = np.zeros(num_qgrams, np.uint32)
        for offset in range(self.q):
            hashes += chars[offset : offset + num_qgrams]
            hashes *= 0x9E3779B1
        return (hashes >> (32 - self.slot_bits)).astype(np.intp)

    def _promising_bands(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the section and first diagonal of every band that meets the q-gram lemma's hit threshold."""
        slots = self._slots(chars)
        posting_starts = self.slot_offsets.take(slots)
        posting_counts = self.slot_offsets[1:].take(slots) - posting_starts
        positions = np.flatnonzero((posting_counts > 0) & (chars[: len(slots)] != 0))
        posting_starts = posting_starts[positions]
        posting_counts = posting_counts[positions]

        bands = [np.zeros(0, np.int64)]
        for batch in arrays.slices(
            arrays.sizes_to_offsets(posting_counts), _HIT_BATCH_SIZE
        ):
            # Overlap batches by one band length so that every band is fully contained in a batch.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self.reach),
            )
            hits = self.postings.take(
                arrays.concat_ranges(posting_starts[batch], posting_counts[batch])
            ) + positions[batch].repeat(posting_counts[batch])
            hits >>= self.cell_bits
            hits.sort()
            run_starts, counts = arrays.find_runs(hits)
            cells = hits[run_starts]
            min_hits = self.needed_hits[cells >> (32 - self.cell_bits)]
            # A cell that meets the threshold on its own also qualifies the band ending at that cell.
            bands.append(cells[counts >= min_hits] - 1)
            counts[:-1] += counts[1:] * (np.diff(cells) == 1)
            bands.append(cells[counts >= min_hits])
        bands = np.unique(np.concatenate(bands)) << self.cell_bits
        return bands >> 32, bands & 0xFFFFFFFF

    def _promising_starts(
        self, chars: np.ndarray, sections: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return passages with enough short q-gram hits in their band, as three rows: section, diagonal and start."""
        q = self.short_q
        candidates = [np.zeros((3, 0), np.int64)]
        # Comparing only the low bytes is faster and causes no false negatives.
        windows = sliding_window_view(chars.astype(np.uint8), self.reach)
        for offset in range(0, len(sections), _BAND_BATCH_SIZE):
            section = sections[offset : offset + _BAND_BATCH_SIZE]
            diagonal = diagonals[offset : offset + _BAND_BATCH_SIZE]
            is_shared = _shared_qgram_mask(self.chars[section], windows[diagonal], q)
            in_bounds = np.arange(is_shared.shape[1]) <= self.lengths[section, None] - q
            candidate_bands = np.flatnonzero(
                (is_shared & in_bounds).sum(axis=1, dtype=np.int32)
                >= self.needed_short_hits[section]
            )
            if not len(candidate_bands):
                continue

            lengths = self.lengths[section[candidate_bands], None]
            cumulative_misses = np.zeros(
                (len(candidate_bands), is_shared.shape[1] + 1), np.int32
            )
            np.cumsum(
                in_bounds[candidate_bands] & ~is_shared[candidate_bands],
                axis=1,
                out=cumulative_misses[:, 1:],
            )
            is_candidate = np.zeros(cumulative_misses.shape, bool)
            for length in self.passage_lengths:
                num_qgrams = length + 1 - q
                clipped_lengths = np.minimum(length, lengths)
                misses = (
                    cumulative_misses[:, num_qgrams:]
                    - cumulative_misses[:, :-num_qgrams]
                )
                fits_section = np.arange(misses.shape[1]) <= lengths - clipped_lengths
                is_candidate[:, : misses.shape[1]] |= fits_section & (
                    misses <= q * self.budgets[clipped_lengths]
                )
            band, start = np.nonzero(is_candidate)
            candidates.append(
                np.stack(
                    (
                        section[candidate_bands[band]],
                        diagonal[candidate_bands[band]],
                        start,
                    )
                )
            )
        return np.hstack(candidates)

    def _align(
        self,
        chars: np.ndarray,
        section: np.ndarray,
        diagonal: np.ndarray,
        start: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Find the shortest matching passage from each start using banded edit distance.

        Yields arrays with three rows: item id, edit distance and last text position. A longer passage
        from the same start cannot have a lower edit distance.
        """
        band_offsets = np.arange(self.band_width)[:, None]
        min_lengths = np.minimum(self.lengths, self.passage_lengths[0])
        costs = np.zeros((self.band_width, len(section)), np.int32)
        for row in range(self.passage_lengths[-1]):
            band_start = diagonal + start + row
            next_costs = costs + (
                chars.take(band_start + band_offsets)
                != self.chars[section, start + row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for shift in (1 << bit for bit in range(self.cell_bits + 1)):
                np.minimum(
                    next_costs[shift:],
                    next_costs[:-shift] + shift,
                    out=next_costs[shift:],
                )
            costs, edits = next_costs, next_costs.min(axis=0)

            is_match = (row + 1 >= min_lengths[section]) & (
                edits <= self.budgets[row + 1]
            )
            if is_match.any():
                last_pos = band_start[is_match] + costs[:, is_match].argmin(axis=0)
                yield np.stack(
                    (self.item_ids[section[is_match]], edits[is_match], last_pos)
                )
            is_active = (
                ~is_match
                & (edits <= self.budgets[-1])
                & (start + row + 1 < self.lengths[section])
            )
            if not is_active.any():
                break
            if not is_active.all():
                section = section[is_active]
                diagonal = diagonal[is_active]
                start = start[is_active]
                costs = costs.compress(is_active, axis=1)


def _shared_qgram_mask(sections: np.ndarray, windows: np.ndarray, q: int) -> np.ndarray:
    """Return a mask of the section q-grams whose low bytes match on any diagonal of that row's longer window."""
    padded = np.zeros(windows.shape, np.uint8)
    padded[:, : sections.shape[1]] = sections
    num_diagonals = windows.shape[1] - sections.shape[1]
    pattern = padded.ravel()[:-num_diagonals]
    text = windows.ravel()
    is_shared = np.zeros(windows.size, bool)
    for diagonal in range(num_diagonals):
        is_match = pattern == text[diagonal : diagonal + len(pattern)]
        length = 1
        while length < q:
            shift = min(length, q - length)
            is_match = is_match[:-shift] & is_match[shift:]
            length = length + shift
        is_shared[: len(is_match)] |= is_match
    return is_shared.reshape(windows.shape)[:, : sections.shape[1] + 1 - q]
