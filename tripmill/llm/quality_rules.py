"""Document quality rules based on word count, word repetition and content share.

A conditional random field labels each line as content or boilerplate, using the line's features
and its neighbours' labels. Evaluating a corpus takes a single pass without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.chain_crf import ChainCrf, fit_chain_crf
from tripmill.llm.chunks import Chunk, build_byte_hasher, apply_chunk_udf
from tripmill.llm.documents import (
    unique_column_name,
    select_id_and_text,
    sample_labelled_documents,
    repartition_small_input,
)
from tripmill.toolkit.joins import broadcast_if_small
from tripmill.toolkit.scratch import Workspace, materialize

MAX_LABELLED_DOCUMENTS = 3_000
MAX_TRAINING_LINES = 40_000

# Long documents are split into training sequences of this many lines.
_RUN_LINES = 32
_FEATURE_COUNT = 14
# Byte classes. Whitespace and UTF-8 continuation bytes are `_UNCOUNTED`.
_UNCOUNTED, _LETTER, _CAPITAL, _DIGIT, _SYMBOL, _PUNCTUATION, _OTHER = _CLASSES = range(
    7
)
_CLASS_MEMBERS = {
    _UNCOUNTED: string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    _LETTER: string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    _CAPITAL: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _SYMBOL: b"#*$%&|<>",
    _PUNCTUATION: b".,;:?'\"()-",
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                byte_class
                for byte_class, members in _CLASS_MEMBERS.items()
                if byte in members
            ),
            _OTHER,
        )
        for byte in range(256)
    ]
)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeated_percent: int = 50
    min_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, crf: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail result for each row of `docs`. Words are split on ASCII whitespace.

    Returns `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols` (count of `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a trigram
    repeated within the text). `base_failed` flags documents with too few words or too many repeated words.
    Any other document is `kept` if its `content_share`, the fraction of `word_chars` outside its
    `boilerplate_lines` (zero-based), meets the minimum. A text without words gets zero metrics and is not kept.
    """
    metrics_df = select_id_and_text(docs).select(
        "doc_id", _quality_metrics(crf).alias("measures")
    )
    metrics = F.col("measures")
    return metrics_df.select(
        "doc_id",
        *(f"measures.{name}" for name in _COUNT_COLUMNS),
        _fails_base_rules(metrics, rules).alias("base_failed"),
        _passes_quality_rules(metrics, rules).alias("kept"),
        "measures.content_share",
        "measures.boilerplate_lines",
    )


def drop_low_quality(
    docs: DataFrame, crf: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    metrics_col = unique_column_name(docs, "measures")
    return (
        repartition_small_input(docs)
        .withColumn(metrics_col, _quality_metrics(crf))
        .filter(_passes_quality_rules(F.col(metrics_col), rules))
        .drop(metrics_col)
    )


def weak_line_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_LABELLED_DOCUMENTS,
    min_doc_frequency: int = 5,
    max_template_chars: int = 200,
) -> DataFrame:
    """Generate weak line labels (`text`, `is_content`) for at most `max_documents` documents with a `quality` in `labels`.

    Every line of a document of quality 0 is boilerplate. Elsewhere, a short line is boilerplate if it occurs in at least
    `min_doc_frequency` distinct texts across `docs`, labelled or not, as headers, footers and licence notices do.
    """
    sample_df = materialize(
        sample_labelled_documents(docs, labels, F.col("quality"), max_documents),
        "line-labels",
    )
    short_lines_df = _extract_short_lines(sample_df, max_template_chars)
    with Workspace("line-counts") as workspace:
        sample_keys_df = workspace.materialize(short_lines_df.select("key").distinct())
        corpus_lines_df = _extract_short_lines(
            select_id_and_text(docs), max_template_chars
        ).select("key", "digest")
        occurrences_df = corpus_lines_df.join(
            broadcast_if_small(sample_keys_df, sample_keys_df.count()), "key", "semi"
        ).distinct()
        frequent_keys_df = materialize(
            occurrences_df.groupBy("key")
            .count()
            .filter(F.col("count") >= min_doc_frequency),
            "templates",
        )
    templates_df = (
        short_lines_df.join(frequent_keys_df, "key")
        .groupBy("digest")
        .agg(F.collect_set("line").alias("templates"))
    )

    def is_content(line: Column) -> Column:
        return (F.col("label") > 0) & ~F.coalesce(
            F.array_contains("templates", line), F.lit(False)
        )

    annotated_df = sample_df.join(
        templates_df, F.xxhash64("text") == F.col("digest"), "left"
    )
    return annotated_df.select(
        "text", F.transform(F.split("text", "\n"), is_content).alias("is_content")
    )


def fit_line_labeller(
    labelled_df: DataFrame, max_lines: int = MAX_TRAINING_LINES
) -> ChainCrf:
    """Fit a CRF on at most `max_lines` lines of `text` in `labelled_df`, where `is_content` holds one label per line.

    Blank and unlabelled lines are skipped. With no training lines, the model labels every line as content.
    """

    def extract_line_features(chunk: Chunk) -> pa.Array:
        line_features = _LineFeatures(chunk)
        features = arrays.to_list_array(
            line_features.features.ravel(),
            np.full(len(line_features.features), _FEATURE_COUNT),
        )
        lines = arrays.to_struct_array(
            number=line_features.line_numbers, features=features
        )
        return arrays.to_list_array(lines, np.diff(line_features.line_offsets))

    lines = apply_chunk_udf(
        extract_line_features,
        "array<struct<number: int, features: array<double>>>",
        F.col("text"),
    )
    exploded_df = labelled_df.select(
        F.xxhash64("text").alias("digest"), "is_content", lines.alias("lines")
    ).select(
        "digest",
        F.posexplode(
            F.transform(
                "lines",
                lambda line: line.withField(
                    "label", F.get("is_content", line["number"])
                ),
            )
        ),
    )
    sequence_id = F.xxhash64("digest", F.floor(F.col("pos") / _RUN_LINES)).alias("run")
    training_df = (
        exploded_df.select(sequence_id, "pos", "col.label", "col.features")
        .dropna()
        .distinct()
    )
    sample = training_df.orderBy("run", "pos", "label").limit(max_lines).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FEATURE_COUNT)
    )
    return fit_chain_crf(
        features,
        sample["label"].to_numpy(),
        arrays.find_runs(sample["run"].to_numpy())[1],
    )


def _extract_short_lines(texts_df: DataFrame, max_chars: int) -> DataFrame:
    """Return each distinct `line` of at most `max_chars` per text, with the text hash `digest` and line hash `key`."""
    # Hashing in the same select as the explode would re-hash the whole text for every line.
    hashed_df = texts_df.select("text", F.xxhash64("text").alias("digest"))
    lines_df = hashed_df.select(
        "digest", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    )
    return lines_df.filter(F.length("line") <= max_chars).withColumn(
        "key", F.xxhash64("line")
    )


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    word_count = metrics["n_words"]
    return (word_count < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeated_percent * word_count
    )


def _passes_quality_rules(metrics: Column, rules: QualityRules) -> Column:
    return ~_fails_base_rules(metrics, rules) & (
        metrics["content_share"] >= rules.min_content_share
    )


def _quality_metrics(crf: ChainCrf) -> Column:
    def compute_metrics(chunk: Chunk) -> pa.Array:
        line_features = _LineFeatures(chunk)
        is_content = crf.decode(line_features.features, line_features.line_offsets)
        counts = {
            name: line_features.by_text(line_values)
            for name, line_values in zip(_COUNT_COLUMNS, line_features.counts)
        }
        return arrays.to_struct_array(
            **counts,
            content_share=line_features.by_text(line_features.chars * is_content)
            / np.maximum(counts["word_chars"], 1),
            boilerplate_lines=arrays.to_list_array(
                line_features.line_numbers[~is_content],
                line_features.by_text(~is_content),
            ),
        )

    fields = [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "content_share double",
        "boilerplate_lines array<int>",
    ]
    return apply_chunk_udf(compute_metrics, ", ".join(fields), F.col("text"))


class _LineFeatures:
    """The `line_numbers`, `counts` (in `_COUNT_COLUMNS` order) and `features` of a chunk's non-blank lines."""

    def __init__(self, chunk: Chunk):
        words = chunk.words()
        hasher = build_byte_hasher(chunk.data)
        word_text_ids = arrays.segment_ids(words.counts)
        word_hashes = arrays.mix64(hasher(words.starts, words.ends))
        line_breaks = np.concatenate(
            ([-1], np.flatnonzero(chunk.data == ord("\n")), [len(chunk.data)])
        )
        next_break = np.searchsorted(line_breaks, words.starts)
        first_word, word_count = arrays.find_runs(word_text_ids, next_break)
        text_ids = word_text_ids[first_word]
        next_break = next_break[first_word]
        word_offsets = arrays.sizes_to_offsets(word_count)
        self.line_offsets = np.searchsorted(first_word, words.offsets)
        self.line_numbers = (
            next_break - np.searchsorted(line_breaks, chunk.offsets)[text_ids]
        ).astype(np.int32)

        starts = np.maximum(line_breaks[next_break - 1] + 1, chunk.offsets[text_ids])
        ends = np.minimum(line_breaks[next_break], chunk.offsets[text_ids + 1])
        is_duplicate = np.ones(len(text_ids), bool)
        is_duplicate[
            np.unique(
                arrays.chain(hasher(starts, ends), text_ids.view(np.uint64)),
                return_index=True,
            )[1]
        ] = False

        class_counts = _count_byte_classes(chunk.data, starts)
        self.chars = class_counts[:, _LETTER:].sum(axis=1)
        repeated_word_count = arrays.sum_segments(
            _in_repeated_trigram(word_hashes, word_text_ids), word_offsets
        )
        self.counts = (
            word_count,
            self.chars,
            class_counts[:, _SYMBOL],
            is_duplicate,
            repeated_word_count,
        )
        is_first_line = arrays.mark_run_starts(text_ids)
        self.features = np.column_stack(
            (
                np.ones(len(text_ids)),
                np.log(np.minimum(word_count, 64)),
                np.log(np.minimum(self.chars / word_count, 32)),
                np.sqrt(class_counts[:, _CAPITAL:] / self.chars[:, None]),
                repeated_word_count / word_count,
                arrays.sum_segments(
                    ~arrays.mark_run_starts(word_text_ids, word_hashes), word_offsets
                )
                / word_count,
                is_duplicate,
                np.isin(
                    chunk.data[words.ends[word_offsets[1:] - 1] - 1], list(b".!?\"'")
                ),
                is_first_line,
                np.roll(is_first_line, -1),
            )
        )

    def by_text(self, line_values: np.ndarray) -> np.ndarray:
        return arrays.sum_segments(line_values, self.line_offsets)


def _count_byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count the bytes of each class per segment, where a segment runs from one start offset to the next."""
    bin_ids = (np.arange(len(starts) + 1) * len(_CLASSES)).repeat(
        np.diff(starts, prepend=0, append=len(data))
    )
    bin_ids += _BYTE_TO_CLASS.take(data)
    return np.bincount(bin_ids, minlength=(len(starts) + 1) * len(_CLASSES)).reshape(
        -1, len(_CLASSES)
    )[1:]


def _in_repeated_trigram(word_hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within their text."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = text_ids[starts].view(np.uint64)
    for offset in range(3):
        trigram_hashes = arrays.chain(trigram_hashes, word_hashes[starts + offset])
    _, inverse, counts = np.unique(
        trigram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(3)] = True
    return is_repeated
