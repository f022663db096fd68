"""A quality classifier for graded ratings: cumulative-link (proportional odds) regression on hashed text.

All grades share one weight vector w and are separated by ordered thresholds: P(grade > j) = sigmoid(w.x - t_j).
The model is fitted on a bounded sample of rated documents and then scores a corpus without a shuffle.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.chunks import Chunk, apply_chunk_udf, hash_spans
from tripmill.llm.documents import select_id_and_text, sample_labelled_documents
from tripmill.llm.fitting import minimize, sigmoid

# Each training document contributes at most `FEATURE_SLOTS` feature values, regardless of its length.
MAX_RATED_DOCUMENTS = 6_000
FEATURE_SLOTS = 1 << 14

# The word shape feature encodes which of these character classes a word contains, plus its bucketed length.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-",
    "!?",
    "#*$%&",
    "|<>/\\",
    "=_@+~^",
)
_CHAR_CLASS_BITS = np.array(
    [
        sum((chr(byte) in chars) << bit for bit, chars in enumerate(_CHAR_CLASSES))
        for byte in range(256)
    ],
    "u1",
)


class _SparseFeatures(NamedTuple):
    """A sparse matrix with `sizes[i]` entries in row `i`."""

    slots: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return arrays.sum_segments(
            weights.take(self.slots) * self.values,
            arrays.sizes_to_offsets(self.sizes),
            np.float64,
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.slots, row_weights.repeat(self.sizes) * self.values, FEATURE_SLOTS
        )


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_documents: int = MAX_RATED_DOCUMENTS,
    l2_penalty: float = 0.1,
) -> OrdinalModel:
    """Fit the model by penalised maximum likelihood on at most `max_documents` rated documents.

    `ratings` has `doc_id` and a `grade` from 0 to `grades - 1`; null and out-of-range grades are skipped. One
    featureless example is added per grade, so all grades are equally likely when there are no ratings.
    """
    if grades < 2:
        raise ValueError("a scale needs at least two grades")

    def extract_sparse_rows(chunk: Chunk) -> pa.Array:
        slots, values, sizes = _extract_hashed_features(chunk)
        return arrays.to_list_array(
            arrays.to_struct_array(
                slot=slots.astype(np.int16), value=values.astype(np.float32)
            ),
            sizes,
        )

    valid_grade = F.when(F.col("grade").between(0, grades - 1), F.col("grade"))
    feature_row = apply_chunk_udf(
        extract_sparse_rows,
        "array<struct<slot: smallint, value: float>>",
        F.col("text"),
    )
    sample = sample_labelled_documents(
        docs, ratings, valid_grade, max_documents
    ).select("doc_id", "label", feature_row.alias("row"))
    sample = sample.toArrow().sort_by("doc_id")
    rows = sample["row"].combine_chunks()
    slots, values = (field.to_numpy() for field in rows.flatten().flatten())
    features = _SparseFeatures(
        slots.astype(np.intp), values, np.append(arrays.list_sizes(rows), [0] * grades)
    )
    return _fit_from_features(
        features,
        np.append(sample["label"].to_numpy(), np.arange(grades)),
        grades,
        l2_penalty,
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score each row, returning `doc_id`, `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept`.

    A document is kept if that probability is at least `min_probability`. A text without words gets grade 0.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be between 1 and {len(model.thresholds)}")

    def compute_latent_scores(chunk: Chunk) -> pa.Array:
        features = _extract_hashed_features(chunk)
        return pa.array(
            np.where(features.sizes > 0, features.times(model.weights), -np.inf)
        )

    scored_df = select_id_and_text(docs).select(
        "doc_id",
        apply_chunk_udf(compute_latent_scores, "double", F.col("text")).alias("latent"),
    )
    tail_probs = [
        1 / (1 + F.exp(threshold - F.col("latent")))
        for threshold in model.thresholds.tolist()
    ]
    return scored_df.select(
        "doc_id",
        sum(tail_probs).alias("expected_grade"),
        tail_probs[min_grade - 1].alias("tail_probability"),
        (tail_probs[min_grade - 1] >= min_probability).alias("kept"),
    )


def _extract_hashed_features(chunk: Chunk) -> _SparseFeatures:
    """Hash each text's words and word shapes into feature slots, weighted by the square root of their frequency."""
    words = chunk.words()
    text_ids = arrays.segment_ids(words.counts)
    word_hashes = hash_spans(chunk.lowered(), words)
    class_bits = np.bitwise_or.reduceat(_CHAR_CLASS_BITS.take(chunk.data), words.starts)
    length_buckets = np.frexp(words.ends - words.starts)[1]
    repeats_previous = ~arrays.mark_run_starts(text_ids, word_hashes)
    shape_hashes = arrays.mix64(
        ((length_buckets * 2 + repeats_previous) << 8 | class_bits).astype(np.uint64)
    )
    slots = (np.stack((word_hashes, shape_hashes)) % FEATURE_SLOTS).astype(np.int64)
    flat_indices, counts = np.unique(
        text_ids * FEATURE_SLOTS + slots, return_counts=True
    )
    text_ids, slots = np.divmod(flat_indices, FEATURE_SLOTS)
    return _SparseFeatures(
        slots,
        np.sqrt(counts / words.counts[text_ids]),
        np.bincount(text_ids, minlength=len(chunk)),
    )


def _fit_from_features(
    features: _SparseFeatures, labels: np.ndarray, grades: int, l2_penalty: float
) -> OrdinalModel:
    """Fit the model, parameterised by the weights, the first threshold and the log increments between thresholds."""

    def unpack_parameters(parameters: np.ndarray) -> OrdinalModel:
        weights, first_threshold, log_steps = np.split(
            parameters, [FEATURE_SLOTS, FEATURE_SLOTS + 1]
        )
        return OrdinalModel(
            weights,
            np.cumsum(np.append(first_threshold, np.exp(log_steps.clip(max=30)))),
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_parameters(parameters)
        cutpoints = np.concatenate(([-np.inf], model.thresholds, [np.inf]))
        latent = features.times(model.weights)
        cdf_lower = sigmoid(cutpoints[labels] - latent)
        cdf_upper = sigmoid(cutpoints[labels + 1] - latent)
        likelihood = np.maximum(cdf_upper - cdf_lower, 1e-300)
        grad_lower = cdf_lower * (1 - cdf_lower) / likelihood
        grad_upper = -cdf_upper * (1 - cdf_upper) / likelihood
        grad_thresholds = (
            np.bincount(labels, grad_lower, grades + 1)
            + np.bincount(labels + 1, grad_upper, grades + 1)
        )[1:-1]
        grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(model.thresholds)
        )
        grad_weights = l2_penalty * model.weights - features.transposed_times(
            grad_lower + grad_upper
        )
        return l2_penalty / 2 * (model.weights @ model.weights) - np.log(
            likelihood
        ).sum(), np.append(grad_weights, grad_steps)

    return unpack_parameters(
        minimize(objective, np.zeros(FEATURE_SLOTS + grades - 1), tolerance=1e-5)
    )
