"""Language model scoring backed by a log-frequency Bloom filter, with an exact unigram baseline.

The model interpolates the relative frequencies of n-grams of every order (Jelinek-Mercer smoothing).
All of its counts come from membership queries against the filter.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.chunks import Chunk, chunks, apply_chunk_udf
from tripmill.llm.documents import select_id_and_text
from tripmill.llm.log_frequency_filter import (
    BITS_PER_INSERTION,
    SHARD_BYTES,
    LogFrequencyFilter,
    build_filter,
    probe_filter,
)
from tripmill.llm.ngrams import (
    LEVELS,
    NgramCounts,
    count_ngrams,
    ngram_keys,
    lag_tokens,
    unique_keys,
)
from tripmill.toolkit.scratch import Workspace, materialize
from tripmill.toolkit.settings import settings

# Interpolation weights for a frequent context: bigram vs. unigram, then trigram vs. both lower orders.
INTERPOLATION = (0.4, 0.15)
# Pseudocount added to every token, including the out-of-vocabulary token.
ADDITIVE_SMOOTHING = 0.1
# An executor and each of its Python workers keep their own copy of a broadcast, so only single-shard filters are
# broadcast. Larger filters stay sharded, and batched lookups are shuffled to the shards. Scores are identical.
MAX_BROADCAST_FILTER_BYTES = SHARD_BYTES
# Exact counts are broadcast for the most frequent tokens and joined for the rest.
MAX_BROADCAST_TOKENS = 1 << 21

# Tokens below this count are looked up so rarely that broadcasting them costs more than joining them.
_MIN_BROADCAST_COUNT = 4
# Approximate bytes of text per request to a sharded filter. N-grams are deduplicated within each request.
_REQUEST_BYTES = 4 << 20
# Requests are several times larger than their texts, so they run in waves, with shuffle files freed after each.
_WAVES = 3
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
_SCORES_SCHEMA = "n_tokens bigint, gain double, rare array<bigint>, score double"
# Context count at which an n-gram order gets half of its full interpolation weight.
_HALF_WEIGHT_COUNT = 20
# Estimated count for each quantisation level: the geometric mean of its bounds.
_COUNT_ESTIMATES = np.sqrt(
    2.0 ** (np.arange(LEVELS) - 1) * (2.0 ** np.arange(LEVELS) - 1)
)


@dataclass(frozen=True)
class Smoothing:
    """Interpolation weights and corpus statistics for converting quantised counts to probabilities."""

    weights: tuple[float, ...]
    documents: int
    tokens: int
    vocabulary: int

    @property
    def unigram_total(self) -> float:
        return self.tokens + ADDITIVE_SMOOTHING * (self.vocabulary + 1)

    def log_probabilities(
        self, quantized_counts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each text's log10 probability from the quantised counts of the n-grams ending at each token."""
        counts = _COUNT_ESTIMATES.take(quantized_counts[0])
        probability = np.minimum((counts + ADDITIVE_SMOOTHING) / self.unigram_total, 1)
        for weight, higher_order in zip(self.weights, quantized_counts[1:]):
            context_counts = lag_tokens(counts, offsets, self.documents)
            # An n-gram cannot be more frequent than its prefix or suffix. This cap corrects most false positives.
            counts = np.minimum(
                _COUNT_ESTIMATES.take(higher_order), np.minimum(counts, context_counts)
            )
            probability += (
                weight
                * (counts - context_counts * probability)
                / (context_counts + _HALF_WEIGHT_COUNT)
            )
        return arrays.sum_segments(np.log10(probability), offsets, np.float64)


@dataclass(frozen=True)
class LanguageModel:
    counts: NgramCounts
    filter: LogFrequencyFilter
    smoothing: Smoothing


def train_language_model(
    docs: DataFrame,
    weights: Sequence[float] = INTERPOLATION,
    min_count: int = 1,
    bits_per_insertion: int = BITS_PER_INSERTION,
) -> LanguageModel:
    """Train an n-gram model of order `len(weights) + 1` on all rows of `docs`.

    Duplicate rows are counted each time, and a null text contributes only an end token. A model trained
    on no rows assigns probability 1 to every text. All n-grams are kept by default. With a higher
    `min_count`, n-grams of two or more tokens below that count are pruned and scored as unseen.
    """
    counts = count_ngrams(docs, len(weights) + 1, min_count)
    smoothing = Smoothing(
        tuple(weights), counts.documents, counts.tokens, counts.vocabulary
    )
    model = LanguageModel(counts, build_filter(counts, bits_per_insertion), smoothing)
    counts.release()
    return model


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_filter_bytes: int = MAX_BROADCAST_FILTER_BYTES,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row of `docs`.

    `score` is the model's log10 probability of the text, including the end token. `n_known` is the number
    of in-vocabulary tokens, and `base_score` is the log10 probability under exact unigram counts with
    additive smoothing.
    """
    # Choose a count threshold that leaves few enough tokens to broadcast. The rest are too rare to skew a join.
    tokens_at_or_above = model.counts.levels[0, ::-1].cumsum()[::-1]
    min_level = int(np.argmax(tokens_at_or_above <= max_broadcast_tokens))
    is_frequent = F.col("count") >= max(2**min_level // 2, _MIN_BROADCAST_COUNT)
    baseline = _frequent_token_baseline(model.counts.words().filter(is_frequent))
    score_fn = (
        _score_with_broadcast
        if model.filter.shape.size <= max_broadcast_filter_bytes
        else _score_with_shards
    )
    scored_docs = score_fn(select_id_and_text(docs), model, baseline)

    rare_stats = scored_docs.select("row", F.explode("rare").alias("key")).join(
        model.counts.words().filter(~is_frequent), "key"
    )
    gain = F.log10(1 + F.col("count") / ADDITIVE_SMOOTHING)
    rare_stats = rare_stats.groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(gain).alias("rare_gain")
    )
    all_oov_score = F.col("n_tokens") * float(
        np.log10(ADDITIVE_SMOOTHING / model.smoothing.unigram_total)
    )
    return (
        scored_docs.select(
            "row", "doc_id", "n_tokens", "gain", "score", F.size("rare").alias("n_rare")
        )
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") + F.zeroifnull("rare_known")).alias(
                "n_known"
            ),
            (all_oov_score + F.col("gain") + F.zeroifnull("rare_gain")).alias(
                "base_score"
            ),
            "score",
            F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )
    )


# Maps a chunk's token keys and text offsets to output columns with one value per text.
_ScoringStep = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray | pa.Array]]


def _frequent_token_baseline(frequent_tokens: DataFrame) -> _ScoringStep:
    """Build a scoring step that sums the log10 probability `gain` of frequent tokens and lists the rest in `rare`."""
    table = frequent_tokens.toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    gains = np.log10(1 + table["count"].to_numpy()[order] / ADDITIVE_SMOOTHING)
    # Append a sentinel key with zero gain so that binary search results stay in bounds.
    lookup = frequent_tokens.sparkSession.sparkContext.broadcast(
        (np.append(keys[order], ~np.uint64(0)), np.append(gains, 0))
    )

    def score_baseline(tokens: np.ndarray, offsets: np.ndarray) -> dict:
        frequent_keys, frequent_gains = lookup.value
        distinct_keys, inverse = unique_keys(tokens)
        positions = np.searchsorted(frequent_keys, distinct_keys)
        gain = np.where(
            frequent_keys[positions] == distinct_keys, frequent_gains[positions], 0
        )[inverse]
        rare_tokens = arrays.to_list_array(
            tokens[gain == 0].view(np.int64), arrays.sum_segments(gain == 0, offsets)
        )
        return {
            "n_tokens": np.diff(offsets),
            "gain": arrays.sum_segments(gain, offsets, np.float64),
            "rare": rare_tokens,
        }

    return score_baseline


def _score_with_broadcast(
    texts: DataFrame, model: LanguageModel, baseline: _ScoringStep
) -> DataFrame:
    """Score `texts` in one pass by broadcasting the whole filter, and add row ids with `_with_row_id`."""
    shape = model.filter.shape
    smoothing = model.smoothing
    order = model.counts.order
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        model.filter.collected()
    )

    def score_chunk(chunk: Chunk) -> pa.Array:
        keys, offsets = ngram_keys(chunk, order)
        quantized_counts = np.empty(keys.shape, np.int8)
        for row, order_keys in zip(quantized_counts, keys):
            distinct_keys, inverse = unique_keys(order_keys)
            row[:] = probe_filter(
                broadcast_filter.value, shape.block_of(distinct_keys), distinct_keys
            )[inverse]
        return arrays.to_struct_array(
            **baseline(keys[0], offsets),
            score=smoothing.log_probabilities(quantized_counts, offsets),
        )

    scores_col = apply_chunk_udf(score_chunk, _SCORES_SCHEMA, F.col("text")).alias(
        "found"
    )
    return _with_row_id(texts.select("doc_id", scores_col).select("doc_id", "found.*"))


def _score_with_shards(
    texts: DataFrame, model: LanguageModel, baseline: _ScoringStep
) -> DataFrame:
    """Score `texts` against a sharded filter of any size, with the same output as `_score_with_broadcast`.

    Texts are staged as compressed batches and then joined to the results of their count lookups.
    """
    smoothing = model.smoothing
    order = model.counts.order

    def extract_ngrams(payload: pa.Buffer) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        batch = pa.ipc.open_stream(payload).read_next_batch()
        keys, offsets = zip(
            *(ngram_keys(chunk, order) for _, chunk in chunks(batch["text"]))
        )
        return (
            batch["doc_id"],
            np.hstack(keys),
            arrays.sizes_to_offsets(np.concatenate(list(map(np.diff, offsets)))),
        )

    def get_distinct_keys(payload: pa.Buffer) -> np.ndarray:
        keys = np.sort(extract_ngrams(payload)[1], axis=None)
        return keys[arrays.mark_run_starts(keys)]

    def score_payload(payload: pa.Scalar, response: pa.Scalar) -> pa.RecordBatch:
        doc_ids, keys, offsets = extract_ngrams(payload.as_buffer())
        quantized_counts = np.frombuffer(response.as_buffer(), np.int8)[
            unique_keys(keys.ravel())[1]
        ]
        scores = smoothing.log_probabilities(
            quantized_counts.reshape(keys.shape), offsets
        )
        return pa.record_batch(
            {"doc_id": doc_ids, **baseline(keys[0], offsets), "score": scores}
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(score_payload, batch["payload"], batch["codes"])

    with Workspace("bundles") as workspace, settings(
        texts.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        payloads = texts.mapInArrow(_compress_batches, "payload binary")
        requests = workspace.materialize(
            payloads.withColumn("request", F.monotonically_increasing_id())
        )
        waves = (
            requests.filter(F.col("request") % _WAVES == wave_id)
            for wave_id in range(_WAVES)
        )
        responses = [
            workspace.materialize(model.filter.look_up(wave, get_distinct_keys))
            for wave in waves
        ]
        requests_with_counts = requests.join(
            reduce(DataFrame.union, responses).hint("merge"), "request"
        )
        return _with_row_id(
            requests_with_counts.mapInArrow(
                score_batches, f"doc_id bigint, {_SCORES_SCHEMA}"
            )
        )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, _ in chunks(batch["text"], _REQUEST_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(batch[row_slice])
            yield pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})


def _with_row_id(df: DataFrame) -> DataFrame:
    """Materialise `df` with a unique `row` id that distinguishes duplicate documents."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()), "scores")
