import math
import pickle
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    split_words,
)
from tripmill.llm.language_model import (
    INTERPOLATION,
    score_documents,
    train_language_model,
)
from tripmill.llm.log_frequency_filter import probe_filter
from tripmill.llm.ngrams import quantise_counts, unique_keys
from tripmill.toolkit import scratch
from tripmill.toolkit.settings import settings

PHRASES = [generate_text(random.Random(seed), 4) for seed in range(150)]


def phrased(seed, phrases=40):
    return " ".join(random.Random(seed).choices(PHRASES, k=phrases))


TRAINING_TEXTS = [*map(phrased, range(100)), phrased(0).upper(), *EDGE_CASE_TEXTS]
REVERSED_TEXT = " ".join(reversed(phrased(1_000).split()))
BROADCAST_AND_SHARDED = pytest.mark.parametrize(
    "limit", [1 << 30, 0], ids=["broadcast", "shards"]
)
HELD_OUT_TEXTS = [
    phrased(1_000),
    REVERSED_TEXT,
    "wholly new words",
    phrased(1_001, 8_000),
    *EDGE_CASE_TEXTS,
]


def extract_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["<s> ", "<s> ", *split_words(ascii_lower(text)), "</s> "]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def brute_force_scores(texts):
    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    total = sum(count + 0.1 for ngram, count in counts.items() if len(ngram) == 1) + 0.1

    def estimate_count(ngram):
        level = counts[ngram].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    for text in texts:
        score = 0
        context_counts = [len(TRAINING_TEXTS)] * 2
        for ngrams in extract_ngrams(text):
            estimates = [estimate_count(ngrams[0])]
            probability = (estimates[0] + 0.1) / total
            for ngram, context_count, max_weight in zip(
                ngrams[1:], context_counts, INTERPOLATION
            ):
                estimates.append(
                    min(estimate_count(ngram), estimates[-1], context_count)
                )
                weight = max_weight * context_count / (context_count + 20)
                probability = (1 - weight) * probability + weight * estimates[-1] / max(
                    context_count, 1
                )
            score = score + math.log10(probability)
            context_counts = estimates
        unigram_counts = [counts[ngrams[0]] for ngrams in extract_ngrams(text)]
        yield len(unigram_counts), sum(map(bool, unigram_counts)), sum(
            math.log10((count + 0.1) / total) for count in unigram_counts
        ), score


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_TEXTS))


def compute_scores(spark, model, **options):
    return np.array(
        [
            row[1:5]
            for row in collect_sorted_by_id(
                score_documents(documents(spark, HELD_OUT_TEXTS), model, **options)
            )
        ]
    )


def test_oversized_filter_matches_brute_force_scores(spark):
    oversized_model = train_language_model(
        documents(spark, TRAINING_TEXTS), bits_per_insertion=2_000
    )
    assert np.allclose(
        compute_scores(spark, oversized_model), list(brute_force_scores(HELD_OUT_TEXTS))
    )


def test_compact_filter_approximates_brute_force_and_is_sensitive_to_word_order(
    spark, model
):
    scores = compute_scores(spark, model)
    assert np.allclose(
        scores[:4], list(brute_force_scores(HELD_OUT_TEXTS))[:4], rtol=0.03
    )
    assert (
        scores[0, 2] == pytest.approx(scores[1, 2])
        and scores[0, 3] > scores[0, 2] > scores[1, 3]
    )


def test_model_includes_singleton_ngrams(model):
    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    singletons_by_order = Counter(
        len(ngram) for ngram, count in counts.items() if count == 1
    )
    assert model.counts.levels[:, 1].tolist() == [
        singletons_by_order[n] for n in (1, 2, 3)
    ]
    assert singletons_by_order[2] and singletons_by_order[3]


def test_training_materializes_under_three_bytes_per_ngram(spark, monkeypatch):
    written_dfs, original_write = [], scratch._written

    def write_spy(df, path):
        written_dfs.append(original_write(df, path))
        return written_dfs[-1]

    monkeypatch.setattr(scratch, "_written", write_spy)
    rng = random.Random(1)
    words = generate_text(rng, 300).split()
    trained_model = train_language_model(
        documents(spark, [" ".join(rng.choices(words, k=1_000)) for _ in range(40)])
    )
    distinct_count = trained_model.counts.levels.sum()
    assert (
        distinct_count > 40_000
        and sum(df.toArrow().nbytes for df in written_dfs) < 3 * distinct_count
    )


@pytest.mark.parametrize("shards", [1, 3, 20])
def test_sharded_scores_match_broadcast_scores(spark, model, shards):
    with settings(spark, {"spark.sql.shuffle.partitions": shards}):
        sharded_scores = compute_scores(
            spark, model, max_broadcast_filter_bytes=0, max_broadcast_tokens=40
        )
    assert np.allclose(sharded_scores, compute_scores(spark, model), rtol=1e-9)


def test_large_filter_is_not_broadcast(spark, monkeypatch):
    large_model = train_language_model(
        documents(spark, TRAINING_TEXTS), bits_per_insertion=20_000
    )
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    assert np.allclose(
        compute_scores(spark, large_model), list(brute_force_scores(HELD_OUT_TEXTS))
    )
    assert large_model.filter.shape.size > 32 << 20 and sum(broadcast_sizes) < 1 << 20


@pytest.mark.parametrize("count", [0, 1, 255, 256, 70_000])
@pytest.mark.parametrize(
    "spread", [5, 1 << 20, 1 << 64], ids=["copies", "close", "scattered"]
)
def test_unique_keys_compares_all_64_bits(count, spread):
    keys = ~np.random.default_rng(1).integers(spread, size=count, dtype=np.uint64)
    assert all(
        map(np.array_equal, unique_keys(keys), np.unique(keys, return_inverse=True))
    )


def test_filter_never_underestimates_and_rarely_overestimates_counts(model):
    counts_table = model.counts.table.toArrow()
    bits = model.filter.collected()
    keys, counts = (
        counts_table[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "counts")
    )
    keys = np.append(
        keys.view(np.uint64),
        np.random.default_rng(1).integers(2**64, size=5_000, dtype=np.uint64),
    )
    errors = probe_filter(
        bits, model.filter.shape.block_of(keys), keys
    ) - quantise_counts(np.append(counts, np.zeros(5_000)))
    assert errors.min() == 0 and (errors > 0).mean() < 0.03


@BROADCAST_AND_SHARDED
def test_duplicate_rows_and_null_ids_are_scored_independently(spark, model, limit):
    docs = table(
        spark,
        [(None, PHRASES[0]), (None, PHRASES[0]), (1, PHRASES[0]), (1, PHRASES[0])],
    )
    rows = score_documents(docs, model, limit, max_broadcast_tokens=0).collect()
    assert [(row.n_tokens, row.n_known) for row in rows] == [(5, 5)] * 4


@BROADCAST_AND_SHARDED
def test_empty_model_assigns_probability_one(spark, limit):
    row = score_documents(
        documents(spark, ["some words"]),
        train_language_model(documents(spark, [])),
        limit,
    ).first()
    assert tuple(row) == (0, 3, 0, 0, 0, 1)


@BROADCAST_AND_SHARDED
def test_empty_input_returns_no_scores(spark, model, limit):
    assert score_documents(documents(spark, []), model, limit).isEmpty()
