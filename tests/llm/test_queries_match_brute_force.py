"""Compare the exact queries with the brute-force references from the operator tests on a full generated corpus."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import (
    test_bpe,
    test_quality_rules,
    test_repeats,
    test_secret_scan,
    test_simhash,
)
from tests.llm.corpus import ascii_lower, split_words
from tripmill.llm import bpe, queries
from tripmill.tables import table_path


@pytest.fixture(scope="module")
def corpus(medium_tables) -> dict[int, str | None]:
    docs = pq.read_table(table_path(medium_tables, "documents")).sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_substrings(spark, medium_tables, corpus):
    removals = test_repeats.brute_force_removal(corpus.values(), 400)
    passages = test_repeats.brute_force_passages(corpus.values(), 51)
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            sha256(deduped),
            sum(n_words for *_, n_words in shared),
            len(shared),
        )
        for doc_id, (size, spans, deduped), shared in zip(corpus, removals, passages)
    ]
    assert_same_rows(queries.repeated_substrings(spark, medium_tables), expected)


def test_token_round_trip(spark, medium_tables, corpus):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256((text or "").encode()),
        )
        for (doc_id, text), ids in zip(
            corpus.items(),
            test_bpe.expected_ids(corpus.values(), bpe.load_vocabulary()),
        )
    ]
    assert_same_rows(queries.token_round_trip(spark, medium_tables), expected)


def test_simhash_groups(spark, medium_tables, corpus):
    ids = list(corpus)
    fingerprints = list(map(test_simhash.brute_force_fingerprint, corpus.values()))
    groups = test_simhash.brute_force_groups(fingerprints)
    expected = [
        (doc_id, f"{bits % 2**64:016x}", ids[root])
        for doc_id, bits, root in zip(ids, fingerprints, groups)
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_tables), expected)


def test_quality_verdicts(spark, medium_tables, corpus):
    verdicts_df = queries.quality_verdicts(spark, medium_tables)
    expected = [
        (doc_id, *test_quality_rules.brute_force(text))
        for doc_id, text in corpus.items()
    ]
    assert_same_rows(verdicts_df.select(verdicts_df.columns[:7]), expected)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_secret_findings(spark, medium_tables, corpus):
    expected = [
        (doc_id, sha256(test_secret_scan.brute_force(text).encode()))
        for doc_id, text in corpus.items()
    ]
    assert_same_rows(
        queries.secret_findings(spark, medium_tables).select("doc_id", "base_sha256"),
        expected,
    )


def test_language_model_scores(spark, medium_tables, corpus):
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in corpus.items()
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in corpus
    }
    counts = Counter(
        token
        for doc_id in corpus
        if not is_held_out[doc_id]
        for token in tokens[doc_id]
    )
    total = counts.total()

    def build_expected_row(doc_id: int) -> tuple:
        frequencies = [counts[token] for token in tokens[doc_id]]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in frequencies
        )
        return (
            doc_id,
            is_held_out[doc_id],
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
            score,
        )

    scores_df = queries.language_model_scores(spark, medium_tables)
    assert_same_rows(
        scores_df.drop("score", "perplexity"), map(build_expected_row, corpus)
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
