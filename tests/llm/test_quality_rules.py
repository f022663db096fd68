import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_paragraphs,
    generate_text,
    table,
    split_words,
)
from tripmill.llm.chain_crf import ChainCrf, fit_chain_crf
from tripmill.llm.quality_rules import (
    drop_low_quality,
    fit_line_labeller,
    evaluate_quality,
    weak_line_labels,
)
from tripmill.toolkit.frames import create_local_df

LABELLED_SCHEMA = "text string, is_content array<boolean>"


def generate_menu_text(rng, num_lines):
    return "\n".join(
        generate_text(rng, 8).replace(" ", " | ") for _ in range(num_lines)
    )


@pytest.fixture(scope="module")
def crf(spark):
    rng = random.Random(1)
    section_lengths = [
        (rng.randint(1, 4), rng.randint(1, 4), rng.randint(1, 4)) for _ in range(40)
    ]
    pages = [
        (
            f"{generate_paragraphs(rng, a)}\n{generate_menu_text(rng, b)}\n{generate_paragraphs(rng, c)}",
            [True] * a + [False] * b + [True] * c,
        )
        for a, b, c in section_lengths
    ]
    return fit_line_labeller(
        create_local_df(
            spark, [*pages, (None, None), ("unlabelled", [])], LABELLED_SCHEMA
        )
    )


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(2)
    for size in [1, 2, 3, 7] * 10:
        crf, features = ChainCrf(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(size, 3))
        scores = {
            labels: features @ crf.weights @ labels
            + sum(crf.transitions[pair] for pair in pairwise(labels))
            for labels in product([0, 1], repeat=size)
        }
        assert tuple(crf.decode(features, np.array([0, 0, size]))) == max(
            scores, key=scores.get
        )


def test_crf_uses_neighbouring_labels_when_features_are_noisy():
    rng = np.random.default_rng(3)
    labels = np.cumsum(rng.random(4_000) < 0.05) % 2
    features = np.column_stack(
        (np.ones(len(labels)), labels + rng.normal(size=len(labels)) * 0.7)
    )
    crf = fit_chain_crf(features[:2_000], labels[:2_000], np.full(100, 20))
    assert ((features[2_000:, 1] > 0.5) == labels[2_000:]).mean() < 0.8
    assert (
        crf.decode(features[2_000:], np.array([0, 2_000])) == labels[2_000:]
    ).mean() > 0.88


def test_base_metrics_match_brute_force(spark, crf):
    rng = random.Random(4)
    fragments = ["a", "A", "é#", "<", " ", " ", "\n", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(200)]
    unique_words = [f"w{i}" for i in range(50)]
    texts += [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
        )
    ]
    texts += [*EDGE_CASE_TEXTS, generate_paragraphs(rng, 2_000)]
    assert [
        row[1:7]
        for row in collect_sorted_by_id(evaluate_quality(documents(spark, texts), crf))
    ] == list(map(brute_force, texts))


def test_filters_documents_by_content_share(spark, crf):
    rng = random.Random(5)
    article = f"\n{generate_paragraphs(rng, 1)}\n\n{generate_menu_text(rng, 2)}\n{generate_paragraphs(rng, 2)}"
    listing = f"{generate_paragraphs(rng, 1)}\n{generate_menu_text(rng, 30)}"
    docs = table(
        spark, [(None, article), (1, article), (1, article), (2, listing), (3, None)]
    ).coalesce(1)
    rows = collect_sorted_by_id(evaluate_quality(docs, crf))
    assert [(row.base_failed, row.kept) for row in rows] == [(False, True)] * 3 + [
        (False, False),
        (True, False),
    ]
    assert rows[0].boilerplate_lines == rows[1].boilerplate_lines == [3, 4]
    assert (
        collect_sorted_by_id(drop_low_quality(docs, crf))
        == collect_sorted_by_id(docs)[:3]
    )


def test_weak_labels_flag_low_quality_documents_and_frequent_lines(spark):
    docs = documents(
        spark, [f"Footer\nStory {i}" for i in range(5)] + ["Junk", "Unrated"]
    )
    labels_df = create_local_df(
        spark, enumerate([1, 1, 1, 1, 1, 0, None]), "doc_id bigint, quality int"
    )
    labels_by_text = dict(weak_line_labels(docs, labels_df).collect())
    assert labels_by_text == {
        **{f"Footer\nStory {i}": [False, True] for i in range(5)},
        "Junk": [False],
    }


def test_line_frequency_counts_distinct_texts_beyond_sample(spark):
    texts = ["Footer\nQuote\nStory", *(f"Footer\nStory {i}" for i in range(4))]
    texts += [f"Quote\nQuote\nEssay {i}" for i in range(3)] * 3
    labels_df = create_local_df(spark, [(0, 1)], "doc_id bigint, quality int")
    labelled_df = weak_line_labels(documents(spark, texts), labels_df, max_documents=1)
    assert dict(labelled_df.collect()) == {texts[0]: [False, True, True]}


def test_all_lines_are_content_without_training_labels(spark):
    crf = fit_line_labeller(create_local_df(spark, [], LABELLED_SCHEMA))
    assert (
        evaluate_quality(
            documents(spark, [generate_menu_text(random.Random(6), 9)]), crf
        )
        .first()
        .content_share
        == 1
    )
