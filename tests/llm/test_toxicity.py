"""Tests for toxicity classification. All insults and sentences in this file are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)
from tripmill.llm.string_kernel import GAP_DECAY, Landmarks, Words
from tripmill.llm.toxicity import fit_toxicity, label_sentences, score_toxicity
from tripmill.toolkit.frames import create_local_df

INSULTS = ["nincompoop", "dunderhead", "blockhead", "halfwit"]
SENTENCES_SCHEMA = "text string, label int"


def brute_force_kernel(left, right):
    def embed(word):
        word, vector = f"^{word}$", Counter()
        for positions in combinations(range(len(word)), 3):
            vector["".join(word[pos] for pos in positions)] += GAP_DECAY ** (
                positions[2] - positions[0] - 2
            )
        return {
            key: value / math.hypot(*vector.values()) for key, value in vector.items()
        }

    right_vector = embed(right)
    return sum(value * right_vector.get(key, 0) for key, value in embed(left).items())


def generate_sentence(rng, insult=""):
    return f"{generate_text(rng, 5)} {insult} {generate_text(rng, 5)}."


@pytest.fixture(scope="module")
def machine(spark):
    rng = random.Random(1)
    rows = [(generate_sentence(rng, insult), 1) for insult in INSULTS * 10] + [
        (generate_sentence(rng), 0) for _ in range(300)
    ]
    rows += [
        (generate_sentence(rng, "head block half"), 0),
        (None, 1),
        ("no label", None),
        ("", 0),
    ]
    return fit_toxicity(create_local_df(spark, rows, SENTENCES_SCHEMA), landmarks=128)


def test_kernel_matches_brute_force():
    words = [
        "a",
        "cat",
        "cart",
        "banana",
        "bandana",
        "éñe",
        "кошка",
        "pneumonoultramicroscopic",
    ]
    expected = [[brute_force_kernel(left, right) for right in words] for left in words]
    assert np.allclose(
        Landmarks(words).kernel(Words([word.upper() + "!" for word in words])),
        expected,
        atol=1e-5,
    )


def test_nystroem_features_reconstruct_kernel_on_landmarks():
    words = ["cat", "cart", "banana", "bandana", "cat"]
    landmarks = Landmarks(words)
    features = landmarks.kernel(Words(words)) @ landmarks.whitening()
    assert np.allclose(features @ features.T, landmarks.kernel(Words(words)), atol=1e-4)


def test_detects_obfuscated_insults_without_false_positives(spark, machine):
    rng = random.Random(2)
    obfuscated = ["HALFWIT!!", "d.u.n.d.e.r.h.e.a.d", "h a l f w i t"]
    obfuscated += ["nincoompoop", "blockxhead", "dundrhead", "half-wit"]
    texts = [generate_sentence(rng, word) for word in obfuscated] + [
        generate_text(rng, 200) + " head" for _ in range(50)
    ]
    rows = collect_sorted_by_id(score_toxicity(documents(spark, texts), machine))
    assert [row.worst_word for row in rows[: len(obfuscated)]] == obfuscated
    assert [row.predicted for row in rows] == [1] * len(obfuscated) + [0] * 50


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, machine):
    long_text = generate_text(random.Random(3), 100_000) + " halfwit"
    docs_df = table(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, "z" * 50_000]),
            (None, long_text),
            (None, long_text),
        ],
    )
    rows = collect_sorted_by_id(score_toxicity(docs_df, machine))
    assert [row.predicted for row in rows] == [1, 1] + [0] * (len(EDGE_CASE_TEXTS) + 1)
    assert [(row.score, row.worst_word) for row in rows[2:5]] == [(0, None)] * 3


def test_labels_only_sentences_with_insults_as_toxic(spark):
    rng = random.Random(4)
    toxic_texts = [
        f"{generate_sentence(rng)} {generate_sentence(rng, insult)}\n{generate_sentence(rng)}"
        for insult in INSULTS * 8
    ]
    texts = [
        *toxic_texts,
        *[toxic_texts[0]] * 50,
        *(f"{generate_sentence(rng)} {generate_sentence(rng)}" for _ in range(200)),
    ]
    labels_df = create_local_df(
        spark, enumerate([1] * 82 + [0] * 200), "doc_id bigint, toxic int"
    )
    rows = label_sentences(documents(spark, texts), labels_df).collect()
    assert all(
        row.label == any(insult in row.text for insult in INSULTS) for row in rows
    )
    assert 25 <= sum(row.label for row in rows) <= len(toxic_texts)


def test_model_is_robust_to_one_mislabelled_example(spark):
    rng = random.Random(5)
    rows = [(generate_sentence(rng, insult), 1) for insult in INSULTS * 10] + [
        (generate_sentence(rng), 0) for _ in range(300)
    ]
    model = fit_toxicity(
        create_local_df(spark, [*rows, ("gardening", 1)], SENTENCES_SCHEMA),
        landmarks=128,
    )
    predictions = collect_sorted_by_id(
        score_toxicity(documents(spark, ["gardening", *INSULTS]), model)
    )
    assert [row.predicted for row in predictions] == [0] + [1] * len(INSULTS)


def test_learns_single_occurrence_insults_from_small_training_set(spark):
    rng = random.Random(6)
    rows = [(text, 1) for text in [*INSULTS, "halfwit!"]] + [
        (generate_sentence(rng), 0) for _ in range(20)
    ]
    model = fit_toxicity(create_local_df(spark, rows, SENTENCES_SCHEMA), landmarks=128)
    assert [
        row.predicted
        for row in collect_sorted_by_id(
            score_toxicity(documents(spark, INSULTS), model)
        )
    ] == [1] * len(INSULTS)


@pytest.mark.parametrize("rows", [[], [("halfwit", 1)], [("hello", 0)]])
def test_predicts_non_toxic_when_training_set_lacks_a_class(spark, rows):
    model = fit_toxicity(create_local_df(spark, rows, SENTENCES_SCHEMA))
    assert score_toxicity(documents(spark, ["halfwit"]), model).first().predicted == 0
