import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)
from tripmill.llm.ordinal_quality import fit_ordinal_model, grade_documents
from tripmill.toolkit.frames import create_local_df

RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_graded_text(rng, grade):
    """Generate text for a quality grade from 0 to 3. Lower grades contain more spam words."""
    return " ".join(
        "BUY!!!" if rng.random() < (3 - grade) ** 2 / 12 else word
        for word in generate_text(rng, 150).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    ratings = [(doc_id, doc_id % 4) for doc_id in range(400)]
    docs = documents(
        spark,
        [generate_graded_text(rng, grade) for _, grade in ratings] + EDGE_CASE_TEXTS,
    )
    edge_case_ratings = [
        (400, None),
        (401, 0),
        (402, 99),
        (None, 1),
        (9_999, 2),
        ratings[0],
    ]
    return fit_ordinal_model(
        docs,
        create_local_df(spark, ratings + edge_case_ratings, RATINGS_SCHEMA),
        grades=4,
        max_documents=300,
    )


def test_predicts_grades_for_unseen_documents(spark, model):
    rng, grades = random.Random(2), np.arange(200) % 4
    rows = collect_sorted_by_id(
        grade_documents(
            documents(spark, [generate_graded_text(rng, grade) for grade in grades]),
            model,
            min_grade=2,
        )
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert np.abs([row.expected_grade for row in rows] - grades).mean() < 0.25
    assert np.mean([row.kept for row in rows] == (grades >= 2)) > 0.95


def test_expected_grade_equals_sum_of_tail_probabilities(spark, model):
    docs = documents(spark, [generate_graded_text(random.Random(3), 1)])
    rows = [grade_documents(docs, model, min_grade).first() for min_grade in (1, 2, 3)]
    tail_probs = [row.tail_probability for row in rows]
    assert tail_probs == sorted(tail_probs, reverse=True) and sum(
        tail_probs
    ) == pytest.approx(rows[0].expected_grade)


def test_edge_case_rows_have_valid_grades(spark, model):
    docs = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, "one"),
            (None, generate_text(random.Random(4), 100_000)),
        ],
    )
    rows = collect_sorted_by_id(grade_documents(docs, model, min_grade=1))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.expected_grade <= 3 for row in rows
    )
    assert rows[0].kept and [tuple(row[1:]) for row in rows[1:4]] == [(0, 0, False)] * 3


def test_grade_distribution_is_uniform_without_ratings(spark):
    docs = documents(spark, ["some words"])
    model = fit_ordinal_model(
        docs, create_local_df(spark, [], RATINGS_SCHEMA), grades=4
    )
    assert grade_documents(
        docs, model, min_grade=3
    ).first().tail_probability == pytest.approx(0.25, abs=0.01)
