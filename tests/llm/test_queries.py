"""End-to-end tests for the queries and the corpus pipeline, run on complete data directories."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_paragraphs,
    generate_text,
    table,
)
from tripmill.llm import duckdb_sql, queries
from tripmill.llm.documents import held_out
from tripmill.tables import read_table, table_path
from tripmill.toolkit.frames import create_local_df

QUERIES = [
    queries.repeated_substrings,
    queries.token_round_trip,
    queries.benchmark_leaks,
    queries.quality_grades,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.deduplicated_lines,
    queries.language_model_scores,
]


def write_test_tables(spark, output_dir, rows, labels=(), benchmark=()):
    tables = {
        "documents": table(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_df(spark, benchmark, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(output_dir), name))
    return str(output_dir)


@pytest.fixture(
    scope="module",
    params=[[], [(None, None), (None, None), (1, ""), (2, " ")]],
    ids=["empty", "blank"],
)
def textless_folder(spark, tmp_path_factory, request):
    labels = [(doc_id, 1, 1) for doc_id, _ in request.param]
    return write_test_tables(
        spark, tmp_path_factory.mktemp("textless"), request.param, labels
    )


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_one_row_per_document_for_empty_or_blank_input(
    spark, textless_folder, query
):
    assert (
        len(query(spark, textless_folder).collect())
        == read_table(spark, textless_folder, "documents").count()
    )


def test_pipeline_returns_no_rows_for_empty_or_blank_input(spark, textless_folder):
    assert corpus_pipeline.run(spark, textless_folder).isEmpty()


def test_reports_shared_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    def generate_passage(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    over_limit = generate_passage("a", 51)
    at_limit = generate_passage("b", 50)
    unshared = generate_passage("c", 60)
    texts = [
        f"one {over_limit} two",
        over_limit.replace(" ", "\n"),
        f"three {at_limit}",
        f"{at_limit} four",
        f"{unshared} {unshared}",
    ]
    rows = collect_sorted_by_id(
        queries.repeated_substrings(
            spark, write_test_tables(spark, tmp_path, list(enumerate(texts)))
        )
    )
    assert [(row.n_shared_words, row.n_shared_passages) for row in rows] == [
        (51, 1),
        (51, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
    assert [row.n_removed for row in rows] == [0] * len(texts)


def test_line_dedup_matches_duckdb(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_tables, "documents")).create_view(
            "documents"
        )
        expected = sorted(connection.sql(duckdb_sql.DEDUPLICATED_LINES).fetchall())
    assert [
        tuple(row)
        for row in collect_sorted_by_id(
            queries.deduplicated_lines(spark, medium_tables)
        )
    ] == expected


@pytest.mark.parametrize(
    ("query", "verdict", "label", "least"),
    [
        (queries.quality_grades, "NOT kept", "quality = 0", 0.95),
        (queries.quality_verdicts, "NOT kept", "quality = 0 OR n_words < 50", 0.95),
        (queries.toxicity_scores, "predicted = 1", "toxic = 1", 0.9),
    ],
)
def test_precision_and_recall_on_held_out_labels(
    spark, medium_tables, query, verdict, label, least
):
    sf_dir = medium_tables.replace("sf0.01", "sf0.1")
    labels_df = read_table(spark, sf_dir, "labels").filter(
        held_out(queries.LABEL_FOLDS)
    )
    count_exprs = map(
        F.count_if, (F.expr(verdict), F.expr(label), F.expr(verdict) & F.expr(label))
    )
    predicted_pos, actual_pos, true_pos = (
        query(spark, sf_dir).join(labels_df, "doc_id").agg(*count_exprs).first()
    )
    assert true_pos / predicted_pos >= least and true_pos / actual_pos >= least


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    boilerplate = generate_paragraphs(rng, 3, 8)
    item = generate_text(rng, 30)
    essay = generate_text(rng, 3_000)
    rows = [
        (1, f"{generate_paragraphs(rng, 3)}\n{boilerplate}"),
        (2, f"{boilerplate}\n{generate_paragraphs(rng, 3)}"),
        (3, essay),
        (3, essay),
        (4, f"{essay} again"),
        (5, f"{generate_paragraphs(rng, 2)} {item.upper()}"),
        (6, "spam " * 500),
        (None, generate_paragraphs(rng, 2)),
        *enumerate(EDGE_CASE_TEXTS, 7),
    ]
    sf_dir = write_test_tables(spark, tmp_path, rows, benchmark=[(1, item)])
    docs, doc_ids_by_stage = read_table(spark, sf_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf_dir).toArrow())
        doc_ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs)])
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 3, 4, 5],
        [None, 1, 2, 3, 3, 4, 5],
        [None, 1, 2, 3, 5],
        [None, 1, 2, 3],
    ]
    assert docs.dtypes == read_table(spark, sf_dir, "documents").dtypes
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    texts = [
        row.text for row in collect_sorted_by_id(corpus_pipeline.run(spark, sf_dir))
    ]
    assert texts == [
        rows[7][1],
        rows[0][1],
        rows[1][1].removeprefix(f"{boilerplate}\n"),
        essay,
    ]
