import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    table,
    split_words,
)
from tripmill.llm.line_dedup import dedup_lines, drop_repeated_lines


def brute_force_line_dedup(texts, size):
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - size + 1):
            window = "\n".join(lines[start : start + size])
            if window in seen and split_words(window):
                removed_indices.update(range(start, start + size))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield None if text is None else deduplicated_text, len(lines), len(
            removed_indices
        )


@pytest.mark.parametrize("size", [1, 3])
def test_matches_brute_force(spark, size):
    rng = random.Random(1)
    texts = [
        "\n".join(
            rng.choices(["a", "b", "ab", "é", "", " ", "a\r"], k=rng.randint(1, 14))
        )
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "same\n" * 30_000,
        "\n".join(str(i % 4 or i) for i in range(60_000)),
    ]
    rows = collect_sorted_by_id(dedup_lines(documents(spark, texts), size))
    assert [(row.text, row.n_lines, row.n_removed) for row in rows] == list(
        brute_force_line_dedup(texts, size)
    )


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = collect_sorted_by_id(
        dedup_lines(
            documents(spark, ["a\nb\nc\nd", "x\na\nb\nc\nd\na\nb\nc\ny\nb\nc\nd"])
        )
    )
    assert [[tuple(span) for span in row.removed] for row in rows] == [
        [],
        [(1, 8), (9, 12)],
    ]
    assert rows[1].text == "x\ny"


def test_drop_repeated_lines_preserves_columns_and_drops_only_emptied_rows(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "d\ne\nf"),
        (2, "d\ne\nf"),
        (3, "d\ne\nf\ng"),
        (4, None),
        (5, ""),
    ]
    docs = table(spark, rows)
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == [
        rows[0],
        rows[2],
        rows[3],
        (3, "g"),
        (4, None),
        (5, ""),
    ]
