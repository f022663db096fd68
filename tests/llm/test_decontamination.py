import os
import random
import re
import weakref

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)
from tripmill.llm import decontamination
from tripmill.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from tripmill.toolkit.frames import create_local_df


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).lstrip()


def find_passage_matches(item, text, rules):
    """Yield the edit distance of each `item` passage within budget of a `text` substring, using full DP matrices."""
    text_codes = np.array([ord(char) for char in text], int)
    positions = np.arange(len(text) + 1)
    item_codes = np.array([ord(char) for char in item], int)
    costs = np.zeros((len(item), len(text) + 1), int)
    for length in range(1, min(len(item), 2 * rules.passage_chars) + 1):
        costs = costs[: len(item) - length + 1]
        new_costs = costs + 1
        new_costs[:, 1:] = np.minimum(
            new_costs[:, 1:],
            costs[:, :-1] + (text_codes != item_codes[length - 1 :, None]),
        )
        costs = np.minimum.accumulate(new_costs - positions, axis=1) + positions
        if length >= max(min(len(item), rules.passage_chars), rules.min_chars):
            edits = costs.min(axis=1)
            yield from edits[edits <= rules.edit_budget(np.array(length))]


def brute_force_matches(text, items, rules):
    for item_id, item in items:
        edits = min(
            find_passage_matches(
                normalize_text(item).rstrip(), normalize_text(text), rules
            ),
            default=None,
        )
        if edits is not None:
            yield item_id, edits


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "q" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "rules",
    [MatchRules(), MatchRules(q=4, edit_rate=0.2, passage_chars=40, min_chars=10)],
)
def test_finds_all_matches_within_edit_budget(spark, rules):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, num_words))
        for item_id, num_words in enumerate([1, 5, 12, 18, 45])
    ]
    leaks = [
        apply_random_edits(rng, item, len(item) * percent // 100)
        for _, item in items
        for percent in range(0, 30, 2)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 20))} {leak} {generate_text(rng, rng.randint(0, 20))}".strip()
        for leak in leaks
    ]
    texts += [items[2][1] + items[3][1], *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts),
            create_benchmark_df(spark, items),
            rules,
            max_block_chars=100,
        )
    )
    expected = [list(brute_force_matches(text, items, rules)) for text in texts]
    assert [
        [(match.item_id, match.edits) for match in row.matches] for row in rows
    ] == expected
    assert 15 < sum(row.contaminated for row in rows) < len(leaks)


def test_detects_excerpts_and_ignores_case_and_spacing(spark):
    rng = random.Random(2)
    item = generate_text(rng, 60)
    filler = generate_text(rng, 100_000)
    texts = [
        item.upper().replace(" ", ",\n  "),
        f"{filler} {item[100:300]}",
        item[:70],
        item[70:140],
        filler,
    ]
    texts.append(item[:50])
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts).coalesce(1),
            create_benchmark_df(spark, [(7, item), (7, item)]),
        )
    )
    assert [len(row.matches) for row in rows] == [1, 1, 1, 1, 0, 0]
    assert rows[1].matches[0].end == len(filler) + 1 + 60 - (item[99] == " ")


@pytest.mark.parametrize("length", [60, 75, 130])
def test_detects_verbatim_excerpt_at_every_offset(spark, length):
    item = generate_text(random.Random(4), 110)
    texts = [
        f"xxx{item[start : start + length]}xxx"
        for start in range(len(item) - length + 1)
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), create_benchmark_df(spark, [(7, item)])
        )
    )
    assert [list(map(tuple, row.matches)) for row in rows] == [[(7, 0, 63)]] * len(
        texts
    )


def test_edit_budget_scales_with_passage_length(spark):
    item = generate_text(random.Random(5), 40).replace(" ", "")[:100]
    texts = [
        item[:45] + "x" * num_edits + item[45 + num_edits :] for num_edits in (10, 11)
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), create_benchmark_df(spark, [(7, item)])
        )
    )
    assert [list(map(tuple, row.matches)) for row in rows] == [[(7, 10, 100)], []]


def test_index_blocks_are_built_on_executors_and_loaded_one_at_a_time(
    spark, monkeypatch
):
    rng = random.Random(6)
    long_item = generate_text(rng, 50)
    short_item = generate_text(rng, 15)
    docs = table(
        spark,
        [
            (None, long_item),
            (1, f"{long_item} {short_item}"),
            (1, f"{long_item} {short_item}"),
            (1, "clean"),
            (2, None),
        ],
    )
    benchmark_df = create_benchmark_df(spark, [(8, long_item), (7, short_item)])
    original_load = decontamination._loaded
    live_indexes = weakref.WeakSet()
    live_counts = []
    original_init = decontamination._PassageIndex.__init__
    driver_pid = os.getpid()

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("an index was built outside a task")
        original_init(*args)

    def load_spy(block):
        live_indexes.add(index := original_load(block))
        live_counts.append(len(live_indexes))
        return index

    monkeypatch.setattr(
        decontamination._PassageIndex, "__init__", init_on_executor_only
    )
    monkeypatch.setattr(decontamination, "_loaded", load_spy)
    multi_block_rows = find_contamination(
        docs, benchmark_df, max_block_chars=100
    ).collect()
    assert live_counts == [1, 1, 1]
    assert sorted(len(row.matches) for row in multi_block_rows) == [0, 0, 1, 2, 2]
    assert sorted(multi_block_rows, key=str) == sorted(
        find_contamination(docs, benchmark_df).collect(), key=str
    )
    assert (
        collect_sorted_by_id(drop_contaminated(docs, benchmark_df, max_block_chars=300))
        == collect_sorted_by_id(docs)[3:]
    )


def test_drop_contaminated_preserves_columns_and_clean_rows(spark):
    item = generate_text(random.Random(3), 20)
    docs = table(
        spark, [(1, item), (None, item), (None, "clean"), (2, None), (2, None)]
    )
    clean_df = drop_contaminated(
        docs,
        create_benchmark_df(
            spark, [(1, item), (2, None), (None, "clean " * 9), (3, "")]
        ),
    )
    assert clean_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in collect_sorted_by_id(clean_df)] == [
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == 5
    assert drop_contaminated(docs, create_benchmark_df(spark, [(1, "?")])).count() == 5
