import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)
from tripmill.llm import repeats
from tripmill.llm.repeats import maximal_repeats, remove_repeats
from tripmill.llm.suffix_array import DIVERSE, build_suffix_array


def encode_texts(texts):
    return [(text or "").encode() for text in texts]


def brute_force_removal(texts, size):
    counts = Counter(
        data[pos : pos + size]
        for data in encode_texts(texts)
        for pos in range(len(data) - size + 1)
    )
    for data in encode_texts(texts):
        covered = np.zeros(len(data), bool)
        for pos in range(len(data) - size + 1):
            covered[pos : pos + size] |= counts[data[pos : pos + size]] > 1
        spans = (
            np.flatnonzero(np.diff(covered, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield len(data), spans, np.frombuffer(data, np.uint8)[~covered].tobytes()


def brute_force_repeats(texts, size):
    occurrences = defaultdict(list)
    for doc_id, data in enumerate(texts):
        for start in range(len(data)):
            for end in range(start + size, len(data) + 1):
                left = data[start - 1 : start] or doc_id
                right = data[end : end + 1] or doc_id
                occurrences[data[start:end]].append((doc_id, start, left, right))
    return {
        (len(substring), frozenset(match[:2] for match in matches))
        for substring, matches in occurrences.items()
        if len({match[2] for match in matches}) > 1
        and len({match[3] for match in matches}) > 1
    }


def brute_force_passages(texts, size):
    matches_by_doc = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", data)) for data in encode_texts(texts)
    ]
    words_by_doc = [[match[0] for match in matches] for matches in matches_by_doc]
    ngrams_by_doc = [
        [b" ".join(words[pos : pos + size]) for pos in range(len(words) - size + 1)]
        for words in words_by_doc
    ]
    doc_frequencies = Counter(
        ngram for ngrams in ngrams_by_doc for ngram in set(ngrams)
    )
    for matches, ngrams in zip(matches_by_doc, ngrams_by_doc):
        covered = np.zeros(len(matches), bool)
        for pos, ngram in enumerate(ngrams):
            covered[pos : pos + size] |= doc_frequencies[ngram] > 1
        spans = (
            np.flatnonzero(np.diff(covered, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield [
            (matches[start].start(), matches[end - 1].end(), end - start)
            for start, end in spans
        ]


def passages(result_df):
    return [list(map(tuple, row.passages)) for row in collect_sorted_by_id(result_df)]


def collect_removal_results(result_df):
    return [
        (row.n_bytes, [list(span) for span in row.spans], bytes(row.kept))
        for row in collect_sorted_by_id(result_df)
    ]


def generate_overlapping_texts(seed):
    """Generate duplicates, near-duplicates, nested and overlapping passages, tandem repeats and edge cases."""
    rng = random.Random(seed)
    source = generate_text(rng, 40)
    excerpts = [
        source[start : start + rng.randint(10, 120)]
        for start in rng.choices(range(150), k=40)
    ]
    pairs = zip(excerpts, excerpts[20:])
    texts = [
        generate_text(rng, 2) + first + generate_text(rng, rng.randint(0, 2)) + second
        for first, second in pairs
    ]
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(128))
    runs = ["x" * 90, "x" * 40 + "tail of a run", "ab" * 50 + "tail of a run"]
    return [*texts, source, source, *runs, thue_morse, *EDGE_CASE_TEXTS]


@given(st.text("ab", min_size=9, max_size=60))
def test_interval_scan_finds_maximal_repeats(text):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(data) - 7)
    left_context = np.where(starts == 0, DIVERSE, data[starts - 1].astype(int))
    suffix_array = build_suffix_array(
        data, starts, starts * 0 + len(data), left_context, starts * 0 + 8, starts * 0
    )
    actual = {
        (
            length,
            frozenset(
                (0, start) for start in suffix_array.suffix[first : last + 1].tolist()
            ),
        )
        for length, first, last in suffix_array.maximal_intervals()
    }
    assert actual == brute_force_repeats([text.encode()], 8)


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record how many segments each search pass selects for further processing."""
    segment_counts = []
    original_filter = repeats._in_varied_buckets

    def filter_and_count(work, segments_df):
        selected_df = original_filter(work, segments_df)
        segment_counts.append(selected_df.count())
        return selected_df

    monkeypatch.setattr(repeats, "_in_varied_buckets", filter_and_count)
    return segment_counts


def generate_texts_with_shared_passage(rng):
    passage = generate_text(rng, 5)
    return [generate_text(rng, 6) + passage + generate_text(rng, 6) for _ in range(150)]


@pytest.mark.parametrize("max_bucket_bytes", [repeats.MAX_BUCKET_BYTES, 700])
def test_lists_each_maximal_repeat_once_with_all_occurrences(
    spark, passes, max_bucket_bytes
):
    texts = generate_overlapping_texts(1) + generate_texts_with_shared_passage(
        random.Random(1)
    )
    rows = maximal_repeats(documents(spark, texts), 16, max_bucket_bytes).collect()
    assert (len(passes) > 2) == (max_bucket_bytes == 700)
    groups = defaultdict(set)
    for row in rows:
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    assert len(rows) == len(set(rows))
    actual = {
        (length, frozenset(occurrences)) for (_, length), occurrences in groups.items()
    }
    assert actual == brute_force_repeats(encode_texts(texts), 16)


@pytest.mark.parametrize("size", [16, 41])
def test_removal_matches_brute_force(spark, size):
    texts = generate_overlapping_texts(size)
    assert collect_removal_results(
        remove_repeats(documents(spark, texts), size)
    ) == list(brute_force_removal(texts, size))


def test_splitting_skewed_buckets_does_not_change_result(spark, passes):
    texts = generate_texts_with_shared_passage(
        random.Random(2)
    ) + generate_overlapping_texts(3)
    result_df = remove_repeats(documents(spark, texts), 16, max_bucket_bytes=200)
    assert collect_removal_results(result_df) == list(brute_force_removal(texts, 16))
    assert len(passes) > 2


def test_large_near_duplicate_group_is_split_at_linear_cost(spark, passes):
    rng = random.Random(5)
    original = generate_text(rng, 60)
    edits = [
        (rng.randrange(len(original)), generate_text(rng, 1)) for _ in range(1_500)
    ]
    texts = [original[:pos] + word + original[pos:] for pos, word in edits]
    result_df = remove_repeats(documents(spark, texts), 100, max_bucket_bytes=20_000)
    assert collect_removal_results(result_df) == list(brute_force_removal(texts, 100))
    assert len(passes) > 2 and sum(passes) < sum(map(len, texts)) / 4


def test_tandem_repeats_are_not_split_per_period(spark, passes):
    # Synthetic spam. The longest runs have no duplicate, and two phrases occur in only one document.
    rng = random.Random(6)
    texts = [
        generate_text(rng, 3) + "buy now, " * count + generate_text(rng, 3)
        for count in [*range(4, 60), *range(200, 230)]
    ]
    texts += [texts[-9], "buy now, " * 40 + "buy now, now, " * 40, "sell, " * 100]
    result_df = remove_repeats(documents(spark, texts), 48, max_bucket_bytes=15_000)
    assert collect_removal_results(result_df) == list(brute_force_removal(texts, 48))
    assert len(passes) > 2 and max(passes) < 20 * len(texts)


def test_length_threshold_is_exact_and_long_runs_scale_linearly(spark):
    rng = random.Random(4)
    at_threshold, too_short = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399)
    )
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(5000))
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"4{too_short}5",
        f"6{too_short}7",
        at_threshold[:200],
        at_threshold[200:],
        thue_morse,
    ]
    texts += ["<" + "z" * 200_000 + ">", generate_text(rng, 30_000)]
    assert collect_removal_results(remove_repeats(documents(spark, texts))) == list(
        brute_force_removal(texts, 400)
    )


def test_removal_handles_duplicate_rows_and_null_ids(spark):
    first, second, third = (
        generate_text(random.Random(seed), 100) for seed in range(3)
    )
    result_df = remove_repeats(
        table(spark, [(1, first), (1, first), (None, second), (2, second), (2, third)])
    )
    assert Counter(
        (row.doc_id, bytes(row.kept)) for row in result_df.collect()
    ) == Counter([(1, b""), (1, b""), (None, b""), (2, b""), (2, third.encode())])


@pytest.mark.parametrize("max_bucket_bytes", [repeats.MAX_BUCKET_BYTES, 2_000])
def test_shared_passages_match_brute_force(spark, passes, max_bucket_bytes):
    # Synthetic near-duplicates and spam.
    rng = random.Random(7)
    source = generate_text(rng, 150).split()
    unshared = generate_text(rng, 20)
    excerpts = [
        " ".join(source[start : start + rng.randint(5, 90)])
        for start in rng.choices(range(120), k=90)
    ]
    texts = [
        " ".join(
            [
                generate_text(rng, 3),
                *rng.choices(excerpts, k=3),
                excerpt,
                unshared[:9],
                excerpt,
            ]
        )
        for excerpt in excerpts
    ]
    texts += [
        "\n ".join([*source[:pos], generate_text(rng, 1), *source[pos:]])
        for pos in rng.choices(range(150), k=60)
    ]
    texts += [
        f"{generate_text(rng, 2)} {'buy it now ' * count}{generate_text(rng, 2)}"
        for count in range(3, 40)
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(30)]
    thue_morse = " ".join("xy"[i.bit_count() % 2] for i in range(3_000))
    texts += [
        texts[0],
        f"{unshared} and {unshared}",
        "sell " * 100,
        thue_morse,
        thue_morse[500:560],
        *EDGE_CASE_TEXTS,
    ]
    result_df = remove_repeats(
        documents(spark, texts), 10_000, max_bucket_bytes, passage_words=16
    )
    assert passages(result_df) == list(brute_force_passages(texts, 16))
    assert (len(passes) > 3) == (max_bucket_bytes == 2_000)


def test_shared_passages_include_duplicate_rows_and_null_ids(spark):
    first, second, third = (generate_text(random.Random(seed), 20) for seed in range(3))
    docs_df = table(
        spark,
        [(1, first), (1, first), (None, second), (2, second), (2, third), (None, None)],
    )
    rows = remove_repeats(docs_df, passage_words=16).collect()
    assert Counter(
        (row.doc_id, sum(passage.n_words for passage in row.passages)) for row in rows
    ) == Counter([(1, 20), (1, 20), (None, 20), (2, 20), (2, 0), (None, 0)])
