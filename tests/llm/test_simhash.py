import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    split_words,
)
from tripmill.llm import golay
from tripmill.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tripmill.toolkit.frames import create_local_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def brute_force_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_groups(fingerprints, max_distance=4):
    """Return the smallest index in each fingerprint's connected component."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            (fingerprints[i] ^ fingerprints[j]) % 2**64
        ).bit_count() <= max_distance and labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def flip_random_bits(rng, bits, count, positions=range(64)):
    return to_signed_int64(
        bits % 2**64 ^ sum(1 << pos for pos in rng.sample(positions, count))
    )


def test_nearby_codewords_match_decoded_word_and_neighbours():
    words = np.random.default_rng(1).integers(1 << 23, size=500)
    neighbours = words[:, None] ^ np.append(0, 1 << np.arange(23))
    decoded = golay.nearby_codewords(neighbours.ravel())[:, 0].reshape(neighbours.shape)
    assert [set(row) - {-1} for row in golay.nearby_codewords(words).tolist()] == list(
        map(set, decoded.tolist())
    )


@pytest.mark.parametrize(
    "errors", [split for split in product(range(5), repeat=3) if sum(split) in (3, 4)]
)
def test_fingerprints_within_hamming_distance_four_share_a_key(errors):
    rng = random.Random(2)
    originals = perturbed = [to_signed_int64(rng.getrandbits(64)) for _ in range(1_500)]
    for count, segment in zip(errors, (range(22), range(22, 43), range(43, 64))):
        perturbed = [flip_random_bits(rng, bits, count, segment) for bits in perturbed]
    keys = [
        key * len(originals) + index
        for key, index in map(
            golay.fuzzy_keys, (np.array(originals), np.array(perturbed))
        )
    ]
    assert len(np.unique(np.intersect1d(*keys) % len(originals))) == len(originals)


@pytest.mark.parametrize(("distance", "tile_rows"), [(4, 2_048), (4, 4), (2, 16)])
def test_components_match_brute_force_with_and_without_tiling(
    spark, distance, tile_rows
):
    rng = random.Random(3)
    chain = [0]
    for _ in range(60):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([2, 4, 4, 4, 5])))
    fingerprints = sorted(
        {
            *chain,
            *(
                flip_random_bits(rng, -1, rng.randint(1, 7), range(0, 64, 3))
                for _ in range(250)
            ),
        }
    )
    fingerprints_df = create_local_df(
        spark, [(bits,) for bits in fingerprints * 2], "fingerprint bigint"
    )
    components = dict(
        fingerprint_components(fingerprints_df, distance, tile_rows).collect()
    )
    expected = [
        fingerprints[root] for root in brute_force_groups(fingerprints, distance)
    ]
    assert [components.get(bits, bits) for bits in fingerprints] == expected


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    originals = [generate_text(rng, 600) for _ in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *(
            f"{text} {generate_text(rng, n)}"
            for text in originals
            for n in (0, 3, 12, 300)
        ),
    ]
    texts += ["TWO  words", "a b c d e", "É é", generate_text(rng, 20_000)]
    rows = collect_sorted_by_id(near_duplicate_groups(documents(spark, texts)))
    fingerprints = list(map(brute_force_fingerprint, texts))
    assert [row.fingerprint for row in rows] == fingerprints
    assert [row.component_id for row in rows] == brute_force_groups(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (
        generate_text(random.Random(seed), 2_000) for seed in range(3)
    )
    rows = [
        (5, first),
        (3, first + " more"),
        (None, first),
        (7, second),
        (7, second),
        (None, third),
    ]
    rows += [(8, ""), (9, None)]
    docs_df = table(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduped_df)] == [None, 3, 7, 8]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        fingerprint_components(
            create_local_df(spark, [], "fingerprint bigint"), max_distance=5
        )
