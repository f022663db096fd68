"""Fuzzy keys from the (23, 12) Golay code. Fingerprints within Hamming distance 4 always share a key.

The code is perfect: every 23-bit word is within distance 3 of exactly one of its 4,096 codewords. A
word's *nearby* codewords are those that it and its one-bit neighbours decode to. There are six if the
word is at distance 3 from its nearest codeword, and one otherwise. Two words within distance 2 have a
common neighbour, and therefore a common nearby codeword.

A fingerprint is split into three segments. With four bit errors, either one segment has none and
another has at most two, or the errors are distributed as (2, 1, 1). A key therefore combines either one
exact segment with a nearby codeword of another, or one nearby codeword from each of the three. This
gives 33 to 36 bits per key, so unrelated fingerprints rarely collide.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_NEARBY_CODEWORDS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's polynomial remainder modulo the generator polynomial."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of Hamming weight at most 4, sorted by weight and padded with -1."""
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1, np.int32)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table


_ERROR_PATTERNS = _build_error_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of each word's nearby codewords, nearest first, padded to six with -1."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of signed 64-bit fingerprints (about 130 each) and the fingerprint index of each key."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    nearby = [nearby_codewords(segment) for segment in segments]
    tables = [
        segments[exact][:, None] << _INDEX_BITS | nearby[fuzzy]
        for exact, fuzzy in permutations(range(3), 2)
    ]

    # If two segments differ in one bit, one has even parity, and its nearest codeword is nearby for the other.
    # So at most one even-parity segment, the one with two errors, needs a codeword other than its nearest.
    choices = np.indices((_MAX_NEARBY_CODEWORDS,) * 3).reshape(3, -1)
    triples, num_even_alternates = 0, 0
    for segment, codewords, choice in zip(segments, nearby, choices):
        triples = triples << _INDEX_BITS | codewords[:, choice]
        num_even_alternates = num_even_alternates + (
            np.bitwise_count(segment)[:, None] % 2 == 0
        ) * (choice > 0)
    tables.append(np.where(num_even_alternates <= 1, triples, -1))

    keys = np.hstack([table << 3 | table_id for table_id, table in enumerate(tables)])
    return keys[keys >= 0], np.nonzero(keys >= 0)[0]
