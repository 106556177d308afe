"""Fuzzy hashing with the binary Golay code, which has 4096 codewords of 23 bits.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one codeword. Either
one or six codewords are within distance 4, and any two words that differ in at most two bits share
one of them. The indices of these codewords are therefore hash keys that tolerate two bit errors.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
NO_INDEX = -1

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101

_CHECK_BITS = WORD_BITS - INDEX_BITS
_RADIUS = 4
_MAX_NEARBY = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator. Words that differ by a codeword share a syndrome."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - _CHECK_BITS)
    return words


def _build_index_error_table() -> np.ndarray:
    """Build a lookup table from syndrome to the index bits of its error patterns of weight <= 4."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(_RADIUS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(
        errors, _compute_syndromes(np.array(errors)), strict=True
    ):
        table[syndrome].append(error >> _CHECK_BITS)
    return np.array(
        [row + [NO_INDEX] * (_MAX_NEARBY - len(row)) for row in table], np.int16
    )


_INDEX_ERRORS = _build_index_error_table()


def find_nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within Hamming distance 4 of each word.

    A codeword's index is its upper twelve bits. Each row is padded to six entries with `NO_INDEX`.
    """
    errors = _INDEX_ERRORS[_compute_syndromes(words)]
    return np.where(
        errors == NO_INDEX, NO_INDEX, (words >> _CHECK_BITS)[:, None] ^ errors
    )
