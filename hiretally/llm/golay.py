"""Fuzzy hashing with the binary Golay code, based on Berkovich and El-Qawasmeh (2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords.
If two words differ by one bit, each is therefore within distance 4 of the other's nearest codeword, and at
most six codewords lie within that distance. A codeword's index is its upper 12 bits.
"""

from itertools import combinations

import numpy as np

BITS = 23
INDEX_BITS = 12
MAX_NEIGHBOURS = 6

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = BITS - INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of Hamming weight at most 4, sorted by weight and padded with -1."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(range(BITS), weight)
        ]
    )
    table = np.full((1 << _CHECK_BITS, MAX_NEIGHBOURS), -1)
    counts = np.zeros(1 << _CHECK_BITS, int)
    for error, syndrome in zip(errors.tolist(), _compute_syndromes(errors).tolist()):
        table[syndrome, counts[syndrome]] = error
        counts[syndrome] += 1
    return table


_ERROR_TABLE = _build_error_table()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within Hamming distance 4 of each word, nearest first, padded to six with -1."""
    errors = _ERROR_TABLE[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)
