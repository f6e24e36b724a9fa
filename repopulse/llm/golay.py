"""Codeword indices of the binary Golay code [23, 12, 7], for finding words that differ in one bit.

Every 23-bit word lies within three bits of exactly one codeword, whose index has
12 bits. A word and any word one bit away then share an index: the neighbour's own
codeword is always among the codewords near the word.
"""

from itertools import combinations

import numpy as np

BITS, INDEX_BITS = 23, 12
_CHECK_BITS = BITS - INDEX_BITS
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 divides every codeword.
_GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, _CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - _CHECK_BITS)
    return word


_OF_BIT = [_remainder(1 << bit) for bit in range(BITS)]


def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the errors that lead to a near codeword, the smallest first, and how many there are."""
    found = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(BITS), weight):
            remainder = 0
            for bit in bits:
                remainder ^= _OF_BIT[bit]
            # Only words three bits from their codeword have neighbours that belong to another one.
            if weight < 4 or found[remainder][0].bit_count() == 3:
                found[remainder].append(sum(1 << bit for bit in bits))
    most = max(map(len, found))
    return np.array([x + x[:1] * (most - len(x)) for x in found]), np.array([len(x) for x in found])


_ERRORS, _COUNTS = _errors()
#: Codewords near a word, at most.
NEAR = _ERRORS.shape[1]
_LOW = np.array([_remainder(w) for w in range(1 << INDEX_BITS)])
_HIGH = np.array([_remainder(w << INDEX_BITS) for w in range(1 << _CHECK_BITS)])


def near_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each word's own codeword, then of the others near it: a row of ``NEAR`` per word, and which of them count."""
    words = words.astype(np.int64)
    remainder = _LOW[words & ((1 << INDEX_BITS) - 1)] ^ _HIGH[words >> INDEX_BITS]
    return (words[:, None] ^ _ERRORS[remainder]) >> _CHECK_BITS, np.arange(NEAR) < _COUNTS[remainder][:, None]
