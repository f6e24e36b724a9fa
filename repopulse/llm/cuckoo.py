"""Cuckoo filters: compact sets of keys that also allow removal.

A key leaves a 16-bit fingerprint in one of two buckets; the second is found from
the first and the fingerprint alone, so fingerprints can move to make room and can
be taken out again. A key that was added is always found; another key is found by
mistake about once in ten thousand times.
"""

import numpy as np

SLOTS = 4
_U = np.uint64


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint (never 0) and both buckets of each 64-bit key; ``buckets`` is a power of two."""
    prints = ((keys >> _U(48)) % _U(65535) + _U(1)).astype(np.uint16)
    first = (keys & _U(buckets - 1)).astype(np.int64)
    return prints, first, _other(first, prints, buckets)


def _other(bucket: np.ndarray, prints: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (buckets - 1))


def build(keys: np.ndarray) -> np.ndarray:
    """A filter of the given keys (one copy each), as an array of buckets by slots."""
    buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys)) / (0.8 * SLOTS)))))
    while (table := _filled(keys, buckets)) is None:
        buckets *= 2
    return table


def _filled(keys: np.ndarray, buckets: int) -> np.ndarray | None:
    table = np.zeros((buckets, SLOTS), np.uint16)
    prints, first, second = _places(keys, buckets)
    left = np.arange(len(keys))
    for bucket in (first, second):  # most keys find room in one of their buckets
        order = left[np.argsort(bucket[left], kind="stable")]
        at = bucket[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        slot = (table[at] > 0).sum(axis=1) + rank
        fits = slot < SLOTS
        table[at[fits], slot[fits]] = prints[order[fits]]
        left = order[~fits]
    for i in left:  # the rest push others to their second bucket
        at, mark = int(second[i]), prints[i]
        for turn in range(500):
            free = np.flatnonzero(table[at] == 0)
            if len(free):
                table[at, free[0]] = mark
                break
            slot = turn % SLOTS
            table[at, slot], mark = mark, table[at, slot]
            at = int(_other(np.int64(at), mark, buckets))
        else:
            return None
    return table


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    prints, first, second = _places(keys, len(table))
    return ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(axis=1)


def remove(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Take out one copy of each key; returns which keys were there."""
    prints, first, second = _places(keys, len(table))
    gone = np.zeros(len(keys), bool)
    for i, mark in enumerate(prints):
        for at in (first[i], second[i]):
            slot = np.flatnonzero(table[at] == mark)
            if len(slot):
                table[at, slot[0]] = 0
                gone[i] = True
                break
    return gone
