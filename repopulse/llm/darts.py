"""Weighted minwise signatures by throwing darts.

Every element owns an endless strip whose width is its weight and whose height
is a rank. Darts hit the strips of all elements at the same places in every set,
each aimed at one coordinate of the signature. A set sees the darts within its
weights; per coordinate the one of lowest rank stays. Two sets keep the same dart
with a probability equal to their weighted Jaccard similarity. Only the lowest
ranks need to be looked at, about ``k log k`` darts for a set of any size.
"""

import math

import numpy as np

from repopulse.llm.texts import mixed

#: Chance of at most n darts in a cell of width and height one.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])
#: Cells looked at together.
_CELLS = 1 << 17
_U = np.uint64


def _fraction(h: np.ndarray) -> np.ndarray:
    return (h >> _U(11)).astype(np.float64) * 2.0**-53


def _throw(out: np.ndarray, owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
    """Lower ``out`` (set, coordinate) by the darts of ranks ``low`` to ``high`` in each element's strip."""
    columns = np.ceil(weights).astype(np.int64)
    cells = columns * (high - low)
    source = np.repeat(np.arange(len(elements)), cells)
    place = np.arange(len(source)) - np.repeat(np.cumsum(cells) - cells, cells)
    column, row = place % columns[source], place // columns[source] + low[source]
    cell = mixed(mixed(elements[source] + _U(0x632BE59BD9B4E019) * column.astype(_U)) + _U(0xD6E8FEB86659FD93) * row.astype(_U))
    darts = np.searchsorted(_AT_MOST, _fraction(cell), side="right")
    dart = np.repeat(np.arange(len(cell)), darts)
    number = np.arange(len(dart)) - np.repeat(np.cumsum(darts) - darts, darts)
    first = mixed(cell[dart] + _U(0xA0761D6478BD642F) * (number + 1).astype(_U))
    second = mixed(first + _U(1))
    element = source[dart]
    inside = column[dart] + _fraction(second) < weights[element]
    dart, first, second, element = dart[inside], first[inside], second[inside], element[inside]
    rank = (row[dart] + (first >> _U(40)).astype(np.float64) * 2.0**-24).astype(np.float32)
    # Positive floats sort like their bits: rank first, then some bits that tell the dart.
    value = (rank.view(np.uint32).astype(_U) << _U(32)) | (second & _U(0xFFFFFFFF))
    coordinate = ((first & _U(0xFFFFFFFF)) % _U(out.shape[1])).astype(np.int64)
    np.minimum.at(out.reshape(-1), owner[element] * out.shape[1] + coordinate, value)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """A row of ``k`` values for each set ``elements[bounds[i]:bounds[i + 1]]`` (distinct hashes, weights above 0).

    An empty set keeps the largest value everywhere.
    """
    n = len(bounds) - 1
    out = np.full((n, k), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    total = np.bincount(owner, weights, n)
    low = np.zeros(n, np.int64)
    with np.errstate(divide="ignore"):
        high = np.where(total > 0, np.ceil(k * (math.log(k) + 2) / total), 0).astype(np.int64)
    open_sets = np.flatnonzero(total > 0)
    while len(open_sets):
        size = np.ceil(weights) * (high - low)[owner]
        wanted = np.flatnonzero(np.isin(owner, open_sets)) if len(open_sets) < n else np.arange(len(owner))
        group = np.cumsum(size[wanted]) // _CELLS
        for part in np.split(wanted, np.flatnonzero(np.diff(group)) + 1):
            _throw(out, owner[part], elements[part], weights[part], low[owner[part]], high[owner[part]])
        open_sets = open_sets[(out[open_sets] == np.iinfo(np.uint64).max).any(axis=1)]
        low, high = high, high * 2  # ranks further up, for sets with a coordinate that no dart has hit
    return out
