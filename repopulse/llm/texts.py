"""Reading text columns in Arrow batches: bounded slices, and words as hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
#: A-Z as a-z, other bytes unchanged.
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Digits, ASCII letters and every byte of a non-ASCII character belong to words.
_IN_WORD = np.isin(_LOWERED, [*range(48, 58), *range(97, 123), *range(128, 256)])
_BASE = 0x9E3779B97F4A7C15


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: A random-looking value for each byte at each of the first places in a word.
_PLACES = 64
_AT_PLACE = mixed(np.arange(1, 256 * _PLACES + 1, dtype=np.uint64) * np.uint64(_BASE))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words of each text as 64-bit hashes.

    Returns all words' hashes in order, and ``bounds``: text i has the words
    ``hashes[bounds[i]:bounds[i + 1]]``. Null texts have none.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    data = _LOWERED[data]
    # Texts lie end to end; a word must also stop where its text does.
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    change = inside[1:] != inside[:-1]
    touching = edges[1:-1]
    touching = np.unique(touching[inside[touching] & inside[touching + 1]]) if len(data) else touching[:0]
    starts, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
    starts, ends = np.sort(np.concatenate([starts, touching])), np.sort(np.concatenate([ends, touching]))
    # A word's hash adds up its bytes, each mixed with its place first, so that long words don't cancel out.
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    values = _AT_PLACE[place % _PLACES * 256 + data[np.repeat(starts - first, sizes) + np.arange(len(place))]]
    far = np.flatnonzero(place >= _PLACES)
    values[far] = mixed(values[far] + (place[far] // _PLACES).astype(np.uint64))
    hashes = np.add.reduceat(values, first) if len(first) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(starts, edges)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mixed(out * np.uint64(_BASE) + words[i : i + n] + np.uint64(1))
    return out


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each word of the texts given by ``bounds``: does a run of ``length`` words start here within the text?"""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    return left >= length
