"""Texts as content-defined chunks, and what to remember about each chunk.

A rolling hash of the last bytes decides where a chunk ends, so passages that
documents share fall into the same chunks wherever they stand. What a chunk adds
to line and character counts is worked out once and then looked up by its bytes.
"""

import re
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

#: Bytes of the rolling window, a power of two.
WINDOW = 16
#: A chunk has about 2**CHUNK_BITS bytes, never fewer than the window (but for a text's last) nor more than LONGEST.
CHUNK_BITS, LONGEST = 10, 1 << 15
#: Bytes of chunks that a worker remembers before it starts afresh.
REMEMBERED = 1 << 24

_BASE = 0x9E3779B1
#: One odd-looking 32-bit value per byte value.
_OF_BYTE = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of some bytes end, the last one included."""
    rolling = _OF_BYTE[data]
    shift = 1
    while shift < WINDOW:
        rolling[shift:] += rolling[:-shift] * np.uint32(pow(_BASE, shift, 1 << 32))
        shift *= 2
    ends = np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    # In a repetitive text many ends may follow each other closely; the first one counts.
    ends = ends[np.diff(ends, prepend=0) >= WINDOW]
    ends = ends[ends < len(data)].tolist() + [len(data)]
    return [cut for start, end in pairwise([0, *ends]) for cut in [*range(start + LONGEST, end - WINDOW, LONGEST), end]]


class Summary(NamedTuple):
    """What a chunk adds to the counts of its text, and its first and last bytes."""

    line_ends: list[int]  #: bytes up to the end of each line that ends here
    line_chars: list[int]  #: characters up to there
    chars: int
    head: bytes
    tail: bytes
    marked: bool


class Summaries:
    """Summaries of chunks, each worked out once while it is remembered.

    ``marks`` are the strings to look for, none longer than the window. The bytes of a chunk are the key, so
    chunks are taken for equal only if they are.
    """

    def __init__(self, marks: list[bytes]):
        self._find = re.compile(b"|".join(map(re.escape, marks))).search
        self._edge = max(map(len, marks)) - 1
        self._known: dict[bytes, Summary] = {}
        self._size = 0

    def _summarised(self, chunk: bytes) -> Summary:
        data = np.frombuffer(chunk, np.uint8)
        ends = np.flatnonzero(data == 10) + 1
        chars = np.cumsum((data & 0xC0) != 0x80)  # bytes that don't continue a character
        marked = self._find(chunk) is not None
        return Summary(ends.tolist(), chars[ends - 1].tolist(), int(chars[-1]), chunk[: self._edge], chunk[-self._edge :], marked)

    def of(self, text: bytes) -> "Outline":
        """The summaries of a text's chunks, put together."""
        ends = chunk_ends(np.frombuffer(text, np.uint8)) if text else []
        found = []
        for start, end in pairwise([0, *ends]):
            chunk = text[start:end]
            known = self._known.get(chunk)
            if known is None:
                if self._size > REMEMBERED:
                    self._known, self._size = {}, 0
                known = self._known[chunk] = self._summarised(chunk)
                self._size += len(chunk)
            found.append(known)
        # A mark may also lie across the border of two chunks; only a text's last chunk is shorter than the window.
        marked = any(x.marked for x in found) or any(self._find(a.tail + b.head) for a, b in pairwise(found))
        return Outline(found, ends, text.endswith(b"\n"), marked)


class Outline:
    """A text's line and character counts."""

    def __init__(self, parts: list[Summary], ends: list[int], closed: bool, marked: bool):
        self._parts, self._starts, self.marked = parts, [0, *ends], marked
        self._lines = list(accumulate((len(x.line_ends) for x in parts), initial=0))
        self._chars = list(accumulate((x.chars for x in parts), initial=0))
        #: Lines, with a last one that has no line end.
        self.lines = self._lines[-1] + (bool(parts) and not closed)

    def after_line(self, n: int) -> tuple[int, int]:
        """Bytes and characters of the first ``n`` lines."""
        if n > self._lines[-1]:
            return self._starts[-1], self._chars[-1]
        if n == 0:
            return 0, 0
        at = int(np.searchsorted(self._lines, n)) - 1
        line = n - self._lines[at] - 1
        return self._starts[at] + self._parts[at].line_ends[line], self._chars[at] + self._parts[at].line_chars[line]
