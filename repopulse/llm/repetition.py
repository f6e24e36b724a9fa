"""Stretches of a text that repeat the same few words over and over.

For every power of two, the sequences of so many words get numbers, equal ones the
same: the numbers of two neighbouring halves name the whole. Where such a sequence
next occurs again no further away than its own length, the distance is a period.
Inside a periodic stretch all sequences return at that same distance, so their
occurrences form an arithmetic progression and neighbouring starts merge into one
stretch, from its first word to its last.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.texts import slices

MIN_WORDS, MIN_PERIODS = 6, 4


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Maximal periodic stretches: rows of start (in ``words``), length and smallest period, ordered by start, then period.

    ``words`` holds a number for each word, and text i is ``words[bounds[i]:bounds[i + 1]]``.
    A stretch must repeat its period at least twice for the search to find it, so
    ``min_periods`` is 3 or more.
    """
    ends = np.repeat(bounds[1:], np.diff(bounds))
    number = np.full(len(words), -1)
    starts, names, width = np.arange(len(words)), words, 1
    found = []
    while len(starts):
        order = np.argsort(names, kind="stable")
        at, name = starts[order], names[order]
        new = name[1:] != name[:-1]
        again = ~new & (ends[at[1:]] == ends[at[:-1]])  # the next occurrence in the same text
        step = np.diff(at)
        # Each period belongs to the shortest sequences that are at least as long.
        near = again & (step <= width) & (2 * step > width)
        first, period = at[:-1][near], step[near]
        order = np.argsort(first)
        first, period = first[order], period[order]
        border = np.flatnonzero((np.diff(first) != 1) | (np.diff(period) != 0))
        head, last = np.append(0, border + 1), np.append(border, len(first) - 1)
        if len(first):
            length = first[last] - first[head] + period[head] + width
            found.append(np.stack([first[head], length, period[head]], axis=1))
        # A longer sequence can occur again only where both its halves do.
        repeated = np.append(again, False) | np.append(False, again)
        number[starts] = -1
        number[at[repeated]] = np.cumsum(np.append(0, new))[repeated]
        starts = np.sort(at[repeated])
        starts = starts[starts + 2 * width <= ends[starts]]
        second = number[starts + width]
        starts, second = starts[second >= 0], second[second >= 0]
        names, width = number[starts] * len(words) + second, 2 * width
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_after_first(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words only repeat the first period of a run."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def periodic_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """One row per document: id, ``runs`` and ``collapsed``, the text with each run cut down to its first period.

    Words are what stands between ASCII white space; they compare exactly. ``runs``
    lists start (number of the first word, from 0), length and smallest period, in
    words, of every run of at least ``min_words`` words and ``min_periods`` periods that
    can't be extended. ``collapsed`` joins the words that stay by one space. Null and
    empty texts have no runs and stay empty. Repeated rows and ids, and null ids, give a
    row each; other columns are left out.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            bounds = np.cumsum([0, *map(len, texts)])
            words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(words, bounds, min_words, min_periods)
            kept = ~repeated_after_first(runs, len(words))
            of_text = np.searchsorted(runs[:, 0], bounds)
            runs[:, 0] -= np.repeat(bounds[:-1], np.diff(of_text))
            lists = pa.ListArray.from_arrays(
                pa.array(of_text.astype(np.int32)), pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], fields=list(run_type))
            )
            collapsed = [
                b" ".join(compress(t, kept[start : start + len(t)]) if first < last else t)
                for t, start, first, last in zip(texts, bounds, of_text, of_text[1:])
            ]
            yield pa.record_batch([batch.column("id"), lists, pa.array(collapsed, pa.binary()).view(pa.string())], ["id", "runs", "collapsed"])

    id_type = docs.schema["id"].dataType.simpleString()
    out = docs.mapInArrow(search, f"id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return out.withColumnRenamed("id", id_column)
