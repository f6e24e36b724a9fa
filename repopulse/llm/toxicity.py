"""Severity of toxic language by ordinal regression on sparse text features.

One weight per feature serves all grades; ordered thresholds cut the same score
into grades (a cumulative-link model). The output is the expected grade. Features
are words and word beginnings, so that inflected and compound forms count too.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from repopulse.llm.texts import slices

#: Labelled documents that the model is fitted on, at most.
MAX_LABELLED = 6000
#: Expected severity from which a document is toxic. On held-out labels harmless documents stay near 0.1 or below.
TOXIC = 0.25
#: Features in fewer of the labelled documents are left out.
MIN_SEEN = 4

_words = re.compile(r"[^\W\d_]+").findall
_BEGINNINGS = (4, 5, 6)
_NONE: frozenset[int] = frozenset()


def _features(word: str) -> set[int]:
    return {zlib.crc32(b"=" + word.encode())} | {zlib.crc32(word[:n].encode()) for n in _BEGINNINGS if len(word) >= n}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[int, float]
    thresholds: list[float]

    def severities(self, texts: list[str | None], bearing: dict[str, frozenset[int]]) -> list[float]:
        """Expected grade of each text; a text without words gets what a text without any known feature gets.

        ``bearing`` remembers the features of words between calls.
        """
        if len(bearing) > 150_000:
            bearing.clear()
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found: set[int] = set()
            for word in set(_words((text or "").lower())):
                own = bearing.get(word)
                if own is None:
                    own = bearing[word] = frozenset(_features(word) & self.weights.keys()) or _NONE
                if own:
                    found |= own
            scores[i] = sum(self.weights[f] for f in sorted(found))
        return sum((_sigmoid(scores - t) for t in self.thresholds), np.zeros(len(texts))).tolist()


def fit_severity(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, penalty: float = 3e-4, passes: int = 300) -> SeverityModel:
    """Fit to documents given as pairs of row number and feature, and a grade 0, 1, ... per row.

    Weights are penalised by their size, which leaves most at zero. With fewer
    than two grades there is nothing to tell apart and every severity is that grade.
    """
    top, n = int(grades.max(initial=0)), len(grades)
    if top == 0 or (grades == top).all():
        return SeverityModel({}, [-30.0] * top)
    features, columns, seen = np.unique(columns, return_inverse=True, return_counts=True)
    # Features spread over the grades as chance would have it can't matter: leave them out from the start.
    drift = np.bincount(columns, (grades - grades.mean())[rows]) / np.sqrt(seen * grades.var())
    common = (seen >= MIN_SEEN) & (np.abs(drift) > 2)
    keep = common[columns]
    features, rows, columns = features[common], rows[keep], (np.cumsum(common) - 1)[columns[keep]]
    weights, power = np.zeros(len(features)), np.full(len(features), 1e-8)
    above = np.array([(grades > j).mean() for j in range(top)])
    cuts = np.log((1 - above + 1e-3) / (above + 1e-3))
    cut_power = np.full(top, 1e-8)
    for _ in range(passes):
        score = np.bincount(rows, weights[columns], n)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper = np.where(grades == top, 1.0, _sigmoid(edges[grades + 1] - score))
        lower = np.where(grades == 0, 0.0, _sigmoid(edges[grades] - score))
        slope = (1 - upper - lower) / n
        step = np.bincount(columns, slope[rows], len(features))
        power += step**2
        rate = 0.3 / np.sqrt(power)
        weights = weights - rate * step
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - rate * penalty)
        chance = np.maximum(upper - lower, 1e-9)
        cut_step = np.array(
            [
                (np.where(grades == j + 1, lower * (1 - lower), 0) / chance - np.where(grades == j, upper * (1 - upper), 0) / chance).sum() / n
                for j in range(top)
            ]
        )
        cut_power += cut_step**2
        cuts = np.maximum.accumulate(cuts - 0.3 * cut_step / np.sqrt(cut_power) + np.arange(top) * 1e-6)
    used = np.flatnonzero(weights)
    return SeverityModel(dict(zip(features[used].tolist(), weights[used].tolist())), cuts.tolist())


def _graded(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 0 is harmless; toxic texts with more than the median number of typical features get 2."""
    _, columns = np.unique(columns, return_inverse=True)
    bad = np.bincount(columns, toxic[rows], columns.max(initial=-1) + 1)
    good = np.bincount(columns, 1 - toxic[rows], len(bad))
    typical = (bad >= MIN_SEEN) & (bad * max(1, (1 - toxic).sum()) > 20 * good * max(1, toxic.sum()))
    found = np.bincount(rows, typical[columns], len(toxic))
    return np.where(toxic == 0, 0, np.where(found > np.median(found[toxic == 1]) if toxic.any() else False, 2, 1))


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", max_labelled: int = MAX_LABELLED
) -> SeverityModel:
    """Fit to the labelled documents (1 toxic, 0 not), or to ``max_labelled`` of them chosen by a hash of the id."""
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).dropna()
        .groupBy("id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [sorted(set().union(*map(_features, set(_words((t or "").lower()))))) for t in batch.column("text").to_pylist()]
            sizes = np.cumsum([0, *map(len, found)], dtype=np.int32)
            features = pa.array(np.array([f for x in found for f in x], np.uint32).view(np.int32))  # the same bits; Spark has no unsigned numbers
            yield pa.record_batch([batch.column("id"), batch.column("toxic"), pa.ListArray.from_arrays(pa.array(sizes), features)], ["id", "toxic", "features"])

    sample = texts.mapInArrow(extract, f"id {texts.schema['id'].dataType.simpleString()}, toxic int, features array<int>").toArrow().sort_by("id")
    features = sample.column("features").combine_chunks()
    found = features.flatten().to_numpy(zero_copy_only=False).view(np.uint32)
    # Most features are rare: they go before anything larger is made of the others.
    ordered = np.sort(found)
    frequent = np.unique(ordered[MIN_SEEN - 1 :][ordered[MIN_SEEN - 1 :] == ordered[: max(0, len(ordered) - MIN_SEEN + 1)]])
    del ordered
    kept = np.flatnonzero(np.isin(found, frequent))
    rows = np.searchsorted(np.asarray(features.offsets), kept, side="right") - 1
    columns = found[kept].astype(np.int64)
    toxic = sample.column("toxic").to_numpy().astype(np.int64)
    return fit_severity(rows, columns, _graded(rows, columns, toxic))


def with_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``severity``: all rows and columns stay; a column of that name is replaced.

    Null and empty texts have no features, hence about the lowest severity.
    """
    columns = [c for c in docs.columns if c != "severity"]
    schema = docs.select(*columns).schema.add("severity", DoubleType())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bearing: dict[str, frozenset[int]] = {}
        for batch in slices(batches, text_column):
            found = pa.array(model.severities(batch.column(text_column).to_pylist(), bearing), pa.float64())
            yield pa.record_batch([*(batch.column(c) for c in columns), found], [*columns, "severity"])

    return docs.select(*columns).mapInArrow(score, schema)
