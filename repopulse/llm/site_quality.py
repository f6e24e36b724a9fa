"""Document quality from the text and from where it was found.

A classifier judges each document by its text. Sites differ too, so its verdict is
combined with how good the other documents of the same host and path are. Sites
with few documents say little: their rates are shrunk towards the host's, and the
host's towards the overall rate, by as much as sites differ in the data
(hierarchical empirical Bayes).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from repopulse.llm.storage import saved
from repopulse.llm.texts import slices, word_hashes

#: Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 20_000


NAMES = ["capitals", "symbols", "exclamations", "repeated", "long_words", "length"]
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>@^~_+=\\{}[]"))
_EXCLAMATIONS = np.arange(256) == ord("!")


def _measures(column: pa.Array) -> np.ndarray:
    """A row of measures per text, each within 0 and about 5."""
    words, bounds = word_hashes(column)
    n_words = np.diff(bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(text[order]) != 0)
    distinct = np.bincount(text[order][new], minlength=len(n_words))
    column = pc.fill_null(column, "").cast(pa.large_binary())
    edges = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))]).astype(np.int64)
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    count = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[edges])
    chars, n = np.maximum(np.diff(edges), 1), np.maximum(n_words, 1)
    return np.column_stack(
        [
            5 * count(_CAPITALS) / chars,
            np.minimum(5, count(_SYMBOLS) / n),
            np.minimum(5, count(_EXCLAMATIONS) / n),
            1 - distinct / n**0.9,
            np.minimum(5, np.diff(edges) / n / 5),
            np.log10(n + 1),
        ]
    )


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by the text's measures."""
    columns = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pa.array(list(_measures(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.record_batch([*(batch.column(c) for c in columns), found], [*columns, "measures"])

    return docs.mapInArrow(measure, docs.select(*columns).schema.add("measures", ArrayType(DoubleType())))


@dataclass(frozen=True)
class QualityModel:
    weights: list[float]
    intercept: float

    def evidence(self, measures: str) -> Column:
        """Log odds that the document is good, by its text alone."""
        terms = (F.element_at(measures, i + 1) * w for i, w in enumerate(self.weights))
        return F.greatest(F.lit(-8.0), F.least(F.lit(8.0), sum(terms, F.lit(self.intercept))))


def _fitted(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Logistic regression by Newton steps with a mild penalty."""
    x1 = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x1.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        hessian = (x1 * (p * (1 - p))[:, None]).T @ x1 + np.eye(len(w)) * 0.1
        w = w + np.linalg.solve(hessian, x1.T @ (y - p) - 0.1 * w)
    return QualityModel(w[:-1].tolist(), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit to the labelled documents (1 good, 0 bad), or to ``max_labelled`` of them chosen by a hash of the id.

    Without labels the model is neutral.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good")).dropna()
        .groupBy("id").agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    sample = _measured(texts).toPandas()  # as many rows as are chosen, and a few numbers each
    sample = sample.assign(order=sample["measures"].map(tuple)).sort_values(["id", "order"])  # for sums that don't vary
    if sample.empty:
        return QualityModel([0.0] * len(NAMES), 0.0)
    return _fitted(np.array(sample["measures"].tolist()), sample["good"].to_numpy(float))


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the prior of the groups' rates is worth: the less they differ beyond chance, the more."""
    n, rate = F.col("n"), F.col("good") / F.col("n")
    noise = F.col("spread") / F.col("n")  # variance of a document's value within the group
    row = groups.where("n > 1").agg(
        F.sum(n), F.sum(n * (F.pow(rate - mean, F.lit(2.0)) - noise / n)), F.sum(n * noise)
    ).first()
    if not row[0]:
        return 10.0
    between, within = max(row[1] / row[0], 1e-6), row[2] / row[0]
    return float(min(max(within / between, 1.0), 1e4))


def site_quality(
    docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", path_column: str = "lang"
) -> DataFrame:
    """One row per document: id, ``text_quality``, ``site_quality``, ``quality`` (chances of being good) and ``kept``.

    ``path_column`` names the part of the host. Null hosts and paths form groups
    of their own. A null text counts as empty. Rows that repeat are judged alike;
    other columns are left out.
    """
    docs = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"), F.col(text_column).alias("text"),
    )
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    odds = lambda p: F.log(p / (1 - p))
    judged = saved(_measured(docs).select("id", "host", "path", model.evidence("measures").alias("evidence")), "document-quality")
    judged = judged.withColumn("p", chance(F.col("evidence")))
    sums = [F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares")]
    spread = F.greatest(F.lit(1e-4) * F.col("n"), F.col("squares") - F.col("good") * F.col("good") / F.col("n")).alias("spread")
    paths = saved(judged.groupBy("host", "path").agg(*sums).select("*", spread), "path-quality")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "good", "squares"))).select("*", spread)
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = min(max(total if total is not None else 0.5, 1e-3), 1 - 1e-3)
    host_worth = _strength(hosts, F.lit(overall))
    named = hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    sites = paths.join(named, "host")
    path_worth = _strength(sites, F.col("host_good") / F.col("host_n"))

    # A document's own value is taken out of its site's sums, so that it isn't counted twice.
    host_rate = (F.col("host_good") - F.col("p") + host_worth * overall) / (F.col("host_n") - 1 + host_worth)
    path_rate = (F.col("good") - F.col("p") + path_worth * host_rate) / (F.col("n") - 1 + path_worth)
    bounded = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), path_rate))
    quality = chance(F.col("evidence") + odds(F.col("site_quality")) - float(np.log(overall / (1 - overall))))
    return (
        judged.join(sites.drop("squares", "spread"), ["host", "path"])
        .withColumn("site_quality", bounded)
        .select(F.col("id").alias(id_column), F.col("p").alias("text_quality"), "site_quality", quality.alias("quality"))
        .withColumn("kept", F.col("quality") >= 0.5)
    )
