"""Near copies among documents: five-word shingles, similarity 0.8 or more.

Documents become sets of shingles, sets become dart signatures, and signatures
are cut into bands. Documents that share a band are candidates. In each band's
group they are compared with one member, not with each other. Of what then
remains in different classes, only pairs whose rarest shingles or sizes allow the
wanted similarity are compared, so no link between groups is lost.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.components import connected_components
from repopulse.llm.darts import dart_signatures
from repopulse.llm.storage import saved
from repopulse.llm.texts import run_hashes, run_starts, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at 0.8 agrees on some band of 7 in all but 0.03 % of cases; one at 0.4 in 5 %.
BANDS, BAND_VALUES = 36, 7
#: A shingle in more texts than this is common. Sharing it alone makes no pair; see ``_possible_pairs``.
FEW_TEXTS = 32


def shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts, as hashes, counts and new bounds.

    A text of one to four words is a single shingle.
    """
    n, sizes = len(bounds) - 1, np.diff(bounds)
    text = np.repeat(np.arange(n), sizes)
    at = np.flatnonzero(run_starts(bounds, SHINGLE_WORDS))
    found, owner = [run_hashes(words, SHINGLE_WORDS)[at]], [text[at]]
    for length in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == length)
        found.append(run_hashes(words, length)[bounds[short]] if len(short) else words[:0])
        owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(found)))
    return found[first], counts, np.searchsorted(owner[first], np.arange(n + 1))


def _marked(docs: DataFrame, weighted: bool) -> DataFrame:
    """id, a digest that equal word sequences share, and the hash of each signature band."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = batch.column("text")
            words, bounds = word_hashes(column)
            digests = [hashlib.blake2b(words[a:b], digest_size=16).digest() for a, b in zip(bounds, bounds[1:])]
            for i in np.flatnonzero(np.diff(bounds) == 0):  # without words, only equal texts are copies
                digests[i] = hashlib.blake2b((column[i].as_py() or "").encode(), digest_size=16, person=b"no words").digest()
            elements, counts, sets = shingles(words, bounds)
            weights = counts.astype(float) if weighted else np.ones(len(elements))
            values = dart_signatures(elements, weights, sets, BANDS * BAND_VALUES)
            bands = run_hashes(values.reshape(-1), BAND_VALUES)[::BAND_VALUES].reshape(-1, BANDS)
            bands = bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            filled = np.diff(sets) > 0
            offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[filled].reshape(-1).view(np.int64)))
            yield pa.record_batch([batch.column("id"), pa.array(digests, pa.binary()), bands], ["id", "digest", "bands"])

    return docs.mapInArrow(mark, "id bigint, digest binary, bands array<bigint>")


def _shingled(docs: DataFrame, weighted: bool) -> DataFrame:
    """id and the text's shingles; when ``weighted``, the n-th repeat of one is an element of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            elements, counts, sets = shingles(*word_hashes(batch.column("text")))
            if weighted:
                repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                elements = np.repeat(elements, counts) + repeat.astype(np.uint64)
                sets = np.concatenate([[0], np.cumsum(counts)])[sets]
            found = pa.ListArray.from_arrays(pa.array(sets.astype(np.int32)), pa.array(elements.view(np.int64)))
            yield pa.record_batch([batch.column("id"), found], ["node", "shingles"])

    return docs.mapInArrow(cut, "node bigint, shingles array<bigint>")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The classes (p, q) of those pairs (a, b) whose sets have at least the given Jaccard similarity."""
    left = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    right = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    shared = F.size(F.array_intersect("x", "y"))
    # `a` may be one member that thousands are compared with: it comes last, where Spark can split the pairs.
    return (
        pairs.distinct().join(left, "b").join(right, "a")
        .where(shared >= F.lit(similarity) * (F.size("x") + F.size("y") - shared))
        .select(F.col("p").alias("a"), F.col("q").alias("b"))
    )


def _ordered(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """What comparing the members of band ``groups`` needs, with each text's shingles ordered from rare to common.

    Two similar texts share a shingle among the ``first`` ones of both, which are
    ``1 - similarity`` of each. ``typical`` tells how much of a text others have too: in a
    group of edited copies it is highest for the text that they were made from.
    """
    shingle = groups.select("node").distinct().join(sets, "node").select("node", F.explode("shingles").alias("shingle"))
    texts = shingle.groupBy("shingle").agg(F.count("*").alias("texts"))
    found = shingle.join(texts, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("found"))
    size = F.size("found")
    first = F.slice("found", 1, (size - F.ceil(size * similarity - 1e-6) + 1).cast("int"))
    common = F.size(F.filter("found", lambda x: x["texts"] > FEW_TEXTS))
    return saved(
        found.select(
            "node", size.alias("size"),
            (F.aggregate("found", F.lit(0.0), lambda total, x: total + F.ln(x["texts"])) / size).alias("typical"),
            F.filter(first, lambda x: x["texts"].between(2, FEW_TEXTS))["shingle"].alias("rare"),
            first["shingle"].alias("first"),
            (common * (1 + similarity) / similarity - size + 1e-6).alias("reach"),  # the largest partner that common shingles suffice for
        ),
        "ordered-texts",
    )


def _possible_pairs(groups: DataFrame, ordered: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes (p, q) in band ``groups`` (band, node, component), without those that can't be similar.

    The shingle that two similar texts share among their first is either in few texts, and
    the pair is found by it. Or it is common, and so is all that the two share: then both
    also need enough common shingles for the overlap that their sizes ask for.
    """

    def other(side: DataFrame) -> DataFrame:
        return side.withColumnsRenamed({"node": "b", "component": "q", "size": "other_size", "reach": "other_reach", "first": "other_first"})

    ordered = ordered.drop("typical")
    members = groups.select("node", "component").distinct()
    rare = members.join(ordered, "node").select("node", "component", F.explode("rare").alias("shingle"))
    by_rare = rare.join(other(rare), "shingle").where("component < q")
    common = groups.select("band", "node", "component").join(ordered.drop("rare"), "node")
    smallest = common.groupBy("band").agg(F.min("size").alias("smallest"))
    common = common.join(smallest, "band").where("reach >= smallest").drop("smallest")
    by_common = common.join(other(common), "band").where("component < q and other_size <= reach and size <= other_reach and arrays_overlap(first, other_first)")
    pair = [F.col("node").alias("a"), F.col("b"), F.col("component").alias("p"), F.col("q")]
    return by_rare.select(*pair).unionByName(by_common.select(*pair))


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, weighted: bool = True
) -> DataFrame:
    """One row per document: id and ``class_id``, the smallest id among its copies and near copies.

    Documents are linked from ``similarity`` on; linked documents share a class,
    also through others. Repeated shingles count as often as they occur, unless
    ``weighted`` is off. Texts without words, null and empty ones included, are copies only of
    equal texts (null equals empty). Ids are integers and should be unique; texts
    under one id may end up in one class. A row without an id gets the class of
    its copies, or null.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    marked = saved(_marked(docs, weighted), "marks")
    copies = saved(marked.groupBy("digest").agg(F.min("id").alias("node"), F.first("bands").alias("bands")), "texts")
    entries = copies.where(F.col("node").isNotNull()).select("node", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = saved(entries.join(shared, "band"), "band-members")

    classes = saved(members.select("node").distinct().select("node", F.col("node").alias("component")), "classes")
    sets = saved(_shingled(docs.join(classes.select(F.col("node").alias("id")), "id", "left_semi"), weighted), "shingles")

    def compared(pairs: DataFrame) -> DataFrame:
        """The classes, with those united that ``pairs`` show to hold similar texts."""
        united = connected_components(_similar(pairs, sets, similarity)).select(F.col("node").alias("component"), F.col("component").alias("into"))
        return saved(classes.join(united, "component", "left").select("node", F.coalesce("into", "component").alias("component")), "classes")

    def open_groups() -> DataFrame:
        """Members of band groups that still span several classes, with their class."""
        labelled = members.select("band", "node").join(classes, "node")
        spans = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        return saved(labelled.join(spans.select("band"), "band"), "open-groups")

    def with_highest(groups: DataFrame, rank: Column) -> DataFrame:
        """Pairs of each group's member of highest rank with the members of other classes."""
        best = groups.groupBy("band").agg(F.max(F.struct(rank, "node", "component")).alias("best"))
        pairs = groups.join(best, "band").where("component != best.component")
        return pairs.select(F.col("best.node").alias("a"), F.col("node").alias("b"), F.col("best.component").alias("p"), F.col("component").alias("q"))

    # One comparison per document settles most: with the smallest member of any of its groups.
    first = members.where("low < node").groupBy("node").agg(F.min("low").alias("a"))
    classes = compared(first.select("a", F.col("node").alias("b"), F.col("a").alias("p"), F.col("node").alias("q")))
    # Then only across classes: each group's members with its first, with its most typical, and with all others that may be similar.
    classes = compared(with_highest(open_groups(), -F.col("node")))
    groups = open_groups()
    ordered = _ordered(groups, sets, similarity)
    classes = compared(with_highest(groups.join(ordered.select("node", "typical"), "node"), F.col("typical")))
    classes = compared(_possible_pairs(open_groups(), ordered))

    texts = copies.join(classes, "node", "left").select("digest", F.coalesce("component", "node").alias("class_id"))
    return marked.select("id", "digest").join(texts, "digest").select(F.col("id").alias(id_column), "class_id")
