"""Groups of similar documents by fingerprint: 64 bits, of which similar texts share most.

Each three-word shingle votes on every bit of its document's fingerprint. Documents
are linked where their fingerprints differ in three bits or fewer.

To find the links, a fingerprint is cut into three segments, and each segment is
decoded to the Golay codewords near it. Of three differing bits, at most one segment
holds two or more; the other two share a codeword index each. Pairs of indices are
therefore the keys on which distinct fingerprints are joined, and the joined ones are
then compared bit by bit.
"""

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repopulse.llm import golay
from repopulse.llm.components import connected_components
from repopulse.llm.storage import saved
from repopulse.llm.texts import slices

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints that differ in more bits are not linked. The search below is complete up to this number.
MAX_BITS = 3
#: First bit and width of the three segments.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
#: The segments of each key, and the one left out.
_PAIRS = [(0, 1, 2), (0, 2, 1), (1, 2, 0)]
#: Shingles whose votes are counted together.
_BLOCK = 1 << 16


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text: a bit is set if it is set in more than half of the shingles' hashes.

    Shingles count as often as they occur. A text of one or two words is one shingle;
    without words the fingerprint is zero.
    """
    words = text.lower().split()  # of bytes: changes A-Z only, and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = min(SHINGLE_WORDS, len(words))
    found = len(words) - length + 1
    shingles = [joined[a:b] for a, b in zip(starts[:found].tolist(), ends[length - 1 :].tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, found)
    votes = np.zeros(64, np.int64)
    for at in range(0, found, _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > found, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """The rows (id, text) as (id, fingerprint)."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"") for t in texts], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.mapInArrow(mark, "id bigint, fingerprint bigint")


def search_keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row per fingerprint: its own keys, the keys near it, and which of the latter count.

    Two fingerprints within ``MAX_BITS`` have an own key of the one among the near keys of the other.
    """
    near = [golay.near_indices((found >> np.uint64(start)) & np.uint64((1 << width) - 1)) for start, width in SEGMENTS]
    own, keys, used = [], [], []
    for number, (p, q, _) in enumerate(_PAIRS):
        # The first pair serves wherever both its segments differ by a bit at most. If not, the segment at
        # fault is left out, and the other two differ by a single bit together: one of them is the same.
        tries = [(i, j) for i, j in product(range(golay.NEAR), repeat=2) if number == 0 or i == 0 or j == 0]
        i, j = np.array(tries).T
        (a, a_used), (b, b_used) = near[p], near[q]
        key = (number << 2 * golay.INDEX_BITS) + (a[:, i] << golay.INDEX_BITS) + b[:, j]
        own.append(key[:, 0])
        keys.append(key)
        used.append(a_used[:, i] & b_used[:, j])
    return np.stack(own, axis=1), np.concatenate(keys, axis=1), np.concatenate(used, axis=1)


def _keyed(prints: DataFrame) -> DataFrame:
    """Fingerprints with their own keys and the near ones."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, near, used = search_keys(batch.column("fingerprint").to_numpy().view(np.uint64))
            ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1]), pa.array(own.reshape(-1).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(near[used].astype(np.int32))),
            ]
            yield pa.record_batch([batch.column("fingerprint"), *lists], ["fingerprint", "own", "near"])

    return prints.select("fingerprint").mapInArrow(add, "fingerprint bigint, own array<int>, near array<int>")


def _linked(a: Column, b: Column, key: Column) -> Column:
    """Do two fingerprints differ in few enough bits, and is ``key`` the one of their shared keys that reports them?"""
    differing = a.bitwiseXOR(b)
    number = F.lit(0)
    for other, (_, _, left_out) in enumerate(_PAIRS[1:], 1):
        start, width = SEGMENTS[left_out]
        bits = F.shiftrightunsigned(differing, start).bitwiseAND(F.lit((1 << width) - 1))
        number = F.when(F.bit_count(bits) > 1, other).otherwise(number)
    return (F.bit_count(differing) <= MAX_BITS) & (F.shiftright(key, 2 * golay.INDEX_BITS) == number)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """All links (a, b) between distinct fingerprints, each once.

    Texts with equal fingerprints are one row here, and a fingerprint has only so many
    others within three bits. So the links grow with the fingerprints, also in a large
    group of near copies.
    """
    keyed = saved(_keyed(prints), "fingerprint-keys")
    own = keyed.select(F.col("fingerprint").alias("b"), F.explode("own").alias("key"))
    near = keyed.select(F.col("fingerprint").alias("a"), F.explode("near").alias("key"))
    return near.join(own, "key").where((F.col("a") < F.col("b")) & _linked(F.col("a"), F.col("b"), F.col("key"))).select("a", "b")


def fingerprint_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (bigint) and ``component_id``, the smallest id reachable over links.

    Texts are lower-cased (A-Z) and split at ASCII white space. Null and empty texts
    have the fingerprint zero and are linked like others. Repeated rows and ids give one
    row each. Rows without an id take part in linking; where no row of a component has an
    id, ``component_id`` is null. Ids are integers; other columns are left out.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    marked = saved(fingerprints(docs), "fingerprints")
    prints = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
