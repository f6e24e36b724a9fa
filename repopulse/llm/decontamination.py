"""Finding benchmark passages in documents by winnowing.

Of every window of consecutive words, the smallest hash among its short runs is
kept as a fingerprint. Equal windows keep equal fingerprints, so a document and a
benchmark item that share a whole window always meet in a join on fingerprints;
each meeting is then extended word by word to the exact shared span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.storage import saved
from repopulse.llm.texts import run_hashes, run_starts, slices, word_hashes

#: Words of a shared span that counts as contamination.
WINDOW = 10
#: Words of the runs whose hashes serve as fingerprints.
RUN = 5
_MARGIN = WINDOW - RUN
#: Slots of the table that tells which fingerprints no benchmark item has: 2 MB, whatever the number of items.
FILTER_SLOTS = 1 << 24

_FOUND = "array<struct<start:int,length:int,fingerprint:bigint,words:array<bigint>>>"
_STRUCT = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.int64()), ("words", pa.list_(pa.int64()))]
)


def _winnowed(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First words of the runs chosen by at least one full window; of equal hashes the last."""
    runs, full = run_hashes(words, RUN), run_starts(bounds, WINDOW)
    first = np.flatnonzero(full)
    best, at = runs[first], first.copy()
    for i in range(1, _MARGIN + 1):
        candidate = runs[first + i]
        better = candidate <= best
        best, at = np.where(better, candidate, best), np.where(better, first + i, at)
    return np.unique(at)


def _fingerprints(words: np.ndarray, bounds: np.ndarray, short: list[int], outside: int, slots: np.ndarray | None) -> pa.Array:
    """Each text's fingerprints, with the words around them that a shared window can reach.

    ``short`` lists lengths below the window: runs of these lengths count whole.
    ``outside`` stands for words beyond the text's ends. ``slots`` tells which
    fingerprints are worth keeping; benchmark items, read without it, keep all.
    """
    starts, lengths, prints, around = [], [], [], []
    padded = np.concatenate([np.full(_MARGIN, outside, np.uint64), words, np.full(WINDOW, outside, np.uint64)])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for length in [WINDOW, *short]:
        if length == WINDOW:
            at, found = _winnowed(words, bounds), run_hashes(words, RUN)
        else:
            at, found = np.flatnonzero(run_starts(bounds, length)), run_hashes(words, length)
            if slots is None:
                at = at[np.diff(bounds)[text[at]] == length]  # an item counts whole
        found = found[at] + np.uint64(length)
        if slots is not None:
            keep = slots[found % np.uint64(FILTER_SLOTS)]
            at, found = at[keep], found[keep]
        if length == WINDOW:
            offsets = np.arange(-_MARGIN, WINDOW)
            near = padded[at[:, None] + offsets + _MARGIN]
            place = at[:, None] + offsets
            near[(place < bounds[text[at]][:, None]) | (place >= bounds[text[at] + 1][:, None])] = outside
        else:
            near = words[at[:, None] + np.arange(length)]
        starts.append(at)
        lengths.append(np.full(len(at), length))
        prints.append(found)
        around += list(near.view(np.int64))
    start, length, found = map(np.concatenate, (starts, lengths, prints))
    order = np.argsort(start, kind="stable")
    start, length, found = start[order], length[order], found[order]
    values = pa.StructArray.from_arrays(
        [
            pa.array((start - bounds[text[start]]).astype(np.int32)),
            pa.array(length.astype(np.int32)),
            pa.array(found.view(np.int64)),
            pa.array([around[i] for i in order], pa.list_(pa.int64())),
        ],
        fields=list(_STRUCT),
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds).astype(np.int32)), values)


def _fingerprinted(texts: DataFrame, short: list[int], outside: int, slots: bytes | None) -> DataFrame:
    """``texts`` (id, text) as id, n_words and the fingerprints found."""
    shared = None if slots is None else texts.sparkSession.sparkContext.broadcast(slots)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if shared is None else np.unpackbits(np.frombuffer(shared.value, np.uint8), bitorder="little").view(bool)
        for batch in slices(batches, "text"):
            words, bounds = word_hashes(batch.column("text"))
            found = _fingerprints(words, bounds, short, outside, table)
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(bounds)), found], ["id", "n_words", "found"])

    return texts.mapInArrow(find, f"id {texts.schema['id'].dataType.simpleString()}, n_words bigint, found {_FOUND}")


def _taken_slots(fingerprints: DataFrame) -> bytes:
    """Which slots the benchmark's fingerprints take, one bit each; at most ``FILTER_SLOTS`` bits reach the driver."""
    slot = F.pmod(F.col("fingerprint"), F.lit(FILTER_SLOTS)) + 1
    parts = (
        fingerprints.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    size = 4096  # bytes of one part
    out = bytearray(FILTER_SLOTS // 8)
    for row in parts:
        out[(row["part"] - 1) * size : row["part"] * size] = row["bits"]
    return bytes(out)


def _equal_run(a: Column, b: Column, places: range) -> Column:
    """How many of the two arrays' elements agree, from the first of ``places`` on."""
    out = F.lit(0)
    for i in reversed(places):
        out = F.when(a[i] == b[i], out + 1).otherwise(0)
    return out


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    A span [start, end) of word positions is hit where ``WINDOW`` consecutive
    words of an item occur, or all words of an item that has fewer; ``n_hit``
    counts the words inside spans, ``item_ids`` lists the items found. Words are
    runs of letters and digits with A-Z lower-cased. Null and empty texts have no
    words and hit nothing. Rows that share a document id share their hits; items
    without an id cause hits but aren't listed. Other columns are left out.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_id_column).alias("id"), F.col(item_text_column).alias("text"))
    sized = saved(_fingerprinted(items, list(range(1, WINDOW)), 1, None), "benchmark-fingerprints")
    short = sorted(r[0] for r in sized.where((F.col("n_words") > 0) & (F.col("n_words") < WINDOW)).select("n_words").distinct().collect())
    item_prints = (
        sized.select(F.col("id").alias("item"), F.explode("found").alias("f"))
        .select("item", "f.length", "f.fingerprint", F.col("f.words").alias("item_words"))
        .distinct()
    )
    found = saved(_fingerprinted(docs, short, 0, _taken_slots(item_prints)), "document-fingerprints")

    a, b = F.col("words"), F.col("item_words")
    before, after = _equal_run(a, b, range(_MARGIN - 1, -1, -1)), _equal_run(a, b, range(_MARGIN, _MARGIN + WINDOW))
    whole = F.col("length") < WINDOW
    hits = (
        found.select("id", F.explode("found").alias("f"))
        .select("id", "f.*")
        .join(item_prints, ["length", "fingerprint"])
        .withColumn("before", F.when(whole, 0).otherwise(before))
        .withColumn("after", F.when(whole, F.when(a == b, F.col("length")).otherwise(0)).otherwise(after))
        .where(F.when(whole, F.col("after") > 0).otherwise((F.col("after") >= RUN) & (F.col("before") + F.col("after") >= WINDOW)))
        .select("id", "item", F.struct((F.col("start") - F.col("before")).alias("start"), (F.col("start") + F.col("after")).alias("end")).alias("span"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("item").alias("item_ids"))
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    slim = found.select("id", "n_words")
    joined = slim.join(hits.withColumnRenamed("id", "hit_id"), F.col("id").eqNullSafe(F.col("hit_id")), "left")
    item_type = items.schema["id"].dataType.simpleString()
    return joined.select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
        F.coalesce("item_ids", F.expr(f"cast(array() as array<{item_type}>)")).alias("item_ids"),
    )
