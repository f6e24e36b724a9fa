"""Documents cut into prefix, middle and suffix, and put together with the middle last.

A model trained on such texts learns to fill gaps. Cuts lie between lines and are
drawn from the document's id, so a run can be repeated. Line and character counts
come from the summaries of the text's chunks; see ``chunks``.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.chunks import Summaries
from repopulse.llm.texts import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def _draws(seed: int, key: str) -> list[int]:
    """Four numbers of 32 bits for a document."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7, percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """One row per document: id, ``lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of these
    with the suffix in front (form ``spm``, else ``psm``). Other documents stay as they
    are (form ``plain``, without character counts), as do empty texts and those that
    hold one of the three marks, since they could not be told apart afterwards. A null
    text counts as empty. Any of the parts may be empty. Equal ids are cut by the same
    draws, a null id by those of an empty one. Other columns are left out.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("key"), F.col(text_column).alias("text"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summaries([PREFIX, SUFFIX, MIDDLE])
        for batch in slices(batches, "text"):
            rows = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                text = text or b""
                outline = summaries.of(text)
                first, second, drawn, order = _draws(seed, key)
                if not text or outline.marked or drawn % 100 >= percent:
                    rows.append((outline.lines, "plain", None, None, text))
                    continue
                cuts = sorted((first % (outline.lines + 1), second % (outline.lines + 1)))
                (a, prefix_chars), (b, chars) = map(outline.after_line, cuts)
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                if order % 100 < suffix_first_percent:
                    form, output = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
                else:
                    form, output = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
                rows.append((outline.lines, form, prefix_chars, chars - prefix_chars, b"".join(output)))
            lines, form, prefix_chars, middle_chars, output = zip(*rows)
            columns = [pa.array(lines, pa.int64()), pa.array(form), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64())]
            names = ["id", "lines", "form", "prefix_chars", "middle_chars", "output"]
            yield pa.record_batch([batch.column("id"), *columns, pa.array(output, pa.binary()).view(pa.string())], names)

    id_type = docs.schema["id"].dataType.simpleString()
    out = docs.mapInArrow(rearrange, f"id {id_type}, lines bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return out.withColumnRenamed("id", id_column)


def restored(form: Column, output: Column) -> Column:
    """The document's text, from its rearranged form."""
    parts = F.split(output, "<[PSM]>")  # nothing stands before the first mark
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
