"""JSON codec for repository records, as column expressions.

Encoding and decoding stay inside the JVM (``to_json`` / ``from_json``), so
they run in whole-stage code generation neighbourhoods and need no Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from repopulse.schema import RECORD_FIELDS, RECORD_SCHEMA


def iso_utc_text(ts: Column) -> Column:
    """Render a UTC wall-clock timestamp as ``yyyy-MM-ddTHH:mm:ss+00:00``.

    Fractions of a second are dropped. A timestamp without zone is formatted
    as written, independent of the session time zone.
    """
    text = F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)
    return F.concat(F.regexp_replace(text, " ", "T"), F.lit("+00:00"))


def encode_record(*fields: Column) -> Column:
    """Compact UTF-8 JSON bytes of a record; NULL members are written as ``null``.

    Members keep the order of ``fields``; non-ASCII text stays raw.
    """
    record = F.struct(*fields) if fields else F.struct(*[F.col(c) for c in RECORD_FIELDS])
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def id_key(id_col: Column) -> Column:
    """Message key: the repository id as ASCII decimal text."""
    return id_col.cast("string").cast("binary")


def decode_value(value: Column) -> Column:
    """Decode a message value into the eight-field record struct.

    The value must be valid UTF-8 holding a JSON object. Members are matched
    by exact, case-sensitive name; a missing, null or mistyped member is NULL,
    and other members are ignored. Text members take any value as its text; see
    ``text_member``. A NULL, empty, invalid UTF-8, truncated or non-object
    value yields NULL for every field.
    """
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), F.from_json(text, RECORD_SCHEMA))


def text_member(name: str, decoded: Column, text: Column) -> Column:
    """``decoded``, or NULL where member ``name`` of the JSON ``text`` is a boolean, object or array.

    Numbers stay as their text. Only where the decoded text looks like one of the
    other types is the JSON parsed again to learn which it is.
    """
    doubtful = decoded.isin("true", "false") | decoded.startswith("{") | decoded.startswith("[")
    member = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    return F.when(~doubtful | (F.schema_of_variant(member) == "STRING"), decoded)


def message_digest(key: Column, value: Column) -> Column:
    """SHA-256 digest identifying the exact bytes of a (key, value) pair.

    NULL and empty are kept apart by a marker byte in front of each part, and
    the key is length-prefixed so that no two pairs share an input string.
    """

    def part(c: Column) -> Column:
        return F.when(c.isNull(), F.lit(b"\x00").cast("binary")).otherwise(
            F.concat(F.lit(b"\x01").cast("binary"), F.lpad(F.length(c).cast("string"), 12, "0").cast("binary"), c)
        )

    return F.sha2(F.concat(part(key), part(value)), 256)
