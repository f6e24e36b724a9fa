"""Record shaping: catalog objects to records, messages to records, acceptance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from repopulse.functions.codec import decode_value, encode_record, id_key, iso_utc_text, text_member
from repopulse.schema import RECORD_FIELDS, RECORD_SCHEMA, REJECTED_LANGUAGES


def format_records(catalog: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Catalog objects as message records: renamed fields, ISO-8601 text times.

    ``carry`` names extra columns kept in front of the record fields.
    """
    return catalog.select(
        *carry,
        F.col("id").cast("long").alias("id"),
        F.col("full_name").alias("name"),
        F.col("stargazers_count").alias("stars"),
        F.col("forks_count").alias("forks"),
        F.col("language"),
        iso_utc_text(F.col("created_at")).alias("created_at"),
        iso_utc_text(F.col("updated_at")).alias("updated_at"),
        F.col("html_url").alias("url"),
    )


def encode_messages(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Keyed messages of records: ``key`` is the id as text, ``value`` compact JSON.

    ``carry`` names extra columns kept in front of ``id``, ``key`` and ``value``.
    """
    return records.select(
        *carry,
        "id",
        id_key(F.col("id")).alias("key"),
        encode_record(*[F.col(c) for c in RECORD_FIELDS]).alias("value"),
    )


def decode_messages(topic: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode every message value into the eight record fields.

    ``keep`` names message columns carried along (partition and offset by
    default). Works on batch and streaming input.

    The record is produced by a generator (``inline`` over a one-element
    array), so each value is parsed once: Catalyst cannot push later filters
    beneath a generator's output, which would otherwise re-parse the JSON for
    every field a predicate reads. An unreadable value still yields its row,
    with every field NULL. A boolean, object or array in a text field is NULL.
    """
    text = F.col("value").cast("string").alias("_text")
    parsed = topic.select(*keep, text, F.inline(F.array(decode_value(F.col("value")))))
    fields = [
        text_member(f.name, F.col(f.name), F.col("_text")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in RECORD_SCHEMA.fields
    ]
    return parsed.select(*keep, *fields)


def is_accepted(language: Column = None, id_col: Column = None) -> Column:
    """True when a decoded record can be stored: it has an id and a known language.

    The language check is exact: only SQL NULL and the texts ``Unknown`` and
    ``null`` are rejected; ``unknown``, ``NULL`` and empty text pass.
    """
    language = F.col("language") if language is None else language
    id_col = F.col("id") if id_col is None else id_col
    return id_col.isNotNull() & language.isNotNull() & ~language.isin(*REJECTED_LANGUAGES)


def accepted(records: DataFrame) -> DataFrame:
    """Decoded records the keyed table accepts (filter applied before any upsert)."""
    return records.where(is_accepted())


def outcome() -> Column:
    """Ingest outcome of a decoded record: the first rejection reason, else ``accepted``."""
    all_null = F.coalesce(*[F.col(c).cast("string") for c in RECORD_FIELDS]).isNull()
    return (
        F.when(all_null, "unreadable")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("language").isNull(), "no_language")
        .when(F.col("language").isin(*REJECTED_LANGUAGES), "rejected_language")
        .otherwise("accepted")
    )


def readable() -> Column:
    """True when at least one of the eight decoded fields is not NULL."""
    return F.coalesce(*[F.col(c).cast("string") for c in RECORD_FIELDS]).isNotNull()
