"""Column expressions shared by batch and streaming pipelines."""

from repopulse.functions.codec import (
    decode_value,
    encode_record,
    id_key,
    iso_utc_text,
    message_digest,
)
from repopulse.functions.dates import creation_date, date_cutoff, day_start, text_instant

__all__ = [
    "creation_date",
    "date_cutoff",
    "day_start",
    "decode_value",
    "encode_record",
    "id_key",
    "iso_utc_text",
    "message_digest",
    "text_instant",
]
