"""Schemas of the repository record, the catalog and the message log.

The record schema is declared once here and used by the encoder, the decoder,
the keyed table and every report.
"""

from pyspark.sql import types as T

# The eight fields of a repository record, in message order.
RECORD_FIELDS = ["id", "name", "stars", "forks", "language", "created_at", "updated_at", "url"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("forks", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# The catalog attributes the producer uses, in catalog order.
CATALOG_FIELDS = [
    "id",
    "full_name",
    "stargazers_count",
    "forks_count",
    "language",
    "created_at",
    "updated_at",
    "html_url",
]

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("stargazers_count", T.IntegerType()),
        T.StructField("forks_count", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("html_url", T.StringType()),
    ]
)

# Catalog snapshot rows: the day the catalog was read, then the catalog attributes.
SNAPSHOT_FIELDS = ["snapshot_date"] + CATALOG_FIELDS

# Columns of a message-log source (the layout Spark's Kafka source produces).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_FIELDS = [f.name for f in TOPIC_SCHEMA.fields]

# Arrival order of a message: offset first, then partition. The last message
# of an id in this order wins the upsert.
ARRIVAL_ORDER = ["offset", "partition"]

# Language values the ingest rejects, compared exactly (case and spaces matter).
REJECTED_LANGUAGES = ["Unknown", "null"]

# Ingest outcomes, in the order the checks apply.
OUTCOMES = ["unreadable", "no_id", "no_language", "rejected_language", "accepted"]

# Default topic name for published observations.
DEFAULT_TOPIC = "repo.observations.v1"
