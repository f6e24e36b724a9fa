"""Readers for the repository tables, the message log and catalog dumps.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Readers declare their schema and select only the columns a job needs, so
Catalyst prunes the scan and pushes filters into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.schema import CATALOG_FIELDS, CATALOG_SCHEMA, TOPIC_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` inside a table folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table of a table folder."""
    return spark.read.parquet(table_path(source_dir, name))


def catalog_scan(catalog: DataFrame) -> DataFrame:
    """The eight catalog attributes the producer uses, exactly as stored."""
    return catalog.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalog objects from line-delimited JSON dumps, with a declared schema.

    Members other than the eight catalog attributes are ignored; missing or
    mistyped ones are NULL. Times are ISO-8601 UTC text (``Z``, ``+00:00`` or
    no offset, optional fraction) and become TIMESTAMP_NTZ wall-clock values.
    """
    as_text = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType)
            for f in CATALOG_SCHEMA.fields
        ]
    )
    raw = spark.read.schema(as_text).option("mode", "PERMISSIVE").json(path)

    def utc_wall_clock(c: str):
        return F.regexp_replace(F.col(c), r"(Z|[+-]00:?00)$", "").try_cast("timestamp_ntz")

    return raw.select(
        *[utc_wall_clock(c).alias(c) if c in ("created_at", "updated_at") else F.col(c) for c in CATALOG_FIELDS]
    )


def read_topic(spark: SparkSession, path: str | None, fmt: str = "parquet", **options) -> DataFrame:
    """Batch read of a message log.

    ``fmt="parquet"`` reads a folder or file with message-log columns;
    ``fmt="kafka"`` reads a Kafka topic (pass ``kafka.bootstrap.servers`` and
    ``subscribe`` as options; ``startingOffsets`` defaults to earliest).
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return _as_topic_columns(spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(TOPIC_SCHEMA).options(**options).format(fmt).load(path)


def read_topic_stream(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    glob: str | None = None,
    **options,
) -> DataFrame:
    """Streaming read of a message log from its earliest message.

    File topics are folders; ``glob`` restricts which files of the folder
    belong to the topic. Rate limits pass through ``options``
    (``maxFilesPerTrigger`` for files, ``maxOffsetsPerTrigger`` for Kafka;
    Kafka's ``minPartitions`` splits offset ranges across tasks).
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return _as_topic_columns(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def _as_topic_columns(kafka: DataFrame) -> DataFrame:
    """Kafka source rows in the message-log layout; the timestamp becomes UTC wall-clock time."""
    utc = F.to_utc_timestamp(F.col("timestamp"), F.current_timezone())
    return kafka.select(
        *[
            (utc.cast("timestamp_ntz") if f.name == "timestamp" else F.col(f.name)).alias(f.name)
            for f in TOPIC_SCHEMA.fields
        ]
    )
