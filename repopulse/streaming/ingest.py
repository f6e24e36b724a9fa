"""Streaming ingest of the topic into the keyed repository table.

The default store is a Parquet *append log* of accepted messages (with their
partition and offset) registered as a catalog table. Spark's file sink with
a checkpoint appends each message exactly once; the keyed view of the table
(one row per id, last arrival wins) is the log read through
``latest_per_key``. A store with a primary key (for example Cassandra) gets
each micro-batch reduced to its last accepted message per id, so the store's
upsert sees one write per key and batch.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.operators.latest import latest_per_key
from repopulse.operators.records import accepted, decode_messages
from repopulse.plans.ingest import DECODED_MESSAGES_CTE, REBUILT_STATE_SQL
from repopulse.schema import ARRIVAL_ORDER, RECORD_FIELDS, TOPIC_SCHEMA
from repopulse.sources.sinks import print_rows
from repopulse.sources.tables import read_topic_stream

LOG_COLUMNS_DDL = (
    "`partition` INT, `offset` BIGINT, id BIGINT, name STRING, stars INT, forks INT, language STRING, "
    "created_at STRING, updated_at STRING, url STRING"
)
LOG_COLUMNS = ["partition", "offset", *RECORD_FIELDS]
# The stored log also carries the time of the micro-batch that wrote each row.
STORED_LOG_DDL = LOG_COLUMNS_DDL + ", ingested_at TIMESTAMP"
#: How far the clock of a restarted stream may lag behind that of the run before: an hour, in microseconds.
CLOCK_SLACK = 3_600_000_000


def accepted_stream(topic: DataFrame) -> DataFrame:
    """Decoded, accepted messages with partition and offset (batch or stream)."""
    return accepted(decode_messages(topic)).select(*LOG_COLUMNS)


def ensure_keyed_table(spark: SparkSession, namespace: str, table: str, location: str, namespace_location: str) -> str:
    """Create the namespace and the append-log table if absent; returns the table name.

    Both statements are idempotent. If the table already exists at another
    location the call fails instead of writing elsewhere.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{namespace_location}'")
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({STORED_LOG_DDL}) USING parquet LOCATION '{location}'")
    stored = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0] == "Location"]
    if stored and stored[0][1].rstrip("/").replace("file:", "") != location.rstrip("/").replace("file:", ""):
        raise ValueError(f"table {name} already exists at {stored[0][1]}, not at {location}")
    return name


def start_ingest(
    spark: SparkSession,
    topic_path: str | None,
    table_path: str,
    checkpoint: str,
    namespace: str = "repo_streams",
    table: str = "repositories_log",
    namespace_location: str | None = None,
    glob: str | None = None,
    source_format: str = "parquet",
    source_options: dict | None = None,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream: topic -> decode -> accept -> keyed table.

    With the default Parquet sink the table is the append log at
    ``table_path``, created through the catalog first. With another
    ``sink_format`` (a keyed store), every micro-batch is reduced to one row
    per id before it is written with ``sink_options``.
    """
    topic = read_topic_stream(spark, topic_path, source_format, glob, **(source_options or {}))
    stream = accepted_stream(topic)
    if sink_format == "parquet":
        # current_timestamp() is fixed per micro-batch: the batch's time.
        stream = stream.withColumn("ingested_at", F.current_timestamp())
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    if sink_format == "parquet":
        name = ensure_keyed_table(
            spark, namespace, table, table_path, namespace_location or f"{table_path.rstrip('/')}.namespace"
        )
        return writer.toTable(name)
    opts = dict(sink_options or {})

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, "id", ARRIVAL_ORDER, RECORD_FIELDS[1:]).select(*RECORD_FIELDS)
        latest.write.format(sink_format).options(**opts).mode("append").save()

    return writer.foreachBatch(upsert_batch).start()


def run_ingest(spark: SparkSession, topic_path: str, table_path: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Run the ingest over everything the topic holds now and wait for it to finish."""
    query = start_ingest(spark, topic_path, table_path, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The append log of accepted messages, one row per stored message."""
    return _stored_log(spark, table_path).select(*LOG_COLUMNS)


def _stored_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The log's finished micro-batches; empty before the stream has made the table."""
    try:
        return spark.read.schema(STORED_LOG_DDL).parquet(table_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], STORED_LOG_DDL)
        raise


def _latest_snapshot(spark: SparkSession, snapshot_dir: str | None) -> tuple[str, int] | None:
    """Folder of the newest snapshot, and the time of the last micro-batch in it (microseconds since 1970)."""
    if snapshot_dir is None:
        return None
    try:
        runs = spark.read.schema("run STRING, covered BIGINT").parquet(f"{snapshot_dir.rstrip('/')}/runs")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    newest = runs.orderBy(F.desc("covered"), "run").first()
    return newest and (f"{snapshot_dir.rstrip('/')}/rows/run={newest['run']}", newest["covered"])


def _folded(spark: SparkSession, log: DataFrame, snapshot: tuple[str, int] | None) -> DataFrame:
    """Rows that hold every id's last message: a snapshot and the log since then, or the whole log.

    The log is read from ``CLOCK_SLACK`` before the snapshot's last micro-batch on. Rows that both
    hold do no harm, since the upsert takes the same one either way.
    """
    if snapshot is None:
        return log.select(*LOG_COLUMNS)
    folder, covered = snapshot
    since = log.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(covered - CLOCK_SLACK)))
    return spark.read.schema(LOG_COLUMNS_DDL).parquet(folder).unionByName(since.select(*LOG_COLUMNS))


def keyed_table(spark: SparkSession, table_path: str, snapshot_dir: str | None = None) -> DataFrame:
    """The keyed table: one row per id, holding its last accepted message.

    Without a snapshot folder the whole log goes through the upsert. With one, the
    newest compacted snapshot is combined with the log since then. The result shows the
    micro-batches finished by now, and stays at that state while a stream writes on.
    """
    rows = _folded(spark, _stored_log(spark, table_path), _latest_snapshot(spark, snapshot_dir))
    return latest_per_key(rows, "id", ARRIVAL_ORDER, RECORD_FIELDS[1:]).select(*RECORD_FIELDS)


def compact(spark: SparkSession, table_path: str, snapshot_dir: str) -> str | None:
    """Fold the log into a new keyed snapshot; returns its folder (the last one's if nothing is new, None for an empty log).

    The snapshot holds one row per id with its partition and offset, so other log rows
    still compete with it in arrival order. It counts once its line in ``runs`` is
    written, which comes last. Nothing is overwritten, and earlier snapshots stay for
    their readers.
    """
    log, latest = _stored_log(spark, table_path), _latest_snapshot(spark, snapshot_dir)
    newest = log.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    if newest is None or latest and newest <= latest[1]:
        return latest and latest[0]
    run = uuid.uuid4().hex
    path = f"{snapshot_dir.rstrip('/')}/rows/run={run}"
    folded = latest_per_key(_folded(spark, log, latest), "id", ARRIVAL_ORDER, ["partition", "offset", *RECORD_FIELDS[1:]])
    folded.select(*LOG_COLUMNS).write.parquet(path)
    line = spark.range(1).select(F.lit(run).alias("run"), F.lit(newest).alias("covered"))
    line.coalesce(1).write.mode("append").parquet(f"{snapshot_dir.rstrip('/')}/runs")
    return path


def start_console(
    spark: SparkSession, topic_path: str | None, out_path: str, glob: str | None = None, source_format: str = "parquet",
    source_options: dict | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Print every decoded, accepted record of the topic as it arrives.

    Each micro-batch is kept in a folder of its own under ``out_path`` and
    printed from there by the tasks that read it. Without a checkpoint, a new
    start prints the topic from its beginning.
    """
    topic = read_topic_stream(spark, topic_path, source_format, glob, **(source_options or {}))

    def show(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_path}/batch={batch_id}"
        batch.write.parquet(path)
        print_rows(batch.sparkSession.read.parquet(path))

    writer = accepted_stream(topic).select(*RECORD_FIELDS).writeStream.outputMode("append").foreachBatch(show)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_console(spark: SparkSession, topic_path: str, out_path: str, **kwargs) -> DataFrame:
    """Print what the topic holds now and return the printed records."""
    query = start_console(spark, topic_path, out_path, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = accepted_stream(spark.createDataFrame([], TOPIC_SCHEMA)).select(*RECORD_FIELDS).schema
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out_path)


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

# The keyed table after ingesting the whole topic.
INGESTED_STATE_SQL = REBUILT_STATE_SQL

# What the console stream prints over the whole topic.
ACCEPTED_RECORDS_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT id, name, stars, forks, language, created_at, updated_at, url FROM accepted"""
