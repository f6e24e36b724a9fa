"""Both language reports while the ingest keeps running.

``start`` begins or resumes an ingest and returns at once. Until ``stop`` is called, the
caller can ask for the reports at any time. Each call looks at the micro-batches finished
by then and reads the table once for both reports, so they always agree with each other.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from repopulse.plans import reports
from repopulse.streaming.ingest import compact, keyed_table, start_ingest


@dataclass
class LiveReports:
    """A running ingest with the table it fills."""

    spark: SparkSession
    query: StreamingQuery
    table_path: str
    snapshot_dir: str

    def _check(self) -> None:
        """Raise what the stream failed with, if it did."""
        error = self.query.exception()
        if error is not None:
            raise error

    def state(self) -> DataFrame:
        """The keyed table as of now. Reports made from one result see one state, whatever arrives meanwhile."""
        self._check()
        return keyed_table(self.spark, self.table_path, self.snapshot_dir)

    def reports(self, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
        """The ``k`` top languages and the languages of recent repositories; empty before any message is stored."""
        return reports.batch_reports(self.state(), as_of, days, k)

    def compact(self) -> None:
        """Fold what has arrived into a snapshot, so that reports needn't read the whole log. The stream goes on."""
        self._check()
        compact(self.spark, self.table_path, self.snapshot_dir)

    def catch_up(self) -> None:
        """Wait until all that the topic holds now is in the table."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """End the stream between two micro-batches or within one; a new ``start`` resumes from the checkpoint."""
        self.query.stop()
        self._check()


def start(spark: SparkSession, topic_path: str | None, work_dir: str, **ingest_options) -> LiveReports:
    """Start or resume a live ingest that keeps its table, snapshots and checkpoint under ``work_dir``.

    ``ingest_options`` are those of ``start_ingest``: ``source_format="kafka"`` with the
    broker, the topic and ``maxOffsetsPerTrigger`` in ``source_options``, or a folder as
    ``topic_path`` with ``maxFilesPerTrigger``.
    """
    work_dir = work_dir.rstrip("/")
    table = f"repositories_{hashlib.sha256(work_dir.encode()).hexdigest()[:16]}"  # the same after a restart
    options = {"namespace_location": f"{work_dir}/namespace", "table": table} | ingest_options
    table_path = f"{work_dir}/repositories"
    query = start_ingest(spark, topic_path, table_path, f"{work_dir}/checkpoint", available_now=False, **options)
    return LiveReports(spark, query, table_path, f"{work_dir}/snapshots")
