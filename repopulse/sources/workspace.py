"""Where jobs put what they write when the caller names no output folder.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder, so reruns and
retries never overwrite each other's results.
"""

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises if the session names none: a machine-local temporary folder is not
    visible to other executors, so no default is guessed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no output folder: pass one explicitly or set spark.checkpoint.dir to a folder all executors share"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the session's checkpoint folder."""
    return f"{work_root(spark)}/repopulse/{label}-{uuid.uuid4().hex}"
