"""Cutting lineage: intermediate results as Parquet tables in the shared folder."""

from pyspark.sql import DataFrame

from repopulse.sources.workspace import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only the running
    step, and the planner knows the table's real size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
