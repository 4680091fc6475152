"""Helpers shared by the text and vector operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foyer.session import run_dir, shuffles_removed


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the step it was running. The step's shuffle files are
    removed, so a long job needs no more disk than its largest step.
    """
    path = run_dir(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
