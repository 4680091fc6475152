"""Numbering the rows of a table of any size in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foyer.session import saved

ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in so many bits


def numbered(df: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """Add ``position`` (from 0, in ``order``) and ``total`` (the number of rows), within each ``group`` if given.

    The rows are dealt out by ranges of the order and sorted there, so no task
    holds a whole group. Each range's first position comes from the row counts
    of the ranges before it. ``df`` should be a stored table, as it is read
    twice; rows that tie are numbered in any order. ``group`` must not be null.
    """
    groups = [group] if group else []
    by = [F.col(c) for c in groups] + order
    placed = saved(df.repartitionByRange(*by).sortWithinPartitions(*by)
                     .withColumn("position", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("range", F.shiftright("position", ROW_BITS))
    ranges = placed.groupBy(*groups, "range").agg(F.min("position").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(*groups, "range", F.sum("rows").over(whole).alias("total"),
                           (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, [*groups, "range"]).select(
        *df.columns, (F.col("position") + F.col("shift")).alias("position"), "total")
