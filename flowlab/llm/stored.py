"""Intermediate tables, and joins that only need a few rows of a large table."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.session import work_path

# Up to so many ids a filter is sent to every executor (some 100 MB there); beyond, both sides are shuffled.
BROADCAST_IDS = 2_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    What follows then starts from the files, so a lost executor costs no more
    than the tasks it was running.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def rows_with(df: DataFrame, ids: DataFrame, column: str, absent: bool = False) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in ``ids``, a stored table of distinct values, or doesn't."""
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return df.join(wanted, column, "left_anti" if absent else "left_semi")


def looked_up(df: DataFrame, details: DataFrame, column: str | list[str]) -> DataFrame:
    """All rows of ``df`` with the columns that ``details``, a stored table, has for some of them."""
    return df.join(F.broadcast(details) if details.count() <= BROADCAST_IDS else details, column, "left")


def task_for_each(df: DataFrame) -> DataFrame:
    """A stored table whose rows are few but stand for much work, such as names of files, with a task for each row.

    Spark sizes tasks by bytes and would put all such rows into one.
    """
    return df.repartition(max(df.count(), 1))
