"""Removing copies: redelivered records, retried index writes, rewritten files."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key; rows sharing a key are whole copies, so any one is kept."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def duplicate_report(df: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """Keys that occur in two or more rows, with the number of copies.

    ``carry`` columns are equal across copies and are reported once.
    """
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in carry])
            .filter(F.col("copies") >= 2))


def dedupe_documents(df: DataFrame, id_col: str) -> DataFrame:
    """One document per distinct content: the smallest id of each group of copies.

    Documents that differ only in their id are copies; nulls compare equal.
    """
    content = [c for c in df.columns if c != id_col]
    return df.groupBy(*content).agg(F.min(id_col).alias(id_col)).select(id_col, *content)


def redundant_documents(df: DataFrame, id_col: str) -> DataFrame:
    """Ids of the copies that a dedupe removes (all but the smallest id of each group)."""
    content = [c for c in df.columns if c != id_col]
    kept = dedupe_documents(df, id_col).select(id_col)
    return df.select(id_col, *content).join(kept, id_col, "left_anti").select(id_col)


def merge_new_by_key(existing: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Rows of ``delivery`` whose key is not yet in ``existing`` (one per key).

    Appending the result to the table is an insert-only merge: redelivered
    keys never add rows, and existing rows are left as they are.
    """
    fresh = delivery.dropDuplicates([key])
    return fresh.join(existing.select(key), key, "left_anti")


def latest_versions(df: DataFrame, path_col: str, version_col: str) -> DataFrame:
    """Rows of the newest version of each path; older versions are dropped whole."""
    newest = df.groupBy(path_col).agg(F.max(version_col).alias(version_col))
    return df.join(newest, [path_col, version_col], "left_semi")
