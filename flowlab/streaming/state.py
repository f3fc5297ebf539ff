"""Results of running stream aggregates, kept as a log of micro-batches.

Each batch is written to its own folder named by batch id, replacing what a
retried batch wrote before, so the log is idempotent.  A merge function turns
the rows of any batches into fewer rows that mean the same, and gives the
table's current state when applied to all of them.

After every so many batches the merged rows are saved as a version of their own
(see ``sources.model_store``), and readers start from there.  A reader never
opens more than the newest of these tables and the batches after it.  Older
folders are left in place; they are no longer read.
"""
from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.sources import model_store

BATCH_COL = "batch"
# Batches after which the log is merged into one table.
MERGE_AFTER = 100


def newest_by_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping, for each key, the row of its newest batch: for aggregates that emit changed keys."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("__row"),
                                         F.max(BATCH_COL).alias(BATCH_COL))
        return newest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values], BATCH_COL)
    return merge


def combined_by_key(*keys: str, **combine: Callable) -> Callable[[DataFrame], DataFrame]:
    """Merge by combining the rows of each key, such as ``o=F.sum``: for results that every batch adds to."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[f(c).alias(c) for c, f in combine.items()], F.max(BATCH_COL).alias(BATCH_COL))
    return merge


@dataclass(frozen=True)
class BatchLog:
    """A log of micro-batches under ``folder``; without ``merge_after`` its batches are never saved as one table."""

    folder: str
    merge: Callable[[DataFrame], DataFrame]
    merge_after: int | None = MERGE_AFTER

    @property
    def _merged_root(self) -> str:
        return f"{self.folder}-merged"

    def _parts(self, spark: SparkSession) -> tuple[str | None, list[int]]:
        """The newest merged table's version, named by the last batch in it, and the batches after that."""
        version = model_store.serving_version(spark, self._merged_root)
        last = int(version.split("-")[0]) if version else -1
        names = [n for n in model_store.file_names(spark, self.folder) if n.startswith(f"{BATCH_COL}=")]
        return version, sorted(b for b in (int(n.split("=")[1]) for n in names) if b > last)

    def _rows(self, spark: SparkSession, version: str | None, batches: list[int]) -> DataFrame:
        merged = spark.read.parquet(model_store.version_path(self._merged_root, version)) if version else None
        if merged is not None and not batches:
            return merged
        paths = [f"{self.folder}/{BATCH_COL}={b}" for b in batches] or [self.folder]
        later = (spark.read.option("basePath", self.folder).parquet(*paths)
                 .withColumn(BATCH_COL, F.col(BATCH_COL).cast("long")))
        return later if merged is None else merged.unionByName(later)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; made for ``foreachBatch``.

        The log is merged before a new batch is written, when all batches in it
        are complete and none of them can be retried any more.
        """
        spark = batch.sparkSession
        version, batches = self._parts(spark)
        batches = [b for b in batches if b < batch_id]
        if self.merge_after and len(batches) >= self.merge_after:
            merged = f"{batches[-1]:012d}-{model_store.new_version()}"
            self.merge(self._rows(spark, version, batches)).write.parquet(
                model_store.version_path(self._merged_root, merged))
            model_store.promote(spark, self._merged_root, merged)
        batch.write.mode("overwrite").parquet(f"{self.folder}/{BATCH_COL}={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current state of the table."""
        return self.merge(self._rows(spark, *self._parts(spark))).drop(BATCH_COL)
