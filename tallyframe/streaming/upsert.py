"""A keyed result table kept current by a streaming aggregation.

Each micro-batch of an ``update``-mode aggregation carries the new values of the keys it changed.
``UpsertLog.write_batch`` stores them under the batch id, overwriting only that batch's partition,
so a batch that is replayed after a failure or a restart replaces its own earlier output instead of
adding to it. Together with the query's checkpoint (source offsets and aggregation state), every
input row counts exactly once.

Every few batches, the newest value of every key is written as a snapshot. ``UpsertLog.current`` reads
the last complete snapshot and the batches after it, so its work does not grow with the age of the
stream. Batches and snapshots before the last one are not read any more and may be archived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.fs import folder_names, is_complete

BATCH = "batch_id"


class UpsertLog:
    def __init__(self, path: str, key: Sequence[str], snapshot_every: int = 10):
        self.batches = f"{path.rstrip('/')}/batches"
        self.snapshots = f"{path.rstrip('/')}/snapshots"
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.batches))
        snapshot = f"{self.snapshots}/{batch_id}"
        if (batch_id + 1) % self.snapshot_every == 0 and not is_complete(batch.sparkSession, snapshot):
            columns = [c for c in batch.columns if c not in self.key]
            self._newest(batch.sparkSession, columns).write.mode("overwrite").parquet(snapshot)

    def _newest(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Newest value of every key and its batch, chosen by a partial aggregation (no window, no sort)."""
        rows = spark.read.parquet(self.batches)
        done = [int(n) for n in folder_names(spark, self.snapshots) if is_complete(spark, f"{self.snapshots}/{n}")]
        if done:
            rows = rows.where(F.col(BATCH) > max(done)).unionByName(spark.read.parquet(f"{self.snapshots}/{max(done)}"))
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*columns), F.col(BATCH)).alias("__v"),
                                             F.max(BATCH).cast("bigint").alias(BATCH))
        return latest.select(*self.key, *[F.col("__v").getField(c).alias(c) for c in columns], BATCH)

    def current(self, spark: SparkSession, columns: Sequence[str] | None = None) -> DataFrame:
        """Newest value of every key, in the given columns or else in all of them."""
        if columns is None:
            columns = [c for c in spark.read.parquet(self.batches).columns if c not in (*self.key, BATCH)]
        return self._newest(spark, columns).drop(BATCH)
