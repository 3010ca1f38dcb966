"""A table upserted by key from micro-batches, safe under replays.

Each micro-batch is written to its own folder ``batch_id=<n>`` with overwrite,
so a batch that is replayed after a failure replaces its earlier write instead
of adding to it. Reading takes, per key, the row of the highest batch id: the
state after merging every batch in order. With an ``order`` column, the row of
its greatest value stands instead, whichever batch brought it. Null key values form their own key
(null matches only null), as ``GROUP BY`` treats them.

A long-running stream accumulates batch folders; ``compact`` writes the
current state as a base ``base/upto=<n>`` so later reads combine the newest
base with the batches after it only. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedMergeTable:
    """Upsert target for ``foreachBatch``: ``merge_batch`` per batch, ``read`` for the current table."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: str = "batch_id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = order
        self.columns: list[str] | None = None

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; rewriting the same batch id is idempotent."""
        self.columns = batch.columns
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def _newest_base(self) -> tuple[DataFrame | None, int]:
        try:
            bases = self.spark.read.parquet(f"{self.path}/base")
        except AnalysisException:
            return None, -1
        upto = bases.agg(F.max("upto")).first()[0]
        if upto is None:
            return None, -1
        return bases.where(F.col("upto") == upto).drop("upto"), upto

    def read(self) -> DataFrame:
        """Current rows: for every key, the values from the latest batch that wrote it."""
        base, upto = self._newest_base()
        written = self.spark.read.parquet(f"{self.path}/batch_id=*").withColumn(
            "batch_id", F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("long"))
        written = written.where(F.col("batch_id") > upto)
        columns = self.columns or [c for c in written.columns if c != "batch_id"]
        if base is not None:
            written = written.unionByName(base.withColumn("batch_id", F.lit(upto).cast("long")))
        values = [c for c in columns if c not in self.keys]
        latest = F.max_by(F.struct(*values), F.col(self.order)).alias("_row")
        return (written.groupBy(*self.keys).agg(latest)
                .select(*self.keys, *[F.col("_row").getField(c).alias(c) for c in values])
                .select(*columns))

    def compact(self) -> int:
        """Write the current state as a new base covering every batch written so far; return its batch id.

        Call it between micro-batches (for example every few hundred batch
        ids from the ``foreachBatch`` function, after the write): only the
        batch being processed can be replayed, and its id is above the base.
        """
        written = self.spark.read.parquet(f"{self.path}/batch_id=*").select(
            F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("long").alias("b"))
        upto = written.agg(F.max("b")).first()[0]
        self.read().write.mode("overwrite").parquet(f"{self.path}/base/upto={upto}")
        return upto
