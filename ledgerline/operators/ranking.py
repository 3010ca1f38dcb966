"""Top-k per key, as rows or as one descending list.

``row_number() <= k`` over a window partitioned by key lets Spark insert a
``WindowGroupLimit`` before the shuffle (for k up to
``spark.sql.optimizer.windowGroupLimitThreshold``): each map task keeps only
its own k best rows per key, so a key holding a third of all rows shuffles k
rows per task instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_rows(df: DataFrame, keys: Sequence[str] | str, value: str, k: int = 3,
               rank_name: str = "rank") -> DataFrame:
    """The ``k`` largest values per key as rows ``*keys, rank, value``.

    Values compare by their type (text in code point order). Duplicates take
    consecutive ranks; keys with fewer than ``k`` rows return all of them.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    ranked = df.select(*keys, value, F.row_number().over(order).alias(rank_name))
    return ranked.where(F.col(rank_name) <= k).select(*keys, F.col(rank_name).cast("int").alias(rank_name), value)


def top_k_array(df: DataFrame, keys: Sequence[str] | str, value: str, k: int = 3,
                name: str = "values") -> DataFrame:
    """The ``k`` largest values per key as one descending list (equals ``top_k_rows`` in rank order).

    Ranking first bounds what ``collect_list`` buffers to ``k`` values per key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    best = top_k_rows(df, keys, value, k)
    return best.groupBy(*keys).agg(F.sort_array(F.collect_list(value), asc=False).alias(name))


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the global order of ``order``.

    No single-partition window: rows are range-partitioned and sorted, each
    partition numbers its rows locally (one Arrow pass, no shuffle), the sorted
    and numbered table is checkpointed so both passes see the same partitions,
    and per-partition row counts (one row per partition, a size bounded by the
    partition count) give each partition's offset.
    """
    import pyarrow as pa
    from pyspark.sql.types import LongType, StructField, StructType

    from ledgerline.session import cut_lineage

    order = list(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    schema = StructType(staged.schema.fields + [StructField("_local", LongType(), False)])

    def number(batches):
        seen = 0
        for batch in batches:
            rows = batch.num_rows
            yield batch.append_column("_local", pa.array(range(seen, seen + rows), pa.int64()))
            seen += rows

    numbered = cut_lineage(staged.mapInArrow(number, schema))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))
