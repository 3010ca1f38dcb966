"""Connected components of a graph given by its links, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its lowest node, for every node in ``links`` (``a``, ``b``, both long).

    Alternates two steps until nothing changes: every node hands its lowest neighbour to its higher
    neighbours, then to its lower ones. Both keep the components and halve the distances. A node with very
    many neighbours costs one row for each of them and round, never one task.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = _stored(links), None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("lowest")).select("high", F.least("high", "lowest").alias("lowest"))
        large = both.where("low > high").join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        large = large.unionByName(lowest.where("lowest < high").select("high", F.col("lowest").alias("low"))).distinct()

        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "high").where("low != lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = _stored(small.unionByName(lowest.select("high", F.col("lowest").alias("low"))).distinct())

        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
