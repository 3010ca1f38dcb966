"""Mixing sources to target weights in blocks of fixed length.

The words of each source are laid end to end and cut into blocks. The mix is a row of slots, dealt out
in shards: a shard gives each source its expected number of slots, rounded down, and draws the rest from
a multinomial distribution. The n-th slot of a source takes the n-th of its blocks in a pseudorandom
order; when all are taken, that order starts again, ``most_passes`` times at most.

All draws depend on a seed and on the rows alone, so a rerun gives the same mix.

Odd input: null and empty texts have no words and are never taken. Repeated rows are documents of their
own. A null source is a source, the last one. An empty table gives an empty mix. The columns of the input
travel inside ``row``, so none clashes with those made here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerline.session import cut_lineage, work_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 1024
MOST_PASSES = 3
#: The items of one source are laid out in so many lanes side by side.
LANES = 512


def lay_out(items: DataFrame, size: str = "size", order: str = "item") -> DataFrame:
    """``items`` with ``start``: the sum of ``size`` over the items of the same ``source`` that come before.

    Items go to lanes by a hash of ``order``, each lane is summed by itself, and a source's lanes follow
    each other. So a source that holds most of the items is spread over many tasks, and the order is
    pseudorandom. ``item`` decides between equals.
    """
    items = items.withColumn("lane", F.pmod(F.xxhash64("source", order), F.lit(LANES)))
    lanes = items.groupBy("source", "lane").agg(F.sum(size).alias("lane_size"))
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("source", "lane", F.coalesce(F.sum("lane_size").over(earlier), F.lit(0)).alias("lane_start"))
    before = Window.partitionBy("source", "lane").orderBy(F.xxhash64(order, "lane"), order, "item").rowsBetween(Window.unboundedPreceding, -1)
    items = items.withColumn("in_lane", F.coalesce(F.sum(size).over(before), F.lit(0)))
    return items.join(lanes, ["source", "lane"]).withColumn("start", F.col("lane_start") + F.col("in_lane")).drop("lane", "lane_start", "in_lane")


def plan_sources(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = MOST_PASSES) -> DataFrame:
    """One row for each ``source``: ``source_size``, ``target`` (words the mix should take), ``blocks`` and ``slots``.

    Sources in order of their names weigh ``weights`` in turn. Targets share all words by weight, but stop
    at ``most_passes`` times the source's size; what is above is shared again. Take the sources in the
    order in which they reach that limit, and share what the ones before leave: the highest level found
    is the one at which nothing is left over.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = most_passes * F.col("source_size")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onwards = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    sources = sources.withColumn("weight", weight).withColumn("level", left / F.sum("weight").over(onwards))
    target = F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight"))
    sources = sources.withColumn("target", target).withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
    slots = F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)
    return sources.select("source", "source_size", "target", "blocks", slots.alias("slots"))


def deal_slots(sources: DataFrame, seed: int = 0) -> DataFrame:
    """How many slots each ``shard`` of the mix gives each ``source``: ``count``, without zeros.

    What is collected and sent to the tasks is one row for each source.
    """
    spark = sources.sparkSession
    rows = sorted((r.source, r.slots) for r in sources.select("source", "slots").collect() if r.slots > 0)
    names, wanted = [name for name, _ in rows], np.array([slots for _, slots in rows])
    total = int(np.ceil(wanted.sum() - 1e-6))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                size = min(SHARD_SLOTS, total - shard * SHARD_SLOTS)
                expected = wanted * (size / wanted.sum())
                count = np.floor(expected).astype("int64")
                if (rest := size - count.sum()) > 0:
                    chance = expected - count
                    count += np.random.default_rng([seed, shard]).multinomial(rest, chance / chance.sum())
                yield pd.DataFrame({"shard": shard, "source": names, "count": count})[count > 0]

    return spark.range(-(-total // SHARD_SLOTS)).mapInPandas(deal, "shard long, source string, count long")


def mix(sized: DataFrame, sources: DataFrame, most_passes: int = MOST_PASSES, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: ``item``, ``first`` and ``last`` (words from and up to), and ``uses``.

    ``sized`` has ``item`` (unique), ``order`` (equal only for equal documents), ``source`` and ``size``. A row is what one block holds of one document.
    """
    start, end, block = F.col("start"), F.col("start") + F.col("size"), F.col("block")
    pieces = lay_out(sized.where("size > 0").select("item", "order", "source", "size"), order="order")
    pieces = pieces.withColumn("block", F.explode(F.sequence(F.floor(start / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))

    opened = pieces.where(block * BLOCK_WORDS >= start).select("source", block.alias("item"), F.lit(1).alias("size"))
    order = lay_out(opened).select("source", F.col("item").alias("block"), F.col("start").alias("place"))

    slots = lay_out(deal_slots(sources, seed).withColumnRenamed("shard", "item"), "count")
    slots = slots.select("source", F.explode(F.sequence(start, start + F.col("count") - 1)).alias("slot"))
    slots = slots.join(F.broadcast(sources.select("source", "blocks")), "source").where(F.col("slot") < most_passes * F.col("blocks"))
    uses = slots.groupBy("source", (F.col("slot") % F.col("blocks")).alias("place")).agg(F.count("*").alias("uses"))

    taken = pieces.join(order.join(uses, ["source", "place"]), ["source", "block"])
    first, last = F.greatest(start, block * BLOCK_WORDS) - start, F.least(end, (block + 1) * BLOCK_WORDS) - start
    return taken.select("item", first.alias("first"), last.alias("last"), "uses")


def number_documents(docs: DataFrame, source: str = "source", text: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, or all), ``item``, ``order``, ``source`` and ``size``.

    They are written once, so that the item numbers stay. ``order`` depends on the document's columns
    alone, so the mix doesn't depend on how the table is split into tasks. ``source`` becomes text that is never null and sorts like the original, null last.
    """
    row = F.struct(*(keep or docs.columns))
    size = F.coalesce(F.size(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("0"), F.col(source)), F.lit("1"))
    path = work_dir(docs.sparkSession, "mixing")
    docs.select(row.alias("row"), F.monotonically_increasing_id().alias("item"), F.xxhash64(*docs.columns).alias("order"), key.alias("source"), F.greatest(size, F.lit(0)).alias("size")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@F.pandas_udf(ArrayType(StringType()))
def _cut(texts: pd.Series, firsts: pd.Series) -> pd.Series:
    """Each text cut before the words of these numbers; its start and end go with the outer pieces."""
    def cut(text: str, words: np.ndarray) -> list[str]:
        starts = [m.start() for m in re.finditer(WORD, text)]
        at = [0 if w == 0 else starts[w] if w < len(starts) else len(text) for w in words]
        return [text[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]

    return pd.Series([cut(t, w) for t, w in zip(texts, firsts, strict=True)])


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mix as rows like those of ``docs``: one for each piece and use, with the piece as its text.

    ``n_chars``, if there is such a column, is counted anew. All pieces of a document, once each, make its
    text again.
    """
    numbered = number_documents(docs)
    sources = cut_lineage(plan_sources(numbered, weights))
    pieces = mix(numbered, sources, seed=seed)
    pieces = pieces.groupBy("item").agg(F.collect_list(F.struct("first", "last", "uses")).alias("pieces"))
    joined = numbered.select("row", "item").join(pieces, "item")
    cuts = F.flatten(F.transform("pieces", lambda p: F.array(p["first"], p["last"])))
    texts = F.filter(F.transform(_cut(F.col("row.text"), cuts), lambda t, i: F.when(i % 2 == 0, t)), lambda t: t.isNotNull())
    uses = F.explode(F.arrays_zip(texts.alias("text"), F.col("pieces.uses").alias("uses"))).alias("piece")
    out = joined.select("row", uses).withColumn("use", F.explode(F.sequence(F.lit(1).cast("long"), F.col("piece.uses"))))
    made = {"text": F.col("piece.text"), "n_chars": F.length("piece.text").cast("long")}
    return out.select(*(made.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    numbered = number_documents(docs, keep=("doc_id",))
    sources = cut_lineage(plan_sources(numbered))
    taken = mix(numbered, sources).groupBy("item").agg(F.sum((F.col("last") - F.col("first")) * F.col("uses")).alias("taken"))
    out = numbered.join(F.broadcast(sources), "source").join(taken, "item", "left")
    return out.select("row.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
