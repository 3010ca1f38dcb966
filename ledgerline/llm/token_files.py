"""Counting tokens per document in flat token files, which hold ids and nothing else.

Documents in such a file end with a separator id. Files are cut into blocks; each task reads the byte ranges of
its blocks only, and finds their separators with one vectorised search. A document may run over several blocks: a running maximum over the blocks of a
file (one row each) tells every block where the last separator before it stands.

Odd input: an empty file has no documents, two separators in a row enclose an empty one, and what follows the
last separator is a document that isn't ``complete``. Ids cut off by the end of a file are an error. Files in a
store that only Spark can read come as whole rows, and must fit its limit for one (2 GB).
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
#: Blocks that a task reads, if there are enough for all tasks.
TASK_BLOCKS = 32


def open_store(file: str) -> tuple[fs.FileSystem, str]:
    """The store of a file as Spark names it, and the file's path there."""
    scheme, _, path = file.partition(":")
    return fs.FileSystem.from_uri(f"{scheme}://{quote(path.removeprefix('//'), safe='/:@')}")


def _readable(file: str) -> bool:
    try:
        open_store(file)
    except (pa.ArrowException, OSError):
        return False
    return True


def count_tokens(spark: SparkSession, folder: str, separator: int, id_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``document`` (its number in the file), ``start``, ``n_tokens`` and ``complete`` for the files of a folder."""
    width = np.dtype(id_type).itemsize
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    one = files.select("path").first()
    whole = one is not None and not _readable(one.path)
    n_blocks = F.ceil(F.col("length") / (width * block_tokens))
    cut = files.select(F.col("path").alias("file"), "length", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    if whole:
        cut = files.select(F.col("path").alias("file"), "length", F.lit(0).alias("block"), "content")
    else:
        total = files.agg(F.sum(n_blocks)).first()[0] or 1
        cut = cut.repartition(min(total, max(spark.sparkContext.defaultParallelism, total // TASK_BLOCKS)))

    def parts(file: str, length: int, block: int, content: bytes | None = None) -> Iterator[tuple[int, bytes]]:
        size = width * block_tokens
        if content is not None:
            yield from ((i, content[at : at + size]) for i, at in enumerate(range(0, length, size)))
            return
        store, path = open_store(file)
        with store.open_input_file(path) as source:
            yield block, source.read_at(min(size, length - block * size), block * size)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for block, part in parts(*row):
                    at = block * block_tokens
                    ends = at + np.flatnonzero(np.frombuffer(part, id_type) == separator)
                    yield pd.DataFrame({"file": [row.file], "block": [block], "tokens": [row.length // width], "ends": [ends], "last": (at + block_tokens) * width >= row.length})

    blocks = cut.mapInPandas(search, "file string, block long, tokens long, ends array<long>, last boolean")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1))
    numbered = blocks.withColumns({"before": before, "first": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0))})
    # The end of the file ends a document too, if tokens follow the last separator.
    rest = F.col("last") & (F.coalesce(F.array_max("ends"), F.col("before")) < F.col("tokens") - 1)
    numbered = numbered.withColumn("all_ends", F.when(rest, F.array_append("ends", F.col("tokens"))).otherwise(F.col("ends")))
    starts = F.concat(F.array("before"), "ends")
    found = numbered.select("file", "tokens", "first", F.posexplode(F.arrays_zip(F.col("all_ends").alias("end"), starts.alias("start"))).alias("i", "d")).where("d.end is not null")
    start = F.col("d.start") + 1
    return found.select("file", (F.col("first") + F.col("i")).alias("document"), start.alias("start"), (F.col("d.end") - start).alias("n_tokens"), (F.col("d.end") < F.col("tokens")).alias("complete"))
