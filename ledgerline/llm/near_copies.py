"""Joining similar texts: pairs whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Texts with the same shingles are one *kind*. Each kind gets a sketch of min-hashes.
2. Chosen paths find candidates. In every run all kinds start in one bucket; a bucket is split by the
   values of one or two randomly chosen min-hashes, so that similar kinds tend to stay together. Small
   buckets are compared sketch by sketch; large ones are split again. After the last split, what is
   still large is compared block by block. Independent runs repeat this until the target recall.
3. Candidates form groups. Within each group all shingle sets are compared exactly, again block by
   block, so no task holds more than two blocks and no pair is written out: a block gives each kind its
   number of links and the kinds linked to it as a star.

Odd input: texts of one to four words have one shingle, their words; null and empty texts have none, are
similar to nothing and stand alone. Repeated rows are copies of each other. An empty table gives an empty
result. The columns of the input travel inside ``row``. Kinds are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.session import work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.999
#: Min-hashes in a sketch, and how far an estimate from it may fall below the similarity (3.6 standard deviations).
SKETCH = 64
MARGIN = 0.18
SPLITS = 3
#: Kinds that are compared with each other in one go.
BUCKET = 256

_BASE = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed pseudorandom permutation of the 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _numbers(n: int, seed: int) -> np.ndarray:
    return scramble(np.arange(1, n + 1, dtype=np.uint64) * _BASE + np.uint64(seed))


_FLIP, _FACTOR = _numbers(SKETCH, 1), _numbers(SKETCH, 2) | np.uint64(1)
_PLACE = _numbers(SHINGLE_WORDS, 3) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of hashes of all runs of five words."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=True)
    size = min(SHINGLE_WORDS, len(hashed))
    runs = sum(scramble(hashed[i : len(hashed) - size + i + 1]) * _PLACE[i] for i in range(size))
    return np.unique(scramble(runs))


def sketch(hashes: np.ndarray) -> bytes:
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, ((hashes[at : at + 4096, None] ^ _FLIP) * _FACTOR).min(axis=0))
    return (scramble(least) >> np.uint64(48)).astype("<u2").tobytes()


def kind_of(hashes: np.ndarray) -> int:
    size = np.array([len(hashes)], np.uint64)
    return int(scramble(hashes.sum(keepdims=True) + size * _BASE).view(np.int64)[0])


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches, cut anew so that no group of equal ``key`` is split."""
    kept = None
    for batch in batches:
        batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        if not len(batch):
            continue
        cut = int(np.searchsorted(batch[key].to_numpy(), batch[key].iloc[-1]))
        kept = batch.iloc[cut:]
        if cut:
            yield batch.iloc[:cut]
    if kept is not None and len(kept):
        yield kept


def lowest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the lowest node that the links connect it with."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def fingerprint(docs: DataFrame, text: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, or all), ``item`` (a unique number), ``kind`` and ``sketch``, written once.

    Texts without words have neither kind nor sketch.
    """

    @F.pandas_udf("struct<kind long, sketch binary>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sets = map(shingles, texts)
        rows = [(kind_of(s), sketch(s)) if len(s) else (None, None) for s in sets]
        return pd.DataFrame({"kind": pd.array([r[0] for r in rows], "Int64"), "sketch": [r[1] for r in rows]})

    path = work_dir(docs.sparkSession, "near-copies")
    row = F.struct(*(keep or docs.columns)).alias("row")
    described = docs.select(row, F.monotonically_increasing_id().alias("item"), describe(text).alias("is"))
    described.select("row", "item", "is.*").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def runs_for(recall: float, similarity: float = SIMILARITY, splits: int = SPLITS) -> int:
    """Runs after which a pair of this similarity has met in a last bucket with probability ``recall``.

    A split keeps the pair together with one chosen min-hash, or in a quarter of cases with either of two.
    """
    together = (0.75 * similarity + 0.25 * (1 - (1 - similarity) ** 2)) ** splits
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row in the one or two buckets below its own; the choice depends on the bucket alone."""
    for batch in batches:
        if not len(batch):
            continue
        path = batch["path"].to_numpy().view(np.uint64)
        values = np.frombuffer(b"".join(batch["sketch"]), "<u2").reshape(-1, SKETCH)
        dice = scramble(path ^ _BASE)
        first = dice % np.uint64(SKETCH)
        second = (first + np.uint64(1) + (dice >> np.uint64(20)) % np.uint64(SKETCH - 1)) % np.uint64(SKETCH)
        for chosen, rows in ((first, np.arange(len(path))), (second, np.flatnonzero((dice >> np.uint64(40)) % np.uint64(4) == 0))):
            chosen = chosen[rows]
            value = values[rows, chosen.astype(int)].astype(np.uint64)
            below = scramble(path[rows] * _BASE + (chosen << np.uint64(16)) + value + np.uint64(1))
            yield batch.iloc[rows].assign(path=below.view(np.int64))


def _compare_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between kinds of one bucket whose sketches are similar enough, as stars."""
    for batch in whole_groups(batches, "path"):
        path, kind = batch["path"].to_numpy(), batch["kind"].to_numpy()
        values = np.frombuffer(b"".join(batch["sketch"]), "<u2").reshape(-1, SKETCH)
        after = np.searchsorted(path, path, side="right") - np.arange(len(path)) - 1
        ends, lefts, rights = np.cumsum(after), [], []
        for a in range(0, int(ends[-1]), 200_000):
            pair = np.arange(a, min(a + 200_000, ends[-1]))
            left = np.searchsorted(ends, pair, side="right")
            right = left + 1 + pair - (ends[left] - after[left])
            near = (values[left] == values[right]).mean(axis=1) >= SIMILARITY - MARGIN
            lefts.append(left[near])
            rights.append(right[near])
        if lefts:
            low = lowest_linked(len(path), np.concatenate(lefts), np.concatenate(rights))
            linked = low != np.arange(len(path))
            yield pd.DataFrame({"a": kind[linked], "b": kind[low[linked]]})


def in_blocks(rows: DataFrame, key: str, size: str, block: int) -> DataFrame:
    """Rows of groups that may be large, each once for every pair of blocks that its own block is part of.

    ``key`` becomes that of the pair; ``block`` tells the two blocks apart and ``alone`` whether both are one.
    """
    blocks = F.ceil(F.col(size) / block)
    own = F.pmod(F.xxhash64("kind"), blocks)
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pair = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    return rows.withColumns({key: pair, "block": F.col("own").cast("long"), "alone": F.col("own") == F.col("other")}).drop("own", "other")


def _stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "near-copies")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def candidates(kinds: DataFrame, recall: float = TARGET_RECALL) -> DataFrame:
    """Links ``a``, ``b`` that connect all kinds (``kind``, ``sketch``) that may be similar."""
    runs = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_for(recall)).cast("long")))
    whole, links = kinds.select(runs.alias("path"), "kind", "sketch"), []
    for level in range(SPLITS):
        rows = _stored(whole.mapInPandas(_split, "path long, kind long, sketch binary").select("path", "kind"))
        sizes = rows.groupBy("path").count().where("count > 1")
        rows = _stored(rows.join(sizes, "path").join(kinds, "kind"))
        small, whole = rows.where(F.col("count") <= BUCKET), rows.where(F.col("count") > BUCKET)
        if level == SPLITS - 1:
            small = small.unionByName(in_blocks(whole, "path", "count", BUCKET).select(small.columns))
        small = small.select("path", "kind", "sketch").repartition("path").sortWithinPartitions("path")
        links.append(small.mapInPandas(_compare_sketches, "a long, b long"))
        whole = whole.select("path", "kind", "sketch")
    return reduce(DataFrame.unionByName, links).distinct()


def _compare_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each kind of a pair of blocks: the documents whose sets are similar enough, and the lowest kind linked."""
    for batch in whole_groups(batches, "pair"):
        for _, group in batch.groupby("pair", sort=False):
            sets = [np.frombuffer(s, "<u8") for s in group["hashes"]]
            sizes = np.array([len(s) for s in sets])
            _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = np.cumsum(uses > 1) - 1
            row, column, kept = np.repeat(np.arange(len(sets)), sizes), column, (uses > 1)[column]
            row, column = row[kept], shared[column[kept]]
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                part = slice(*np.searchsorted(column, (at, at + 4096)))
                has = np.zeros((len(sets), 4096), np.float32)
                has[row[part], column[part] - at] = 1
                common += has @ has.T
            linked = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3
            np.fill_diagonal(linked, False)
            if not group["alone"].iloc[0]:
                block = group["block"].to_numpy()
                linked &= block[:, None] != block
            kind, low = group["kind"].to_numpy(), lowest_linked(len(sets), *np.nonzero(linked))
            yield pd.DataFrame({"kind": kind, "links": linked @ group["copies"].to_numpy(), "lowest": kind[low]})


def _bitmap(numbers: DataFrame, name: str) -> np.ndarray:
    """A bitmap of fixed size, 2 MB, in which each number sets the bit that its last 24 bits name."""
    bit = F.pmod(F.col(name), F.lit(1 << 24))
    words = numbers.groupBy(F.floor(bit / 32).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits")).toPandas()
    bitmap = np.zeros(1 << 19, np.uint32)
    bitmap[words["word"].to_numpy(int)] = words["bits"].to_numpy("int64").astype(np.uint32)
    return bitmap


def _shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``kind`` and ``hashes`` (its shingles) for the kinds in ``wanted``, taken from ``texts`` again.

    A bitmap keeps most other texts from being sent between tasks.
    """
    shipped = texts.sparkSession.sparkContext.broadcast(_bitmap(wanted, "kind"))

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, seen = shipped.value, set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingles(text)
                if len(hashes) and (kind := kind_of(hashes)) not in seen and bits[(at := kind % (1 << 24)) // 32] >> np.uint32(at % 32) & 1:
                    seen.add(kind)
                    rows.append((kind, hashes.astype("<u8").tobytes()))
            yield pd.DataFrame(rows, columns=["kind", "hashes"]).astype({"kind": "int64"})

    return texts.mapInPandas(take, "kind long, hashes binary").join(wanted, "kind").dropDuplicates(["kind"])


def similar_kinds(described: DataFrame, texts: DataFrame, recall: float = TARGET_RECALL) -> tuple[DataFrame, DataFrame]:
    """``kind``, ``links`` (documents of other kinds that are similar), and all links as stars ``a``, ``b``.

    ``described`` is what ``fingerprint`` returns, ``texts`` has the same documents' ``text``.
    """
    kinds = _stored(described.where("kind is not null").groupBy("kind").agg(F.min("sketch").alias("sketch"), F.count("*").alias("copies")))
    groups = components(candidates(kinds.select("kind", "sketch"), recall))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    wanted = groups.join(sizes, "component").withColumnRenamed("node", "kind").join(kinds.select("kind", "copies"), "kind")
    wanted = _stored(wanted.withColumnRenamed("component", "pair"))

    rows = in_blocks(_shingle_sets(texts, wanted), "pair", "members", BUCKET)
    rows = rows.select("pair", "kind", "copies", "block", "alone", "hashes").repartition("pair").sortWithinPartitions("pair")
    found = _stored(rows.mapInPandas(_compare_sets, "kind long, links long, lowest long"))
    return found.groupBy("kind").agg(F.sum("links").alias("links")), found.select(F.col("kind").alias("a"), F.col("lowest").alias("b"))


def _grouped(docs: DataFrame, recall: float, keep: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    """What ``fingerprint`` returns, and for each ``kind`` its ``links`` and ``group``."""
    described = fingerprint(docs, keep=keep)
    links, stars = similar_kinds(described, docs.select("text"), recall)
    groups = components(stars).withColumnRenamed("node", "kind")
    copies = described.where("kind is not null").groupBy("kind").agg(F.count("*").alias("copies"))
    about = copies.join(links, "kind", "left").join(groups, "kind", "left")
    return described, about.select("kind", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "kind").alias("group"))


def join_similar(docs: DataFrame, recall: float = TARGET_RECALL, keep: tuple[str, ...] | None = None) -> DataFrame:
    """``row``, ``item``, ``group`` and ``links``: documents that links connect have the same group.

    ``links`` counts the other documents whose similarity is high enough, copies included.
    """
    described, about = _grouped(docs, recall, keep)
    return described.drop("sketch").join(about, "kind", "left").select("row", "item", "group", F.coalesce("links", F.lit(0)).alias("links"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, the first of the table, and all documents that are alone."""
    described, about = _grouped(docs, TARGET_RECALL)
    members = described.select("item", "kind").join(about.select("kind", "group"), "kind")
    first = members.groupBy("group").agg(F.min("item").alias("first"))
    dropped = _stored(members.join(first, "group").where("item != first").select("item", F.xxhash64("item").alias("hash")))

    # Only rows whose bit is set are looked up; the others stay where they lie, with their texts.
    shipped = docs.sparkSession.sparkContext.broadcast(_bitmap(dropped, "hash"))

    @F.pandas_udf("boolean")
    def is_set(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy("int64") % (1 << 24)
        return pd.Series(shipped.value[at // 32] >> (at % 32).astype(np.uint32) & 1 == 1)

    marked = described.select("row", "item", is_set(F.xxhash64("item")).alias("marked"))
    sought = marked.where("marked").join(dropped, "item", "left_anti")
    return marked.where("not marked").unionByName(sought.select(marked.columns)).select("row.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class, named by the lowest ``doc_id`` in it, and its number of links."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    joined = join_similar(docs, keep=("doc_id",)).select("row.doc_id", "group", "links")
    names = joined.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return joined.join(names, "group", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "links")
