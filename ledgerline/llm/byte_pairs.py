"""Byte-level BPE: encoding with the ranks of a public vocabulary, and decoding.

A text is split by the vocabulary's pattern, and the bytes of each word are merged: as long as two
neighbouring pieces make a known piece, the pair of lowest rank becomes one. For the corpus's frequent words
that is a fold in column functions with the ranks as one literal; the merged words, at most ``FREQUENT``, are
sent to all tasks. A task merges the words that are not among them itself and remembers them. Ids go back to
bytes by their pieces, end to end.

Merging all occurrences of a pair at once equals merging them one by one, leftmost first, because a piece
made of a merged one always has a higher rank than the merge itself.

Odd input: null and empty texts have no ids. White space and any other characters come back unchanged. Very
long words take little longer for each byte than short ones. Repeated rows are encoded alike. A column named like the
result is replaced. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's authors split a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words merged beforehand, and the texts they are taken from. They save time and change no result.
FREQUENT, FREQUENT_FROM = 5_000, 2_000
#: Bytes of memory, about, for the words that a Python worker remembers.
REMEMBERED = 100_000_000
BUCKETS = 1 << 12
#: Stand around each piece while it is merged; bytes are the characters below 256.
OPEN, CLOSE = "\u0101", "\u0102"


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces and ranks of a vocabulary file, whose lines hold a piece in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def rank_literal(ranks: dict[bytes, int]) -> Column:
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for piece, rank in ranks.items():
        text = piece.decode("latin-1")
        buckets[zlib.crc32(text.encode()) % BUCKETS][text] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def merge_word(word: Column, ranks: Column) -> Column:
    """The pieces of a binary ``word``, as an array of text with one character for each byte."""

    def rank(piece: Column) -> Column:
        return F.element_at(F.get(ranks, F.crc32(piece.cast("binary")).bitwiseAND(BUCKETS - 1).cast("int")), piece)

    def merge(state: Column, _: Column) -> Column:
        def lowest(pieces: Column) -> Column:
            after = F.slice(pieces, F.lit(2), F.size(pieces))
            ranked = F.transform(after, lambda b, i: F.call_function("shiftleft", rank(F.concat(F.get(pieces, i), b)).cast("long"), F.lit(32)) + i)
            return _with(F.array_min(ranked), lambda best: F.when(best.isNull(), F.struct(state["text"], F.lit(False).alias("open"))).otherwise(join(pieces, best.bitwiseAND((1 << 31) - 1).cast("int"))))

        def join(pieces: Column, at: Column) -> Column:
            a, b = F.get(pieces, at), F.get(pieces, at + 1)
            merged = F.replace(state["text"], F.concat(F.lit(OPEN), a, F.lit(CLOSE + OPEN), b, F.lit(CLOSE)), F.concat(F.lit(OPEN), a, b, F.lit(CLOSE)))
            return F.struct(merged.alias("text"), F.lit(True).alias("open"))

        return F.when(state["open"], _with(F.split(F.substring(state["text"], F.lit(2), F.length(state["text"]) - 2), CLOSE + OPEN), lowest)).otherwise(state)

    start = F.regexp_replace(F.decode(word, "ISO-8859-1"), "(?s)(.)", f"{OPEN}$1{CLOSE}")
    state = F.struct(start.alias("text"), F.lit(True).alias("open"))
    text = F.aggregate(F.sequence(F.lit(1), F.length(word)), state, merge)["text"]
    return F.split(F.substring(text, F.lit(2), F.length(text) - 2), CLOSE + OPEN)


def frequent_words(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> dict[str, bytes]:
    """Ids, as bytes, of words that are frequent in the first texts of ``docs``.

    The literal holds only the ranks of pieces that occur in these words, so that the plan stays small.
    """
    spark = docs.sparkSession
    words = docs.select(text).limit(FREQUENT_FROM).select(F.explode(F.regexp_extract_all(text, F.lit(f"(?U){PATTERN}"), F.lit(0))).alias("word"))
    top = [row.word for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT).collect()]
    longest = max(map(len, ranks), default=0)
    inside = {w[i:j] for w in map(str.encode, top) for i in range(len(w)) for j in range(i + 1, min(len(w), i + longest) + 1)}
    literal = rank_literal({piece: ranks[piece] for piece in inside if piece in ranks})
    table = spark.createDataFrame([(word,) for word in top], "word string").repartition(spark.sparkContext.defaultParallelism)
    merged = table.select("word", merge_word(F.encode("word", "UTF-8"), literal).alias("pieces")).collect()
    return {word: np.array([ranks[piece.encode("latin-1")] for piece in pieces], "<u4").tobytes() for word, pieces in merged}


def merge_rare(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word."""
    if word in ranks:
        return [ranks[word]]
    pieces = [word[i : i + 1] for i in range(len(word))]
    if len(pieces) <= 64:  # one merge at a time, which changes only the pairs beside it
        none = len(ranks)
        pairs = [ranks.get(a + b, none) for a, b in zip(pieces, pieces[1:])]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(pieces[i - 1] + pieces[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(pieces[i] + pieces[i + 1], none)
        return [ranks[piece] for piece in pieces]
    # Longer words: the pairs wait in a heap, and each piece knows its neighbours.
    before, after = list(range(-1, len(pieces) - 1)), [*range(1, len(pieces)), -1]
    waiting = [(rank, i, len(a + b)) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if (rank := ranks.get(a + b)) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, i, length = heapq.heappop(waiting)
        j = after[i]
        if not pieces[i] or j < 0 or len(pieces[i]) + len(pieces[j]) != length:
            continue  # one of the two has been merged since
        pieces[i], pieces[j] = pieces[i] + pieces[j], b""
        after[i] = after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] >= 0 and (rank := ranks.get(pair := pieces[left] + pieces[after[left]])) is not None:
                heapq.heappush(waiting, (rank, left, len(pair)))
    return [ranks[piece] for piece in pieces if piece]


class _Words(dict):
    """Ids of the words met so far. When they take too much memory, those not met again since the last time are forgotten."""

    def __init__(self, ranks: dict[bytes, int], frequent: dict[str, bytes]):
        super().__init__(frequent)
        self.ranks, self.older, self.size = ranks, {}, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = np.array(merge_rare(word.encode(), self.ranks), "<u4").tobytes()
        self.size += 250 + 4 * len(word) + len(ids)  # two objects and their places in the table
        if self.size > REMEMBERED // 2:
            self.older, self.size = dict(self), 0
            self.clear()
        self[word] = ids
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with ``name``: the text's ids as little-endian unsigned 32-bit integers, one after the other."""
    shipped = docs.sparkSession.sparkContext.broadcast((ranks, frequent_words(docs, ranks, text)))

    @F.pandas_udf("binary")
    def to_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, split = _Words(*shipped.value), regex.compile(PATTERN)
        for batch in batches:
            yield pd.Series([b"".join(map(words.__getitem__, split.findall(t or ""))) for t in batch], dtype=object)

    return docs.withColumn(name, to_ids(text))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with ``name``: the bytes that the ids stand for."""
    shipped = encoded.sparkSession.sparkContext.broadcast({rank: piece for piece, rank in ranks.items()})

    @F.pandas_udf("binary")
    def to_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = shipped.value.__getitem__
        for batch in batches:
            yield pd.Series([b"".join(map(piece, np.frombuffer(i, "<u4").tolist())) for i in batch], dtype=object)

    return encoded.withColumn(name, to_bytes(ids))


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the number and digest of the ids of each text, and the digest of what they decode to."""
    ranks = read_ranks(vocabulary)
    both = decode(encode(docs, ranks), ranks)
    digests = {"n_tokens": (F.length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256), "decoded_sha256": F.sha2("decoded", 256)}
    return both.withColumns(digests).drop("ids", "decoded")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).drop("text")
