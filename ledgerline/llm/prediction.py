"""Language-model scores by partial matching: how probable is each text, byte by byte?

A byte is predicted from the longest context that knows it, up to the four bytes before it, also across word
breaks. A context that has seen t bytes of d kinds leaves d / (t + d) to the next shorter one. What it knows
itself is excluded there: the shorter context's probabilities are those of the other bytes.

The bytes of a word and its end give the word's probability. It is mixed with the word's share of the document
so far, which adapts to the document's language and subject as the text goes on.

Contexts and words are counted over all training text and kept in tables, whole. Tasks have the most frequent
ones at hand; the others are looked up by joins, with the same result.

Texts are compared in lower case (A to Z only), as words with one white space behind each, and one end sign.
Odd input: null and empty texts have the end sign alone. Repeated rows are texts of their own. An empty table
gives an empty result; without training text every byte is new.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir

CONTEXT = 4
#: Contexts with their byte, and words, that every task has at hand.
FREQUENT_WINDOWS, FREQUENT = 1 << 18, 50_000
#: The end sign; no word is empty.
END = b""
#: How much of a prediction comes from the document so far: at most, and half of that after so many words.
ADAPT, ADAPT_WORDS = 0.4, 30.0
#: Different words that a task counts before it passes the counts on, and bytes that it sorts at a time.
HELD_WORDS, HELD_BYTES = 500_000, 1 << 22
#: Places, as a power of two, of the table that finds a context at hand.
PLACES = 22


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def windows(found: list[bytes]) -> np.ndarray:
    """Each byte of a text behind its four bytes of context, as one number; line breaks stand for either end."""
    marked = np.frombuffer(b"\n" * CONTEXT + b" ".join(found) + b"\n", np.uint8).astype(np.int64)
    n = len(marked) - CONTEXT
    out = marked[:n].copy()
    for i in range(1, CONTEXT + 1):
        out = out << 8 | marked[i : n + i]
    return out


def placed(nodes: np.ndarray) -> np.ndarray:
    """Where each node belongs in a table of 2 to the power of ``PLACES`` places."""
    return (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACES)).astype(np.int64)


def place_table(nodes: np.ndarray) -> np.ndarray:
    """The index of the node at each place; of several, that of the first."""
    table = np.zeros(1 << PLACES, np.int32)
    table[placed(nodes)[::-1]] = np.arange(len(nodes), dtype=np.int32)[::-1]
    return table


def _stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "prediction")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its ``count`` in training text, which is 0 for words of other texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter: Counter = Counter()
        for batch in batches:
            for text, training in batch.itertuples(index=False):
                counter.update(tokens(text) if training else dict.fromkeys(tokens(text), 0))
                if len(counter) >= HELD_WORDS:
                    yield pd.DataFrame({"word": list(counter), "count": list(counter.values())})
                    counter.clear()
        yield pd.DataFrame({"word": list(counter), "count": list(counter.values())}).astype({"count": "int64"})

    return texts.select("text", "training").mapInPandas(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def count_windows(texts: DataFrame) -> DataFrame:
    """``node`` (a byte behind its context) and its ``count`` in training text, which is 0 for those of other texts."""

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        # The lowest bit tells training text from other text.
        found, count = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
        return pd.DataFrame({"node": found >> 1, "count": np.where(found & 1, count, 0)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text, training in batch.itertuples(index=False):
                held.append(windows(tokens(text)) << 1 | int(training))
                size += len(held[-1])
                if size >= HELD_BYTES:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)

    return texts.select("text", "training").mapInPandas(run, "node long, count long").groupBy("node").agg(F.sum("count").alias("count"))


def window_chances(counts: DataFrame) -> DataFrame:
    """``node``, ``count`` and ``chance``: the logarithm (base 10) of the byte's probability after its context."""
    shorter = None
    for length in range(1, CONTEXT + 2):
        nodes = counts.groupBy(F.col("node").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("node")).agg(F.sum("count").alias("count"))
        if shorter is None:
            nodes = nodes.withColumn("less", F.lit(1 / 256))
        else:
            nodes = nodes.withColumn("end", F.col("node").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))).join(shorter, "end")
        context = Window.partitionBy(F.shiftright("node", 8))
        known = F.col("count") > 0
        nodes = nodes.withColumns({
            "seen": F.sum("count").over(context), "kinds": F.sum(known.cast("long")).over(context),
            "excluded": F.sum(F.when(known, F.col("less")).otherwise(0.0)).over(context),
        })
        left = F.col("kinds") / (F.col("seen") + F.col("kinds")) / F.greatest(1 - F.col("excluded"), F.lit(1e-9))
        chance = F.when(known, F.col("count") / (F.col("seen") + F.col("kinds"))).when(F.col("kinds") > 0, left * F.col("less")).otherwise(F.col("less"))
        shorter = nodes.select(F.col("node").alias("end"), chance.alias("less"), "count")
        if length <= CONTEXT:
            shorter = shorter.drop("count")
    return shorter.select(F.col("end").alias("node"), "count", F.log10("less").alias("chance"))


@dataclass
class Model:
    """``words`` (``word``, ``count``) and ``nodes`` (``node``, ``count``, ``chance``), and sums over the training text."""

    words: DataFrame
    nodes: DataFrame
    n_tokens: int
    n_kinds: int

    def base(self, count: Column) -> Column:
        """The add-half estimate for a token of this count, as a logarithm."""
        return F.log10((count + 0.5) / (self.n_tokens + 0.5 * (self.n_kinds + 1)))


def fit(texts: DataFrame) -> Model:
    """Learn from the rows of ``texts`` (``text``, ``training``); other rows only add what to look up."""
    words = _stored(count_words(texts))
    n_tokens, n_kinds = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    return Model(words, _stored(window_chances(_stored(count_windows(texts)))), n_tokens, n_kinds)


def score(texts: DataFrame, model: Model, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` of every text, with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (logarithms)."""
    context = texts.sparkSession.sparkContext
    top = model.words.orderBy(F.desc("count"), "word").limit(FREQUENT).withColumn("base", model.base(F.col("count")))
    frequent = context.broadcast({bytes(w): (c > 0, base) for w, c, base in top.collect()})
    near = model.nodes.orderBy(F.desc("count"), "node").limit(FREQUENT_WINDOWS).select("node", "chance").toArrow()
    at_hand = context.broadcast((near["node"].to_numpy(), near["chance"].to_numpy()))

    def one(text: str | None, table: np.ndarray) -> tuple:
        found, seen, before = tokens(text), {}, []
        for word in found:
            n = seen.get(word, 0)
            before.append(n)
            seen[word] = n + 1
        base, n_known, rare = 0.0, 0, {}
        for word, uses in seen.items():
            if word in frequent.value:
                is_known, word_base = frequent.value[word]
                n_known += uses * is_known
                base += uses * word_base
            else:
                rare[word] = uses

        nodes, (known, chances) = windows(found), at_hand.value
        place = table[placed(nodes)]
        missing = known[place] != nodes
        # A word goes from its first byte to the white space behind it.
        first = np.cumsum([0, *(len(word) + 1 for word in found[:-1])])
        spelled = np.add.reduceat(np.where(missing, 0.0, chances[place]), first)
        t = np.arange(len(found))
        own = ADAPT * t / (t + ADAPT_WORDS)
        share = own * np.array(before) / np.maximum(t, 1)
        open_at = np.flatnonzero(missing)
        word_of = np.searchsorted(first, open_at, "right") - 1
        whole = np.ones(len(found), bool)
        whole[word_of] = False
        # Long words are less probable than the smallest number; their logarithms are not.
        mixed = np.log10(share + (1 - own) * 10**spelled, where=share > 0, out=np.log10(1 - own) + spelled)
        total = mixed[whole].sum()
        lookups = [{"t": int(w), "share": share[w], "rest": 1 - own[w], "spelled": spelled[w], "node": int(n)} for w, n in zip(word_of, nodes[open_at], strict=True)]
        return len(found), n_known, base, total, [*rare], [*rare.values()], lookups

    names = ["n_tokens", "n_known", "base_score", "score", "rare", "uses", "lookups"]

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double, rare array<binary>, uses array<int>, lookups array<struct<t: int, share: double, rest: double, spelled: double, node: long>>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = place_table(at_hand.value[0])
        for batch in batches:
            yield pd.DataFrame([one(t, table) for t in batch], columns=names)

    rows = _stored(texts.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("item"), describe("text").alias("is")))
    rare = rows.select("item", F.explode(F.arrays_zip(F.col("is.rare").alias("word"), F.col("is.uses").alias("uses"))).alias("r")).select("item", "r.*")
    by_word = rare.join(model.words, "word").groupBy("item").agg(
        F.sum(F.when(F.col("count") > 0, F.col("uses")).otherwise(0)).alias("n_known"),
        F.sum(model.base(F.col("count")) * F.col("uses")).alias("base_score"),
    )
    lookups = rows.select("item", F.explode("is.lookups").alias("l")).select("item", "l.*").join(model.nodes, "node")
    spelled = lookups.groupBy("item", "t").agg(*(F.first(c).alias(c) for c in ("share", "rest", "spelled")), F.sum("chance").alias("found"))
    chance = F.col("spelled") + F.col("found")
    mixed = F.when(F.col("share") > 0, F.log10(F.col("share") + F.col("rest") * F.pow(F.lit(10.0), chance))).otherwise(F.log10("rest") + chance)
    by_node = spelled.groupBy("item").agg(F.sum(mixed).alias("score"))
    sums = [(F.col(f"is.{c}") + F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("n_known", "base_score", "score")]
    return rows.join(by_word, "item", "left").join(by_node, "item", "left").select("row.*", "is.n_tokens", *sums)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document's text, learned from four fifths of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = docs.withColumns({"held_out": held_out, "training": ~held_out})
    model = fit(docs)
    scored = score(docs, model, ("doc_id", "held_out")).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
