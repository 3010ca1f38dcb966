"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text.

Both models predict the bytes of a word from up to five bytes before them, so that they also know a rare
expression by its stem. A class uses its own counts as far as they go and falls back to one
shared distribution, built from continuation counts of both classes. What is unseen in both classes
therefore cancels out, and the ratio of the two likelihoods of a word is a product of table entries.
Most words of a toxic text are ordinary ones, so its words are drawn from both models, a few from the
toxic one. The difference of the two log-likelihoods is divided by the number of words. A logistic curve
fitted on labelled documents that the counts have not seen turns it into a probability.

Odd input: a null or empty text has no words and gets the curve's value for no evidence. Rows without a
label are never learned from; a document with several labels counts as toxic if one says so. Repeated
rows get equal scores. An empty table gives an empty result. With no labelled documents of one class,
all scores are the smoothed share of toxic labels (a quarter without any labels).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = 5
DISCOUNT = 0.75
#: The share of a toxic text's words that come from the toxic model; the others are ordinary words.
TOXIC_SHARE = 0.02
#: Labelled documents to learn from at most; which ones depends on a hash of their ids.
MOST_LABELLED = 50_000
#: Word scores that a Python worker remembers at a time.
REMEMBERED = 200_000
WINDOW = "window long, toxic long, ordinary long"


def byte_windows(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word, and its end, behind its history, packed into a number, and the word's place in ``words``.

    A space stands for either end of a word, and no byte is 0, so that windows of all lengths differ.
    """
    lengths = np.array([len(w) + 2 for w in words], int)
    data = np.maximum(np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8), 1).astype(np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    packed = data.copy()
    for back in range(1, HISTORY + 1):
        packed[back:] |= np.where(place[back:] >= back, data[: max(0, len(data) - back)] << 8 * back, 0)
    return packed[place > 0], word[place > 0]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The values of ``wanted`` among sorted ``keys``."""
    if not len(keys):
        return np.broadcast_to(np.asarray(otherwise, float), wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


@dataclass
class Model:
    """Log-likelihood ratios of sorted ``windows``, and of unseen bytes after sorted ``histories``; the curve's parameters."""

    windows: np.ndarray
    seen: np.ndarray
    histories: np.ndarray
    unseen: np.ndarray
    curve: tuple[float, float] = (0.0, 0.0)

    def words(self, words: Sequence[str]) -> np.ndarray:
        """How much likelier each word is in a toxic text than in an ordinary one, as a logarithm."""
        windows, word = byte_windows([w.encode("utf-8", "replace") for w in words])
        ratios = _look_up(self.windows, self.seen, windows, _look_up(self.histories, self.unseen, windows >> 8, 0.0))
        return np.log(1 - TOXIC_SHARE + TOXIC_SHARE * np.exp(np.minimum(np.bincount(word, ratios, len(words)), 50.0)))


def _shares(histories: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: the total of ``counts`` with its history, and how many of them aren't 0. Rows are sorted by history."""
    place = np.zeros(len(histories), np.int32)
    np.cumsum(histories[1:] != histories[:-1], out=place[1:])
    return np.bincount(place, counts)[place], np.bincount(place, counts > 0)[place]


def kneser_ney_ratios(windows: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> Model:
    """The model for packed windows, sorted, and how often each occurs in toxic and in ordinary text."""
    length = np.searchsorted(1 << 8 * np.arange(1, HISTORY + 1), windows, side="right") + 1
    # Shared orders: for each shorter window, how many windows it continues.
    orders, longer = {}, windows[length == HISTORY + 1]
    for size in range(HISTORY, 0, -1):
        ends, ways = np.unique(longer & ((1 << 8 * size) - 1), return_counts=True)
        longer = np.union1d(ends, windows[length == size])
        orders[size] = longer, _look_up(ends, ways, longer, 0)
    letters = max(1, np.count_nonzero(orders[1][1]))
    lower = np.full(len(windows), 1 / letters)
    keys, chances = np.zeros(1, np.int64), np.array([1 / letters])
    for size in range(1, HISTORY + 1):
        shorter, ways = orders[size]
        total, kinds = _shares(shorter >> 8, ways)
        less = _look_up(keys, chances, shorter & ((1 << 8 * (size - 1)) - 1), 1 / letters)
        chances = np.where(total > 0, (np.maximum(ways - DISCOUNT, 0) + DISCOUNT * kinds * less) / np.maximum(total, 1), less)
        keys, here = shorter, length == size + 1
        lower[here] = _look_up(keys, chances, windows[here] & ((1 << 8 * size) - 1), 1 / letters)

    del orders, longer, shorter, ways, total, kinds, less, keys, chances, here, length  # the arrays are large

    histories = windows >> 8
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(histories)), bool), histories[1:] != histories[:-1]]))
    chance, left = [], []
    for counts in (toxic, ordinary):
        total, kinds = _shares(histories, counts)
        # What a class leaves to the shared distribution after a history; all of it where it knows none.
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        chance.append(np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + rest * lower)
        left.append(rest[first])
    return Model(windows, np.log(chance[0] / chance[1]), histories[first], np.log(left[0] / left[1]))


def fit_curve(x: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a weak pull to 0.

    Where the evidence doesn't tell the labels apart, the curve is flat at the share of toxic ones.
    """
    share = (toxic.sum() + 0.5) / (len(x) + 2)
    flat = math.log(share / (1 - share)), 0.0
    if not len(x) or toxic.min() == toxic.max():
        return flat
    scale = x.std() or 1.0
    features, beta = np.column_stack([np.ones(len(x)), x / scale]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (toxic - p) - 0.01 * beta
        step = np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return (float(beta[0]), float(beta[1] / scale)) if beta[1] > 0 else flat


def score_texts(docs: DataFrame, model: Model, text: str = "text", name: str = "evidence") -> DataFrame:
    """``docs`` with ``name``: the log-likelihood ratio of the whole text for each of its words (0 without words)."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores: dict[str, float] = {}
        for batch in batches:
            out = []
            for t in batch:
                words = t.lower().split() if t is not None else []
                if new := list(set(words).difference(scores)):
                    if len(scores) >= REMEMBERED:
                        scores.clear()
                        new = list(set(words))
                    scores.update(zip(new, shipped.value.words(new).tolist(), strict=True))
                out.append(sum(map(scores.__getitem__, words)) / max(1, len(words)))
            yield pd.Series(out, dtype="float64")

    return docs.withColumn(name, evidence(F.col(text)))


def count_windows(words: DataFrame) -> DataFrame:
    """``window`` and its counts, from ``word`` and how often it occurs in ``toxic`` and in ``ordinary`` text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            windows, word = byte_windows([w.encode("utf-8", "replace") for w in batch["word"]])
            found, place = np.unique(windows, return_inverse=True)
            yield pd.DataFrame({"window": found, **{c: np.bincount(place, batch[c].to_numpy()[word], len(found)).astype(int) for c in ("toxic", "ordinary")}})

    return words.mapInPandas(run, WINDOW).groupBy("window").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most_labelled: int = MOST_LABELLED) -> Model:
    """Learn from the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks.

    ``learn_from`` is a condition on ``doc_id``. A quarter of the documents, chosen by a hash, fits the
    curve; the others are counted. At most ``most_labelled`` documents are used, so that their ids can be
    broadcast and the table of byte windows fits the memory of one process.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    marked = marked if learn_from is None else marked.where(learn_from)
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    marked = marked.orderBy(order, "doc_id").limit(most_labelled).withColumn("for_curve", F.pmod(order, F.lit(4)) == 0)
    texts = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")

    words = texts.where("not for_curve").select("toxic", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word != ''")
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    counts = count_windows(words).toPandas().sort_values("window")
    model = kneser_ney_ratios(*(counts[c].to_numpy(np.int64) for c in ("window", "toxic", "ordinary")))

    judged = score_texts(texts.where("for_curve"), model).select("evidence", "toxic").toPandas()
    model.curve = fit_curve(judged["evidence"].to_numpy(float), judged["toxic"].to_numpy(float))
    return model


def toxicity(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """``docs`` with ``name``: the probability that a reader would mark the text as toxic."""
    intercept, slope = model.curve
    scored = score_texts(docs, model, name=name)
    return scored.withColumn(name, 1 / (1 + F.exp(-(intercept + slope * F.col(name)))))


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones outside a fifth that is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity(docs, fit(docs, labels, ~_held_out()), "score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
