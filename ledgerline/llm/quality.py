"""Quality filtering by weak supervision: rules vote or abstain, and a latent-class model weighs them.

Every rule looks at one ratio of a document and votes good, votes bad or abstains. No labels are
used: expectation-maximisation over the counts of vote patterns estimates how the rules vote on good
documents and on each kind of bad ones, and a document gets the posterior probability of being good. Only column functions touch the documents; the model sees one count per vote pattern, at most
3 to the number of rules.

Odd input: a null or empty text has no words, fails the basic test and is not kept. Repeated rows get
equal results. An empty table gives an empty result. The columns of the input travel inside ``row``, so
none clashes with the measures.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: A text with fewer words, or with a larger share of repeated passages, is rejected outright.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouted")


@dataclass(frozen=True)
class Rule:
    """Votes good if ``part / whole`` is at most ``good``, bad if it is over ``bad``, else abstains."""

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        ratio = F.col(f"measures.{self.part}") / F.greatest(F.col(f"measures.{self.whole}"), F.lit(1))
        return F.when(ratio <= self.good, 1).when(ratio > self.bad, -1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.05, 0.2),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.1, 0.5),
    Rule("repeated passages", "n_repeat_words", "n_words", 0.2, 0.4),
    Rule("capitals", "n_capitals", "word_chars", 0.15, 0.4),
    Rule("shouting", "n_shouted", "n_words", 0.02, 0.2),
    Rule("long words", "word_chars", "n_words", 10.0, 15.0),
)


def _window_keys(words: Column, bits: Column) -> Column:
    """One number for each window of three words, sorted: its hash, with its position in the low bits."""

    def key(word: Column, i: Column) -> Column:
        window = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return F.call_function("shiftleft", window, bits).bitwiseOR(i)

    return F.sort_array(F.transform(words, key))


def _repeated_words(words: Column, keys: Column, bits: Column) -> Column:
    """How many words stand in a window of three that occurs again in the same text.

    Equal windows are neighbours among the sorted keys, so the cost is that of one sort, however much
    repeats. Neighbours with equal hashes are compared word by word; a window that runs over the end
    equals none.
    """
    position = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def repeats(a: Column, k: Column) -> Column:
        b = F.get(keys, k + 1)
        i, j = a.bitwiseAND(position).cast("int"), b.bitwiseAND(position).cast("int")
        equal = F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0
        for n in range(3):
            equal = equal & (F.get(words, i + n) == F.get(words, j + n))
        return F.when(equal, F.array(*(x + n for x in (i, j) for n in range(3))))

    covered = F.flatten(F.filter(F.transform(keys, repeats), lambda x: x.isNotNull()))
    return F.size(F.array_distinct(covered)).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``measures`` (the counts in ``MEASURES`` over the whole text)."""
    body = F.coalesce(F.col("row")[text], F.lit(""))

    def length_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(body, pattern, "")).cast("long")

    words, lines = F.col("words"), F.col("lines")
    out = docs.select(F.struct("*").alias("row")).withColumns({
        "words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)),
        "lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)),
    })
    out = out.withColumn("bits", F.coalesce(F.length(F.bin(F.size(words))), F.lit(0)))
    out = out.withColumn("keys", _window_keys(words, F.col("bits")))
    counts = {
        "n_words": F.size(words).cast("long"),
        "word_chars": length_without(SPACE),
        "n_symbols": F.length(body) - length_without(r"[#*$%&|<>]+"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _repeated_words(words, F.col("keys"), F.col("bits")),
        "n_lines": F.size(lines).cast("long"),
        "n_capitals": length_without(r"[^\p{Lu}]+"),
        "n_shouted": F.length(body) - length_without(r"[!?]{2,}"),
    }
    return out.select("row", F.struct(*(c.alias(k) for k, c in counts.items())).alias("measures"))


def fit_votes(patterns: Sequence[tuple[Sequence[int], int]], n_rules: int, most_false_alarms: float = 0.01, steps: int = 60) -> list[float]:
    """The probability of being good for each vote pattern, by expectation-maximisation over their counts.

    Bad documents are bad in different ways, which seldom meet in one document. So there is one class
    of good documents and one kind of bad ones for each rule, which starts where that rule votes bad;
    each class has its own vote probabilities for every rule. A rule is taken to vote bad on at most
    ``most_false_alarms`` of good documents: rules that never meet could not be told from chance without it.
    """
    total = sum(count for _, count in patterns)
    usual = [{v: (1 + sum(count for votes, count in patterns if votes[j] == v)) / (total + 3) for v in (-1, 0, 1)} for j in range(n_rules)]
    caught = {-1: 0.9, 0: 0.05, 1: 0.05}
    share = [0.8] + [0.2 / n_rules] * n_rules
    chance = [[_capped(u, most_false_alarms) for u in usual]] + [[caught if j == kind else usual[j] for j in range(n_rules)] for kind in range(n_rules)]
    for _ in range(steps):
        belongs = []
        for votes, _ in patterns:
            weights = [s * math.prod(c[j][v] for j, v in enumerate(votes)) for s, c in zip(share, chance, strict=True)]
            belongs.append([w / sum(weights) for w in weights])
        mass = [[b[k] * count for b, (_, count) in zip(belongs, patterns, strict=True)] for k in range(n_rules + 1)]
        share = [(sum(m) + 1) / (total + n_rules + 1) for m in mass]
        chance = [
            [{v: (usual[j][v] + sum(x for x, (votes, _) in zip(m, patterns, strict=True) if votes[j] == v)) / (1 + sum(m)) for v in (-1, 0, 1)} for j in range(n_rules)]
            for m in mass
        ]
        chance[0] = [_capped(c, most_false_alarms) for c in chance[0]]
    return [b[0] for b in belongs] if patterns else []


def _capped(chance: dict[int, float], most: float) -> dict[int, float]:
    """Vote probabilities of good documents with that of a bad vote at most ``most``."""
    bad = min(chance[-1], most)
    return {-1: bad} | {v: chance[v] * (1 - bad) / (1 - chance[-1]) for v in (0, 1)}


def judge(measured: DataFrame, rules: Sequence[Rule] = RULES, least_posterior: float = 0.5) -> DataFrame:
    """The rows of ``measure`` with ``verdict``: ``base_failed``, ``posterior`` and ``kept``.

    The measured rows are written once to the session's shared folder, because all votes are counted
    before any is weighed. What is collected and broadcast is one row for each vote pattern. Drop columns that the result doesn't need before calling.
    """
    spark, path = measured.sparkSession, work_dir(measured.sparkSession, "quality")
    measured.write.parquet(path)
    measured = spark.read.parquet(path)
    votes = F.array(*(rule.vote() for rule in rules))
    counted = sorted((tuple(row[0]), row[1]) for row in measured.groupBy(votes.alias("votes")).count().collect())
    good = list(zip((list(p) for p, _ in counted), fit_votes(counted, len(rules)), strict=True))
    posteriors = F.broadcast(spark.createDataFrame(good, "votes array<int>, posterior double"))

    n_words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & (F.col("posterior") >= least_posterior)
    judged = measured.withColumn("votes", votes).join(posteriors, "votes")
    return judged.select("row", "measures", F.struct(failed.alias("base_failed"), "posterior", kept.alias("kept")).alias("verdict"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(measure(docs)).where("verdict.kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts, the basic test and the verdict of the weighed rules."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    measured = measure(docs).select(F.struct("row.doc_id").alias("row"), "measures")
    return judge(measured).select("row.doc_id", "measures.*", "verdict.*")
