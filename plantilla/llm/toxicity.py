"""Toxic language found by comparing two Kneser-Ney models of spelling.

One model learns how words are spelled in toxic documents, the other in ordinary
ones: interpolated Kneser-Ney over characters within a word. Where a model has
not seen a sequence it falls back on continuation counts shared by both, so a
rare form of a toxic word is judged by the parts it has in common with others,
and a word new to both is judged alike by both.

A passage's log-likelihood under each model is divided by its length in
characters, and a document is as toxic as its worst passage: a few words in a
long text would vanish in an average over all of it.
"""

from __future__ import annotations

import re
from collections import Counter
from copy import copy
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantilla.llm.batches import append_columns
from plantilla.llm.storage import written

ORDER = 6
DISCOUNT = 0.75
PASSAGE_WORDS = 3
THRESHOLD = 0.7
# Labelled texts of each class: three quarters to learn spelling from, the rest to set the threshold.
SAMPLE_DOCUMENTS = 2000
# Ordinary documents are many times as frequent as toxic ones.
FALSE_ALARM = 10

_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 300_000


def word_ngrams(word: Column) -> Column:
    """All sequences of up to ``ORDER`` characters that end inside a word or at its end."""
    marked = F.concat(F.lit("^"), word, F.lit("$"))
    ends = F.sequence(F.lit(2), F.length(marked))
    starts = lambda end: F.sequence(F.greatest(end - ORDER + 1, F.lit(1)), end)
    return F.flatten(F.transform(ends, lambda e: F.transform(starts(e), lambda s: F.substring(marked, s, e - s + 1))))


@dataclass
class Counts:
    """Counts of sequences, and for each context how many follow it and of how many kinds."""

    sequences: dict[str, int]
    total: Counter[str] = field(default_factory=Counter)
    kinds: Counter[str] = field(default_factory=Counter)

    def __post_init__(self) -> None:
        for s, n in self.sequences.items():
            self.total[s[:-1]] += n
            self.kinds[s[:-1]] += 1

    def interpolate(self, s: str, lower: float) -> float:
        """The discounted share of ``s`` in its context, and the rest of the mass by ``lower``."""
        total = self.total.get(s[:-1], 0)
        if not total:
            return lower
        own = max(self.sequences.get(s, 0) - DISCOUNT, 0)
        return (own + DISCOUNT * self.kinds[s[:-1]] * lower) / total


class SpellingModels:
    """The toxic and the ordinary model, from counts of character sequences in either class."""

    def __init__(self, toxic: dict[str, int], ordinary: dict[str, int]):
        self.toxic, self.ordinary = Counts(toxic), Counts(ordinary)
        before = Counter(s[1:] for s in toxic.keys() | ordinary.keys() if len(s) > 1)
        self.shared = Counts(before)
        self.letters = 1 + sum(len(s) == 1 for s in before)
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, float] = {}
        self.ratios: dict[str, float] = {}
        self.shares: dict[str, float] = {"": 1 / self.letters}

    def for_task(self) -> SpellingModels:
        """These models with a memory of their own, which goes when the task ends."""
        own = copy(self)
        own.forget()
        return own

    def continuation(self, s: str) -> float:
        share = self.shares.get(s)
        if share is None:
            share = self.shares[s] = self.shared.interpolate(s, self.continuation(s[1:]))
        return share

    def likelihood(self, model: Counts, s: str) -> float:
        while len(s) > 1 and s[:-1] not in model.total:
            s = s[1:]
        return model.interpolate(s, self.continuation(s[1:]))

    def learn(self, words: set[str]) -> None:
        """Remember each word's toxic less ordinary log-likelihood; words share most of their sequences."""
        if len(self.words) > _REMEMBERED:
            self.words.clear()
        if len(self.ratios) > _REMEMBERED:
            self.ratios.clear()
            self.shares = {"": 1 / self.letters}
        ratios = self.ratios
        for word in words - self.words.keys():
            marked, total = f"^{word}$", 0.0
            for end in range(2, len(marked) + 1):
                s = marked[end - ORDER if end > ORDER else 0 : end]
                ratio = ratios.get(s)
                if ratio is None:
                    ratio = ratios[s] = log(self.likelihood(self.toxic, s) / self.likelihood(self.ordinary, s))
                total += ratio
            self.words[word] = total

    def worst_passages(self, texts: list[str]) -> list[float]:
        """For each text the largest log-likelihood difference per character of any passage; 0 without words."""
        found = [_WORD.findall(t.lower()) for t in texts]
        self.learn(set().union(*found))
        worst = []
        for words in found:
            n, width = len(words), min(PASSAGE_WORDS, len(words))
            sums = np.zeros((2, n + 1))
            np.cumsum(np.fromiter(map(self.words.__getitem__, words), float, n), out=sums[0, 1:])
            np.cumsum(np.fromiter(map(len, words), float, n) + 1, out=sums[1, 1:])  # with the end mark
            ratio, length = sums[:, width:] - sums[:, : n + 1 - width]
            worst.append(float((ratio / length).max()) if n else 0.0)
        return worst


@dataclass(frozen=True)
class Scale:
    """Turns a difference into a score that reaches ``THRESHOLD`` at ``cut``."""

    cut: float
    width: float

    def score(self, difference: float) -> float:
        odds = THRESHOLD / (1 - THRESHOLD)
        return float(1 / (1 + np.exp(-np.clip((difference - self.cut) / self.width, -30, 30)) / odds))


def fit_scale(toxic: np.ndarray, ordinary: np.ndarray) -> Scale:
    """The cut with the least mistakes, in the middle of its gap; a false alarm weighs ``FALSE_ALARM`` misses."""
    values = np.sort(np.concatenate([toxic, ordinary]))
    cuts = (values[1:] + values[:-1]) / 2
    missed = np.searchsorted(np.sort(toxic), cuts) / len(toxic)
    raised = 1 - np.searchsorted(np.sort(ordinary), cuts) / len(ordinary)
    cost = missed + FALSE_ALARM * raised
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return Scale(float(cuts[best].mean()), max(float(ordinary.std()), 1e-3))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, id_column: str, text_column: str) -> DataFrame:
    """Up to ``per_class`` labelled texts of each class, as ``id, toxic, part, text``.

    Copies count as one text, with the smallest of their ids. The texts are the
    first by a hash of the id; every fourth is in part 1. Where a text has several
    labels it is toxic if one says so.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    one = labels.where("toxic IS NOT NULL").groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").alias("toxic"))
    marked = texts.select("id", F.xxhash64("text").alias("mark")).join(one, "id")
    distinct = marked.groupBy("mark").agg(F.min("id").alias("id"), F.max("toxic").alias("toxic"))
    keyed = written(distinct.withColumn("key", F.xxhash64("id", F.lit(1))), "labels")
    chosen = [r for c in (0, 1) for r in keyed.where(F.col("toxic") == c).orderBy("key", "mark").limit(per_class).collect()]
    chosen = [(r["id"], r["mark"], r["toxic"], int(i % 4 == 3)) for i, r in enumerate(chosen)]
    kept = docs.sparkSession.createDataFrame(chosen, StructType([keyed.schema["id"], *StructType.fromDDL("mark long, toxic int, part int")]))
    found = texts.join(F.broadcast(kept), "id").where(F.xxhash64("text") == F.col("mark"))
    return found.select("id", "toxic", "part", "text").dropDuplicates(["text"])


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> tuple[SpellingModels, Scale] | None:
    """Models and scale from labelled documents; None unless both classes have some.

    ``labels`` has ``toxic`` (0 or 1) by document id. At most ``sample_documents``
    different texts of each class are used: most to learn from, the rest to set the scale. A word counts once
    a document, so that a long or repetitive one does not speak for its class.
    """
    sample = written(labelled_sample(docs, labels, sample_documents, id_column, text_column), "labelled")
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))))
    toxic, ordinary = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")
    counts = (
        sample.where("part = 0").select("toxic", words.alias("word"))
        .groupBy("word").agg(toxic, ordinary)
        .select("toxic", "ordinary", F.explode(word_ngrams(F.col("word"))).alias("sequence"))
        .groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .toArrow()
    )
    seen = {
        c: dict(zip(*(rows.column(n).to_pylist() for n in ("sequence", c))))
        for c in ("toxic", "ordinary")
        for rows in [counts.filter(pc.greater(counts.column(c), 0))]
    }
    if not seen["toxic"] or not seen["ordinary"]:
        return None
    models = SpellingModels(**seen)
    tried = compare_texts(sample.where("part = 1").select("toxic", "text"), models, "text")
    rows = tried.select("toxic", "difference").collect()
    found = {c: np.array([r["difference"] for r in rows if r["toxic"] == c]) for c in (0, 1)}
    if not len(found[0]) or not len(found[1]):
        return None
    return models, fit_scale(found[1], found[0])


def compare_texts(docs: DataFrame, models: SpellingModels, text_column: str) -> DataFrame:
    """``docs`` with the ``difference`` of each text's worst passage."""
    shared = docs.sparkSession.sparkContext.broadcast(models)  # its size is bound by the sample's

    def make():
        own = shared.value.for_task()
        return lambda texts: (own.worst_passages(texts),)

    return append_columns(docs, [text_column], "difference double", make)


def score_toxicity(
    docs: DataFrame, learned: tuple[SpellingModels, Scale] | None, text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7).

    Only the text counts. A null or empty text, or one without letters, scores as
    a text that both models find equally likely. Without learned models every
    score is 0. Columns of these names are replaced.
    """
    if learned is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    models, scale = learned
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        own = shared.value.for_task()

        def score(texts: list[str]):
            scores = [scale.score(d) for d in own.worst_passages(texts)]
            return scores, [int(s >= THRESHOLD) for s in scores]

        return score

    return append_columns(docs, [text_column], "score double, predicted int", make)
