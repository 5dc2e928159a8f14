"""Toxicity scoring with a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitwall.llm.common import held_out, labelled_sample, table, with_scores

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
#: Distinct words whose buckets a worker remembers before it starts afresh.
REMEMBERED = 300_000


class TermHasher:
    """The hashed terms of a text: its distinct lower-cased words and their stems of four letters.

    With ``wanted`` given (one flag per bucket), all other terms are left out.
    A word is hashed once and then remembered, so most words cost a set lookup.
    """

    def __init__(self, n_buckets: int, wanted: np.ndarray | None = None):
        self.n_buckets, self.wanted = n_buckets, wanted
        self.seen: set[str] = set()
        self.terms_of: dict[str, list[int]] = {}

    def terms(self, text: str) -> list[int]:
        words = set(WORD.findall(text.lower()))
        if len(self.seen) > REMEMBERED:
            self.seen, self.terms_of = set(), {}
        for word in words - self.seen:
            buckets = [xxh64_intdigest(term) % self.n_buckets for term in (word, "^" + word[:STEM])]
            if buckets := [b for b in buckets if self.wanted is None or self.wanted[b]]:
                self.terms_of[word] = buckets
        self.seen |= words
        found = words & self.terms_of.keys() if len(self.terms_of) > len(words) else self.terms_of.keys() & words
        return sorted({bucket for word in found for bucket in self.terms_of[word]})


def _rows(term_lists: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All terms in one array, and the text each belongs to."""
    sizes = [len(t) for t in term_lists]
    return np.fromiter(chain.from_iterable(term_lists), np.int64, sum(sizes)), np.repeat(np.arange(len(sizes)), sizes)


def _telling(terms: np.ndarray, positive: np.ndarray, labels: np.ndarray, n_buckets: int,
             min_deviation: float = 3.5) -> np.ndarray:
    """Per bucket, whether the shares of the two classes that hold it differ by that many standard deviations."""
    n1 = labels.sum()
    n0 = len(labels) - n1
    in1, in0 = np.bincount(terms[positive], minlength=n_buckets), np.bincount(terms[~positive], minlength=n_buckets)
    share = (in1 + in0) / (n1 + n0)
    deviation = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    return np.abs(in1 / n1 - in0 / n0) > min_deviation * np.maximum(deviation, 1e-12)


def _telling_together(terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, n_buckets: int,
                      min_deviation: float = 7.0, min_texts: int = 20, tile: int = 1024) -> np.ndarray:
    """Per bucket, whether another term is clearly more often beside it in one class than in the other.

    Compared are the shares among the texts with the one term that hold the
    other, too. There are many pairs, so they have to differ by more standard
    deviations than single terms. Terms too rare for that are left out.
    """
    positive = labels == 1
    ratio = (~positive).sum() / positive.sum()
    in1, in0 = (np.bincount(terms[positive[rows] == value], minlength=n_buckets) for value in (True, False))
    used = np.flatnonzero((in1 + in0 >= min_texts) & (np.maximum(in1 * ratio, in0 / ratio) >= min_deviation ** 2))
    column = np.full(n_buckets, -1)
    column[used] = np.arange(len(used))
    present, holds = column[terms] >= 0, np.zeros((len(labels), len(used)), bool)
    holds[rows[present], column[terms[present]]] = True
    classes, counts = (holds[positive], holds[~positive]), (in1[used], in0[used])
    telling = np.zeros(len(used), bool)

    def differ(both1: np.ndarray, both0: np.ndarray, given: slice) -> np.ndarray:
        n1, n0 = (np.maximum(n[given], 1)[:, None] for n in counts)
        share = (both1 + both0) / (n1 + n0)
        deviation = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n1 + 1 / n0))
        return (np.abs(both1 / n1 - both0 / n0) > min_deviation * deviation) & (np.minimum(n1, n0) >= 5)

    for i in range(0, len(used), tile):
        one = slice(i, i + tile)
        left = [c[:, one].astype(np.float32).T for c in classes]
        for j in range(i, len(used), tile):
            other = slice(j, j + tile)
            both = [a @ c[:, other].astype(np.float32) for a, c in zip(left, classes)]
            telling[other] |= differ(*both, one).any(0)
            telling[one] |= differ(*(b.T for b in both), other).any(0)
    wanted = np.zeros(n_buckets, bool)
    wanted[used[telling]] = True
    return wanted


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of term weights + sum over term pairs of the product of their factors)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _parts(self, terms: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(rows, f[terms], n) for f in self.factors])
        squares = np.bincount(rows, (self.factors ** 2).sum(0)[terms], n)
        return self.bias + np.bincount(rows, self.weights[terms], n) + 0.5 * ((sums ** 2).sum(0) - squares), sums

    def score(self, term_lists: Sequence[list[int]]) -> np.ndarray:
        margin, _ = self._parts(*_rows(term_lists), len(term_lists))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    @classmethod
    def fit(cls, term_lists: Sequence[list[int]], labels: Iterable[int], n_buckets: int, n_factors: int = 4,
            steps: int = 80, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
        """Minimise the class-balanced log loss over all texts by Adam, from a fixed seed.

        Terms get a weight and factors if they are clearly more frequent in one class, alone or beside
        another term; all others stay at zero.
        """
        y = np.asarray(list(labels), dtype=float)
        if len(set(y)) < 2:
            share = min(max(y.mean() if len(y) else 0.0, 0.01), 0.99)
            return cls(float(np.log(share / (1 - share))), np.zeros(n_buckets), np.zeros((n_factors, n_buckets)))
        every, rows = _rows(term_lists)
        telling = (_telling(every, y[rows] == 1, y, n_buckets) | _telling_together(every, rows, y, n_buckets))[every]
        rows, (used, terms) = rows[telling], np.unique(every[telling], return_inverse=True)
        balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
        generator = np.random.default_rng(seed)
        model = cls(0.0, np.zeros(len(used)), generator.normal(0, 0.01, (n_factors, len(used))))
        params = np.vstack([model.weights, model.factors])
        first, second, bias_moments = np.zeros_like(params), np.zeros_like(params), np.zeros(2)
        for step in range(1, steps + 1):
            model.weights, model.factors = params[0], params[1:]
            margin, sums = model._parts(terms, rows, len(y))
            error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
            by_term = np.bincount(terms, error[rows], len(used))
            pulls = [np.bincount(terms, (error * s)[rows], len(used)) - f * by_term for s, f in zip(sums, model.factors)]
            gradient = np.vstack([by_term, *pulls]) + decay * params
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient ** 2
            scale = np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            params = params - rate * scale * first / (np.sqrt(second) + 1e-8)
            bias_moments = np.array([0.9, 0.999]) * bias_moments + np.array([0.1 * error.sum(), 0.001 * error.sum() ** 2])
            model.bias -= rate * scale * bias_moments[0] / (np.sqrt(bias_moments[1]) + 1e-8)
        weights, factors = np.zeros(n_buckets), np.zeros((n_factors, n_buckets))
        weights[used], factors[:, used] = params[0], params[1:]
        return cls(float(model.bias), weights, factors)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = 3000, n_buckets: int = 1 << 18,
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the likelihood (0 to 1) that a document is toxic, judged on its whole text.

    The machine is fitted on at most ``max_per_class`` documents of each value
    of ``labels.toxic``, none of them held out, and broadcast (one weight and
    a few factors per bucket). Its only input is the text. A null text is
    scored as an empty one. The columns ``keep`` of ``docs`` (all by default)
    are kept; a column named ``score`` is replaced.
    """
    sample = labelled_sample(docs, labels, "toxic", max_per_class, blocks_per_doc=16)
    hasher = TermHasher(n_buckets)
    machine = FactorizationMachine.fit([hasher.terms("\n".join(blocks)) for _, _, blocks in sample],
                                       [label for _, label, _ in sample], n_buckets)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def make():
        model = shared.value
        terms = TermHasher(n_buckets, model.weights != 0).terms
        return lambda texts: [model.score([terms(text) for text in texts])]

    return with_scores(docs, "score double", make, keep)


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether its label was held out, its toxicity score and the prediction at 0.5."""
    scored = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
