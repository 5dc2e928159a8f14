"""Quality scoring by how well dictionaries of good and of bad text compress a document."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import held_out, labelled_sample, table, with_scores

BLOCK = 2048
LEVEL = 3


def build_dictionary(blocks: Sequence[bytes], size: int) -> bytes:
    """A zstandard dictionary trained on the blocks, or their plain text where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, list(blocks)).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:].ljust(8, b" ")


class CompressionFeatures:
    """Compressed sizes of a text with the dictionary of good text, with that of bad text, and with none.

    Texts are compressed in blocks, so that a long document is measured
    against the dictionaries throughout, not against its own beginning.
    """

    def __init__(self, good: bytes, bad: bytes):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.coders = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d))
                       for d in (good, bad)]

    def __call__(self, text: str) -> tuple[float, float, float]:
        """The difference of both sizes over their sum, the size over the text's, and the text's log length."""
        data = text.encode("utf-8", "replace")
        sizes = [sum(len(coder.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK))
                 for coder in (*self.coders, self.plain)]
        return ((sizes[1] - sizes[0]) / max(1, sizes[0] + sizes[1]), sizes[2] / max(1, len(data)),
                float(np.log1p(len(data))))


def _expanded(features: np.ndarray) -> np.ndarray:
    difference, ratio, length = features.T
    return np.stack([np.ones(len(features)), difference * 10, ratio, length / 10, difference * ratio * 10,
                     ratio ** 2, difference * length], axis=1)


@dataclass
class CompressionClassifier:
    """Both dictionaries, and the logistic curve that turns their size difference into a probability."""

    good: bytes
    bad: bytes
    curve: np.ndarray

    def score(self, features: Sequence[tuple[float, float, float]]) -> np.ndarray:
        margin = _expanded(np.array(features, dtype=float).reshape(-1, 3)) @ self.curve
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    @classmethod
    def fit(cls, sample: Sequence[tuple[str, int, list[str]]], dictionary_bytes: int = 112_640,
            ridge: float = 1e-3) -> CompressionClassifier:
        """Every other document of a class goes into its dictionary; the rest calibrate the curve.

        The curve is a ridge logistic regression, solved by Newton's method.
        """
        blocks, calibration, seen = ([], []), [], [0, 0]
        for _, label, texts in sample:
            seen[label] += 1
            if seen[label] % 2:
                blocks[label].extend(t.encode("utf-8", "replace") for t in texts if t)
            else:
                calibration.append(("".join(texts), label))
        model = cls(build_dictionary(blocks[1], dictionary_bytes), build_dictionary(blocks[0], dictionary_bytes),
                    np.zeros(7))
        labels = np.array([label for _, label in calibration], dtype=float)
        if len(set(labels)) < 2:
            share = min(max(seen[1] / max(1, sum(seen)), 0.01), 0.99)
            model.curve[0] = np.log(share / (1 - share))
            return model
        measure = CompressionFeatures(model.good, model.bad)
        x = _expanded(np.array([measure(text) for text, _ in calibration]))
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ model.curve, -30, 30)))
            slope = x.T @ (p - labels) / len(x) + ridge * model.curve
            bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(x.shape[1])
            model.curve = model.curve - np.linalg.solve(bend, slope)
        return model


def score_quality(docs: DataFrame, labels: DataFrame, max_per_class: int = 3000,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the likelihood (0 to 1) that a document is good, judged on its whole text.

    The dictionaries and the curve are fitted on at most ``max_per_class``
    documents of each value of ``labels.quality``, none of them held out, and
    broadcast (two dictionaries of fixed size). Their only input is the text.
    A null text is scored as an empty one. The columns ``keep`` of ``docs``
    (all by default) are kept; a column named ``score`` is replaced.
    """
    model = CompressionClassifier.fit(labelled_sample(docs, labels, "quality", max_per_class))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        classifier = shared.value
        measure = CompressionFeatures(classifier.good, classifier.bad)
        return lambda texts: [classifier.score([measure(text) for text in texts])]

    return with_scores(docs, "score double", make, keep)


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether its label was held out, its quality score and the prediction at 0.3."""
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
