"""Score the quality of texts with a linear model over naive Bayes features.

A text is turned into shapes: each word becomes its pattern of lower case, capitals, digits and
signs, or a repeat mark if it equals the word before. Its features are which n-grams of shapes
occur in it, however often, and how varied its words are. Every indicator is scaled by the log
ratio of its frequency in good and in poor texts, and a linear model with hinge loss is fitted to
the scaled indicators by dual coordinate descent.

The log ratios come from all labelled texts, counted by Spark. The linear model is fitted to at most
``MAX_FITTED`` of them, which bounds what reaches the driver.

Null and empty texts have no words and get the score of a text with no feature but that.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import map_columns
from tally.llm.labels import is_held_out
from tally.session import run_dir
from tally.sources.tables import read_table

FEATURES = 1 << 13
ORDERS = (1, 2, 3)
#: Labelled texts that the linear model is fitted to, chosen by a hash of their id.
MAX_FITTED = 8_000
PASSES = 30
#: Weight of one training text against the size of the weights.
COST = 0.1
#: Score from which a text counts as good.
THRESHOLD = 0.3

_SHAPES = bytes(
    ord("a") if 97 <= b <= 122 or b > 127
    else ord("A") if 65 <= b <= 90
    else ord("0") if 48 <= b <= 57
    else b
    for b in range(256)
)
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)


class Shapes(dict):
    """Numbers of words' shapes, remembered by word; a full memory starts again."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.LIMIT:
            self.clear()
        shape = zlib.crc32(_RUNS.sub(rb"\1", word.translate(_SHAPES)))
        self[word] = shape
        return shape


_shapes = Shapes()


def features(text: str | None) -> np.ndarray:
    """Ascending numbers of the features that the whole text has."""
    words = text.encode("utf-8", "replace").split() if text else []
    if not words:
        return np.array([0])
    shapes = np.fromiter(map(_shapes.__getitem__, words), np.uint64, len(words))
    repeats = [False, *(a == b for a, b in zip(words, words[1:], strict=False))]
    shapes[np.array(repeats)] = 1
    variety = len(set(words)) * 8 // len(words)
    length = min(len(words), 1 << 12).bit_length()
    found = [np.array([1 + variety, 16 + length], np.uint64)]
    window = shapes
    for order in ORDERS:
        if order > 1:
            window = window[:-1] * np.uint64(0x9E3779B97F4A7C15) + shapes[order - 1 :]
        mixed = (window + np.uint64(order)) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(32 + (mixed >> np.uint64(32)) % np.uint64(FEATURES - 32))
    return np.unique(np.concatenate(found)).astype(np.int64)


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights that separate rows of scaled indicators, by dual coordinate descent.

    Each step solves for one text's share in the weights exactly; the squared hinge loss keeps
    every share finite, also for texts that no plane separates.
    """
    weights = np.zeros(len(scale))
    shares = np.zeros(len(rows))
    curve = 0.5 / COST
    sizes = [float(scale[row] @ scale[row]) + curve for row in rows]
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            row, label = rows[i], labels[i]
            slope = label * (weights[row] @ scale[row]) - 1 + curve * shares[i]
            share = max(0.0, shares[i] - slope / sizes[i])
            if share != shares[i]:
                weights[row] += (share - shares[i]) * label * scale[row]
                shares[i] = share
    return weights


class QualityModel:
    """Scaled linear weights and a logistic curve that turns margins into chances."""

    def __init__(self, good: np.ndarray, poor: np.ndarray, sample: list[tuple[np.ndarray, int]]):
        good, poor = good + 1.0, poor + 1.0
        scale = np.log(good / good.sum()) - np.log(poor / poor.sum())
        rows = [row for row, _ in sample]
        labels = np.array([1 if label else -1 for _, label in sample])
        self.weights = fit_hinge(rows, labels, scale) * scale
        self.slope, self.shift = self._curve(np.array([self.margin(r) for r in rows]), labels > 0)

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row].sum())

    @staticmethod
    def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
        """Logistic regression of the labels on the margins, by Newton's method."""
        slope, shift = 1.0, 0.0
        if not len(margins):
            return slope, shift
        inputs = np.stack([margins, np.ones(len(margins))])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
            slant = inputs @ (good - chance) - 1e-2 * np.array([slope - 1, shift])
            bend = (inputs * (chance * (1 - chance))) @ inputs.T + 1e-2 * np.eye(2)
            step = np.linalg.solve(bend, slant)
            slope, shift = slope + float(np.clip(step[0], -1, 1)), shift + float(
                np.clip(step[1], -1, 1)
            )
        return max(slope, 1e-3), shift

    def score(self, text: str | None) -> float:
        margin = self.slope * self.margin(features(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def with_features(rows: DataFrame) -> DataFrame:
    """(doc_id, features) of rows with the columns doc_id and text."""
    return map_columns(
        rows.select("doc_id", "text"),
        lambda doc_ids, texts: {"doc_id": doc_ids, "features": list(map(features, texts))},
        "doc_id bigint, features array<int>",
    )


def fit_quality(rows: DataFrame) -> QualityModel:
    """Learn from rows of (doc_id, features, quality); quality is 0 or 1.

    ``rows`` is read twice.
    """
    counted = (
        rows.select("quality", F.explode("features").alias("feature"))
        .groupBy("quality", "feature")
        .count()
        .toPandas()
    )
    counts = np.zeros((2, FEATURES))
    counts[counted["quality"], counted["feature"]] = counted["count"]
    chosen = (
        rows.select(F.xxhash64("doc_id").alias("order"), "doc_id", "features", "quality")
        .orderBy("order", "doc_id")
        .limit(MAX_FITTED)
        .toPandas()
    )
    sample = list(zip(chosen["features"], chosen["quality"], strict=True))
    return QualityModel(counts[1], counts[0], sample)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labelled ones that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = (
        read_table(spark, tables_dir, "labels")
        .filter("quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
    )
    path = run_dir(spark, "quality-features")
    learnt = with_features(documents.filter(~is_held_out()))
    learnt.join(labels, "doc_id").write.parquet(path)
    model = spark.sparkContext.broadcast(fit_quality(spark.read.parquet(path)))

    def work(doc_ids: list, held_out: list[bool], texts: list[str | None]) -> dict:
        scores = list(map(model.value.score, texts))
        return {"doc_id": doc_ids, "held_out": held_out, "score": scores,
                "predicted": [int(score >= THRESHOLD) for score in scores]}

    return map_columns(
        documents.select("doc_id", is_held_out().alias("held_out"), "text"),
        work,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
