"""Text quality, line by line.

A linear-chain conditional random field labels every line of a text good or
bad from what the line and its neighbours look like. The probabilities of its
lines, weighted by their length, make up a document's quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import collect_sample, map_texts, text_of

SYMBOLS, CAPITALS, MARKS = b"#*$%&|<>=_~^{}[]\\", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?"
# Each measure of a line becomes indicators of the thresholds that it exceeds.
THRESHOLDS = {
    "symbols_per_word": (0.05, 0.3, 0.7),
    "capitals_per_byte": (0.1, 0.4),
    "marks_per_word": (0.1, 0.5),
    "repeated_words": (0.2, 0.5, 0.8),
    "words": (0, 3, 12),
    "bytes_per_word": (3, 12),
    "seen_before": (0,),
}
FEATURES = sum(map(len, THRESHOLDS.values()))
WIDTH = 3 * FEATURES + 1


def line_measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each line, in the order of ``THRESHOLDS``, and its bytes."""
    seen, rows, sizes = set(), [], []
    for line in text.encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        n, size = max(len(words), 1), max(len(line), 1)
        rows.append(((len(line) - len(line.translate(None, SYMBOLS))) / n,
                     (len(line) - len(line.translate(None, CAPITALS))) / size,
                     (len(line) - len(line.translate(None, MARKS))) / n,
                     1 - len(set(words)) / n if words else 0.0, len(words), len(line) / n, bool(words) and line in seen))
        sizes.append(len(line))
        seen.add(line)
    return np.array(rows, np.float32), np.array(sizes, np.int64)


def line_features(measures: np.ndarray) -> np.ndarray:
    """Indicators of each line, of the one before and the one after, and a constant."""
    own = np.concatenate([measures[:, k, None] > np.array(cuts, np.float32) for k, cuts in enumerate(THRESHOLDS.values())], 1)
    features = np.zeros((len(own), WIDTH), np.float32)
    features[:, :FEATURES], features[:, -1] = own, 1
    features[1:, FEATURES:2 * FEATURES] = own[:-1]
    features[:-1, 2 * FEATURES:-1] = own[1:]
    return features


@dataclass
class LineField:
    """Weights of a line's features for being good, and of two lines' labels in a row."""

    weights: np.ndarray
    steps: np.ndarray
    prior: float = 0.5
    cut: float = 0.5

    def marginals(self, odds: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """The probability of each line to be good, and the expected number of
        each pair of labels in a row, by forward-backward over all texts at once.

        ``odds`` has each text's log odds by line. Longer texts come first at
        every step, so that the shorter ones simply end."""
        order = sorted(range(len(odds)), key=lambda i: -len(odds[i]))
        sizes = np.array([len(odds[i]) for i in order])
        starts = np.cumsum(sizes) - sizes
        flat = np.concatenate([odds[i] for i in order])
        local = np.stack([1 / (1 + np.exp(np.clip(flat, -30, 30))), 1 / (1 + np.exp(np.clip(-flat, -30, 30)))], 1)
        step, ahead, back = np.exp(self.steps), local.copy(), np.ones_like(local)
        alive = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(sizes[0] + 1)]
        ahead /= ahead.sum(1, keepdims=True)
        for t in range(1, sizes[0]):
            here = starts[:alive[t]] + t
            value = ahead[here - 1] @ step * local[here]
            ahead[here] = value / value.sum(1, keepdims=True)
        for t in range(sizes[0] - 1, 0, -1):
            here = starts[:alive[t]] + t
            value = (back[here] * local[here]) @ step.T
            back[here - 1] = value / value.sum(1, keepdims=True)
        both = ahead * back
        both /= both.sum(1, keepdims=True)
        later = np.ones(len(flat), bool)
        later[starts] = False
        at = np.flatnonzero(later)
        pairs = ahead[at - 1][:, :, None] * step * (local[at] * back[at])[:, None, :]
        pairs = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        good = [np.zeros(0)] * len(odds)
        for i, start, size in zip(order, starts, sizes):
            good[i] = both[start:start + size, 1]
        return good, pairs

    def scores(self, texts: list[str]) -> list[float]:
        """The quality of each text from 0 to 1."""
        measured = [line_measures(t) for t in texts]
        good, _ = self.marginals([line_features(m) @ self.weights for m, _ in measured])
        return [self._stretched(float(g @ size / size.sum())) if size.sum() else self.prior
                for g, (_, size) in zip(good, measured)]

    def _stretched(self, share: float) -> float:
        """Move the share of good text that parts good from poor documents to 0.5."""
        return share / self.cut / 2 if share < self.cut else 1 - (1 - share) / (1 - self.cut) / 2


def train(features: list[np.ndarray], sizes: list[np.ndarray], good: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineField:
    """Fit the field by gradient ascent (Adam) on texts whose lines all carry
    the text's label, then the share of good text that parts the two kinds."""
    field = LineField(np.zeros(WIDTH), np.zeros((2, 2)), float(good.mean()))
    weight = np.repeat(1.0 / np.array([len(f) for f in features]), [len(f) for f in features])
    flat, label = np.concatenate(features), np.repeat(good, [len(f) for f in features])
    held = sum((max(len(f) - 1, 0) * np.diag([1.0 - g, g]) for f, g in zip(features, good)), np.zeros((2, 2)))
    ends = np.cumsum([len(f) for f in features])[:-1]
    first, second = np.zeros(WIDTH + 4), np.zeros(WIDTH + 4)
    for i in range(1, rounds + 1):
        marginal, pairs = field.marginals(np.split(flat @ field.weights, ends))
        slope = np.concatenate([((label - np.concatenate(marginal)) * weight) @ flat / len(features) - 1e-4 * field.weights,
                                ((held - pairs) / max(len(flat), 1) - 1e-2 * field.steps).ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = rate * first / (1 - 0.9 ** i) / (np.sqrt(second / (1 - 0.99 ** i)) + 1e-8)
        field.weights, field.steps = field.weights + move[:WIDTH], field.steps + move[WIDTH:].reshape(2, 2)
    marginal, _ = field.marginals(np.split(flat @ field.weights, ends))
    shares = np.array([m @ s / max(s.sum(), 1) for m, s in zip(marginal, sizes)])
    cuts = np.linspace(0.05, 0.95, 91)
    right = [((shares >= c) == (good == 1)).mean() for c in cuts]
    field.cut = float(np.median(cuts[np.array(right) == max(right)]))
    return field


def fit_line_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000,
                     max_bytes: int = 1 << 28) -> LineField:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their ``doc_id``; only the measures of their lines reach the driver, at
    most ``max_bytes``.
    Without labels of both kinds every line gets the labels' mean.
    """
    known = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def batches(frames):
        for frame in frames:
            found = [line_measures(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "quality": frame["quality"],
                                "measures": [m.tobytes() for m, _ in found], "sizes": [s.tobytes() for _, s in found]})

    rows = collect_sample(docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(known), "doc_id")
                          .select(F.col("doc_id").cast("string"), "quality", "text")
                          .mapInPandas(batches, "doc_id string, quality int, measures binary, sizes binary"), max_bytes)
    if rows["quality"].nunique() < 2:
        prior = float(rows["quality"].mean()) if len(rows) else 0.5
        constant = np.zeros(WIDTH)
        constant[-1] = 20 * prior - 10
        return LineField(constant, np.zeros((2, 2)), prior)
    features = [line_features(np.frombuffer(m, np.float32).reshape(-1, len(THRESHOLDS))) for m in rows["measures"]]
    return train(features, [np.frombuffer(s, np.int64) for s in rows["sizes"]], rows["quality"].to_numpy(float))


def score_line_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``row_id``, ``doc_id`` and ``score``, the quality of each whole text from
    0 to 1. Missing and empty texts get the share of good documents."""
    return map_texts(docs, lambda texts: pa.array(field.scores(texts) if texts else [], pa.float64()), "score double")
