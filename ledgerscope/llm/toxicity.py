"""Toxicity scores from subword embeddings.

A text is the average of the embeddings of its character n-grams, followed by a
linear softmax; both are trained together. An unseen spelling shares most of
its n-grams with the known one and so gets a similar vector. Frequent n-grams
weigh less in the average, and those that few labelled texts have count as zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import collect_sample, map_texts, text_of

LENGTHS = range(3, 7)
BUCKET_BITS = 18
# Bytes between words, which also frame a word's first and last n-gram.
GAP = 32
FOLDED = np.arange(256, dtype=np.uint32)
FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = GAP
# Texts are hashed in slices that start so many n-grams, which bounds memory.
SLICE = 1 << 20
# Scale of the averaged vectors: one harmful word among hundreds must tell.
GAIN = 300.0
# An n-gram with this share of a text's n-grams, on average, weighs half.
COMMON = 1e-4
# The part of the labelled texts that must have an n-gram for its vector to be learned.
LEAST_TEXTS = 0.01


def subwords(text: str):
    """The buckets of all n-grams of a text, array by array.

    N-grams are counted in bytes of the lower-case text. They lie within one
    word and the gaps around it.
    """
    text = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    framed = np.concatenate([[GAP], FOLDED[text], [GAP]]).astype(np.uint32)
    for start in range(0, len(framed), SLICE):
        data = framed[start:start + SLICE + LENGTHS[-1] - 1]
        hashed, within = data * np.uint32(0x9E3779B1), np.ones(len(data), bool)
        for n in range(2, min(LENGTHS[-1], len(data)) + 1):
            hashed = hashed[:-1] * np.uint32(0x01000193) + data[n - 1:]
            within = within[:-1] & (data[n - 2:-1] != GAP) if n > 2 else within[:-1]
            if n in LENGTHS:
                mixed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x85EBCA6B)
                yield (mixed >> np.uint32(32 - BUCKET_BITS))[:SLICE][within[:SLICE]]


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's buckets and the share of its n-grams that each holds."""
    ids, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *subwords(text)]), return_counts=True)
    return ids.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """What each bucket adds to the log odds of a harmful text, and their base."""

    weights: np.ndarray
    base: float

    def score(self, text: str) -> float:
        total, n = 0.0, 0
        for ids in subwords(text):
            total, n = total + float(self.weights[ids].sum(dtype=np.float64)), n + len(ids)
        return float(1 / (1 + np.exp(-np.clip(self.base + total / max(n, 1), -500, 500))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, share: float, dim: int = 4, epochs: int = 6,
          rate: float = 0.3, batch: int = 32, seed: int = 0) -> ToxicityModel:
    """Fit embeddings and softmax together by stochastic gradient descent.

    ``share`` is the true share of toxic texts; the bags may hold more of them.
    Step sizes follow AdaGrad, one for each bucket. They start small, so that
    a vector grows with the number of texts that speak for it.
    """
    weigh = _bucket_weights(bags)
    bags = [(ids[known], shares[known] * weigh[ids[known]]) for ids, shares in bags for known in [weigh[ids] > 0]]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, dim)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (dim, 2)).astype(np.float32)
    vector_steps, softmax_steps = np.ones(len(vectors), np.float32), np.ones((dim, 2), np.float32)
    trained = float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3))
    bias = np.log([1 - trained, trained]).astype(np.float32)
    full = np.flatnonzero([len(ids) > 0 for ids, _ in bags])
    for _ in range(epochs):
        order = rng.permutation(full)
        for some in np.split(order, range(batch, len(order), batch)):
            if not len(some):
                continue
            ids, weights = (np.concatenate(part) for part in zip(*(bags[i] for i in some)))
            sizes = np.array([len(bags[i][0]) for i in some])
            weights = weights[:, None] * np.float32(GAIN)
            means = np.add.reduceat(vectors[ids] * weights, np.cumsum(sizes) - sizes)
            odds = np.exp((z := means @ softmax + bias) - z.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True) - np.eye(2, dtype=np.float32)[toxic[some]]
            spread = np.repeat(error @ softmax.T, sizes, axis=0) * weights
            touched, place = np.unique(ids, return_inverse=True)
            slope = np.stack([np.bincount(place, spread[:, k], len(touched)) for k in range(dim)], 1)
            vector_steps[touched] += (slope ** 2).mean(1)
            vectors[touched] -= rate * slope / np.sqrt(vector_steps[touched])[:, None]
            slope = means.T @ error
            softmax_steps += slope ** 2
            softmax -= rate * slope / np.sqrt(softmax_steps)
            bias -= 0.01 * error.mean(0)
    share = float(np.clip(share, 1e-3, 1 - 1e-3))
    base = float(bias[1] - bias[0]) + np.log(share / (1 - share)) - np.log(trained / (1 - trained))
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]) * np.float32(GAIN) * weigh, float(base))


def _bucket_weights(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """How much each bucket counts in the average, from 0 to 1."""
    shares, texts = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for ids, share in bags:
        shares[ids] += share
        texts[ids] += 1
    weights = COMMON / (COMMON + shares / max(len(bags), 1))
    return np.where(texts >= max(LEAST_TEXTS * len(bags), 1), weights, 0).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000,
                 max_bytes: int = 1 << 28) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labelled`` labelled documents are used, up to half of them
    toxic, chosen by a hash of their ``doc_id``. Their n-gram shares are
    counted in Spark, and only those reach the driver, about 20 kB for each
    and at most ``max_bytes`` for all.
    Without labels of both kinds all texts get the same score.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2)
              for kind in (0, 1)]
    texts = docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def batches(tables):
        for batch in tables:
            bags = [bag(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([ids.tobytes() for ids, _ in bags], pa.binary()),
                 pa.array([s.tobytes() for _, s in bags], pa.binary())], ["doc_id", "toxic", "ids", "shares"])

    rows = collect_sample(texts.select(F.col("doc_id").cast("string"), "toxic", "text").mapInArrow(
        batches, "doc_id string, toxic int, ids binary, shares binary"), max_bytes)
    shares = known.agg(F.avg("toxic")).first()[0]
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 10.0 * ((shares or 0) > 0.5) - 5.0)
    bags = [(np.frombuffer(i, np.int32), np.frombuffer(s, np.float32)) for i, s in zip(rows["ids"], rows["shares"])]
    return train(bags, rows["toxic"].to_numpy(), shares)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``row_id``, ``doc_id`` and ``score``, the probability that a text is
    toxic, from the whole text alone. Missing and empty texts get the base rate."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    return map_texts(docs, lambda texts: pa.array(map(sent.value.score, texts), pa.float64()), "score double")
