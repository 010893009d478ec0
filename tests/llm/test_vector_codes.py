"""Vector codes against k-means that measures every distance."""

import hashlib
import math

import numpy as np
import pytest

from ledgerscope.llm import vector_codes

PARTS, ENTRIES = 4, 8


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors in clusters, with equal, broken, short and missing ones."""
    draw = np.random.default_rng(7)
    rows = [(i, [float(x) for x in draw.normal(i % 5, 0.3, 12)], i % 3 if i % 7 else None, "x") for i in range(300)]
    rows += [(300, None, 1, "x"), (301, [math.nan] * 12, 1, "x"), (302, [None] * 12, 1, "x"), (303, [math.inf] + [0.0] * 11, 1, "x"),
             (304, [1.0, 2.0], 2, "x"), (305, [], 2, "x"), rows[5], (5, [0.0] * 12, 0, "x"), (None, [9.5] * 12, None, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, entries string").repartition(5)


def plain_codes(rows, rounds):
    kept = [r for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    levels = [[math.floor(256 * x) for x in r["embedding"]] + [0] * (12 - len(r["embedding"])) for r in kept]
    first = {}
    for r, level in zip(kept, levels):
        first[r["vec_id"]] = min(level, first.get(r["vec_id"], level))
    ids = sorted(first, key=lambda i: (i is None, i))[:ENTRIES]
    cut = lambda level, part: level[part * 3:part * 3 + 3]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(first[i], part) for i in ids] for part in range(PARTS)]
    nearest = lambda level: [min(range(len(book)), key=lambda j: (distance(cut(level, part), book[j]), j)) for part, book in enumerate(books)]
    for _ in range(rounds):
        chosen = [nearest(level) for level in levels]
        for part, book in enumerate(books):
            for j in range(len(book)):
                if own := [cut(level, part) for level, entries in zip(levels, chosen) if entries[part] == j]:
                    book[j] = [sum(column) // len(own) for column in zip(*own)]
    chosen = [nearest(level) for level in levels]
    errors = [sum(distance(cut(level, part), books[part][j]) for part, j in enumerate(entries)) for level, entries in zip(levels, chosen)]
    sums = {}
    for r, error in zip(kept, errors):
        sums[r["label"]] = sums.get(r["label"], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(r["vec_id"], bytes(entries).hex(), error, sums[r["label"]], digest) for r, entries, error in zip(kept, chosen, errors)]


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_codes_equal_plain_kmeans(vectors, rounds):
    got = vector_codes.compress(vectors, PARTS, ENTRIES, rounds).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_codes(vectors.collect(), rounds), key=str)


def test_without_vectors(vectors):
    assert vector_codes.compress(vectors.where("false")).count() == 0
    assert vector_codes.compress(vectors.where("embedding IS NULL")).count() == 0


def test_bounds_spare_distances():
    draw = np.random.default_rng(3)
    levels = np.floor(draw.normal(0, 20, (500, 8)) + 300 * draw.integers(0, 6, (500, 1))).astype(np.int64)
    history, state = [levels[:20].reshape(20, 2, 4).transpose(1, 0, 2)], None
    for _ in range(5):
        nearest = vector_codes.NearestEntries(history)
        state = nearest.assign(levels, state)
        full = vector_codes.NearestEntries(history).assign(levels, None)
        assert (state[0] == full[0]).all()
        moved = history[-1].copy()
        for part in range(2):
            for j in range(20):
                if (own := state[0][:, part] == j).any():
                    moved[part, j] = levels[own, part * 4:part * 4 + 4].sum(0) // own.sum()
        history.append(moved)
    assert nearest.measured < nearest.seen / 2
