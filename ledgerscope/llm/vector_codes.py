"""Short codes for vectors: product quantization with exact integers.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in that part position's codebook. Codebooks are refined in rounds,
as in k-means. Most parts keep their entry from one round to the next, and bounds
on distances show which do without measuring them anew.

A bound that held in an earlier round is moved by how far the entry has come since
then in a straight line. That is never more than the sum of its steps, so that old
bounds stay useful for longer. It takes the codebooks of all rounds, which are small,
and for each bound the number of the round that it was measured in.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import join_groups, store

LEVELS = 256
# Bounds are stored as 32-bit floats; this share covers their rounding.
ROUNDING = 1e-6
STATE = ("entries array<int>, upper array<float>, lower array<float>, "
         "upper_round array<int>, lower_round array<int>")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """The code of every vector, with its error.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A component ``x``
    counts as the integer ``floor(256 * x)``. Codebooks start as the parts of
    the ``entries`` smallest ids. Each of ``rounds`` rounds assigns every part
    to the nearest entry (squared distance, ties to the lower number), then
    moves each entry to the rounded-down mean of its parts; unused ones stay.

    Returns ``vec_id``, ``code`` (two hexadecimal digits a part, so that
    ``entries`` is at most 256), ``error`` (squared distance to the coded
    vector), ``label_error`` (summed over the label) and ``codebooks_sha256``.

    Rows without a vector, or with a missing or non-finite component, are left
    out. Vectors shorter than the longest one are filled up with zeros, as is
    a length that ``parts`` does not divide. Components are held to a range in
    which distances are exact (beyond 100,000 for 64 components). Missing ids rank last
    and missing labels form one label; of rows that share an id, the smallest
    vector starts an entry. Without vectors the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", "embedding")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    rows = usable.select("vec_id", "label", _levels(parts * width).alias("levels"))
    history = [_first_codebooks(rows, parts, entries, width)]
    if history[0].shape[1]:
        for done in range(rounds):
            rows = store(rows.mapInArrow(_assigner(history), f"{_types(rows, 'vec_id', 'label', 'levels')}, {STATE}"), f"vector_codes_round_{done}")
            history.append(_moved(rows, history[-1]))
    coded = store(rows.mapInArrow(_coder(history), f"{_types(rows, 'vec_id', 'label')}, code string, error long"), "vector_codes")
    sums = coded.groupBy("label").agg(F.count("*").alias("n_rows"), F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, history[-1].ravel())).encode()).hexdigest()
    return join_groups(coded, sums, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _levels(length: int) -> Column:
    """The components as integers, filled up with zeros to ``length``."""
    # Squared distances over all components stay below 2^62.
    most = 1 << (61 - length.bit_length()) // 2
    level = lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(x.cast("double") * LEVELS))).cast("long")
    filled = F.concat(F.transform("embedding", level), F.array_repeat(F.lit(0).cast("long"), length))
    return F.slice(filled, 1, length)


def _types(rows: DataFrame, *names: str) -> str:
    return ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in names)


def _first_codebooks(rows: DataFrame, parts: int, entries: int, width: int) -> np.ndarray:
    """Shape (parts, entries, width); fewer entries if there are fewer ids."""
    smallest = [r[0] for r in rows.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(entries).collect()]
    known = [i for i in smallest if i is not None]
    chosen = F.col("vec_id").isin(known) | (F.lit(None in smallest) & F.col("vec_id").isNull())
    seeds = rows.where(chosen).groupBy("vec_id").agg(F.min("levels").alias("levels")).orderBy(F.asc_nulls_last("vec_id")).collect()
    levels = np.array([r["levels"] for r in seeds], np.int64).reshape(len(seeds), parts, width)
    return np.ascontiguousarray(levels.transpose(1, 0, 2))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of equally long arrays, one row each."""
    return batch[name].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _arrays(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    n, length = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * length, pa.int32()), pa.array(matrix.ravel(), kind))


def _assigner(history: list[np.ndarray]):
    """Gives every part its nearest entry of the newest codebooks, with bounds."""
    def batches(frames):
        nearest = NearestEntries(history)
        for batch in frames:
            if not batch.num_rows:
                continue
            state = nearest.assign(_matrix(batch, "levels"), _state(batch))
            kinds = (pa.int32(), pa.float32(), pa.float32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["levels"], *map(_arrays, state, kinds)],
                ["vec_id", "label", "levels", "entries", "upper", "lower", "upper_round", "lower_round"])

    return batches


def _coder(history: list[np.ndarray]):
    """The final code and error of every vector."""
    def batches(frames):
        nearest = NearestEntries(history)
        for batch in frames:
            if not batch.num_rows:
                continue
            levels = _matrix(batch, "levels")
            entries = nearest.assign(levels, _state(batch))[0]
            codes = [bytes(row).hex() for row in entries.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(nearest.errors(levels, entries).sum(1))],
                ["vec_id", "label", "code", "error"])

    return batches


def _state(batch: pa.RecordBatch) -> list[np.ndarray] | None:
    """What an earlier round has stored, if there was one."""
    if "entries" not in batch.schema.names:
        return None
    return [_matrix(batch, name).copy() for name in ("entries", "upper", "lower", "upper_round", "lower_round")]


class NearestEntries:
    """Nearest codebook entries, with distances measured only where bounds leave a doubt."""

    def __init__(self, history: list[np.ndarray]):
        self.books, self.now = history[-1], len(history) - 1
        # Net displacement of each entry since each round, and the largest one among the others.
        self.moved = np.sqrt([((self.books - old) ** 2).sum(2) for old in history])
        self.others_moved = np.zeros_like(self.moved)
        if self.books.shape[1] > 1:
            top = np.sort(self.moved, axis=2)[..., -2:]
            is_top = self.moved == top[..., 1:]
            self.others_moved = np.where(is_top, np.where(is_top.sum(2, keepdims=True) > 1, top[..., 1:], top[..., :1]), top[..., 1:])
        self.measured = self.seen = 0

    def assign(self, levels: np.ndarray, state: list[np.ndarray] | None) -> list[np.ndarray]:
        """``entries``, ``upper``, ``lower``, ``upper_round`` and ``lower_round``, a column for each part.

        ``upper`` bounds the distance to the entry from above, and ``lower``
        the distance to every other entry from below.
        """
        n, (parts, _, width) = len(levels), self.books.shape
        levels = levels.reshape(n, parts, width)
        if state is None:
            state = [np.zeros((n, parts), kind) for kind in (np.int32, np.float32, np.float32, np.int32, np.int32)]
            doubtful = np.ones((n, parts), bool)
        else:
            entries, upper, lower, upper_round, lower_round = state
            part = np.arange(parts)
            least = lower * (1 - ROUNDING) - self.others_moved[lower_round, part, entries]
            doubtful = upper * (1 + ROUNDING) + self.moved[upper_round, part, entries] >= least - ROUNDING
            # The distance to the own entry is cheap and often settles it.
            row, part = np.nonzero(doubtful)
            own = np.sqrt(((levels[row, part] - self.books[part, entries[row, part]]) ** 2).sum(1))
            upper[row, part], upper_round[row, part] = own, self.now
            doubtful[row, part] = own * (1 + ROUNDING) >= least[row, part] - ROUNDING
        self.seen += doubtful.size
        self.measured += int(doubtful.sum())
        for part in range(parts):
            rows = np.flatnonzero(doubtful[:, part])
            if len(rows):
                self._measure(levels[rows, part], part, rows, state)
        return state

    def _measure(self, levels: np.ndarray, part: int, rows: np.ndarray, state: list[np.ndarray]) -> None:
        """Compare some vectors' part with every entry."""
        entries, upper, lower, upper_round, lower_round = state
        book = self.books[part]
        squares = (levels ** 2).sum(1)[:, None] + (book ** 2).sum(1) - 2 * (levels @ book.T)
        nearest = squares.argmin(1)
        entries[rows, part] = nearest
        upper[rows, part] = np.sqrt(squares[np.arange(len(rows)), nearest])
        squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        lower[rows, part] = np.sqrt(squares.min(1))
        upper_round[rows, part] = lower_round[rows, part] = self.now

    def errors(self, levels: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Squared distance of each part to its entry."""
        parts, _, width = self.books.shape
        return ((levels.reshape(-1, parts, width) - self.books[np.arange(parts), entries]) ** 2).sum(2)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down.

    Tasks add up their own vectors; what reaches the driver has the size of the
    codebooks, whatever the number of vectors.
    """
    parts, entries, width = books.shape

    def sums(frames):
        totals, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in frames:
            if batch.num_rows:
                chosen, part = _matrix(batch, "entries"), np.arange(parts)
                np.add.at(totals, (part, chosen), _matrix(batch, "levels").reshape(-1, parts, width))
                np.add.at(counts, (part, chosen), 1)
        cells = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells), pa.array(totals.ravel()[cells]), pa.array(np.repeat(counts.ravel(), width)[cells])], ["cell", "total", "n"])

    summed = (rows.select("levels", "entries").mapInArrow(sums, "cell long, total long, n long")
              .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
    moved = books.copy().ravel()
    for r in summed:
        moved[r["cell"]] = r["total"] // r["n"]
    return moved.reshape(books.shape)
