"""Compressing vectors to one small code per part.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry of that part's codebook. The codebooks are fitted on all vectors; each round moves
only sums per entry between tasks. All arithmetic is on whole numbers, so results do not
depend on how the rows are spread.

Nearest entries are found through a grid. A part's cell is its coordinates in steps of
CELL. An entry is out of question for a whole cell if some other entry is nearer at every
point of the cell's box. Each worker remembers the entries that are left for each cell it
has met, and measures the distances to those alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, fresh_name, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # steps per unit: a component x becomes floor(SCALE * x)
CELL = 512  # edge of a grid cell, in steps
# Greatest component in steps, for which squared distances stay whole 64-bit numbers.
MAX_STEPS = 2**26
CACHED_CELLS = 200_000  # cells remembered for a part; beyond that it starts anew

_worker: dict = {}  # the cells of the latest codebooks, kept between batches and tasks


class GridCells:
    """Nearest entries of one part's codebook, ties to the lower number."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.known: dict[bytes, np.ndarray] = {}
        e = entries.astype(float)
        # |x - f|^2 - |x - e|^2 = 2 x (e - f) + |f|^2 - |e|^2, for every e and f.
        self.slopes = 2 * (e[:, None] - e[None])
        squares = (e**2).sum(1)
        # The greatest value in a box is the one at its middle plus this share of the edge.
        self.rest = squares[None] - squares[:, None] + np.abs(self.slopes).sum(2) * (CELL - 1) / 2
        # Far above the rounding errors of the test, so that none of them rules out an entry.
        self.margin = 1e-6 * (1 + squares.max(initial=0))

    def left_in(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other one beats in its whole box."""
        middles = cells * float(CELL) + (CELL - 1) / 2
        greatest = np.tensordot(middles, self.slopes, axes=(1, 2)) + self.rest
        return ~(greatest < -self.margin - 1e-9 * np.abs(middles).max(initial=0) ** 2).any(axis=2)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        cells, inverse = np.unique(points // CELL, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > CACHED_CELLS:
            self.known.clear()
            new = list(range(len(keys)))
        if new:
            self.known.update(zip([keys[i] for i in new], self.left_in(cells[new])))
        return np.array([self.known[key] for key in keys])[inverse.ravel()]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and its squared distance."""
        rows, entries = np.nonzero(self.candidates(points))
        distances = ((points[rows] - self.entries[entries]) ** 2).sum(axis=1)
        starts = np.searchsorted(rows, np.arange(len(points)))
        least = np.minimum.reduceat(distances, starts)
        hits = np.flatnonzero(distances == least[rows])
        first = hits[np.searchsorted(rows[hits], np.arange(len(points)))]
        return entries[first], least


def _cells_of(codebooks: np.ndarray) -> list[GridCells]:
    key = codebooks.tobytes()
    if _worker.get("key") != key:
        _worker.update(key=key, cells=[GridCells(part) for part in codebooks])
    return _worker["cells"]


def in_steps(vectors: pd.Series, parts: int = PARTS) -> np.ndarray:
    """Vectors of one length as whole numbers, (vectors, parts, length of a part)."""
    steps = np.floor(SCALE * np.stack(vectors.to_numpy()).astype(float))
    if np.abs(steps).max(initial=0) > MAX_STEPS:
        raise ValueError(f"vector components must lie within {MAX_STEPS // SCALE} of zero")
    return steps.astype(np.int64).reshape(len(steps), parts, -1)


def is_complete(vector: Column) -> Column:
    """Whether a vector has components and all of them are numbers."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & numbers, F.lit(False))


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it, rounded
    down; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((parts, entries), np.int64)
        totals = np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            if len(batch):
                points = in_steps(batch.iloc[:, 0], parts)
                for p, cells in enumerate(_cells_of(codebooks)):
                    codes, _ = cells.nearest(points[:, p])
                    counts[p] += np.bincount(codes, minlength=entries)
                    np.add.at(totals[p], codes, points[:, p])
        slots = np.arange(codebooks.size)
        yield pd.DataFrame({"slot": slots, "n": counts.ravel()[slots // width], "total": totals.ravel()})

    # One row per component of the codebooks reaches the driver, whatever the input.
    sums = (vectors.mapInPandas(summed, "slot long, n long, total long")
            .groupBy("slot").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).filter("n > 0").collect())
    moved = codebooks.ravel().copy()
    for row in sums:
        moved[row["slot"]] = row["total"] // row["n"]
    return moved.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, key: str, column: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) fitted on all vectors of ``column``.

    They start from the vectors with the smallest ``key``; of equal keys the smaller
    vector comes first. With fewer vectors than ``entries`` there are as many entries as
    vectors, and none in an empty table. All vectors must be complete and of one length,
    a multiple of ``parts``.
    """
    first = vectors.select(key, column).orderBy(key, column).limit(entries).toPandas()
    if first.empty:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[column][0]) % parts:
        raise ValueError(f"vectors of {len(first[column][0])} components can't be cut into {parts} equal parts")
    codebooks = np.ascontiguousarray(in_steps(first[column], parts).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _moved(vectors.select(column), codebooks)
    return codebooks


def codes(vector: Column, codebooks: np.ndarray) -> Column:
    """The code of a vector, two hex digits a part, and its squared distance from what
    the code stands for: struct<code, error>."""
    @F.pandas_udf("code string, error long")
    def coded(batch: pd.Series) -> pd.DataFrame:
        if batch.empty:
            return pd.DataFrame({"code": pd.Series(dtype=str), "error": pd.Series(dtype="int64")})
        points = in_steps(batch, len(codebooks))
        found = [cells.nearest(points[:, p]) for p, cells in enumerate(_cells_of(codebooks))]
        numbers = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in numbers],
                             "error": np.sum([error for _, error in found], axis=0)})

    return coded(vector)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 (hex) of all components in decimal, comma-joined."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` plus a struct of each one's code and error, and the fitted codebooks.

    The new column is ``coded``, with underscores in front if the table has one of that
    name. Vectors that are null or empty, or that hold a null or something not finite, are
    left out, and so are those of another length than the first. Repeated rows each count
    and get equal codes.
    """
    complete = vectors.filter(is_complete(F.col(column)))
    length = complete.select(F.min_by(F.size(column), F.struct(key, column))).first()[0]
    complete = complete.filter(F.size(column) == F.lit(length))
    codebooks = fit_codebooks(complete, key, column)
    return complete.withColumn(fresh_name(vectors, "coded"), codes(F.col(column), codebooks)), codebooks


def embedding_codes(spark: SparkSession, d: str) -> DataFrame:
    """The code and error of every complete vector of ``embeddings``, the error summed over
    the vectors with the same label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(corpus_table(spark, d, "embeddings").select("vec_id", "embedding", "label"))
    rows = stored(coded.select("vec_id", "label", "coded.code", "coded.error"), "vector-codes")
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (rows.join(sums, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
