"""Whitening embeddings with a covariance matrix that is assembled from variances alone.

The variance of a sum holds the covariance of its parts: var(a + b) = var(a) +
var(b) + 2 cov(a, b). So the tasks only add up squares, of every dimension and of
every sum of two dimensions. Entries are scaled to whole numbers first, which keeps
all these sums exact, however the rows are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolloutkit.llm.storage import stored

#: Entries of this size or more would leave the range of exact sums; they count as not finite.
MAX_ENTRY = 2.0**40
#: Whole numbers up to this size can be multiplied and added up in 64 bits for a batch of rows; larger ones take Python's integers.
SMALL = 2**20
#: Share of the whole variance below which a direction counts as having none.
NO_VARIANCE = 1e-12


def _matrix(column: pa.Array, scale: int, offset: int, centre: np.ndarray) -> np.ndarray:
    """Vectors as whole numbers, less `centre`."""
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    whole = np.floor(entries * scale).astype(np.int64) + offset - centre
    return whole if not whole.size or np.abs(whole).max() < SMALL else whole.astype(object)


def _squares(rows: np.ndarray) -> np.ndarray:
    """Sums over all rows: each dimension, its square, and the square of its sum with each later dimension."""
    sums = [rows.sum(axis=0), (rows * rows).sum(axis=0)]
    for i in range(rows.shape[1] - 1):
        both = rows[:, i, None] + rows[:, i + 1:]
        sums.append((both * both).sum(axis=0))
    return np.concatenate(sums)


def _totals(vectors: DataFrame, measure: Callable[[pa.Array], np.ndarray]) -> list[int]:
    """The sums that `measure` makes of a batch, over all rows. They are as many as the dimensions need, whatever the table's size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(batch.column(0)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array(total.tolist(), pa.decimal128(38, 0))], ["place", "part"])

    sums = vectors.select("v").mapInArrow(add, "place int, part decimal(38,0)").groupBy("place").agg(F.sum("part"))
    return [int(total) for _, total in sorted(sums.collect())]


def covariance(sums: list[int], size: int, n: int) -> np.ndarray:
    """The covariance matrix (divisor n) from what `_squares` adds up. Everything up to the last division is exact."""
    first, pairs = sums[:size], iter(sums[2 * size:])
    spread = [n * square - total * total for square, total in zip(sums[size: 2 * size], first)]
    out = np.diag([value / n**2 for value in spread])
    for i in range(size):
        for j in range(i + 1, size):
            both = n * next(pairs) - (first[i] + first[j]) ** 2
            out[i, j] = out[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
    return out


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    An entry c is used as floor(scale * c) + offset. Returns a row for each usable
    vector: the id, n (usable vectors), deviation (the sum over dimensions of the
    squares of n * x - S, with S the sum of all x, exact), whitened (an array with a value
    for each component, by falling variance), explained (each component's share of
    the whole variance) and identity_error (the largest difference of the results'
    covariance from the identity matrix). A direction without variance has null in `whitened`.

    Null and empty vectors and those with null, non-finite or gigantic entries
    (2 ** 40 or more) are left out. If lengths differ, the commonest counts (of
    several, the largest), and vectors of other lengths are left out too. Rows that repeat or have no id are rows like others.
    """
    wide = F.col(vector_col).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_ENTRY))
    rows = vectors.select(wide.alias("v"), F.col(id_col).alias("id")).filter(finite & (F.size("v") > 0))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = common or (0, 0)
    rows = rows.filter(F.size("v") == size)
    kind = rows.schema["id"].dataType.simpleString()
    shape = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    if not n:
        return vectors.sparkSession.createDataFrame([], shape).select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n"), "deviation", "whitened",
            F.col("whitened").alias("explained"), F.lit(None).cast("double").alias("identity_error"))

    total = _totals(rows, lambda v: _matrix(v, scale, offset, np.zeros(size, dtype=np.int64)).sum(axis=0))
    # Rows are centred on the whole number next to the mean; what remains of it is corrected exactly.
    centre = np.array([(2 * s + n) // (2 * n) for s in total], dtype=np.int64)
    rest = [s - n * int(c) for s, c in zip(total, centre)]
    spread = covariance(_totals(rows, lambda v: _squares(_matrix(v, scale, offset, centre))), size, n)
    values, directions = np.linalg.eigh(spread)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    whole = float(np.trace(spread))
    spans = [i for i, value in enumerate(values.tolist()) if value > NO_VARIANCE * whole]
    stretch = directions[:, spans] / np.sqrt(values[spans])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.array(rest, dtype=object)
        mean, squares = left.astype(float) / n, int((left * left).sum())
        short = left.astype(np.int64) if n < 2**31 else left
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(0), scale, offset, centre)
            # n * x - S is n * (x - centre) - rest.
            deviation = (x * x).sum(axis=1).astype(object) * n * n - 2 * n * (x * short).sum(axis=1).astype(object) + squares
            result = np.full((len(x), len(values)), np.nan)
            result[:, spans] = (x.astype(float) - mean) @ stretch
            flat = pa.array(result.ravel(), from_pandas=True)  # not a number becomes null
            bounds = pa.array(np.arange(len(x) + 1) * len(values), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(1), pa.array(deviation.tolist(), pa.decimal128(38, 0)), pa.ListArray.from_arrays(bounds, flat)],
                ["id", "deviation", "whitened"])

    out = stored(rows.mapInArrow(project, shape), "whitened-vectors")
    pairs = [(i, j) for i in spans for j in spans if i <= j]
    found = out.agg(F.count("*"), *(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j)))
                                    for i, j in pairs)).first()[1:]
    error = max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)), default=math.nan)
    share = [float(value) / whole if whole else 0.0 for value in np.maximum(values, 0)]
    return out.select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                      F.array(*map(F.lit, share)).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
