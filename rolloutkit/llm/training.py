"""What the text classifiers share: a bounded labelled sample, Adam steps, scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest text, in characters, that a model is trained on. Scoring has no such limit.
TRAINING_CHARS = 50_000


def fold(id_col: str, parts: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo `parts`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most `limit` labelled rows, picked by a hash of their ids.

    `usable` is a condition on the labels. Rows without text or label are left
    out, and so are texts over TRAINING_CHARS. The bound keeps what reaches the
    driver independent of the table's size.
    """
    picked = labels.filter(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropDuplicates(["id"]).orderBy(
        F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(
        F.length("text").between(1, TRAINING_CHARS))
    # At most `limit` ids and labels are broadcast.
    rows = texts.join(F.broadcast(picked), "id").select("id", "text", "label").toPandas().drop_duplicates("id")
    rows = rows.sort_values("id")
    return rows["text"].tolist(), rows["label"].to_numpy(dtype=np.float32)


class Adam:
    """Adam steps over a dictionary of numpy parameters, in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9 ** self.steps)
            square = self.square[k] / (1 - 0.999 ** self.steps)
            self.parameters[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_documents(docs: DataFrame, score: Callable[[list[str]], np.ndarray], held_out: Column,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, score, and predicted (1 from a score of 0.5)."""
    source = docs.select(F.col(id_col).cast("string").alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # a few texts at a time, as they take room outside the batch
                part = batch.slice(at, 256)
                value = score([t or "" for t in part.column("text").to_pylist()]).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("held_out"), pa.array(value), pa.array((value >= 0.5).astype("int32"))],
                    names=["id", "held_out", "score", "predicted"])

    kind = docs.select(id_col).schema[0].dataType
    scored = source.mapInArrow(run, "id string, held_out boolean, score double, predicted int")
    return scored.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
