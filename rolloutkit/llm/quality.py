"""A byte-level convolutional quality classifier, trained in numpy.

A text is covered by overlapping chunks of bytes. Learned filters slide over each
chunk, their maxima describe it, and the mean over all chunks gives one
probability for the whole document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolloutkit.llm.training import Adam, fold, labelled_sample, score_documents, sigmoid

#: Bytes in a chunk and from one chunk to the next; bytes under a filter and from one place to the next.
CHUNK, CHUNK_STEP, WIDTH, STRIDE = 512, 480, 8, 4
DIMENSIONS, FILTERS = 4, 16
#: Labelled rows that a model is trained on at most.
SAMPLE_ROWS, EPOCHS = 3_000, 8
#: Chunks that are scored together.
TOGETHER = 2048


def chunks_of(text: str) -> np.ndarray:
    """The chunks of a text's UTF-8 bytes, padded with zeros; an empty text is one empty chunk."""
    raw = text.encode("utf-8", "replace")
    count = max(1, -(-(len(raw) - (CHUNK - CHUNK_STEP)) // CHUNK_STEP))
    padded = np.zeros((count - 1) * CHUNK_STEP + CHUNK, dtype=np.uint8)
    padded[: len(raw)] = np.frombuffer(raw, dtype=np.uint8)
    return sliding_window_view(padded, CHUNK)[::CHUNK_STEP]


def _windows(model: dict, chunks: np.ndarray) -> np.ndarray:
    """The byte vectors under each filter place: chunk, place, WIDTH * DIMENSIONS."""
    vectors = model["bytes"][chunks].reshape(len(chunks), -1)
    return np.ascontiguousarray(sliding_window_view(vectors, WIDTH * DIMENSIONS, axis=1)[:, :: STRIDE * DIMENSIONS])


def _pool(model: dict, chunks: np.ndarray) -> np.ndarray:
    values = _windows(model, chunks) @ model["filters"]
    return np.maximum(values.max(axis=1) + model["bias"], 0)


def score(model: dict, texts: list[str]) -> np.ndarray:
    """The probability of label 1 for each text. Long texts are worked through a group of chunks at a time."""
    parts = [chunks_of(t) for t in texts]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    total, row, at = np.zeros((len(texts), FILTERS)), 0, 0
    while row < len(parts):
        group = [parts[row][at: at + TOGETHER]]
        done = len(group[0])
        if at + done < len(parts[row]):
            rows, at = np.full(done, row), at + done
        else:
            owners, row, at = [np.full(done, row)], row + 1, 0
            while row < len(parts) and done + len(parts[row]) <= TOGETHER:
                group.append(parts[row])
                owners.append(np.full(len(parts[row]), row))
                done, row = done + len(parts[row]), row + 1
            rows = np.concatenate(owners)
        np.add.at(total, rows, _pool(model, np.concatenate(group)))
    features = total / np.bincount(owner, minlength=len(texts))[:, None]
    return sigmoid(features @ model["out"] + model["out_bias"])


def _train_step(adam: Adam, chunks: np.ndarray, bounds: np.ndarray, target: np.ndarray, weight: np.ndarray) -> None:
    model, sizes = adam.parameters, np.diff(bounds)
    windows = _windows(model, chunks)
    values = windows @ model["filters"]
    place = values.argmax(axis=1)
    pooled = np.maximum(np.take_along_axis(values, place[:, None], axis=1)[:, 0] + model["bias"], 0)
    features = np.add.reduceat(pooled, bounds[:-1]) / sizes[:, None]
    slope = (sigmoid(features @ model["out"] + model["out_bias"]) - target) * weight / len(target)
    back = np.repeat(slope[:, None] * model["out"] / sizes[:, None], sizes, axis=0) * (pooled > 0)
    under = np.take_along_axis(windows, place[:, :, None], axis=1)  # chunk, filter, WIDTH * DIMENSIONS
    change = (back[:, :, None] * model["filters"].T).reshape(-1, DIMENSIONS)
    which = (place * STRIDE)[:, :, None] + np.arange(WIDTH)
    hit = np.take_along_axis(chunks, which.reshape(len(chunks), -1), axis=1).ravel()
    gradient = np.stack([np.bincount(hit, change[:, d], minlength=256) for d in range(DIMENSIONS)], axis=1)
    adam.step({"out": features.T @ slope + 1e-4 * model["out"], "out_bias": slope.sum(keepdims=True),
               "bias": back.sum(axis=0), "filters": np.einsum("nfw,nf->wf", under, back), "bytes": gradient})


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> dict:
    """Fit filters, byte vectors and output weights with Adam, both labels weighing the same."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    model = {"bytes": normal(256, DIMENSIONS, scale=0.5), "filters": normal(WIDTH * DIMENSIONS, FILTERS, scale=0.3),
             "bias": np.zeros(FILTERS, dtype=np.float32), "out": normal(FILTERS, scale=0.3),
             "out_bias": np.zeros(1, dtype=np.float32)}
    if not len(texts):
        return model
    rows, order = [chunks_of(t) for t in texts], np.arange(len(texts))
    positive = float(np.clip(labels.mean(), 0.02, 0.98))
    weights = np.where(labels > 0, 0.5 / positive, 0.5 / (1 - positive))
    adam = Adam(model, 0.01)
    for _ in range(EPOCHS):
        rng.shuffle(order)
        for at in range(0, len(order), 64):
            part = order[at: at + 64]
            batch = [rows[i] for i in part]
            _train_step(adam, np.concatenate(batch), np.cumsum([0, *map(len, batch)]), labels[part], weights[part])
    return model


def classify_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every whole text: id, held_out, score (0 to 1) and predicted.

    The model learns from labelled rows for which `held_out` (a condition on the
    id; by default one fold of three) is false, at most SAMPLE_ROWS of them. Null
    and empty texts get the score of an empty chunk. Repeated rows are scored
    alike, null ids are kept, and other columns are not read.
    """
    held_out = fold(id_col, 3) == 1 if held_out is None else held_out
    model = train(*labelled_sample(docs, labels, label_col, ~held_out, SAMPLE_ROWS, id_col, text_col))
    return score_documents(docs, partial(score, model), F.coalesce(held_out, F.lit(False)), id_col, text_col)
