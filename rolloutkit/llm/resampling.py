"""Drawing documents that resemble a target collection, by importance weights and noise.

Runs of words are hashed into buckets, and the two collections' counts in a bucket
give it a gain. A document's weight is the sum of its runs' gains. Noise of a Gumbel
distribution, derived from the id, turns the highest scores into a weighted draw
without replacement that a rerun repeats.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolloutkit.llm.storage import stored

#: Bytes of a text that are split into words at a time.
STEP = 1 << 22
#: Thresholds that one count job tries at a time; each job narrows the range by a factor of one more.
THRESHOLDS = 15

#: A to Z become a to z; what is neither a digit, a letter nor part of a non-ASCII character becomes a blank.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def run_buckets(text: bytes | None, buckets: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of all runs of 1 to `longest` words, for a part of the text at a time, with its number of words.

    A run's bucket is the CRC-32 of its words, joined by one blank each, modulo `buckets`.
    """
    text, at, held = (text or b"").translate(_WORD_BYTES), 0, []
    while at < len(text):
        end = text.find(b" ", at + STEP) % (len(text) + 1)  # -1, no blank, becomes the length
        words = held + text[at:end].split()
        old, at = len(held), end
        spaced = [b" " + word for word in words]
        codes = list(map(crc32, words))
        found = codes[old:]
        for more in range(1, longest):
            codes = list(map(crc32, spaced[more:], codes))  # each checksum goes on over the next word
            found += codes[max(old - more, 0):]
        yield len(words) - old, np.array(found, dtype=np.int64) % buckets
        held = words[-(longest - 1):] if longest > 1 else []


def count_buckets(texts: DataFrame, buckets: int, longest: int, text_col: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall into each bucket. The driver gets one number for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for _, found in run_buckets(text, buckets, longest):
                    np.add.at(total, found, 1)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "runs"])

    out = np.zeros(buckets, dtype=np.int64)
    counted = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, runs long")
    for bucket, runs in counted.groupBy("bucket").agg(F.sum("runs")).collect():
        out[bucket] = runs
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target than in the source, as thousandths of a logarithm."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def noise(name: str, seed: int) -> int:
    """Gumbel noise in thousandths, from the first 32 bits of a SHA-256 digest."""
    drawn = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2.0**32)))


def nth_value(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The n-th smallest value (from 1) of a column of longs, and how many rows are below it.

    Repeated counts at thresholds halve the range in which it can lie, several times a job.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        tried = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
        counts = rows.agg(*(F.count_if(F.col(column) <= F.lit(value)) for value in tried)).first()
        for value, count in zip(tried, counts):
            if count >= n:
                high = value
                break
            low, below = value + 1, count
    return low, below


def _first_rows(rows: DataFrame, order: list[str], n: int) -> Column:
    """A condition that holds for the first n rows by some columns of longs, the last of which is unique."""
    column, *rest = order
    value, below = nth_value(rows, column, n)
    tied = F.col(column) == F.lit(value)
    if rest:
        tied &= _first_rows(rows.filter(tied), rest, n - below)
    return (F.col(column) < F.lit(value)) | tied


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number rows 1, 2, 3 ... by some columns, in ranges that are sorted apart."""
    # The id that Spark gives a row holds its partition, from bit 33 on, and its place in it.
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "drawn-documents")
    part = F.shiftright("place", 33)
    starts, start = [(-1, 0)], 0
    for number, count in sorted(placed.groupBy(part).count().collect()):  # one row for each partition
        starts.append((number, start))
        start += count
    starts = placed.sparkSession.createDataFrame(starts, "part long, start long")
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn(
        "rank", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1)


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
                       longest: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw `percent` of the documents of `min_words` words or more, those like the texts of `target` likelier.

    Words are what `[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+` matches once A to Z are in
    lower case; features are all runs of 1 to `longest` words, repeats included.
    Returns every document row: the id (a whole number), n_features, weight, score (weight and
    noise) and rank: 1, 2, 3 ... from the highest score down for the drawn ones,
    null for the rest. Ties go to the smaller id, rows without an id last. Rows that
    repeat an id count one by one. Null and empty texts have no features and weight
    0. Without any target text, all buckets count as equally frequent in it.
    """
    gains = bucket_gains(count_buckets(docs, buckets, longest, text_col), count_buckets(target, buckets, longest, text_col))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"),
                         F.col(text_col).cast("binary").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = features = weight = 0
                for more, found in run_buckets(text, buckets, longest):
                    words, features, weight = words + more, features + len(found), weight + int(gains[found].sum())
                rows.append((words, features, weight, weight + noise(name, seed)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_features", "weight", "score"])

    kind = source.schema["id"].dataType.simpleString()
    scored = stored(source.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long, score long").select(
        "*", (-F.col("score")).alias("key"), F.coalesce(F.col("id").cast("long"), F.lit(2**63 - 1)).alias("tie"),
        F.monotonically_increasing_id().alias("row")), "scored-documents")
    eligible = scored.filter(F.col("n_words") >= min_words)
    wanted, order = eligible.count() * percent // 100, ["key", "tie", "row"]
    drawn = (F.col("n_words") >= min_words) & _first_rows(eligible, order, wanted) if wanted else F.lit(False)
    result = ["id", "n_features", "weight", "score", "rank"]
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored.filter(drawn), order).select(*result).union(rest.select(*result)).withColumnRenamed("id", id_col)
