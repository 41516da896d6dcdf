"""Removing long strings that occur more than once, by a distributed merge sort of suffixes.

Every string of the given length has an anchor: of the eight-byte grams that begin
in its first part, the one with the smallest hash. Equal strings have their anchors
in the same place, so only suffixes that begin at anchors are sorted, about one in
128 for strings of 400 bytes. A suffix stands for all strings with its anchor.

Only suffixes whose core, the bytes that all these strings share, occurs elsewhere
are sorted at all, and of suffixes that are equal throughout only two. Tasks sort
their suffixes and exchange them as front-coded runs: a suffix is written without
what it shares with the one before. A loser tree merges the runs and keeps for each
suffix what it shares with the last winner, so no byte known to be equal is compared
again. The shared lengths that come out of it say which strings are repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from rolloutkit.llm.storage import stored
from rolloutkit.llm.wordhash import mix

#: Strings whose anchors are looked for at a time.
STEP = 1 << 21
#: Suffixes that one merge gets on average, and that a task sorts into one run at most.
BUCKET_SUFFIXES, RUN_SUFFIXES = 50_000, 100_000
#: Different surroundings of one core that may meet in one merge. Commoner cores are made longer, which splits them.
MOST_SURROUNDINGS = 200_000

_KEY = ["key", "check"]
_RECORD = "at long, near int, far int, core long, whole long"
#: A sorted run of suffixes for one merge: what each shares with the one before, its other bytes, and what belongs to it.
_RUN = pa.schema([("bucket", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())),
                  ("lefts", pa.list_(pa.binary())), *((name, pa.list_(pa.int32())) for name in ("near", "far", "times")),
                  *((name, pa.list_(pa.int64())) for name in ("core", "whole"))])


def reach_of(length: int) -> int:
    """In how many places from a string's first byte on its anchor may lie: a power of two that leaves a core of a quarter."""
    return 1 << ((length * 3 // 4).bit_length() - 1)


def find_anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """The anchors of all strings of `length` bytes: place, and the least and largest distance of a string's begin before it."""
    reach = reach_of(length)
    low = np.uint64((1 << 32) - 1)
    for start in range(0, len(text) - length + 1, STEP):
        part = text[start: start + STEP + length - 1]
        grams = np.ndarray(len(part) - length + reach, dtype="<u8", buffer=part, strides=(1,))
        least = (mix(grams) & ~low) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < reach:  # the smallest of 2, 4, 8 ... neighbours
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        places = (least & low).astype(np.int64)
        begins = np.flatnonzero(np.diff(places, prepend=-1))
        ends = np.append(begins[1:], len(places)) - 1
        at = places[begins]
        yield from zip((at + start).tolist(), (at - ends).tolist(), (at - begins).tolist())


def describe(text: bytes, at: int, near: int, far: int, low: int, high: int, length: int) -> tuple:
    """A record of an anchor whose strings begin `near` to `far` bytes before it, within the range from `low` to `high`.

    `core` is a hash of what all strings in that range share, `whole` one of all that the record's own strings cover.
    """
    return (at, near, far, xxh3_64_intdigest(text[at - low: at - high + length]),
            xxh3_64_intdigest(text[at - far: at - near + length], seed=near << 32 | far))


def common(a: bytes, b: bytes, known: int) -> int:
    """How many first bytes two strings share, `known` of which are known to be equal."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs, each given by the lengths shared with the string before and the strings.

    Yields run, place in it and the length shared with the string that came out before. The tree's inner
    nodes hold the losers; `shared` has what each run's next string shares with the string that it lost to last.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    places = [0] * size
    shared = [0 if k < len(runs) and runs[k][1] else -1 for k in range(size)]  # -1: nothing left
    losers = [-1] * size

    def play(k: int, other: int) -> int:
        """The run of the smaller string; the other keeps what it shares with that."""
        if shared[k] == shared[other]:
            if shared[k] < 0:
                return k
            a, b = runs[k][1][places[k]], runs[other][1][places[other]]
            both = common(a, b, shared[k])
            if a[both: both + 1] <= b[both: both + 1]:
                shared[other] = both
                return k
            shared[k] = both
            return other
        # Both were compared with the same smaller string; the one that shares more with it comes first.
        return k if shared[k] > shared[other] else other

    def winner(node: int) -> int:
        if node >= size:
            return node - size
        a, b = winner(2 * node), winner(2 * node + 1)
        best = play(a, b)
        losers[node] = a + b - best
        return best

    top = winner(1)
    while shared[top] >= 0:
        yield top, places[top], shared[top]
        places[top] += 1
        lengths, strings = runs[top]
        shared[top] = lengths[places[top]] if places[top] < len(strings) else -1
        node = (top + size) // 2
        while node:
            best = play(top, losers[node])
            losers[node], top = top + losers[node] - best, best
            node //= 2


def repeated_strings(rights: list[int], lefts: list[bytes], near: np.ndarray, far: np.ndarray, times: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in sorted order, the least and largest distance before the anchor at which a repeated string begins.

    `rights` are the lengths shared with the suffix before, `lefts` the bytes before the anchors, last one
    first. A string that begins d bytes before its anchor is repeated if another one has the same d bytes on the left and
    the same length - d on the right. Without one, the least distance is above the largest.
    """
    count = len(lefts)
    order = sorted(range(count), key=lefts.__getitem__)
    left_shared = np.array([0] + [common(lefts[a], lefts[b], 0) for a, b in zip(order, order[1:])])
    rights, order = np.array(rights), np.array(order)
    nearest, farthest, left = np.full(count, length), np.full(count, -1), np.empty(count, dtype=np.int64)
    for distance in range(int(near.min()), int(far.max()) + 1):
        rows = np.flatnonzero((near <= distance) & (distance <= far))
        left[order] = np.cumsum(left_shared < distance)
        alike = np.cumsum(rights < length - distance)[rows] * (count + 1) + left[rows]
        alike = np.unique(alike, return_inverse=True)[1]
        rows = rows[np.bincount(alike, weights=times[rows])[alike] > 1]
        nearest[rows] = np.minimum(nearest[rows], distance)
        farthest[rows] = distance
    return nearest, farthest


def _unsigned(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def _records(keys: list[tuple], rows: list[tuple]) -> pa.RecordBatch:
    at, near, far, core, whole = zip(*rows) if rows else [[]] * 5
    key, check = zip(*keys) if keys else [[]] * 2
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(check, pa.int64()), pa.array(at, pa.int64()), pa.array(near, pa.int32()),
         pa.array(far, pa.int32()), _unsigned(core), _unsigned(whole)], [*_KEY, "at", "near", "far", "core", "whole"])


def _find_repeats(texts: DataFrame, chosen: DataFrame, length: int, buckets: int) -> DataFrame:
    """Sort the chosen suffixes; returns core, whole, nearest and farthest of those with repeated strings."""
    def runs_of(held: dict[int, list[tuple]]) -> Iterator[pa.RecordBatch]:
        for bucket, suffixes in held.items():
            suffixes.sort(key=lambda s: s[0])
            strings = [s[0] for s in suffixes]
            shared = [0, *(common(a, b, 0) for a, b in zip(strings, strings[1:]))]
            rest = [s[n:] for n, s in zip(shared, strings)]
            others = zip(*(s[1:] for s in suffixes))
            yield pa.RecordBatch.from_arrays([pa.array([column], field.type) for column, field in zip(
                [bucket, shared, rest, *others], _RUN)], schema=_RUN)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = defaultdict(list), 0
        for batch in batches:
            for text, suffixes in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                for s in suffixes.as_py():
                    at, near, far, core = s["at"], s["near"], s["far"], s["core"]
                    held[core % buckets].append((text[at: at - near + length], text[at - far: at][::-1], near, far, s["times"],
                                                 core, s["whole"]))
                    count += 1
                    if count == RUN_SUFFIXES:
                        yield from runs_of(held)
                        held, count = defaultdict(list), 0
        yield from runs_of(held)

    def merge(table: pa.Table) -> pa.Table:
        runs, rest = [], []
        for row in table.to_pylist():
            last, strings = b"", []
            for n, end in zip(row["shared"], row["rest"]):
                last = last[:n] + end
                strings.append(last)
            runs.append((row["shared"], strings))
            rest.append(list(zip(*(row[c] for c in ("lefts", "near", "far", "times", "core", "whole")))))
        order = list(merge_runs(runs))
        lefts, near, far, times, core, whole = zip(*(rest[k][i] for k, i, _ in order))
        nearest, farthest = repeated_strings([n for *_, n in order], list(lefts), np.array(near), np.array(far),
                                             np.array(times), length)
        found = nearest <= farthest
        return pa.table({"core": np.array(core)[found], "whole": np.array(whole)[found],
                         "nearest": nearest[found].astype(np.int32), "farthest": farthest[found].astype(np.int32)})

    wanted = stored(chosen.groupBy(*_KEY).agg(F.collect_list(
        F.struct("at", "near", "far", "core", "whole", "times")).alias("suffixes")), "chosen-suffixes")
    # Copies of a text are sorted once; `times` says that there are more.
    one = texts.join(wanted.select(*_KEY), _KEY, "left_semi").groupBy(*_KEY).agg(F.first("text").alias("text"))
    runs = one.join(wanted, _KEY).select("text", "suffixes").mapInArrow(cut, from_arrow_schema(_RUN))
    return runs.groupBy("bucket").applyInArrow(merge, "core long, whole long, nearest int, farthest int")


def _longer_cores(texts: DataFrame, records: DataFrame, length: int, width: int) -> DataFrame:
    """Divide records between strings that begin farther from their anchor and nearer to it. Each half shares more bytes."""
    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, check, text, anchors in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for a in anchors:
                    for low in range(a["near"] // width * width, a["far"] + 1, width):
                        high = low + width - 1
                        rows.append(describe(text, a["at"], max(low, a["near"]), min(high, a["far"]), low, high, length))
                yield _records([(key, check)] * len(rows), rows)

    anchors = records.groupBy(*_KEY).agg(F.collect_list(F.struct("at", "near", "far")).alias("anchors"))
    return texts.join(anchors, _KEY).select(*_KEY, "text", "anchors").mapInArrow(halve, f"key long, check long, {_RECORD}")


def drop_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that is part of a string of `length` bytes which also begins anywhere else in the table.

    Texts count as UTF-8 bytes. A string may repeat within its text, and overlap
    its copy; it never goes from one text into the next. What is repeated is judged by the texts as they are
    given, so all copies go. Returns one row per document row: the id, kept (the
    remaining bytes), n_bytes and spans (begin and end of each removed run, in order). A null
    text has no bytes. Rows that repeat are documents of their own, so they lose
    all strings of that length. `length` is 32 at least.
    """
    if length < 32:
        raise ValueError("strings of fewer than 32 bytes have no anchors")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.withColumns({"key": F.xxhash64("text"), "check": F.xxhash64(F.lit(1), "text")})
    long = texts.filter(F.length("text") >= length).select(*_KEY, "text")
    width = reach_of(length)

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high = reach_of(length) - 1
        for batch in batches:
            keys, rows = [], []
            for key, check, text in zip(*(c.to_pylist() for c in batch.columns)):
                for at, near, far in find_anchors(text, length):
                    keys.append((key, check))
                    rows.append(describe(text, at, near, far, 0, high, length))
                    if len(rows) == RUN_SUFFIXES:
                        yield _records(keys, rows)
                        keys, rows = [], []
            yield _records(keys, rows)

    records, spans = stored(long.mapInArrow(anchor, f"key long, check long, {_RECORD}"), "suffix-anchors"), []
    while True:
        often = records.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
        # What is joined with hot keys is stored first: Spark splits a hot key only between two plain shuffles.
        often = stored(often, "repeated-cores")
        met = stored(records.join(often, "core", "left_semi"), "suffix-candidates")
        place = F.struct(*_KEY, "at")
        classes = stored(met.groupBy("core", "whole", "near", "far").agg(
            F.min(place).alias("one"), F.max(place).alias("other"), F.count("*").alias("n")), "suffix-classes")
        hot = classes.groupBy("core").agg(F.count("*").alias("n")).filter(F.col("n") > MOST_SURROUNDINGS).select("core")
        split = width > 1 and not hot.isEmpty()
        now = classes.join(hot, "core", "left_anti") if split else classes
        # Suffixes that are equal throughout are as good as each other: two of them are sorted.
        both = F.when(F.col("one") == F.col("other"), F.array("one")).otherwise(F.array("one", "other"))
        times = F.when((F.col("one") == F.col("other")) & (F.col("n") > 1), 2).otherwise(1)
        chosen = now.select("core", "whole", "near", "far", times.alias("times"), F.explode(both).alias("place")).select(
            "place.*", "near", "far", "core", "whole", "times")
        buckets = max(1, classes.count() // BUCKET_SUFFIXES)
        found = stored(_find_repeats(long, chosen, length, buckets).groupBy("core", "whole").agg(
            F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")), "repeated-strings")
        # Two strings with the same anchor overlap, so what lies between the first and the last is covered.
        spans.append(met.join(found, ["core", "whole"]).select(*_KEY, F.struct(
            (F.col("at") - F.col("farthest")).alias("begin"), (F.col("at") - F.col("nearest") + length).alias("end")).alias("span")))
        if not split:
            break
        width //= 2
        records = stored(_longer_cores(long, met.join(hot, "core", "left_semi"), length, width), "suffix-anchors")

    every = spans[0]
    for more in spans[1:]:
        every = every.union(more)
    every = stored(every.distinct().groupBy(*_KEY).agg(F.sort_array(F.collect_list("span")).alias("spans")), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                runs = []
                for span in found or []:
                    if runs and span["begin"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                edges = [0, *(edge for run in runs for edge in (run["begin"], run["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(kept, pa.binary()), pc.binary_length(batch.column(1)).cast(pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                ["id", "kept", "n_bytes", "spans"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(every, _KEY, "left").select("id", "text", "spans").mapInArrow(
        remove, f"id {kind}, kept binary, n_bytes long, spans array<struct<begin:long,end:long>>").withColumnRenamed("id", id_col)
