"""Joining documents whose shingle sets overlap, with an R-tree over count vectors.

Shingles are hashed into groups. Two sets share at most the sum of the smaller of
their two counts in every group, so an R-tree over the count vectors finds all
sets that can overlap enough, and those are compared exactly.

To spread this over a cluster, documents are first dealt into blocks that no link
leaves. Sets that are similar enough differ in few shingles, so if each is cut by
hash into more segments than that, some segments are equal. Documents with that
many equal segments go into one block, and each block gets its own tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolloutkit.llm.components import connected_components
from rolloutkit.llm.storage import stored
from rolloutkit.llm.wordhash import NOT_SPACE, hash_words, mix, shingles

#: Documents and shingles that one task compares at most; larger blocks are cut into parts that meet in pairs.
PART_ROWS, PART_SHINGLES = 4096, 4_000_000
#: Classes of equal sets that are broadcast at most (three numbers and an id each) to pick their rows and texts; more are joined by shuffles.
BROADCAST_IDS = 1_000_000
#: Rows in a leaf of the tree.
LEAF = 16


def shingle_sets(texts: list[str | None], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct k-word shingles as sorted hashes, one text after another, and their bounds."""
    values, bounds = shingles(*hash_words(texts, NOT_SPACE), k)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _segment_keys(values: np.ndarray, bounds: np.ndarray, share: float) -> list[tuple[list[np.ndarray], np.ndarray]]:
    """Two rounds of segment keys for each set, and how many of them it shares at least with any similar set.

    Sizes of sets with a Jaccard similarity of `share` differ by that factor at
    most. So sizes are put into classes of that width, and a set takes part in the
    round of its own class and in that of the next.
    """
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    rounds = []
    if not len(full):
        return [([np.zeros(0, dtype=np.int64)] * len(sizes), np.ones(len(sizes), dtype=np.int64))] * 2
    width = -math.log(share) * (1 + 1e-9)
    own = np.floor(np.log(sizes[full]) / width + 1e-9).astype(np.int64)
    for level in (own, own + 1):
        # How many shingles can be in only one of two sets of this class, and segments enough to outnumber them.
        largest = np.floor(np.exp((level + 1) * width) + 1e-6)
        differ = np.floor(2 * largest * (1 - share) / (1 + share) + 1e-6).astype(np.int64)
        segments = differ + 2 + differ // 8
        first = np.concatenate([[0], np.cumsum(segments)])
        count = sizes[full]
        place = ((values >> np.uint64(32)) * np.repeat(segments, count).astype(np.uint64)) >> np.uint64(32)
        place = place.astype(np.int64) + np.repeat(first[:-1], count)
        begin = np.flatnonzero(np.diff(place, prepend=-1))
        content = np.zeros(first[-1], dtype=np.uint64)
        content[place[begin]] = np.add.reduceat(mix(values), begin)
        filled = np.zeros(first[-1], dtype=bool)
        filled[place] = True
        index = np.arange(first[-1]) - np.repeat(first[:-1], segments)
        label = np.repeat(level, segments).astype(np.uint64) << np.uint64(40)
        hashed = mix(content ^ mix(label + index.astype(np.uint64))).view(np.int64)
        filled_count = np.add.reduceat(filled, first[:-1])
        # At least segments - differ are equal. They can all be empty only if that many are; then empty ones count too.
        spare = filled_count - differ
        keys, need = [np.zeros(0, dtype=np.int64)] * len(sizes), np.ones(len(sizes), dtype=np.int64)
        need[full] = np.maximum(spare, 1)
        for i in np.flatnonzero(differ):  # if none can differ, only equal sets are that similar
            part = slice(first[i], first[i + 1])
            keys[full[i]] = hashed[part] if spare[i] <= 0 else hashed[part][filled[part]]
        rounds.append((keys, need))
    return rounds


class CountTree:
    """An R-tree over rows of counts, filled by halving along the widest coordinate."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.sizes = counts, sizes
        self.order = np.arange(len(counts))
        self.tops: list[np.ndarray] = []  # largest count per group below a node
        self.nodes: list[tuple[int, int, int, int, int]] = []  # least size, begin, end, left, right
        self._build(0, len(counts))
        self.top = np.array(self.tops)

    def _build(self, begin: int, end: int) -> int:
        rows = self.order[begin:end]
        at = len(self.nodes)
        self.tops.append(self.counts[rows].max(axis=0))
        self.nodes.append((int(self.sizes[rows].min()), begin, end, -1, -1))
        if end - begin > LEAF:
            axis = int((self.tops[at] - self.counts[rows].min(axis=0)).argmax())
            self.order[begin:end] = rows[np.argsort(self.counts[rows, axis], kind="stable")]
            middle = (begin + end) // 2
            children = self._build(begin, middle), self._build(middle, end)
            self.nodes[at] = (*self.nodes[at][:3], *children)
        return at

    def search(self, row: int, part: float) -> np.ndarray:
        """Rows whose counts allow an overlap of `part` of both sizes together."""
        counts, size = self.counts[row], self.sizes[row]
        level, leaves = [0], []
        while level:
            bound = np.minimum(self.top[level], counts).sum(axis=1)
            below = []
            for node, most in zip(level, bound):
                least, begin, end, left, right = self.nodes[node]
                if most >= part * (size + least) - 1e-6:
                    if left < 0:
                        leaves.append(self.order[begin:end])
                    else:
                        below += [left, right]
            level = below
        if not leaves:
            return np.zeros(0, dtype=np.int64)
        rows = np.concatenate(leaves)
        fits = np.minimum(self.counts[rows], counts).sum(axis=1) >= part * (size + self.sizes[rows]) - 1e-6
        return rows[fits]


def link_sets(values: np.ndarray, bounds: np.ndarray, similar: tuple[int, int]) -> np.ndarray:
    """The component of each set (its first member's number) under links of a Jaccard similarity of `similar` or more."""
    above, below = similar
    sizes, root = np.diff(bounds), np.arange(len(bounds) - 1)
    tokens = np.unique(values, return_inverse=True)[1]
    # About four shingles to a group keep the bound close to the real overlap.
    groups = 1 << int(np.clip(np.log2(max(1.0, np.median(sizes) / 4)), 4, 9))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * groups + (mix(values) & np.uint64(groups - 1)).astype(np.int64),
                         minlength=len(sizes) * groups).reshape(-1, groups).astype(np.int32)
    tree, marked = CountTree(counts, sizes), np.zeros(len(tokens) + 1, dtype=bool)
    for row in range(len(sizes)):
        near = tree.search(row, above / (above + below))
        near = near[root[near] != root[row]]
        if not len(near):
            continue
        own = tokens[bounds[row]: bounds[row + 1]]
        marked[own] = True
        while len(near):
            part, near = near[:64], near[64:]
            lengths = sizes[part]
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            places = np.arange(lengths.sum()) - np.repeat(starts - bounds[part], lengths)
            shared = np.add.reduceat(marked[tokens[places]].astype(np.int64), starts)
            for other in part[below * shared >= above * (len(own) + lengths - shared)]:
                if root[other] != root[row]:
                    old, new = max(root[other], root[row]), min(root[other], root[row])
                    root[root == old] = new
            near = near[root[near] != root[row]]
        marked[own] = False
    return root


def link_documents(docs: DataFrame, k: int = 5, similar: tuple[int, int] = (80, 100), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Find the groups that similar documents form; one row per document row.

    A document's set holds its distinct shingles of k words (`[^ \\t-\\r]+`, A to Z
    in lower case); one of fewer words has them all as its only shingle. Documents
    are linked if `similar[1]` times the sets' intersection is at least
    `similar[0]` times their union. Returns the id, n_shingles, and component_id,
    the smallest id reachable by links. Null and empty texts have no shingles and
    stay alone. Rows that share an id are documents of their own. Rows without an id
    are returned with their own count and no component.
    """
    share = similar[0] / similar[1]
    text_hash = [F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(1), "text").alias("text_check")]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("*", *text_hash)
    kind = source.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                values, bounds = shingle_sets(part.column(1).to_pylist(), k)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64)])
                        for salt in (1, 2)]
                high, low = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
                (own, own_need), (after, after_need) = _segment_keys(values, bounds, share)
                # Ids are passed on as they are.
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), *map(pa.array, (
                    np.diff(bounds), high, low)), pa.array(own, pa.list_(pa.int64())), pa.array(own_need),
                    pa.array(after, pa.list_(pa.int64())), pa.array(after_need)], [
                    "id", "text_hash", "text_check", "n", "high", "low", "own", "own_need", "after", "after_need"])

    described = stored(source.mapInArrow(describe, f"id {kind}, text_hash long, text_check long, n long, high long, low long, "
                                         "own array<long>, own_need long, after array<long>, after_need long").withColumn(
        "row", F.monotonically_increasing_id()), "shingle-sets")

    # Equal sets are one class. The row with the smallest id stands for it, and is known by its number from here on.
    equal = ["n", "high", "low"]
    classes = stored(described.filter("n > 0 AND id IS NOT NULL").groupBy(*equal).agg(
        F.min(F.struct("id", "row", "text_hash", "text_check")).alias("first")).select(
        *equal, "first.*").withColumnRenamed("row", "head"), "set-classes")
    heads = classes.select("head")
    if classes.count() <= BROADCAST_IDS:
        heads = F.broadcast(heads)
    # Only sets that share enough keys with others can be similar to one; the rest would tie blocks together.
    rounds = F.explode(F.array(*(F.struct(F.lit(i).alias("round"), F.col(f"{name}_need").alias("need"),
                                          F.col(name).alias("keys")) for i, name in enumerate(("own", "after")))))
    keys = described.join(heads, described["row"] == heads["head"], "left_semi").select(
        F.col("row").alias("head"), rounds.alias("r")).select(
        "head", F.col("r.round").alias("round"), F.col("r.need").alias("need"), F.explode("r.keys").alias("key"))
    met = F.count("*").over(Window.partitionBy("key")) > 1
    shared = stored(keys.withColumn("met", met).filter("met").drop("met"), "shared-keys")
    enough = shared.groupBy("head", "round", "need").agg(F.count("*").alias("keys")).filter("keys >= need")
    smallest = Window.partitionBy("key").orderBy("head").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    meets = shared.join(enough.select("head", "round"), ["head", "round"], "left_semi").select(
        F.first("head").over(smallest).alias("a"), F.col("head").alias("b"))
    blocks = connected_components(meets)

    members = blocks.union(blocks.select("root", "root").distinct()).toDF("head", "block").join(classes, "head")
    parts = members.groupBy("block").agg(F.greatest(
        F.ceil(F.count("*") / PART_ROWS), F.ceil(F.sum("n") / PART_SHINGLES)).alias("parts"))
    own = F.pmod(F.xxhash64("head"), F.col("parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    cells = members.join(parts, "block").select("head", "block", F.explode(F.transform(
        every, lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))).alias("cell"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("head").sort_values("head")
        root = link_sets(*shingle_sets(group["text"].tolist(), k), similar)
        ids = group["head"].to_numpy()
        return pd.DataFrame({"a": ids[root], "b": ids})

    wanted = members.select("head", "id", "text_hash", "text_check").distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = source.join(wanted, ["id", "text_hash", "text_check"]).select("head", "text")
    links = cells.join(texts, "head").groupBy("block", "cell").applyInPandas(compare, "a long, b long")
    linked = connected_components(links)

    named = stored(classes.join(linked, F.col("head") == F.col("node"), "left").select(
        *equal, "id", F.coalesce("root", "head").alias("root")), "linked-classes")
    smallest_ids = named.groupBy("root").agg(F.min("id").alias("component"))
    named = stored(named.join(smallest_ids, "root").select(*equal, "component"), "named-classes")
    return described.select("id", *equal).join(named, equal, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
