"""Finding benchmark passages in documents with a prefix-filtered set join.

A window of benchmark words occurs in a document only if its rarest word does, so
that word alone is joined. The word's place in the window then says where the
window would begin, and the words there are compared. Everything is expressed in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolloutkit.llm.storage import stored

#: What separates words, once A to Z are lower case: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words whose windows are looked up together; long documents are cut into such parts.
PART_WORDS = 1024
#: Benchmark windows that are broadcast at most (about 200 bytes each). More of them are joined by shuffles.
BROADCAST_WINDOWS = 200_000
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), _ALPHABET, _ALPHABET.lower())
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def _small(frame: DataFrame, fits: bool) -> DataFrame:
    return F.broadcast(frame) if fits else frame


def _parts(words: DataFrame, longest: int) -> DataFrame:
    """Each document's words in parts that overlap by what a window can reach; `base` is a part's first place."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PART_WORDS))
    part = lambda s: F.struct(s.alias("base"), F.slice("words", s + 1, PART_WORDS + longest - 1).alias("part"))
    return words.select("id", "text_hash", F.inline(F.transform(starts, part)))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Judge every document by the benchmark passages it contains.

    A benchmark item is cut into all its windows of `window` consecutive words; a
    shorter item is one window. A document word is hit if it lies in an occurrence
    of a window. Returns one row per document row: id, n_words, n_hit, n_items
    (items with occurring windows), items_sha256 (over those ids, sorted as
    strings and comma-joined) and contaminated: some word is hit, and at
    least one word in `one_in` is. Items without an id are looked for too, but not
    counted or listed among the items. Null and empty texts have no words and are
    never contaminated. Repeated rows are judged alike, rows with one id but
    different texts on their own.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("w"))
    items = items.filter(F.size("w") > 0)
    begins = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    windows = items.select("item", F.explode(F.transform(begins, lambda s: F.slice("w", s, window))).alias("window"))
    windows = stored(windows.distinct().withColumn("key", F.xxhash64("window")), "benchmark-windows")
    passages = windows.select("key", "window").distinct()
    count = passages.count()
    fits = count <= BROADCAST_WINDOWS

    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                         words_of(F.col(text_col)).alias("words"))

    # Rarity: how often each benchmark word occurs in all documents.
    own = passages.select(F.explode("window").alias("word")).distinct()
    seen = source.select(F.explode("words").alias("word")).join(_small(own, fits), "word", "left_semi")
    rarity = own.join(seen.groupBy("word").agg(F.count("*").alias("seen")), "word", "left").fillna(0, ["seen"])
    rarest = F.min(F.struct("seen", "word", "place"))
    prefixes = passages.select("key", "window", F.posexplode("window").alias("place", "word")).join(rarity, "word")
    prefixes = stored(prefixes.groupBy("key", "window").agg(rarest.alias("r")).select(
        "key", "window", F.col("r.word").alias("word"), F.col("r.place").alias("place")), "benchmark-prefixes")

    # A window must begin within its part and fit into what is left of the document.
    begin = F.col("at") - F.col("place")
    same = F.slice("part", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window")
    places = _parts(source, window).select("id", "text_hash", "base", "part", F.posexplode("part").alias("at", "word"))
    found = places.join(_small(prefixes, fits), "word").filter(
        (begin >= 0) & (begin < PART_WORDS) & (begin + F.size("window") <= F.size("part")) & same)
    hits = stored(found.select("id", "text_hash", "key", (F.col("base") + begin).alias("first"),
                               (F.col("base") + begin + F.size("window")).alias("end")).distinct(), "benchmark-hits")

    # Words covered by at least one window: each adds what lies behind all earlier ones.
    earlier = Window.partitionBy("id", "text_hash").orderBy("first", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = hits.select("id", "text_hash", "first", "end").distinct().withColumn(
        "reached", F.greatest("first", F.coalesce(F.max("end").over(earlier), F.lit(0)))).groupBy(
        "id", "text_hash").agg(F.sum(F.greatest(F.col("end") - F.col("reached"), F.lit(0))).alias("n_hit"))
    named = hits.select("id", "text_hash", "key").distinct().join(windows.select("key", "item"), "key").groupBy(
        "id", "text_hash").agg(F.sort_array(F.collect_set("item")).alias("items"))
    report = covered.alias("c").join(
        named.alias("n"), F.col("c.id").eqNullSafe(F.col("n.id")) & (F.col("c.text_hash") == F.col("n.text_hash"))
    ).select(F.col("c.id").alias("hit_id"), F.col("c.text_hash").alias("hit_hash"), "n_hit", "items")

    totals = source.select("id", "text_hash", F.size("words").cast("long").alias("n_words"))
    joined = totals.join(report, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")),
                         "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))
