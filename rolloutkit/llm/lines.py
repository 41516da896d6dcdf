"""Line deduplication with a segment-partition edit join, in DataFrame functions only.

Two lines within n edits of each other agree in at least one of n + 1 segments of
the shorter one. So every line is indexed by its segments, together with its
length, and probed with the substrings that such a segment could have become.
Lines that meet are compared by a signature of their character pairs, and those
that may still be near by a banded edit distance.

Long lines may differ by more: a tenth of their characters. Segments would need
far too many probes for that, so such lines meet by a sample of their word pairs,
and each is compared with a line that holds the same half of the sample or several of
the same neighbours in it. Halves tell near copies from other lines of the same template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolloutkit.llm.storage import stored

#: Lines that are broadcast at most (their keys, and for repeated ones their first places) to pick lines from the texts.
BROADCAST_LINES = 1_000_000
#: Lines of at least so many characters are near within one edit in so many characters.
LONG_CHARS, CHARS_PER_EDIT = 40, 10
#: Most edits between near lines of any length, so that comparing two takes time in proportion to their length.
MOST_EDITS = 1000
#: Kinds of keys by which lines meet: a line's own segments, those it might share after edits, neighbours in its sample, its halves.
OWN, PROBED, SAMPLED, HALVES = 0, 1, 2, 3
#: Word pairs in a line's sample. Lines that have 0.7 of their word pairs in common nearly always share two neighbours in it.
SAMPLE_PAIRS = 8


def _segment(length: Column, number: int, pieces: int) -> tuple[Column, Column]:
    """First character (from 1) and size of a segment when `length` characters are cut into `pieces`; the last ones are longer."""
    short = F.floor(length / pieces).cast("int")
    longer = (length % pieces).cast("int")
    begin = short * number + F.greatest(longer - (pieces - number), F.lit(0)) + 1
    return begin, short + F.when(longer >= pieces - number, 1).otherwise(0)


def _key(length: Column, number: int, begin: Column, size: Column) -> Column:
    """Key of a segment, taken from `wide`, which holds four bytes for each character."""
    return F.xxhash64(length, F.lit(number), F.substring("wide", (begin - 1) * 4 + 1, size * 4))


def _index_keys(edits: int) -> list[Column]:
    """Keys of a line's own segments."""
    return [_key(F.col("length"), i, *_segment(F.col("length"), i, edits + 1)) for i in range(edits + 1)]


def _probe_keys(edits: int) -> list[Column]:
    """Keys of the segments that a line of the same length, or up to `edits` shorter, would share with this one.

    Its own segments, which it would share without any move, are left out.

    A segment moves by no more than the edits left of it allow, nor by more than
    those right of it allow; no other places need to be tried.
    """
    keys = []
    for shorter in range(edits + 1):
        length = F.col("length") - shorter
        for i in range(edits + 1):
            begin, size = _segment(length, i, edits + 1)
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                if shorter or move:
                    keys.append(_key(length, i, F.greatest(begin + move, F.lit(1)), size))
    return keys


def _signature(line: Column) -> Column:
    """64 parities in a long: how often the line holds pairs of neighbouring characters that fall into each group.

    An edit takes away or adds four pairs at most, so it flips four bits at most;
    another word in the same place flips many.
    """
    def parities(wide: Column) -> Column:
        last = F.greatest(F.floor(F.length(wide) / 4).cast("int") - 2, F.lit(0))
        return F.aggregate(F.sequence(F.lit(0), last), F.lit(0).cast("long"), lambda bits, i: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(
                F.xxhash64(F.substring(wide, i * 4 + 1, F.lit(8))), F.lit(64)).cast("int"))))
    # The array holds the encoded line once, so that it is not encoded again for each pair.
    return F.get(F.transform(F.array(F.encode(line, "UTF-32")), parities), 0)


def _sample_keys(line: Column) -> Column:
    """Keys of the neighbours in a line's sample, its word pairs with the smallest hashes in order, and of its halves.

    In text without spaces between words, every character counts as a word.
    """
    def bound(value: Column, use) -> Column:
        # An array of one element holds the value once, so that it is not computed again for each use.
        return F.get(F.transform(F.array(value), use), 0)

    def neighbours(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 2, F.lit(0))),
                           lambda i: F.xxhash64(F.get(items, i), F.get(items, i + 1)))
    spaced = F.split(line, " ")
    words = bound(spaced, lambda w: F.when(F.size(w) * 20 >= F.char_length(line), w).otherwise(F.split(line, "")))
    pairs = bound(words, neighbours)
    def parts(sample: Column) -> Column:
        halves = (F.xxhash64(F.lit(i), F.slice(sample, i * SAMPLE_PAIRS // 2 + 1, SAMPLE_PAIRS // 2)) for i in (0, 1))
        return F.concat(F.transform(neighbours(sample), lambda key: _of_kind(SAMPLED, key)),
                        F.array(*(_of_kind(HALVES, key) for key in halves)))
    return bound(F.slice(F.sort_array(pairs), 1, SAMPLE_PAIRS), parts)


def _of_kind(kind: int, key: Column) -> Column:
    return F.struct(F.lit(kind).cast("tinyint").alias("kind"), key.alias("segment"))


def _shared_keys(lines: DataFrame, edits: int) -> DataFrame:
    """The keys that different lines have in common: segment, line key, kind, and the smallest line key that has it.

    `lines` holds each different line once. All of a line's keys are computed in one pass and meet in one shuffle.
    """
    segments = F.array(*(_of_kind(OWN, key) for key in _index_keys(edits)), *(_of_kind(PROBED, key) for key in _probe_keys(edits)))
    sample = F.when(F.col("length") >= LONG_CHARS, _sample_keys(F.col("line"))).otherwise(F.array())
    keys = lines.select("key", F.explode(F.concat(segments, sample)).alias("k")).select("k.*", "key")
    group = Window.partitionBy("segment")
    found = keys.withColumns({"low": F.min("key").over(group), "high": F.max("key").over(group), "least": F.min("kind").over(group)})
    return stored(found.filter((F.col("low") != F.col("high")) & (F.col("least") != PROBED)).drop("high", "least"), "line-keys")


def _near_lines(shared: DataFrame, places: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Keys of the lines that are near a line that comes first.

    `shared` is what `_shared_keys` returns, `places` has every line's key and first place, `texts` the key and text of every
    line, repeated or not. Only pairs whose signatures agree well enough leave the join on segments. Lines that
    share a half of their samples, or several neighbours in it, are compared with one of them, so there are no more pairs than keys.
    """
    indexed = shared.filter(F.col("kind") == OWN).select(F.col("key").alias("a"), "segment")
    probing = shared.filter(F.col("kind") <= PROBED).select(F.col("key").alias("b"), "segment")
    alike = stored(shared.filter((F.col("kind") >= SAMPLED) & (F.col("low") != F.col("key"))).groupBy(
        F.col("low").alias("a"), F.col("key").alias("b")).agg(F.count("*").alias("n"), F.max("kind").alias("kind")).filter(
        (F.col("n") > 1) | (F.col("kind") == HALVES)).select("a", "b"), "alike-lines")

    # Only lines that meet by segments need a signature.
    wanted = probing.select(F.col("b").alias("key"), F.lit(True).alias("signed")).union(
        alike.select("a", F.lit(False))).union(alike.select("b", F.lit(False)))
    wanted = stored(wanted.groupBy("key").agg(F.max("signed").alias("signed")), "near-line-keys")
    small = wanted.count() <= BROADCAST_LINES
    found = texts.join(F.broadcast(wanted) if small else wanted, "key").groupBy("key").agg(
        F.first("line").alias("line"), F.first("signed").alias("signed"))
    found = stored(found.join(places, "key").withColumn("signature", F.when(F.col("signed"), _signature(F.col("line")))),
                   "line-texts")
    left, right = (rows.join(found.select(F.col("key").alias(key), F.col("signature").alias(f"{key}_signature")), key)
                   for rows, key in ((indexed, "a"), (probing, "b")))
    flips = F.bit_count(F.col("a_signature").bitwiseXOR(F.col("b_signature")))
    pairs = left.join(right, "segment").filter((F.col("a") != F.col("b")) & (flips <= 4 * edits)).select("a", "b").distinct()

    left, right = (found.select(F.struct("line", "place").alias(side), F.col("key").alias(key))
                   for side, key in (("x", "a"), ("y", "b")))
    longer = F.greatest(F.char_length("x.line"), F.char_length("y.line"))
    most = F.when(longer >= LONG_CHARS, F.greatest(F.least(F.floor(longer / CHARS_PER_EDIT), F.lit(MOST_EDITS)), F.lit(edits))
                  ).otherwise(edits)
    near = pairs.union(alike).distinct().join(left, "a").join(right, "b").filter(
        F.call_function("levenshtein", F.col("x.line"), F.col("y.line"), most.cast("int")) >= 0)
    later = F.when(F.col("x.place") < F.col("y.place"), F.col("b")).otherwise(F.col("a"))
    return near.select(later.alias("key")).distinct()


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 40, id_col: str = "doc_id",
                        text_col: str = "text", with_row: bool = False, exact_chars: int = 10) -> DataFrame:
    """Remove every line that repeats an earlier one, exactly or nearly.

    Near are lines within `edits` edits, and those of 40 characters or more within
    a tenth of their length (and MOST_EDITS). The former are all found; of the latter, a few that
    differ in many places can be missed. Earlier means a smaller document id, then a smaller line number. Lines under
    `min_chars` characters go only if they repeat one exactly, and those that are
    also under `exact_chars`, often a single word, always stay. Returns one row per document row: the id,
    text (what is left, lines in order), n_lines and n_dropped, and with `with_row`
    the original row as the struct `row`. A null text stays
    null and has no lines; an empty one has one empty line. Rows that repeat both
    id and text count as one document and are all returned; rows without an id
    come first.
    """
    original = [F.struct(*docs.columns).alias("row")] if with_row else []
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.xxhash64(text_col).alias("text_hash"), *original)
    lines = source.filter("text IS NOT NULL").select(
        "id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("number", "line"))
    keys = [F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check")]
    known_lines = lines.filter(F.char_length("line") >= min(exact_chars, min_chars)).select("*", *keys)
    place = F.struct("id", "text_hash", "number")
    different = stored(known_lines.select("key", "check", place.alias("place")).groupBy("key", "check").agg(
        F.min("place").alias("place"), F.count("*").alias("times")), "different-lines")

    # Only the first of equal lines is compared with others.
    repeats = different.filter("times > 1").select("key", "check", F.col("place").alias("first"))
    if repeats.count() <= BROADCAST_LINES:
        repeats = F.broadcast(repeats)
    first = known_lines.filter(F.char_length("line") >= min_chars).join(repeats, ["key", "check"], "left").filter(
        F.col("first").isNull() | (F.col("first") == place))
    wide = first.withColumn("wide", F.encode("line", "UTF-32")).withColumn("length", F.floor(F.length("wide") / 4).cast("int"))

    # Dropped: all but the first place of a repeated line, and every place of a line near an earlier one.
    near = _near_lines(_shared_keys(wide, edits), different.select("key", "place"), known_lines.select("key", "line"), edits)
    verdicts = different.join(near.withColumn("near", F.lit(True)), "key", "left").filter("times > 1 OR near")
    repeated = known_lines.select("key", "check", place.alias("here")).join(verdicts, ["key", "check"]).filter(
        F.col("near").isNotNull() | (F.col("here") != F.col("place")))
    dropped = repeated.select("here.*").distinct().groupBy("id", "text_hash").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")).toDF("dropped_id", "dropped_hash", "numbers")

    joined = source.join(dropped, F.col("id").eqNullSafe(F.col("dropped_id"))
                         & (F.col("text_hash") == F.col("dropped_hash")), "left")
    split = F.split("text", "\n", -1)
    # Line numbers that stay, without comparing every line with every dropped one.
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("numbers"))
    text = F.when(F.col("numbers").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(F.col("lines"), i)), "\n"))
    return joined.withColumn("lines", split).select(
        F.col("id").alias(id_col), text.alias("text"),
        F.coalesce(F.when(F.col("text").isNotNull(), F.size("lines")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("numbers").isNotNull(), F.size("numbers")), F.lit(0)).cast("long").alias("n_dropped"),
        *(["row"] if with_row else []))
