"""Turn a table of raw documents into tokens for training, one stage after another.

Each stage takes (spark, docs, table_root) and works on all that the stage before
it kept. All but the last return the columns of `documents`. Documents are judged
by their own text, whatever their doc_id: ids may be missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolloutkit.llm import bpe, decontamination, lines, similarity, toxicity
from rolloutkit.llm.queries import RANK_FILE, table
from rolloutkit.llm.storage import stored


#: Column that names a row by its text.
TEXT_KEY = "text_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(TEXT_KEY, F.sha2(F.coalesce("text", F.lit("")), 256))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose text is not among the rejected ones."""
    return _keyed(docs).join(rejected.select(TEXT_KEY).distinct(), TEXT_KEY, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    scored = toxicity.classify_toxicity(_keyed(docs), table(spark, root, "labels"), named_by=TEXT_KEY)
    return _without(docs, scored.filter("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that earlier documents hold already, and documents of which nothing is left."""
    cleaned = lines.drop_repeated_lines(docs, with_row=True).filter("n_dropped = 0 OR text != ''")
    changed = F.col("n_dropped") > 0
    new = {"text": F.col("text"),
           "n_chars": F.when(changed, F.char_length("text")).otherwise(F.col("row.n_chars"))}
    return cleaned.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"row.`{c}`")
                            for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id, or one without an id if none has any.

    Documents without words are not similar to others. Rows that repeat both id and text count once.
    """
    keyed = _keyed(docs)
    groups = stored(similarity.link_documents(keyed, id_col=TEXT_KEY).filter("n_shingles > 0").select(
        TEXT_KEY, "component_id").distinct(), "similar-texts")
    rows = keyed.groupBy("doc_id", TEXT_KEY).agg(F.count("*").alias("times"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", TEXT_KEY, "times")
    first = rows.join(groups, TEXT_KEY).groupBy("component_id").agg(F.min(order).alias("first")).select("first.*")
    wordless = rows.join(groups, TEXT_KEY, "left_anti")
    chosen = stored(first.drop("unnamed").unionByName(wordless), "kept-texts")

    def same(other: DataFrame) -> Column:
        return keyed["doc_id"].eqNullSafe(other["doc_id"]) & (keyed[TEXT_KEY] == other[TEXT_KEY])
    # Only rows that are repeated are shuffled to keep one of them.
    once, often = chosen.filter("times = 1"), chosen.filter("times > 1")
    return keyed.join(once, same(once), "left_semi").union(
        keyed.join(often, same(often), "left_semi").dropDuplicates(["doc_id", TEXT_KEY])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that are benchmark text to a twentieth or more."""
    judged = decontamination.find_passages(_keyed(docs), table(spark, root, "benchmark"), id_col=TEXT_KEY)
    return _without(docs, judged.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, with digests of them and of the text they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table `documents`, storing what each returns before the next one reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
