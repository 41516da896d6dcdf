"""The corpus operators applied to whole tables, as functions of (spark, table_root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolloutkit.llm import (bpe, decontamination, licenses, lines, neighbours, quality, resampling, similarity, suffixes,
                            urls, warc, whitening)
from rolloutkit.llm.storage import workspace

#: Which URLs are wanted or not, whatever the host list says.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
#: Hosts that are blocked if no list is given: a few examples, no substitute for a maintained list.
BLOCKED_HOSTS = ("ads-track.example.com", "adult-x.example.net", "casino-win.example.com", "cheap-pills.example.com",
                 "free-bets.example.com", "spam-farm.example.com")
RANK_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record and report what reading the archives back gives."""
    records = warc.plan_records(table(spark, root, "pages"))
    manifest = warc.write_archives(records, workspace(spark, "warc"))
    return warc.read_archives(manifest, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their four-word shingles."""
    return similarity.link_documents(table(spark, root, "documents"), k=4, similar=(85, 100))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license statements in every document."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return quality.classify_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def page_verdicts(spark: SparkSession, root: str, host_list: str | None = None) -> DataFrame:
    """Which pages' URLs are allowed or blocked, and by which rule.

    The blocked hosts are those in the file `host_list`, or in the one that the
    environment variable HOST_LIST names.
    """
    path = host_list or os.environ.get("HOST_LIST")
    return urls.filter_urls(table(spark, root, "pages"), URL_RULES, urls.read_hosts(spark, path) if path else BLOCKED_HOSTS)


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line already holds."""
    return lines.drop_repeated_lines(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, and of what its tokens decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.encode_documents(table(spark, root, "documents"), os.path.join(folder, RANK_FILE), with_ids=False)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much they resemble the benchmark's texts."""
    return resampling.resample_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the eight directions of most variance, a row for each, with how well the whitening went."""
    found = whitening.whiten(table(spark, root, "embeddings"))
    return found.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("place")).alias("explained"), "identity_error")


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    found = suffixes.drop_repeated_strings(table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
