"""Upkeep and export queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolloutkit.operators import catalog, erasure, stats, upkeep
from rolloutkit.sources import exports, tables
from rolloutkit.sources.sinks import write_outputs
from rolloutkit.sources.tables import Tables


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_tables(spark, root)


def integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.integrity_violations(Tables(spark, root))


def backfill_updates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    rows, new_updates, campaigns = upkeep.backfill_updates(t)
    if out_root:
        write_outputs({"updates": t.updates.unionByName(new_updates), "campaigns": campaigns}, out_root)
    return rows


def retry_lineage(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.retry_lineage(Tables(spark, root))


def device_reach_estimate(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.device_reach_estimate(Tables(spark, root))


def export_campaign_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    docs = exports.campaign_documents(catalog.campaign_detail(Tables(spark, root)))
    if out_dir:
        exports.write_documents(docs, out_dir)
    return docs


def export_update_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    docs = exports.update_documents(Tables(spark, root).updates)
    if out_dir:
        exports.write_documents(docs, out_dir)
    return docs


def export_stats_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    failures = stats.latest_failure_rows(t)
    docs = exports.stats_documents(stats.campaign_stats(t, failures), stats.failure_breakdown(t, failures))
    if out_dir:
        exports.write_documents(docs, out_dir)
    return docs


def export_failures_csv(spark: SparkSession, root: str, out_dir: str | None = None, quoted: bool = False) -> DataFrame:
    lines = exports.failure_csv_lines(stats.failure_report(Tables(spark, root)), quoted)
    if out_dir:
        exports.write_failure_csv(spark, lines, out_dir)
    return lines


def erase_devices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rows deleted and changed in each table by erasing deleted devices; with `out_root`, also the tables without them."""
    result = erasure.erase_devices(Tables(spark, root))
    if out_root:
        write_outputs(result.tables, out_root)
    return result.counts
