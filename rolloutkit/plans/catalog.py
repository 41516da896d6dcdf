"""Lookup, search and listing queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolloutkit.operators import catalog
from rolloutkit.sources.tables import Tables


def campaign_lookup(spark: SparkSession, root: str) -> DataFrame:
    return catalog.campaign_lookup(Tables(spark, root))


def campaign_search(spark: SparkSession, root: str, status: str | None = None, name_text: str | None = None,
                    sort_by: str | None = None, offset: int = 0, limit: int = 50) -> DataFrame:
    return catalog.campaign_search(Tables(spark, root), status, name_text, sort_by, offset, limit)


def update_search(spark: SparkSession, root: str, source_type: str | None = None, name_text: str | None = None,
                  sort_by: str | None = None, offset: int = 0, limit: int = 50) -> DataFrame:
    return catalog.update_search(Tables(spark, root), source_type, name_text, sort_by, offset, limit)


def campaigns_with_errors(spark: SparkSession, root: str, offset: int = 0, limit: int = 50,
                          sort_by: str | None = None) -> DataFrame:
    return catalog.campaigns_with_errors(Tables(spark, root), offset, limit, sort_by)


def update_lookup(spark: SparkSession, root: str) -> DataFrame:
    return catalog.update_lookup(Tables(spark, root))


def device_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    return catalog.device_status_lookup(Tables(spark, root))


def campaigns_by_update(spark: SparkSession, root: str) -> DataFrame:
    return catalog.campaigns_by_update(Tables(spark, root))


def retry_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return catalog.retry_campaigns(Tables(spark, root))


def devices_by_status(spark: SparkSession, root: str, statuses: list[str] | None = None) -> DataFrame:
    return catalog.devices_by_status(Tables(spark, root), statuses)


def failed_by_code(spark: SparkSession, root: str) -> DataFrame:
    return catalog.failed_by_code(Tables(spark, root))


def metadata_for_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return catalog.metadata_for_campaigns(Tables(spark, root))


def device_campaigns(spark: SparkSession, root: str, statuses: list[str] | None = None) -> DataFrame:
    return catalog.device_campaigns(Tables(spark, root), statuses)


def campaign_detail(spark: SparkSession, root: str) -> DataFrame:
    return catalog.campaign_detail(Tables(spark, root))


def device_pending_approvals(spark: SparkSession, root: str) -> DataFrame:
    return catalog.device_pending_approvals(Tables(spark, root))


def group_available_updates(spark: SparkSession, root: str) -> DataFrame:
    return catalog.group_available_updates(Tables(spark, root))
