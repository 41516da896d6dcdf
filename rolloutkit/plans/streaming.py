"""Streaming queries: the daemon over the stored topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolloutkit.streaming import daemon


def live_device_state(spark: SparkSession, root: str) -> DataFrame:
    return daemon.live_device_state(spark, root)


def live_campaign_status(spark: SparkSession, root: str) -> DataFrame:
    return daemon.live_campaign_status(spark, root)


def live_install_results(spark: SparkSession, root: str) -> DataFrame:
    return daemon.live_install_results(spark, root)


def daemon_run(spark: SparkSession, root: str) -> DataFrame:
    return daemon.daemon_run(spark, root)
