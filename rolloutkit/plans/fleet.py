"""Queries on devices across campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolloutkit.operators import fleet
from rolloutkit.sources.sinks import write_outputs
from rolloutkit.sources.tables import Tables


def wave_progress(spark: SparkSession, root: str, batch_size: int = fleet.DEFAULT_BATCH_SIZE) -> DataFrame:
    return fleet.wave_progress(Tables(spark, root), batch_size)


def failure_trend(spark: SparkSession, root: str) -> DataFrame:
    return fleet.failure_trend(Tables(spark, root))


def failure_messages(spark: SparkSession, root: str) -> DataFrame:
    return fleet.failure_messages(Tables(spark, root))


def vehicle_identity(spark: SparkSession, root: str) -> DataFrame:
    return fleet.vehicle_identity(Tables(spark, root))


def overlapping_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return fleet.overlapping_campaigns(Tables(spark, root))


def device_history(spark: SparkSession, root: str) -> DataFrame:
    return fleet.device_history(Tables(spark, root))


def reconcile_registry(spark: SparkSession, root: str, out_root: str | None = None, at: str | None = None,
                       batch: str | None = None) -> DataFrame:
    """Device rows cancelled because their device left the registry; with `out_root`, also the next tables and messages."""
    result = fleet.reconcile_registry(Tables(spark, root), at)
    if out_root:
        write_outputs({"device_updates": result.device_updates, "campaigns": result.campaigns,
                       "assignment_outbox": result.outbox, "change_feed": result.change_feed}, out_root, batch)
    return result.rows
