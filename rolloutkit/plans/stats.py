"""Statistics and status queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolloutkit.operators import stats
from rolloutkit.operators.rollout import run_time
from rolloutkit.sources.sinks import write_outputs
from rolloutkit.sources.tables import Tables


def campaign_family(spark: SparkSession, root: str) -> DataFrame:
    return stats.campaign_family(Tables(spark, root).campaigns)


def campaign_counters(spark: SparkSession, root: str) -> DataFrame:
    return stats.campaign_counters(Tables(spark, root))


def latest_failures(spark: SparkSession, root: str) -> DataFrame:
    return stats.latest_failures(Tables(spark, root))


def latest_failures_by_code(spark: SparkSession, root: str) -> DataFrame:
    return stats.latest_failures_by_code(Tables(spark, root))


def failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return stats.failure_breakdown(Tables(spark, root))


def campaign_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.campaign_stats(Tables(spark, root))


def campaign_status_counts(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    return stats.campaign_status_counts(Tables(spark, root), namespace)


def device_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.device_status_counts(Tables(spark, root))


def campaign_is_finished(spark: SparkSession, root: str) -> DataFrame:
    return stats.campaign_is_finished(Tables(spark, root))


def refresh_campaign_status(spark: SparkSession, root: str, at: str | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Campaigns that become finished; with `out_root`, also the rewritten campaigns (updated_at = run time)."""
    t = Tables(spark, root)
    changes = stats.refresh_campaign_status(t)
    if out_root:
        stamped = changes.withColumn("at", run_time(t, at))
        write_outputs({"campaigns": stats.apply_status_changes(t.campaigns, stamped, "at")}, out_root)
    return changes


def backfill_campaign_status(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Statuses given to legacy campaigns; with `out_root`, also the campaigns with them filled in."""
    t = Tables(spark, root)
    filled = stats.backfill_campaign_status(t)
    if out_root:
        write_outputs({"campaigns": stats.apply_status_changes(t.campaigns, filled)}, out_root)
    return filled


def fresh_launched_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return stats.fresh_launched_campaigns(Tables(spark, root))


def resumable_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return stats.resumable_campaigns(Tables(spark, root))


def cancel_queue(spark: SparkSession, root: str) -> DataFrame:
    return stats.cancel_queue(Tables(spark, root))


def cancel_flags(spark: SparkSession, root: str) -> DataFrame:
    return stats.cancel_flags(Tables(spark, root))


def campaign_pickup(spark: SparkSession, root: str) -> DataFrame:
    return stats.campaign_pickup(Tables(spark, root))


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    return stats.failure_report(Tables(spark, root))


def tenant_rollout_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.tenant_rollout_summary(Tables(spark, root))


def update_adoption(spark: SparkSession, root: str) -> DataFrame:
    return stats.update_adoption(Tables(spark, root))


def tenant_failure_codes(spark: SparkSession, root: str) -> DataFrame:
    return stats.tenant_failure_codes(Tables(spark, root))


def campaign_daily_progress(spark: SparkSession, root: str) -> DataFrame:
    return stats.campaign_daily_progress(Tables(spark, root))
