"""Jobs that stop bad updates and reach missed devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolloutkit.operators import remedies
from rolloutkit.sources.sinks import write_outputs
from rolloutkit.sources.tables import Tables


def stop_bad_updates(spark: SparkSession, root: str, min_devices: int = 50, max_failure_share: float = 0.25,
                     at: str | None = None, out_root: str | None = None) -> DataFrame:
    """Campaigns cancelled because their update fails too often; with `out_root`, also the next tables."""
    result = remedies.stop_bad_updates(Tables(spark, root), min_devices, max_failure_share, at)
    if out_root:
        write_outputs({"campaigns": result.campaigns, "campaign_cancels": result.campaign_cancels}, out_root)
    return result.rows


def follow_up_campaigns(spark: SparkSession, root: str, at: str | None = None, out_root: str | None = None,
                        batch: str | None = None) -> DataFrame:
    """Devices that updates have missed, with the new campaign for each; with `out_root`, also the next tables and feed."""
    t = Tables(spark, root)
    result = remedies.follow_up_campaigns(t, at)
    if out_root:
        write_outputs({"campaigns": t.campaigns.unionByName(result.campaigns),
                       "device_updates": t.device_updates.unionByName(result.device_updates),
                       "change_feed": result.change_feed}, out_root, batch)
    return result.rows
