"""Jobs that act on what devices report: stop updates that fail too often, and reach devices that were missed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolloutkit.functions.columns import MAX_NAME, cap_chars, col_in, stable_uuid
from rolloutkit.operators.rollout import affected_devices, feed_rows, run_time
from rolloutkit.session import cut_lineage
from rolloutkit.sources.tables import Tables

# A device in one of these has the update, or is about to get it.
REACHED_STATUSES = ["requested", "scheduled", "accepted", "successful"]


def update_results(t: Tables) -> DataFrame:
    """Devices that each update (namespace, update_id) of the campaigns succeeded or failed on.

    A device's newest result over all campaigns of the update counts, so a retry that succeeds makes up for a
    failure. Of results at the same time, a failure counts.
    """
    updates = t.campaigns.select("campaign_id", "namespace", "update_id")
    newest = F.max(F.struct("updated_at", (F.col("status") == "failed").alias("failed")))["failed"]
    return (
        t.device_updates.where(col_in("status", ["successful", "failed"]))
        .select("campaign_id", "device_id", "status", "updated_at").join(updates, "campaign_id")
        .groupBy("namespace", "update_id", "device_id").agg(newest.alias("_failed"))
        .groupBy("namespace", "update_id")
        .agg(F.count_if(~F.col("_failed")).alias("successful"), F.count_if("_failed").alias("failed"))
        .withColumn("failure_share", F.col("failed") / (F.col("successful") + F.col("failed")))
    )


@dataclass
class Stop:
    rows: DataFrame              # one row per campaign cancelled
    campaigns: DataFrame         # next campaigns
    campaign_cancels: DataFrame  # next cancel tasks


def stop_bad_updates(t: Tables, min_devices: int = 50, max_failure_share: float = 0.25, at: str | None = None) -> Stop:
    """Cancel the prepared and launched campaigns of updates that fail too often.

    An update is judged once it has results of `min_devices` devices. Device rows stay as they are: the
    cancel sweep works through the tasks queued here.
    """
    bad = update_results(t).where((F.col("successful") + F.col("failed") >= min_devices)
                                  & (F.col("failure_share") > max_failure_share))
    rows = cut_lineage(
        t.campaigns.where(col_in("status", ["prepared", "launched"]))
        .select("campaign_id", "namespace", "update_id", F.col("status").alias("old_status"))
        .join(t.campaign_cancels, "campaign_id", "left_anti").join(bad, ["namespace", "update_id"])
        .select("campaign_id", "update_id", "old_status", "successful", "failed", "failure_share"))
    stopped = F.col("_stopped").isNotNull()
    return Stop(
        rows=rows,
        campaigns=t.campaigns.join(rows.select("campaign_id", F.lit(True).alias("_stopped")), "campaign_id", "left")
        .withColumns({"status": F.when(stopped, "cancelled").otherwise(F.col("status")),
                      "updated_at": F.when(stopped, run_time(t, at)).otherwise(F.col("updated_at"))})
        .select(*t.campaigns.columns),
        campaign_cancels=t.campaign_cancels.unionByName(rows.select("campaign_id", F.lit("pending").alias("status"))),
    )


@dataclass
class FollowUp:
    rows: DataFrame            # one row per update and missed device
    campaigns: DataFrame       # new campaigns
    device_updates: DataFrame  # their requested device rows
    change_feed: DataFrame     # one row per new device row


def follow_up_campaigns(t: Tables, at: str | None = None) -> FollowUp:
    """Prepare a campaign for each update that applies to registered devices which no campaign has brought it to.

    The assignment service and the tenants' resolvers say which devices an update applies to. Devices whose
    row was rejected, cancelled or failed in every campaign count as missed. A new campaign's id
    is hashed from the update and the number of its earlier campaigns, so a rerun over the same tables makes
    the same one, and a later run another.
    """
    named = affected_devices(t).union(t.device_offers.select("namespace", "external_id", "device_id")).distinct()
    applies = (
        named.join(t.devices.select("namespace", "device_id").distinct(), ["namespace", "device_id"], "left_semi")
        .join(t.updates.select("namespace", "external_id", "update_id"), ["namespace", "external_id"])
        .select("update_id", "device_id")
    )
    newest_first = F.struct((-F.unix_micros("updated_at")).alias("age"), "status")
    history = t.device_updates.groupBy("update_id", "device_id").agg(
        F.min(newest_first)["status"].alias("last_status"), F.bool_or(col_in("status", REACHED_STATUSES)).alias("_reached"))
    missed = (
        applies.join(history, ["update_id", "device_id"], "left")
        .where(~F.coalesce("_reached", F.lit(False))).select("update_id", "device_id", "last_status")
    )
    earlier = t.campaigns.groupBy("update_id").agg(F.count(F.lit(1)).alias("_earlier"))
    ids = t.updates.join(earlier, "update_id", "left").select(
        "update_id", stable_uuid(F.lit("follow-up"), "update_id", F.coalesce("_earlier", F.lit(0))).alias("campaign_id"))
    rows = cut_lineage(missed.join(ids, "update_id").select("update_id", "device_id", "last_status", "campaign_id"))
    now, nothing = run_time(t, at), F.lit(None).cast("string")
    campaigns = rows.select("update_id", "campaign_id").distinct().join(
        t.updates.select("update_id", "namespace", F.col("name").alias("_update")), "update_id").select(
        "campaign_id", "namespace",
        cap_chars(F.concat(F.lit("Follow-up "), "campaign_id", F.lit(": "), "_update"), MAX_NAME).alias("name"),
        "update_id", F.lit("prepared").alias("status"), nothing.alias("main_campaign_id"), nothing.alias("failure_code"),
        F.lit(True).alias("auto_accept"), now.alias("created_at"), now.alias("updated_at"))
    device_rows = rows.select(
        "campaign_id", "device_id", "update_id", F.lit("requested").alias("status"), nothing.alias("result_code"),
        nothing.alias("result_description"), now.alias("updated_at"))
    return FollowUp(rows, campaigns, device_rows, feed_rows(device_rows, campaigns))
