"""Bulk writes of device rows: upserts, finishes and withdrawal requests.

`upsert_device_status` inserts or overwrites whole rows (the rollout's
accept, schedule and reject writes). `finish_devices` only updates stored
rows (success, failure, cancellation) and refuses unknown pairs. Both return
the next device table without shuffling it more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolloutkit.functions.columns import MAX_RESULT_DESCRIPTION, cap_chars, ordered_positions

WITHDRAW_BATCH = 200


def upsert_device_status(device_updates: DataFrame, writes: DataFrame) -> DataFrame:
    """Insert or overwrite (campaign_id, device_id) rows with `writes` (status, update_id, updated_at).

    Code and description are cleared, as for the accept, schedule and reject writes.
    """
    rows = writes.select(
        "campaign_id", "device_id", "update_id", "status", F.lit(None).cast("string").alias("result_code"),
        F.lit(None).cast("string").alias("result_description"), "updated_at")
    keep = device_updates.join(rows.select("campaign_id", "device_id"), ["campaign_id", "device_id"], "left_anti")
    return keep.unionByName(rows.select(*device_updates.columns))


def finish_devices(device_updates: DataFrame, finishes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply (campaign_id, device_id, status, result_code, result_description, updated_at) to stored rows.

    Returns (next device table, written rows, refused finishes). Unknown pairs are
    refused with device_not_scheduled; a cancellation clears code and description;
    descriptions are capped at 1,024 characters.
    """
    keys = ["campaign_id", "device_id"]
    known = finishes.join(device_updates.select(*keys), keys, "left_semi")
    refused = finishes.join(device_updates.select(*keys), keys, "left_anti").withColumn(
        "error", F.lit("device_not_scheduled"))
    cancelled = F.col("status") == "cancelled"
    written = (
        known.join(device_updates.select(*keys, "update_id"), keys)
        .select(*keys, "update_id", "status",
                F.when(~cancelled, F.col("result_code")).alias("result_code"),
                F.when(~cancelled, cap_chars("result_description", MAX_RESULT_DESCRIPTION))
                .alias("result_description"),
                "updated_at")
    )
    keep = device_updates.join(written.select(*keys), keys, "left_anti")
    return keep.unionByName(written.select(*device_updates.columns)), written, refused


def device_withdrawals(devices: DataFrame) -> DataFrame:
    """Outbox rows asking the assignment service to withdraw deleted devices (namespace, device_id), one for each."""
    return devices.distinct().select(
        F.lit(None).cast("string").alias("campaign_id"), F.lit(0).cast("bigint").alias("wave"), "namespace",
        F.lit("cancel").alias("kind"), F.lit(None).cast("string").alias("external_id"),
        F.array("device_id").alias("devices"), F.lit(1).cast("bigint").alias("device_count"))


def withdrawal_requests(cancelled: DataFrame) -> DataFrame:
    """Outbox rows asking the assignment service to withdraw devices: (namespace, campaign_id?, devices).

    Devices are grouped per tenant and campaign in batches of at most 200, in
    device-id order, so no request grows with the size of a campaign.
    """
    rows = cancelled.select("namespace", F.coalesce("campaign_id", F.lit("")).alias("_camp"), "device_id").distinct()
    numbered = ordered_positions(rows, ["namespace", "_camp"], "device_id", "_pos")
    return (
        numbered.groupBy("namespace", "_camp", F.floor(F.col("_pos") / WITHDRAW_BATCH).cast("bigint").alias("wave"))
        .agg(F.array_sort(F.collect_list("device_id")).alias("devices"))
        .select(F.when(F.col("_camp") != "", F.col("_camp")).alias("campaign_id"), "wave", "namespace",
                F.lit("cancel").alias("kind"), F.lit(None).cast("string").alias("external_id"), "devices",
                F.size("devices").cast("bigint").alias("device_count"))
    )
