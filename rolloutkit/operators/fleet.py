"""Devices across campaigns: progress, failure trends and messages, overlaps, histories, vehicles and lost devices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolloutkit.functions.columns import (
    DEVICE_STATUSES,
    MISSING_ERROR_CODE,
    OPEN_STATUSES,
    TERMINAL_STATUSES,
    col_in,
    ordered_positions,
)
from rolloutkit.operators.devices import device_withdrawals
from rolloutkit.operators.rollout import DEFAULT_BATCH_SIZE, feed_rows, refresh_touched, run_time
from rolloutkit.operators.stats import campaign_family
from rolloutkit.session import cut_lineage
from rolloutkit.sources.tables import Tables


def wave_progress(t: Tables, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Devices by status in every wave of the launched campaigns.

    Waves are cut over all rows of a campaign in device-id order, so a device
    stays in its wave while its status changes.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    launched = t.campaigns.where(F.col("status") == "launched").select("campaign_id")
    rows = t.device_updates.select("campaign_id", "device_id", "status").join(launched, "campaign_id", "left_semi")
    numbered = ordered_positions(rows, ["campaign_id"], "device_id", "_pos", tiebreak=["status"])
    counts = numbered.groupBy("campaign_id", F.floor(F.col("_pos") / batch_size).cast("bigint").alias("wave")).agg(
        F.count(F.lit(1)).alias("devices"), *(F.count_if(F.col("status") == s).alias(s) for s in DEVICE_STATUSES))
    finished = sum((F.col(s) for s in TERMINAL_STATUSES), F.lit(0))
    return counts.select("campaign_id", "wave", "devices", "requested", "scheduled", "accepted", "rejected", "cancelled",
                         "successful", "failed", (finished / F.col("devices")).alias("finished_share"))


def failure_trend(t: Tables) -> DataFrame:
    """Failures per campaign family, code and UTC day, and how many of them are still the device's newest result."""
    rows = (
        t.device_updates.where(col_in("status", TERMINAL_STATUSES))
        .select("campaign_id", "device_id", "status", "result_code", "updated_at")
        .join(campaign_family(t.campaigns).select("root_id", "campaign_id"), "campaign_id")
    )
    newest = F.rank().over(Window.partitionBy("root_id", "device_id").orderBy(F.col("updated_at").desc()))
    return (
        rows.withColumn("_newest", newest == 1).where(F.col("status") == "failed")
        .groupBy("root_id", F.coalesce("result_code", F.lit(MISSING_ERROR_CODE)).alias("failure_code"),
                 F.to_date(F.to_utc_timestamp("updated_at", F.current_timezone())).alias("day"))
        .agg(F.count(F.lit(1)).alias("failed"), F.count_if("_newest").alias("remaining"))
    )


def failure_message(description: str) -> Column:
    """The first line of a text that is not blank, with `#` for every word that holds a digit."""
    line = F.regexp_extract(description, r"(?:^|\n)[ \t\r]*([^ \t\r\n][^\n]*)", 1)
    words = F.regexp_replace(F.btrim(line, F.lit(" \t\r")), "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*", "#")
    return F.coalesce(words, F.lit(""))


def failure_messages(t: Tables) -> DataFrame:
    """Recurring failure messages of each update: how many failures, devices and codes, and when.

    Numbers, addresses and the like differ from device to device, so they do not tell messages apart.
    """
    return (
        t.device_updates.where(F.col("status") == "failed")
        .groupBy("update_id", failure_message("result_description").alias("message"))
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("device_id").alias("devices"),
             (F.count_distinct("result_code") + F.max(F.col("result_code").isNull().cast("bigint"))).alias("codes"),
             F.min("updated_at").alias("first_at"), F.max("updated_at").alias("last_at"))
    )


def overlapping_campaigns(t: Tables) -> DataFrame:
    """Pairs of prepared or launched campaigns with devices open in both, and how many.

    Devices that are open in the same campaigns are counted together: one of them
    stands for all, so pairs are formed once for each set of campaigns and not for
    each device. Sets are told apart by two sums of 64-bit hashes.
    """
    active = t.campaigns.where(col_in("status", ["prepared", "launched"])).groupBy("campaign_id").agg(
        F.min("update_id").alias("update_id"))
    rows = (
        t.device_updates.where(col_in("status", OPEN_STATUSES) & F.col("device_id").isNotNull())
        .select("device_id", "campaign_id").distinct().join(active, "campaign_id", "left_semi")
    )
    marks = [F.bit_xor(F.xxhash64("campaign_id")).alias("_mark"),
             F.bit_xor(F.xxhash64(F.lit(1), "campaign_id")).alias("_check")]
    sets = (
        rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("_size"), *marks).where("_size > 1")
        .groupBy("_size", "_mark", "_check").agg(F.min("device_id").alias("device_id"), F.count(F.lit(1)).alias("_devices"))
    )
    members = cut_lineage(rows.join(sets.select("device_id", "_devices"), "device_id"))
    pairs = (
        members.join(members.select("device_id", F.col("campaign_id").alias("other_id")), "device_id")
        .where("campaign_id < other_id")
        .groupBy("campaign_id", "other_id").agg(F.sum("_devices").alias("shared_devices"))
    )
    other = active.select(F.col("campaign_id").alias("other_id"), F.col("update_id").alias("_other_update"))
    return pairs.join(active, "campaign_id").join(other, "other_id").select(
        "campaign_id", "other_id", "shared_devices",
        F.coalesce(F.col("update_id") == F.col("_other_update"), F.lit(False)).alias("same_update"))


def earlier_ids(moves: DataFrame) -> DataFrame:
    """(device_id, used_id): every other id that a device had before, over any number of moves.

    Each round joins the known links with each other and so doubles the number
    of moves they span; circles end once a round finds nothing new.
    """
    links = cut_lineage(moves.where("device_id != previous_id").select(
        "device_id", F.col("previous_id").alias("used_id")).distinct())
    known = links.count()
    while True:
        further = links.select(F.col("device_id").alias("used_id"), F.col("used_id").alias("_earlier"))
        links = cut_lineage(links.unionByName(
            links.join(further, "used_id").select("device_id", F.col("_earlier").alias("used_id"))
            .where("device_id != used_id")).distinct())
        found = links.count()
        if found == known:
            return links
        known = found


def device_history(t: Tables) -> DataFrame:
    """Every campaign that a device was in under its present id or an earlier one."""
    rows = t.device_updates.select(F.col("device_id").alias("used_id"), "campaign_id", "status", "updated_at")
    own = rows.withColumn("device_id", F.col("used_id"))
    earlier = rows.join(earlier_ids(t.device_moves), "used_id")
    namespaces = t.campaigns.groupBy("campaign_id").agg(F.min("namespace").alias("namespace"))
    return own.unionByName(earlier).join(namespaces, "campaign_id", "left").select(
        "device_id", "used_id", "campaign_id", "namespace", "status", "updated_at")


def lowest_connected(links: DataFrame) -> DataFrame:
    """(id, lowest): for every id of the links (a, b), the lowest id it is connected with over any number of links.

    Each round moves an id's higher neighbours, then the id and its lower ones, to the
    lowest of them. Long chains shrink to stars in a few rounds, and an id with very many neighbours
    is joined like any other, not gathered.
    """
    pairs = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("lowest")).distinct())
    while True:
        both = pairs.union(pairs.select("lowest", "id")).toDF("id", "near")
        least = both.groupBy("id").agg(F.least("id", F.min("near")).alias("least"))
        higher = both.join(least, "id").where("near > id").select(F.col("near").alias("id"), F.col("least").alias("near")).distinct()
        least = higher.groupBy("id").agg(F.min("near").alias("least"))
        lower = higher.join(least, "id")
        moved = cut_lineage(lower.select("id", "least").union(lower.where("near > least").select("near", "least"))
                            .toDF("id", "lowest").distinct())
        # Links that a round leaves as they are form stars.
        if moved.exceptAll(pairs).isEmpty() and pairs.exceptAll(moved).isEmpty():
            return pairs
        pairs = moved


def vehicle_identity(t: Tables) -> DataFrame:
    """The vehicle of every device id: ids linked by a move or by the same serial are one.

    Serials are compared without spaces around them and without the case of A to Z. Ids are compared exactly.
    A vehicle is named by its lowest id.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    serials = t.devices.select("device_id", F.translate(F.trim("oem_id"), upper, upper.lower()).alias("serial")).where("serial != ''")
    holders = serials.groupBy("serial").agg(F.min("device_id").alias("b"))
    moves = t.device_moves.where("device_id IS NOT NULL AND previous_id IS NOT NULL").select("device_id", "previous_id")
    links = serials.join(holders, "serial").select("device_id", "b").union(moves).toDF("a", "b")
    known = t.devices.select("device_id", F.lit(1).alias("registered"))
    moved = t.device_moves.select(F.explode(F.array("device_id", "previous_id")).alias("device_id"), F.lit(0).alias("registered"))
    ids = (
        known.union(moved).where("device_id IS NOT NULL").groupBy("device_id").agg(F.max("registered").alias("registered"))
        .join(lowest_connected(links).withColumnRenamed("id", "device_id"), "device_id", "left")
        .select("device_id", F.coalesce("lowest", "device_id").alias("vehicle_id"), "registered")
    )
    sizes = ids.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("ids"), F.sum("registered").alias("registered"))
    return ids.drop("registered").join(sizes, "vehicle_id").select("device_id", "vehicle_id", "ids", "registered")


@dataclass
class Reconciliation:
    rows: DataFrame            # one row per device row cancelled
    device_updates: DataFrame  # next device table
    campaigns: DataFrame       # next campaigns, with refreshed statuses
    outbox: DataFrame          # withdrawal requests, one per lost device with an open row
    change_feed: DataFrame     # one row per device row cancelled


def reconcile_registry(t: Tables, at: str | None = None) -> Reconciliation:
    """Cancel the requested and scheduled rows of devices that are no longer in the registry.

    Accepted rows stay until their withdrawal is reported. A withdrawal request
    carries the lowest tenant name among the campaigns in which the device is open.
    """
    now = run_time(t, at)
    open_rows = t.device_updates.where(col_in("status", OPEN_STATUSES) & F.col("device_id").isNotNull())
    lost = cut_lineage(open_rows.join(t.devices.select("device_id"), "device_id", "left_anti").select(*t.device_updates.columns))
    dropped = lost.where(col_in("status", ["requested", "scheduled"]))
    nothing = F.lit(None).cast("string")
    written = dropped.withColumns({"status": F.lit("cancelled"), "result_code": nothing, "result_description": nothing,
                                   "updated_at": now})
    # Whole rows of lost devices are replaced, so a repeated row is neither lost nor doubled.
    gone = dropped.select("campaign_id", "device_id", "status").distinct()
    same = [t.device_updates[c].eqNullSafe(gone[c]) for c in gone.columns]
    device_updates = t.device_updates.join(gone, same, "left_anti").unionByName(written)
    changes, campaigns = refresh_touched(t.campaigns, device_updates, dropped.select("campaign_id").distinct(), now)
    status = campaigns.groupBy("campaign_id").agg(F.min("status").alias("campaign_status"))
    namespaces = t.campaigns.select("campaign_id", "namespace")
    return Reconciliation(
        rows=dropped.join(status, "campaign_id", "left").select(
            "campaign_id", "device_id", F.col("status").alias("old_status"), "campaign_status"),
        device_updates=device_updates,
        campaigns=campaigns,
        outbox=device_withdrawals(lost.join(namespaces, "campaign_id", "left").groupBy("device_id").agg(
            F.min("namespace").alias("namespace"))),
        change_feed=feed_rows(written, t.campaigns),
    )
