"""Rollout scheduling and cancellation as bulk jobs.

The service's scheduler takes waves of requested devices one after another
on a timer. Here every wave of every launched campaign is planned in one job:
devices are numbered in device-id order per campaign (split into id ranges so
one huge campaign does not land in a single task), cut into waves, and each
wave gets its assignment outcome from the director's replies. The cancel
sweep works the same way over campaigns with a queued cancel task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolloutkit.functions.columns import ASSIGN_UPDATE_FAILED, OPEN_STATUSES, col_in, ordered_positions
from rolloutkit.operators.stats import apply_status_changes, cancel_queue
from rolloutkit.sources.tables import Tables

DEFAULT_BATCH_SIZE = 200
DEFAULT_DELAY_SECONDS = 10


def run_time(t: Tables, at: str | None) -> Column:
    """The job's run time: the given instant, or the newest campaign change when none is given.

    Deriving the default from the data (one scalar over the small campaigns
    table) keeps reruns over the same tables identical.
    """
    if at is not None:
        return F.to_timestamp(F.lit(at))
    newest = t.campaigns.agg(F.max("updated_at")).first()[0]
    return F.lit(newest).cast("timestamp") if newest is not None else F.current_timestamp()


def rollout_waves(t: Tables, batch_size: int = DEFAULT_BATCH_SIZE, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                  start: str | None = None, campaigns: DataFrame | None = None) -> DataFrame:
    """Requested rows of launched campaigns, cut into waves in device-id order."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    launched = campaigns if campaigns is not None else t.campaigns.where(F.col("status") == "launched")
    rows = (
        t.device_updates.where(F.col("status") == "requested").select("campaign_id", "device_id")
        .join(launched.select("campaign_id"), "campaign_id", "left_semi")
    )
    numbered = ordered_positions(rows, ["campaign_id"], "device_id", "_pos")
    wave = F.floor(F.col("_pos") / F.lit(batch_size)).cast("bigint")
    begin = run_time(t, start)
    return numbered.select(
        "campaign_id", "device_id", wave.alias("wave"),
        F.timestamp_add("SECOND", wave * F.lit(delay_seconds), begin).alias("earliest_start"),
    )


def cancel_batches(t: Tables, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Open rows of campaigns with a queued cancel task, cut into batches in device-id order."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    rows = (
        t.device_updates.where(col_in("status", OPEN_STATUSES)).select("campaign_id", "device_id", "status")
        .join(cancel_queue(t).select("campaign_id"), "campaign_id", "left_semi")
    )
    numbered = ordered_positions(rows, ["campaign_id"], "device_id", "_pos")
    return numbered.select("campaign_id", "device_id", "status",
                           F.floor(F.col("_pos") / F.lit(batch_size)).cast("bigint").alias("batch"))


def _rollout_campaigns(t: Tables) -> DataFrame:
    """Launched campaigns whose update exists, with what the wave outcome depends on."""
    ups = t.updates.select("update_id", "external_id", "source_type").dropDuplicates(["update_id"])
    tasks = t.campaign_cancels.select("campaign_id", F.lit(True).alias("has_cancel_task")).distinct()
    return (
        t.campaigns.where(F.col("status") == "launched")
        .select("campaign_id", "namespace", "update_id", "auto_accept")
        .join(ups, "update_id")
        .join(tasks, "campaign_id", "left")
        .withColumn("has_cancel_task", F.coalesce("has_cancel_task", F.lit(False)))
    )


def affected_devices(t: Tables) -> DataFrame:
    """(namespace, external_id, device_id) that an update applies to, once each."""
    return (
        t.director_replies.where(F.col("kind") == "affected")
        .select("namespace", "external_id", "device_id").distinct()
    )


def wave_failures(t: Tables) -> DataFrame:
    """(campaign_id, wave, message): waves whose assignment call failed, lowest message first."""
    return (
        t.director_replies.where(F.col("kind") == "assign_failed")
        .groupBy("campaign_id", "wave").agg(F.min("message").alias("failure_message"))
    )


def assignment_outbox(t: Tables, batch_size: int = DEFAULT_BATCH_SIZE, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                      start: str | None = None) -> DataFrame:
    """One assignment or dry-run request per rollout wave (approval campaigns of external updates make none)."""
    camps = _rollout_campaigns(t).where(~F.col("has_cancel_task")).where(
        F.col("auto_accept") | (F.col("source_type") != "external"))
    waves = rollout_waves(t, batch_size, delay_seconds, start, campaigns=camps)
    return (
        waves.groupBy("campaign_id", "wave").agg(F.array_sort(F.collect_set("device_id")).alias("devices"))
        .join(camps, "campaign_id")
        .select(
            "campaign_id", "wave", "namespace",
            F.when(F.col("auto_accept"), "assign").otherwise("dry_run").alias("kind"),
            "external_id", "devices", F.size("devices").cast("bigint").alias("device_count"),
        )
    )


@dataclass
class RolloutResult:
    outcomes: DataFrame
    device_updates: DataFrame
    campaigns: DataFrame
    outbox: DataFrame
    change_feed: DataFrame


def rollout_outcomes(t: Tables, batch_size: int = DEFAULT_BATCH_SIZE, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                     start: str | None = None) -> DataFrame:
    """New status of every requested row of launched campaigns (first matching rule wins)."""
    camps = _rollout_campaigns(t)
    waves = rollout_waves(t, batch_size, delay_seconds, start, campaigns=camps)
    eligible = affected_devices(t).withColumn("eligible", F.lit(True))
    j = (
        waves.join(camps, "campaign_id")
        .join(eligible, ["namespace", "external_id", "device_id"], "left")
        .join(wave_failures(t), ["campaign_id", "wave"], "left")
    )
    elig = F.coalesce(F.col("eligible"), F.lit(False))
    status = (
        F.when(F.col("has_cancel_task"), "requested")
        .when(~F.col("auto_accept") & (F.col("source_type") == "external"), "scheduled")
        .when(F.col("failure_message").isNotNull(), "failed")
        .when(F.col("auto_accept"), F.when(elig, "accepted").otherwise("rejected"))
        .otherwise(F.when(elig, "scheduled").otherwise("rejected"))
    )
    j = j.withColumn("new_status", status)
    failed = F.col("new_status") == "failed"
    return j.select(
        "campaign_id", "device_id", "wave", F.col("new_status").alias("status"),
        F.when(failed, F.lit(ASSIGN_UPDATE_FAILED)).alias("result_code"),
        F.when(failed, F.col("failure_message")).alias("result_description"),
        F.col("earliest_start").alias("updated_at"), "namespace", "update_id",
    )


def apply_device_changes(device_updates: DataFrame, changes: DataFrame) -> DataFrame:
    """Next device table: rows of `changes` replace the stored row of their key, or are added."""
    cols = device_updates.columns
    keep = device_updates.join(changes.select("campaign_id", "device_id"), ["campaign_id", "device_id"], "left_anti")
    return keep.unionByName(changes.select(*cols))


def feed_rows(changes: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Outgoing campaign update events for written device rows, with the campaign's namespace."""
    ns = campaigns.select("campaign_id", F.col("namespace").alias("_ns"))
    return changes.join(ns, "campaign_id", "left").select(
        "campaign_id", "device_id", F.col("_ns").alias("namespace"), "status", "result_code", "result_description",
        "updated_at",
    )


def refresh_touched(campaigns: DataFrame, device_updates: DataFrame, touched: DataFrame,
                    at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Finish touched campaigns that are neither cancelled nor finished and have no open row."""
    opened = (
        device_updates.join(touched.select("campaign_id"), "campaign_id", "left_semi")
        .where(col_in("status", OPEN_STATUSES)).select("campaign_id").distinct()
    )
    changes = (
        campaigns.join(touched.select("campaign_id").distinct(), "campaign_id", "left_semi")
        .join(opened, "campaign_id", "left_anti")
        .where(~col_in(F.coalesce(F.col("status"), F.lit("")), ["cancelled", "finished"]))
        .select("campaign_id", F.col("status").alias("old_status"), F.lit("finished").alias("status"))
    )
    if at is not None:
        changes = changes.withColumn("at", at)
        return changes, apply_status_changes(campaigns, changes, "at")
    return changes, apply_status_changes(campaigns, changes)


def rollout_run(t: Tables, batch_size: int = DEFAULT_BATCH_SIZE, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                start: str | None = None) -> RolloutResult:
    """Plan, assign and record every wave; only rows still requested are taken, so reruns resume."""
    outcomes = rollout_outcomes(t, batch_size, delay_seconds, start)
    changed = outcomes.where(F.col("status") != "requested").select(
        "campaign_id", "device_id", "update_id", "status", "result_code", "result_description", "updated_at")
    next_du = apply_device_changes(t.device_updates, changed)
    camps = _rollout_campaigns(t).select("campaign_id")
    _, next_campaigns = refresh_touched(t.campaigns, next_du, camps, run_time(t, start))
    return RolloutResult(
        outcomes=outcomes.select("campaign_id", "device_id", "wave", "status", "result_code"),
        device_updates=next_du,
        campaigns=next_campaigns,
        outbox=assignment_outbox(t, batch_size, delay_seconds, start),
        change_feed=feed_rows(changed, t.campaigns),
    )


def rejected_devices(t: Tables, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per wave, the devices the update does not reach."""
    return rollout_outcomes(t, batch_size).where(F.col("status") == "rejected").select(
        "campaign_id", "wave", "device_id")


def confirmed_cancels(t: Tables) -> DataFrame:
    return (
        t.director_replies.where(F.col("kind") == "cancel_confirmed")
        .select("namespace", "device_id").distinct().withColumn("confirmed", F.lit(True))
    )


def unconfirmed_cancels(t: Tables) -> DataFrame:
    """Scheduled rows of campaigns being cancelled whose withdrawal was not confirmed."""
    camps = cancel_queue(t).select("campaign_id").join(
        t.campaigns.select("campaign_id", "namespace", "auto_accept"), "campaign_id")
    return (
        t.device_updates.where(F.col("status") == "scheduled").select("campaign_id", "device_id")
        .join(camps, "campaign_id")
        .join(confirmed_cancels(t), ["namespace", "device_id"], "left_anti")
        .select("campaign_id", "device_id", "auto_accept")
    )


@dataclass
class SweepResult:
    changes: DataFrame
    device_updates: DataFrame
    campaign_cancels: DataFrame
    outbox: DataFrame
    change_feed: DataFrame


def cancel_sweep(t: Tables, at: str | None = None) -> SweepResult:
    """Cancel the open rows of campaigns with a queued task as confirmations allow; close the tasks."""
    queue = cancel_queue(t).select("campaign_id")
    camps = queue.join(t.campaigns.select("campaign_id", "namespace", "auto_accept"), "campaign_id")
    rows = (
        t.device_updates.where(col_in("status", OPEN_STATUSES))
        .join(camps, "campaign_id")
        .join(confirmed_cancels(t), ["namespace", "device_id"], "left")
    )
    confirmed = F.coalesce("confirmed", F.lit(False))
    cancels = (
        (F.col("status") == "requested")
        | (col_in("status", ["scheduled", "accepted"]) & confirmed)
        | ((F.col("status") == "scheduled") & ~F.col("auto_accept"))
    )
    when = run_time(t, at)
    swept = rows.where(cancels)
    changes = swept.select("campaign_id", "device_id", F.col("status").alias("old_status"),
                           F.lit("cancelled").alias("status"))
    written = swept.select(
        "campaign_id", "device_id", "update_id", F.lit("cancelled").alias("status"),
        F.lit(None).cast("string").alias("result_code"), F.lit(None).cast("string").alias("result_description"),
        when.alias("updated_at"),
    )
    tasks = t.campaign_cancels.join(queue.withColumn("_swept", F.lit(True)), "campaign_id", "left").select(
        "campaign_id", F.when(F.col("_swept"), "completed").otherwise(F.col("status")).alias("status"))
    withdrawals = ordered_positions(
        rows.where(col_in("status", ["scheduled", "accepted"])).select("campaign_id", "namespace", "device_id"),
        ["campaign_id"], "device_id", "_pos")
    outbox = (
        withdrawals.groupBy("campaign_id", "namespace",
                            F.floor(F.col("_pos") / F.lit(DEFAULT_BATCH_SIZE)).cast("bigint").alias("wave"))
        .agg(F.array_sort(F.collect_list("device_id")).alias("devices"))
        .select("campaign_id", "wave", "namespace", F.lit("cancel").alias("kind"),
                F.lit(None).cast("string").alias("external_id"), "devices",
                F.size("devices").cast("bigint").alias("device_count"))
    )
    return SweepResult(
        changes=changes,
        device_updates=apply_device_changes(t.device_updates, written),
        campaign_cancels=tasks,
        outbox=outbox,
        change_feed=feed_rows(written, t.campaigns),
    )
