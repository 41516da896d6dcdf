"""Retry-aware campaign statistics, failure lists and status checks.

A campaign family is a campaign plus its direct retries. Statistics of a
campaign count the rows of its retries too, and a device's result in a
family is its newest terminal row among all the family's rows.

All of these are partial/final hash aggregates or one window keyed by
(root, device); the per-campaign results are small and joined last. No
side is broadcast by hint: the planner and adaptive execution broadcast a
side only when its measured size is under the configured threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolloutkit.functions.columns import (
    CAMPAIGN_STATUSES,
    MISSING_ERROR_CODE,
    OPEN_STATUSES,
    TERMINAL_STATUSES,
    col_in,
)
from rolloutkit.sources.tables import Tables


def campaign_family(campaigns: DataFrame) -> DataFrame:
    """(root_id, campaign_id, is_retry): every campaign as its own root, and each retry under its main."""
    own = campaigns.select(F.col("campaign_id").alias("root_id"), "campaign_id", F.lit(False).alias("is_retry"))
    mains = campaigns.select(F.col("campaign_id").alias("root_id"))
    retries = (
        campaigns.where(F.col("main_campaign_id").isNotNull())
        .select(F.col("main_campaign_id").alias("root_id"), "campaign_id", F.lit(True).alias("is_retry"))
        .join(mains, "root_id", "left_semi")
    )
    return own.unionByName(retries)


def _count_status(status: str):
    return F.count_if(F.col("status") == F.lit(status)).cast("bigint")


def device_counts(device_updates: DataFrame) -> DataFrame:
    """Per campaign_id of device_updates: rows in total and in each relevant status (one aggregate)."""
    return device_updates.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("processed"),
        _count_status("requested").alias("requested"),
        _count_status("rejected").alias("rejected"),
        _count_status("cancelled").alias("cancelled"),
        _count_status("successful").alias("successful"),
        _count_status("failed").alias("failed"),
        F.count_if(col_in("status", OPEN_STATUSES)).cast("bigint").alias("open_devices"),
    )


def campaign_counters(t: Tables) -> DataFrame:
    """processed, affected, rejected, cancelled, finished over each campaign's own rows."""
    c = device_counts(t.device_updates)
    return c.select(
        "campaign_id",
        "processed",
        (F.col("processed") - F.col("rejected")).alias("affected"),
        "rejected",
        "cancelled",
        (F.col("successful") + F.col("failed")).alias("finished"),
    )


def latest_failure_rows(t: Tables, roots: DataFrame | None = None) -> DataFrame:
    """Per (root, device) the newest terminal rows of the family, kept when failed.

    Rows tied for newest are all kept (rank, not row_number), and only rows of
    the family take part. The window is keyed by (root, device), so a very
    large campaign spreads over many tasks. `roots` restricts the families.
    """
    family = campaign_family(t.campaigns)
    if roots is not None:
        family = family.join(roots.select("root_id"), "root_id", "left_semi")
    rows = (
        t.device_updates.where(col_in("status", TERMINAL_STATUSES))
        .select("campaign_id", "device_id", "status", "result_code", "result_description", "updated_at")
        .join(family.select("root_id", "campaign_id"), "campaign_id")
    )
    newest = Window.partitionBy("root_id", "device_id").orderBy(F.col("updated_at").desc())
    return (
        rows.withColumn("_rank", F.rank().over(newest))
        .where((F.col("_rank") == 1) & (F.col("status") == "failed"))
        .drop("_rank", "status")
    )


def latest_failures(t: Tables) -> DataFrame:
    return latest_failure_rows(t).select(
        "root_id", "campaign_id", "device_id", "result_code", "result_description", "updated_at"
    )


def latest_failures_by_code(t: Tables) -> DataFrame:
    """Latest family failures with a code; the code filter follows the choice of the latest row."""
    return latest_failure_rows(t).where(F.col("result_code").isNotNull()).select(
        "root_id", F.col("result_code").alias("failure_code"), "campaign_id", "device_id", "updated_at"
    )


def retry_states(campaigns: DataFrame) -> DataFrame:
    """Per (main campaign, code) whether any retry finished and whether any exists."""
    mains = campaigns.select(F.col("campaign_id").alias("root_id"))
    return (
        campaigns.where(F.col("main_campaign_id").isNotNull())
        .select(
            F.col("main_campaign_id").alias("root_id"),
            F.coalesce("failure_code", F.lit(MISSING_ERROR_CODE)).alias("failure_code"),
            (F.col("status") == "finished").alias("_finished"),
        )
        .join(mains, "root_id", "left_semi")
        .groupBy("root_id", "failure_code")
        .agg(F.bool_or(F.coalesce("_finished", F.lit(False))).alias("any_finished"))
    )


def failure_breakdown(t: Tables, failures: DataFrame | None = None) -> DataFrame:
    """Per root and code: latest failures with it and the state of its retry."""
    failures = latest_failure_rows(t) if failures is None else failures
    counts = (
        failures.select("root_id", F.coalesce("result_code", F.lit(MISSING_ERROR_CODE)).alias("failure_code"))
        .groupBy("root_id", "failure_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("failed_count"))
    )
    return counts.join(retry_states(t.campaigns), ["root_id", "failure_code"], "left").select(
        F.col("root_id").alias("campaign_id"),
        "failure_code",
        "failed_count",
        F.when(F.col("any_finished"), "finished")
        .when(F.col("any_finished").isNotNull(), "launched")
        .otherwise("not_launched")
        .alias("retry_status"),
    )


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def campaign_stats(t: Tables, failures: DataFrame | None = None) -> DataFrame:
    """Retry-aware totals of every campaign (values may go below zero; never clamped)."""
    campaigns = t.campaigns
    failures = latest_failure_rows(t) if failures is None else failures
    counts = device_counts(t.device_updates)
    retry_sums = (
        campaign_family(campaigns).where("is_retry")
        .join(counts, "campaign_id")
        .groupBy("root_id")
        .agg(F.sum("rejected").alias("r_rejected"), F.sum("cancelled").alias("r_cancelled"))
    )
    failed = failures.groupBy("root_id").agg(F.count(F.lit(1)).cast("bigint").alias("latest_failed"))
    joined = (
        campaigns.select("campaign_id", "status")
        .join(counts, "campaign_id", "left")
        .join(retry_sums.withColumnRenamed("root_id", "campaign_id"), "campaign_id", "left")
        .join(failed.withColumnRenamed("root_id", "campaign_id"), "campaign_id", "left")
    )
    finished = _zero("successful") + _zero("failed") - _zero("r_rejected") - _zero("r_cancelled")
    return joined.select(
        "campaign_id",
        "status",
        _zero("processed").alias("processed"),
        (_zero("processed") - _zero("rejected") - _zero("r_rejected")).alias("affected"),
        (_zero("cancelled") + _zero("r_cancelled")).alias("cancelled"),
        finished.alias("finished"),
        _zero("latest_failed").alias("failed"),
        (finished - _zero("latest_failed")).cast("bigint").alias("successful"),
    )


def campaign_status_counts(t: Tables, namespace: str | None = None) -> DataFrame:
    """Campaigns per status, all four statuses present (zero-filled)."""
    campaigns = t.campaigns
    if namespace is not None:
        campaigns = campaigns.where(F.col("namespace") == namespace)
    counts = campaigns.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("campaigns"))
    statuses = t.spark.createDataFrame([(s,) for s in CAMPAIGN_STATUSES], "status string")
    return statuses.join(counts, "status", "left").select(
        "status", F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns")
    )


def device_status_counts(t: Tables) -> DataFrame:
    return t.device_updates.groupBy("campaign_id", "status").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))


def open_counts(device_updates: DataFrame) -> DataFrame:
    return device_updates.groupBy("campaign_id").agg(
        F.count_if(col_in("status", OPEN_STATUSES)).cast("bigint").alias("open_devices")
    )


def campaign_is_finished(t: Tables) -> DataFrame:
    """Not cancelled and no open device row (true with no rows); retries are not consulted."""
    opened = open_counts(t.device_updates)
    j = t.campaigns.select("campaign_id", "status").join(opened, "campaign_id", "left")
    open_n = F.coalesce("open_devices", F.lit(0)).cast("bigint")
    return j.select(
        "campaign_id",
        ((F.coalesce(F.col("status"), F.lit("")) != "cancelled") & (open_n == 0)).alias("is_finished"),
        open_n.alias("open_devices"),
    )


def refresh_campaign_status(t: Tables, at=None) -> DataFrame:
    """Campaigns that become finished: not cancelled, not finished yet, and no open row."""
    finished = campaign_is_finished(t).where("is_finished")
    return (
        t.campaigns.join(finished.select("campaign_id"), "campaign_id", "left_semi")
        .where(F.coalesce(F.col("status"), F.lit("")) != "finished")
        .select("campaign_id", F.col("status").alias("old_status"), F.lit("finished").alias("status"))
    )


def apply_status_changes(campaigns: DataFrame, changes: DataFrame, at_col: str | None = None) -> DataFrame:
    """Next campaigns table: `changes` (campaign_id, status[, at]) overwrite status and updated_at."""
    cols = ["campaign_id", F.col("status").alias("_new_status")]
    if at_col:
        cols.append(F.col(at_col).alias("_new_at"))
    ch = changes.select(*cols)
    j = campaigns.join(ch, "campaign_id", "left")
    new_at = F.col("_new_at") if at_col else F.lit(None).cast("timestamp")
    out = j.withColumn("status", F.coalesce("_new_status", "status")).withColumn(
        "updated_at", F.when(F.col("_new_status").isNotNull(), F.coalesce(new_at, F.col("updated_at")))
        .otherwise(F.col("updated_at"))
    )
    return out.select(*campaigns.columns)


def backfill_campaign_status(t: Tables) -> DataFrame:
    """Status of legacy campaigns without one: finished when no row is open, else launched."""
    opened = open_counts(t.device_updates)
    return (
        t.campaigns.where(F.col("status").isNull())
        .select("campaign_id")
        .join(opened, "campaign_id", "left")
        .select(
            "campaign_id",
            F.when(F.coalesce("open_devices", F.lit(0)) == 0, "finished").otherwise("launched").alias("status"),
        )
    )


def fresh_launched_campaigns(t: Tables) -> DataFrame:
    """Launched campaigns with rows, all still requested."""
    c = device_counts(t.device_updates).where(F.col("processed") == F.col("requested"))
    return (
        t.campaigns.where(F.col("status") == "launched")
        .select("campaign_id", "namespace")
        .join(c.select("campaign_id", F.col("processed").alias("devices")), "campaign_id")
    )


def resumable_campaigns(t: Tables) -> DataFrame:
    """Campaigns prepared, launched or finished that still hold requested rows."""
    c = device_counts(t.device_updates).where(F.col("requested") > 0)
    return (
        t.campaigns.where(col_in("status", ["prepared", "launched", "finished"]))
        .select("campaign_id", "namespace", "status")
        .join(c.select("campaign_id", F.col("requested").alias("requested_devices")), "campaign_id")
    )


def cancel_queue(t: Tables) -> DataFrame:
    """Campaigns whose cancel task is pending or in progress."""
    return (
        t.campaign_cancels.where(col_in("status", ["pending", "inprogress"]))
        .select("campaign_id", F.col("status").alias("task_status"))
        .join(t.campaigns.select("campaign_id", "namespace"), "campaign_id")
        .select("campaign_id", "namespace", "task_status")
    )


def cancel_flags(t: Tables) -> DataFrame:
    tasks = t.campaign_cancels.select("campaign_id", F.col("status").alias("task_status"))
    return t.campaigns.select("campaign_id").join(tasks, "campaign_id", "left").select(
        "campaign_id", F.col("task_status").isNotNull().alias("is_cancelled"), "task_status"
    )


def campaign_pickup(t: Tables) -> DataFrame:
    """What the daemon takes up on start: resume, start or sweep, per campaign."""
    status = t.campaigns.select("campaign_id", "status")
    resume = resumable_campaigns(t).select("campaign_id", F.lit("resume").alias("action"), "namespace", "status")
    start = (
        fresh_launched_campaigns(t).join(status, "campaign_id")
        .select("campaign_id", F.lit("start").alias("action"), "namespace", "status")
    )
    sweep = (
        cancel_queue(t).join(status, "campaign_id")
        .select("campaign_id", F.lit("sweep").alias("action"), "namespace", "status")
    )
    return resume.unionByName(start).unionByName(sweep)


def failure_report(t: Tables, failures: DataFrame | None = None) -> DataFrame:
    """Distinct (OEM id, code, description) of the latest family failures, per root and code."""
    failures = latest_failure_rows(t) if failures is None else failures
    roots = t.campaigns.select(F.col("campaign_id").alias("root_id"), "namespace")
    registry = t.devices.select("namespace", "device_id", "oem_id")
    return (
        failures.where(F.col("result_code").isNotNull())
        .join(roots, "root_id")
        .join(registry, ["namespace", "device_id"], "left")
        .select(
            F.col("root_id").alias("campaign_id"),
            F.col("result_code").alias("failure_code"),
            F.coalesce("oem_id", F.lit("Device not found")).alias("oem_id"),
            F.coalesce("result_description", F.lit("")).alias("description"),
        )
        .distinct()
    )


def tenant_rollout_summary(t: Tables) -> DataFrame:
    """Per tenant: campaigns by status and summed retry-aware totals of its main campaigns."""
    by_status = t.campaigns.groupBy("namespace").agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in CAMPAIGN_STATUSES],
        F.count_if(F.col("status").isNull()).cast("bigint").alias("null_status"),
    )
    mains = t.campaigns.where(F.col("main_campaign_id").isNull()).select("campaign_id", "namespace")
    totals = (
        campaign_stats(t).join(mains, "campaign_id")
        .groupBy("namespace")
        .agg(F.sum("processed").alias("processed"), F.sum("failed").alias("failed"),
             F.sum("successful").alias("successful"))
    )
    return (
        t.tenants.select("namespace").distinct()
        .join(by_status, "namespace", "left")
        .join(totals, "namespace", "left")
        .select("namespace", *[_zero(c).alias(c) for c in CAMPAIGN_STATUSES + ["null_status", "processed", "failed",
                                                                    "successful"]])
    )


def update_adoption(t: Tables) -> DataFrame:
    """Per update and device status: distinct devices in that status across every campaign shipping the update.

    Rows of campaigns missing from the campaigns table are left out. Devices
    are de-duplicated per (update, status) by a partial aggregate keyed on the
    device, so one very large campaign does not land in one task.
    """
    camps = t.campaigns.select("campaign_id", "namespace")
    return (
        t.device_updates.select("campaign_id", "device_id", "update_id", "status")
        .join(camps, "campaign_id")
        .select("namespace", "update_id", "status", "device_id").distinct()
        .groupBy("namespace", "update_id", "status").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))
    )


def tenant_failure_codes(t: Tables, failures: DataFrame | None = None) -> DataFrame:
    """Per tenant and failure code: latest family failures over its main campaigns, and the campaigns affected."""
    failures = latest_failure_rows(t) if failures is None else failures
    mains = t.campaigns.where(F.col("main_campaign_id").isNull()).select(
        F.col("campaign_id").alias("root_id"), "namespace")
    return (
        failures.join(mains, "root_id")
        .select("namespace", "root_id", F.coalesce("result_code", F.lit(MISSING_ERROR_CODE)).alias("failure_code"))
        .groupBy("namespace", "failure_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("failures"),
             F.count_distinct("root_id").cast("bigint").alias("campaigns"))
    )


def campaign_daily_progress(t: Tables) -> DataFrame:
    """Per campaign and UTC day: device rows whose current terminal status was reached that day, by status.

    A partial/final aggregate on (campaign, day); rows of campaigns missing
    from the campaigns table are left out.
    """
    rows = (
        t.device_updates.where(col_in("status", TERMINAL_STATUSES))
        .join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi")
    )
    day = F.to_date(F.to_utc_timestamp(F.col("updated_at"), F.current_timezone())).alias("day")
    return rows.groupBy("campaign_id", day).agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in TERMINAL_STATUSES])
