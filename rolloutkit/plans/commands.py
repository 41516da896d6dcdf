"""Write-side jobs: request ingestion and bulk application of commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolloutkit.operators import commands
from rolloutkit.operators.rollout import feed_rows, run_time
from rolloutkit.sources import requests
from rolloutkit.sources.buckets import BucketedState
from rolloutkit.sources.sinks import write_outputs, write_table
from rolloutkit.sources.tables import Tables


def _single_route(spark: SparkSession, root: str, route: str, field: str, out_root: str | None,
                  batch: str | None) -> DataFrame:
    """One route's requests applied alone; with `out_root`, also the next tables and the change feed."""
    result = commands.apply_batch(Tables(spark, root), routes=[route])
    if out_root:
        write_outputs({**result.next_tables, "change_feed": result.change_feed}, out_root, batch)
    return getattr(result, field)


def ingest_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every request's route and validation result; with `out_root`, also one typed table per route and the rejects."""
    log = Tables(spark, root).api_requests
    if out_root:
        outputs = {f"requests_{route}": requests.valid_requests(log, route) for route, _, _ in requests.ROUTES}
        outputs["rejected"] = requests.parse_requests(log).where("NOT valid").drop("parsed")
        write_outputs(outputs, out_root)
    return requests.ingest_requests(log)


def campaign_audience(spark: SparkSession, root: str) -> DataFrame:
    return commands.campaign_audience(Tables(spark, root))


def register_updates(spark: SparkSession, root: str, out_root: str | None = None, batch: str | None = None) -> DataFrame:
    return _single_route(spark, root, "create_update", "updates", out_root, batch)


def create_campaigns(spark: SparkSession, root: str, out_root: str | None = None, batch: str | None = None) -> DataFrame:
    return _single_route(spark, root, "create_campaign", "creates", out_root, batch)


def edit_campaigns(spark: SparkSession, root: str, out_root: str | None = None, batch: str | None = None) -> DataFrame:
    return _single_route(spark, root, "edit_campaign", "edits", out_root, batch)


def launch_campaigns(spark: SparkSession, root: str, out_root: str | None = None, batch: str | None = None) -> DataFrame:
    return _single_route(spark, root, "launch", "launches", out_root, batch)


def cancel_campaigns(spark: SparkSession, root: str, out_root: str | None = None, batch: str | None = None) -> DataFrame:
    return _single_route(spark, root, "cancel", "cancels", out_root, batch)


def retry_failed(spark: SparkSession, root: str, out_root: str | None = None, batch: str | None = None) -> DataFrame:
    return _single_route(spark, root, "retry", "retries", out_root, batch)


def cancel_device(spark: SparkSession, root: str, out_root: str | None = None, batch: str | None = None) -> DataFrame:
    return _single_route(spark, root, "cancel_device", "device_cancels", out_root, batch)


def apply_requests(spark: SparkSession, root: str, out_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Outcome of every logged request; with `out_root`, also writes the next tables and the change feed."""
    result = commands.apply_batch(Tables(spark, root))
    if out_root:
        write_outputs({**result.next_tables, "change_feed": result.change_feed}, out_root, batch)
    return result.outcomes


def apply_requests_in_place(spark: SparkSession, root: str, batch: str, routes: list[str] | None = None) -> DataFrame:
    """Apply the logged requests to the bucketed state tables under `root`; returns the outcome of each.

    Only buckets with a changed row are rewritten. A batch that is run again under its name changes
    nothing and returns the same outcomes. `routes` restricts it to some kinds of request.
    """
    state = BucketedState(spark, root)
    state.put_in_place()
    outcomes = f"{state.results(batch)}/outcomes"
    if not state.is_complete(batch):
        result = commands.apply_batch(Tables(spark, root), routes=routes)
        write_table(result.outcomes, outcomes)
        write_outputs({"assignment_outbox": result.effects.withdrawals(), "change_feed": result.change_feed}, root, batch)
        state.write(batch, result.effects.changed_keys(), result.effects.next_tables)
        state.put_in_place()
    return spark.read.parquet(outcomes)


def retry_all_open_codes(spark: SparkSession, root: str, at: str | None = None,
                         out_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Retries created for every open failure code; with `out_root`, also writes them and their feed."""
    t = Tables(spark, root)
    rows, new_campaigns, new_rows = commands.retry_all_open_codes(t, run_time(t, at))
    if out_root:
        write_outputs({"campaigns": t.campaigns.unionByName(new_campaigns),
                       "device_updates": t.device_updates.unionByName(new_rows),
                       "change_feed": feed_rows(new_rows, new_campaigns)}, out_root, batch)
    return rows
