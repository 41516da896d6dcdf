"""The streaming daemon gives the batch replay's state, across restarts and redeliveries."""

import json
import os
import shutil
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rolloutkit.sources.tables import SCHEMAS, Tables, conform
from rolloutkit.streaming import daemon
from tests import models


def test_topic_log_in_one_file_or_a_folder_of_parts(spark, small, scratch):
    """The same reports count either way; a log without any record has no results."""
    columns = ["update_id", "hour", "successful", "failed"]
    expected = daemon.live_install_results(spark, small, f"{scratch}/one").select(columns)
    log = spark.read.parquet(f"{small}/bus_messages.parquet")
    log.repartition(3).write.parquet(f"{scratch}/parts/bus_messages.parquet")
    found = daemon.live_install_results(spark, small, f"{scratch}/many", f"{scratch}/parts").select(columns)
    assert expected.count() > 0 and found.count() == expected.count() and found.exceptAll(expected).count() == 0
    os.makedirs(f"{scratch}/none")
    assert daemon.live_install_results(spark, small, f"{scratch}/new", f"{scratch}/none").count() == 0


def test_install_results_match_a_model(spark, data_dir, scratch):
    """Whatever the order in which files arrive."""
    root, source = f"{data_dir}/sf0.01", f"{scratch}/topics"
    log = pq.read_table(f"{root}/bus_messages.parquet")
    os.makedirs(source)
    for i in (2, 0, 1):
        pq.write_table(log.slice(i * log.num_rows // 3, log.num_rows // 3 + 60), f"{source}/part-{i}.parquet")
    found = daemon.live_install_results(spark, root, f"{scratch}/work", source, "part-*.parquet", max_files_per_trigger=1)
    updates = {r.campaign_id: r.update_id for r in Tables(spark, root).campaigns.collect()}
    reports = {(e["campaign_id"], e["device_id"], e["event_time"], e["success"])
               for e in models.route(models.parse(log.to_pandas())) if e["action"] == "report"}
    expected = Counter((updates[c], at.floor("h").to_pydatetime(), ok) for c, _, at, ok in reports
                       if c in updates and at is not None and ok is not None)
    hours = {(r.update_id, r.hour): r for r in found.withColumn("hour", F.col("hour").cast("timestamp_ntz")).collect()}
    assert set(hours) == {key[:2] for key in expected} and hours
    for key, r in hours.items():
        assert (r.successful, r.failed) == (expected[(*key, True)], expected[(*key, False)])
        assert r.failure_share == r.failed / (r.successful + r.failed)
    assert spark.read.parquet(f"{scratch}/work/quarantine").count() > 0


def test_campaigns_changed_between_runs_count(spark, small, scratch):
    """Campaigns, devices and reports are made up for the test."""
    root, work, source = f"{scratch}/tables", f"{scratch}/daemon", f"{scratch}/topics"
    os.makedirs(root)  # a copied folder would be as read-only as its original
    for name in ("updates", "campaign_cancels", "director_replies"):
        shutil.copyfile(f"{small}/{name}.parquet", f"{root}/{name}.parquet")

    def store(statuses, devices):
        t = Tables(spark, frames={
            "campaigns": spark.createDataFrame([(c, "t", c, "u", s) for c, s in statuses.items()],
                                               "campaign_id string, namespace string, name string, update_id string, status string"),
            "device_updates": spark.createDataFrame([(c, d, "u", "scheduled") for c, d in devices],
                                                    "campaign_id string, device_id string, update_id string, status string")})
        for name in ("campaigns", "device_updates"):
            t.get(name).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    def report(offset, campaign, device):
        value = {"type": "DeviceUpdateCompleted", "namespace": "t", "deviceUuid": device,
                 "correlationId": f"campaign:{campaign}", "eventTime": "2026-01-14T13:25:25.197Z",
                 "result": {"success": True, "code": "0", "description": ""}}
        frame = spark.createDataFrame([("device-update-events", 0, offset, device, json.dumps(value))],
                                      "topic string, partition int, offset long, msg_key string, value string")
        conform(frame.withColumn("produced_at", F.current_timestamp()), "bus_messages").write.mode("append").parquet(source)

    def statuses():
        state = daemon.run_daemon(spark, root, work, root, source, "part-*.parquet")
        return {r.campaign_id: r.status for r in state.tables(spark).campaigns.collect()}

    rows = [("a", "d1"), ("a", "d2"), ("b", "d3")]
    store({"a": "launched", "b": "launched"}, rows)
    report(0, "a", "d1")
    report(1, "b", "d3")
    assert statuses() == {"a": "launched", "b": "finished"}
    # Another job cancels a campaign, takes one device out of it, and adds two campaigns.
    store({"a": "cancelled", "b": "finished", "c": "launched", "e": "launched"},
          [("a", "d2"), ("c", "d4"), ("e", "d5"), ("e", "d6")])
    report(2, "a", "d2")
    report(3, "c", "d4")
    report(4, "e", "d5")
    assert statuses() == {"a": "cancelled", "b": "finished", "c": "finished", "e": "launched"}
    # A device row that another job cancels counts as closed when the last other device reports.
    store({"e": "launched"}, [("e", "d7"), ("e", "d8")])
    report(5, "e", "d7")
    assert statuses() == {"e": "launched"}
    current = Tables(spark, root).device_updates
    cancelled = current.withColumn("status", F.when(F.col("device_id") == "d8", "cancelled").otherwise("scheduled")).collect()
    spark.createDataFrame(cancelled, SCHEMAS["device_updates"]).write.mode("overwrite").parquet(f"{root}/device_updates.parquet")
    report(6, "e", "d7")
    assert statuses() == {"e": "finished"}
