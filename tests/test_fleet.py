"""Queries on devices across campaigns: reference SQL, and a reconciliation that leaves nothing to a second run."""

import pytest
from pyspark.sql import functions as F

from rolloutkit.functions.columns import retry_campaign_name
from rolloutkit.operators import commands, fleet, upkeep
from rolloutkit.operators.sql import reference_sql
from rolloutkit.plans import fleet as plans
from rolloutkit.sources.tables import Tables
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["wave_progress", "failure_trend", "overlapping_campaigns", "device_history",
                                  "reconcile_registry", "failure_messages", "vehicle_identity"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(plans, name)(spark, root), root, reference_sql(name))


def test_earlier_ids_follow_chains_and_circles(spark):
    moves = [("d", "c", None), ("c", "b", None), ("b", "a", None), ("x", "y", None), ("y", "x", None), ("z", "z", None)]
    t = Tables(spark, frames={"device_moves": spark.createDataFrame(
        moves, "device_id string, previous_id string, moved_at timestamp")})
    assert {tuple(r) for r in fleet.earlier_ids(t.device_moves).collect()} == {
        ("d", "c"), ("d", "b"), ("d", "a"), ("c", "b"), ("c", "a"), ("b", "a"), ("x", "y"), ("y", "x")}


def test_ids_over_long_chains_and_shared_serials_are_one_vehicle(spark):
    moves = [(f"d{i:03}", f"d{i + 1:03}") for i in range(60)] + [("x", "y"), ("y", "x"), ("z", "z")]
    devices = [("d060", " ab1 "), ("a", "AB1"), ("e", " "), ("f", ""), ("ü", "É"), ("v", "é")]
    t = Tables(spark, frames={"device_moves": spark.createDataFrame(moves, "device_id string, previous_id string"),
                              "devices": spark.createDataFrame(devices, "device_id string, oem_id string")})
    found = {r.device_id: tuple(r)[1:] for r in fleet.vehicle_identity(t).collect()}
    assert {found.pop(f"d{i:03}") for i in range(61)} == {("a", 62, 2)}
    assert found == {"a": ("a", 62, 2), "x": ("x", 2, 0), "y": ("x", 2, 0), "z": ("z", 1, 0), "e": ("e", 1, 1),
                     "f": ("f", 1, 1), "ü": ("ü", 1, 1), "v": ("v", 1, 1)}


def test_messages_differ_by_words_not_numbers(spark):
    """The descriptions are made up for the test."""
    texts = {" \r\n\t ECU 3F00A1 did not answer within 20 ms \r\nmore": "ECU # did not answer within # ms",
             "é1a-b2 Übertragung": "é#-# Übertragung", "plain": "plain", " \n\t": "", None: ""}
    rows = spark.createDataFrame([(k, v) for k, v in texts.items()], "text string, message string")
    assert rows.where(fleet.failure_message("text") != rows.message).collect() == []


def test_reconciled_tables_need_nothing_more(spark, small, scratch):
    cancelled = plans.reconcile_registry(spark, small, scratch).count()
    before, after = Tables(spark, small), Tables(spark, scratch)
    assert cancelled and after.device_updates.count() == before.device_updates.count()
    assert spark.read.parquet(f"{scratch}/change_feed.parquet").count() == cancelled
    again = fleet.reconcile_registry(before.with_frames(device_updates=after.device_updates, campaigns=after.campaigns))
    assert again.rows.count() == 0


def test_failures_count_on_their_utc_day(spark):
    t = Tables(spark, frames={
        "campaigns": spark.createDataFrame([("c", "n", "x", "u")], "campaign_id string, namespace string, name string, update_id string"),
        "device_updates": spark.sql("SELECT 'c' AS campaign_id, 'd' AS device_id, 'failed' AS status, "
                                    "timestamp'2026-05-01 23:30:00Z' AS updated_at")})
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        days = fleet.failure_trend(t).select(F.col("day").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.day for r in days] == ["2026-05-01"]


def test_codes_that_share_a_campaign_name_get_one_retry(spark):
    """The codes are made up for the test. `É2` differs from `e2` only in case and accent."""
    rows = [("c", "d1", "failed", "e1"), ("c", "d2", "failed", "E1"), ("c", "d3", "failed", "e2"), ("c", "d4", "failed", "e3")]
    taken = retry_campaign_name(F.lit("c"), F.lit("É2"))
    campaigns = spark.range(1).select(F.lit("c").alias("campaign_id"), F.lit("n").alias("namespace"), F.lit("x").alias("name"),
                                      F.lit("u").alias("update_id")).union(
        spark.range(1).select(F.lit("other"), F.lit("n"), taken, F.lit("u")))
    t = Tables(spark, frames={
        "campaigns": campaigns,
        "device_updates": spark.createDataFrame(rows, "campaign_id string, device_id string, status string, result_code string")
        .withColumn("updated_at", F.timestamp_seconds(F.lit(1_770_000_000)))})
    retries, new_campaigns, _ = commands.retry_all_open_codes(t)
    assert sorted((r.failure_code, r.devices) for r in retries.collect()) == [("E1", 1), ("e3", 1)]
    after = t.with_frames(campaigns=t.campaigns.unionByName(new_campaigns))
    assert upkeep.integrity_violations(after).where("rule = 'unique_name'").isEmpty()
