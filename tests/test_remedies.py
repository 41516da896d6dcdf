"""Bad updates are stopped once, and missed devices get one follow-up campaign."""

import pytest

from rolloutkit.operators import remedies, upkeep
from rolloutkit.operators.sql import reference_sql
from rolloutkit.plans import remedies as plans
from rolloutkit.sources.tables import Tables
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(plans.stop_bad_updates(spark, root), root, reference_sql("stop_bad_updates"))
    assert_same(plans.follow_up_campaigns(spark, root).drop("campaign_id"), root, reference_sql("follow_up_campaigns"))


def test_stopped_campaigns_stay_stopped(spark, medium, scratch):
    stopped = plans.stop_bad_updates(spark, medium, min_devices=5, max_failure_share=0.1, out_root=scratch).count()
    before, after = Tables(spark, medium), Tables(spark, scratch)
    assert stopped and after.campaigns.count() == before.campaigns.count()
    assert after.campaign_cancels.count() == before.campaign_cancels.count() + stopped
    again = remedies.stop_bad_updates(
        before.with_frames(campaigns=after.campaigns, campaign_cancels=after.campaign_cancels), 5, 0.1)
    assert again.rows.isEmpty()


def test_a_successful_retry_makes_up_for_a_failure(spark):
    campaigns = [("main", "n", "u", "launched"), ("retry", "n", "u", "launched")]
    rows = [("main", "d1", "failed", 1), ("main", "d2", "failed", 1), ("retry", "d1", "successful", 2),
            ("retry", "d2", "successful", 1)]
    t = Tables(spark, frames={
        "campaigns": spark.createDataFrame(campaigns, "campaign_id string, namespace string, update_id string, status string"),
        "device_updates": spark.createDataFrame(rows, "campaign_id string, device_id string, status string, s int")
        .selectExpr("campaign_id", "device_id", "status", "timestamp_seconds(s) AS updated_at")})
    assert [tuple(r) for r in remedies.update_results(t).collect()] == [("n", "u", 1, 1, 0.5)]


def test_followed_up_devices_are_not_missed_again(spark, medium, scratch):
    rows = plans.follow_up_campaigns(spark, medium, out_root=scratch)
    before, after = Tables(spark, medium), Tables(spark, scratch)
    now = before.with_frames(campaigns=after.campaigns, device_updates=after.device_updates)
    assert rows.count() == after.device_updates.count() - before.device_updates.count() > 0
    assert rows.select("update_id").distinct().count() == after.campaigns.count() - before.campaigns.count()
    assert upkeep.integrity_violations(now).count() == upkeep.integrity_violations(before).count()
    assert remedies.follow_up_campaigns(now).rows.isEmpty()
