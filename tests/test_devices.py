"""Device row upserts, finishes and withdrawal requests on built rows."""

import datetime as dt

from rolloutkit.operators import devices
from rolloutkit.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 2, 1)


def _du(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["device_updates"])


def test_upsert_overwrites_whole_rows(spark):
    du = _du(spark, [("c", "d1", "u", "failed", "E1", "boom", T0), ("c", "d2", "u", "requested", None, None, T0)])
    writes = spark.createDataFrame([("c", "d1", "u", "accepted", T1), ("c", "d3", "u", "rejected", T1)],
                                   "campaign_id string, device_id string, update_id string, status string, "
                                   "updated_at timestamp")
    got = {r.device_id: r for r in devices.upsert_device_status(du, writes).collect()}
    assert set(got) == {"d1", "d2", "d3"}
    assert (got["d1"].status, got["d1"].result_code, got["d1"].updated_at) == ("accepted", None, T1)
    assert got["d2"].status == "requested" and got["d3"].status == "rejected"


def test_finish_updates_only_and_caps_text(spark):
    du = _du(spark, [("c", "d1", "u", "accepted", None, None, T0), ("c", "d2", "u", "failed", "E1", "x", T0)])
    fin = spark.createDataFrame(
        [("c", "d1", "failed", "E2", "y" * 2000, T1), ("c", "d2", "cancelled", "E3", "z", T1),
         ("c", "d9", "successful", "0", None, T1)],
        "campaign_id string, device_id string, status string, result_code string, result_description string, "
        "updated_at timestamp")
    nxt, written, refused = devices.finish_devices(du, fin)
    got = {r.device_id: r for r in nxt.collect()}
    assert set(got) == {"d1", "d2"}
    assert got["d1"].status == "failed" and len(got["d1"].result_description) == 1024
    assert (got["d2"].status, got["d2"].result_code, got["d2"].result_description) == ("cancelled", None, None)
    assert [(r.device_id, r.error) for r in refused.collect()] == [("d9", "device_not_scheduled")]
    assert written.count() == 2


def test_withdrawals_are_batched(spark):
    rows = [("ns", "c1", f"d{i:04d}") for i in range(450)] + [("ns", None, "x1"), ("ns", None, "x1")]
    got = devices.withdrawal_requests(
        spark.createDataFrame(rows, "namespace string, campaign_id string, device_id string")).collect()
    sizes = sorted((r.campaign_id or "", r.device_count) for r in got)
    assert sizes == [("", 1), ("c1", 50), ("c1", 200), ("c1", 200)]
    assert all(list(r.devices) == sorted(r.devices) for r in got)
