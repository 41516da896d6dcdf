"""Audit, backfills, lineage, reach estimates and exports."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from rolloutkit.operators import catalog, stats, upkeep
from rolloutkit.plans import upkeep as plans
from rolloutkit.sources import exports
from rolloutkit.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def _campaign(cid, main=None, ns="ns", name=None, update="u1", status="launched"):
    return (cid, ns, name or f"campaign {cid}", update, status, main, None, True, T0, T0)


def test_retry_lineage_chains_and_cycles(spark):
    rows = [
        _campaign("a"), _campaign("b", "a"), _campaign("c", "b"), _campaign("d", "c"),   # chain of depth 3
        _campaign("x", "y"), _campaign("y", "x"), _campaign("z", "x"),                    # cycle and a tail into it
        _campaign("o", "unknown"),                                                         # main not in the table
        _campaign("s", "s"),                                                               # self loop
    ]
    t = Tables(spark, frames={"campaigns": spark.createDataFrame(rows, SCHEMAS["campaigns"])})
    got = {r.campaign_id: (r.origin_id, r.depth) for r in upkeep.retry_lineage(t).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "x": (None, None),
                   "y": (None, None), "z": (None, None), "o": ("o", 0), "s": (None, None)}


def test_retry_lineage_long_chain(spark):
    rows = [_campaign("n0")] + [_campaign(f"n{i}", f"n{i - 1}") for i in range(1, 70)]
    t = Tables(spark, frames={"campaigns": spark.createDataFrame(rows, SCHEMAS["campaigns"])})
    got = {r.campaign_id: (r.origin_id, r.depth) for r in upkeep.retry_lineage(t).collect()}
    assert all(got[f"n{i}"] == ("n0", i) for i in range(70))


def test_reach_estimate_close_and_exact_when_small(spark):
    camps = [_campaign("big", ns="n1"), _campaign("small", ns="n2")]
    du = [("big", f"dev{i}", "u1", "successful", None, None, T0) for i in range(30000)]
    du += [("small", f"dev{i}", "u1", "failed", None, None, T0) for i in range(700)]
    du += [("small", f"dev{i}", "u1", "failed", None, None, T0) for i in range(0, 700, 2)]  # repeated devices
    t = Tables(spark, frames={"campaigns": spark.createDataFrame(camps, SCHEMAS["campaigns"]),
                              "device_updates": spark.createDataFrame(du, SCHEMAS["device_updates"])})
    got = {(r.namespace, r.status): r.devices for r in upkeep.device_reach_estimate(t).collect()}
    assert got[("n2", "failed")] == 700.0
    assert abs(got[("n1", "successful")] - 30000) / 30000 < 0.05


def test_integrity_finds_planted_faults(spark):
    camps = [_campaign("c1", name="Alpha"), _campaign("c2", name="alpha "), _campaign("c3", main="ghost"),
             _campaign("c4", update="nope", status="weird"), _campaign("c4")]
    ups = [("u1", "ns", "x1", "external", "U", None, T0, T0), ("u2", "ns", "x1", "bogus", "V", "d" * 601, T0, T0)]
    du = [("zz", "d1", "u1", "failed", "E", None, T0)]
    t = Tables(spark, frames={"campaigns": spark.createDataFrame(camps, SCHEMAS["campaigns"]),
                              "updates": spark.createDataFrame(ups, SCHEMAS["updates"]),
                              "device_updates": spark.createDataFrame(du, SCHEMAS["device_updates"])})
    got = {(r.table_name, r.rule, r.key_value): r.rows for r in upkeep.integrity_violations(t).collect()}
    assert got[("campaigns", "pk_duplicate", "c4")] == 2
    assert got[("campaigns", "unique_name", "ns|c1")] == 2
    assert got[("campaigns", "fk_main", "ghost")] == 1
    assert got[("campaigns", "fk_update", "nope")] == 1
    assert got[("campaigns", "bad_enum", "c4")] == 1
    assert got[("updates", "unique_external_id", "ns|x1")] == 2
    assert got[("updates", "bad_enum", "u2")] == 1
    assert got[("updates", "too_long", "u2")] == 1
    assert got[("device_updates", "fk_campaign", "zz")] == 1


def test_backfill_updates_repoints_and_creates(spark):
    camps = [_campaign("c1", update="x1"), _campaign("c2", update="legacy", name="second"),
             _campaign("c0", update="legacy", name="first"), _campaign("c3", update="u1")]
    ups = [("u1", "ns", "x1", "external", "U", None, T0, T0)]
    t = Tables(spark, frames={"campaigns": spark.createDataFrame(camps, SCHEMAS["campaigns"]),
                              "updates": spark.createDataFrame(ups, SCHEMAS["updates"])})
    rows, new_updates, campaigns = upkeep.backfill_updates(t)
    got = {r.campaign_id: (r.legacy_id, r.new_update_id, r.created) for r in rows.collect()}
    assert got["c1"] == ("x1", "u1", False)
    assert got["c0"][2] and got["c2"][2] and got["c0"][1] == got["c2"][1]
    made = new_updates.collect()
    assert len(made) == 1 and made[0].name == "first" and made[0].source_type == "multi_target"
    assert {r.update_id for r in campaigns.collect()} == {"u1", got["c0"][1]}


def test_documents_round_trip(spark, medium):
    t = Tables(spark, medium)
    detail = {r.campaign_id: r for r in catalog.campaign_detail(t).collect()}
    for row in exports.campaign_documents(catalog.campaign_detail(t)).collect():
        doc = json.loads(row.document)
        d = detail[row.campaign_id]
        assert doc["id"] == d.campaign_id and doc["name"] == d.name and doc["status"] == d.status
        assert "mainCampaignId" in doc and doc["mainCampaignId"] == d.main_campaign_id
        assert doc["retryCampaignIds"] == list(d.retry_campaign_ids)
        assert [m["type"] for m in doc["metadata"]] == sorted(m["type"] for m in doc["metadata"])
        assert doc["createdAt"] == d.created_at.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.created_at.microsecond // 1000:03d}Z"
    for row in exports.update_documents(t.updates).collect():
        doc = json.loads(row.document)
        assert doc["uuid"] == row.update_id and doc["_links"] == [{"rel": "self", "uri": f"/api/v2/updates/{row.update_id}"}]
        assert "description" in doc
    failures = stats.latest_failure_rows(t)
    st = {r.campaign_id: r for r in stats.campaign_stats(t, failures).collect()}
    for row in exports.stats_documents(stats.campaign_stats(t, failures), stats.failure_breakdown(t, failures)).collect():
        doc = json.loads(row.document)
        assert doc["processed"] == st[row.campaign_id].processed and doc["failed"] == st[row.campaign_id].failed
        assert sum(f["count"] for f in doc["failures"]) == st[row.campaign_id].failed


def test_failure_csv_files(spark, medium, scratch):
    lines = plans.export_failures_csv(spark, medium, out_dir=scratch)
    report = stats.failure_report(Tables(spark, medium))
    pairs = report.select("campaign_id", "failure_code").distinct().collect()
    files = [p for p in glob.glob(os.path.join(scratch, "*", "*.csv"))]
    assert len(files) == len(pairs)
    sample = pairs[0]
    path = os.path.join(scratch, sample.failure_code, f"campaign-{sample.campaign_id}-device-failures.csv")
    with open(path, encoding="utf-8") as fh:
        text = fh.read().split("\n")
    text = [x for x in text if x != ""] if not any(x == "" for x in text[:-1]) else text[:-1]
    assert text[0] == "Device ID;Failure Code;Failure Description"
    assert text[1:] == sorted(text[1:])
    expected = lines.where((F.col("campaign_id") == sample.campaign_id) & (F.col("failure_code") == sample.failure_code))
    assert expected.count() == len(text)


def test_failure_csv_of_any_code(spark, scratch):
    """The codes and serials are made up for the test."""
    codes = ["x" * 255, "x" * 254 + "y", "ü" * 255, "_empty", "", "%5Fempty", "a/b", "..", "~", "E1"]
    report = spark.createDataFrame([(c, code, f"oem{i}", "text") for code in codes for c in ("c1", "c/2") for i in (2, 1)],
                                   "campaign_id string, failure_code string, oem_id string, description string")
    for _ in range(2):  # a second export replaces the first
        exports.write_failure_csv(spark, exports.failure_csv_lines(report), scratch)
        files = glob.glob(os.path.join(scratch, "*", "*"))
        assert len(files) == len({exports.csv_path(c, code) for code in codes for c in ("c1", "c/2")}) == 2 * len(codes)
        for code in codes:
            with open(os.path.join(scratch, exports.csv_path("c1", code)), encoding="utf-8") as file:
                assert file.read().split("\n") == ["Device ID;Failure Code;Failure Description", f"oem1;{code};text",
                                                   f"oem2;{code};text", ""]
    with open(os.path.join(scratch, "_SUCCESS"), encoding="utf-8") as file:
        assert file.read() == "20 reports\n"
