"""Requests of different routes applied in seq order, each seeing the earlier ones (built rows)."""

import datetime as dt
import json

from rolloutkit.operators import commands
from rolloutkit.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2026, 1, 1)


def _req(seq, method, path, body=None, ns="ns"):
    return (f"r{seq}", seq, ns, method, path, json.dumps(body) if body is not None else None,
            T0 + dt.timedelta(minutes=seq))


def _tables(spark, requests):
    camps = [
        ("p1", "ns", "Prepared one", "u1", "prepared", None, None, True, T0, T0),
        ("p2", "ns", "Prepared two", "u1", "prepared", None, None, True, T0, T0),
        ("a1", "ns", "Approval", "u1", "launched", None, None, False, T0, T0),
        ("f1", "ns", "Failing", "u1", "launched", None, None, True, T0, T0),
    ]
    ups = [("u1", "ns", "x1", "multi_target", "Update", None, T0, T0)]
    du = [
        ("a1", "d1", "u1", "scheduled", None, None, T0),
        ("a1", "d2", "u1", "scheduled", None, None, T0),
        ("f1", "d1", "u1", "failed", "E1", "boom", T0),
        ("f1", "d2", "u1", "failed", "E1", "boom", T0),
        ("f1", "d3", "u1", "failed", None, None, T0),
        ("a1", "d5", "u1", "failed", "E7", "bad", T0),
        ("a1", "d6", "u1", "failed", "E7", "bad", T0),
    ]
    members = [("ns", "g1", "d1"), ("ns", "g1", "d1"), ("ns", "g1", "d2"), ("other", "g1", "d9")]
    frames = {
        "campaigns": spark.createDataFrame(camps, SCHEMAS["campaigns"]),
        "updates": spark.createDataFrame(ups, SCHEMAS["updates"]),
        "device_updates": spark.createDataFrame(du, SCHEMAS["device_updates"]),
        "group_members": spark.createDataFrame(members, SCHEMAS["group_members"]),
        "campaign_cancels": spark.createDataFrame([], SCHEMAS["campaign_cancels"]),
        "campaign_metadata": spark.createDataFrame([], SCHEMAS["campaign_metadata"]),
        "api_requests": spark.createDataFrame(requests, SCHEMAS["api_requests"]),
    }
    return Tables(spark, frames=frames)


def test_sequencing_across_routes(spark):
    reqs = [
        _req(1, "POST", "/api/v2/campaigns/p1/launch"),
        _req(2, "POST", "/api/v2/campaigns/p1/cancel"),
        _req(3, "POST", "/api/v2/campaigns/p2/cancel"),
        _req(4, "POST", "/api/v2/campaigns/p2/launch"),
        _req(5, "POST", "/api/v2/campaigns/p1/cancel"),
        _req(6, "DELETE", "/api/v2/campaigns/a1/devices/d1"),
        _req(7, "DELETE", "/api/v2/campaigns/a1/devices/d2"),
        _req(8, "DELETE", "/api/v2/campaigns/a1/devices/d2"),
        _req(9, "DELETE", "/api/v2/campaigns/f1/devices/d1"),
        _req(10, "POST", "/api/v2/campaigns/f1/retry-failed", {"failureCode": "E1"}),
        _req(11, "POST", "/api/v2/campaigns/f1/retry-failed", {"failureCode": "E1"}),
        _req(12, "POST", "/api/v2/campaigns/f1/retry-failed", {"failureCode": "E9"}),
        _req(13, "POST", "/api/v2/campaigns", {"name": "New", "update": "u1", "groups": ["g1"]}),
        _req(14, "POST", "/api/v2/campaigns", {"name": "new ", "update": "u1", "groups": ["g1"]}),
        _req(15, "POST", "/api/v2/campaigns", {"name": "Other", "update": "nope", "groups": ["g1"]}),
        _req(16, "POST", "/api/v2/campaigns", {"name": "Empty", "update": "u1", "groups": ["g2"]}),
        _req(17, "PUT", "/api/v2/campaigns/p1", {"name": "Prepared two"}),
        _req(18, "PUT", "/api/v2/campaigns/p1", {"name": "Renamed", "metadata": [
            {"type": "DESCRIPTION", "value": "a"}, {"type": "DESCRIPTION", "value": "b"}]}),
        _req(19, "PUT", "/api/v2/campaigns/p1", {"name": "Renamed"}),
        _req(20, "POST", "/api/v2/campaigns/p1/launch", ns="elsewhere"),
        _req(21, "POST", "/api/v2/updates", {"updateSource": {"id": "x1", "sourceType": "external"}, "name": "U"}),
        _req(22, "POST", "/api/v2/updates", {"updateSource": {"id": "x2", "sourceType": "external"}, "name": "U"}),
        _req(23, "POST", "/api/v2/updates", {"updateSource": {"id": "x2", "sourceType": "external"}, "name": "U"}),
        _req(24, "GET", "/api/v2/campaigns"),
        _req(25, "DELETE", "/api/v2/campaigns/a1/devices/d5"),
        _req(26, "POST", "/api/v2/campaigns/a1/retry-failed", {"failureCode": "E7"}),
    ]
    reqs.append(reqs[0])  # the first request logged twice
    result = commands.apply_batch(_tables(spark, reqs))
    got = {r.seq: r.outcome for r in result.outcomes.collect()}
    assert got == {
        1: "ok", 2: "ok", 3: "ok", 4: "campaign_already_launched", 5: "campaign_already_cancelled",
        6: "ok", 7: "ok", 8: "ok", 9: "campaign_does_not_require_approval",
        10: "ok", 11: "campaign_already_exists", 12: "missing_failed_devices",
        13: "ok", 14: "campaign_already_exists", 15: "missing_update_source", 16: "campaign_without_devices",
        17: "campaign_already_exists", 18: "campaign_metadata_already_exists", 19: "ok",
        20: "missing_campaign", 21: "update_already_exists", 22: "ok", 23: "update_already_exists",
        24: "unknown_route", 25: "ok", 26: "ok",
    }
    late_retry = [r for r in result.retries.collect() if r.seq == 26][0]
    assert late_retry.devices == 1  # d5 was cancelled earlier in the batch
    retry = [r for r in result.retries.collect() if r.seq == 10][0]
    assert retry.devices == 2
    dcs = {r.seq: r.old_status for r in result.device_cancels.collect()}
    assert dcs == {6: "scheduled", 7: "scheduled", 8: "cancelled", 9: None, 25: "failed"}
    camps = {r.campaign_id: r for r in result.next_tables["campaigns"].collect()}
    assert camps["p1"].status == "cancelled" and camps["p2"].status == "cancelled"
    assert camps["a1"].status == "finished"  # no open row is left after the device cancellations
    assert camps["p1"].name == "Renamed"
    created = [c for c in camps.values() if c.name == "New"]
    assert len(created) == 1 and created[0].status == "prepared" and created[0].auto_accept
    du = result.next_tables["device_updates"].collect()
    assert sorted(r.device_id for r in du if r.campaign_id == created[0].campaign_id) == ["d1", "d2"]
    assert {r.status for r in du if r.campaign_id == "a1"} == {"cancelled", "failed"}
    tasks = {r.campaign_id: r.status for r in result.next_tables["campaign_cancels"].collect()}
    assert tasks == {"p1": "pending", "p2": "pending"}
    feed = result.change_feed.collect()
    assert len(feed) == 2 + 2 + 1 + 4  # new campaign rows, two retries' rows, device cancellations


def test_launch_and_finishing_device_cancel_order(spark):
    camps = [("q1", "ns", "Q1", "u1", "prepared", None, None, False, T0, T0),
             ("q2", "ns", "Q2", "u1", "prepared", None, None, False, T0, T0),
             ("q3", None, "Q3", "u1", None, None, None, False, T0, T0)]
    du = [("q1", "d1", "u1", "scheduled", None, None, T0), ("q2", "d1", "u1", "scheduled", None, None, T0),
          ("q3", "d1", "u1", "successful", None, None, T0)]
    reqs = [
        _req(1, "DELETE", "/api/v2/campaigns/q1/devices/d1"),   # q1 has no open row left: finished
        _req(2, "POST", "/api/v2/campaigns/q1/launch"),
        _req(3, "POST", "/api/v2/campaigns/q2/launch"),
        _req(4, "DELETE", "/api/v2/campaigns/q2/devices/d1"),   # launched, then finished
        _req(5, "POST", "/api/v2/campaigns/q2/cancel"),         # cancel works whatever the status
    ]
    frames = {
        "campaigns": spark.createDataFrame(camps, SCHEMAS["campaigns"]),
        "updates": spark.createDataFrame([("u1", "ns", "x1", "multi_target", "U", None, T0, T0)], SCHEMAS["updates"]),
        "device_updates": spark.createDataFrame(du, SCHEMAS["device_updates"]),
        "api_requests": spark.createDataFrame(reqs, SCHEMAS["api_requests"]),
    }
    result = commands.apply_batch(Tables(spark, frames=frames))
    got = {r.seq: r.outcome for r in result.outcomes.collect()}
    assert got == {1: "ok", 2: "campaign_already_launched", 3: "ok", 4: "ok", 5: "ok"}
    camps = {r.campaign_id: r for r in result.next_tables["campaigns"].collect()}
    assert camps["q1"].status == "finished" and camps["q1"].updated_at == T0 + dt.timedelta(minutes=1)
    assert camps["q2"].status == "cancelled" and camps["q2"].updated_at == T0 + dt.timedelta(minutes=5)
    assert camps["q3"].status is None


def test_audience_pairs_are_distinct_without_a_shuffle(spark, capsys):
    """Only requests and members are shuffled: nothing is exchanged above the join that makes the pairs."""
    path, body = "/api/v2/campaigns", {"name": "New", "update": "u1"}
    reqs = [_req(1, "POST", path, body | {"groups": ["g1", "g2", "g1"]}), _req(2, "POST", path, body | {"groups": ["g2", None, "g3"]}),
            _req(3, "POST", path, body | {"groups": ["g1"]}, ns="other"), _req(4, "POST", path, body | {"groups": ["g4"]})]
    members = [("ns", "g1", "d1"), ("ns", "g1", "d1"), ("ns", "g2", "d1"), ("ns", "g2", "d2"), ("ns", "g3", "d2"), ("other", "g1", "d1")]
    audience = commands.campaign_audience(_tables(spark, reqs).with_frames(
        group_members=spark.createDataFrame(members, SCHEMAS["group_members"])))
    assert sorted(map(tuple, audience.collect())) == [(1, "d1"), (1, "d2"), (2, "d1"), (2, "d2"), (3, "d1")]
    capsys.readouterr()
    audience.explain()
    above, join, _ = capsys.readouterr().out.partition("Join")
    assert join and "Exchange" not in above


def _stored_rows(monkeypatch):
    """Row counts of all frames that a batch stores from now on."""
    counts, store = [], commands.cut_lineage

    def counted(df):
        stored = store(df)
        counts.append(stored.count())
        return stored
    monkeypatch.setattr(commands, "cut_lineage", counted)
    return counts


def test_created_campaigns_get_their_device_rows_without_storing_them(spark, monkeypatch):
    reqs = [_req(i, "POST", "/api/v2/campaigns", {"name": f"New {i}", "update": "u1", "groups": ["g1"]}) for i in range(1, 4)]
    members = spark.createDataFrame([("ns", "g1", f"d{i}") for i in range(40)], SCHEMAS["group_members"])
    stored = _stored_rows(monkeypatch)
    result = commands.apply_batch(_tables(spark, reqs).with_frames(group_members=members), routes=["create_campaign"])
    assert [(r.error, r.devices) for r in result.creates.collect()] == [(None, 40)] * 3
    assert result.next_tables["device_updates"].where("status = 'requested'").count() == 120
    assert stored and max(stored) < 40


def test_later_requests_see_the_devices_of_created_campaigns(spark, monkeypatch):
    """A campaign's id follows from its request, so a client can name it after a first run over the same log."""
    reqs = [_req(i, "POST", "/api/v2/campaigns", {"name": f"New {i}", "update": "u1", "groups": ["g1"], "approvalNeeded": True})
            for i in range(1, 4)]
    members = spark.createDataFrame([("ns", "g1", f"d{i}") for i in range(40)], SCHEMAS["group_members"])
    created = commands.create_campaigns(_tables(spark, reqs).with_frames(group_members=members)).where("seq = 1").first().campaign_id
    reqs += [_req(4, "DELETE", f"/api/v2/campaigns/{created}/devices/d7"), _req(5, "DELETE", f"/api/v2/campaigns/{created}/devices/x")]
    stored = _stored_rows(monkeypatch)
    result = commands.apply_batch(_tables(spark, reqs).with_frames(group_members=members))
    assert {r.seq: r.outcome for r in result.outcomes.collect()} == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "device_not_scheduled"}
    rows = result.next_tables["device_updates"].where(f"campaign_id = '{created}'").groupBy("status").count().collect()
    assert {r.status: r["count"] for r in rows} == {"requested": 39, "cancelled": 1}
    assert result.change_feed.count() == 121
    assert max(stored) < 40
