"""Latest failures and retry-aware statistics against a plain-Python model on generated families."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rolloutkit.operators import stats
from rolloutkit.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2026, 1, 1)
TERMINAL = {"rejected", "successful", "cancelled", "failed"}
STATUSES = ["requested", "scheduled", "accepted", "rejected", "cancelled", "successful", "failed"]


def model(campaigns, rows):
    ids = {c[0] for c in campaigns}
    family = {c[0]: {c[0]} for c in campaigns}
    for c in campaigns:
        if c[5] is not None and c[5] in ids:
            family[c[5]].add(c[0])
    latest = []
    for root, members in family.items():
        by_device = {}
        for r in rows:
            if r[0] in members and r[3] in TERMINAL:
                by_device.setdefault(r[1], []).append(r)
        for device, rs in by_device.items():
            newest = max(r[6] for r in rs)
            latest += [(root, r) for r in rs if r[6] == newest and r[3] == "failed"]
    out = {}
    for c in campaigns:
        own = [r for r in rows if r[0] == c[0]]
        rets = [r for r in rows if r[0] in family[c[0]] and r[0] != c[0]]

        def n(rs, s):
            return sum(1 for r in rs if r[3] == s)
        finished = n(own, "successful") + n(own, "failed") - n(rets, "rejected") - n(rets, "cancelled")
        failed = sum(1 for root, _ in latest if root == c[0])
        out[c[0]] = (len(own), len(own) - n(own, "rejected") - n(rets, "rejected"),
                     n(own, "cancelled") + n(rets, "cancelled"), finished, failed, finished - failed)
    return out, sorted((root, r[0], r[1]) for root, r in latest)


campaign_ids = ["m1", "m2", "r1", "r2", "r3"]


@st.composite
def fleets(draw):
    campaigns = [("m1", None), ("m2", None), ("r1", "m1"), ("r2", "m1"), ("r3", draw(st.sampled_from(["r1", "m2", "zz"])))]
    rows, seen = [], set()
    for _ in range(draw(st.integers(0, 40))):
        camp = draw(st.sampled_from(campaign_ids + ["ghost"]))
        dev = draw(st.sampled_from(["d1", "d2", "d3", "d4"]))
        if (camp, dev) in seen:
            continue
        seen.add((camp, dev))
        status = draw(st.sampled_from(STATUSES))
        code = draw(st.sampled_from([None, "E1", "e1"])) if status == "failed" else None
        at = T0 + dt.timedelta(milliseconds=draw(st.integers(0, 3)))  # few instants, so ties are common
        rows.append((camp, dev, "u", status, code, None, at))
    camps = [(cid, "ns", cid, "u", "launched", main, None, True, T0, T0) for cid, main in campaigns]
    return camps, rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fleets())
def test_stats_match_model(spark, fleet):
    camps, rows = fleet
    t = Tables(spark, frames={"campaigns": spark.createDataFrame(camps, SCHEMAS["campaigns"]),
                              "device_updates": spark.createDataFrame(rows, SCHEMAS["device_updates"])})
    expected_stats, expected_latest = model(camps, rows)
    got_latest = sorted((r.root_id, r.campaign_id, r.device_id) for r in stats.latest_failures(t).collect())
    assert got_latest == expected_latest
    got = {r.campaign_id: (r.processed, r.affected, r.cancelled, r.finished, r.failed, r.successful)
           for r in stats.campaign_stats(t).collect()}
    assert got == expected_stats


def test_ties_count_twice_and_totals_may_go_negative(spark):
    camps = [("m", "ns", "m", "u", "launched", None, None, True, T0, T0),
             ("r", "ns", "r", "u", "launched", "m", "E1", True, T0, T0),
             ("x", "ns", "x", "u", "launched", None, None, True, T0, T0)]
    rows = [("m", "d1", "u", "failed", "E1", None, T0), ("r", "d1", "u", "failed", "E2", None, T0),  # tie
            ("r", "d2", "u", "rejected", None, None, T0), ("r", "d3", "u", "cancelled", None, None, T0),
            ("x", "d1", "u", "failed", "E9", None, T0)]  # another family's failure at the same instant
    t = Tables(spark, frames={"campaigns": spark.createDataFrame(camps, SCHEMAS["campaigns"]),
                              "device_updates": spark.createDataFrame(rows, SCHEMAS["device_updates"])})
    latest = sorted((r.root_id, r.campaign_id) for r in stats.latest_failures(t).collect())
    assert latest == [("m", "m"), ("m", "r"), ("r", "r"), ("x", "x")]
    got = {r.campaign_id: r for r in stats.campaign_stats(t).collect()}
    assert (got["m"].finished, got["m"].failed, got["m"].successful) == (-1, 2, -3)
    codes = {(r.campaign_id, r.failure_code): (r.failed_count, r.retry_status)
             for r in stats.failure_breakdown(t).collect()}
    assert codes[("m", "E1")] == (1, "launched") and codes[("m", "E2")] == (1, "not_launched")
