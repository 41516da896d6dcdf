"""Searches, paging, numbering and approvals on built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rolloutkit.functions.columns import ordered_places, ordered_positions
from rolloutkit.operators import catalog
from rolloutkit.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2026, 1, 1)


def _campaigns(spark, names, ns="ns"):
    rows = [(f"c{i}", ns, n, "u1", "launched" if i % 2 else "prepared", None, None, True,
             T0 + dt.timedelta(hours=i), T0) for i, n in enumerate(names)]
    rows.append(("r0", ns, "aa retry", "u1", "launched", "c0", "E1", True, T0, T0))  # retries are never listed
    return Tables(spark, frames={"campaigns": spark.createDataFrame(rows, SCHEMAS["campaigns"])})


def test_name_search(spark):
    t = _campaigns(spark, ["Winter 100%", "winter_map", "Maps, spring", "Navigation"])

    def names(text):
        return sorted(r.name for r in catalog.campaign_search(t, name_text=text).collect())
    every = ["Maps, spring", "Navigation", "Winter 100%", "winter_map"]
    assert names(None) == names("") == every
    assert names("WINTER") == ["Winter 100%", "winter_map"]  # whatever the case
    assert names("map") == ["Maps, spring", "winter_map"]
    assert names("%") == ["Winter 100%"] and names("_") == ["winter_map"]  # literal text, not a pattern
    assert names("summer") == []


def test_case_and_accent_blind_order_and_paging(spark):
    t = _campaigns(spark, ["Émile", "emma", "Zed", "adam", "Éclair"])
    page = catalog.campaign_search(t, sort_by="NAME", offset=1, limit=2).orderBy("position").collect()
    assert [(r.position, r.name, r.total) for r in page] == [(2, "Éclair", 5), (3, "Émile", 5)]
    assert [r.name for r in catalog.campaign_search(t, name_text="EM").collect()] != []
    newest = catalog.campaign_search(t, limit=1).collect()
    assert newest[0].name == "Éclair" and newest[0].position == 1
    only = catalog.campaign_search(t, status="launched").collect()
    assert {r.status for r in only} == {"launched"}
    with pytest.raises(ValueError):
        catalog.campaign_search(t, sort_by="size")
    with pytest.raises(ValueError):
        catalog.campaign_search(t, offset=-1)


def test_ordered_positions_match_row_number(spark):
    rnd = random.Random(7)
    rows = []
    for camp, n in [("big", 3000), ("small", 5), ("mid", 400)]:
        ids = {"".join(rnd.choice("0123456789abcdefXYZ") for _ in range(rnd.randint(1, 6))) for _ in range(n)}
        rows += [(camp, d) for d in ids]
    df = spark.createDataFrame(rows, "campaign_id string, device_id string")
    got = ordered_positions(df, ["campaign_id"], "device_id", "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("campaign_id").orderBy("device_id")) - 1)
    assert got.select("campaign_id", "device_id", "pos").exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_rows_with_a_common_prefix_spread_over_tasks(spark):
    df = spark.range(4000).select(F.lit("c").alias("campaign_id"), F.format_string("device-%06d", "id").alias("device_id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = ordered_places(df, ["campaign_id", "device_id"])
        sizes = [r["count"] for r in placed.groupBy(F.shiftright("_place", 33)).count().collect()]
        numbered = ordered_positions(df, ["campaign_id"], "device_id", "pos")
        assert numbered.where(F.col("pos") != F.substring("device_id", 8, 6).cast("int")).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 4 and max(sizes) < 2000


def test_pending_approvals_take_latest_offer(spark):
    camps = [("c1", "ns", "Needs approval", "u1", "launched", None, None, False, T0, T0),
             ("c2", "nr", "No resolver", "u2", "launched", None, None, False, T0, T0)]
    ups = [("u1", "ns", "x1", "external", "U", None, T0, T0), ("u2", "nr", "x2", "external", "V", None, T0, T0)]
    du = [("c1", "d1", "u1", "scheduled", None, None, T0), ("c1", "d2", "u1", "scheduled", None, None, T0),
          ("c1", "d3", "u1", "accepted", None, None, T0), ("c2", "d1", "u2", "scheduled", None, None, T0)]
    offers = [("ns", "d1", "x1", 100, 1), ("ns", "d1", "x1", 0, 5), ("ns", "d1", "x1", 300, 3),
              ("nr", "d1", "x2", 7, 9)]
    meta = [("c1", "ESTIMATED_INSTALLATION_DURATION", "60"), ("c1", "DESCRIPTION", "d")]
    tenants = [("ns", "https://resolver.invalid"), ("nr", None)]
    t = Tables(spark, frames={
        "campaigns": spark.createDataFrame(camps, SCHEMAS["campaigns"]),
        "updates": spark.createDataFrame(ups, SCHEMAS["updates"]),
        "device_updates": spark.createDataFrame(du, SCHEMAS["device_updates"]),
        "device_offers": spark.createDataFrame(offers, SCHEMAS["device_offers"]),
        "campaign_metadata": spark.createDataFrame(meta, SCHEMAS["campaign_metadata"]),
        "tenants": spark.createDataFrame(tenants, SCHEMAS["tenants"]),
    })
    got = {(r.device_id, r.campaign_id): r for r in catalog.device_pending_approvals(t).collect()}
    assert set(got) == {("d1", "c1"), ("d2", "c1"), ("d1", "c2")}
    assert got[("d1", "c1")].size == 0      # the offer with the highest seq wins, even a zero size
    assert got[("d2", "c1")].size is None   # no offer
    assert got[("d1", "c2")].size is None   # tenant without resolver
    assert [m.type for m in got[("d1", "c1")].metadata] == ["DESCRIPTION", "ESTIMATED_INSTALLATION_DURATION"]
    assert list(got[("d1", "c2")].metadata) == []


def test_deep_pages_are_the_same(spark, monkeypatch):
    t = _campaigns(spark, [f"{'É' if i % 3 else 'e'}{i % 7}" for i in range(60)])
    for sort_by in ("name", "created_at"):
        pages = []
        for deep in (catalog.DEEP_PAGE, 5):
            monkeypatch.setattr(catalog, "DEEP_PAGE", deep)
            pages.append(catalog.campaign_search(t, sort_by=sort_by, offset=40, limit=9).orderBy("position").collect())
        assert pages[0] == pages[1] and [r.position for r in pages[0]] == list(range(41, 50))


def test_update_search(spark):
    rows = [("u1", "a", "x1", "external", "Émile", "winter", T0, T0),
            ("u2", "a", "x2", "multi_target", "emma 100%", None, T0 + dt.timedelta(days=1), T0),
            ("u3", "a", "x3", "external", "Zed", None, T0 + dt.timedelta(days=2), T0),
            ("u4", "b", "x1", "external", "EM", None, T0, T0)]
    t = Tables(spark, frames={"updates": spark.createDataFrame(rows, SCHEMAS["updates"])})

    def found(**options):
        return [(r.namespace, r.position, r.update_id, r.total) for r in catalog.update_search(t, **options).orderBy(
            "namespace", "position").collect()]
    by_name = [("a", 1, "u1", 3), ("a", 2, "u2", 3), ("a", 3, "u3", 3), ("b", 1, "u4", 1)]
    assert found() == found(sort_by="NAME", name_text="") == by_name
    assert found(sort_by="created_at") == [("a", 1, "u3", 3), ("a", 2, "u2", 3), ("a", 3, "u1", 3), ("b", 1, "u4", 1)]
    assert found(name_text="em") == [("a", 1, "u1", 2), ("a", 2, "u2", 2), ("b", 1, "u4", 1)]
    assert found(name_text="0%") == [("a", 1, "u2", 1)] and found(name_text="winter") == []  # names only, as they are
    assert found(source_type="external", offset=1, limit=1) == [("a", 2, "u3", 2)]


def test_campaign_detail(spark):
    rows = [("m", "n", "main", "u", "launched", None, None, False, T0, T0),
            ("r2", "n", "retry 2", "u", "launched", "m", "E2", True, T0, T0),
            ("r1", "n", "retry 1", "u", None, "m", "E1", True, T0, T0)]
    meta = [("m", "ESTIMATED_INSTALLATION_DURATION", "60"), ("m", "DESCRIPTION", ""), ("gone", "DESCRIPTION", "x")]
    t = Tables(spark, frames={"campaigns": spark.createDataFrame(rows, SCHEMAS["campaigns"]),
                              "campaign_metadata": spark.createDataFrame(meta, SCHEMAS["campaign_metadata"])})
    got = {r.campaign_id: r for r in catalog.campaign_detail(t).collect()}
    assert sorted(got) == ["m", "r1", "r2"]
    assert got["m"].retry_campaign_ids == ["r1", "r2"] and got["m"].auto_accept is False
    assert [tuple(m) for m in got["m"].metadata] == [("DESCRIPTION", ""), ("ESTIMATED_INSTALLATION_DURATION", "60")]
    assert (got["r1"].main_campaign_id, got["r1"].retry_campaign_ids, got["r1"].metadata, got["r1"].status) == ("m", [], [], None)


def test_campaigns_with_errors_by_name_or_age(spark):
    t = Tables(spark, frames={
        "campaigns": spark.createDataFrame([("c1", "t", "beta", "2026-01-02"), ("c2", "t", "Alpha", "2026-01-01"), ("c3", "t", "a", "2026-01-03")],
                                           "campaign_id string, namespace string, name string, created_at string"),
        "device_updates": spark.createDataFrame([("c1", "d", "failed"), ("c2", "d", "failed"), ("c3", "d", "successful")],
                                                "campaign_id string, device_id string, status string")})

    def found(**options):
        return [r.campaign_id for r in catalog.campaigns_with_errors(t, **options).orderBy("position").collect()]
    assert found() == ["c1", "c2"] and found(sort_by="name") == ["c2", "c1"]
