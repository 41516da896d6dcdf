"""What stored tables, messages and requests may look like, and that written state can be read again."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rolloutkit.operators import rollout
from rolloutkit.sources import exports
from rolloutkit.sources.sinks import write_outputs
from rolloutkit.sources.tables import SCHEMAS, STATE_TABLES, Tables, scan_tables

T0 = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("names", [("a", "b"), ("b", "a")])
def test_files_with_and_without_a_column_keep_their_values(spark, scratch, names):
    folder = os.path.join(scratch, "campaigns.parquet")
    os.makedirs(folder)
    old = {"campaign_id": ["c1"], "namespace": ["n"], "name": ["x"]}
    new = {"campaign_id": ["c2"], "namespace": ["n"], "name": ["y"], "auto_accept": [False], "failure_code": ["E1"]}
    for name, rows in zip(names, (old, new)):
        pq.write_table(pa.table(rows), os.path.join(folder, f"{name}.parquet"))
    got = {r.campaign_id: (r.auto_accept, r.failure_code) for r in Tables(spark, scratch).campaigns.collect()}
    assert got == {"c1": (True, None), "c2": (False, "E1")}


def test_rows_with_a_default_are_counted_by_file(spark, scratch):
    for name in STATE_TABLES:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    folder = os.path.join(scratch, "device_updates.parquet")
    pq.write_table(pa.table({"campaign_id": ["c"] * 3, "device_id": ["a", "b", "c"]}), f"{folder}/old file.parquet")
    new = {"campaign_id": ["c"] * 2, "device_id": ["d", "e"], "result_description": [None, "x"]}
    pq.write_table(pa.table(new), f"{folder}/new.parquet")
    got = {r.table_name: (r.row_count, r.defaulted) for r in scan_tables(spark, scratch).collect()}
    assert got == {name: (5, 3) if name == "device_updates" else (0, 0) for name in STATE_TABLES}


def test_report_folders_stay_inside(spark, scratch):
    codes = ["../up", "a/b", "", "E1", ".."]
    lines = spark.createDataFrame([("c1", code, n, f"line {n}") for code in codes for n in (1, 2)],
                                  "campaign_id string, failure_code string, line_no long, line string")
    out = os.path.join(scratch, "reports")
    exports.write_failure_csv(spark, lines, out)
    assert len(os.listdir(out)) == len(codes) + 1 and os.listdir(scratch) == ["reports"]  # and the marker of success


def test_sweep_asks_for_every_device_and_its_state_can_be_read(spark, scratch):
    campaigns = [("c1", "n", "x", "u1", "cancelled", None, None, True, T0, T0)]
    devices = [("c1", d, "u1", status, None, None, T0) for d, status in
               (("d1", "scheduled"), ("d2", "scheduled"), ("d3", "accepted"), ("d4", "requested"))]
    tables = Tables(spark, frames={
        "campaigns": spark.createDataFrame(campaigns, SCHEMAS["campaigns"]),
        "device_updates": spark.createDataFrame(devices, SCHEMAS["device_updates"]),
        "campaign_cancels": spark.createDataFrame([("c1", "pending")], SCHEMAS["campaign_cancels"]),
        "director_replies": spark.createDataFrame(
            [("cancel_confirmed", "n", None, "d1", None, None, None, T0)], SCHEMAS["director_replies"])})
    result = rollout.cancel_sweep(tables)
    assert [r.devices for r in result.outbox.collect()] == [["d1", "d2", "d3"]]
    write_outputs({"device_updates": result.device_updates}, scratch)
    got = {r.device_id: r.status for r in Tables(spark, scratch).device_updates.collect()}
    assert got == {"d1": "cancelled", "d2": "scheduled", "d3": "accepted", "d4": "cancelled"}
