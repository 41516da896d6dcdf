"""State tables in buckets: a batch changes what it should, rewrites nothing else, and counts once."""

import glob
import os

import pytest

from rolloutkit.plans import commands
from rolloutkit.sources import buckets
from rolloutkit.sources.sinks import write_table
from rolloutkit.sources.tables import STATE_TABLES, Tables, table_path


@pytest.fixture
def state(spark, small, scratch):
    """A folder with bucketed state tables, and the other tables of the small data beside them."""
    buckets.bucket_tables(spark, small, scratch, buckets=16)
    for name in ("api_requests", "group_members"):
        write_table(Tables(spark, small).get(name), table_path(scratch, name))
    return scratch


def _files(root, table):
    return set(glob.glob(f"{root}/{table}.parquet/*/*.parquet"))


def _same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_result_equals_whole_tables(spark, small, state, tmp_path):
    expected = commands.apply_requests(spark, small, str(tmp_path), "b")
    outcomes = commands.apply_requests_in_place(spark, state, "b")
    assert _same(outcomes, expected)
    before, after = Tables(spark, str(tmp_path)), Tables(spark, state)
    for name in [*STATE_TABLES, "campaign_groups"]:
        assert _same(after.get(name), before.get(name)), name


def test_cancellations_rewrite_only_their_buckets(spark, state):
    campaigns, devices = _files(state, "campaigns"), _files(state, "device_updates")
    outcomes = commands.apply_requests_in_place(spark, state, "cancellations", ["cancel"])
    cancelled = outcomes.where("outcome = 'ok'").count()
    kept = campaigns & _files(state, "campaigns")
    assert cancelled and len(campaigns - kept) <= cancelled
    assert kept and _files(state, "device_updates") == devices
    files = _files(state, "campaigns")
    again = commands.apply_requests_in_place(spark, state, "cancellations", ["cancel"])
    assert again.where("outcome = 'ok'").count() == cancelled and _files(state, "campaigns") == files


def test_a_stopped_batch_is_put_in_place_by_the_next_run(spark, state, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(buckets, "replace_buckets", stop)
        with pytest.raises(RuntimeError):
            commands.apply_requests_in_place(spark, state, "first", ["cancel"])
    before = Tables(spark, state).campaign_cancels.count()
    commands.apply_requests_in_place(spark, state, "second", ["launch"])
    first = commands.apply_requests_in_place(spark, state, "first", ["cancel"])
    cancelled = first.where("outcome = 'ok'").count()
    assert cancelled and Tables(spark, state).campaign_cancels.count() == before + cancelled


def test_emptied_buckets_and_plain_tables(spark, small, scratch):
    folder = os.path.join(scratch, "t.parquet")
    rows = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "k string, v string")
    buckets.replace_buckets(rows, folder, 1, [0])
    buckets.replace_buckets(rows.limit(0), folder, 1, [0])
    assert spark.read.schema(rows.schema).parquet(folder).isEmpty()
    with pytest.raises(ValueError):
        buckets.BucketedState(spark, small)
