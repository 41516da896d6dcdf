"""Erased devices are named nowhere any more, and nothing else changes."""

import re

import pytest

from rolloutkit.operators import erasure, stats
from rolloutkit.plans import upkeep
from rolloutkit.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_a_search_for_every_id(spark, data_dir, scratch, scale):
    t = Tables(spark, f"{data_dir}/{scale}")
    ids = {r.device_id for r in erasure.erased_ids(t).collect()}
    assert ids
    counts = {r.table_name: (r.deleted, r.changed) for r in upkeep.erase_devices(spark, t.root, scratch).collect()}
    after = Tables(spark, scratch)
    named = re.compile("|".join(rf"(?<![^\W_])(?<!-){re.escape(i)}(?![^\W_]|-)" for i in sorted(ids)))
    assert set(counts) == {*erasure.DELETED_FROM, *erasure.REPLACED_IN}
    for table in counts:
        old, new = _rows(t.get(table)), _rows(after.get(table))
        hit = [r for r in old if any(isinstance(v, str) and named.search(v) for v in r)]
        assert counts[table] == ((len(hit), 0) if table in erasure.DELETED_FROM else (0, len(hit))), table
        assert not any(isinstance(v, str) and named.search(v) for r in new for v in r)
        assert len(new) == len(old) - counts[table][0]
    assert _rows(stats.device_status_counts(t)) == _rows(stats.device_status_counts(
        t.with_frames(device_updates=after.device_updates)))


def test_only_whole_ids_are_replaced(spark):
    """The texts and ids are made up for the test."""
    ids = spark.createDataFrame([("dev-1", "A"), ("x:dev", "B"), ("x:dev:2", "C"), (r"q\E1", "D")], "device_id string, replacement string")
    texts = {"dev-1": "A", '{"id":"dev-1"}/dev-1': '{"id":"A"}/A', "dev-12 xdev-1 édev-1 dev-1-": "dev-12 xdev-1 édev-1 dev-1-",
             "dev-1_": "A_", "x:dev x:dev:2 x:devs": "B C x:devs", r"q\E1 q\E12": r"D q\E12", "": "", None: None}
    rows = spark.createDataFrame([(k, 1) for k in texts], "text string, n int")
    got = erasure.replace_ids(rows, ids)
    assert sorted(map(str, (r.text for r in got.collect()))) == sorted(map(str, texts.values()))
    assert got.where("_changed").count() == sum(k != v for k, v in texts.items())
