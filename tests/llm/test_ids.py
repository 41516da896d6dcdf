"""Ids come back as they went in: a missing one next to one that no float can hold."""

import os

import pytest
from pyspark.sql import functions as F

from rolloutkit.llm import ( licenses, neighbours, queries,
                            warc)
from rolloutkit.llm.storage import workspace

IDS = [None, 2**62 + 1]


def archived(pages):
    return warc.read_archives(warc.write_archives(warc.plan_records(pages), workspace(pages.sparkSession, "warc"))).select(
        F.col("id").cast("long"))


def test_vector_ids_stay_exact(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in (*IDS, 2**62)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 2 == 0).collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(2**62, 2**62 + 1)]
