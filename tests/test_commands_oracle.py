"""Write-side queries agree with their reference SQL on the stored tables.

Generated ids are hashes chosen by the job, so the SQL states every other
column and the comparison leaves the id columns out.
"""

import pytest

from rolloutkit.operators.sql import reference_sql
from rolloutkit.plans import commands as plans
from tests.oracle import duck, rows, spark_rows

QUERIES = {
    "ingest_requests": None,
    "campaign_audience": None,
    "launch_campaigns": None,
    "cancel_campaigns": None,
    "cancel_device": None,
    "register_updates": ["seq", "namespace", "external_id", "status"],
    "retry_failed": ["seq", "campaign_id", "error", "devices"],
    "edit_campaigns": None,
    "create_campaigns": ["seq", "error", "devices"],
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    got = getattr(plans, name)(spark, root)
    columns = QUERIES[name] or got.columns
    expected = rows(duck(root, reference_sql(name)), columns)
    actual = spark_rows(got, columns)
    assert len(actual) == len(expected)
    assert actual == expected
