"""Lookup and listing queries agree with their reference SQL on the stored tables."""

import pytest

from rolloutkit.operators.sql import reference_sql
from rolloutkit.plans import catalog as plans
from tests.oracle import assert_same

QUERIES = [
    "campaign_lookup", "device_status_lookup", "update_lookup", "campaigns_by_update", "retry_campaigns",
    "devices_by_status", "failed_by_code", "metadata_for_campaigns", "device_campaigns", "campaigns_with_errors",
    "group_available_updates",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(plans, name)(spark, root), root, reference_sql(name))
