"""Sorted results come in the stated order."""

import pytest

from diaryfuse import jobs


@pytest.mark.parametrize("name, keys", [("order_trips", ["TripID", "HHoldGOR_B02ID"]), ("order_stages", ["TripID"])])
def test_rows_are_in_order(spark, data_root, name, keys):
    rows = [tuple(r[k] for k in keys) for r in getattr(jobs, name)(spark, f"{data_root}/sf0.001").collect()]
    assert len(rows) > 100 and rows == sorted(rows)
