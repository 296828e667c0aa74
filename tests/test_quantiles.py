"""Approximate walking-hour quantiles stay within the promised rank error."""

import numpy as np

from diaryfuse import jobs


def test_quantile_ranks_within_one_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.HHoldGOR_B02ID: r for r in jobs.approx_walk_hours_quantiles(spark, data_dir).collect()}
    people = jobs.build_person_activity(spark, data_dir).select("HHoldGOR_B02ID", "WalkTime_h").toPandas()
    for region, group in people.groupby("HHoldGOR_B02ID"):
        values = np.sort(group.WalkTime_h.to_numpy())
        n = len(values)
        row = got[region]
        assert row.people == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = np.searchsorted(values, v, side="left") / n
            hi = np.searchsorted(values, v, side="right") / n
            assert lo - 0.01 <= q <= hi + 0.01
