"""Trial payment curve on hand-built trials."""

from __future__ import annotations

from coursepulse.plans.trials import payment_curve
from coursepulse.sources.tables import TABLE_SCHEMAS


def test_curve_counts_trials_at_or_past_each_depth(spark):
    # GB monthly: payments 0, 2, 2, 5; a null country falls in OTHER; GR is not in the European list
    rows = [("GB", 1, p, 0, 0) for p in (0, 2, 2, 5)] + [(None, 6, 1, 0, 0), ("GR", 6, 0, 0, 0)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["free_trials"])
    curve = {(r.rebill_period, r.country_group, r.payments): (r.trials_reaching, r.trials) for r in payment_curve(df, 6).collect()}
    assert len(curve) == 2 * 6
    assert [curve[(1, "GB", n)] for n in range(1, 7)] == [(3, 4), (3, 4), (1, 4), (1, 4), (1, 4), (0, 4)]
    assert [curve[(6, "OTHER", n)] for n in range(1, 7)] == [(1, 2)] + [(0, 2)] * 5
