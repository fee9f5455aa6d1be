"""Zipcode price quartiles: each approximate quartile sits at its rank among the exact prices."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from coursepulse.plans.houses import zipcode_prices
from coursepulse.sources.tables import read_table, table_path
from tests.conftest import data_dir


def _rank_ok(values: list[float], got: float, p: float, slack: int) -> bool:
    """``got`` is a member of ``values`` whose rank is within ``slack`` of the p-quantile rank."""
    ordered = sorted(values)
    target = max(1, math.ceil(p * len(ordered)))
    lo = sum(v < got for v in ordered) + 1
    hi = sum(v <= got for v in ordered)
    return got in values and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_hold_their_ranks_per_zipcode(spark, folder):
    root = data_dir(folder)
    sales = pq.read_table(table_path(root, "house_sales"), columns=["zipcode", "price", "sqft_living"]).to_pylist()
    by_zip: dict[int, list[dict]] = {}
    for s in sales:
        by_zip.setdefault(s["zipcode"], []).append(s)
    rows = zipcode_prices(read_table(spark, root, "house_sales")).collect()
    assert sorted(r.zipcode for r in rows) == sorted(by_zip)
    for r in rows:
        group = by_zip[r.zipcode]
        prices = [s["price"] for s in group]
        per_sqft = [s["price"] / s["sqft_living"] for s in group if s["sqft_living"] > 0]
        assert r.sales == len(group)
        # small groups are answered exactly, up to the rank of tied values
        for p, got in ((0.25, r.price_q1), (0.5, r.price_median), (0.75, r.price_q3)):
            assert _rank_ok(prices, got, p, 1)
        for p, got in ((0.25, r.price_per_sqft_q1), (0.5, r.price_per_sqft_median), (0.75, r.price_per_sqft_q3)):
            assert _rank_ok(per_sqft, got, p, 1)
