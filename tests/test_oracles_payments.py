"""Payments queries against their DuckDB reference SQL."""

import pytest

from tests.helpers import data_dir, duck
from txmon.operators import summaries
from txmon.plans import analysis


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_overview_within_bounds(spark, scale):
    d = data_dir(scale)
    approx = analysis.approx_portfolio_overview(spark, d).toPandas()
    exact = duck(d, summaries.PORTFOLIO_OVERVIEW_SQL)
    for c in ["total_transactions", "confirmed_fraud", "total_volume", "avg_transaction", "fraud_rate_pct"]:
        assert approx[c][0] == exact[c][0]
    for c in ["unique_accounts", "unique_banks"]:
        a, e = int(approx[c][0]), int(exact[c][0])
        assert abs(a - e) <= 0.05 * e
        if e < 100:
            assert a == e
    again = analysis.approx_portfolio_overview(spark, d).toPandas()
    assert again.equals(approx)
