"""Every job that has DuckDB reference SQL returns exactly the rows the SQL states."""

import math

import pytest

from tests.oracle import diff, duck_rows
from tidemark.plans import  sales_jobs


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_revenue_rollup_equals_reference_sql(spark, data_root, which):
    base = f"{data_root}/{which}"
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sales_jobs.revenue_rollup(spark, base).collect()}
    expected = {r[:4]: r[4:] for r in duck_rows(base, sales_jobs.REVENUE_ROLLUP_SQL)}
    assert got.keys() == expected.keys()
    for group, values in expected.items():
        assert got[group][:2] == values[:2]
        # sums of doubles depend on the order of the rows in their last digits
        for a, b in zip(got[group][2:], values[2:], strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-12), group
