"""Every job that has reference SQL must return exactly what the SQL returns (DuckDB over
the same Parquet tables), on the smallest scale and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from seriesmart.plans import catalog, daily, fetching, marts, panel, rates, reference_sql, refresh
from sqlcheck import diff

MODULES = (daily, rates, marts, panel, fetching, catalog, refresh)
SQL = reference_sql()


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    problem = diff(job(name)(spark, data_dir), data_dir, SQL[name])
    assert problem is None, problem
