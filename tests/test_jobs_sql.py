"""Each ready-made job against its reference SQL, on the small and the odd tables."""

import pytest

from lakecurate.plans import check_jobs, column_jobs, summary_jobs, tree_jobs
from lakecurate.streaming import jobs as stream_jobs
from tests.compare import assert_same

MODULES = (column_jobs, summary_jobs, check_jobs, tree_jobs, stream_jobs)


def pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            sql = getattr(mod, name.upper() + "_SQL", None)
            fn = getattr(mod, name)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                out.append(pytest.param(fn, sql, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


@pytest.mark.parametrize("fn,sql", pairs())
def test_job_matches_sql_on_small_tables(spark, sf_small, fn, sql):
    assert_same(fn(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("fn,sql", pairs())
def test_job_matches_sql_on_odd_tables(spark, sf_odd, fn, sql):
    assert_same(fn(spark, sf_odd), sql, sf_odd)
