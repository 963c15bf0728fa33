"""Each job with reference SQL returns exactly the rows DuckDB computes from
the same tables."""

import pytest

from chainlens.plans.catalog import JOBS
from chainlens.plans.sql import load_all
from oracle import compare

SQL = load_all()
FAST = sorted(n for n in SQL if not n.endswith("_stream") and n != "history_stream_sync")
STREAMS = sorted(n for n in SQL if n not in FAST)


@pytest.mark.parametrize("name", FAST)
def test_job_matches_reference_sql(spark, tables, name):
    ok, msg = compare(JOBS[name](spark, tables["sf0.01"]), tables["sf0.01"], SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql(spark, tables, name):
    ok, msg = compare(JOBS[name](spark, tables["sf0.001"]), tables["sf0.001"], SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", FAST)
def test_job_matches_reference_sql_on_odd_rows(spark, tables, name):
    """The same on tables with nulls, repeated rows and repeated keys."""
    if "odd" not in tables:
        pytest.skip("no odd tables")
    ok, msg = compare(JOBS[name](spark, tables["odd"]), tables["odd"], SQL[name])
    assert ok, msg


def test_every_sql_names_a_job():
    assert set(SQL) <= set(JOBS)
