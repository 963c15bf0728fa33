"""Column helpers on awkward text, and plan shape of the reports."""

import pytest

from chainlens.functions import ascii_digits_to_long, hex_hash_or_null, minute_text, strip_ws, tx_date_text
from chainlens.plans.catalog import JOBS


def test_strip_removes_tabs_and_carriage_returns(spark):
    df = spark.createDataFrame([(" \taddr1X\r\n",), ("\r",), ("a b",)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["addr1X", "", "a b"]


def test_hash_normalisation(spark):
    good = "ab" * 32
    lines = [good, good.upper(), "\\x" + good, "0x" + good, " " + good, good + ",", "abc", "zz", "tx_hash", ""]
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    got = [r[0] for r in df.select(hex_hash_or_null("s")).collect()]
    assert got == [good, good, good] + [None] * 7


def test_digits_only_block_ids(spark):
    df = spark.createDataFrame([(x,) for x in ["7", "x", "-5", "", " 42", "1e3", "NaN", "99999999999999999999"]],
                               "s string")
    assert [r[0] for r in df.select(ascii_digits_to_long("s")).collect()] == [7] + [None] * 7


def test_dates_do_not_shift_with_session_zone(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(tx_date_text("t"), minute_text("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(r) == ("2024-03-10", "02:30")


BATCH_JOBS = sorted(n for n in JOBS if not n.endswith("_stream") and n != "history_stream_sync")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_cartesian_product_or_python(spark, tables, name):
    plan = JOBS[name](spark, tables["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scan_prunes_columns(spark, tables):
    plan = JOBS["wallet_history"](spark, tables["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    assert "data_hash" not in plan and "stake_address" not in plan


def test_time_arithmetic_ignores_session_zone(spark):
    import datetime as dt

    from chainlens.functions import hour_start, ntz_micros

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 30, 0, 5))],
                               "a timestamp_ntz, b timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select((ntz_micros("b") - ntz_micros("a")).alias("d"), hour_start("a").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == 3_600_000_005
    assert r.h == dt.datetime(2024, 3, 10, 2, 0)
