"""Reports as plain files: replaced, with a header, never half read, merged."""

import os
from decimal import Decimal as D

from chainlens.plans.report_jobs import coin_airdrop_report, merge_report
from chainlens.sources.outputs import read_report, write_report

SCHEMA = "wallet string, txid string, ada_amount decimal(30,6)"


def _rows(df):
    return sorted((r.wallet, r.txid, int(r.ada_amount)) for r in df.collect())


def test_report_is_replaced_and_keeps_its_header(spark, tables, scratch_dir):
    rep, path = coin_airdrop_report(spark, tables["sf0.001"]), f"{scratch_dir}/rewards"
    assert read_report(spark, path, rep.schema).count() == 0
    write_report(rep, path)
    folder = write_report(rep.limit(0), path)
    assert read_report(spark, path, rep.schema).count() == 0
    text = "".join(open(f"{folder}/{f}").read() for f in os.listdir(folder) if f.endswith(".csv"))
    assert text.strip() == "wallet,txid,tx_date,tx_time,ada_amount"
    write_report(rep, path)
    assert sorted(map(tuple, read_report(spark, path, rep.schema).collect())) == sorted(map(tuple, rep.collect()))


def test_unfinished_report_is_passed_over(spark, scratch_dir):
    first = spark.createDataFrame([("a", "t1", D(1))], SCHEMA)
    write_report(first, scratch_dir, "parquet")
    broken = write_report(spark.createDataFrame([("b", "t2", D(2))], SCHEMA), scratch_dir, "parquet")
    os.remove(f"{broken}/_SUCCESS")
    assert _rows(read_report(spark, scratch_dir, first.schema, "parquet")) == [("a", "t1", 1)]


def test_merge_replaces_by_key_and_changes_nothing_when_repeated(spark, scratch_dir):
    first = spark.createDataFrame([("a", "t1", D(1)), ("a", "t2", D(2))], SCHEMA)
    second = spark.createDataFrame([("a", "t2", D(5)), ("b", "t3", D(3))], SCHEMA)
    path = f"{scratch_dir}/report"
    merge_report(spark, first, path)
    merge_report(spark, second, path)
    assert _rows(merge_report(spark, second, path)) == [("a", "t1", 1), ("a", "t2", 5), ("b", "t3", 3)]
    assert len(os.listdir(path)) == 2


def test_quarantine_tables(spark, tables, scratch_dir):
    from chainlens.operators.integrity import write_quarantine
    from chainlens.plans.common import ledger
    from chainlens.plans.price_jobs import write_rejected_ticks

    root = tables["odd"] if "odd" in tables else tables["sf0.01"]
    written = write_quarantine(ledger(spark, root), f"{scratch_dir}/quarantine")
    assert {p.split("/")[-2] for p in written} == {"tx", "tx_out", "tx_in", "ma_tx_out", "ma_tx_mint"}
    q = spark.read.parquet(*written)
    assert "check" in q.columns
    bad = write_rejected_ticks(spark, root, f"{scratch_dir}/rejected_ticks")
    rejected = spark.read.parquet(bad)
    assert rejected.where("price > 0 and not isnan(price)").count() == 0


def test_materialized_folders_are_cleared(spark, tables):
    from chainlens.operators.sizing import clear_materialized, materialize

    df = materialize(spark.range(10).toDF("x"))
    assert df.count() == 10
    assert clear_materialized(spark) >= 1
    assert clear_materialized(spark) == 0
