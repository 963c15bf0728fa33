"""Input files as users supply them, and sync behaviour around them. The
addresses and file contents are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

import handledger as hl
from chainlens.operators import history as hist
from chainlens.plans import history_jobs
from chainlens.sources.inputs import registry_from_text, wallets_from_text
from chainlens.sources.ledger import read_ledger


def _write(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_wallet_list_file_is_stripped_and_deduplicated(spark, scratch_dir):
    path = _write(f"{scratch_dir}/wallet.addr", " addr_w0\r\n\taddr_w1\t\n\n   \naddr_w0\nADDR_W0\r\n")
    got = sorted(r.wallet for r in wallets_from_text(spark, path).collect())
    assert got == ["ADDR_W0", "addr_w0", "addr_w1"]


def test_address_list_file_becomes_registry_rows(spark, scratch_dir):
    path = _write(f"{scratch_dir}/ada-rewards.addr", "addr_p3\r\n\naddr_p4 \naddr_p3\n")
    rows = sorted(tuple(r) for r in registry_from_text(spark, path, "staking", "coin", 1).collect())
    assert rows == [("staking", "coin", "addr_p3", 1), ("staking", "coin", "addr_p4", 1)]


def test_wallet_added_between_syncs_gets_full_history(spark, scratch_dir):
    lg = hl.build(spark)
    path = f"{scratch_dir}/history"
    history_jobs.sync_history(spark, lg, hl.wallets(spark, hl.W0), path)
    batch = history_jobs.sync_history(spark, lg, hl.wallets(spark, hl.W0, hl.W1), path)
    assert {r.wallet for r in batch.collect()} == {hl.W1}
    full = hist.wallet_history(lg, hl.wallets(spark, hl.W0, hl.W1))
    assert sorted(map(tuple, history_jobs.read_history(spark, path).collect())) == sorted(map(tuple, full.collect()))


def test_unreadable_ledger_raises(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/ledger")
    with pytest.raises(AnalysisException):
        read_ledger(spark, f"{scratch_dir}/ledger").tx_out.count()


def test_report_candidates_from_hash_list_flag_junk(spark, tables):
    from chainlens.plans.report_jobs import hash_list_clean, hash_lookup

    root = tables["sf0.01"]
    clean = hash_list_clean(spark, root)
    junk = clean.where(~F.col("valid"))
    assert junk.where(F.col("hash_hex").isNotNull()).count() == 0
    assert junk.where(F.col("line").isin("tx_hash", "abc", "zz", "")).count() == \
        clean.where(F.col("line").isin("tx_hash", "abc", "zz", "")).count()
    found = hash_lookup(spark, root)
    valid = clean.where("valid").select("wallet", F.col("hash_hex").alias("txid")).distinct()
    assert found.join(valid, ["wallet", "txid"], "left_anti").count() == 0


def test_missing_transaction_holds_back_nothing_and_lands_once(spark, scratch_dir):
    from chainlens.sources.ledger import Ledger

    lg, w = hl.build(spark), hl.wallets(spark)
    full = sorted(map(tuple, hist.wallet_history(lg, w).collect()))
    # Every transaction but one of an early block; it lands after later blocks.
    early = hist.candidate_txs(lg, w).orderBy("block_id", "tx_id").first()
    partial = Ledger(block=lg.block, tx=lg.tx.where(f"id != {early.tx_id}"), tx_out=lg.tx_out, tx_in=lg.tx_in,
                     ma_tx_out=lg.ma_tx_out, ma_tx_mint=lg.ma_tx_mint, multi_asset=lg.multi_asset)
    path = f"{scratch_dir}/history"
    first = history_jobs.sync_history(spark, partial, w, path)
    assert sorted(map(tuple, first.collect())) == [r for r in full if r[1] != early.txid]
    assert history_jobs.sync_history(spark, partial, w, path).count() == 0
    late = history_jobs.sync_history(spark, lg, w, path)
    assert sorted(map(tuple, late.collect())) == [r for r in full if r[1] == early.txid]
    assert history_jobs.sync_history(spark, lg, w, path).count() == 0
    assert sorted(map(tuple, history_jobs.read_history(spark, path).collect())) == full


def test_text_checks_reject_line_breaks(spark):
    from chainlens.functions.columns import ascii_digits_to_long, hex_hash_or_null

    # Made-up lines as careless exports leave them.
    df = spark.createDataFrame([("42",), ("42\n",), ("42\r\n",)], "s string")
    assert [tuple(r) for r in df.select(ascii_digits_to_long("s"), hex_hash_or_null("s")).collect()] == [
        (42, "42"), (None, None), (None, None)]

