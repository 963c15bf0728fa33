"""Incremental history sync: two successive syncs equal one full load, and
a sync with nothing new writes nothing."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from chainlens.operators import history as hist
from chainlens.plans import history_jobs
from chainlens.plans.common import ledger, wallets
from chainlens.sources.ledger import Ledger
from chainlens.sources.outputs import options


def _prefix(lg: Ledger, last_block: int) -> Ledger:
    tx = lg.tx.where(F.col("block_id") <= last_block)
    return Ledger(block=lg.block.where(F.col("id") <= last_block), tx=tx, tx_out=lg.tx_out,
                  tx_in=lg.tx_in, ma_tx_out=lg.ma_tx_out, ma_tx_mint=lg.ma_tx_mint,
                  multi_asset=lg.multi_asset)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_two_syncs_equal_one_full_load(spark, tables, scratch_dir):
    root, path = tables["sf0.001"], f"{scratch_dir}/history"
    lg, w = ledger(spark, root), wallets(spark, root)
    mid = lg.tx.agg(F.percentile_approx("block_id", 0.5)).first()[0]
    first = history_jobs.sync_history(spark, _prefix(lg, mid), w, path)
    assert first.count() > 0
    history_jobs.sync_history(spark, lg, w, path)
    files = sorted(os.listdir(path))
    assert history_jobs.sync_history(spark, lg, w, path).count() == 0
    assert sorted(os.listdir(path)) == files
    assert _rows(history_jobs.read_history(spark, path)) == _rows(hist.wallet_history(lg, w))
    with open(f"{path}/{next(f for f in files if f.endswith('.csv'))}") as fh:
        assert fh.readline().strip() == "wallet,tx_hash,block_id,timestamp"


def test_rows_that_land_late_are_appended_once(spark, tables, scratch_dir):
    """A transaction, and outputs of a block that was synced before, arrive
    after later ones."""
    root, path = tables["sf0.001"], f"{scratch_dir}/history"
    lg, w = ledger(spark, root), wallets(spark, root)
    for late in (
        replace(lg, tx=lg.tx.where("id % 5 > 0"), tx_out=lg.tx_out.where("id % 7 > 0")),
        replace(lg, tx_out=lg.tx_out.where("id % 7 > 0")), lg, lg,
    ):
        history_jobs.sync_history(spark, late, w, path)
        assert _rows(history_jobs.read_history(spark, path)) == _rows(hist.wallet_history(late, w))


def test_a_sync_completes_one_that_was_stopped(spark, tables, scratch_dir):
    root, path = tables["sf0.001"], f"{scratch_dir}/history"
    lg, w = ledger(spark, root), wallets(spark, root)
    full = hist.wallet_history(lg, w)
    # Half of a batch, as a writer leaves it that stopped while it moved files.
    full.where("block_id % 2 = 0").write.options(**options("csv")).csv(path)
    history_jobs.sync_history(spark, lg, w, path)
    assert _rows(history_jobs.read_history(spark, path)) == _rows(full)


def test_cursor_ignores_invalid_block_ids(spark):
    from chainlens.sources.inputs import parse_saved_history

    rows = [("w", "tx_hash", "block_id", "timestamp"), ("w", "aa", "7", "2024-01-01 00:00:00"),
            ("w", "bb", "x", "2024-01-01 00:00:00"), ("w", "cc", "-5", "2024-01-01 00:00:00"),
            ("w", "dd", " 42", "2024-01-01 00:00:00"), ("w", "ee", "1e3", "2024-01-01 00:00:00"),
            ("v", "ff", "", "2024-01-01 00:00:00")]
    saved = spark.createDataFrame(rows, "wallet string, tx_hash string, block_id string, timestamp string")
    cur = {r.wallet: r.cursor for r in hist.block_cursors(parse_saved_history(saved)).collect()}
    assert cur == {"w": 7, "v": None}


def test_missing_saved_history_file_is_empty(spark, scratch_dir):
    from chainlens.sources.inputs import read_saved_history_csv

    assert read_saved_history_csv(spark, f"{scratch_dir}/nothing-here.csv").count() == 0
