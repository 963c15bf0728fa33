"""Streaming jobs consume outputs arriving in several files and batches,
stop, resume from their checkpoint, and end with the batch result."""

import os
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chainlens.operators import history as hist
from chainlens.operators import matching
from chainlens.plans.common import ledger, registry, wallets
from chainlens.streaming import jobs as sj


def _split(src_root, dst_root, name, parts, first):
    """Copy the first ``first`` of ``parts`` slices of a table into a
    stream folder; return a function that copies the rest."""
    os.makedirs(f"{dst_root}/{name}.parquet", exist_ok=True)
    table = pq.read_table(f"{src_root}/{name}.parquet")
    n = table.num_rows
    slices = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]

    def put(lo, hi):
        for i in range(lo, hi):
            pq.write_table(slices[i], f"{dst_root}/{name}.parquet/part-{i:03d}.parquet")

    put(0, first)
    return lambda: put(first, parts)


def _stream_root(tables, scratch_dir, names):
    root = f"{scratch_dir}/tables"
    os.makedirs(root)
    src = tables["sf0.001"]
    for f in os.listdir(src):
        if f[:-8] not in names:
            shutil.copy(f"{src}/{f}", f"{root}/{f}")
    return src, root


def test_history_stream_resumes_without_loss_or_repeats(spark, tables, scratch_dir):
    src, root = _stream_root(tables, scratch_dir, {"tx_out"})
    rest = _split(src, root, "tx_out", 4, 2)
    lg, w = ledger(spark, src), wallets(spark, src)
    run = sj.StreamRun(f"{scratch_dir}/ckpt", f"{scratch_dir}/out")
    sj.history_stream(spark, root, w, run, max_files_per_trigger=1)
    early = sj.history_view(spark, run, lg).count()
    rest()
    sj.history_stream(spark, root, w, run, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in sj.history_view(spark, run, lg).collect())
    assert got == sorted(tuple(r) for r in hist.wallet_history(lg, w).collect())
    assert 0 < early < len(got)
    # With nothing new a further run writes nothing.
    files = sorted(os.listdir(run.table_path))
    sj.history_stream(spark, root, w, run, max_files_per_trigger=1)
    assert sorted(os.listdir(run.table_path)) == files


def test_match_stream_updates_route_across_batches(spark, tables, scratch_dir):
    src, root = _stream_root(tables, scratch_dir, {"tx_out"})
    rest = _split(src, root, "tx_out", 3, 1)
    lg, reg = ledger(spark, src), registry(spark, src)
    run = sj.StreamRun(f"{scratch_dir}/ckpt", f"{scratch_dir}/out")
    sj.payment_stream(spark, root, reg, run, max_files_per_trigger=1)
    rest()
    sj.payment_stream(spark, root, reg, run, max_files_per_trigger=1)
    want = matching.protocol_tx_matches(lg, reg)
    assert sorted(tuple(r) for r in sj.matches_view(spark, run, lg).collect()) == sorted(tuple(r) for r in want.collect())


def test_histories_matches_and_payments_include_transactions_that_land_late(spark, tables, scratch_dir):
    src = tables["sf0.001"]
    lg, reg, w = ledger(spark, src), registry(spark, src), wallets(spark, src)
    early = replace(lg, tx=lg.tx.where("id % 3 > 0"))
    paid, mine = (sj.StreamRun(f"{scratch_dir}/{n}", f"{scratch_dir}/{n}-out") for n in ("paid", "mine"))
    sj.payment_stream(spark, src, reg, paid)
    sj.history_stream(spark, src, w, mine)
    for view, run in ((sj.matches_view, paid), (sj.hourly_view, paid), (sj.history_view, mine)):
        assert view(spark, run, early).count() < view(spark, run, lg).count()
    assert sj.matches_view(spark, paid, lg).count() == matching.protocol_tx_matches(lg, reg).count()
    assert sj.history_view(spark, mine, lg).count() == hist.wallet_history(lg, w).count()


def test_latest_price_stream_ignores_older_late_ticks(spark, tables, scratch_dir):
    from chainlens.operators.prices import valid_tick

    src, root = _stream_root(tables, scratch_dir, {"price_ticks"})
    rest = _split(src, root, "price_ticks", 3, 1)
    run = sj.StreamRun(f"{scratch_dir}/ckpt", f"{scratch_dir}/out")
    sj.latest_price_stream(spark, root, run, max_files_per_trigger=1)
    rest()
    sj.latest_price_stream(spark, root, run, max_files_per_trigger=1)
    ticks = spark.read.parquet(f"{src}/price_ticks.parquet").where(valid_tick())
    top = ticks.groupBy("pair").agg(F.max("ts").alias("ts"))
    got = {r.pair: r.ts for r in sj.prices_view(spark, run).collect()}
    assert got == {r.pair: r.ts for r in top.collect()}


def test_hourly_stream_updates_windows_with_late_payments(spark, tables, scratch_dir):
    from chainlens.functions import hour_start, scaled

    src, root = _stream_root(tables, scratch_dir, {"tx_out"})
    rest = _split(src, root, "tx_out", 4, 2)
    lg, reg = ledger(spark, src), registry(spark, src)
    run = sj.StreamRun(f"{scratch_dir}/ckpt", f"{scratch_dir}/out")
    sj.payment_stream(spark, root, reg, run, max_files_per_trigger=1)
    rest()
    sj.payment_stream(spark, root, reg, run, max_files_per_trigger=1)
    pay = matching.protocol_payments(lg, reg).select("protocol", "output_id", "tx_id", "value").distinct()
    timed = pay.join(lg.tx.select(F.col("id").alias("tx_id"), "block_id"), "tx_id").join(
        lg.block.select(F.col("id").alias("block_id"), "time"), "block_id")
    want = timed.groupBy("protocol", hour_start("time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("payments"), scaled(F.sum("value")).alias("coin"))
    assert sorted(map(tuple, sj.hourly_view(spark, run, lg).collect())) == sorted(map(tuple, want.collect()))
