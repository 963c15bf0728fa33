"""Named streaming jobs: each consumes everything now available in its
input streams (trigger ``availableNow``) into a folder below
``spark.checkpoint.dir`` and returns the result as it stands then."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainlens.plans.common import ledger, registry, wallets
from chainlens.session import checkpoint_dir
from chainlens.streaming import jobs as sj


def new_run(spark: SparkSession, name: str) -> sj.StreamRun:
    base = f"{checkpoint_dir(spark)}/chainlens-streams/{name}/{uuid.uuid4().hex}"
    return sj.StreamRun(checkpoint=f"{base}/checkpoint", table_path=f"{base}/table")


def history_stream_sync(spark: SparkSession, root: str) -> DataFrame:
    """The history after streaming all outputs once."""
    run = new_run(spark, "history")
    sj.history_stream(spark, root, wallets(spark, root), run)
    return sj.history_view(spark, run, ledger(spark, root))


def protocol_match_stream(spark: SparkSession, root: str) -> DataFrame:
    """Protocol matches after streaming all outputs once."""
    run = new_run(spark, "matches")
    sj.payment_stream(spark, root, registry(spark, root), run)
    return sj.matches_view(spark, run, ledger(spark, root))


def hourly_protocol_payments_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly protocol payment counts and coin after streaming all outputs."""
    run = new_run(spark, "hourly")
    sj.payment_stream(spark, root, registry(spark, root), run)
    return sj.hourly_view(spark, run, ledger(spark, root))


def price_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid quote per pair after streaming all ticks."""
    run = new_run(spark, "prices")
    sj.latest_price_stream(spark, root, run)
    return sj.prices_view(spark, run)


def wallet_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Tracked wallets' balances after streaming all outputs and inputs."""
    w, run = wallets(spark, root), new_run(spark, "balances")
    sj.balance_stream(spark, root, w, run)
    return sj.balances_view(spark, run, w)
