"""Named jobs about tracked wallets: flows, balances, fees, counterparties.

Each takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions import day_of, hash_to_hex, scaled, zero_if_null
from chainlens.operators import balances as bal
from chainlens.operators import flows
from chainlens.operators.history import output_context
from chainlens.operators.sizing import materialize
from chainlens.plans.common import ledger, wallets


def tracked_wallet_list(spark: SparkSession, root: str) -> DataFrame:
    """The set of tracked wallet addresses from the wallet list lines."""
    return wallets(spark, root)


def resolved_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each input with the id, address and value of the output it spends."""
    return flows.resolve_inputs(ledger(spark, root))


def wallet_tx_coin_flows(spark: SparkSession, root: str) -> DataFrame:
    """Coin received, spent and net per tracked wallet and transaction."""
    lg, w = ledger(spark, root), wallets(spark, root)
    return flows.coin_flows_scaled(flows.wallet_legs(lg, w))


def wallet_tx_coin_token_flows(spark: SparkSession, root: str) -> DataFrame:
    """Net coin and pooled net tokens per tracked wallet and transaction."""
    lg, w = ledger(spark, root), wallets(spark, root)
    f = flows.coin_token_flows(lg, flows.wallet_legs(lg, w))
    return f.select("wallet", "tx_id", scaled("net_coin").alias("net_coin"),
                    scaled("net_tokens").alias("net_tokens"))


def largest_token_output(spark: SparkSession, root: str) -> DataFrame:
    """Largest single token amount paid to a wallet per transaction, with its
    asset; only idents that are registered assets count."""
    lg, w = ledger(spark, root), wallets(spark, root)
    legs = flows.wallet_legs(lg, w)
    assets = lg.multi_asset.select(F.col("id").alias("asset_id"))
    r = flows.largest_token_output(lg, legs, assets)
    return r.select("wallet", "tx_id", scaled("amount").alias("amount"), "asset_id")


def wallet_tx_asset_flows(spark: SparkSession, root: str) -> DataFrame:
    """Token units received, spent and net per wallet, transaction and asset."""
    lg, w = ledger(spark, root), wallets(spark, root)
    return flows.asset_flows(lg, flows.wallet_legs(lg, w))


def wallet_balances(spark: SparkSession, root: str) -> DataFrame:
    """Coin balance and number of unspent outputs per tracked wallet."""
    return bal.wallet_balances(ledger(spark, root), wallets(spark, root))


def wallet_unspent_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Unspent outputs of tracked wallets with coin value and asset count."""
    return bal.unspent_with_assets(ledger(spark, root), wallets(spark, root))


def wallet_token_balances(spark: SparkSession, root: str) -> DataFrame:
    """Token holdings per tracked wallet and asset from unspent outputs."""
    return bal.token_balances(ledger(spark, root), wallets(spark, root))


def wallet_fees_paid(spark: SparkSession, root: str) -> DataFrame:
    """Fees of the transactions each tracked wallet funded."""
    lg, w = ledger(spark, root), wallets(spark, root)
    spends = flows.spent_wallet_outputs(lg, flows.wallet_outputs(lg, w))
    return bal.fees_funded(lg, w, spends)


def _flows_in_chain(lg, w) -> DataFrame:
    f = flows.coin_flows_scaled(flows.wallet_legs(lg, w))
    return output_context(f, lg)


def wallet_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each wallet's coin balance after every transaction, in chain order."""
    lg, w = ledger(spark, root), wallets(spark, root)
    return bal.running_balance(_flows_in_chain(lg, w))


def wallet_daily_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Coin received, spent and net per wallet and calendar day."""
    lg, w = ledger(spark, root), wallets(spark, root)
    f = _flows_in_chain(lg, w)
    return f.groupBy("wallet", day_of("timestamp").alias("day")).agg(
        F.sum("received").cast("decimal(30,6)").alias("received"),
        F.sum("spent").cast("decimal(30,6)").alias("spent"),
        F.sum("net").cast("decimal(30,6)").alias("net"),
        F.count(F.lit(1)).alias("txs"),
    )


def spend_only_txs(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that spent a wallet's coin but paid it nothing."""
    lg, w = ledger(spark, root), wallets(spark, root)
    outs = materialize(flows.wallet_outputs(lg, w))
    spends = flows.spent_wallet_outputs(lg, outs)
    paid = outs.select("wallet", F.col("tx_id").alias("spending_tx_id")).distinct()
    only = spends.join(paid, ["wallet", "spending_tx_id"], "left_anti")
    g = only.groupBy("wallet", F.col("spending_tx_id").alias("tx_id")).agg(
        F.sum("value").alias("spent"))
    tx = lg.tx.select(F.col("id").alias("tx_id"), "hash")
    return g.join(tx, "tx_id").select(
        "wallet", "tx_id", hash_to_hex("hash").alias("txid"), scaled("spent").alias("spent"))


def counterparty_summary(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose coin was spent in transactions paying each wallet."""
    lg, w = ledger(spark, root), wallets(spark, root)
    outs = materialize(flows.wallet_outputs(lg, w))
    p = bal.payers(lg, w, outs)
    paid = outs.groupBy("wallet", "tx_id").agg(F.sum("value").alias("paid"))
    j = p.join(paid, ["wallet", "tx_id"])
    return j.groupBy("wallet", "payer").agg(
        F.count(F.lit(1)).alias("txs"), scaled(F.sum("paid")).alias("paid_in"))


def approx_distinct_counterparties(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct payers per wallet from mergeable sketches; small
    counts, where a sketch is least exact in relative terms, are counted
    exactly, and those wallets have few payers by definition."""
    lg, w = ledger(spark, root), wallets(spark, root)
    # The sketch ignores repeats, so payer rows go in without a distinct;
    # only the exact counts of small wallets deduplicate.
    p = materialize(bal.payers(lg, w, distinct=False).select("wallet", "payer"))
    est = p.groupBy("wallet").agg(F.approx_count_distinct("payer", 0.01).alias("est"))
    small = est.where(F.col("est") < 200).select("wallet")
    exact = p.join(small, "wallet", "left_semi").groupBy("wallet").agg(
        F.countDistinct("payer").alias("exact"))
    return est.join(exact, "wallet", "left").select(
        "wallet", F.coalesce("exact", "est").cast("long").alias("payers_approx"))


def approx_top_payees(spark: SparkSession, root: str, k: int = 20, candidates: int = 2000) -> DataFrame:
    """The ``k`` most paid addresses with their output counts.

    A sketch of the most frequent addresses, whose size does not grow with the
    ledger, names the ``candidates``. Only those are counted, by distinct output
    id, so repeated deliveries do not matter. An address that the sketch leaves
    out has at most a thousandth of all rows: one ``candidates``-th, and twice
    the sketch's error of 3.5 / 16384."""
    from pyspark.sql import Window

    paid = ledger(spark, root).tx_out.select("address", "id").where("address IS NOT NULL")
    top = paid.agg(F.expr(f"approx_top_k(address, {int(candidates)}, 10000)").alias("top"))
    named = materialize(top.select(F.posexplode("top.item").alias("number", "address")))
    # Numbers stand for the addresses while ids are told apart, to keep that small.
    ids = paid.join(F.broadcast(named), "address").select("number", "id").distinct()
    counts = ids.groupBy("number").agg(F.count("*").alias("outputs_approx")).join(named, "number")
    order = [F.col("outputs_approx").desc(), F.col("address")]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "address", "outputs_approx")


def wallet_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last receipt time, history rows and distinct transactions."""
    from chainlens.operators.history import wallet_history

    lg, w = ledger(spark, root), wallets(spark, root)
    h = wallet_history(lg, w)
    g = h.groupBy("wallet").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("history_rows"), F.countDistinct("tx_hash").alias("distinct_txs"))
    return w.join(g, "wallet", "left").select(
        "wallet", "first_seen", "last_seen",
        zero_if_null("history_rows").cast("long").alias("history_rows"),
        zero_if_null("distinct_txs").cast("long").alias("distinct_txs"))




def wallet_token_running_balance(spark: SparkSession, root: str, blocks_per_bucket: int = 10_000) -> DataFrame:
    """Each tracked wallet's holding of each asset after every transaction
    that moves it, in chain order (block, position in block, transaction
    id), for transactions whose tx and block rows exist. Base units."""
    from chainlens.operators.windows import running_sum

    lg, w = ledger(spark, root), wallets(spark, root)
    af = flows.asset_flows(lg, flows.wallet_legs(lg, w))
    rows = output_context(af.select("wallet", "tx_id", "asset_id", "net"), lg)
    bucket = F.floor(F.col("block_id") / blocks_per_bucket).cast("long")
    r = running_sum(rows, ["wallet", "asset_id"], ["block_id", "block_index", "tx_id"], bucket, "net", "holding")
    return r.select("wallet", "asset_id", "tx_id", "block_id", "net",
                    F.col("holding").cast("decimal(38,0)").alias("holding"))
