"""Named jobs over the whole ledger: integrity, block order, protocol
payments and matches, payout recipients, address clusters and traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions import day_of, scaled, zero_if_null
from chainlens.operators import by_transaction, graph, integrity, matching
from chainlens.operators.balances import resolve_inputs_for
from chainlens.plans.common import ledger, registry, wallets


def ledger_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows, repeated ids and broken references per ledger table."""
    return integrity.integrity_counts(ledger(spark, root))


def block_order_anomalies(spark: SparkSession, root: str, ids_per_bucket: int = 100_000) -> DataFrame:
    """Blocks whose time is earlier than that of the block before them by id
    (the next smaller id present). The predecessor comes from a window over
    ranges of consecutive ids, with the last block of the previous range
    carried in, so no step puts the whole table in one task."""
    from chainlens.operators.windows import previous_row

    b = ledger(spark, root).block.select(F.col("id").alias("block_id"), "time").distinct()
    bucket = F.floor(F.col("block_id") / ids_per_bucket).cast("long")
    p = previous_row(b, [], ["block_id"], bucket, ["block_id", "time"])
    return p.where(F.col("time") < F.col("prev_time")).select("block_id", "time", "prev_block_id", "prev_time")


def protocol_registry_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned protocol registry."""
    return registry(spark, root)


def protocol_payments(spark: SparkSession, root: str) -> DataFrame:
    """Outputs paying a registered protocol address, with protocol and route."""
    p = matching.protocol_payments(ledger(spark, root), registry(spark, root))
    return p.select("protocol", "route", "address", "output_id", "tx_id", "value").distinct()


def protocol_tx_matches(spark: SparkSession, root: str) -> DataFrame:
    """One match per protocol and transaction with its chosen route."""
    return matching.protocol_tx_matches(ledger(spark, root), registry(spark, root))


def airdrop_recipients_all(spark: SparkSession, root: str) -> DataFrame:
    """Each non-protocol address paid by a protocol payout transaction, with
    its net coin in that transaction, for all addresses at once."""
    lg, reg = ledger(spark, root), registry(spark, root)
    m = matching.protocol_tx_matches(lg, reg).select("protocol", "tx_id", "txid")
    outs = lg.tx_out.select(F.col("id").alias("output_id"), "tx_id", "address", "value")
    outs = outs.join(m.select("tx_id").distinct(), "tx_id", "left_semi").dropDuplicates(["output_id"])
    own = reg.select("protocol", "address").distinct()
    recv = m.join(outs, "tx_id").join(own, ["protocol", "address"], "left_anti")
    recv_sum = recv.groupBy("protocol", "tx_id", "txid", "address").agg(F.sum("value").alias("received"))
    spent = resolve_inputs_for(lg, m.select("tx_id").distinct()).groupBy("tx_id", "address").agg(
        F.sum("value").alias("spent"))
    j = recv_sum.join(spent, ["tx_id", "address"], "left")
    return j.select(
        "protocol", "txid", "address", scaled("received").alias("received"),
        scaled(zero_if_null("spent")).alias("spent"),
        scaled(F.col("received") - zero_if_null("spent")).alias("net"))


def protocol_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per protocol and day: matches, tracked wallets paid, coin to the
    protocol's addresses."""
    lg, reg, w = ledger(spark, root), registry(spark, root), wallets(spark, root)
    pay = matching.protocol_payments(lg, reg)
    m = matching.choose_route(pay)
    tx = lg.tx.select(F.col("id").alias("tx_id"), "block_id")
    block = lg.block.select(F.col("id").alias("block_id"), "time")
    mt = m.join(tx, "tx_id").join(block, "block_id").select("protocol", "tx_id", day_of("time").alias("day"))
    coin = pay.select("protocol", "output_id", "tx_id", "value").dropDuplicates(
        ["protocol", "output_id"]).groupBy("protocol", "tx_id").agg(F.sum("value").alias("coin"))
    wouts = lg.tx_out.select("tx_id", "address").join(
        w.select(F.col("wallet").alias("address")), "address", "left_semi")
    paid = wouts.join(mt.select("tx_id").distinct(), "tx_id", "left_semi").select(
        "tx_id", F.col("address").alias("wallet")).distinct()
    per_tx = mt.join(coin, ["protocol", "tx_id"], "left")
    txs = per_tx.groupBy("protocol", "day").agg(
        F.count(F.lit(1)).alias("txs"), scaled(zero_if_null(F.sum("coin"))).alias("coin_to_protocol"))
    wp = mt.join(paid, "tx_id").groupBy("protocol", "day").agg(
        F.countDistinct("wallet").alias("wallets_paid"))
    return txs.join(wp, ["protocol", "day"], "left").select(
        "protocol", "day", "txs", zero_if_null("wallets_paid").cast("long").alias("wallets_paid"),
        "coin_to_protocol")


def address_common_input_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of addresses spent together in one transaction, transitively."""
    return graph.address_clusters(spark, ledger(spark, root))


def reward_coin_trace(spark: SparkSession, root: str) -> DataFrame:
    """Where coin airdrops went: outputs reached from each airdrop's outputs
    to the wallet within three spends."""
    from chainlens.operators.flows import wallet_outputs
    from chainlens.operators.reports import COIN_AIRDROP, reward_report

    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    rep = reward_report(lg, w, reg, COIN_AIRDROP, keep_keys=True).select("wallet", "tx_id")
    seeds = wallet_outputs(lg, w).join(rep, ["wallet", "tx_id"], "left_semi").select(
        F.col("output_id").alias("seed_output_id"))
    return graph.trace_forward(spark, lg, seeds, hops=3)


def token_outputs_with_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Token rows on outputs paying tracked wallets, with policy and name."""
    from chainlens.functions import hash_to_hex
    from chainlens.operators.flows import wallet_outputs

    lg, w = ledger(spark, root), wallets(spark, root)
    outs = wallet_outputs(lg, w)
    ma = lg.ma_tx_out.select(F.col("id").alias("ma_id"), F.col("tx_out_id").alias("output_id"),
                             "ident", "quantity")
    rows = ma.join(outs.select("output_id", "wallet", "tx_id"), "output_id").dropDuplicates(["ma_id"])
    assets = lg.multi_asset.select(F.col("id").alias("ident"), "policy", "name")
    return rows.join(assets, "ident").select(
        "wallet", "output_id", "tx_id", F.col("ident").alias("asset_id"),
        hash_to_hex("policy").alias("policy_hex"), hash_to_hex("name").alias("name_hex"), "quantity")




def reward_kind_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Every protocol match with its ledger-derived kind (reward, vote or
    transfer), the kind a random forest predicts from the transaction's
    shape, the prediction's confidence and whether the row was held out
    from training."""
    from chainlens.operators import kinds

    from chainlens.session import ensure_rdd_checkpoint_dir

    # Training passes over the features several times; write them once
    # (one row per protocol match) instead of recomputing the joins per pass.
    ensure_rdd_checkpoint_dir(spark)
    feats = kinds.match_features(ledger(spark, root), registry(spark, root)).checkpoint()
    train_rows, _ = kinds.split(feats)
    model = kinds.train(train_rows)
    held = (F.abs(F.xxhash64("protocol", "tx_id")) % 1000) < 250
    return kinds.classify(model, feats).withColumn("held_out", held)


def wallet_cluster_membership(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked wallet's common-input cluster: its id, its size, and how
    many tracked wallets it holds, to spot wallets one owner controls. A
    wallet whose outputs were never spent forms a cluster of its own."""
    lg, w = ledger(spark, root), wallets(spark, root)
    clusters = graph.address_clusters(spark, lg)
    j = w.join(clusters, w.wallet == clusters.address, "left").select(
        "wallet", F.coalesce("cluster_id", "wallet").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"))
    tracked = j.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("tracked_wallets"))
    return j.join(tracked, "cluster_id").select(
        "wallet", "cluster_id", "cluster_size", F.col("tracked_wallets").cast("long"))


def protocol_payout_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per protocol and month, the addresses whose coin funds the protocol's
    matched transactions: how many transactions and how much coin, and
    whether the address is registered for the protocol. A change of treasury
    shows up as a new payer."""
    lg, reg = ledger(spark, root), registry(spark, root)
    m = matching.protocol_tx_matches(lg, reg).select("protocol", "tx_id", F.substring("tx_date", 1, 7).alias("month"))
    ins = resolve_inputs_for(lg, m.select("tx_id").distinct())
    own = reg.select("protocol", F.col("address").alias("payer")).distinct().withColumn("registered", F.lit(True))
    j = m.join(ins, "tx_id").withColumnRenamed("address", "payer")
    g = j.groupBy("protocol", "month", "payer").agg(
        F.countDistinct("tx_id").alias("txs"), scaled(F.sum("value")).alias("coin_spent"))
    return g.join(own, ["protocol", "payer"], "left").select(
        "protocol", "month", "payer", "txs", "coin_spent",
        F.coalesce("registered", F.lit(False)).alias("registered"))


def protocol_address_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current coin held by each registered protocol address: the value and
    number of its unspent outputs, zeros included, to watch how much a
    reward or treasury address still holds."""
    from chainlens.operators.balances import unspent_wallet_outputs
    from chainlens.operators.flows import wallet_outputs

    lg, reg = ledger(spark, root), registry(spark, root)
    addrs = reg.select(F.col("address").alias("wallet")).distinct()
    u = unspent_wallet_outputs(lg, addrs, wallet_outputs(lg, addrs))
    g = u.groupBy(F.col("wallet").alias("address")).agg(
        F.sum("value").alias("v"), F.count(F.lit(1)).alias("n"))
    return reg.select("protocol", "route", "address").distinct().join(g, "address", "left").select(
        "protocol", "route", "address", scaled(zero_if_null("v")).alias("balance"),
        zero_if_null("n").cast("long").alias("unspent_outputs"))


def stake_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Account view of tracked wallets: for each stake address seen on a
    tracked wallet's outputs, the unspent coin of every output carrying that
    stake address (whatever its payment address), the number of payment
    addresses holding it, and how many tracked wallets share the account."""
    lg, w = ledger(spark, root), wallets(spark, root)
    outs = lg.tx_out.select("id", "tx_id", "index", "address", "stake_address", "value").where(
        F.col("stake_address").isNotNull())
    tracked_addresses = w.select(F.col("wallet").alias("address"))
    keys = outs.join(tracked_addresses, "address", "left_semi").select("stake_address", "address").distinct()
    tracked = keys.groupBy("stake_address").agg(F.count(F.lit(1)).alias("tracked_wallets"))
    acct = outs.join(tracked.select("stake_address"), "stake_address", "left_semi").distinct()
    spends = lg.tx_in.select(F.col("tx_out_id").alias("tx_id"), F.col("tx_out_index").alias("index"))
    unspent = acct.join(spends, ["tx_id", "index"], "left_anti")
    g = unspent.groupBy("stake_address").agg(
        F.sum("value").alias("v"), F.count(F.lit(1)).alias("n"),
        F.countDistinct("address").alias("addresses"))
    return tracked.join(g, "stake_address", "left").select(
        "stake_address", scaled(zero_if_null("v")).alias("balance"),
        zero_if_null("n").cast("long").alias("unspent_outputs"),
        zero_if_null("addresses").cast("long").alias("payment_addresses"),
        F.col("tracked_wallets").cast("long"))


def reward_kind_classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the reward-kind classifier on its held-out rows: per
    protocol, ledger-derived kind and predicted kind, the number of rows
    (a confusion matrix), with the protocol's held-out accuracy."""
    pred = reward_kind_classifier(spark, root).where("held_out")
    cells = pred.groupBy("protocol", "kind", "predicted_kind").agg(F.count(F.lit(1)).alias("rows"))
    acc = pred.groupBy("protocol").agg(
        F.avg((F.col("kind") == F.col("predicted_kind")).cast("double")).alias("accuracy"))
    return cells.join(acc, "protocol").select("protocol", "kind", "predicted_kind", "rows", "accuracy")


def ledger_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    """The ledger stored with a transaction's spent and created outputs and
    their tokens side by side."""
    return by_transaction.store(by_transaction.transactions(ledger(spark, root)))


def token_trade_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price of every token in coin, from all trades in the ledger."""
    trades = by_transaction.token_trades(ledger_by_transaction(spark, root))
    daily = trades.groupBy("asset_id", day_of("block_time").alias("day")).agg(
        F.count("*").alias("trades"), scaled(F.sum("coin")).alias("coin"), scaled(F.sum("tokens")).alias("tokens"))
    return daily.withColumn("price", F.col("coin").cast("double") / F.col("tokens").cast("double"))
