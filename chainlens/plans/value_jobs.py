"""Named jobs that value wallets and rewards: cost basis and gains for tax
reports, holdings over time, rewards in every quoted currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions import day_of, hash_to_hex, scaled, strip_ws
from chainlens.operators import lots, prices, resting
from chainlens.operators import reports as rp
from chainlens.operators.flows import asset_flows, coin_flows, wallet_legs, wallet_outputs
from chainlens.operators.history import output_context
from chainlens.operators.sizing import materialize
from chainlens.plans.common import ledger, registry, wallets
from chainlens.plans.ledger_jobs import token_trade_prices
from chainlens.plans.price_jobs import USD_PAIR, coin_airdrops, price_ticks_clean
from chainlens.plans.report_jobs import token_reward_by_asset
from chainlens.sources.inputs import read_input
from chainlens.sources.ledger import Ledger

CHAIN_ORDER = ["block_id", "block_index", "tx_id"]


def _wallet_lots(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Lots and spends of the tracked wallets (``lots.lot_ranges``), stored,
    with ``txid`` and ``time``; and the transactions that pay a protocol."""
    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    lg = rp.report_slice(lg, w, reg, None)
    outs = wallet_outputs(lg, w, deduplicated=True)
    flows = output_context(coin_flows(wallet_legs(lg, w, outs=outs)), lg).select(
        "wallet", *CHAIN_ORDER, "net", hash_to_hex("tx_hash_bin").alias("txid"), F.col("timestamp").alias("time"))
    return materialize(lots.lot_ranges(flows, CHAIN_ORDER)), rp.protocol_matches(lg, reg).select("tx_id").distinct()


def _dollars(amount: str, price: str) -> Column:
    return F.col(amount).cast("double") * F.col(price)


def reward_cost_basis(spark: SparkSession, root: str) -> DataFrame:
    """Each coin reward with its dollar value at receipt and what later spends
    of the wallet, first in, first out, have left of it."""
    ranges, matched = _wallet_lots(spark, root)
    rewards = lots.with_remaining(ranges).join(matched, "tx_id", "left_semi")
    quotes = price_ticks_clean(spark, root)
    r = prices.with_price(rewards, "time", quotes, USD_PAIR).withColumns(
        {"ada_amount": scaled("net"), "remaining": scaled("remaining")})
    return r.select(
        "wallet", "txid", F.col("time").alias("block_time"), "ada_amount", "price_usd",
        _dollars("ada_amount", "price_usd").alias("value_usd"), "remaining",
        _dollars("remaining", "price_usd").alias("remaining_usd"))


def reward_disposals(spark: SparkSession, root: str) -> DataFrame:
    """Each spend of rewarded coin with its cost at receipt, its value when
    spent and the gain, in dollars."""
    ranges, matched = _wallet_lots(spark, root)
    times = ranges.select(F.lit(USD_PAIR).alias("pair"), "time")
    price = prices.latest_quotes(times, price_ticks_clean(spark, root).where(F.col("pair") == USD_PAIR))
    moves = materialize(ranges.join(price, "time").select("wallet", "tx_id", "txid", "time", "price"))
    used = lots.lot_uses(ranges).join(matched.withColumnRenamed("tx_id", "lot"), "lot", "left_semi")

    def side(key: str, prefix: str) -> DataFrame:
        return moves.select("wallet", F.col("tx_id").alias(key), *[F.col(c).alias(prefix + c) for c in ("txid", "time", "price")])

    j = used.join(side("lot", "lot_"), ["wallet", "lot"]).join(side("use", "use_"), ["wallet", "use"])
    j = j.withColumn("ada_amount", scaled("amount")).withColumns(
        {"cost_usd": _dollars("ada_amount", "lot_price"), "proceeds_usd": _dollars("ada_amount", "use_price")})
    return j.select(
        "wallet", F.col("lot_txid").alias("txid"), F.col("use_txid").alias("spend_txid"), F.col("lot_time").alias("reward_time"),
        F.col("use_time").alias("spend_time"), "ada_amount", "cost_usd", "proceeds_usd",
        (F.col("proceeds_usd") - F.col("cost_usd")).alias("gain_usd"))


def _listed_wallets(spark: SparkSession, root: str) -> DataFrame:
    """``list_name, wallet`` of every wallet list."""
    listed = read_input(spark, root, "watch_wallets").select("list_name", strip_ws("line").alias("wallet"))
    return listed.where(F.length("wallet") > 0).distinct()


def portfolio_daily_value(spark: SparkSession, root: str) -> DataFrame:
    """Coin held by each wallet list at the end of every day, from its first
    movement on, and its dollar value. Days without movements keep the balance."""
    lg = ledger(spark, root)
    listed = _listed_wallets(spark, root)
    flows = output_context(coin_flows(wallet_legs(lg, listed.select("wallet").distinct())), lg)
    # A wallet's days first: its rows are few before they meet its lists.
    days = flows.groupBy("wallet", day_of("timestamp").alias("day")).agg(F.sum("net").alias("net"))
    days = materialize(days.join(listed, "wallet").groupBy("list_name", "day").agg(F.sum("net").alias("net")))
    last = lg.block.select(F.max(day_of("time"))).scalar()
    calendar = days.groupBy("list_name").agg(F.min("day").alias("first")).select(
        "list_name", F.explode(F.sequence("first", last)).alias("day"))
    until = Window.partitionBy("list_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = calendar.join(days, ["list_name", "day"], "left").select(
        "list_name", "day", scaled(F.sum("net").over(until)).alias("balance"),
        (F.date_add("day", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")).alias("evening"))
    v = prices.with_price(balance, "evening", price_ticks_clean(spark, root), USD_PAIR)
    return v.select("list_name", "day", "balance", "price_usd", _dollars("balance", "price_usd").alias("value_usd"))


def reward_value_by_pair(spark: SparkSession, root: str) -> DataFrame:
    """Each coin airdrop in every currency and token quoted against ADA."""
    quotes = price_ticks_clean(spark, root)
    unit = F.coalesce(F.nullif(F.regexp_extract("pair", r"\AADA/([^/]+)\z", 1), F.lit("")),
                      F.nullif(F.regexp_extract("pair", r"\A([^/]+)/ADA\z", 1), F.lit("")))
    quotes = materialize(quotes.withColumn("unit", unit).where("unit <> 'ADA'"))
    pairs = quotes.select("pair", "unit").distinct()
    rewards = materialize(coin_airdrops(spark, root))
    # Every reward is wanted in every unit: as many rows as the result has.
    wanted = rewards.withColumn("p", F.explode(pairs.agg(F.collect_list(F.struct("pair", "unit"))).scalar())).select(
        "wallet", "txid", "block_time", "ada_amount", "p.pair", "p.unit")
    price = prices.latest_quotes(wanted.select("pair", F.col("block_time").alias("time")), quotes)
    amount = F.col("ada_amount").cast("double")
    value = F.when(F.startswith("pair", F.lit("ADA/")), amount * F.col("price")).otherwise(amount / F.col("price"))
    return wanted.join(price.withColumnRenamed("time", "block_time"), ["pair", "block_time"], "left").select(
        "wallet", "txid", "pair", "unit", "ada_amount", "price", value.alias("value"))


def _with_token_price(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``rows`` (``asset_id, block_time``) with ``price_ada``, the token's price in
    the ledger's trades up to that day."""
    # A day's price holds from its first moment, since the same day counts.
    day = day_of("block_time").cast("timestamp_ntz")
    traded = token_trade_prices(spark, root).select(
        F.col("asset_id").alias("pair"), F.col("day").cast("timestamp_ntz").alias("ts"),
        F.col("day").cast("timestamp_ntz").alias("received_at"), F.lit("ledger").alias("source"), "price")
    price = prices.latest_quotes(rows.select(F.col("asset_id").alias("pair"), day.alias("time")), traded).select(
        F.col("pair").alias("asset_id"), F.col("time").alias("_day"), F.col("price").alias("price_ada"))
    return rows.withColumn("_day", day).join(price, ["asset_id", "_day"], "left").drop("_day")


def token_reward_value(spark: SparkSession, root: str) -> DataFrame:
    """Each token reward in ADA and dollars, at the token's price in the
    ledger's trades up to that day."""
    lg = ledger(spark, root)
    tx = lg.tx.select(hash_to_hex("hash").alias("txid"), "block_id")
    block = lg.block.select(F.col("id").alias("block_id"), F.col("time").alias("block_time"))
    rewards = token_reward_by_asset(spark, root).where("net_amount > 0").join(tx, "txid").join(block, "block_id")
    rewards = materialize(rewards.select("wallet", "protocol", "txid", "asset_id", "block_time", F.col("net_amount").alias("amount")))
    v = prices.with_price(_with_token_price(spark, root, rewards), "block_time", price_ticks_clean(spark, root), USD_PAIR)
    v = v.withColumn("value_ada", _dollars("amount", "price_ada"))
    return v.select(
        "wallet", "protocol", "txid", "asset_id", "block_time", "amount", "price_ada", "value_ada",
        (F.col("value_ada") * F.col("price_usd")).alias("value_usd"))


def reward_flow_shares(spark: SparkSession, root: str) -> DataFrame:
    """Where the coin of each reward rests today: with tracked wallets, at
    protocols, at other addresses or in fees, as shares that sum to one."""
    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    rewards = materialize(rp.multi_protocol_report(lg, w, reg).where("coin_amount > 0").select(
        "wallet", "tx_id", "txid", F.col("coin_amount").alias("ada_amount")).distinct())
    ends = materialize(resting.output_ends(lg, w.select(F.col("wallet").alias("address")), reg))
    return rewards.join(resting.resting_shares(lg, ends, rewards), ["wallet", "tx_id"]).drop("tx_id")


def own_addresses(lg: Ledger, listed: DataFrame) -> DataFrame:
    """``list_name, address``: the wallets of each list (``list_name, wallet``)
    and every address that shares a stake address with one of them."""
    wallets_ = listed.withColumnRenamed("wallet", "address")
    staked = lg.tx_out.where("stake_address IS NOT NULL").select("address", "stake_address")
    # Stored, so that Spark knows how few they are and moves no outputs to them.
    stakes = materialize(staked.join(wallets_, "address").select("list_name", "stake_address").distinct())
    return staked.join(stakes, "stake_address").select("list_name", "address").union(wallets_.select("list_name", "address")).distinct()


def owner_tax_export(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of an owner (a wallet list) by coin and token, with fee,
    label and dollar value. What moves between the owner's own addresses, change
    addresses included, cancels out."""
    lg, reg = ledger(spark, root), registry(spark, root)
    own = materialize(own_addresses(lg, _listed_wallets(spark, root)))
    o = lg.tx_out.select(F.col("id").alias("output_id"), "tx_id", "index", "address", "value")
    # An owner's addresses act as one wallet, named by the list.
    outs = materialize(o.join(own, "address").select(F.col("list_name").alias("wallet"), "output_id", "tx_id", "index", "value").distinct())
    legs = materialize(wallet_legs(lg, own, outs=outs))
    pays = rp.protocol_matches(lg, reg).select("tx_id", F.lit(True).alias("matched")).distinct()
    funded = legs.where("sign < 0").select("wallet", "tx_id", F.lit(True).alias("funded")).distinct()
    coin = coin_flows(legs).select("wallet", "tx_id", "net").join(funded, ["wallet", "tx_id"], "left").join(pays, "tx_id", "left")
    label = F.when(F.col("matched").isNull(), "transfer").when(F.col("net") < 0, "vote").otherwise("reward")
    tx = lg.tx.select(F.col("id").alias("tx_id"), hash_to_hex("hash").alias("txid"), "block_id", F.col("fee").alias("tx_fee"))
    block = lg.block.select(F.col("id").alias("block_id"), F.col("time").alias("block_time"))
    moves = materialize(coin.withColumn("label", label).join(tx, "tx_id").join(block, "block_id"))

    kept = ["wallet", "tx_id", "txid", "block_time", "label"]
    ada = moves.select(*kept, F.lit(None).cast("long").alias("asset_id"), "net", F.when(F.col("funded"), F.col("tx_fee")).otherwise(0).alias("fee"))
    tokens = asset_flows(lg, legs).select("wallet", "tx_id", "asset_id", "net").where("net <> 0")
    tokens = materialize(tokens.join(moves.select(*kept), ["wallet", "tx_id"]).select(*kept, "asset_id", "net", F.lit(0).alias("fee")))
    names = lg.multi_asset.select(F.col("id").alias("asset_id"), "fingerprint")
    priced = _with_token_price(spark, root, tokens).join(names, "asset_id", "left")
    rows = ada.where("net <> 0").withColumns({"price_ada": F.lit(1.0), "fingerprint": F.lit(None).cast("string")}).unionByName(priced)
    v = prices.with_price(rows.withColumn("amount", scaled("net")), "block_time", price_ticks_clean(spark, root), USD_PAIR)
    return v.select(
        F.col("wallet").alias("list_name"), "txid", F.coalesce(F.col("asset_id").cast("string"), F.lit("ADA")).alias("asset"), "fingerprint",
        "block_time", "amount", scaled("fee").alias("fee"), "label", (_dollars("amount", "price_ada") * F.col("price_usd")).alias("value_usd"))
