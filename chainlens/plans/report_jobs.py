"""Named jobs producing protocol reward reports and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions import hash_to_hex, month_text, ntz_micros, scaled, zero_if_null
from chainlens.operators import reports as rp
from chainlens.operators.flows import asset_flows, coin_flows, wallet_legs, wallet_outputs
from chainlens.operators.sizing import materialize
from chainlens.plans.common import ledger, registry, wallets
from chainlens.plans.history_jobs import history_cursors
from chainlens.sources.inputs import candidate_hashes, clean_hash_lines, read_input
from chainlens.sources.outputs import read_report, write_report

REPORT_PROTOCOLS = {"coin_airdrop": rp.COIN_AIRDROP, "token_airdrop": rp.TOKEN_AIRDROP,
                    "staking": rp.STAKING}


def _report(spark, root, spec, **kw) -> DataFrame:
    return rp.reward_report(ledger(spark, root), wallets(spark, root), registry(spark, root), spec, **kw)


def coin_airdrop_report(spark: SparkSession, root: str) -> DataFrame:
    """Coin airdrops received: matches with positive net coin, date and minute."""
    return _report(spark, root, rp.COIN_AIRDROP)


def token_airdrop_report(spark: SparkSession, root: str) -> DataFrame:
    """Token airdrops and votes, with each output's coin counted once per
    token row it holds (once when it holds none): the established layout of
    this report, kept so its figures stay comparable over time."""
    return _report(spark, root, rp.TOKEN_AIRDROP)


def token_airdrop_report_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Token airdrops and votes with each output's coin counted once."""
    return _report(spark, root, rp.TOKEN_AIRDROP_CORRECTED)


def staking_rewards_report(spark: SparkSession, root: str) -> DataFrame:
    """Staking withdrawals and votes, tokens looked up through mint rows."""
    return _report(spark, root, rp.STAKING)


def staking_rewards_report_direct_assets(spark: SparkSession, root: str) -> DataFrame:
    """Staking withdrawals and votes, tokens looked up by asset id."""
    return _report(spark, root, rp.STAKING_DIRECT_ASSETS)


def quirk_impact_audit(spark: SparkSession, root: str) -> DataFrame:
    """Token airdrop rows whose coin amount depends on the counting rule."""
    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    outs = materialize(wallet_outputs(lg, w))
    rows = rp.matched_candidates(lg, w, reg, ["token_airdrop"], outs=outs)
    a = rp.measure(lg, rows, w, rp.TOKEN_AIRDROP, outs=outs).select(
        "wallet", "txid", scaled("net_coin").alias("ref"))
    b = rp.measure(lg, rows, w, rp.TOKEN_AIRDROP_CORRECTED, outs=outs).select(
        "wallet", "txid", scaled("net_coin").alias("cor"))
    j = a.join(b, ["wallet", "txid"]).where(F.col("ref") != F.col("cor"))
    return j.select(
        "wallet", "txid", F.col("ref").alias("ada_amount_reference"),
        F.col("cor").alias("ada_amount_corrected"),
        ((F.col("ref") < 0) != (F.col("cor") < 0)).alias("label_changed"))


def multi_protocol_reward_report(spark: SparkSession, root: str) -> DataFrame:
    """Every matched transaction of every tracked wallet, for every protocol."""
    r = rp.multi_protocol_report(ledger(spark, root), wallets(spark, root), registry(spark, root))
    return r.select("wallet", "protocol", "route", "txid", "tx_date", "coin_amount", "token_amount")


def _multi(spark, root) -> DataFrame:
    return rp.multi_protocol_report(ledger(spark, root), wallets(spark, root), registry(spark, root))


def vote_activity(spark: SparkSession, root: str) -> DataFrame:
    """Matched transactions where a wallet's net coin fell, per protocol."""
    v = _multi(spark, root).where(F.col("coin_amount") < 0)
    return v.groupBy("wallet", "protocol").agg(
        F.count(F.lit(1)).alias("votes"), F.min("tx_date").alias("first_vote_date"),
        F.max("tx_date").alias("last_vote_date"),
        (-F.sum("coin_amount")).cast("decimal(30,6)").alias("coin_spent"))


def monthly_reward_income(spark: SparkSession, root: str) -> DataFrame:
    """Coin reward income per wallet, protocol and month."""
    r = _multi(spark, root).where(F.col("coin_amount") > 0)
    return r.groupBy("wallet", "protocol", F.substring("tx_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("rewards"), F.sum("coin_amount").cast("decimal(30,6)").alias("coin_income"))


def wallet_reward_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime matches, rewards, votes and net amounts per wallet and protocol."""
    r = _multi(spark, root)
    return r.groupBy("wallet", "protocol").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("coin_amount") >= 0, 1)).alias("rewards"),
        F.count(F.when(F.col("coin_amount") < 0, 1)).alias("votes"),
        F.sum("coin_amount").cast("decimal(30,6)").alias("coin_net"),
        F.sum("token_amount").cast("decimal(30,6)").alias("token_net"),
        F.min("tx_date").alias("first_date"), F.max("tx_date").alias("last_date"))


def top_reward_wallets(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten wallets with the most coin reward income per protocol."""
    r = _multi(spark, root).where(F.col("coin_amount") > 0)
    inc = r.groupBy("protocol", "wallet").agg(F.sum("coin_amount").cast("decimal(30,6)").alias("coin_income"))
    order = Window.partitionBy("protocol").orderBy(F.col("coin_income").desc(), F.col("wallet"))
    return inc.select("protocol", F.row_number().over(order).cast("int").alias("rank"), "wallet",
                      "coin_income").where(F.col("rank") <= n)


def approx_reward_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of positive coin rewards per protocol,
    from mergeable quantile summaries (relative rank error 1e-4)."""
    r = _multi(spark, root).where(F.col("coin_amount") > 0)
    g = r.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("rewards"),
        F.percentile_approx(F.col("coin_amount").cast("double"), [0.5, 0.9, 0.99], 10000).alias("q"))
    return g.select("protocol", "rewards", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def reward_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Time between successive matches per wallet and protocol. Each group
    is split by calendar month so a very active wallet is not ordered by a
    single task."""
    from chainlens.operators.windows import previous_row

    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    m = rp.matched_candidates(lg, w, reg).select("wallet", "protocol", "tx_id", "txid", "block_time")
    month = (F.year("block_time") * 12 + F.month("block_time")).cast("long")
    lagged = previous_row(m, ["wallet", "protocol"], ["block_time", "tx_id"], month, ["txid", "block_time"])
    return lagged.where(F.col("prev_txid").isNotNull()).select(
        "wallet", "protocol", "txid", "prev_txid",
        F.floor((ntz_micros("block_time") - ntz_micros("prev_block_time")) / 1_000_000).cast("long")
        .alias("gap_seconds"))


def epoch_reward_totals(spark: SparkSession, root: str) -> DataFrame:
    """Staking token and coin withdrawals per wallet and epoch."""
    r = _report(spark, root, rp.STAKING_DIRECT_ASSETS, keep_keys=True)
    return r.groupBy("wallet", "epoch_no").agg(
        scaled_sum(F.when(F.col("tx_type") == "INDY rewards withdraw", F.col("indy_amount"))).alias("token_rewards"),
        scaled_sum(F.when(F.col("tx_type") == "ADA Rewards withdraw", F.col("ada_amount"))).alias("coin_rewards"),
        F.count(F.lit(1)).alias("rows"))


def scaled_sum(c):
    return zero_if_null(F.sum(c)).cast("decimal(30,6)")


def wallet_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly coin in, out, net, fees funded, reward income and votes."""
    from chainlens.operators.flows import coin_flows_scaled, spent_wallet_outputs
    from chainlens.operators.history import output_context

    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    outs = materialize(wallet_outputs(lg, w))
    flows = output_context(coin_flows_scaled(wallet_legs(lg, w, outs=outs)), lg).withColumn(
        "month", month_text("timestamp"))
    base = flows.groupBy("wallet", "month").agg(
        F.sum("received").cast("decimal(30,6)").alias("received"),
        F.sum("spent").cast("decimal(30,6)").alias("spent"),
        F.sum("net").cast("decimal(30,6)").alias("net"))
    funded = spent_wallet_outputs(lg, outs).select("wallet", F.col("spending_tx_id").alias("tx_id")).distinct()
    tx = lg.tx.select(F.col("id").alias("tx_id"), "block_id", "fee")
    block = lg.block.select(F.col("id").alias("block_id"), "time")
    fees = funded.join(tx, "tx_id").join(block, "block_id").groupBy(
        "wallet", month_text("time").alias("month")).agg(F.sum("fee").alias("fee"))
    rep = rp.multi_protocol_report(lg, w, reg).withColumn("month", F.substring("tx_date", 1, 7))
    inc = rep.groupBy("wallet", "month").agg(
        F.sum(F.when(F.col("coin_amount") > 0, F.col("coin_amount"))).alias("inc"),
        F.count(F.when(F.col("coin_amount") < 0, 1)).alias("votes"))
    return base.join(fees, ["wallet", "month"], "left").join(inc, ["wallet", "month"], "left").select(
        "wallet", "month", "received", "spent", "net", scaled(zero_if_null("fee")).alias("fees"),
        zero_if_null("inc").cast("decimal(30,6)").alias("reward_income"),
        zero_if_null("votes").cast("long").alias("votes"))


def token_reward_by_asset(spark: SparkSession, root: str) -> DataFrame:
    """Token rewards per registered asset instead of pooled."""
    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    outs = materialize(wallet_outputs(lg, w))
    rows = rp.matched_candidates(lg, w, reg, outs=outs).where(
        (F.col("route") == "token") | (F.col("protocol") == "token_airdrop"))
    legs = wallet_legs(lg, w, pairs=rows.select("wallet", "tx_id"), outs=outs)
    af = asset_flows(lg, legs).where(F.col("net") != 0)
    assets = lg.multi_asset.select(F.col("id").alias("asset_id"), "policy", "name")
    j = rows.select("wallet", "protocol", "tx_id", "txid").join(af, ["wallet", "tx_id"]).join(assets, "asset_id")
    return j.select("wallet", "protocol", "txid", "asset_id", hash_to_hex("policy").alias("policy_hex"),
                    hash_to_hex("name").alias("name_hex"), scaled("net").alias("net_amount"))


def report_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet and report protocol: history rows, matches by route and
    report rows, zeros included. Candidates meet ``tx`` and ``block`` once for
    all reports."""
    from chainlens.operators.history import candidate_txs

    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    lg = rp.report_slice(lg, w, reg, REPORT_PROTOCOLS)
    outs = wallet_outputs(lg, w, deduplicated=True)
    cands = materialize(candidate_txs(lg, w, outs).select("wallet", "tx_id"))
    # Every wallet with each report protocol (a fixed list of three).
    grid = w.select("wallet", F.explode(F.array(*[F.lit(p) for p in REPORT_PROTOCOLS])).alias("protocol"))
    hrows = outs.join(cands, ["wallet", "tx_id"], "left_semi").groupBy("wallet").agg(F.count(F.lit(1)).alias("history_rows"))
    matched = materialize(rp.matched_candidates(lg, w, reg, list(REPORT_PROTOCOLS), candidates=cands))
    # A report keeps all matches, or only those that gained coin.
    gains = F.col("protocol").isin([p for p, spec in REPORT_PROTOCOLS.items() if spec.positive_only])
    net = coin_flows(wallet_legs(lg, w, pairs=matched.where(gains), outs=outs)).select("wallet", "tx_id", "net")
    m = matched.join(net, ["wallet", "tx_id"], "left").groupBy("wallet", "protocol").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("route") == "token", 1)).alias("token_matches"),
        F.count(F.when(F.col("route") == "coin", 1)).alias("coin_matches"),
        F.count(F.when(~gains | (F.col("net") > 0), 1)).alias("report_rows"))
    out = grid.join(hrows, "wallet", "left").join(m, ["wallet", "protocol"], "left")
    return out.select("wallet", "protocol", *[
        zero_if_null(c).cast("long").alias(c)
        for c in ("history_rows", "matches", "token_matches", "coin_matches", "report_rows")])


EXTRA_PROTOCOL_REWARD_LABEL = "Protocol reward"


def extra_protocol_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports for registry protocols beyond the three presets, with the
    generic rule: net coin and pooled net tokens, a vote when coin falls."""
    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    extra = reg.where(~F.col("protocol").isin(list(REPORT_PROTOCOLS)))
    r = rp.multi_protocol_report(lg, w, extra)
    return r.select(
        "wallet", "protocol", "route", "txid", "tx_date", F.col("coin_amount").alias("ada_amount"),
        "token_amount",
        F.when(F.col("coin_amount") < 0, F.lit(rp.VOTE_LABEL)).otherwise(
            F.lit(EXTRA_PROTOCOL_REWARD_LABEL)).alias("tx_type"))


# ---- hash lists --------------------------------------------------------

def hash_list_clean(spark: SparkSession, root: str) -> DataFrame:
    """Supplied hash lines in lower-case hex, with invalid lines flagged."""
    return clean_hash_lines(read_input(spark, root, "hash_lists"))


def hash_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Supplied candidate hashes resolved to ledger transactions in bulk."""
    lg = ledger(spark, root)
    c = candidate_hashes(read_input(spark, root, "hash_lists"))
    tx = lg.tx.select(F.col("id").alias("tx_id"), "hash", "block_id")
    block = lg.block.select(F.col("id").alias("block_id"), F.col("time").alias("block_time"))
    return tx.join(c, "hash").join(block, "block_id", "left").select(
        "wallet", hash_to_hex("hash").alias("txid"), "tx_id", "block_id", "block_time")


def staking_report_from_hash_list(spark: SparkSession, root: str) -> DataFrame:
    """The staking report driven by each wallet's supplied candidate hashes."""
    lg, reg = ledger(spark, root), registry(spark, root)
    hl = read_input(spark, root, "hash_lists")
    w = hl.select("wallet").distinct()
    cands = candidate_hashes(hl)
    tx = lg.tx.select(F.col("id").alias("tx_id"), "hash", "block_id", "block_index")
    block = lg.block.select(F.col("id").alias("block_id"), F.col("time").alias("block_time"), "epoch_no")
    c = cands.join(tx, "hash").join(block, "block_id").select(
        "wallet", "tx_id", hash_to_hex("hash").alias("txid"), "block_id", "block_index", "block_time",
        "epoch_no")
    return rp.reward_report(lg, w, reg, rp.STAKING, candidates=c)


# ---- merging into a stored report -------------------------------------

def incremental_reward_report_merge(spark: SparkSession, root: str) -> DataFrame:
    """Staking report rows newer than each wallet's saved cursor."""
    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    r = rp.reward_report(lg, w, reg, rp.STAKING, keep_keys=True)
    cur = history_cursors(spark, root)
    j = r.join(cur, "wallet", "left").where(
        F.col("cursor").isNull() | (F.col("block_id") > F.col("cursor")))
    return j.select(*rp.STAKING.columns())


def merge_report(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Merge report rows into the stored report at ``path`` by (wallet,
    txid): rows with the same key are replaced, others kept. Merging the
    same rows again changes nothing. Returns the stored report."""
    stored = read_report(spark, path, rows.schema, "parquet")
    if not rows.exceptAll(stored).isEmpty():
        kept = stored.join(rows, ["wallet", "txid"], "left_anti").select(*rows.columns)
        write_report(kept.unionByName(rows), path, "parquet")
    return read_report(spark, path, rows.schema, "parquet")
