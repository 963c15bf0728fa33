"""Named jobs that learn about protocols from the ledger: addresses that behave
like registered ones, and the rhythm in which each protocol pays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions import day_of, month_text, scaled
from chainlens.operators.balances import resolve_inputs_for
from chainlens.operators.flows import coin_flows, wallet_legs
from chainlens.operators import holdings
from chainlens.operators.history import output_context
from chainlens.operators.matching import protocol_tx_matches
from chainlens.operators.sizing import materialize
from chainlens.plans.common import ledger, registry, wallets

LONGEST_PERIOD = 60


def unregistered_reward_sources(spark: SparkSession, root: str) -> DataFrame:
    """Addresses outside the registry that fund a transaction and take change
    from it while a tracked wallet gains, as protocols do when they pay."""
    lg, w, reg = ledger(spark, root), wallets(spark, root), registry(spark, root)
    gains = materialize(output_context(coin_flows(wallet_legs(lg, w)).where("net > 0"), lg).select(
        "wallet", "tx_id", "net", F.col("timestamp").alias("time")))
    txs = gains.select("tx_id").distinct()
    funded = resolve_inputs_for(lg, txs).select("tx_id", "address")
    paid = lg.tx_out.select("tx_id", "address").join(txs, "tx_id", "left_semi")
    known = w.select(F.col("wallet").alias("address")).union(reg.select("address")).distinct()
    # The semi-join keeps repeats of the left side only; one distinct ends them.
    sources = funded.join(known, "address", "left_anti").join(paid, ["tx_id", "address"], "left_semi").distinct()
    return sources.join(gains, "tx_id").groupBy("address").agg(
        F.count_distinct("tx_id").alias("txs"), F.count_distinct("wallet").alias("wallets"),
        F.count_distinct(month_text("time")).alias("months"), scaled(F.sum("net")).alias("coin"),
        F.min(day_of("time")).alias("first_date"), F.max(day_of("time")).alias("last_date"))


def best_periods(days: DataFrame, longest: int = LONGEST_PERIOD) -> DataFrame:
    """``protocol, first, period_days, phase, errors`` from the days with
    payouts (``protocol, day``, distinct): the schedule of every ``period_days``
    that explains them best. Errors are payouts on other days and due days up to
    the last payout without one.

    Only days that both are due and saw a payout are counted for each schedule;
    the rest follows from how many of either kind there are. Rows are bounded by
    the calendar, however many payouts a day has."""
    span = days.groupBy("protocol").agg(
        F.min("day").alias("first"), F.datediff(F.max("day"), F.min("day")).alias("last"), F.count("*").alias("n"))
    periods = F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("period_days")
    nth = days.join(span, "protocol").select("protocol", F.datediff("day", "first").alias("nth"), periods)
    hits = nth.groupBy("protocol", "period_days", (F.col("nth") % F.col("period_days")).alias("phase")).agg(F.count("*").alias("hits"))
    phases = F.explode(F.sequence(F.lit(0), F.col("period_days") - 1)).alias("phase")
    every = span.select("*", periods).select("*", phases).join(hits, ["protocol", "period_days", "phase"], "left")
    due = F.when(F.col("phase") <= F.col("last"), F.floor((F.col("last") - F.col("phase")) / F.col("period_days")) + 1).otherwise(0)
    errors = F.col("n") + due - 2 * F.coalesce("hits", F.lit(0))
    best = every.groupBy("protocol", "first").agg(F.min(F.struct(errors.alias("errors"), "period_days", "phase")).alias("b"))
    return best.select("protocol", "first", "b.period_days", "b.phase", "b.errors")


def payout_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every day on which a protocol was due to pay by its own rhythm, with the
    number of its payouts; 0 is a missed one."""
    lg = ledger(spark, root)
    matches = protocol_tx_matches(lg, registry(spark, root))
    counts = materialize(matches.groupBy("protocol", F.to_date("tx_date").alias("day")).agg(F.count("*").alias("txs")))
    last = lg.block.select(F.max(day_of("time"))).scalar()
    best = best_periods(counts.select("protocol", "day")).withColumn("days", F.datediff(last, "first"))
    # A phase beyond the last day would have no due day yet.
    nth = F.sequence("phase", "days", "period_days")
    due = best.where("phase <= days").select("protocol", "first", "period_days", "errors", F.explode(nth).alias("nth"))
    due = due.select("protocol", F.date_add("first", F.col("nth")).alias("due_day"), "period_days", "errors")
    found = counts.withColumnRenamed("day", "due_day")
    return due.join(found, ["protocol", "due_day"], "left").select(
        "protocol", "due_day", F.col("period_days").cast("int"), F.coalesce("txs", F.lit(0)).alias("txs"), F.col("errors").cast("long"))


def airdrop_required_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Which token policies the receivers of each protocol's payouts held
    beforehand, and how usual that is among all who gained coin otherwise."""
    lg, reg = ledger(spark, root), registry(spark, root)
    matches = materialize(protocol_tx_matches(lg, reg).select("protocol", "tx_id"))
    gained = materialize(holdings.gains(lg))
    own = reg.select("protocol", holdings.holder()).distinct()
    received = gained.join(matches, "tx_id").join(own, ["protocol", "holder"], "left_anti").select(F.col("protocol").alias("kind"), "holder", "tx_id")
    dated = lg.tx.select(F.col("id").alias("tx_id"), F.col("block_id")).join(lg.block.select(F.col("id").alias("block_id")), "block_id", "left_semi")
    # The empty kind stands for everyone else.
    usual = gained.join(dated, "tx_id", "left_semi").join(matches, "tx_id", "left_anti").select(F.lit("").alias("kind"), "holder", "tx_id")
    asked = materialize(received.withColumn("kind", F.concat(F.lit("protocol "), "kind")).union(usual))
    totals = asked.groupBy("kind").agg(F.count("*").alias("receivers"))
    found = materialize(holdings.holders(materialize(holdings.holding_changes(lg)), asked).join(totals, "kind"))
    share = F.col("holders") / F.col("receivers")
    others = found.where("kind = ''").select("policy_hex", share.alias("usual_share"))
    # Without anyone else there is no usual share; a policy nobody else held has 0.
    none = F.when(F.lit(totals.where("kind = ''").count() > 0), 0.0)
    return found.where("kind <> ''").join(others, "policy_hex", "left").select(
        F.substring("kind", len("protocol ") + 1, 1 << 30).alias("protocol"), "policy_hex", "receivers", "holders",
        share.alias("holder_share"), F.coalesce("usual_share", none).alias("usual_share"))
