"""Lots, quotes at a time, payout rhythms and the jobs built on them against
plain loops. Rows are made up for the tests unless they come from the tables."""

import datetime as dt
import random
from collections import deque
from decimal import Decimal

import pytest

from chainlens.operators import holdings, lots, prices
from chainlens.operators.history import output_context
from chainlens.operators.flows import coin_flows, wallet_legs
from chainlens.plans import protocol_jobs, report_jobs, value_jobs
from chainlens.plans.common import ledger, wallets


@pytest.fixture()
def many_slices(spark):
    """Rows stay in as many slices as there are partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


def use_up(rows):
    """Lots by (wallet, transaction) and what each spend took of them, first in
    first out. ``rows`` are (wallet, transaction, net) in chain order."""
    left, taken, queues = {}, {}, {}
    for wallet, tx, net in rows:
        queue = queues.setdefault(wallet, deque())
        if net > 0:
            queue.append(tx)
            left[wallet, tx] = net
        while net < 0 and queue:
            amount = min(-net, left[wallet, queue[0]])
            taken[wallet, queue[0], tx] = amount
            left[wallet, queue[0]] -= amount
            net += amount
            if not left[wallet, queue[0]]:
                queue.popleft()
    return left, taken


def test_lots_equal_a_plain_loop(spark, many_slices):
    rng = random.Random(5)
    rows, tx = [], 0
    for wallet, n, bias in (("hot", 900, 3), ("poor", 200, -4), ("one", 1, 5), ("spender", 30, -20)):
        for _ in range(n):
            tx += 1
            rows.append((wallet, tx, rng.randint(-10, 10) + bias))
    df = spark.createDataFrame([(w, t, Decimal(v)) for w, t, v in rows], "wallet string, tx_id long, net decimal(38,0)")
    ranges = lots.lot_ranges(df.repartition(5), ["tx_id"]).cache()
    left, taken = use_up(rows)
    assert {(r.wallet, r.tx_id): r.remaining for r in lots.with_remaining(ranges).collect()} == left
    uses = lots.lot_uses(ranges).collect()
    assert {(r.wallet, r.lot, r.use): r.amount for r in uses} == taken and len(uses) == len(taken)
    assert lots.lot_ranges(df.limit(0), ["tx_id"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cost_basis_and_disposals(spark, tables, folder):
    if folder not in tables:
        pytest.skip("no odd tables")
    root = tables[folder]
    lg, w = ledger(spark, root), wallets(spark, root)
    flows = output_context(coin_flows(wallet_legs(lg, w)), lg).collect()
    flows.sort(key=lambda r: (r.block_id, r.block_index, r.tx_id))
    left, taken = use_up([(r.wallet, r.tx_hash_bin.hex(), r.net) for r in flows])
    report = report_jobs.multi_protocol_reward_report(spark, root).where("coin_amount > 0").collect()
    rewards = {(r.wallet, r.txid): r.coin_amount for r in report}
    basis = value_jobs.reward_cost_basis(spark, root).collect()
    micro = Decimal("0.000001")
    assert {(r.wallet, r.txid): (r.ada_amount, r.remaining) for r in basis} == {k: (v, left[k] * micro) for k, v in rewards.items()}
    assert len(basis) == len(rewards)
    price = {(r.wallet, r.txid): r.price_usd for r in basis}
    uses = value_jobs.reward_disposals(spark, root).collect()
    assert {(r.wallet, r.txid, r.spend_txid): r.ada_amount for r in uses} == {k: v * micro for k, v in taken.items() if k[:2] in rewards}
    for r in uses:
        known = price[r.wallet, r.txid]
        assert r.cost_usd == (None if known is None else pytest.approx(float(r.ada_amount) * known))
        assert r.gain_usd == (None if None in (r.cost_usd, r.proceeds_usd) else pytest.approx(r.proceeds_usd - r.cost_usd))


def test_latest_quote_at_each_time(spark, many_slices):
    rng, start = random.Random(2), dt.datetime(2024, 3, 1)

    def at(limit):
        return start + dt.timedelta(minutes=rng.randint(0, limit))

    quotes = [(rng.choice("AB"), at(3000), at(5), rng.choice("xyz"), rng.random()) for _ in range(400)]
    quotes = list({(q[0], q[1], q[3]): q for q in quotes}.values())
    times = [(rng.choice("ABC"), at(4000) - dt.timedelta(minutes=500)) for _ in range(300)]
    q = spark.createDataFrame(quotes, "pair string, ts timestamp_ntz, received_at timestamp_ntz, source string, price double")
    t = spark.createDataFrame(times, "pair string, time timestamp_ntz")
    got = {(r.pair, r.time): r.price for r in prices.latest_quotes(t, q).collect()}
    want = {}
    for pair, time in times:
        known = [x for x in quotes if x[0] == pair and x[1] <= time]
        best = max(known, key=lambda x: (x[1], x[2], -ord(x[3])), default=None)
        want[pair, time] = best and best[4]
    assert got == want


def test_rhythm_with_a_missed_payout(spark):
    start = dt.date(2024, 1, 3)
    days = [("weekly", start + dt.timedelta(days=7 * i)) for i in range(11) if i != 4]
    days += [("once", start), ("daily", start), ("daily", start + dt.timedelta(days=1))]
    best = protocol_jobs.best_periods(spark.createDataFrame(days, "protocol string, day date"))
    assert {r.protocol: (r.period_days, r.phase, r.errors) for r in best.collect()} == {
        "weekly": (7, 0, 1), "once": (1, 0, 0), "daily": (1, 0, 0)}


def test_sources_that_fund_and_take_change(spark, monkeypatch):
    """Two payers share transaction 2; only what returns to a payer counts."""
    import handledger as hl
    from chainlens.sources.schemas import LEDGER_SCHEMAS

    outs = [(1, 1, 0, "treasury", 9), (2, 1, 1, "partner", 9), (3, 1, 2, "shop", 9),
            (4, 2, 0, "w", 5), (5, 2, 1, "treasury", 4), (6, 2, 2, "partner", 8), (7, 3, 0, "w", 3), (8, 3, 1, "treasury", 1)]
    ins = [(1, 2, 1, 0), (2, 2, 1, 1), (3, 3, 1, 2), (4, 3, 2, 1)]
    lg = hl.build(spark)
    ledger_ = type(lg)(**{**vars(lg),
        "tx_out": spark.createDataFrame([(i, t, n, a, False, None, Decimal(v), None) for i, t, n, a, v in outs], LEDGER_SCHEMAS["tx_out"]),
        "tx_in": spark.createDataFrame([(*i, None) for i in ins], LEDGER_SCHEMAS["tx_in"])})
    monkeypatch.setattr(protocol_jobs, "ledger", lambda *_: ledger_)
    monkeypatch.setattr(protocol_jobs, "wallets", lambda *_: hl.wallets(spark, "w"))
    monkeypatch.setattr(protocol_jobs, "registry", lambda *_: hl.registry(spark))
    got = {r.address: (r.txs, r.wallets, int(r.coin * 1_000_000)) for r in protocol_jobs.unregistered_reward_sources(spark, "").collect()}
    assert got == {"treasury": (2, 1, 8), "partner": (1, 1, 5)}


def test_own_addresses_share_a_stake_address(spark):
    import handledger as hl
    from chainlens.sources.schemas import LEDGER_SCHEMAS

    outs = [("w", "s1"), ("w", None), ("change", "s1"), ("other", "s2"), ("bare", None), ("v", "s3"), ("v", "s2")]
    lg = hl.build(spark)
    lg = type(lg)(**{**vars(lg), "tx_out": spark.createDataFrame(
        [(n, n, 0, a, False, s, Decimal(1), None) for n, (a, s) in enumerate(outs)], LEDGER_SCHEMAS["tx_out"])})
    listed = spark.createDataFrame([("one", "w"), ("two", "v"), ("two", "unpaid")], "list_name string, wallet string")
    got = sorted(map(tuple, value_jobs.own_addresses(lg, listed).collect()))
    assert got == [("one", "change"), ("one", "w"), ("two", "other"), ("two", "unpaid"), ("two", "v")]


def test_own_addresses_are_found_where_outputs_are_read(spark, tables):
    """The few stake addresses of an owner go to the outputs, not the other way."""
    lg = ledger(spark, tables["sf0.1"])
    listed = spark.createDataFrame([("main", r.address) for r in lg.tx_out.select("address").distinct().limit(3).collect()], "list_name string, wallet string")
    plan = value_jobs.own_addresses(lg, listed)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(stake_address" not in plan


def test_holdings_move_no_addresses(spark, tables):
    """Addresses stand as digests of 16 bytes, policies as their own bytes."""
    lg = ledger(spark, tables["sf0.001"])
    for rows in (holdings.gains(lg), holdings.holding_changes(lg)):
        assert dict(rows.dtypes)["holder"] == "binary" and "string" not in dict(rows.dtypes).values()
        assert {len(r.holder) for r in rows.select("holder").collect()} == {16}
