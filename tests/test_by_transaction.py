"""The ledger stored by transaction, and what is read from it, against plain
loops over the exported tables."""

from collections import defaultdict

import pytest

from chainlens.operators.by_transaction import address_legs, token_trades, transactions
from chainlens.plans import ledger_jobs, report_jobs, value_jobs
from chainlens.plans.common import ledger


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_transaction_holds_its_inputs_and_outputs(spark, tables, folder):
    if folder not in tables:
        pytest.skip("no odd tables")
    root = tables[folder]
    lg = ledger(spark, root)
    tokens, outs, made, spent, lost, ids = defaultdict(list), {}, defaultdict(list), defaultdict(set), defaultdict(int), set()
    for r in {tuple(r) for r in lg.ma_tx_out.select("ident", "id", "quantity", "tx_out_id").collect()}:
        tokens[r[3]].append(r[:3])
    for r in {tuple(r) for r in lg.tx_out.select("id", "address", "value", "tx_id", "index").collect()}:
        outs[r[3:]] = (*r[:3], [(i, q) for i, _, q in sorted(tokens[r[0]])])
        made[r[3]].append(outs[r[3:]])
    for _, spender, tx, index in {tuple(r) for r in lg.tx_in.select("id", "tx_in_id", "tx_out_id", "tx_out_index").collect()}:
        ids.add(spender)
        if (tx, index) in outs:
            spent[spender].add((tx, index))
        else:
            lost[spender] += 1
    txs = {r.id: r for r in lg.tx.collect()}
    times = {r.id: r.time for r in lg.block.collect()}

    def plain(side):
        return [(o.output_id, o.address, o.value, [(t.ident, t.quantity) for t in o.tokens]) for o in side]

    found = ledger_jobs.ledger_by_transaction(spark, root).collect()
    assert sorted(r.tx_id for r in found) == sorted(ids | set(made) | set(txs))
    for r in found:
        tx = txs.get(r.tx_id)
        known = (tx.hash.hex(), tx.block_id, times.get(tx.block_id), tx.fee) if tx else (None,) * 4
        assert (r.txid, r.block_id, r.block_time, r.fee, r.unresolved_inputs) == (*known, lost[r.tx_id])
        assert plain(r.outputs) == sorted(made[r.tx_id])
        assert plain(r.inputs) == sorted(outs[k] for k in spent[r.tx_id])


def test_grouping_by_transaction_needs_no_shuffle(spark, tables):
    stored = ledger_jobs.ledger_by_transaction(spark, tables["sf0.001"])
    sums = address_legs(stored).groupBy("tx_id", "address").count()
    assert "Exchange" not in sums._jdf.queryExecution().executedPlan().toString()


def test_rows_are_grouped_where_they_are_stored(spark, tables):
    """Whole transactions are the largest rows; they are not dealt out again."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = transactions(ledger(spark, tables["sf0.01"])).repartition(n, "tx_id")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("ObjectHashAggregate")]


def test_trades_are_found_without_a_shuffle(spark, tables):
    stored = ledger_jobs.ledger_by_transaction(spark, tables["sf0.001"])
    assert "Exchange" not in token_trades(stored)._jdf.queryExecution().executedPlan().toString()


def test_token_rewards_take_the_latest_trade_price(spark, tables):
    root = tables["sf0.01"]
    prices = defaultdict(list)
    for r in ledger_jobs.token_trade_prices(spark, root).collect():
        prices[r.asset_id].append((r.day, r.price))
    found = value_jobs.token_reward_value(spark, root).collect()
    rewards = report_jobs.token_reward_by_asset(spark, root).where("net_amount > 0").collect()
    assert {(r.wallet, r.protocol, r.txid, r.asset_id): r.amount for r in found} == {
        (r.wallet, r.protocol, r.txid, r.asset_id): r.net_amount for r in rewards} and len(found) == len(rewards)
    for r in found:
        known = max((p for p in prices[r.asset_id] if p[0] <= r.block_time.date()), default=(None, None))[1]
        assert r.price_ada == known
        assert r.value_ada == (None if known is None else pytest.approx(float(r.amount) * known))
