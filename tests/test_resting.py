"""Where rewarded coin rests, against one walk over the ledger from its last
transaction back. Random ledgers are made up for the test."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

import handledger as hl
from chainlens.operators import resting
from chainlens.plans import report_jobs, value_jobs
from chainlens.plans.common import ledger, registry, wallets
from chainlens.sources.schemas import LEDGER_SCHEMAS

TRACKED, PROTOCOL, OTHER, FEES = range(4)


def walk(outs, ins, fees, tracked, protocols):
    """A function of (wallet, transaction) that returns its four shares.
    ``outs`` are (transaction, index, address, value), ``ins`` (spender,
    transaction, index)."""
    spender = {}
    for by, tx, index in ins:
        if by > tx:
            spender[tx, index] = min(by, spender.get((tx, index), by))
    created = defaultdict(list)
    for tx, index, address, value in set(outs):
        created[tx].append((index, address, value))
    ends = {}

    def divide(tx, paid, fee):
        total = sum(v for _, _, v in paid) + fee
        shares = [0.0] * 4
        shares[FEES] = fee / total if total else 1.0
        for index, address, value in paid:
            by = spender.get((tx, index))
            place = TRACKED if address in tracked else PROTOCOL if address in protocols else OTHER
            for p, part in enumerate(ends.get(by, (0, 0, 0, 1)) if by else [float(p == place) for p in range(4)]):
                shares[p] += part * value / total if total else 0
        return shares

    for tx in sorted(created.keys() | fees.keys(), reverse=True):
        ends[tx] = divide(tx, created[tx], fees.get(tx, 0))
    return lambda wallet, tx: divide(tx, [o for o in created[tx] if o[1] == wallet], 0)


def shares_of(row):
    return [row.tracked_share, row.protocol_share, row.other_share, row.fee_share]


@pytest.mark.parametrize("least, growth", [(1e-9, 2), (0.01, 1), (0.0, 8)])
def test_random_ledger(spark, least, growth):
    """Long chains, transactions that share later ones, spends of spent outputs,
    spends by transactions without outputs, repeated rows. Parts of a hundredth
    may not be set aside: the second case has to start again."""
    rng, outs, ins, fees = random.Random(7), [], [], {}
    for tx in range(1, 151):
        if tx % 10:
            outs += [(tx, i, rng.choice(["w", "v", "p", "x", "y"]), rng.randint(1, 1000)) for i in range(rng.randint(1, 4))]
        if tx % 7:
            fees[tx] = rng.randint(0, 20)
        earlier = [o for o in outs if o[0] > tx - 12]
        ins += [(tx, o[0], o[1]) for o in rng.sample(earlier, min(len(earlier), rng.randint(1, 3)))]
    base = hl.build(spark)
    lg = type(base)(**{**vars(base),
        "tx": spark.createDataFrame([(t, b"", 1, 0, Decimal(f), 1, None) for t, f in fees.items()], LEDGER_SCHEMAS["tx"]),
        "tx_out": spark.createDataFrame([(t * 10 + i, t, i, a, False, None, Decimal(v), None) for t, i, a, v in outs + outs[:20]], LEDGER_SCHEMAS["tx_out"]),
        "tx_in": spark.createDataFrame([(n, *i, None) for n, i in enumerate(ins + ins[:20])], LEDGER_SCHEMAS["tx_in"])})
    addresses = [spark.createDataFrame([(a,) for a in names], "address string") for names in ("wv", "pw")]
    ends = resting.output_ends(lg, *addresses).cache()
    starts = spark.createDataFrame(sorted({(a, t) for t, _, a, _ in outs if a in "wv"}), "wallet string, tx_id long")
    want = walk(outs, ins, fees, {"w", "v"}, {"p"})
    got = resting.resting_shares(lg, ends, starts, least, growth).collect()
    assert len(got) == starts.count()
    for r in got:
        assert shares_of(r) == pytest.approx(want(r.wallet, r.tx_id), abs=1e-6)
    assert resting.resting_shares(lg, ends, starts.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rewards_of_the_tables(spark, tables, folder):
    if folder not in tables:
        pytest.skip("no odd tables")
    root = tables[folder]
    lg = ledger(spark, root)
    outs = [(*r[:3], int(r.value)) for r in lg.tx_out.select("tx_id", "index", "address", "value").collect()]
    ins = [tuple(r) for r in lg.tx_in.select("tx_in_id", "tx_out_id", "tx_out_index").collect()]
    txs = lg.tx.select("id", "hash", "fee").collect()
    want = walk(outs, ins, {r.id: int(r.fee) for r in txs}, {r.wallet for r in wallets(spark, root).collect()},
                {r.address for r in registry(spark, root).collect()})
    ids = {r.hash.hex(): r.id for r in txs}
    report = report_jobs.multi_protocol_reward_report(spark, root).where("coin_amount > 0").collect()
    got = value_jobs.reward_flow_shares(spark, root).collect()
    assert {(r.wallet, r.txid, r.ada_amount) for r in got} == {(r.wallet, r.txid, r.coin_amount) for r in report}
    assert len({(r.wallet, r.txid) for r in got}) == len(got)
    for r in got:
        assert shares_of(r) == pytest.approx(want(r.wallet, ids[r.txid]), abs=1e-6)
        assert sum(shares_of(r)) == pytest.approx(1)


def test_only_tracked_addresses_are_kept(spark, tables):
    """Other addresses are most of an output's size and are not needed."""
    lg = ledger(spark, tables["sf0.001"])
    tracked = lg.tx_out.select("address").distinct().limit(2)
    ends = resting.output_ends(lg, spark.createDataFrame(tracked.collect(), tracked.schema), tracked.limit(0))
    assert ends.where("address IS NOT NULL").select("address").distinct().count() == 2
    assert ends.count() == lg.tx_out.select("id").distinct().count()
