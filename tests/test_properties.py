"""Properties on small random ledgers: flows and the coin airdrop report
equal a plain Python computation, and do not depend on the number of
shuffle partitions. The ledgers are made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlens.operators import flows, reports
from chainlens.sources.ledger import Ledger
from chainlens.sources.schemas import INPUT_SCHEMAS, LEDGER_SCHEMAS

ADDRS = ["w0", "w1", "p0", "x0", "x1"]


@st.composite
def ledgers(draw):
    n_tx = draw(st.integers(1, 12))
    outs, ins, out_keys = [], [], []
    oid = iid = 1
    for t in range(1, n_tx + 1):
        for idx in range(draw(st.integers(0, 4))):
            row = (oid, t, idx, draw(st.sampled_from(ADDRS)), False, None,
                   Decimal(draw(st.integers(1, 10**7))), None)
            outs.append(row)
            if draw(st.booleans()):
                outs.append(row)  # the same output delivered twice
            out_keys.append((t, idx))
            oid += 1
        spendable = [k for k in out_keys if k[0] < t]
        for k in draw(st.lists(st.sampled_from(spendable), unique=True, max_size=3)) if spendable else []:
            if any(i[2:4] == k for i in ins):
                continue
            ins.append((iid, t, k[0], k[1], None))
            iid += 1
        if draw(st.booleans()):
            ins.append((iid, t, 999, 0, None))  # spends an output from before the export
            iid += 1
    missing_tx = set(draw(st.lists(st.integers(1, n_tx), max_size=2)))
    tx = [(t, bytes([t]) * 32, 1 + t % 3, 0, Decimal(1), 1, None) for t in range(1, n_tx + 1) if t not in missing_tx]
    block = [(b, bytes([b]) * 32, 1, b, b, dt.datetime(2024, 1, b, 12, 0), 1) for b in (1, 2, 3)]
    return dict(block=block, tx=tx, tx_out=outs, tx_in=ins, ma_tx_out=[], ma_tx_mint=[], multi_asset=[])


def _ledger(spark, rows):
    return Ledger(**{n: spark.createDataFrame(r, LEDGER_SCHEMAS[n]) for n, r in rows.items()})


def _brute_flows(rows, wallets):
    outs = {r[0]: r for r in rows["tx_out"]}
    by_key = {(r[1], r[2]): r for r in outs.values()}
    rec, spe = defaultdict(int), defaultdict(int)
    for o in outs.values():
        if o[3] in wallets:
            rec[(o[3], o[1])] += int(o[6])
    seen = set()
    for i in rows["tx_in"]:
        o = by_key.get((i[2], i[3]))
        if o and o[3] in wallets and (i[1], o[0]) not in seen:
            seen.add((i[1], o[0]))
            spe[(o[3], i[1])] += int(o[6])
    keys = set(rec) | set(spe)
    return {k: (rec[k], spe[k]) for k in keys}


SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ledgers())
def test_flows_equal_brute_force(spark, rows):
    lg = _ledger(spark, rows)
    w = spark.createDataFrame([("w0",), ("w1",)], "wallet string")
    got = {(r.wallet, r.tx_id): (r.received, r.spent, r.net)
           for r in flows.coin_flows(flows.wallet_legs(lg, w)).collect()}
    want = _brute_flows(rows, {"w0", "w1"})
    assert {k: (int(a), int(b)) for k, (a, b, _) in got.items()} == want
    assert all(n == a - b for a, b, n in got.values())


@SETTINGS
@given(rows=ledgers())
def test_airdrop_report_is_independent_of_partitioning(spark, rows):
    lg = _ledger(spark, rows)
    w = spark.createDataFrame([("w0",), ("w1",)], "wallet string")
    reg = spark.createDataFrame([("coin_airdrop", "coin", "p0", 1)], INPUT_SCHEMAS["protocol_addresses"])
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, reports.reward_report(lg, w, reg, reports.COIN_AIRDROP).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
    tx_ok = {r[0] for r in rows["tx"]}
    flows_bf = _brute_flows(rows, {"w0", "w1"})
    paid_p0 = {o[1] for o in rows["tx_out"] if o[3] == "p0"}
    want = {(wl, t) for (wl, t), (a, b) in flows_bf.items() if a > 0 and a - b > 0 and t in tx_ok and t in paid_p0}
    assert {(r[0], bytes.fromhex(r[1])[0]) for r in results[0]} == want
