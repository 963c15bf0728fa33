"""A twelve-transaction ledger built by hand, covering repeated history
rows, spends without change, several assets on one output, tokens without
a mint row, both staking routes in one transaction, a zero net and a
single base unit. Addresses and hashes are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from chainlens.sources.ledger import Ledger
from chainlens.sources.schemas import INPUT_SCHEMAS, LEDGER_SCHEMAS

W0, W1 = "addr_w0", "addr_w1"
P = {i: f"addr_p{i}" for i in range(5)}
M = 1_000_000

BLOCKS = {
    1: dt.datetime(2024, 1, 15, 9, 5, 59),
    2: dt.datetime(2024, 2, 15, 23, 59, 30),
    3: dt.datetime(2024, 3, 10, 2, 30, 0),
    4: dt.datetime(2024, 12, 30, 0, 0, 0),
}
# tx: (block, spends [(tx, index)], outputs [(address, value)])
TXS = {
    1: (1, [], [(W0, 5_000_000), (P[0], M)]),
    2: (1, [], [(W0, 1_000_000), (W0, 2_500_000), (P[0], M)]),
    3: (2, [(1, 0)], [(W0, 4_800_000), (P[0], M), (P[1], M)]),
    4: (2, [], [(W0, 1_500_000), (P[1], M)]),
    5: (3, [(4, 0)], [(W0, 1_500_000), (P[2], M)]),
    6: (3, [(3, 0)], [(W0, 4_600_000), (P[3], M)]),
    7: (3, [(2, 0)], [(W0, 1_000_000), (P[4], M)]),
    8: (4, [], [(W0, 2_000_000), (P[3], M), (P[2], M)]),
    9: (4, [(2, 1)], [(P[0], 2_300_000)]),
    10: (4, [], [(W1, 1_000_000), (P[0], M)]),
    11: (4, [], [(W0, 1), (P[0], M)]),
    12: (4, [(1, 1)], [(W0, 800_000)]),
}
MA_TX_OUT = [(400, 1, 7_000_000), (400, 2, 3_000_000), (500, 1, 9_000_000), (500, 2, 3_000_000),
             (500, 3, 50_000_000)]
MA_TX_MINT = [(1, 2), (2, 1)]

REGISTRY = [
    ("coin_airdrop", "coin", P[0], 1),
    ("token_airdrop", "coin", P[1], 1),
    ("staking", "token", P[2], 0),
    ("staking", "coin", P[3], 1),
    ("staking", "coin", P[4], 1),
]


def tx_hash(tx_id: int) -> bytes:
    return bytes([tx_id]) * 32


def build(spark: SparkSession) -> Ledger:
    block = [(b, bytes([b]) * 32, 1, b, b, t, 1) for b, t in BLOCKS.items()]
    tx, outs, ins = [], [], []
    in_id = 1
    for t, (b, spends, paid) in TXS.items():
        tx.append((t, tx_hash(t), b, t, Decimal(170_000), 300, None))
        for idx, (addr, value) in enumerate(paid):
            outs.append((t * 100 + idx, t, idx, addr, False, None, Decimal(value), None))
        for s_tx, s_idx in spends:
            ins.append((in_id, t, s_tx, s_idx, None))
            in_id += 1
    ma = [(i + 1, ident, Decimal(q), out) for i, (out, ident, q) in enumerate(MA_TX_OUT)]
    mint = [(mid, ident, Decimal(1), 1) for mid, ident in MA_TX_MINT]
    assets = [(a, f"policy_{a}".encode(), f"asset_{a}".encode(), f"fp{a}") for a in (1, 2, 3)]
    rows = dict(block=block, tx=tx, tx_out=outs, tx_in=ins, ma_tx_out=ma, ma_tx_mint=mint,
                multi_asset=assets)
    return Ledger(**{n: spark.createDataFrame(r, LEDGER_SCHEMAS[n]) for n, r in rows.items()})


def wallets(spark: SparkSession, *names: str):
    return spark.createDataFrame([(n,) for n in (names or (W0,))], "wallet string")


def registry(spark: SparkSession):
    return spark.createDataFrame(REGISTRY, INPUT_SCHEMAS["protocol_addresses"])
