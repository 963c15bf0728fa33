"""Golden results on the hand-built ledger."""

from decimal import Decimal

import handledger as hl
from chainlens.operators import flows, history, reports


def _d(x):
    return Decimal(x).quantize(Decimal("0.000001"))


def _by_tx(rows, key="txid"):
    return {bytes.fromhex(r[key])[0]: r for r in rows}


def test_history_lists_every_receipt_output(spark):
    lg = hl.build(spark)
    h = history.wallet_history(lg, hl.wallets(spark)).collect()
    txs = sorted(bytes.fromhex(r.tx_hash)[0] for r in h)
    assert txs == [1, 2, 2, 3, 4, 5, 6, 7, 8, 11, 12]


def test_cursor_and_later_rows(spark):
    lg = hl.build(spark)
    w = hl.wallets(spark)
    cur = spark.createDataFrame([(hl.W0, 2)], "wallet string, cursor long")
    later = history.wallet_history(lg, w, cur).collect()
    assert len(later) == 6
    assert all(r.block_id > 2 for r in later)


def test_coin_airdrop_report(spark):
    lg = hl.build(spark)
    rows = _by_tx(reports.reward_report(lg, hl.wallets(spark), hl.registry(spark),
                                        reports.COIN_AIRDROP).collect())
    assert set(rows) == {1, 2, 11}
    assert rows[11].ada_amount == _d("0.000001") and rows[11].tx_time == "00:00"
    assert rows[1].ada_amount == _d(5) and rows[1].tx_date == "2024-01-15" and rows[1].tx_time == "09:05"
    assert rows[2].ada_amount == _d("3.5")


def test_token_airdrop_counts_coin_per_token_row(spark):
    lg = hl.build(spark)
    rows = _by_tx(reports.reward_report(lg, hl.wallets(spark), hl.registry(spark),
                                        reports.TOKEN_AIRDROP).collect())
    assert set(rows) == {3, 4}
    assert rows[3].ada_amount == _d("-0.2") and rows[3].tx_type == "Governance vote"
    assert rows[4].ada_amount == _d(3) and rows[4].na_amount == _d(10)
    assert rows[4].tx_type == "Bible NFT holder airdrop"


def test_token_airdrop_corrected_counts_each_output_once(spark):
    lg = hl.build(spark)
    rows = _by_tx(reports.reward_report(lg, hl.wallets(spark), hl.registry(spark),
                                        reports.TOKEN_AIRDROP_CORRECTED).collect())
    assert rows[4].ada_amount == _d("1.5")


def test_staking_report_via_mint_rows(spark):
    lg = hl.build(spark)
    rows = _by_tx(reports.reward_report(lg, hl.wallets(spark), hl.registry(spark),
                                        reports.STAKING).collect())
    assert set(rows) == {5, 6, 7, 8}
    assert (rows[8].ada_amount, rows[8].indy_amount, rows[8].tx_type) == (_d(0), _d(0), "INDY rewards withdraw")
    assert (rows[5].indy_amount, rows[5].tx_date) == (_d(9), "2024-03-10")
    assert (rows[6].ada_amount, rows[6].tx_type) == (_d("-0.2"), "Governance vote")
    assert (rows[7].ada_amount, rows[7].tx_type) == (_d(0), "ADA Rewards withdraw")


def test_staking_report_direct_assets(spark):
    lg = hl.build(spark)
    rows = _by_tx(reports.reward_report(lg, hl.wallets(spark), hl.registry(spark),
                                        reports.STAKING_DIRECT_ASSETS).collect())
    assert rows[5].indy_amount == _d(50)


def test_net_equals_received_minus_spent_and_spend_only_tx(spark):
    lg = hl.build(spark)
    f = {r.tx_id: r for r in flows.coin_flows_scaled(flows.wallet_legs(lg, hl.wallets(spark))).collect()}
    assert all(r.net == r.received - r.spent for r in f.values())
    assert f[9].received == 0 and f[9].spent == _d("2.5")


def test_many_wallets_equal_union_of_single_wallets(spark):
    lg = hl.build(spark)
    both = history.wallet_history(lg, hl.wallets(spark, hl.W0, hl.W1)).collect()
    one = history.wallet_history(lg, hl.wallets(spark, hl.W0)).collect()
    two = history.wallet_history(lg, hl.wallets(spark, hl.W1)).collect()
    assert sorted(map(tuple, both)) == sorted(map(tuple, one + two))


def test_latest_tx_tie_goes_to_smallest_hash(spark):
    lg = hl.build(spark)
    h = history.wallet_history(lg, hl.wallets(spark))
    top = history.newest_rows(h, 5).where("rank = 1").collect()[0]
    assert bytes.fromhex(top.tx_hash)[0] == 8
    assert top.remaining == 11 - 5


def test_coin_token_flows_agree_with_coin_flows(spark, tables):
    from chainlens.plans import wallet_jobs

    root = tables["sf0.01"]
    a = {(r.wallet, r.tx_id): r.net for r in wallet_jobs.wallet_tx_coin_flows(spark, root).collect()}
    b = {(r.wallet, r.tx_id): r.net_coin for r in wallet_jobs.wallet_tx_coin_token_flows(spark, root).collect()}
    assert a == b
