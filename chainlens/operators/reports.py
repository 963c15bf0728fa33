"""Protocol reward reports.

Every report follows the same plan: candidates (wallet, transaction) ->
join the protocol's matches on the transaction -> measure the wallet's coin
and token flows for just those pairs -> label and lay out. A
``ProtocolSpec`` holds what differs between protocols, so adding a protocol
means adding a spec value, not a new job.

Measuring only matched pairs matters at scale: inputs are semi-joined to the
matched transactions before they meet the wallet outputs, so most of the
input table never reaches the join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import minute_text, scaled, tx_date_text, zero_if_null
from chainlens.operators.flows import (
    output_slice,
    coin_flows,
    coin_token_flows,
    largest_token_output,
    wallet_legs,
    wallet_outputs,
)
from chainlens.operators.history import candidate_txs
from chainlens.operators.matching import choose_route, protocol_payments
from chainlens.sources.ledger import Ledger

VOTE_LABEL = "Governance vote"


@dataclass(frozen=True)
class ProtocolSpec:
    """How one protocol's report is measured, filtered, labelled and laid out.

    token_measure: None, ``"pooled"`` (net tokens, all assets) or
    ``"largest"`` (largest single token quantity received).
    token_assets: for ``"largest"``, which token rows count: ``"any"``,
    ``"multi_asset"`` (ident is an asset id) or ``"mint"`` (ident equals a
    mint row id).
    token_only_routes: routes that report the token measure with coin 0.
    coin_per_token_row: count each output's coin once per token row it holds.
    positive_only: keep rows with net coin above zero.
    with_time: add ``tx_time`` (HH:mm).
    route_labels: a fixed label per route; other routes are labelled by the
    sign of the coin amount (``vote_label`` below zero, else
    ``reward_label``). No label column when ``reward_label`` is None.
    """

    protocol: str
    token_column: str | None = None
    token_measure: str | None = None
    token_assets: str = "any"
    token_only_routes: tuple[str, ...] = ()
    coin_per_token_row: bool = False
    positive_only: bool = False
    with_time: bool = False
    reward_label: str | None = None
    vote_label: str = VOTE_LABEL
    route_labels: dict[str, str] = field(default_factory=dict)
    coin_column: str = "ada_amount"

    def columns(self) -> list[str]:
        cols = ["wallet", "txid", "tx_date"]
        if self.with_time:
            cols.append("tx_time")
        cols.append(self.coin_column)
        if self.token_column:
            cols.append(self.token_column)
        if self.reward_label is not None:
            cols.append("tx_type")
        return cols


# The three report presets. Labels are the report's fixed category texts.
COIN_AIRDROP = ProtocolSpec("coin_airdrop", positive_only=True, with_time=True)
TOKEN_AIRDROP = ProtocolSpec(
    "token_airdrop", token_column="na_amount", token_measure="pooled",
    coin_per_token_row=True, reward_label="Bible NFT holder airdrop",
)
TOKEN_AIRDROP_CORRECTED = ProtocolSpec(
    "token_airdrop", token_column="na_amount", token_measure="pooled",
    coin_per_token_row=False, reward_label="Bible NFT holder airdrop",
)
STAKING = ProtocolSpec(
    "staking", token_column="indy_amount", token_measure="largest", token_assets="mint",
    token_only_routes=("token",), reward_label="ADA Rewards withdraw",
    route_labels={"token": "INDY rewards withdraw"},
)
STAKING_DIRECT_ASSETS = ProtocolSpec(
    "staking", token_column="indy_amount", token_measure="largest", token_assets="multi_asset",
    token_only_routes=("token",), reward_label="ADA Rewards withdraw",
    route_labels={"token": "INDY rewards withdraw"},
)


def report_slice(ledger: Ledger, wallets: DataFrame, registry: DataFrame, protocols) -> Ledger:
    """The ledger with outputs cut to those paying a tracked wallet or an
    address of the chosen protocols; a report reads nothing else of the
    output table."""
    reg = registry if protocols is None else registry.where(F.col("protocol").isin(list(protocols)))
    addresses = wallets.select(F.col("wallet").alias("address")).unionByName(reg.select("address"))
    return output_slice(ledger, addresses)


def protocol_matches(ledger: Ledger, registry: DataFrame, protocols=None) -> DataFrame:
    """``protocol, tx_id, route, address`` for the chosen protocols."""
    reg = registry if protocols is None else registry.where(F.col("protocol").isin(list(protocols)))
    return choose_route(protocol_payments(ledger, reg))


def matched_candidates(
    ledger: Ledger, wallets: DataFrame, registry: DataFrame, protocols=None,
    outs: DataFrame | None = None, candidates: DataFrame | None = None,
) -> DataFrame:
    """Candidate (wallet, transaction) pairs joined with the protocols'
    matches: ``wallet, protocol, tx_id, route, txid, block_id, block_index,
    block_time, epoch_no``. Candidates default to the wallets' history."""
    cands = candidates if candidates is not None else candidate_txs(ledger, wallets, outs)
    m = protocol_matches(ledger, registry, protocols).select("protocol", "tx_id", "route")
    return cands.join(m, "tx_id")


def _asset_filter(ledger: Ledger, which: str) -> DataFrame | None:
    if which == "any":
        return None
    if which == "multi_asset":
        return ledger.multi_asset.select(F.col("id").alias("asset_id"))
    if which == "mint":
        return ledger.ma_tx_mint.select(F.col("id").alias("asset_id"))
    raise ValueError(f"unknown token_assets {which!r}")


def measure(
    ledger: Ledger, rows: DataFrame, wallets: DataFrame, spec: ProtocolSpec,
    outs: DataFrame | None = None,
) -> DataFrame:
    """``rows`` with ``net_coin`` and ``token`` (base units) for each
    (wallet, tx_id)."""
    outs = outs if outs is not None else wallet_outputs(ledger, wallets)
    pairs = rows.select("wallet", "tx_id").distinct()
    legs = wallet_legs(ledger, wallets, pairs=pairs, outs=outs)
    if spec.token_measure == "pooled" or spec.coin_per_token_row:
        m = coin_token_flows(ledger, legs, spec.coin_per_token_row).select(
            "wallet", "tx_id", "net_coin", F.col("net_tokens").alias("token")
        )
    else:
        m = coin_flows(legs).select("wallet", "tx_id", F.col("net").alias("net_coin"))
    if spec.token_measure == "largest":
        big = largest_token_output(
            ledger, legs, _asset_filter(ledger, spec.token_assets), pairs_with_zero=False
        ).select("wallet", "tx_id", F.col("amount").alias("token"))
        m = m.join(big, ["wallet", "tx_id"], "left")
    elif spec.token_measure is None:
        m = m.withColumn("token", F.lit(0).cast("decimal(38,0)"))
    out = rows.join(m, ["wallet", "tx_id"], "left")
    return out.withColumn("net_coin", zero_if_null("net_coin")).withColumn(
        "token", zero_if_null("token")
    )


def reward_report(
    ledger: Ledger, wallets: DataFrame, registry: DataFrame, spec: ProtocolSpec,
    candidates: DataFrame | None = None, keep_keys: bool = False,
    outs: DataFrame | None = None,
) -> DataFrame:
    """The report of one protocol, laid out by ``spec``. With ``keep_keys``
    the columns ``tx_id, block_id, route, epoch_no`` are kept as well.
    ``outs`` passes wallet outputs already computed for these wallets."""
    if outs is None:
        ledger = report_slice(ledger, wallets, registry, [spec.protocol])
        outs = wallet_outputs(ledger, wallets, deduplicated=True)
    rows = matched_candidates(
        ledger, wallets, registry, [spec.protocol], outs=outs, candidates=candidates
    )
    m = measure(ledger, rows, wallets, spec, outs=outs)
    token_only = F.col("route").isin(list(spec.token_only_routes)) if spec.token_only_routes else F.lit(False)
    coin = F.when(token_only, F.lit(0).cast("decimal(30,6)")).otherwise(scaled("net_coin"))
    m = m.withColumn(spec.coin_column, coin)
    if spec.token_column:
        if spec.token_only_routes:
            tok = F.when(token_only, scaled("token")).otherwise(F.lit(0).cast("decimal(30,6)"))
        else:
            tok = scaled("token")
        m = m.withColumn(spec.token_column, tok)
    if spec.positive_only:
        m = m.where(F.col(spec.coin_column) > 0)
    if spec.reward_label is not None:
        label = F.when(F.col(spec.coin_column) < 0, F.lit(spec.vote_label)).otherwise(
            F.lit(spec.reward_label)
        )
        for route, text in spec.route_labels.items():
            label = F.when(F.col("route") == route, F.lit(text)).otherwise(label)
        m = m.withColumn("tx_type", label)
    m = m.withColumn("tx_date", tx_date_text("block_time"))
    if spec.with_time:
        m = m.withColumn("tx_time", minute_text("block_time"))
    cols = spec.columns()
    if keep_keys:
        cols = cols + ["tx_id", "block_id", "route", "epoch_no", "block_time"]
    return m.select(*cols)


def multi_protocol_report(
    ledger: Ledger, wallets: DataFrame, registry: DataFrame, protocols=None,
    outs: DataFrame | None = None,
) -> DataFrame:
    """Every matched candidate of every protocol: ``wallet, protocol, route,
    txid, tx_date, coin_amount, token_amount`` (net coin and pooled net
    tokens, each output once), plus ``tx_id, block_time`` for callers."""
    if outs is None:
        ledger = report_slice(ledger, wallets, registry, protocols)
        outs = wallet_outputs(ledger, wallets, deduplicated=True)
    rows = matched_candidates(ledger, wallets, registry, protocols, outs=outs)
    spec = ProtocolSpec("*", token_measure="pooled")
    m = measure(ledger, rows, wallets, spec, outs=outs)
    return m.select(
        "wallet", "protocol", "route", "txid", tx_date_text("block_time").alias("tx_date"),
        scaled("net_coin").alias("coin_amount"), scaled("token").alias("token_amount"),
        "tx_id", "block_id", "block_time",
    )
