"""Catalog of the named jobs, for command-line runs and tests."""

from __future__ import annotations

from chainlens.plans import (
    history_jobs,
    ledger_jobs,
    price_jobs,
    protocol_jobs,
    report_jobs,
    stream_jobs,
    value_jobs,
    wallet_jobs,
)

JOBS = {
    "resolved_inputs": wallet_jobs.resolved_inputs,
    "wallet_tx_coin_flows": wallet_jobs.wallet_tx_coin_flows,
    "wallet_tx_coin_token_flows": wallet_jobs.wallet_tx_coin_token_flows,
    "largest_token_output": wallet_jobs.largest_token_output,
    "wallet_tx_asset_flows": wallet_jobs.wallet_tx_asset_flows,
    "wallet_balances": wallet_jobs.wallet_balances,
    "wallet_unspent_outputs": wallet_jobs.wallet_unspent_outputs,
    "wallet_token_balances": wallet_jobs.wallet_token_balances,
    "wallet_fees_paid": wallet_jobs.wallet_fees_paid,
    "wallet_running_balance": wallet_jobs.wallet_running_balance,
    "wallet_token_running_balance": wallet_jobs.wallet_token_running_balance,
    "reward_coin_trace": ledger_jobs.reward_coin_trace,
    "address_common_input_clusters": ledger_jobs.address_common_input_clusters,
    "reward_kind_classifier": ledger_jobs.reward_kind_classifier,
    "reward_kind_classifier_metrics": ledger_jobs.reward_kind_classifier_metrics,
    "wallet_cluster_membership": ledger_jobs.wallet_cluster_membership,
    "protocol_payout_sources": ledger_jobs.protocol_payout_sources,
    "protocol_address_balances": ledger_jobs.protocol_address_balances,
    "stake_account_balances": ledger_jobs.stake_account_balances,
    "approx_distinct_counterparties": wallet_jobs.approx_distinct_counterparties,
    "approx_reward_quantiles": report_jobs.approx_reward_quantiles,
    "approx_top_payees": wallet_jobs.approx_top_payees,
    "extra_protocol_reports": report_jobs.extra_protocol_reports,
    "wallet_history": history_jobs.wallet_history,
    "incremental_history_sync": history_jobs.incremental_history_sync,
    "history_cursors": history_jobs.history_cursors,
    "latest_saved_tx": history_jobs.latest_saved_tx,
    "latest_history_txs": history_jobs.latest_history_txs,
    "saved_history_parse": history_jobs.saved_history_parse,
    "tracked_wallets": wallet_jobs.tracked_wallet_list,
    "history_reconciliation": history_jobs.history_reconciliation,
    "duplicate_history_rows": history_jobs.duplicate_history_rows,
    "protocol_registry": ledger_jobs.protocol_registry_clean,
    "hash_list_clean": report_jobs.hash_list_clean,
    "hash_lookup": report_jobs.hash_lookup,
    "protocol_payments": ledger_jobs.protocol_payments,
    "protocol_tx_matches": ledger_jobs.protocol_tx_matches,
    "token_outputs_with_metadata": ledger_jobs.token_outputs_with_metadata,
    "airdrop_recipients_all": ledger_jobs.airdrop_recipients_all,
    "spend_only_txs": wallet_jobs.spend_only_txs,
    "vote_activity": report_jobs.vote_activity,
    "wallet_daily_net_flow": wallet_jobs.wallet_daily_net_flow,
    "wallet_monthly_statement": report_jobs.wallet_monthly_statement,
    "monthly_reward_income": report_jobs.monthly_reward_income,
    "epoch_reward_totals": report_jobs.epoch_reward_totals,
    "wallet_reward_totals": report_jobs.wallet_reward_totals,
    "top_reward_wallets": report_jobs.top_reward_wallets,
    "reward_intervals": report_jobs.reward_intervals,
    "protocol_daily_activity": ledger_jobs.protocol_daily_activity,
    "wallet_activity_span": wallet_jobs.wallet_activity_span,
    "counterparty_summary": wallet_jobs.counterparty_summary,
    "ledger_integrity_check": ledger_jobs.ledger_integrity_check,
    "block_order_anomalies": ledger_jobs.block_order_anomalies,
    "token_reward_by_asset": report_jobs.token_reward_by_asset,
    "price_ticks_clean": price_jobs.price_ticks_clean,
    "reward_fiat_value": price_jobs.reward_fiat_value,
    "daily_reward_fiat_income": price_jobs.daily_reward_fiat_income,
    "coin_airdrop_report": report_jobs.coin_airdrop_report,
    "token_airdrop_report": report_jobs.token_airdrop_report,
    "token_airdrop_report_corrected": report_jobs.token_airdrop_report_corrected,
    "staking_rewards_report": report_jobs.staking_rewards_report,
    "staking_rewards_report_direct_assets": report_jobs.staking_rewards_report_direct_assets,
    "report_run_summary": report_jobs.report_run_summary,
    "multi_protocol_reward_report": report_jobs.multi_protocol_reward_report,
    "incremental_reward_report_merge": report_jobs.incremental_reward_report_merge,
    "staking_report_from_hash_list": report_jobs.staking_report_from_hash_list,
    "quirk_impact_audit": report_jobs.quirk_impact_audit,
    "reward_cost_basis": value_jobs.reward_cost_basis,
    "reward_disposals": value_jobs.reward_disposals,
    "portfolio_daily_value": value_jobs.portfolio_daily_value,
    "reward_value_by_pair": value_jobs.reward_value_by_pair,
    "unregistered_reward_sources": protocol_jobs.unregistered_reward_sources,
    "payout_schedule": protocol_jobs.payout_schedule,
    "airdrop_required_holdings": protocol_jobs.airdrop_required_holdings,
    "ledger_by_transaction": ledger_jobs.ledger_by_transaction,
    "token_trade_prices": ledger_jobs.token_trade_prices,
    "token_reward_value": value_jobs.token_reward_value,
    "reward_flow_shares": value_jobs.reward_flow_shares,
    "owner_tax_export": value_jobs.owner_tax_export,
    "history_stream_sync": stream_jobs.history_stream_sync,
    "protocol_match_stream": stream_jobs.protocol_match_stream,
    "hourly_protocol_payments_stream": stream_jobs.hourly_protocol_payments_stream,
    "price_stream_latest": stream_jobs.price_stream_latest,
    "wallet_balance_stream": stream_jobs.wallet_balance_stream,
}
