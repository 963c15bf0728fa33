"""chainlens: wallet and protocol analytics over a UTXO ledger, on Spark.

The package reads ledger tables (blocks, transactions, outputs, inputs and
token rows) and builds wallet histories, coin and token flows, balances and
protocol reward reports for whole tables of wallets at once, using
DataFrame operations that Spark plans and distributes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
