"""Protocol matching: outputs that pay a registered protocol address and one
match per (protocol, transaction) with a deterministic route.

The registry is small and bounded by configuration, so Spark broadcasts it:
the hot protocol addresses then never concentrate in
one shuffle partition. The route of a transaction paying several addresses
of one protocol is the one with the lowest priority, then the smallest
address in code-point order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import hash_to_hex, tx_date_text
from chainlens.sources.ledger import Ledger


def protocol_payments(ledger: Ledger, registry: DataFrame) -> DataFrame:
    """``protocol, route, address, priority, output_id, tx_id, value`` for
    each registry entry and distinct output paying its address exactly."""
    r = registry.select("protocol", "route", "address", "priority")
    o = ledger.tx_out.select(
        F.col("id").alias("output_id"), "tx_id", F.col("address").alias("paid"), "value"
    )
    j = o.join(r, o.paid == r.address)
    return j.select(
        "protocol", "route", "address", "priority", "output_id", "tx_id", "value"
    ).distinct()


def choose_route(payments: DataFrame) -> DataFrame:
    """One row per (protocol, tx_id) with the chosen ``route, address``."""
    g = payments.groupBy("protocol", "tx_id").agg(
        F.min(F.struct("priority", "address", "route")).alias("m")
    )
    return g.select("protocol", "tx_id", F.col("m.route").alias("route"),
                    F.col("m.address").alias("address"))


def protocol_tx_matches(ledger: Ledger, registry: DataFrame) -> DataFrame:
    """Matches whose transaction and block exist, with ``txid`` and
    ``tx_date``."""
    m = choose_route(protocol_payments(ledger, registry))
    tx = ledger.tx.select(F.col("id").alias("tx_id"), "hash", "block_id")
    block = ledger.block.select(F.col("id").alias("block_id"), "time")
    j = m.join(tx, "tx_id").join(block, "block_id")
    return j.select(
        "protocol", "tx_id", hash_to_hex("hash").alias("txid"), "route", "address",
        tx_date_text("time").alias("tx_date"),
    )
