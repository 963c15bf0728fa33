"""Reference and repetition checks over the ledger tables, with rows that
fail a reference check available for a quarantine table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.sources.ledger import Ledger

_TABLES = ("block", "tx", "tx_out", "tx_in", "ma_tx_out", "ma_tx_mint", "multi_asset")


def _distinct_ids(df: DataFrame) -> DataFrame:
    return df.select("id").distinct()


def _row(table: str, check: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"),
        F.col("n").cast("long").alias("count"),
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def failing_rows(ledger: Ledger) -> dict[str, dict[str, DataFrame]]:
    """Per table and check, the rows failing a reference check, repeated
    deliveries included."""
    tx_ids = ledger.tx.select(F.col("id").alias("ref"))
    out_keys = ledger.tx_out.select(
        F.col("tx_id").alias("k_tx"), F.col("index").alias("k_idx")
    )
    asset_ids = ledger.multi_asset.select(F.col("id").alias("ref"))
    out_ids = ledger.tx_out.select(F.col("id").alias("ref"))
    block_ids = ledger.block.select(F.col("id").alias("ref"))

    def anti(df, col, ref):
        return df.join(ref, df[col] == ref.ref, "left_anti")

    tx_in, tx_out, ma = ledger.tx_in, ledger.tx_out, ledger.ma_tx_out
    unresolved = tx_in.join(
        out_keys, (tx_in.tx_out_id == out_keys.k_tx) & (tx_in.tx_out_index == out_keys.k_idx),
        "left_anti",
    )
    spend_counts = tx_in.groupBy("tx_out_id", "tx_out_index").agg(
        F.countDistinct("id").alias("spenders")
    ).where("spenders >= 2")
    double_spent = tx_out.join(
        spend_counts,
        (tx_out.tx_id == spend_counts.tx_out_id) & (tx_out.index == spend_counts.tx_out_index),
        "left_semi",
    )
    return {
        "tx": {"missing_block": anti(ledger.tx, "block_id", block_ids)},
        "tx_out": {"missing_tx": anti(tx_out, "tx_id", tx_ids), "double_spent": double_spent},
        "tx_in": {"missing_tx": anti(tx_in, "tx_in_id", tx_ids), "unresolved_input": unresolved},
        "ma_tx_out": {
            "missing_output": anti(ma, "tx_out_id", out_ids),
            "missing_asset": anti(ma, "ident", asset_ids),
        },
        "ma_tx_mint": {
            "missing_tx": anti(ledger.ma_tx_mint, "tx_id", tx_ids),
            "missing_asset": anti(ledger.ma_tx_mint, "ident", asset_ids),
        },
    }


def integrity_counts(ledger: Ledger) -> DataFrame:
    """``table_name, check, count`` for every table and check, zeros
    included. Counts are numbers of distinct ids."""
    parts = []
    for t in _TABLES:
        # One aggregation per table gives both the distinct and the repeated ids.
        per_id = getattr(ledger, t).groupBy("id").agg(F.count(F.lit(1)).alias("c"))
        both = per_id.agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("c") >= 2, 1)).alias("repeated_ids"))
        parts.append(both.select(
            F.lit(t).alias("table_name"),
            F.explode(F.array(
                F.struct(F.lit("rows").alias("check"), F.col("rows").cast("long").alias("count")),
                F.struct(F.lit("repeated_ids").alias("check"), F.col("repeated_ids").cast("long").alias("count")),
            )).alias("r"),
        ).select("table_name", "r.check", "r.count"))
    for t, checks in failing_rows(ledger).items():
        for check, rows in checks.items():
            parts.append(_row(t, check, _count(_distinct_ids(rows))))
    return reduce(DataFrame.unionByName, parts)


def write_quarantine(ledger: Ledger, root: str) -> list[str]:
    """Write rows failing a reference check as a report at ``root/<table>``,
    one per ledger table, with a ``check`` column. Returns the folders."""
    from chainlens.sources.outputs import write_report

    written = []
    for table, checks in failing_rows(ledger).items():
        frames = [rows.dropDuplicates(["id"]).withColumn("check", F.lit(check)) for check, rows in checks.items()]
        df = reduce(lambda a, b: a.unionByName(b), frames)
        written.append(write_report(df, f"{root.rstrip('/')}/{table}", "parquet"))
    return written
