"""Graph jobs over the spend graph: address clusters (connected components)
and forward traces of outputs through spends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.flows import resolve_inputs
from chainlens.operators.sizing import materialize
from chainlens.session import ensure_rdd_checkpoint_dir
from chainlens.sources.ledger import Ledger


def common_input_edges(ledger: Ledger) -> tuple[DataFrame, DataFrame]:
    """Addresses of spent outputs (``address, node``) and star edges linking
    every input address of a transaction to one of them (``src, dst``; no pair
    lists, so a transaction with many inputs adds edges linear in its inputs).
    A node is the smallest id among the spent outputs of its address: addresses
    run to thousands of characters, which no round should shuffle."""
    ins = materialize(resolve_inputs(ledger).select(F.col("spending_tx_id").alias("tx"), "output_id", "address"))
    nodes = materialize(ins.groupBy("address").agg(F.min("output_id").alias("node")))
    spent = ins.select("tx", "address").distinct().join(nodes, "address").select("tx", "node")
    hub = spent.groupBy("tx").agg(F.min("node").alias("hub"))
    edges = spent.join(hub, "tx").where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("src"), F.col("hub").alias("dst")
    ).distinct()
    return nodes, edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = both.groupBy("src").agg(F.min("dst").alias("m")).select(
        "src", F.least(F.col("m"), F.col("src")).alias("m"))
    j = both.join(m, "src").where(F.col("dst") > F.col("src"))
    return j.select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    j = oriented.join(m, "src")
    to_min = j.select(F.col("dst").alias("src"), F.col("m").alias("dst")).where(
        F.col("src") != F.col("dst"))
    self_edge = m.select("src", F.col("m").alias("dst"))
    return to_min.unionByName(self_edge).distinct()


def connected_components(
    spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 64
) -> DataFrame:
    """``node, component``: the smallest node of each connected component.

    Alternates the large-star and small-star steps of Kiveris et al.
    (2014) until a round changes nothing; the number of rounds grows with
    the logarithm of the component sizes. Lineage is cut each round with a
    reliable checkpoint under ``spark.checkpoint.dir``."""
    ensure_rdd_checkpoint_dir(spark)
    e = edges.select("src", "dst")
    prev = None
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        sig = e.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h"),
        ).first()
        cur = (sig["n"], sig["h"])
        if cur == prev:
            break
        prev = cur
    else:
        raise RuntimeError("connected components did not converge")
    label = e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("dst")))
    label = label.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(label, nodes.node == label.src, "left").select(
        "node", F.coalesce(F.least("component", "node"), F.col("node")).alias("component")
    )


def address_clusters(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """``address, cluster_id, cluster_size``; a cluster is named by its smallest
    address."""
    nodes, edges = common_input_edges(ledger)
    cc = connected_components(spark, nodes.select("node"), edges).join(nodes, "node").select("address", "component")
    clusters = cc.groupBy("component").agg(
        F.min("address").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return cc.join(clusters, "component").select("address", "cluster_id", F.col("cluster_size").cast("long"))


def trace_forward(spark: SparkSession, ledger: Ledger, seeds: DataFrame, hops: int = 3) -> DataFrame:
    """``seed_output_id, output_id, hop, address, value``: outputs reached
    from each seed output by following spends, up to ``hops`` hops, each at
    the smallest hop it is reached. The seeds and each hop's frontier are
    checkpointed under ``spark.checkpoint.dir``, so later hops neither
    recompute earlier ones nor carry their lineage. Repeated deliveries are
    removed from the rows reached, never from the whole tables."""
    ensure_rdd_checkpoint_dir(spark)
    seeds = seeds.select("seed_output_id").distinct().checkpoint()
    outs = ledger.tx_out.select(
        F.col("id").alias("output_id"), "tx_id", "index", "address", "value"
    )
    spends = ledger.tx_in.select(
        F.col("tx_in_id").alias("spender"), F.col("tx_out_id").alias("s_tx"),
        F.col("tx_out_index").alias("s_idx"),
    )
    frontier = seeds.select("seed_output_id", F.col("seed_output_id").alias("output_id")).join(
        outs, "output_id"
    ).select("seed_output_id", "output_id", "tx_id", "index").distinct()
    reached = frontier.select("seed_output_id", "output_id", F.lit(0).alias("hop"))
    for h in range(1, hops + 1):
        nxt_tx = frontier.join(
            spends, (frontier.tx_id == spends.s_tx) & (frontier.index == spends.s_idx)
        ).select("seed_output_id", F.col("spender").alias("tx_id")).distinct()
        nxt = nxt_tx.join(outs, "tx_id").select("seed_output_id", "output_id", "tx_id", "index")
        nxt = nxt.join(reached, ["seed_output_id", "output_id"], "left_anti").distinct().checkpoint()
        reached = reached.unionByName(nxt.select("seed_output_id", "output_id", F.lit(h).alias("hop")))
        frontier = nxt
    best = reached.groupBy("seed_output_id", "output_id").agg(F.min("hop").alias("hop"))
    return best.join(outs.select("output_id", "address", "value"), "output_id").select(
        "seed_output_id", "output_id", F.col("hop").cast("int"), "address", "value"
    ).distinct()
