"""Clusters and traces against brute force; approximate jobs against
their exact definitions."""

from collections import defaultdict

from pyspark.sql import functions as F

from chainlens.operators import graph
from chainlens.operators.flows import resolve_inputs
from chainlens.plans import report_jobs, wallet_jobs
from chainlens.plans.common import ledger, registry, wallets


def _union_find(groups):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for g in groups:
        g = list(g)
        for x in g:
            find(x)
        for x in g[1:]:
            ra, rb = find(g[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for a in parent:
        comp[find(a)].append(a)
    return {a: (min(c), len(c)) for c in comp.values() for a in c}


def test_clusters_match_union_find(spark, tables):
    lg = ledger(spark, tables["sf0.01"])
    by_tx = defaultdict(set)
    for r in resolve_inputs(lg).select("spending_tx_id", "address").collect():
        by_tx[r.spending_tx_id].add(r.address)
    want = _union_find(by_tx.values())
    got = {r.address: (r.cluster_id, r.cluster_size) for r in graph.address_clusters(spark, lg).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    n = 300
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1) if i != 150],
                                  "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(spark, nodes, edges).collect()}
    assert got["n0149"] == "n0000" and got["n0150"] == "n0000"
    assert got["n0151"] == "n0151" and got["n0299"] == "n0151"


def test_approx_top_payees_criteria(spark, tables):
    root = tables["sf0.01"]
    outs = ledger(spark, root).tx_out.select("id", "address").distinct()
    n = outs.select("id").distinct().count()
    exact = {r.address: r.c for r in outs.groupBy("address").agg(F.countDistinct("id").alias("c")).collect()}
    got = wallet_jobs.approx_top_payees(spark, root).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r.address for r in got}
    for r in got:
        assert abs(r.outputs_approx - exact[r.address]) <= 0.001 * n
        assert exact[r.address] >= twentieth - 0.002 * n
    for a, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert a in listed


def test_reward_quantiles_are_group_values_near_rank(spark, tables):
    root = tables["sf0.01"]
    vals = defaultdict(list)
    for r in report_jobs.multi_protocol_reward_report(spark, root).where("coin_amount > 0").collect():
        vals[r.protocol].append(float(r.coin_amount))
    for r in report_jobs.approx_reward_quantiles(spark, root).collect():
        v = sorted(vals[r.protocol])
        assert r.rewards == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in v
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert min(abs(k - q * len(v)) for k in ranks) <= max(0.01 * len(v), 1)


def test_wallet_cluster_membership_matches_union_find(spark, tables):
    from chainlens.plans import ledger_jobs

    root = tables["sf0.01"]
    lg, w = ledger(spark, root), wallets(spark, root)
    by_tx = defaultdict(set)
    for r in resolve_inputs(lg).select("spending_tx_id", "address").collect():
        by_tx[r.spending_tx_id].add(r.address)
    comp = _union_find(by_tx.values())
    tracked = [r.wallet for r in w.collect()]
    want_ids = {x: comp.get(x, (x, 1)) for x in tracked}
    per_cluster = defaultdict(int)
    for cid, _ in want_ids.values():
        per_cluster[cid] += 1
    got = {r.wallet: (r.cluster_id, r.cluster_size, r.tracked_wallets)
           for r in ledger_jobs.wallet_cluster_membership(spark, root).collect()}
    assert got == {x: (c, s, per_cluster[c]) for x, (c, s) in want_ids.items()}


def test_classifier_metrics_are_consistent(spark, tables):
    from chainlens.plans import ledger_jobs

    m = ledger_jobs.reward_kind_classifier_metrics(spark, tables["sf0.001"]).collect()
    by_protocol = defaultdict(lambda: [0, 0])
    for r in m:
        by_protocol[r.protocol][0] += r.rows
        by_protocol[r.protocol][1] += r.rows if r.kind == r.predicted_kind else 0
    for r in m:
        total, right = by_protocol[r.protocol]
        assert abs(r.accuracy - right / total) < 1e-9


def test_top_payees_store_no_row_for_every_address(spark, tables, monkeypatch):
    root, stored = tables["sf0.1"], []
    keep = wallet_jobs.materialize
    monkeypatch.setattr(wallet_jobs, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    got = wallet_jobs.approx_top_payees(spark, root).collect()
    counts = ledger(spark, root).tx_out.groupBy("address").agg(F.count_distinct("id").alias("n")).orderBy(F.desc("n"), "address").limit(20)
    assert [(r.address, r.outputs_approx) for r in got] == [tuple(r) for r in counts.collect()]
    assert sum(s.count() for s in stored) <= 2000
