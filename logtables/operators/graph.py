"""Graph jobs as iterated DataFrame joins: connected components and PageRank.

Both iterate joins and aggregations over edge tables and cut the growing
lineage every few rounds with ``DataFrame.checkpoint`` (to the shared
checkpoint folder), so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logtables.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bipartite_components(links: DataFrame, left: str, right: str, max_rounds: int = 200) -> DataFrame:
    """Label every ``left`` value with the least ``left`` value reachable through shared ``right`` values.

    ``links`` holds (left, right) pairs. Each round passes labels as minimums
    left -> right -> left, then lets every node jump to its label's label
    (pointer jumping), so even a long chain settles in a number of rounds
    logarithmic in its length. Labels only ever decrease and always name a
    node of the same component. Returns (left, component).
    """
    edges = _cut(links.select(left, right).distinct())
    labels = edges.select(left).distinct().withColumn("component", F.col(left))
    for _ in range(max_rounds):
        right_label = edges.join(labels, left).groupBy(right).agg(F.min("component").alias("_rl"))
        new = edges.join(right_label, right).groupBy(left).agg(F.min("_rl").alias("_nl"))
        stepped = labels.join(new, left, "left").select(
            left, F.least("component", F.coalesce("_nl", "component")).alias("component")
        )
        parent = stepped.select(F.col(left).alias("_p"), F.col("component").alias("_pc"))
        jumped = stepped.join(parent, stepped["component"] == parent["_p"], "left").select(
            left,
            F.least("component", F.coalesce("_pc", "component")).alias("component"),
        )
        compared = _cut(
            jumped.join(labels.select(left, F.col("component").alias("_old")), left).withColumn(
                "_changed", F.col("component") != F.col("_old")
            )
        )
        changed = compared.where("_changed").limit(1).count()
        labels = compared.select(left, "component")
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_rounds: int = 300,
    cut_every: int = 5,
) -> DataFrame:
    """PageRank over weighted edges (src, dst, weight) and a node list (node).

    Each node passes its rank along its out-edges in proportion to their
    weight; the rank of nodes without out-edges and the teleport share are
    spread evenly over all nodes. Iterates until the summed absolute change
    falls below ``tol``. Ranks are cached between rounds and checkpointed
    every ``cut_every`` rounds, which keeps the plan short. Only two numbers per round (the change and the rank
    held by nodes without out-edges) come back to the driver, observed on the
    same pass that writes the checkpoint. Returns
    (node, score, out_edges) with scores summing to 1.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = _cut(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("out_edges"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("_w"), F.count(F.lit(1)).alias("out_edges"))
    # Links and ranks share one hash partitioning on the node, kept through the
    # checkpoints, and are joined as co-partitioned hash joins, so a round
    # shuffles only the flow aggregated per target.
    links = edges.join(out.select("src", "_w"), "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    links = _cut(links.repartition(parts, "src"))
    degree = _cut(
        nodes.join(out, nodes["node"] == out["src"], "left")
        .select("node", F.coalesce("out_edges", F.lit(0)).cast("long").alias("out_edges"))
        .repartition(parts, "node")
    )
    ranks = degree.select("node", F.lit(1.0 / n).alias("score"), (F.col("out_edges") == 0).alias("_sink"))
    dangling = degree.where(F.col("out_edges") == 0).count() / n
    for i in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (
            ranks.hint("shuffle_hash").join(links, ranks["node"] == links["src"])
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
            .repartition(parts, "dst")
        )
        new = ranks.join(flow.hint("shuffle_hash"), ranks["node"] == flow["dst"], "left").select(
            "node",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
            "_sink",
            F.col("score").alias("_old"),
        )
        obs = Observation(f"pagerank_round_{i}")
        new = new.observe(
            obs,
            F.sum(F.abs(F.col("score") - F.col("_old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("_sink"), F.col("score"))), F.lit(0.0)).alias("dangling"),
        )
        if (i + 1) % cut_every == 0:
            new = _cut(new)
        else:
            new = new.persist()
            new.count()
        delta, dangling = obs.get["delta"], obs.get["dangling"]
        ranks.unpersist()
        ranks = new.drop("_old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle in {max_rounds} rounds")
    return ranks.join(degree, "node").select("node", "score", "out_edges")
