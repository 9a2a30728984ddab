"""Graph algorithms over the item co-rating graph, as iterated DataFrame joins.

All of them keep one row per node and one row per directed edge, never a
node's whole neighbourhood in one value.  Each round's state is written with a
reliable ``checkpoint()`` to the shared checkpoint folder, so the lineage stays
one round long and a lost executor recomputes at most one round.  The driver
only reads one number per round (a change count or a probability mass) to decide
whether to stop.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import ensure_checkpoint_dir, scratch_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node id reachable from each node.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (either direction is
    enough).  Every node points to a parent.  Each round a node looks up its parent's parent
    and offers it to its neighbours and to their parents, so whole trees are hooked together
    at once and long chains shorten geometrically.  Parents only ever decrease, and a round
    that changes none proves that all nodes of a component share its smallest id; the loop
    runs until then.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .filter(F.col("src") != F.col("dst")).distinct().checkpoint())
    parents = nodes.select("node", F.col("node").alias("parent")).distinct().checkpoint()
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        seen = parents.join(above, "parent").select("node", "parent", "top").checkpoint()
        offers = (both.join(seen.select(F.col("node").alias("dst"), "top"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("top").alias("offer")))
        offered = seen.join(offers, "node")
        none = F.lit(None).cast(parents.schema["node"].dataType)
        found = (seen.select("node", F.col("parent").alias("old"), F.col("top").alias("parent"))
                 .union(offered.select("node", none, "offer"))
                 .union(offered.select("parent", none, "offer"))
                 .groupBy("node").agg(F.min("parent").alias("parent"), F.max("old").alias("old")).checkpoint())
        parents = found.select("node", "parent")
        if found.filter(F.col("parent") != F.col("old")).isEmpty():
            return parents.withColumnRenamed("parent", "component")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, neighbours, core)``: how deep each node lies in the dense part of a graph.

    ``core`` is the largest ``k`` for which the node belongs to a set of nodes that all have at
    least ``k`` neighbours within the set.  ``edges`` has ``src`` and ``dst`` (either direction is
    enough); loops and repeats don't count, and a node without edges has core 0.

    Every node starts from its number of neighbours.  In each round it takes the largest ``k``
    for which ``k`` of its neighbours still stand at ``k`` or more, so all nodes of too low a
    degree are peeled at once.  Values only fall and never below the core; a round that changes
    none has reached it.  Edges are stored by node and counted by value before they are shuffled, so
    a node with very many neighbours takes little more than a row for each distinct value.  Values are written and read
    again each round, which shows Spark their size: while they are small, edges stay in place.
    """
    spark = nodes.sparkSession
    folder = scratch_dir(spark, "cores")
    both = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .filter(F.col("src") != F.col("dst")).repartition("src").distinct().sortWithinPartitions("src", "dst"))
    both = _written(both, f"{folder}/edges")
    degrees = _written(both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("neighbours")), f"{folder}/degrees")
    cores = degrees.withColumnRenamed("neighbours", "core")
    downwards = Window.partitionBy("node").orderBy(F.desc("value"))
    for turn in itertools.count():
        counts = (both.join(cores.select(F.col("node").alias("dst"), F.col("core").alias("value")), "dst")
                  .groupBy(F.col("src").alias("node"), "value").agg(F.count(F.lit(1)).alias("n")))
        reached = counts.withColumn("reached", F.least("value", F.sum("n").over(downwards)))
        found = reached.groupBy("node").agg(F.max("reached").alias("core")).join(cores.withColumnRenamed("core", "old"), "node")
        found = _written(found, f"{folder}/round-{turn}")
        cores = found.select("node", "core")
        if found.filter(F.col("core") < F.col("old")).isEmpty():
            break
    none = F.lit(0).cast("bigint")
    return (nodes.select("node").distinct().join(degrees, "node", "left").join(cores, "node", "left")
            .select("node", F.coalesce("neighbours", none).alias("neighbours"), F.coalesce("core", none).alias("core")))


def _stationary(nodes: DataFrame, flow: Callable[[DataFrame], DataFrame], damping: float, tol: float) -> DataFrame:
    """Power iteration of a damped walk; ``flow`` gives ``(node, _in)``, the rank that edges carry to each node."""
    nodes = nodes.select("node").distinct().checkpoint()
    m = nodes.count()
    if m == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / m)).checkpoint()
    while True:
        arrived = (nodes.join(flow(ranks), "node", "left").join(ranks.withColumnRenamed("rank", "_old"), "node")
                   .select("node", "_old", F.coalesce("_in", F.lit(0.0)).alias("_in")).checkpoint())
        # Ranks sum to one; what no edge carried lay on nodes without edges and is spread evenly.
        carried = arrived.agg(F.sum("_in")).first()[0]
        base = (1.0 - damping * carried) / m
        new = arrived.select("node", "_old", (F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank"))
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
        ranks = new.select("node", "rank")
        if delta <= tol:
            return ranks


def damped_rank(nodes: DataFrame, weights: DataFrame, damping: float = 0.85,
                tol: float = 1e-4) -> DataFrame:
    """``(node, rank)``: stationary distribution of a damped weighted random walk.

    ``weights`` has ``src``, ``dst`` and a positive ``w`` (no self loops).  From a
    node the walk follows an edge with probability proportional to its weight; a
    node without edges jumps to a uniformly random node.  With probability
    ``1 - damping`` it teleports uniformly.  Power iteration stops when no node's rank
    changes by more than the share ``tol`` of it.  A round shrinks all changes by
    ``damping`` and ranks have a lower bound, so that point is always reached.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    out_w = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    trans = (weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
             .checkpoint())

    def flow(ranks: DataFrame) -> DataFrame:
        return (trans.join(ranks.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("_in")))

    return _stationary(nodes, flow, damping, tol)


def shared_group_rank(members: DataFrame, damping: float = 0.85, tol: float = 1e-4) -> DataFrame:
    """``(node, rank)`` of :func:`damped_rank` where an edge weighs the groups that two nodes share.

    ``members`` has distinct rows ``group, node``.  The walk goes from a node to one of its
    groups and on to another node of it, which is the same walk but needs only the member
    rows, never the edges: a group of ``n`` nodes costs ``n`` rows a round instead of ``n²``.
    """
    ensure_checkpoint_dir(members.sparkSession)
    members = members.select("group", "node").checkpoint()
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    linked = members.join(sizes, "group").checkpoint()
    out = linked.groupBy("node").agg(F.sum(F.col("_n") - 1).alias("_out")).checkpoint()

    def flow(ranks: DataFrame) -> DataFrame:
        given = ranks.join(out, "node").select("node", (F.col("rank") / F.col("_out")).alias("_share"))
        placed = linked.select("group", "node").join(given, "node")
        totals = placed.groupBy("group").agg(F.sum("_share").alias("_total"))
        return (placed.join(totals, "group").groupBy("node")
                .agg(F.sum(F.col("_total") - F.col("_share")).alias("_in")))

    return _stationary(members, flow, damping, tol)
