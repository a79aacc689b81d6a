"""Iterative graph algorithms as rounds of DataFrame joins and aggregations.

Every round is a join plus a hash aggregation (partial aggregation absorbs
hub nodes before the shuffle) and ends with a reliable checkpoint in the
session's shared folder, so plans stay small and a lost executor recomputes
at most one round.  Only scalars (changed-row counts, rank totals) reach
the Spark driver to decide when to stop.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has ``node``; ``edges`` has ``src, dst`` (undirected); edge
    endpoints missing from ``nodes`` are nodes too.  Each
    round takes the smallest label among a node and its neighbours, then
    shortcuts each label to its own label (label of the label), which
    shortens long chains quickly.  Returns ``node, component``.
    """
    und = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct())
    und = cut_lineage(und)
    every = (nodes.select("node").unionByName(und.select(F.col("src").alias("node"))).distinct())
    labels = cut_lineage(every.withColumn("label", F.col("node")))
    # Labels only decrease, so an unchanged label total means no label moved.
    total = _label_total(labels)
    while True:
        via_edges = (und.join(labels.withColumnRenamed("node", "src"), "src")
                     .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nl")))
        step = (labels.join(via_edges, "node", "left")
                .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("ll"))
        jumped = (step.join(hop, "label", "left")
                  .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        labels = cut_lineage(jumped)
        new_total = _label_total(labels)
        if new_total == total:
            break
        total = new_total
    return labels.select("node", F.col("label").alias("component"))


def _label_total(labels: DataFrame):
    """Exact sum of all labels (as a 38-digit decimal, so it cannot overflow)."""
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 500, checkpoint_every: int = 5) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``edges`` has ``src, dst, w`` (w > 0, no self loops).  Nodes are the
    endpoints of edges.  Rank mass of nodes without out-edges is spread evenly
    over all nodes.  Iterates until the L1 change is below ``tol``.
    Returns ``node, rank``.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = cut_lineage(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = cut_lineage(nodes.join(has_out, "node", "left")
                        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = cut_lineage(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    held = None
    for i in range(max_rounds):
        flow = (norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.select("node", "has_out", F.col("rank").alias("old"))
               .join(flow, "node", "left")
               .select("node", "has_out", "old",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        # Every few rounds the ranks go to the shared checkpoint folder; in
        # between they are cached, which keeps each round cheap.
        new = cut_lineage(new) if i % checkpoint_every == checkpoint_every - 1 else new.persist()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("diff"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dang")).first()
        if held is not None:
            held.unpersist()
        held = new
        ranks = new.drop("old")
        dangling = stats.dang or 0.0
        if stats.diff < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds; raise max_rounds or tol")
    return ranks.select("node", "rank")


def follow_links(links: DataFrame) -> DataFrame:
    """Root and depth of every item with a parent, by pointer doubling.

    ``links`` has one row per item: ``id, parent`` (parent may be null).  From
    each item with a parent, links are followed until an item without a parent
    (the root is that item) or a parent id that is not an item (the root is
    that missing id); ``depth`` counts the links followed.  When the links
    loop, ``root_id`` is null and ``depth`` is the number of distinct items
    on the path.  Each round doubles the distance every pointer covers, so
    ``log2(longest path)`` rounds suffice.
    """
    items = links.select("id", "parent")
    inner = items.where(F.col("parent").isNotNull()).select(F.col("id").alias("cur"), F.lit(True).alias("_inner"))
    start = (items.where(F.col("parent").isNotNull())
             .select("id", F.col("parent").alias("cur"), F.lit(1).cast("bigint").alias("depth"))
             .join(inner, "cur", "left")
             .select("id", "cur", "depth", F.col("_inner").isNull().alias("done")))
    state = cut_lineage(start)
    total = state.count()
    if total == 0:
        return items.select("id", F.lit(None).cast("bigint").alias("root_id"),
                            F.lit(None).cast("int").alias("depth")).limit(0)
    covered = 1
    while covered <= total:
        look = state.select(F.col("id").alias("cur"), F.col("cur").alias("c2"),
                            F.col("depth").alias("d2"), F.col("done").alias("done2"))
        todo = state.where(~F.col("done")).join(look, "cur")
        moved = todo.select("id", F.col("c2").alias("cur"), (F.col("depth") + F.col("d2")).alias("depth"),
                            F.col("done2").alias("done"))
        state = cut_lineage(state.where(F.col("done")).unionByName(moved))
        covered *= 2
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    finished = state.where(F.col("done")).select("id", F.col("cur").alias("root_id"), "depth")
    looping = cut_lineage(state.where(~F.col("done")).select("id", "cur"))
    n_looping = looping.count()
    if n_looping == 0:
        return finished.select("id", "root_id", F.col("depth").cast("int").alias("depth"))
    return finished.unionByName(_loop_depths(items, looping, n_looping)) \
        .select("id", "root_id", F.col("depth").cast("int").alias("depth"))


def _loop_depths(items: DataFrame, looping: DataFrame, bound: int) -> DataFrame:
    """Depth of items whose links end in a loop: items before the loop plus the loop's length.

    ``looping`` pointers have jumped past every path outside a loop, so each
    points into its loop; the set of targets is exactly the loop items.  A
    looping item's path stays among the ``bound`` looping items, so
    ``log2(bound)`` doubling rounds cover it.  A second
    doubling pass over the looping items counts non-loop items on each path
    and finds each loop's smallest id, which names the loop.
    """
    on_loop = cut_lineage(looping.select(F.col("cur").alias("id")).distinct()
                          .withColumn("_on", F.lit(True)))
    base = (looping.select("id").join(items, "id")
            .join(on_loop, "id", "left")
            .select("id", F.col("parent").alias("cur"),
                    F.when(F.col("_on").isNull(), 1).otherwise(0).cast("bigint").alias("tail"),
                    F.col("id").alias("low")))
    state = cut_lineage(base)
    rounds = max(1, math.ceil(math.log2(max(bound, 2))) + 1)
    for _ in range(rounds):
        look = state.select(F.col("id").alias("cur"), F.col("cur").alias("c2"),
                            F.col("tail").alias("t2"), F.col("low").alias("l2"))
        state = cut_lineage(state.join(look, "cur").select(
            "id", F.col("c2").alias("cur"), (F.col("tail") + F.col("t2")).alias("tail"),
            F.least("low", "l2").alias("low")))
    loops = state.join(on_loop, "id").groupBy("low").agg(F.count(F.lit(1)).alias("loop_len"))
    target = state.select("id", "tail", F.col("cur").alias("on")).join(
        state.select(F.col("id").alias("on"), F.col("low")), "on")
    return (target.join(loops, "low")
            .select("id", F.lit(None).cast("bigint").alias("root_id"),
                    (F.col("tail") + F.col("loop_len")).alias("depth")))
