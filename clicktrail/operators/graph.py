"""Page graph measures over observed transitions: PageRank and hop distance.

Both iterate DataFrame joins over the edge table; after every round the
current state is checkpointed to the shared checkpoint folder, which cuts the
growing lineage and lets a lost executor resume from stored state. Only
single numbers reach the driver: the node count and rank total for PageRank,
whether the frontier is empty for the hop search.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import checkpointed


def _nodes(counts: DataFrame) -> DataFrame:
    return (counts.select(F.col("src").alias("page_id"))
            .unionByName(counts.select(F.col("dst").alias("page_id"))).distinct())


def page_rank(counts: DataFrame, damping: float = 0.85, tolerance: float = 1e-9,
              rounds_per_check: int = 4) -> DataFrame:
    """Stationary visit share of a damped random walk over weighted page pairs.

    rank(q) = (1 - d)/N + d (sum_p rank(p) w(p, q) / out(p) + D/N), where D is
    the rank of pages without outgoing weight. Because the teleport and the
    dangling mass both spread uniformly, rank is the normalised fixed point of
    the affine map T(x) = 1/N + d P'x, with P' the out-weight normalised edge
    table; iterating T needs no global sum per step.

    Every few rounds the ranks are checkpointed and compared with the round
    before. T shrinks distances by d, so the remaining error is at most
    d / (1 - d) times that change; every rank is at least 1/N, which makes the
    relative error at most N times as large. Iteration stops when this is below
    ``tolerance``, or when rounding keeps the change from shrinking.
    """
    # The edge table feeds several derived tables; store it once.
    counts = checkpointed(counts.select("src", "dst", "n"))
    nodes = checkpointed(_nodes(counts))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out = counts.groupBy("src").agg(F.sum("n").alias("_out"))
    edges = checkpointed(counts.join(out, "src").select(
        "src", "dst", (F.lit(damping) * F.col("n") / F.col("_out")).alias("w")))

    def step(x: DataFrame) -> DataFrame:
        flow = (x.join(edges, x["page_id"] == edges["src"])
                .groupBy(F.col("dst").alias("page_id")).agg(F.sum(F.col("x") * F.col("w")).alias("_in")))
        return (nodes.join(flow, "page_id", "left")
                .select("page_id", (F.lit(1.0 / n) + F.coalesce("_in", F.lit(0.0))).alias("x")))

    x, change, before = nodes.withColumn("x", F.lit(1.0 / n)), math.inf, math.inf
    while change * n * damping / (1 - damping) > tolerance:
        for _ in range(rounds_per_check - 1):
            x = step(x)
        x = checkpointed(x)
        after = checkpointed(step(x))
        change = (after.join(x.withColumnRenamed("x", "_x"), "page_id")
                  .agg(F.sum(F.abs(F.col("x") - F.col("_x")))).first()[0])
        x = after
        if change >= before:
            break
        before = change
    total = x.agg(F.sum("x")).first()[0]
    return x.select("page_id", (F.col("x") / F.lit(total)).alias("rank"))


def hops_from(counts: DataFrame, start: str = "1") -> DataFrame:
    """Fewest transitions from ``start`` to every reachable page (breadth first).

    The start has 0 hops, also when no transition touches it. Each round joins
    the frontier to the distinct edges and drops pages already reached; it stops
    when the frontier is empty. Only a round's new pages are stored.
    """
    edges = checkpointed(counts.select("src", "dst").distinct())
    frontier = reached = counts.sparkSession.createDataFrame([(start, 0)], "page_id string, hops int")
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        frontier = checkpointed(
            frontier.join(edges, frontier["page_id"] == edges["src"])
            .select(F.col("dst").alias("page_id")).distinct()
            .join(reached, "page_id", "left_anti")
            .select("page_id", F.lit(hops).alias("hops")))
        reached = reached.unionByName(frontier)
    return reached
