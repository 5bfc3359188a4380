"""Walking parent links: depth and root of every node.

Pointer jumping: every node keeps (ancestor, distance) and each round replaces
its ancestor by the ancestor's ancestor, doubling the distance covered.  A
chain of depth d finishes in about log2(d) rounds of one shuffle join each,
with no limit on depth and no single task holding a whole chain.  Nodes that
have reached their root leave the join, so they do not pile up on the root's
key.  Each round is checkpointed to the shared folder so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir


def hierarchy_depth(spark: SparkSession, edges: DataFrame, node: str, parent: str,
                    max_rounds: int = 64) -> DataFrame:
    """Return ``edges`` with ``depth`` (links up to the root) and ``root_key``.

    ``edges`` has one row per node; ``parent`` is NULL for roots and must name
    an existing node otherwise.  ``max_rounds`` of doubling covers depths up
    to 2**max_rounds; a cycle raises instead of looping forever.
    """
    shared_dir(spark)
    state = edges.select(F.col(node).alias("n"), F.col(parent).alias("anc"),
                         F.when(F.col(parent).isNotNull(), 1).otherwise(0).cast("bigint").alias("dist"),
                         F.col(parent).isNotNull().alias("moved"))
    state = state.checkpoint()
    for _ in range(max_rounds):
        up = state.select(F.col("n").alias("a_n"), F.col("anc").alias("a_anc"), F.col("dist").alias("a_dist"))
        nxt = (state.where("moved").join(up, F.col("anc") == F.col("a_n"), "left")
               .select("n",
                       F.when(F.col("a_anc").isNotNull(), F.col("a_anc")).otherwise(F.col("anc")).alias("anc"),
                       (F.col("dist") + F.coalesce(F.when(F.col("a_anc").isNotNull(), F.col("a_dist")),
                                                   F.lit(0))).alias("dist"),
                       F.col("a_anc").isNotNull().alias("moved")))
        state = nxt.unionByName(state.where(~F.col("moved"))).checkpoint()
        if state.where("moved").isEmpty():
            break
    else:
        raise ValueError("parent links contain a cycle or exceed the round limit")
    result = state.select(F.col("n").alias(node), F.col("dist").alias("depth"),
                          F.coalesce(F.col("anc"), F.col("n")).alias("root_key"))
    return edges.join(result, node)
