"""Connected components of a large undirected graph.

Every vertex starts with its own id as label.  Each round (1) hooks: a vertex
takes the least label among itself and its neighbours (a join of the edges
with the labels and a two-phase aggregate), and (2) jumps: a vertex takes the
label of its label (a join of the labels with themselves).  Labels only
decrease and always name a vertex of the same component, so at the fixed
point every component carries its least vertex id.  Pointer jumping halves
long chains every round, so a path of n vertices settles in O(log n) rounds
instead of n.  Labels are checkpointed to the cluster's checkpoint folder every
round, so lineage stays short and a lost executor costs one round at most.

Some vertices may carry no label of their own (hubs, such as a shared name):
they connect the graph but never name a component.  The final name of a
component is the least label among its labelled vertices.  Linking many
vertices through one hub needs one edge per vertex, never one per pair; a hub
with many edges is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.session import checkpoint_dir


def component_roots(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(vertex, root): the least vertex id of each vertex's component, for every vertex in ``edges``."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    both = (edges.select("src", "dst")
            .unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .filter(F.col("src") != F.col("dst"))
            .distinct()).checkpoint()
    vertices = edges.select(F.col("src").alias("vertex")).unionAll(edges.select(F.col("dst").alias("vertex")))
    current = vertices.distinct().withColumn("root", F.col("vertex")).checkpoint()
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        offered = (both.join(current.withColumnRenamed("vertex", "src"), "src")
                   .select(F.col("dst").alias("vertex"), "root"))
        hooked = offered.unionAll(current).groupBy("vertex").agg(F.min("root").alias("root"))
        parents = hooked.select(F.col("vertex").alias("root"), F.col("root").alias("grand"))
        jumped = (hooked.join(parents, "root")
                  .select("vertex", F.least(F.col("root"), F.col("grand")).alias("root"))).checkpoint()
        changed = (jumped.alias("n").join(current.alias("c"), "vertex")
                   .filter(F.col("n.root") != F.col("c.root")).limit(1).count())
        current = jumped
        if changed == 0:
            return current
    raise RuntimeError(f"labels still changing after {max_rounds} rounds")


def connected_components(edges: DataFrame, labels: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Return (vertex, component) for every vertex that appears in ``edges``.

    ``edges`` has columns (src, dst) and is treated as undirected.  ``labels``
    has (vertex, label) for the vertices that carry a label; the component of
    a vertex is the least label in its component (NULL if none carries one).
    """
    roots = component_roots(edges, max_rounds)
    names = (roots.join(labels, "vertex").groupBy("root").agg(F.min("label").alias("component")))
    return roots.join(names, "root", "left").select("vertex", "component")
