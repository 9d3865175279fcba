"""Connected components of an edge list, by min-label propagation with pointer jumping.

Each round sends every vertex's label to its neighbours, keeps the minimum, then replaces each
label by its own label (pointer jumping), which shortens chains geometrically. Rounds are joins
and partial aggregations; labels are checkpointed every round to cut lineage.

The number of tasks follows the number of links, not the session's setting: a round over a few links
then leaves a few small files instead of several for each of hundreds of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.session import checkpoint_root

#: Links for each task of a round, and the fewest tasks.
LINKS_PER_TASK = 50_000
LEAST_TASKS = 4


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex of an undirected edge list; the component is its
    smallest vertex."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).where(F.col("a") != F.col("b"))
    e = e.distinct().checkpoint(eager=True)
    tasks = max(LEAST_TASKS, -(-e.count() // LINKS_PER_TASK))
    e = e.coalesce(tasks)
    adj = e.select(F.col("a").alias("v"), F.col("b").alias("n")).unionByName(
        e.select(F.col("b").alias("v"), F.col("a").alias("n"))
    )
    labels = adj.groupBy("v").agg(F.least(F.min("n"), F.first("v")).alias("label"))
    labels = labels.coalesce(tasks).checkpoint(eager=True)
    changed = True
    while changed:
        neighbour = labels.select(F.col("v").alias("n"), F.col("label").alias("nl"))
        proposals = adj.join(neighbour, "n").coalesce(tasks).groupBy("v").agg(F.min("nl").alias("m"))
        step = labels.join(proposals, "v", "left").select(
            "v", F.col("label").alias("old"), F.least("label", F.coalesce("m", "label")).alias("label")
        ).coalesce(tasks)
        parent = step.select(F.col("v").alias("label"), F.col("label").alias("pl"))
        jumped = step.join(parent, "label", "left").select(
            "v", "old", F.least("label", F.coalesce("pl", "label")).alias("label")
        )
        jumped = jumped.coalesce(tasks).checkpoint(eager=True)
        labels = jumped.select("v", "label")
        changed = not jumped.where(F.col("label") != F.col("old")).isEmpty()
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
