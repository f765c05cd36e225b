"""Connected components of an undirected graph held as an edge DataFrame.

Every node starts with the smallest node among itself and its neighbours as
its label. A round gives each node the smallest label among its neighbours,
then follows labels one step further (the label's own label), so that distances
to the smallest node about halve. Rounds go on until no label changes.

Nodes with very many neighbours do not pile up in one task: minima are combined
before they are shuffled, and each join reads checkpointed tables on both
sides, which lets Spark split a skewed key. Checkpoints lie in the shared
checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of ``edges`` (columns ``u``, ``v``) with the smallest node of its component.

    Returns columns ``node`` and ``component``. Edges with a null end, or from a
    node to itself, are ignored. Raises RuntimeError if labels still change after ``max_rounds`` rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    known = edges.select("u", "v").where(F.col("u") != F.col("v"))
    both = known.unionByName(known.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    labels = both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("component")).checkpoint()
    for _ in range(max_rounds):
        near = both.join(labels.withColumnRenamed("node", "v"), "v").select(F.col("u").alias("node"), "component", F.lit(None).alias("old"))
        own = labels.select("node", "component", F.col("component").alias("old"))
        lower = own.unionByName(near).groupBy("node").agg(F.min("component").alias("component"), F.min("old").alias("old")).checkpoint()
        parents = lower.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        moved = lower.join(parents, "component").select("node", F.col("parent").alias("component"), "old").checkpoint()
        changed = moved.where(F.col("component") != F.col("old")).limit(1).count()
        labels = moved.drop("old")
        if not changed:
            return labels
    raise RuntimeError(f"labels still change after {max_rounds} rounds; raise max_rounds")
