"""Connected components of an edge list: minimum-label propagation with pointer jumping.

Each round (1) gives every vertex the smallest label among itself and its
neighbours, then (2) replaces each label by the label of the vertex it names
(pointer jumping), which roughly halves the remaining distance to the
component's smallest vertex, so rounds grow with the logarithm of the
component diameter rather than with the diameter. Both steps are written to
the session's shared work folder, so the plan stays short and a lost executor
only repeats a step.

Labels only ever decrease and always name a vertex of the same component, so
at the fixed point every vertex carries its component's smallest vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.operators.materialize import materialize

PIECES = 16  # joins among which the vertices of one label are dealt


def follow_labels(labels: DataFrame) -> DataFrame:
    """``labels`` with each component replaced by the component of the vertex that it names.

    Most vertices of a large component carry one label. Only labels in use whose vertex has a smaller
    one itself are joined; those are copied for each piece, so that no label's vertices meet in one task.
    """
    moved = labels.where("component < vertex").select(
        F.col("vertex").alias("component"), F.col("component").alias("lower")).join(
        labels.select("component").distinct(), "component", "left_semi")
    copies = moved.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    dealt = labels.withColumn("piece", F.pmod(F.hash("vertex"), F.lit(PIECES)))
    return dealt.join(copies, ["component", "piece"], "left").select(
        "vertex", "old", F.coalesce("lower", "component").alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 10_000) -> DataFrame:
    """(vertex, component) with component the smallest vertex of its connected set."""
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    links = materialize(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                        "links")
    # at first every vertex is its own label, so the smallest neighbour is the first offer
    hooked = links.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("offer")).select(
        "vertex", F.col("vertex").alias("old"), F.least("vertex", "offer").alias("component"))
    for _ in range(max_rounds):
        labels = materialize(follow_labels(materialize(hooked, "hooked")), "labels")
        if labels.where(F.col("component") != F.col("old")).isEmpty():
            return labels.select("vertex", "component")
        offers = links.join(labels.select(F.col("vertex").alias("b"), F.col("component").alias("offer")), "b").groupBy(
            F.col("a").alias("vertex")).agg(F.min("offer").alias("offer"))
        hooked = labels.join(offers, "vertex").select(
            "vertex", F.col("component").alias("old"), F.least("component", "offer").alias("component"))
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def component_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
