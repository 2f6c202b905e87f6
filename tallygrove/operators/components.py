"""Connected components by randomised contraction.

In each step, every node is assigned to the member of its neighbourhood with the largest hash, and the edges
are relabelled to connect the resulting groups. The graph shrinks by a constant factor per step, so a path of
length n takes about log n steps and the total cost is a small multiple of the first step's. See Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020. Alternate steps prefer the
highest-degree member, which contracts a hub and all its leaves at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.draws import hash_uniform
from tallygrove.operators.joins import KeySkew, skew_join, measure_key_skew
from tallygrove.sources.scratch import ScratchFolder


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``input_edges`` that is connected to another node.

    ``src_col`` and ``dst_col`` name the endpoint columns. Each component is labelled with an arbitrary member.
    Adjacency lists are never collected, and the edges of a high-degree node are split across many tasks.
    """
    scratch = ScratchFolder(input_edges.sparkSession)
    edges = scratch.materialize(
        _symmetrize_edges(input_edges, src_col, dst_col), "edges"
    )
    steps: list[tuple[DataFrame, KeySkew]] = []
    while not edges.isEmpty():
        skew = measure_key_skew(edges, "node")
        groups = scratch.materialize(
            _form_groups(edges, skew, step=len(steps)), "groups"
        )
        steps.append((groups, skew))
        edges = scratch.materialize(_contract_edges(edges, groups, skew), "edges")

    components = steps.pop()[0] if steps else edges.toDF("node", "component")
    for groups, skew in reversed(steps):
        # A group's size is at most its representative's degree plus one, so the same skew estimate applies.
        merge_targets = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        components = skew_join(groups, merge_targets, "component", "left", skew).select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    def make_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))

    return edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.inline(F.array(make_edge(src_col, dst_col), make_edge(dst_col, src_col)))
    )


def _form_groups(edges: DataFrame, skew: KeySkew, step: int) -> DataFrame:
    random_priority = hash_uniform("node", seed=step)
    if step % 2:
        edges_with_priority = edges.withColumn("priority", random_priority)
    else:
        priorities = edges.groupBy("node").agg(
            (F.count("*") + random_priority).alias("priority")
        )
        edges_with_priority = skew_join(edges, priorities, "node", spread=skew)
    # Each node is a candidate representative for itself and its neighbours.
    target_node = F.explode(F.array("node", "neighbour")).alias("node")
    candidates = edges_with_priority.select(
        target_node, F.col("node").alias("name"), "priority"
    )
    return candidates.groupBy("node").agg(
        F.max_by("name", "priority").alias("component")
    )


def _contract_edges(edges: DataFrame, groups: DataFrame, skew: KeySkew) -> DataFrame:
    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        joined = skew_join(df, groups, "node", spread=skew)
        return joined.select(
            F.col("neighbour").alias("node"), F.col("component").alias("neighbour")
        )

    return (
        relabel_and_reverse(relabel_and_reverse(edges))
        .filter(F.col("node") != F.col("neighbour"))
        .distinct()
    )
