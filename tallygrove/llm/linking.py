"""Build verified edges from a similarity join's posting lists, avoiding all-pairs comparison in large clusters.

Probes and postings have a posting list ``key``, a ``set_id`` and the set's filter attributes (``traits``); postings
also have its ``centrality``. Each set is first compared only with the most central sets of the lists it probes. This
resolves a cluster of near-duplicates in linear time, and only unresolved sets are then joined against full lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.llm.runtime import ScratchWorkspace
from tallygrove.operators.components import connected_components

# Does not affect recall: a set that matches none of these centres falls back to the full posting lists.
_MAX_CENTRE_ATTEMPTS = 3


def _central_postings(postings: DataFrame) -> DataFrame:
    """Return the posting with the highest centrality for each key."""
    most_central = F.max_by(
        F.struct(*postings.columns), F.struct("centrality", "set_id")
    )
    return postings.groupBy("key").agg(most_central.alias("best")).select("best.*")


def candidate_pairs(
    probes: DataFrame, postings: DataFrame, condition: Column, *extra_cols: str
) -> DataFrame:
    """Join probes to postings on ``key`` and return the distinct (``one``, ``other``) set id pairs.

    ``condition`` refers to the probe side as ``one`` and the posting side as ``other``.
    """
    joined = probes.alias("one").join(postings.alias("other"), "key").filter(condition)
    return joined.select(
        F.col("one.set_id").alias("one"),
        F.col("other.set_id").alias("other"),
        *extra_cols,
    ).distinct()


def join_pair_attributes(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add ``one_<column>`` and ``other_<column>`` from ``sets``."""
    for side in ("one", "other"):
        pairs = pairs.join(
            sets.select(
                F.col("set_id").alias(side), F.col(column).alias(f"{side}_{column}")
            ),
            side,
        )
    return pairs


def cluster_matching_sets(
    probes: DataFrame,
    postings: DataFrame,
    may_match: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return ``set_id`` and connected ``component`` for each set that has a match.

    For any two matching sets, each must probe a posting list that contains the other, and their traits there must
    pass the ``may_match`` prefilter. ``verify`` filters candidate pairs down to true matches. A pair is skipped only
    if its sets are already known to be connected, so the components equal those of the full match graph.
    """
    is_candidate = may_match(F.col("one.traits"), F.col("other.traits")) & (
        F.col("one.set_id") != F.col("other.set_id")
    )
    centres = workspace.materialize(_central_postings(postings), "centres")
    centrality_rank = F.row_number().over(
        Window.partitionBy("one").orderBy(F.desc("centrality"), F.desc("other"))
    )
    ranked_pairs = candidate_pairs(
        probes, centres, is_candidate, "other.centrality"
    ).withColumn("place", centrality_rank)
    star_edges = workspace.materialize(
        verify(
            ranked_pairs.filter(F.col("place") <= _MAX_CENTRE_ATTEMPTS).select(
                "one", "other"
            )
        ),
        "spokes",
    )
    stars = workspace.materialize(_find_largest_stars(star_edges, workspace), "stars")

    def with_star(df: DataFrame) -> DataFrame:
        singleton_star = F.struct(
            F.lit(0).cast("bigint").alias("spokes"), F.col("set_id").alias("centre")
        )
        return df.join(stars, "set_id", "left").withColumn(
            "star", F.coalesce("star", singleton_star)
        )

    # Pairs are probed from the smaller star, so members of a posting list's largest star can skip that list.
    postings = with_star(postings)
    largest_stars = workspace.materialize(
        postings.groupBy("key").agg(F.max("star").alias("largest")), "largest"
    )
    unresolved_probes = workspace.materialize(
        with_star(probes).join(largest_stars, "key").filter("star < largest"), "open"
    )
    cross_star_edges = verify(
        candidate_pairs(
            unresolved_probes,
            postings,
            (F.col("one.star") < F.col("other.star")) & is_candidate,
        )
    )
    edges = star_edges.unionByName(workspace.materialize(cross_star_edges, "bridges"))
    return connected_components(edges, "one", "other").withColumnRenamed(
        "node", "set_id"
    )


def with_representatives(
    sets: DataFrame, components: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Add ``component_id`` (the component's smallest ``first_id``) and the representative flag ``leads`` to ``sets``.

    Each component has exactly one representative: the set with that id, with ties broken by the smallest ``digest``.
    """
    sort_key = F.struct(
        F.col("first_id").isNull().alias("unnamed"), "first_id", "digest"
    )
    members = sets.join(components, "set_id").select(
        "set_id", "component", sort_key.alias("claim")
    )
    members = workspace.materialize(members, "members")
    representatives = workspace.materialize(
        members.groupBy("component").agg(F.min("claim").alias("leader")), "leaders"
    )
    joined = sets.join(
        members.join(representatives, "component").select("set_id", "leader"),
        "set_id",
        "left",
    )
    representative = F.coalesce("leader", sort_key)
    return joined.select(
        *sets.columns,
        representative["first_id"].alias("component_id"),
        (representative["digest"] == F.col("digest")).alias("leads"),
    )


def _find_largest_stars(
    star_edges: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Return the largest ``star`` of each set that has an edge, as its edge count (``spokes``) and ``centre`` id."""
    star_sizes = workspace.materialize(
        star_edges.groupBy("other").agg(F.count("*").alias("spokes")), "sizes"
    )
    endpoints = star_edges.join(star_sizes, "other").select(
        F.explode(F.array("one", "other")).alias("set_id"),
        F.struct("spokes", F.col("other").alias("centre")).alias("star"),
    )
    return endpoints.groupBy("set_id").agg(F.max("star").alias("star"))
