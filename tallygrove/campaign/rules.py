"""Export a random forest as a table of decision rules, one per leaf, for review or for scoring without MLlib."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallygrove.campaign.classifier import Classifier
from tallygrove.campaign.forest import FOREST, as_vectors, read_forest_nodes
from tallygrove.sources.tables import create_small_table
from tallygrove.sources.versions import Version

_CONDITION_SCHEMA = (
    "struct<field:string, comparison:string, bound:double, category:string>"
)


def extract_forest_rules(records: DataFrame, version: Version) -> DataFrame:
    """Return each leaf of the classifier in ``version``, with its ``conditions`` and class counts from ``records``.

    A record matches one rule per tree; the mean ``probability`` of those rules equals the forest's probability.
    """
    spark = records.sparkSession
    classifier = Classifier.load(spark, version)
    # Safe to collect: the node count is bounded by the forest's hyperparameters, regardless of data volume.
    nodes = (
        read_forest_nodes(spark, version.part(FOREST))
        .join(classifier.encoder.slots(spark), "slot", "left")
        .collect()
    )
    nodes_by_id = {(node.tree, node.id): node for node in nodes}
    rules = [
        (tree_index + 1, leaf_no, conditions, leaf.probability)
        for tree_index in range(classifier.forest.getNumTrees)
        for leaf_no, (leaf, conditions) in enumerate(
            _iter_leaves(nodes_by_id, nodes_by_id[tree_index, 0], []), start=1
        )
    ]
    rules = create_small_table(
        spark,
        rules,
        f"tree_no int, leaf_no int, conditions array<{_CONDITION_SCHEMA}>, probability double",
    )

    # MLlib numbers the leaves of a tree from left to right, matching the order of ``_iter_leaves``.
    predictions = classifier.forest.setLeafCol("leaves").transform(
        as_vectors(classifier.encoder.with_features(records))
    )
    leaf_assignments = predictions.select(
        "label", F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    )
    leaf_counts = leaf_assignments.groupBy(
        F.expr("tree + 1 AS tree_no"), F.expr("int(leaf) + 1 AS leaf_no")
    ).agg(
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    rules_with_counts = rules.join(leaf_counts, ["tree_no", "leaf_no"], "left").fillna(
        0, ["negatives", "positives"]
    )
    return rules_with_counts.select(
        "tree_no", "leaf_no", "conditions", "negatives", "positives", "probability"
    )


def _iter_leaves(
    nodes: dict[tuple[int, int], Row], node: Row, conditions: list[tuple]
) -> Iterator[tuple[Row, list[tuple]]]:
    if node.left < 0:
        yield node, conditions
        return
    if node.is_indicator:
        split_conditions = [
            (node.field, op, None, node.category)
            for op in (("=", "!=") if node.bound else ("!=", "="))
        ]
    else:
        split_conditions = [(node.field, op, node.bound, None) for op in ("<=", ">")]
    for child_id, condition in zip(
        (node.left, node.right), split_conditions, strict=True
    ):
        yield from _iter_leaves(
            nodes, nodes[node.tree, child_id], [*conditions, condition]
        )
