"""Fit MLlib random forests on rows with ``features`` and ``label``, and score rows with them.

``features`` is an array of doubles with MLlib column metadata, which must include at least the feature count.
``Encoder.features`` and ``CopySplit`` both provide this.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.campaign.balancing import SEED
from tallygrove.campaign.records import RECORD_ID
from tallygrove.operators.repetition import repeat_in_order
from tallygrove.sources.versions import Version

Forest = RandomForestClassificationModel

FOREST = "forest"
SETTINGS_COLUMNS = "threshold double, max_depth int, max_bins int, num_trees int"

# Each task sends statistics for every node being split, so partitions should not be too small either.
_MIN_TASK_ROWS = 20_000
_MAX_TASK_ROWS = 1_000_000
_MAX_SMALL_TASKS = 32

_ROW_OBJECT_BYTES = 128

# Declaring both labels saves MLlib a pass, and gives two probabilities even if one label is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and the probability threshold above which label 1 is predicted."""

    threshold: float = 0.5
    max_depth: int = 5
    max_bins: int = 32
    num_trees: int = 20

    @classmethod
    def of(cls, forest: Forest) -> ForestSettings:
        return cls(
            forest.getThresholds()[1],
            forest.getMaxDepth(),
            forest.getMaxBins(),
            forest.getNumTrees,
        )


DEFAULT_SETTINGS = ForestSettings()


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to an MLlib vector, preserving its metadata."""
    vector = array_to_vector("features").alias(
        "features", metadata=df.schema["features"].metadata
    )
    return df.select(*(vector if name == "features" else name for name in df.columns))


def has_only_numeric_or_binary_features(df: DataFrame) -> bool:
    """Return whether all features are numeric or binary, so each tree split compares one feature with one threshold."""
    return "nominal" not in df.schema["features"].metadata["ml_attr"].get("attrs", {})


def feature_count(df: DataFrame) -> int:
    return df.schema["features"].metadata["ml_attr"]["num_attrs"]


def _placeholder_row(df: DataFrame) -> DataFrame:
    """Build a placeholder row, since MLlib rejects empty input. It yields a forest with no splits that predicts label 0."""
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), feature_count(df)))
    return df.sparkSession.range(1).select(
        zeros.alias("features"),
        F.lit(0.0).alias("label", metadata=_BINARY_LABEL_METADATA),
    )


def as_sparse_vectors(df: DataFrame) -> DataFrame:
    """Convert ``features`` to sparse vectors, which halves the cache size and speeds up MLlib's passes over it.

    Feature metadata is preserved. A binary feature treated as continuous would get no split if the sample of
    about 10,000 rows that MLlib uses for binning contained too few ones.
    """
    dense = as_vectors(df).withColumnRenamed("features", "dense")
    sparse = VectorAssembler(inputCols=["dense"], outputCol="features").transform(dense)
    return sparse.select(df.columns).withMetadata(
        "features", df.schema["features"].metadata
    )


@contextmanager
def training_set(
    records: DataFrame,
    size: float,
    features: Column | str = "features",
    times: Column | int = 1,
    chosen: Column | bool = True,
) -> Iterator[DataFrame]:
    """Yield ``times`` copies of each record, filtered by ``chosen`` and cached for the duration of the context.

    ``size`` is the approximate number of resulting rows and determines the partition count.

    MLlib's bootstrap sampling depends on row position. Partitioning and sorting copies by their identity makes the
    forest independent of the input partitioning and the cluster, and makes recomputing a lost partition deterministic.
    Copies and ``features`` are generated after the shuffle, so each record's fields are shuffled only once.
    """
    num_partitions = max(
        ceil(size / _MAX_TASK_ROWS),
        min(_MAX_SMALL_TASKS, ceil(size / _MIN_TASK_ROWS)),
        1,
    )
    copies = repeat_in_order(records, F.lit(times), RECORD_ID, num_partitions).filter(
        F.lit(chosen)
    )
    label = (
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    train_df = as_sparse_vectors(copies.select(features, label)).persist()
    try:
        yield train_df if train_df.count() else _placeholder_row(train_df)
    finally:
        train_df.unpersist()


def estimate_fit_bytes(
    size: int, width: int, num_trees: int = DEFAULT_SETTINGS.num_trees
) -> int:
    """Estimate the bytes MLlib caches when fitting on ``size`` rows with ``width`` features.

    Each concurrent fit has its own copy of every row: a bin per feature, plus a bootstrap count and two node ids per tree.
    """
    return size * (4 * (width + 3 * num_trees) + _ROW_OBJECT_BYTES)


def fit_forest(
    train_df: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS, seed: int = SEED
) -> Forest:
    """Fit a forest on a ``training_set``. The threshold becomes part of the model and is saved with it."""
    return (
        RandomForestClassifier(
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            numTrees=settings.num_trees,
            seed=seed,
            # Deep trees are too large to send to the tasks and traverse from the root at every level.
            cacheNodeIds=settings.max_depth > DEFAULT_SETTINGS.max_depth,
        )
        .setThresholds([1 - settings.threshold, settings.threshold])
        .fit(train_df)
    )


def with_scores(df: DataFrame, forest: Forest) -> DataFrame:
    """Replace ``features`` with the ``probability`` of label 1 and the ``prediction``."""
    passthrough_cols = [name for name in df.columns if name != "features"]
    scored = forest.transform(as_vectors(df)).select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )
    return scored.withColumn(
        "prediction", (F.col("probability") > forest.getThresholds()[1]).cast("int")
    )


def save_forest(forest: Forest, version: Version) -> None:
    forest.save(version.part(FOREST))


def load_forest(version: Version) -> Forest:
    return Forest.load(version.part(FOREST))


def read_forest_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the tree nodes of the forest saved at ``path``, which is the only way to access them from Python.

    A split node routes a row ``left`` if the feature at ``slot`` is at most ``bound`` or, for a binary feature, equal
    to it. A leaf has -1 for both children. ``id`` numbers the nodes of each ``tree`` in pre-order.
    """
    return (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id",
            "greatest(split.featureIndex, 0) AS slot",
            "split.numCategories > 0 AS is_indicator",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS bound",
            "leftChild AS left",
            "rightChild AS right",
            "prediction",
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0) AS probability",
        )
    )
