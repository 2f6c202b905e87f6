"""Find features in stored vectors that are redundant or correlated with the label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.campaign.encoder import Encoder
from tallygrove.schemas import OUTCOME_COLUMN
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.sources.tables import create_small_table


def compute_feature_correlations(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute the Pearson ``correlation`` for each pair of slots in ``features``; null if either is constant.

    An extra slot, named after the outcome, is 1 where ``label`` is 1. Each task accumulates pairwise products
    in one Gram matrix, so shuffle size does not grow with the row count. Values are first centred and scaled by
    their range, which avoids overflow when squaring large values and preserves precision for near-constant ones.
    """
    spark, width = df.sparkSession, encoder.width + 1
    vectors = df.select(
        F.array_append(
            vector_to_array("features"), (F.col("label") == 1).cast("double")
        ).alias("row")
    )
    row_count = vectors.count()
    exploded = vectors.select(F.posexplode("row").alias("slot", "value"))
    summary = exploded.groupBy("slot").agg(
        F.sum(F.col("value") / max(row_count, 1)),
        F.max("value") / 2 - F.min("value") / 2,
    )
    _, means, half_ranges = (
        np.array(sorted(summary.collect()), np.float64).reshape(-1, 3).T
    )

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = None
        for batch in batches:
            values = batch["row"].flatten().to_numpy().reshape(-1, width)
            scaled = np.divide(
                values / 2 - means / 2,
                half_ranges,
                out=np.zeros_like(values),
                where=half_ranges > 0,
            )
            gram = scaled.T @ scaled + (0 if gram is None else gram)
        if gram is not None:
            row_idx, col_idx = np.triu_indices(width)
            yield pa.record_batch(
                {
                    "a": row_idx.astype("i4"),
                    "b": col_idx.astype("i4"),
                    "product": gram[row_idx, col_idx],
                }
            )

    sums = vectors.mapInArrow(
        compute_gram_matrix, "slot_a int, slot_b int, product double"
    ).groupBy("slot_a", "slot_b")
    sums = ScratchFolder(spark).materialize(
        sums.agg(F.sum("product").alias("product")), "products"
    )
    outcome = create_small_table(
        spark,
        [(encoder.width, OUTCOME_COLUMN, None)],
        "slot int, field string, category string",
    )
    squares = sums.filter("slot_a = slot_b").select(
        F.col("slot_a").alias("slot"), F.col("product").alias("square")
    )
    slots = encoder.slots(spark).union(outcome).join(squares, "slot")
    pairs = sums.filter("slot_a < slot_b")
    for suffix in "ab":
        pairs = pairs.join(
            slots.toDF(*(f"{name}_{suffix}" for name in slots.columns)),
            f"slot_{suffix}",
        )
    return pairs.select(
        *("slot_a", "slot_b", "field_a", "category_a", "field_b", "category_b"),
        F.lit(row_count).cast("bigint").alias("stored_rows"),
        F.try_divide("product", F.sqrt(F.col("square_a") * F.col("square_b"))).alias(
            "correlation"
        ),
    )
