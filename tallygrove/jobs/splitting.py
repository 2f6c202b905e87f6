"""Export contacts for modelling as a train/test split with a class-balanced training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.campaign.balancing import (
    SEED,
    TEST,
    TRAIN,
    in_split,
    split_before_oversampling,
)
from tallygrove.campaign.records import RECORD_ID
from tallygrove.session import run_concurrently
from tallygrove.sources.versions import VersionedFolder


def publish_split(
    contacts: DataFrame, output_folder: str, seed: int = SEED
) -> DataFrame:
    """Split the records 80/20 and publish the ``train`` and ``test`` tables. Only ``train`` is oversampled.

    Returns each published record with its ``label``, its split (``side``) and its number of ``copies`` in that split.
    """
    spark = contacts.sparkSession
    split = split_before_oversampling(contacts, seed=seed)
    with VersionedFolder(spark, output_folder).publish(seed=seed) as version:
        train_df, test_df = run_concurrently(
            spark,
            lambda: version.store(split.training_rows(), TRAIN),
            lambda: version.store(split.test_rows(), TEST),
        )
    records = train_df.filter(F.col("copy_no") == 1).unionByName(
        test_df, allowMissingColumns=True
    )
    copies = F.when(
        in_split(TRAIN) & (F.col("label") == 1), split.labelled(TRAIN).balance.ratio
    ).otherwise(1)
    return records.select(
        RECORD_ID, "label", "side", copies.cast("bigint").alias("copies")
    )
