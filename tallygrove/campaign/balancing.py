"""Balance classes by oversampling and split rows into training and test sets.

The order matters. Oversampling first puts copies of the same record in both splits, leaking training data
into the test set. Splitting first and oversampling only the training set avoids this.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.campaign.records import (
    RECORD_ID,
    LabelledDataset,
    select_top_two_outcomes,
    filter_valid_contacts,
)
from tallygrove.functions.draws import weighted_choice, hash_uniform
from tallygrove.operators.repetition import repeat_rows
from tallygrove.schemas import OUTCOME_COLUMN

SEED = 42

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_TEST_WEIGHTS = {TRAIN: 0.8, TEST: 0.2}
# Splits the training share of TRAIN_TEST_WEIGHTS 80/20 into training and validation.
TRAIN_VALIDATION_TEST_WEIGHTS = {TRAIN: 0.64, VALIDATION: 0.16, TEST: 0.2}


def in_split(*splits: str) -> Column:
    return F.col("side").isin(*splits)


def assign_record_splits(
    records: DataFrame, weights: Mapping[str, float], seed: int = SEED
) -> DataFrame:
    """Add the split column ``side`` by hashing the record id, so new records never change existing assignments."""
    return records.withColumn(
        "side", weighted_choice(hash_uniform(RECORD_ID, seed=seed), weights)
    )


def random_split_per_copy(weights: Mapping[str, float], seed: int = SEED) -> Column:
    """Return an expression that assigns each copy of a record to a split independently."""
    return weighted_choice(hash_uniform(RECORD_ID, "copy_no", seed=seed), weights)


def assign_copy_splits(
    copies: DataFrame, weights: Mapping[str, float], seed: int = SEED
) -> DataFrame:
    """Add the split column ``side``, assigned independently for each copy."""
    return copies.withColumn("side", random_split_per_copy(weights, seed))


def oversample(dataset: LabelledDataset) -> DataFrame:
    """Return label 0 records once and label 1 records ``ratio`` times, numbered by ``copy_no``."""
    return repeat_rows(
        dataset.records, dataset.balance.times(), most=dataset.balance.ratio
    )


def flag_leaked_records(split_df: DataFrame) -> DataFrame:
    """Return ``record_id``, ``label`` and ``leaked``, which flags records in both the test split and another split."""
    leaked = F.bool_or(in_split(TEST)) & F.bool_or(~in_split(TEST))
    return split_df.groupBy(RECORD_ID, "label").agg(leaked.alias("leaked"))


def split_after_oversampling(dataset: LabelledDataset, seed: int = SEED) -> DataFrame:
    """Oversample, then assign each copy a split (``side``) and flag records that ``leaked`` into both splits."""

    def oversample_and_split(records: DataFrame) -> DataFrame:
        return assign_copy_splits(
            oversample(LabelledDataset(records, dataset.balance)),
            TRAIN_TEST_WEIGHTS,
            seed,
        )

    # Splits are deterministic and can be recomputed, so leakage is detected per record without shuffling or joining copies.
    records = dataset.records.select(RECORD_ID, "label")
    positives = flag_leaked_records(
        oversample_and_split(records.filter(F.col("label") == 1))
    )
    negatives = records.filter(F.col("label") == 0).withColumn("leaked", F.lit(False))
    return oversample_and_split(negatives.union(positives)).select(
        RECORD_ID, "copy_no", "label", "side", "leaked"
    )


@dataclass(frozen=True)
class RecordSplit:
    """Valid contacts with their split (``side``), assigned before oversampling.

    ``sizes`` maps the outcomes for label 0 and label 1 to their record counts per split.
    """

    rows: DataFrame
    sizes: dict[str, dict[str, int]]

    def labelled(self, *splits: str) -> LabelledDataset:
        """Return the labelled records in ``splits``, or in all splits if none is given."""
        frequencies = {
            outcome: sum(counts[split] for split in splits or counts)
            for outcome, counts in self.sizes.items()
        }
        return LabelledDataset.of(
            self.rows.filter(in_split(*splits)) if splits else self.rows, frequencies
        )

    def training_rows(self) -> DataFrame:
        """Return the oversampled training split."""
        return oversample(self.labelled(TRAIN))

    def test_rows(self) -> DataFrame:
        """Return the test split without oversampling."""
        return self.labelled(TEST).records


def split_before_oversampling(
    contacts: DataFrame,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    seed: int = SEED,
) -> RecordSplit:
    """Split by record to prevent train/test leakage. Labels and split sizes are computed in a single pass."""
    split_df = assign_record_splits(filter_valid_contacts(contacts), weights, seed)
    counts = split_df.groupBy(OUTCOME_COLUMN).agg(
        F.count("*").alias("count"),
        *(F.count_if(in_split(split)).alias(split) for split in weights),
    )
    outcomes = select_top_two_outcomes(counts).collect()
    return RecordSplit(
        split_df,
        {
            row[OUTCOME_COLUMN]: {split: row[split] for split in weights}
            for row in outcomes
        },
    )
