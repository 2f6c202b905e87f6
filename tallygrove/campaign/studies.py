"""Experiments using a random forest with default hyperparameters. No models or results are saved."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.campaign.balancing import (
    SEED,
    TEST,
    TRAIN,
    TRAIN_TEST_WEIGHTS,
    RecordSplit,
    flag_leaked_records,
    in_split,
    random_split_per_copy,
    split_before_oversampling,
)
from tallygrove.campaign.classifier import Classifier
from tallygrove.campaign.encoder import Encoder
from tallygrove.campaign.evaluation import (
    CONFUSION_COLUMNS,
    Confusion,
    call_gains,
    sweep_thresholds,
)
from tallygrove.campaign.forest import fit_forest, training_set, with_scores
from tallygrove.campaign.records import RECORD_ID
from tallygrove.operators.repetition import repeat_rows
from tallygrove.session import run_concurrently
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.sources.tables import create_small_table


def holdout_predictions(contacts: DataFrame, seed: int = SEED) -> DataFrame:
    """Score all labelled records with a forest fitted on the training split only."""
    split, classifier = _fit_on_train_split(contacts, seed)
    return classifier.score(split.labelled().records).select(
        RECORD_ID, "label", "side", "probability", "prediction"
    )


def holdout_threshold_sweep(contacts: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the confusion counts and weighted F1 for each decision threshold on the test split."""
    split, classifier = _fit_on_train_split(contacts, seed)
    labelled_rows = (
        F.lit(split.labelled().balance.rows).cast("bigint").alias("labelled_rows")
    )
    sweep = sweep_thresholds(classifier.score(split.test_rows()))
    return sweep.select(
        "threshold_pct", labelled_rows, "tp", "fp", "fn", "tn", "weighted_f1"
    )


def holdout_gains(contacts: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the gains table for the test split: subscribers reached by calling each successive decile."""
    split, classifier = _fit_on_train_split(contacts, seed)
    scored = classifier.score(split.test_rows()).select(
        RECORD_ID, "label", "probability"
    )
    # Ranking reads its input twice, so materialize the scores to run inference only once.
    scored = ScratchFolder(contacts.sparkSession).materialize(scored, "scores")
    return call_gains(
        scored,
        size=split.labelled(TEST).balance.rows,
        repeats=split.labelled(TRAIN).balance.ratio,
    )


def field_importances(contacts: DataFrame, seed: int = SEED) -> DataFrame:
    """Rank the fields by feature importance in a forest fitted on all records with class balancing."""
    importances = Classifier.fit_on_all(contacts, seed=seed).field_importances()
    rows = [
        (field, importance, rank)
        for rank, (field, importance) in enumerate(importances.items(), start=1)
    ]
    return create_small_table(
        contacts.sparkSession, rows, "field string, importance double, place int"
    )


def compare_balancing(contacts: DataFrame, seed: int = SEED) -> DataFrame:
    """Compare test results with no oversampling, oversampling before the split, and oversampling after it."""
    split = split_before_oversampling(contacts, seed=seed)
    labelled = split.labelled()
    train_balance = split.labelled(TRAIN).balance
    overall_balance = labelled.balance
    # Per strategy: each record's repeat count, each copy's split assignment, and the training set size.
    strategies = {
        "none": (F.lit(1), F.col("side"), train_balance.rows),
        "before_split": (
            overall_balance.times(),
            random_split_per_copy(TRAIN_TEST_WEIGHTS, seed),
            overall_balance.copies * TRAIN_TEST_WEIGHTS[TRAIN],
        ),
        "after_split": (
            F.when(in_split(TRAIN), train_balance.times()).otherwise(1),
            F.col("side"),
            train_balance.copies,
        ),
    }
    encoder = Encoder.fit(labelled.records)
    records = encoder.indexed(labelled.records)
    features = encoder.features()

    def evaluate_strategy(strategy: str) -> tuple:
        repeat_count, split_col, training_size = strategies[strategy]
        with training_set(
            records, training_size, features, repeat_count, chosen=split_col == TRAIN
        ) as train_df:
            forest = fit_forest(train_df, seed=seed)
        oversampled = repeat_rows(
            records, repeat_count, max(overall_balance.ratio, train_balance.ratio)
        ).withColumn("side", split_col)
        confusion = Confusion.count(
            with_scores(
                oversampled.filter(in_split(TEST)).select("label", features), forest
            )
        )
        return (
            strategy,
            labelled.balance.rows,
            flag_leaked_records(oversampled).filter("leaked").count(),
            *astuple(confusion),
        )

    spark = contacts.sparkSession
    schema = f"balancing string, labelled_rows bigint, leaked_records bigint, {CONFUSION_COLUMNS}"
    return create_small_table(
        spark,
        run_concurrently(
            spark, *(partial(evaluate_strategy, strategy) for strategy in strategies)
        ),
        schema,
    )


def _fit_on_train_split(
    contacts: DataFrame, seed: int
) -> tuple[RecordSplit, Classifier]:
    split = split_before_oversampling(contacts, seed=seed)
    return split, Classifier.fit(split.labelled(TRAIN), seed=seed)
