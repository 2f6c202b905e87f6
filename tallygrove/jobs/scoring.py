"""Train and publish a classifier, and use a saved one to rank prospects for calling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.campaign.balancing import (
    SEED,
    TEST,
    TRAIN,
    in_split,
    split_before_oversampling,
)
from tallygrove.campaign.calibration import CALIBRATION, Calibration
from tallygrove.campaign.classifier import Classifier, with_call_order
from tallygrove.campaign.forest import DEFAULT_SETTINGS, ForestSettings
from tallygrove.campaign.records import RECORD_ID, label_contacts
from tallygrove.campaign.rules import extract_forest_rules
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.sources.versions import VersionedFolder, publish_table

_CALIBRATION_SPLIT_WEIGHTS = {TRAIN: 0.64, CALIBRATION: 0.16, TEST: 0.2}


def publish_classifier(
    contacts: DataFrame,
    model_folder: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    seed: int = SEED,
    *,
    allow_empty: bool = False,
) -> Classifier:
    """Fit the encoder and a class-balanced forest on all contacts, without tuning, and publish them together.

    Raises if there are no usable contacts, unless ``allow_empty`` is set; an empty classifier scores no rows.
    """
    classifier = Classifier.fit_on_all(contacts, settings, seed)
    with VersionedFolder(contacts.sparkSession, model_folder).publish() as version:
        classifier.save(contacts.sparkSession, version, allow_empty)
    return classifier


def publish_calibrated(
    contacts: DataFrame,
    model_folder: str,
    seed: int = SEED,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Fit a forest on 64% of the records and its calibration on 16%, and publish both with the encoder.

    Returns every record with its split (``side``), raw forest ``score`` and calibrated probability (``chance``).
    """
    spark = contacts.sparkSession
    split = split_before_oversampling(contacts, _CALIBRATION_SPLIT_WEIGHTS, seed)
    classifier = Classifier.fit(split.labelled(TRAIN), seed=seed)
    scored = classifier.score(split.labelled().records).select(
        RECORD_ID, "label", "side", "probability"
    )
    with VersionedFolder(spark, model_folder).publish() as version:
        classifier.save(spark, version, allow_empty)
        scored = version.store(scored, "predictions")
        calibration = Calibration.fit(scored.filter(in_split(CALIBRATION)))
        calibration.save(version)
    return calibration.with_chances(scored).withColumnRenamed("probability", "score")


def publish_rules(
    contacts: DataFrame, model_folder: str, output_folder: str
) -> DataFrame:
    """Publish the saved forest as readable decision rules, with each rule's coverage of the labelled contacts."""
    version = VersionedFolder(contacts.sparkSession, model_folder).require()
    return publish_table(
        extract_forest_rules(label_contacts(contacts).records, version), output_folder
    )


def load_classifier(spark: SparkSession, model_folder: str) -> Classifier:
    """Load the current version of the encoder and forest from ``model_folder``."""
    return Classifier.load(spark, VersionedFolder(spark, model_folder).require())


def publish_call_list(
    prospects: DataFrame, model_folder: str, output_folder: str
) -> DataFrame:
    """Score prospects with the saved classifier, rank them and publish the call list.

    If the classifier was saved with a calibration, the list also includes the calibrated probability (``chance``).
    """
    spark = prospects.sparkSession
    version = VersionedFolder(spark, model_folder).require()
    scored = Classifier.load(spark, version).score_prospects(prospects)
    calibration = Calibration.load(spark, version)
    with ScratchFolder(spark) as scratch:
        # Ranking scans its input twice, so materialize the scores to run inference only once.
        scored = scratch.materialize(
            calibration.with_chances(scored) if calibration.curve else scored, "scores"
        )
        return publish_table(with_call_order(scored), output_folder)
