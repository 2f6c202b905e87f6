"""Tests for the training and scoring jobs: saved outputs and input validation."""

from pathlib import Path

import pytest
from tallygrove.errors import TrainingDataError
from tallygrove.jobs.scoring import publish_call_list, publish_classifier
from tallygrove.sources.versions import read_published
from tests.datasets import make_contact, make_df, make_learnable_contacts, write_text
from tests.support import assert_rows

TABLE_COLUMNS = "features array<double>, label double"


def finished_versions(directory):
    return sorted(marker.parent.name for marker in Path(directory).glob("*/_FINISHED"))


def test_call_list_scores_match_in_memory_classifier(spark, tmp_path):
    classifier = publish_classifier(
        make_df(spark, "bank_contacts", make_learnable_contacts(500)),
        f"{tmp_path}/model",
    )
    prospects_df = make_df(spark, "bank_prospects", make_learnable_contacts(60, seed=2))
    publish_call_list(
        prospects_df.filter("prospect_id < 5"), f"{tmp_path}/model", f"{tmp_path}/calls"
    )
    publish_call_list(prospects_df, f"{tmp_path}/model", f"{tmp_path}/calls")
    assert_rows(
        read_published(spark, f"{tmp_path}/calls").drop("call_order"),
        classifier.score_prospects(prospects_df),
    )


def test_probabilities_are_zero_without_positive_labels(spark, tmp_path):
    rows = [make_contact(i, age=float(i)) for i in range(30)]
    classifier = publish_classifier(
        make_df(spark, "bank_contacts", rows), str(tmp_path)
    )
    assert_rows(
        classifier.score_prospects(make_df(spark, "bank_prospects", rows[:1])),
        [(0, "ok", 0.0, 0)],
    )
    assert set(classifier.field_importances().values()) == {0.0}


def test_training_raises_without_valid_contacts(spark, tmp_path):
    with pytest.raises(TrainingDataError, match="no rows"):
        publish_classifier(
            make_df(spark, "bank_contacts", [make_contact(1, age=None)]), str(tmp_path)
        )
