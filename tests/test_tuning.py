"""Tests for the grid search optimizations against individually fitted and evaluated random forests."""

import threading

import numpy as np
import pytest
from tallygrove.campaign.balancing import oversample
from tallygrove.campaign.encoder import Encoder
from tallygrove.campaign.forest import fit_forest, training_set, with_scores
from tallygrove.campaign.records import label_contacts
from tallygrove.campaign.studies import field_importances
from tests.datasets import (
    make_contact,
    append_parquet_file,
    make_df,
    make_learnable_contacts,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def copies(spark):
    labelled = label_contacts(
        make_df(spark, "bank_contacts", make_learnable_contacts(900))
    )
    return oversample(labelled).select(
        "record_id", "copy_no", "label", Encoder.fit(labelled.records).features()
    )


@pytest.fixture(scope="module")
def fitting(copies):
    with training_set(copies.filter("record_id < 700"), size=1200) as train_data:
        yield train_data


@pytest.fixture(scope="module")
def validation(copies):
    return copies.filter("record_id >= 700")


@pytest.fixture(scope="module")
def one_rare_value_matters(tmp_path_factory):
    rows = (
        make_contact(
            i,
            "yes" if i % 1000 == 0 or i % 8 == 1 else "no",
            loan="a" if i % 1000 else "b",
        )
        for i in range(20_000)
    )
    return append_parquet_file(tmp_path_factory.mktemp("rare"), "bank_contacts", rows)


@pytest.mark.parametrize("seed", [42, 1, 2])
def test_forest_splits_on_category_too_rare_for_binning_sample(
    spark, one_rare_value_matters, seed
):
    importances_df = field_importances(spark.read.parquet(one_rare_value_matters), seed)
    assert_rows(importances_df.filter("place = 1"), [("loan", 1.0, 1)])


def test_forest_is_independent_of_input_partitioning(copies, fitting, validation):
    with training_set(
        copies.filter("record_id < 700").repartition(5, "label", "copy_no"), size=1200
    ) as train_data:
        assert_rows(
            with_scores(validation, fit_forest(train_data)),
            with_scores(validation, fit_forest(fitting)),
        )
