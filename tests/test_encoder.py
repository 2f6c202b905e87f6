"""Tests comparing the encoder with hand-written vectors and equivalent MLlib stages."""

import logging

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from tallygrove.campaign import encoder as encoder_module
from tallygrove.campaign.encoder import (
    Encoder,
    describe_features,
    encode_prospects,
    to_sparse_entries,
)
from tallygrove.campaign.portable import as_mllib_stages
from tallygrove.campaign.records import filter_valid_contacts
from tallygrove.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tallygrove.sources.tables import read_table
from tests.datasets import make_contact, make_df, write_text
from tests.support import assert_rows

ONES = [1.0] * len(NUMERIC_COLUMNS)


@pytest.fixture(params=["narrow", "wide", "joined"])
def narrow_or_wide(request, monkeypatch):
    if request.param == "wide":
        monkeypatch.setattr(encoder_module, "MAX_READY_MADE_INDICATORS", 0)
    if request.param == "joined":
        monkeypatch.setattr(encoder_module, "MAX_PLAN_VALUES", 1)


def make_contacts_with_jobs(spark, jobs):
    return make_df(
        spark,
        "bank_contacts",
        [make_contact(record_id, job=job) for record_id, job in enumerate(jobs)],
    )


def test_categories_are_ordered_by_frequency_then_code_point(spark):
    encoder = Encoder.fit(
        make_contacts_with_jobs(spark, ["\U0001f3e6", "b", "Ａ", "", "c", "c", "B"])
    )
    assert encoder.values("job") == ["c", "", "B", "b", "Ａ", "\U0001f3e6"]


@pytest.mark.usefixtures("narrow_or_wide")
def test_last_and_unseen_categories_encode_as_all_zeros(spark):
    encoder = Encoder.fit(make_contacts_with_jobs(spark, "baccd"))
    vectors = encoder.with_features(make_contacts_with_jobs(spark, "cabdz")).select(
        "job", "features"
    )
    one_hot_by_job = {
        "c": [1, 0, 0],
        "a": [0, 1, 0],
        "b": [0, 0, 1],
        "d": [0, 0, 0],
        "z": [0, 0, 0],
    }
    assert_rows(
        vectors, [(job, ONES + one_hot) for job, one_hot in one_hot_by_job.items()]
    )


@pytest.mark.usefixtures("narrow_or_wide")
def test_incomplete_status_takes_precedence_over_unseen(spark):
    prospects = [
        make_contact(1),
        make_contact(2, job="z"),
        make_contact(3, job="z", age=float("nan")),
        make_contact(4, loan=None),
    ]
    encoded_df = encode_prospects(
        make_df(spark, "bank_prospects", prospects),
        Encoder.fit(make_contacts_with_jobs(spark, "ab")),
    )
    assert_rows(
        encoded_df,
        [
            (1, "ok", [*ONES, 1]),
            (2, "unseen", None),
            (3, "incomplete", None),
            (4, "incomplete", None),
        ],
    )


def test_long_values_and_control_characters_are_distinct_categories(spark):
    jobs = ["\x00", '"\n\\', "x" * 100_000, "x" * 100_001]
    vectors = make_contacts_with_jobs(spark, jobs).select(
        "record_id", Encoder.fit(make_contacts_with_jobs(spark, jobs)).features()
    )
    assert_rows(
        vectors,
        [(index, ONES + [slot == index for slot in range(3)]) for index in range(4)],
    )


def test_vectors_and_labels_match_fitted_mllib_pipeline(spark, medium_data):
    contacts = filter_valid_contacts(read_table(spark, medium_data, "bank_contacts"))
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_COLUMNS]
        for suffix in ("index", "indicators")
    )
    stages = [
        StringIndexer(
            inputCols=[*CATEGORICAL_COLUMNS, "y"], outputCols=[*index_cols, "label"]
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*NUMERIC_COLUMNS, *one_hot_cols], outputCol="features"
        ),
    ]
    expected = Pipeline(stages=stages).fit(contacts).transform(contacts)
    encoder = Encoder.fit(contacts)
    assert_rows(
        contacts.select("record_id", encoder.features(), encoder.label()),
        expected.select("record_id", vector_to_array("features"), "label"),
    )


def test_exported_stages_skip_or_raise_on_invalid_rows(spark):
    encoder = Encoder.fit(make_contacts_with_jobs(spark, "ab"))
    contacts = make_df(
        spark,
        "bank_contacts",
        [make_contact(1), make_contact(2, job="z"), make_contact(3, age=None)],
    )
    assert_rows(
        as_mllib_stages(spark, encoder, "skip").transform(contacts).select("record_id"),
        [(1,)],
    )
    with pytest.raises(Exception, match="Unseen label|null while assembling"):
        as_mllib_stages(spark, encoder).transform(contacts).collect()


def test_exported_stages_label_contacts_and_allow_missing_outcome_column(
    spark, odd_data
):
    contacts = filter_valid_contacts(read_table(spark, odd_data, "bank_contacts"))
    encoder = Encoder.fit(contacts)
    stages = as_mllib_stages(spark, encoder)
    assert_rows(
        stages.transform(contacts).select("record_id", "label"),
        contacts.select("record_id", encoder.label()),
    )
    assert_rows(
        stages.transform(contacts.drop("y")).select(
            "record_id", vector_to_array("features")
        ),
        contacts.select("record_id", encoder.features()),
    )


def test_high_cardinality_column_gets_one_slot_per_category_except_last(spark):
    contacts = make_contacts_with_jobs(spark, (f"{i:04}" for i in range(1_500)))
    entries = to_sparse_entries(contacts, Encoder.fit(contacts)).selectExpr(
        "record_id", "vector_size", "get(slots, 9)"
    )
    assert_rows(
        entries, [*((i, 1_508, 9 + i) for i in range(1_499)), (1_499, 1_508, None)]
    )
    assert_rows(
        describe_features(contacts).filter("slot > 1506"),
        [(1_507, "job", "1498", 1, 1 / 1_500)],
    )
