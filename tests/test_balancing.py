"""Tests for labelling, oversampling and both train/test split strategies."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallygrove.campaign.balancing import (
    oversample,
    split_after_oversampling,
    split_before_oversampling,
)
from tallygrove.campaign.records import ClassBalance, class_balance, label_contacts
from tallygrove.functions.draws import weighted_choice
from tallygrove.jobs.splitting import publish_split
from tallygrove.plans import classes
from tallygrove.sources.tables import read_table
from tallygrove.sources.versions import read_published
from tests.datasets import make_contact, make_df
from tests.support import assert_rows, assert_proportion, run_checked_query


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_contacts_with_outcomes(spark, outcomes):
    return make_df(
        spark,
        "bank_contacts",
        [make_contact(record_id, y) for record_id, y in enumerate(outcomes)],
    )


def test_outcome_frequency_ties_are_broken_by_code_point(spark):
    labelled = label_contacts(
        make_contacts_with_outcomes(spark, ["yes", "no", "YES", None])
    )
    assert labelled.balance == ClassBalance(1, 1)
    assert_rows(labelled.records.select("y", "label"), [("YES", 0), ("no", 1)])


def test_single_class_has_null_ratio_and_is_not_oversampled(spark):
    contacts = make_contacts_with_outcomes(spark, ["no", "no", None, None, None])
    assert_rows(class_balance(contacts), [(2, 0, 0, 3, None, None)])
    assert_rows(
        oversample(label_contacts(contacts)).select("record_id", "copy_no", "label"),
        [(0, 1, 0), (1, 1, 0)],
    )


def test_weighted_choice_requires_probabilities_to_sum_to_one(spark):
    with pytest.raises(ValueError, match="add up"):
        weighted_choice(F.lit(0.5), {"train": 0.8, "test": 0.3})


def test_copies_are_split_independently_and_leakage_is_flagged(spark, data_dir):
    copies = run_checked_query(
        classes.split_after_oversampling, spark, data_dir
    ).collect()
    assert_rows(
        [copy[:3] for copy in copies],
        run_checked_query(classes.oversample_minority, spark, data_dir),
    )
    for label in (0, 1):
        assert_proportion(
            [copy.side == "train" for copy in copies if copy.label == label], 0.8
        )

    splits_by_record = defaultdict(set)
    for copy in copies:
        splits_by_record[copy.record_id].add(copy.side)
    assert all(
        copy.leaked == (len(splits_by_record[copy.record_id]) == 2) for copy in copies
    )
    ratio = max(copy.copy_no for copy in copies)
    leak_flags = [copy.leaked for copy in copies if copy.label == copy.copy_no == 1]
    assert_proportion(leak_flags, 1 - 0.8**ratio - 0.2**ratio)


def test_only_training_split_is_oversampled(spark, data_dir, tmp_path):
    assignments = run_checked_query(
        classes.split_before_oversampling, spark, data_dir
    ).collect()
    for label in (0, 1):
        assert_proportion(
            [row.side == "train" for row in assignments if row.label == label], 0.8
        )
    train_counts = Counter(row.label for row in assignments if row.side == "train")
    assert all(
        row.copies
        == (train_counts[0] // train_counts[row.label] if row.side == "train" else 1)
        for row in assignments
    )

    assert_rows(
        publish_split(read_table(spark, data_dir, "bank_contacts"), str(tmp_path)),
        assignments,
    )
    for split in ("train", "test"):
        published_df = read_published(spark, str(tmp_path), split)
        expected = [
            (row.record_id, row.copies) for row in assignments if row.side == split
        ]
        assert_rows(published_df.groupBy("record_id").count(), expected)


def test_split_assignment_is_independent_of_partitioning_and_other_records(
    spark, small_data
):
    contacts = read_table(spark, small_data, "bank_contacts")
    shuffled = contacts.repartition(5, "age").sortWithinPartitions("job")
    assert_rows(
        split_after_oversampling(label_contacts(shuffled)),
        split_after_oversampling(label_contacts(contacts)),
    )

    def collect_assignments(df, **options):
        return set(
            split_before_oversampling(df, **options).labelled().records.collect()
        )

    assert collect_assignments(shuffled.filter("age < 50")) < collect_assignments(
        contacts
    )
    assert collect_assignments(contacts, seed=7) != collect_assignments(contacts)
