"""Validate contacts for training and assign their labels.

A contact is *valid* if its outcome and all categorical fields are non-null and all numeric fields are finite.
Label 0 is the most frequent outcome among valid contacts and label 1 the second; rarer outcome values get no
label. Strings are compared exactly, and ties are broken by ascending code point order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.schemas import (
    CALL_DURATION_COLUMN,
    CATEGORICAL_COLUMNS,
    CONTACT_FIELDS,
    NUMERIC_COLUMNS,
    OUTCOME_COLUMN,
)

RECORD_ID = "record_id"


@dataclass(frozen=True)
class ClassBalance:
    """Row counts of both classes, and the oversampling ratio and total derived from them."""

    negatives: int
    positives: int

    @property
    def rows(self) -> int:
        return self.negatives + self.positives

    @property
    def ratio(self) -> int:
        """The oversampling factor for label 1: negatives per positive, rounded down, and at least 1."""
        return max(self.negatives // self.positives, 1) if self.positives else 1

    @property
    def copies(self) -> int:
        return self.negatives + self.ratio * self.positives

    def times(self) -> Column:
        """Return each row's repeat count for oversampling, based on its ``label``."""
        return F.when(F.col("label") == 1, self.ratio).otherwise(1)


@dataclass(frozen=True)
class LabelledDataset:
    """Records with a unique ``record_id`` and a ``label`` of 0 or 1, together with their class counts."""

    records: DataFrame
    balance: ClassBalance

    @classmethod
    def of(
        cls, valid_df: DataFrame, outcome_counts: Mapping[str, int]
    ) -> LabelledDataset:
        """Label ``valid_df``, mapping the first two outcomes in ``outcome_counts`` to 0 and 1."""
        (negative_outcome, negatives), (positive_outcome, positives) = [
            *outcome_counts.items(),
            (None, 0),
            (None, 0),
        ][:2]
        outcome = F.col(OUTCOME_COLUMN)
        records = valid_df.filter(outcome.isin(negative_outcome, positive_outcome))
        return cls(
            records.withColumn(
                "label", outcome.eqNullSafe(positive_outcome).cast("int")
            ),
            ClassBalance(negatives, positives),
        )


def are_fields_valid(*fields: str) -> Column:
    """Check that all ``fields`` are non-null and the numeric ones are finite. The result is never null."""
    not_null_checks = [f"{field} IS NOT NULL" for field in fields]
    # Spark orders NaN above infinity, so this one comparison excludes both.
    finite_checks = [
        f"abs({field}) < double('Infinity')"
        for field in fields
        if field in NUMERIC_COLUMNS
    ]
    return F.expr(" AND ".join(not_null_checks + finite_checks))


def is_valid_contact() -> Column:
    return are_fields_valid(*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, OUTCOME_COLUMN)


def faulty_fields() -> Column:
    """Return the ``faulty_fields`` column: the names of a contact's invalid fields, in file order."""
    required_fields = [
        name for name in CONTACT_FIELDS.names if name != CALL_DURATION_COLUMN
    ]
    return F.array_compact(
        F.array(*(F.when(~are_fields_valid(name), name) for name in required_fields))
    ).alias("faulty_fields")


def filter_valid_contacts(contacts: DataFrame) -> DataFrame:
    """Return the valid contacts, without the call duration column."""
    return contacts.filter(is_valid_contact()).drop(CALL_DURATION_COLUMN)


def _order_by_frequency() -> list[Column]:
    return [F.desc("count"), F.asc(OUTCOME_COLUMN)]


def select_top_two_outcomes(outcome_counts: DataFrame) -> DataFrame:
    """Given one row per outcome with its ``count``, return the two most frequent: label 0, then label 1."""
    return outcome_counts.orderBy(_order_by_frequency()).limit(2)


def label_contacts(contacts: DataFrame) -> LabelledDataset:
    """Return the valid contacts that have one of the two most frequent outcomes, with their ``label``."""
    valid_df = filter_valid_contacts(contacts)
    return LabelledDataset.of(
        valid_df,
        dict(
            select_top_two_outcomes(valid_df.groupBy(OUTCOME_COLUMN).count()).collect()
        ),
    )


def count_labels(valid_df: DataFrame, *keys: str) -> DataFrame:
    """Count the labelled rows (``contact_rows``) and positives (``positive_rows``) per group of ``valid_df``.

    ``overall_rate`` is the positive rate across all groups. The labels are derived from the same counts, so
    the input is scanned only once; the windows and the broadcast cover only the top two outcomes.
    """
    counts = valid_df.groupBy(*keys, OUTCOME_COLUMN).count()
    top_outcomes = select_top_two_outcomes(
        counts.groupBy(OUTCOME_COLUMN).agg(F.sum("count").alias("count"))
    )
    ranked = top_outcomes.withColumn(
        "label", F.row_number().over(Window.orderBy(_order_by_frequency())) - 1
    )
    contact_rows = F.sum("count")
    positive_rows = F.sum(F.col("count") * F.col("label"))
    global_window = Window.partitionBy()
    labels = ranked.select(
        OUTCOME_COLUMN,
        "label",
        (positive_rows.over(global_window) / contact_rows.over(global_window)).alias(
            "overall_rate"
        ),
    )
    return (
        counts.join(F.broadcast(labels), OUTCOME_COLUMN)
        .groupBy(*keys, "overall_rate")
        .agg(contact_rows.alias("contact_rows"), positive_rows.alias("positive_rows"))
    )


def class_balance(contacts: DataFrame) -> DataFrame:
    """Return one row with the class, unlabelled and invalid counts, and the oversampling ratio for label 1."""
    outcome_counts = contacts.groupBy(
        F.when(is_valid_contact(), F.col(OUTCOME_COLUMN)).alias(OUTCOME_COLUMN)
    ).count()
    is_invalid = F.col(OUTCOME_COLUMN).isNull()
    sort_order = [is_invalid, *_order_by_frequency()]
    label = F.when(~is_invalid, F.row_number().over(Window.orderBy(sort_order)) - 1)
    label_counts = (
        outcome_counts.orderBy(sort_order)
        .limit(2)
        .select(label.cast("string").alias("kind"), "count")
    )
    validity_counts = outcome_counts.select(
        F.when(is_invalid, "unusable").otherwise("usable").alias("kind"), "count"
    )

    def count_rows(kind: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0)
        )

    counts = label_counts.union(validity_counts).agg(
        count_rows("0").alias("negatives"),
        count_rows("1").alias("positives"),
        (count_rows("usable") - count_rows("0") - count_rows("1")).alias("other_rows"),
        count_rows("unusable").alias("unusable_rows"),
    )
    return counts.withColumn(
        "ratio", F.expr("negatives div nullif(positives, 0)")
    ).withColumn(
        "balanced_rows", F.col("negatives") + F.col("ratio") * F.col("positives")
    )
