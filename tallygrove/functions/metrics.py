"""Ratios and classification metrics computed from count columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double if ``denominator`` is positive, otherwise null."""
    return F.when(
        denominator > 0,
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double if ``denominator`` is positive, otherwise 0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def f1(tp: Column, errors: Column) -> Column:
    """Return the F1 score of one class; ``errors`` is the sum of false positives and false negatives."""
    return ratio_or_zero(tp * 2, tp * 2 + errors)


def weighted_f1(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the mean F1 score of both classes, weighted by support."""
    positives = tp + fn
    negatives = fp + tn
    errors = fp + fn
    return ratio_or_zero(
        positives * f1(tp, errors) + negatives * f1(tn, errors), positives + negatives
    )
