"""Profile the campaign data before model training or scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.campaign.records import (
    are_fields_valid,
    count_labels,
    filter_valid_contacts,
)
from tallygrove.functions.metrics import ratio
from tallygrove.operators.quantiles import approximate_quantiles
from tallygrove.operators.ranking import rank_rows
from tallygrove.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, OUTCOME_COLUMN
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.sources.tables import create_small_table

# Every fifth percentile covers the cut points for 5, 10 and 20 equal-frequency bins.
BIN_PERCENTILES = tuple(range(5, 100, 5))


def audit_columns(contacts: DataFrame) -> DataFrame:
    """For each required field, count invalid values, rows rejected only because of it, and distinct valid values."""
    fields = (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, OUTCOME_COLUMN)
    invalid_field_count = sum(
        (~are_fields_valid(field)).cast("int") for field in fields
    )
    stack_args = ", ".join(
        (
            f"'{field}', {field}, NULL"
            if field in NUMERIC_COLUMNS
            else f"'{field}', NULL, {field}"
        )
        for field in fields
    )
    unpivoted = contacts.withColumn("sole_fault", invalid_field_count == 1).selectExpr(
        "sole_fault", f"stack({len(fields)}, {stack_args}) AS (field, number, text)"
    )
    value_counts = unpivoted.groupBy("field", "number", "text").agg(
        F.count("*").alias("rows"), F.count_if("sole_fault").alias("sole_fault_rows")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    is_null = F.col("number").isNull() & F.col("text").isNull()
    is_non_finite = F.coalesce(F.abs("number") >= float("inf"), F.lit(False))
    all_fields = create_small_table(contacts.sparkSession, zip(fields), "field string")
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            sum_if("rows", is_null).alias("null_rows"),
            sum_if("rows", is_non_finite).alias("non_finite_rows"),
            sum_if("sole_fault_rows", is_null | is_non_finite).alias("sole_fault_rows"),
            F.count_if(~is_null & ~is_non_finite).alias("distinct_values"),
        )
    )


def compute_numeric_quantiles(
    contacts: DataFrame, percentiles: Sequence[int] = BIN_PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of each numeric column's finite values, regardless of other fields' validity."""
    quantiles = approximate_quantiles(
        _unpivot_finite_values(contacts), "field", "value", percentiles
    )
    return quantiles.withColumnRenamed("quantile", "cut_point")


def subscription_rates(contacts: DataFrame) -> DataFrame:
    """Compute the positive (label 1) rate for each categorical value and its ``lift`` over the overall rate."""
    # Use ``stack``: with ``unpivot``, Spark does not recognize that both uses of the counts share the same scan.
    stack_args = ", ".join(f"'{field}', {field}" for field in CATEGORICAL_COLUMNS)
    unpivoted = filter_valid_contacts(contacts).selectExpr(
        OUTCOME_COLUMN,
        f"stack({len(CATEGORICAL_COLUMNS)}, {stack_args}) AS (field, category)",
    )
    rate = ratio(F.col("positive_rows"), F.col("contact_rows"))
    metrics = {"positive_rate": rate, "lift": ratio(rate, F.col("overall_rate"))}
    return (
        count_labels(unpivoted, "field", "category")
        .withColumns(metrics)
        .drop("overall_rate")
    )


def category_coverage(contacts: DataFrame, prospects: DataFrame) -> DataFrame:
    """Compare the frequency of each categorical value between valid contacts and prospects.

    Values marked ``unseen``, or drift between the two distributions, mean that the encoder should be refitted.
    """
    unpivoted = _union_contacts_and_prospects(
        filter_valid_contacts(contacts), prospects, CATEGORICAL_COLUMNS
    ).unpivot("is_contact", CATEGORICAL_COLUMNS, "field", "category")
    value_counts = _count_contacts_and_prospects(
        unpivoted.filter(F.col("category").isNotNull()), "field", "category"
    )

    def compute_share(count_col: str) -> Column:
        return ratio(
            F.col(count_col), F.sum(count_col).over(Window.partitionBy("field"))
        )

    return value_counts.withColumns(
        {
            "contact_share": compute_share("contact_rows"),
            "prospect_share": compute_share("prospect_rows"),
            "unseen": F.col("contact_rows") == 0,
        }
    )


def numeric_drift(contacts: DataFrame, prospects: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between valid contacts and prospects for each numeric column.

    ``distance`` is the maximum difference between the two empirical CDFs of finite values, and ``at_value`` is
    the smallest value at which it occurs. Both are null unless both datasets have values.
    """
    unpivoted = _unpivot_finite_values(
        _union_contacts_and_prospects(
            filter_valid_contacts(contacts), prospects, NUMERIC_COLUMNS
        ),
        "is_contact",
    )
    value_counts = ScratchFolder(contacts.sparkSession).materialize(
        _count_contacts_and_prospects(unpivoted, "field", "value"), "values"
    )
    # One row per numeric column.
    sample_sizes = value_counts.groupBy("field").agg(
        F.sum("contact_rows").alias("contact_values"),
        F.sum("prospect_rows").alias("prospect_values"),
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    # Scaling by both sample sizes makes the steps integers that sum to 0 per field. A single global running sum
    # therefore resets at each field boundary, and no field has to be processed by a single task.
    step = multiply_as_decimal("contact_rows", "prospect_values") - multiply_as_decimal(
        "prospect_rows", "contact_values"
    )
    steps = value_counts.join(F.broadcast(sample_sizes), "field").withColumn(
        "step", step
    )
    cdf_gaps = rank_rows(
        steps, [F.asc("field"), F.asc("value")], "place", accumulate="step"
    )
    max_gaps = cdf_gaps.groupBy("field", "contact_values", "prospect_values").agg(
        F.min(
            F.struct((-F.abs("cumulative_step")).alias("negated_gap"), "value")
        ).alias("widest")
    )
    distance = ratio(
        F.abs("widest.negated_gap"),
        multiply_as_decimal("contact_values", "prospect_values"),
    )
    metrics = {
        "distance": distance,
        "at_value": F.when(distance.isNotNull(), F.col("widest.value")),
    }
    return max_gaps.withColumns(metrics).drop("widest")


def _unpivot_finite_values(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.unpivot(id_cols, NUMERIC_COLUMNS, "field", "value").filter(
        F.abs("value") < float("inf")
    )


def _union_contacts_and_prospects(
    contacts: DataFrame, prospects: DataFrame, fields: Sequence[str]
) -> DataFrame:
    return contacts.select(*fields, F.lit(True).alias("is_contact")).union(
        prospects.select(*fields, F.lit(False))
    )


def _count_contacts_and_prospects(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if("is_contact").alias("contact_rows"),
        F.count_if(~F.col("is_contact")).alias("prospect_rows"),
    )
