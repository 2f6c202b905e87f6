"""Reconciliation checks for exclusions, double counting and rounding errors in the overrun reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.operators.joins import skew_join, measure_key_skew
from tallygrove.schemas import EXECUTIONS, NO_ID, WHOLE_UNITS, WHOLE_UNITS_TOTAL
from tallygrove.sources.tables import create_small_table
from tallygrove.spending.totals import (
    INSTITUTION_KEY,
    NAME_COLUMNS,
    eligible_executions,
    difference,
    has_amounts,
    institution_overruns,
    is_overpaid,
    money_sum,
    is_valid_id,
    or_zero,
    registered_institutions,
)

COVERAGE_OUTCOMES = (
    "null_institution",
    "no_institution",
    "unregistered",
    "missing_amount",
    "reported",
    "within_contract",
)


def compute_coverage(institutions: DataFrame, executions: DataFrame) -> DataFrame:
    """Aggregate all executions and their amounts by the first matching outcome in ``COVERAGE_OUTCOMES``."""

    def aggregate_metrics(condition: Column) -> Column:
        return F.struct(
            F.count_if(condition).alias("execution_rows"),
            money_sum(F.when(condition, F.col("valor_contrato"))).alias("contracted"),
            money_sum(F.when(condition, F.col("valor_total"))).alias("paid"),
        )

    totals_by_id = executions.groupBy(INSTITUTION_KEY).agg(
        aggregate_metrics(has_amounts()).alias("priced"),
        aggregate_metrics(~has_amounts()).alias("unpriced"),
    )
    registered_ids = (
        registered_institutions(institutions)
        .select(INSTITUTION_KEY)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    unpivoted = totals_by_id.join(registered_ids, INSTITUTION_KEY, "left").select(
        INSTITUTION_KEY,
        "known",
        (F.col("priced.paid") - F.col("priced.contracted")).alias("overrun"),
        F.stack(F.lit(2), F.lit(True), "priced", F.lit(False), "unpriced").alias(
            "has_amounts", "figures"
        ),
    )
    outcome = (
        F.when(F.col(INSTITUTION_KEY).isNull(), "null_institution")
        .when(F.col(INSTITUTION_KEY) == NO_ID, "no_institution")
        .when(F.col("known").isNull(), "unregistered")
        .when(~F.col("has_amounts"), "missing_amount")
        .when(is_overpaid(), "reported")
        .otherwise("within_contract")
    )
    all_outcomes = create_small_table(
        executions.sparkSession, zip(COVERAGE_OUTCOMES), "outcome string"
    )
    return (
        unpivoted.select(outcome.alias("outcome"), "figures.*")
        .unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in ("execution_rows", "contracted", "paid")
            )
        )
    )


def find_unregistered_payees(
    institutions: DataFrame, executions: DataFrame
) -> DataFrame:
    """Return ids that were paid but are missing from the registry, and therefore from both reports."""
    payees = (
        executions.filter(is_valid_id(INSTITUTION_KEY))
        .groupBy(INSTITUTION_KEY)
        .agg(
            F.count("*").alias("execution_rows"),
            F.min("data_assinatura").alias("first_signed"),
            F.max("data_assinatura").alias("last_signed"),
            money_sum(difference()).alias("overrun"),
        )
    )
    return payees.join(
        registered_institutions(institutions).select(INSTITUTION_KEY).distinct(),
        INSTITUTION_KEY,
        "left_anti",
    )


def find_rounding_discrepancies(executions: DataFrame) -> DataFrame:
    """Return ids whose overrun changes when amounts are cast to whole units of at most ten digits."""
    rounded_difference = F.col("valor_total").try_cast(WHOLE_UNITS) - F.col(
        "valor_contrato"
    ).try_cast(WHOLE_UNITS)
    totals = (
        eligible_executions(executions)
        .withColumn("whole_difference", rounded_difference)
        .groupBy(INSTITUTION_KEY)
        .agg(
            money_sum("difference").alias("exact_overrun"),
            F.sum("whole_difference").cast(WHOLE_UNITS_TOTAL).alias("whole_overrun"),
            F.count_if(F.col("whole_difference").isNull()).alias("oversized_rows"),
        )
    )
    exact = F.col("exact_overrun")
    rounded = F.col("whole_overrun")
    return totals.filter(~exact.eqNullSafe(rounded)).withColumn(
        "verdict_changes", (exact > 0) != (or_zero(rounded) > 0)
    )


def find_overruns_hidden_by_netting(
    institutions: DataFrame, executions: DataFrame
) -> DataFrame:
    """Return ids that share a name and tax id; ``hidden`` flags overruns netted out in the report by name."""
    # A struct join key is null-safe: unlike separate columns, its null fields compare as equal.
    entries = registered_institutions(institutions).select(
        INSTITUTION_KEY, F.struct(*NAME_COLUMNS).alias("name")
    )
    with_overrun = skew_join(
        entries, institution_overruns(executions), INSTITUTION_KEY, "left"
    )
    id_overruns = with_overrun.groupBy(
        "name", INSTITUTION_KEY, or_zero("overrun").alias("own_overrun")
    ).count()
    name_totals = id_overruns.groupBy("name").agg(
        F.count("*").alias("id_count"),
        money_sum(F.col("own_overrun") * F.col("count")).alias("name_overrun"),
    )
    shared_names = name_totals.filter(F.col("id_count") > 1)
    is_hidden = (F.col("own_overrun") > 0) & (F.col("name_overrun") <= 0)
    return skew_join(
        id_overruns, shared_names, "name", spread=measure_key_skew(entries, "name")
    ).select(
        "name.*",
        INSTITUTION_KEY,
        "id_count",
        "own_overrun",
        "name_overrun",
        is_hidden.alias("hidden"),
    )


def find_registry_duplicates(
    institutions: DataFrame, executions: DataFrame
) -> DataFrame:
    """Return ids with multiple registry rows, and the resulting ``inflation`` in the report by name."""
    name_variants = (
        registered_institutions(institutions)
        .groupBy(INSTITUTION_KEY, *NAME_COLUMNS)
        .count()
    )
    counts_by_id = name_variants.groupBy(INSTITUTION_KEY).agg(
        F.sum("count").alias("registry_rows"), F.count("*").alias("name_variants")
    )
    return (
        counts_by_id.filter(F.col("registry_rows") > 1)
        .join(institution_overruns(executions), INSTITUTION_KEY, "left")
        .withColumn("overrun", or_zero("overrun"))
        .withColumn("inflation", F.col("overrun") * (F.col("registry_rows") - 1))
    )


def find_duplicate_executions(executions: DataFrame) -> DataFrame:
    """Return duplicated execution ids; ``versions`` above 1 means that the duplicates conflict."""
    versions = (
        executions.filter(F.col("id_execucao").isNotNull())
        .groupBy(EXECUTIONS.names)
        .count()
    )
    stats_by_id = versions.groupBy("id_execucao").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.min("valor_total").alias("lowest_total"),
        F.max("valor_total").alias("highest_total"),
    )
    return stats_by_id.filter(F.col("copies") > 1)
