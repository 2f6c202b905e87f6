"""Approximate yearly metrics using fixed-size sketches, avoiding a sort or a shuffle of all ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.lanes import merge_salt
from tallygrove.functions.metrics import ratio
from tallygrove.operators.quantiles import approximate_quantiles
from tallygrove.schemas import NO_ID
from tallygrove.spending.totals import eligible_executions, or_zero

RATIO_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_PARTY_ID_COLUMNS = {
    "institution_count": "id_instituicao",
    "project_count": "id_empreendimento",
    "tender_count": "id_licitacao",
}
# 2^14 entries give a standard error of 0.8%, and exact counts up to that many ids.
_SKETCH_BITS = 14


def _signed_year() -> Column:
    return F.year("data_assinatura").alias("signed_year")


def ratio_quantiles(
    executions: DataFrame, percentiles: Sequence[int] = RATIO_PERCENTILES
) -> DataFrame:
    """Estimate overrun ratio quantiles per signing year, for executions with a positive contract value."""
    overrun_ratio = ratio(F.col("difference"), F.col("valor_contrato"))
    ratios = (
        eligible_executions(executions)
        .filter(F.col("valor_contrato") > 0)
        .select(_signed_year(), overrun_ratio.alias("ratio"))
    )
    return approximate_quantiles(
        ratios, "signed_year", "ratio", percentiles
    ).withColumnsRenamed({"value_count": "execution_rows", "quantile": "overrun_ratio"})


def estimate_overpaid_party_counts(executions: DataFrame) -> DataFrame:
    """Estimate distinct institutions, projects and tenders with an overpaid execution, per signing year and overall.

    A theta sketch depends only on the set of input ids, so row order and duplicates do not affect
    the estimates.
    """
    overpaid = executions.filter(F.col("valor_total") > F.col("valor_contrato")).select(
        _signed_year(), merge_salt(), *_PARTY_ID_COLUMNS.values()
    )
    sketches = [
        F.theta_sketch_agg(
            F.nullif(F.col(id_column), F.lit(NO_ID)), _SKETCH_BITS
        ).alias(name)
        for name, id_column in _PARTY_ID_COLUMNS.items()
    ]
    partial_sketches = overpaid.groupBy("signed_year", "lane").agg(
        F.count("*").alias("overpaid_rows"), *sketches
    )

    merge_aggregates = [
        or_zero(F.sum("overpaid_rows")).alias("overpaid_rows"),
        *(
            F.theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in _PARTY_ID_COLUMNS
        ),
    ]
    yearly = partial_sketches.groupBy("signed_year").agg(*merge_aggregates)
    overall = yearly.agg(*merge_aggregates).withColumn("grain", F.lit("all"))
    combined = yearly.withColumn("grain", F.lit("year")).unionByName(
        overall, allowMissingColumns=True
    )
    return combined.select(
        "grain",
        "signed_year",
        "overpaid_rows",
        *(F.theta_sketch_estimate(name).alias(name) for name in _PARTY_ID_COLUMNS),
    )
