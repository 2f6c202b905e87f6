"""Compute exact overruns from raw spending lines with strict parsing, and compare them with lenient parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.operators.exact_sum import compute_exact_net, preaggregate_amounts
from tallygrove.operators.projection import with_projection_barrier
from tallygrove.schemas import WHOLE_UNITS, WHOLE_UNITS_TOTAL, build_executions_schema
from tallygrove.sources.delimited import parse_lines
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.spending.line_checks import (
    ERROR_COLUMNS,
    validate_execution_lines,
    is_rejected,
)
from tallygrove.spending.totals import (
    INSTITUTION_KEY,
    institution_overruns,
    is_valid_id,
    or_zero,
)

_AMOUNT_COLUMNS = ("valor_total", "valor_contrato")


def aggregate_lines(lines: DataFrame) -> DataFrame:
    """Validate and aggregate spending lines in a single pass.

    Valid lines are reduced to about one row per institution. Rejected lines retain their input and error
    columns, with duplicates counted in ``copies``.
    """
    rejected_columns = {
        name: F.when(is_rejected(), F.col(name)) for name in lines.columns
    }
    valid_amounts = {
        name: F.when(~is_rejected(), F.trim(name)) for name in _AMOUNT_COLUMNS
    }
    validated = validate_execution_lines(lines).withColumns(
        rejected_columns | valid_amounts
    )
    return preaggregate_amounts(
        validated,
        [INSTITUTION_KEY, *lines.columns, *ERROR_COLUMNS],
        plus="valor_total",
        minus="valor_contrato",
    )


def strict_overruns(aggregated: DataFrame) -> DataFrame:
    """Compute each institution's ``overrun`` (a double) and exact ``sign`` from ``aggregate_lines`` output.

    The result is null for an institution with a NaN amount.
    """
    payments = aggregated.filter(~is_rejected() & is_valid_id(INSTITUTION_KEY))
    return compute_exact_net(payments, INSTITUTION_KEY).withColumnRenamed(
        "net", "overrun"
    )


def disputed_overruns(lines: DataFrame) -> DataFrame:
    """Return ids that are overpaid under only one parsing mode, identified in ``overpaid_under``.

    Lenient parsing strips commas and rounds to whole units; strict parsing allows spaces and keeps full
    precision. An overrun is null if its parsing mode produces no total for the id.
    """
    executions = with_projection_barrier(
        parse_lines(lines, build_executions_schema(WHOLE_UNITS)).select(
            INSTITUTION_KEY, *_AMOUNT_COLUMNS
        )
    )
    lenient = institution_overruns(executions).select(
        INSTITUTION_KEY,
        F.col("overrun").cast(WHOLE_UNITS_TOTAL).alias("lenient_overrun"),
    )
    aggregated = ScratchFolder(lines.sparkSession).materialize(
        aggregate_lines(lines.select("line_text")), "payments"
    )
    strict = strict_overruns(aggregated).withColumnRenamed("overrun", "strict_overrun")
    is_overpaid_strict = or_zero("sign") > 0
    is_overpaid_lenient = or_zero("lenient_overrun") > 0
    mismatches = lenient.join(strict, INSTITUTION_KEY, "full").filter(
        is_overpaid_strict != is_overpaid_lenient
    )
    return mismatches.withColumn(
        "overpaid_under", F.when(is_overpaid_strict, "strict").otherwise("lenient")
    ).drop("sign")
