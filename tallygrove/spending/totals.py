"""Overrun definitions and the per-institution aggregates that the reports build on.

An execution is *eligible* if it has both amounts and a valid institution id. Its *difference* is the paid amount
minus the contracted amount, and an *overrun* is a sum of differences. Rows are not deduplicated.

Executions are always aggregated by institution before the registry join. Partial aggregation handles skew:
an institution with a third of all executions contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.schemas import CENTS_TOTAL, NO_ID

INSTITUTION_KEY = "id_instituicao"
NAME_COLUMNS = ("nome", "cnpj")


def is_valid_id(id_column: str) -> Column:
    """Check that an id is neither null nor the ``NO_ID`` sentinel."""
    return F.col(id_column).isNotNull() & (F.col(id_column) != NO_ID)


def has_amounts() -> Column:
    return F.col("valor_contrato").isNotNull() & F.col("valor_total").isNotNull()


def difference() -> Column:
    return F.col("valor_total") - F.col("valor_contrato")


def money_sum(amount: Column | str) -> Column:
    """Sum an amount exactly, using a decimal wide enough to avoid overflow. Null if there are no values."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast(CENTS_TOTAL))


def or_zero(total: Column | str) -> Column:
    return F.coalesce(total, F.lit(0))


def is_overpaid() -> Column:
    """Check that ``overrun`` is positive, which qualifies a row for the reports."""
    return F.col("overrun") > 0


def priced_executions(executions: DataFrame) -> DataFrame:
    """Filter to executions with both amounts, regardless of payee, and add ``difference``."""
    return executions.filter(has_amounts()).withColumn("difference", difference())


def eligible_executions(executions: DataFrame) -> DataFrame:
    """Filter to executions with both amounts and a valid institution id, and add ``difference``."""
    return priced_executions(executions).filter(is_valid_id(INSTITUTION_KEY))


def institution_totals(executions: DataFrame) -> DataFrame:
    """Aggregate eligible executions into ``execution_rows`` and a signed ``overrun`` per institution."""
    return (
        eligible_executions(executions)
        .groupBy(INSTITUTION_KEY)
        .agg(
            F.count("*").alias("execution_rows"),
            money_sum("difference").alias("overrun"),
        )
    )


def institution_overruns(executions: DataFrame) -> DataFrame:
    """Return only the institution id and ``overrun`` from ``institution_totals``."""
    return institution_totals(executions).select(INSTITUTION_KEY, "overrun")


def registered_institutions(institutions: DataFrame) -> DataFrame:
    """Return registry rows with a valid institution id. Ids are not necessarily unique."""
    return institutions.filter(is_valid_id(INSTITUTION_KEY))


def institution_names(institutions: DataFrame) -> DataFrame:
    """Return one row per registered id, with the name that sorts first."""
    return (
        registered_institutions(institutions)
        .groupBy(INSTITUTION_KEY)
        .agg(F.min("nome").alias("nome"))
    )
