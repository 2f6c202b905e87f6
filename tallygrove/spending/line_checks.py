"""Validate registry and spending lines before aggregation.

Strict parsing splits on every semicolon, treats quotes as literal characters and discards trailing
empty fields. It validates only the fields used by the report by id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType

from tallygrove.functions.parsing import (
    INTEGER,
    NUMBER,
    matches,
    parse_as,
    parse_integer,
    without_commas,
)
from tallygrove.operators.projection import with_projection_barrier
from tallygrove.schemas import EXECUTIONS, INSTITUTIONS, WHOLE_UNITS
from tallygrove.sources.delimited import SEPARATOR, is_blank, split_fields
from tallygrove.spending.totals import INSTITUTION_KEY

ERROR_COLUMNS = ("field_no", "reason")

FIELD_STATUSES = ("readable", "absent", "malformed", "too_large")
_READABLE, _ABSENT, _MALFORMED, _TOO_LARGE = range(len(FIELD_STATUSES))


def _is_integer(text: Column) -> Column:
    return parse_integer(text).isNotNull()


def _is_amount(text: Column) -> Column:
    return matches(text, rf" *+(?:{NUMBER}|NaN) *+")


def _is_not_null(text: Column) -> Column:
    return text.isNotNull()


def _validate_lines(
    lines: DataFrame,
    field_names: list[str],
    rules: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Add a column for each field in ``rules``, plus ``ERROR_COLUMNS``, which are null for valid lines."""
    positions = {name: field_names.index(name) for name in rules}
    line = F.col("line_text")
    # Trim only when needed: it costs as much as splitting, and few lines have trailing separators.
    trimmed = F.when(
        line.endswith(SEPARATOR), F.rtrim(line, F.lit(SEPARATOR))
    ).otherwise(line)
    split_lines = lines.withColumn(
        "fields",
        F.split(F.nullif(trimmed, F.lit("")), SEPARATOR, max(positions.values()) + 2),
    )
    fields = split_lines.withColumns(
        {name: F.get("fields", position) for name, position in positions.items()}
    )

    error_positions = [
        F.when(F.col(name).isNull() | ~rule(F.col(name)), positions[name] + 1)
        for name, rule in rules.items()
    ]
    invalid_value = F.try_element_at("fields", "field_no")
    reason = (
        F.when(invalid_value.isNull(), "missing")
        .when(invalid_value == "", "empty")
        .otherwise("malformed")
    )
    validated = fields.withColumn("field_no", F.coalesce(*error_positions)).withColumn(
        "reason", F.when(is_rejected(), reason)
    )
    return with_projection_barrier(
        validated.drop("fields").withColumn(
            INSTITUTION_KEY, F.col(INSTITUTION_KEY).try_cast("bigint")
        )
    )


def validate_institution_lines(lines: DataFrame) -> DataFrame:
    """Validate registry lines, adding ``id_instituicao``, ``nome`` and the first validation error."""
    return _validate_lines(
        lines, INSTITUTIONS.names, {INSTITUTION_KEY: _is_integer, "nome": _is_not_null}
    )


def validate_execution_lines(lines: DataFrame) -> DataFrame:
    """Validate spending lines, adding ``id_instituicao``, both amounts as strings and the first validation error."""
    rules = {
        INSTITUTION_KEY: _is_integer,
        "valor_contrato": _is_amount,
        "valor_total": _is_amount,
    }
    return _validate_lines(lines, EXECUTIONS.names, rules)


def is_rejected() -> Column:
    """Return a predicate that is true for lines that failed validation."""
    return F.col("field_no").isNotNull()


def get_rejected_lines(
    validated_institutions: DataFrame, validated_executions: DataFrame, *columns: str
) -> DataFrame:
    """Return rejected lines from both inputs with ``source``, the given ``columns``, ``field_no`` and ``reason``."""

    def select_rejected(source: str, validated: DataFrame) -> DataFrame:
        return validated.filter(is_rejected()).select(
            F.lit(source).alias("source"), *columns, *ERROR_COLUMNS
        )

    return select_rejected("institution_lines", validated_institutions).union(
        select_rejected("execution_lines", validated_executions)
    )


def _classify_field(text: Column, data_type: DataType) -> Column:
    is_amount = isinstance(data_type, DecimalType)
    value = parse_as(text, WHOLE_UNITS if is_amount else data_type)
    status = F.when(text.isNull(), _ABSENT).when(value.isNotNull(), _READABLE)
    if is_amount:
        status = status.when(matches(without_commas(text), NUMBER), _TOO_LARGE)
    elif isinstance(data_type, LongType):
        status = status.when(matches(text, INTEGER), _TOO_LARGE)
    return status.otherwise(_MALFORMED)


def audit_fields(execution_lines: DataFrame) -> DataFrame:
    """Count values per file and field by parse status, showing why the report by name reads some as null."""
    fields = split_fields(
        execution_lines.filter(~is_blank(F.col("line_text"))), EXECUTIONS
    )
    statuses = [
        _classify_field(F.col(field.name), field.dataType).alias(field.name)
        for field in EXECUTIONS
    ]
    # There are few distinct status combinations; counting them first avoids unpivoting every line into ten rows.
    combinations = fields.groupBy("file_name", *statuses).count()
    status_counts = [
        F.sum(F.when(F.col("verdict") == code, F.col("count")).otherwise(0)).alias(name)
        for code, name in enumerate(FIELD_STATUSES)
    ]
    by_field = combinations.unpivot(
        ["file_name", "count"], EXECUTIONS.names, "field", "verdict"
    )
    return by_field.groupBy("file_name", "field").agg(*status_counts)
