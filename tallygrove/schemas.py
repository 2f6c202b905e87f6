"""Explicit schemas for all inputs. Delimited files use the same column order."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sentinel ID that the spending data uses for "no institution", "no person" and "no tender".
NO_ID = -1

CENTS = DecimalType(18, 2)
CENTS_TOTAL = DecimalType(38, 2)
WHOLE_UNITS = DecimalType(10, 0)
WHOLE_UNITS_TOTAL = DecimalType(21, 0)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INSTITUTIONS = build_schema(
    id_instituicao=LongType(), id_tipo=LongType(), nome=StringType(), cnpj=StringType()
)

EXECUTIONS = build_schema(
    id_execucao=LongType(),
    id_empreendimento=LongType(),
    id_instituicao=LongType(),
    id_pessoa_fisica=LongType(),
    id_licitacao=LongType(),
    valor_contrato=CENTS,
    valor_total=CENTS,
    data_assinatura=DateType(),
    data_inicio=DateType(),
    data_final=DateType(),
)

EXECUTION_REVISIONS = StructType(
    [*build_schema(revision_id=LongType(), revised_at=TimestampNTZType()), *EXECUTIONS]
)


def build_executions_schema(amount_type: DecimalType) -> StructType:
    """Build the ``EXECUTIONS`` schema with ``amount_type`` for its two amount columns."""
    return build_schema(
        **{
            field.name: amount_type if field.dataType == CENTS else field.dataType
            for field in EXECUTIONS
        }
    )


CONTACT_FIELDS = build_schema(
    age=DoubleType(),
    job=StringType(),
    marital=StringType(),
    education=StringType(),
    credit_default=StringType(),
    housing=StringType(),
    loan=StringType(),
    contact=StringType(),
    contact_month=StringType(),
    day_of_week=StringType(),
    duration=StringType(),
    campaign=DoubleType(),
    pdays=DoubleType(),
    previous=DoubleType(),
    poutcome=StringType(),
    emp_var_rate=DoubleType(),
    cons_price_idx=DoubleType(),
    cons_conf_idx=DoubleType(),
    euribor3m=DoubleType(),
    nr_employed=DoubleType(),
    y=StringType(),
)

OUTCOME_COLUMN = "y"
# Call duration is only known after the call, so it is excluded from the features to avoid target leakage.
CALL_DURATION_COLUMN = "duration"

_FEATURE_FIELDS = [
    field
    for field in CONTACT_FIELDS
    if field.name not in (OUTCOME_COLUMN, CALL_DURATION_COLUMN)
]
NUMERIC_COLUMNS = tuple(
    field.name for field in _FEATURE_FIELDS if field.dataType == DoubleType()
)
CATEGORICAL_COLUMNS = tuple(
    field.name for field in _FEATURE_FIELDS if field.dataType == StringType()
)

BANK_CONTACTS = StructType([*build_schema(record_id=LongType()), *CONTACT_FIELDS])
BANK_PROSPECTS = StructType([*build_schema(prospect_id=LongType()), *_FEATURE_FIELDS])

# An archive of raw text files, one row per line.
LINES = build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

TABLE_SCHEMAS = {
    "institutions": INSTITUTIONS,
    "executions": EXECUTIONS,
    "execution_revisions": EXECUTION_REVISIONS,
    "bank_contacts": BANK_CONTACTS,
    "bank_prospects": BANK_PROSPECTS,
    "institution_lines": LINES,
    "execution_lines": LINES,
    "bank_contact_lines": LINES,
}
