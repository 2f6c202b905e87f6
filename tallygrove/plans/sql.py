"""SQL fragments shared by the DuckDB statements of the named queries."""

from __future__ import annotations

from tallygrove.schemas import CATEGORICAL_COLUMNS, CONTACT_FIELDS, NUMERIC_COLUMNS

NUMBER_PATTERN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

PRICED_CTE = """priced AS (
    SELECT *, valor_total::DECIMAL(38, 2) - valor_contrato AS difference
    FROM executions WHERE valor_total IS NOT NULL AND valor_contrato IS NOT NULL
)"""

ELIGIBLE_EXECUTIONS_CTE = (
    f"{PRICED_CTE}, counting AS (SELECT * FROM priced WHERE id_instituicao <> -1)"
)

OVERRUNS_CTE = f"{ELIGIBLE_EXECUTIONS_CTE}, overruns AS (SELECT id_instituicao, sum(difference) AS overrun FROM counting GROUP BY 1)"

NAMES_CTE = "names AS (SELECT id_instituicao, min(nome) AS nome FROM institutions WHERE id_instituicao <> -1 GROUP BY 1)"

REVISED_CTE = """winners AS (
    SELECT * FROM execution_revisions WHERE id_execucao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_execucao ORDER BY revised_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT executions.*, NULL::BIGINT AS revision_id FROM executions ANTI JOIN winners USING (id_execucao)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revised_at) FROM winners
)"""


def lenient_fields(table: str) -> str:
    """Build a subquery that parses each non-blank line of an archive into the field list ``f``."""
    return f"""(
    SELECT *, list_transform(
        regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1),
        lambda text: nullif(regexp_replace(text, '^"(.*)"$', '\\1'), '')
    ) AS f
    FROM {table} WHERE trim(line_text, ' ') <> ''
)"""


def strict_fields(table: str) -> str:
    """Build a subquery that splits each line on every semicolon into the list ``f``, dropping trailing empty fields."""
    return f"(SELECT *, string_split(nullif(rtrim(line_text, ';'), ''), ';') AS f FROM {table})"


def as_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def as_decimal(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN try_cast({expr} AS {data_type}) END"


def as_amount(expr: str, data_type: str = "DECIMAL(18, 2)") -> str:
    return as_decimal(f"replace({expr}, ',', '')", data_type)


def as_date(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {expr} NOT LIKE '%0000'"
    return f"CASE WHEN {format_check} THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"


def as_double(expr: str) -> str:
    pattern = f" *({NUMBER_PATTERN}|NaN|-?Inf|-?Infinity) *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def is_strict_amount(expr: str) -> str:
    return f"regexp_full_match({expr}, ' *({NUMBER_PATTERN}|NaN) *')"


CONTACT_COLUMNS = ", ".join(
    f"{as_double(f'f[{position}]') if name in NUMERIC_COLUMNS else f'f[{position}]'} AS {name}"
    for position, name in enumerate(CONTACT_FIELDS.names, start=1)
)

PARSED_CONTACTS_CTE = f"parsed AS (SELECT {CONTACT_COLUMNS} FROM {lenient_fields('bank_contact_lines')} WHERE line_no <> 1)"

IS_COMPLETE = " AND ".join(
    [
        *(f"coalesce(isfinite({name}), false)" for name in NUMERIC_COLUMNS),
        *(f"{name} IS NOT NULL" for name in CATEGORICAL_COLUMNS),
    ]
)


def unpivot_fields(table: str, fields: tuple[str, ...]) -> str:
    """Build a subquery that unpivots ``fields`` of ``table`` into ``field``, ``position`` and ``value`` columns."""
    selects = (
        f"SELECT *, '{name}' AS field, {position} AS position, {name} AS value FROM {table}"
        for position, name in enumerate(fields)
    )
    return f"({' UNION ALL '.join(selects)})"


def build_dictionary_cte(table: str) -> str:
    """Build CTEs for the valid rows of ``table``, their category dictionary, one-hot slots and label-indexed rows."""
    return f"""usable AS (
    SELECT * FROM {table} WHERE {IS_COMPLETE} AND y IS NOT NULL
), dictionary AS (
    SELECT field, position, value AS category, count(*) AS frequency,
           (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) - 1)::INT AS category_index,
           count(*) OVER (PARTITION BY field) AS value_count
    FROM {unpivot_fields('usable', (*CATEGORICAL_COLUMNS, 'y'))} GROUP BY field, position, value
), indicators AS (
    SELECT *, ({len(NUMERIC_COLUMNS) - 1} + row_number() OVER (ORDER BY position, category_index))::INT AS slot
    FROM dictionary WHERE field <> 'y' AND category_index < value_count - 1
), indexed AS (
    SELECT usable.*, category_index AS label FROM usable JOIN dictionary ON field = 'y' AND category = y
)"""


DICTIONARY_CTE = build_dictionary_cte("bank_contacts")

LABELLED_CTE = f"{DICTIONARY_CTE}, labelled AS (SELECT * FROM indexed WHERE label < 2)"


def with_features(table: str) -> str:
    """Build a subquery that adds a feature vector to ``table``, using ``indicators`` from ``build_dictionary_cte``."""
    return f"""(
    SELECT *, [{', '.join(NUMERIC_COLUMNS)}] || list_transform(
        layout, lambda slot: ([{', '.join(CATEGORICAL_COLUMNS)}][slot.position + 1] = slot.category)::DOUBLE
    ) AS features
    FROM (
        SELECT *, (
            SELECT coalesce(list(struct_pack(position, category) ORDER BY slot), []) FROM indicators
        ) AS layout
        FROM {table}
    )
)"""
