"""Ingestion, audits and end-to-end report jobs over source files, stored in the data directory as raw line tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tallygrove.campaign.line_checks import check_headers, find_invalid_lines
from tallygrove.jobs import loading, overrun_reports
from tallygrove.plans import sql
from tallygrove.schemas import (
    CALL_DURATION_COLUMN,
    CONTACT_FIELDS,
    EXECUTIONS,
    NUMERIC_COLUMNS,
)
from tallygrove.session import run_concurrently
from tallygrove.sources.lines import PLACE, delivered_files
from tallygrove.sources.scratch import scratch_path
from tallygrove.sources.tables import read_table
from tallygrove.spending import line_checks, line_totals


def load_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry files into a typed table; an invalid field becomes null and its row is kept."""
    input_path = delivered_files(spark, data_dir, "institution_lines")
    return loading.load_institutions(
        spark, input_path, scratch_path(spark, "institutions")
    )


LOAD_INSTITUTIONS_SQL = f"""
SELECT {sql.as_integer('f[1]')} AS id_instituicao, {sql.as_integer('f[2]')} AS id_tipo, f[3] AS nome, f[4] AS cnpj
FROM {sql.lenient_fields('institution_lines')}
"""


def load_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spending files into a typed table, parsing amounts to cent precision and dates as day-first."""
    input_path = delivered_files(spark, data_dir, "execution_lines")
    return loading.load_executions(spark, input_path, scratch_path(spark, "executions"))


LOAD_EXECUTIONS_SQL = f"""
SELECT {sql.as_integer('f[1]')} AS id_execucao, {sql.as_integer('f[2]')} AS id_empreendimento,
       {sql.as_integer('f[3]')} AS id_instituicao, {sql.as_integer('f[4]')} AS id_pessoa_fisica,
       {sql.as_integer('f[5]')} AS id_licitacao,
       {sql.as_amount('f[6]')} AS valor_contrato, {sql.as_amount('f[7]')} AS valor_total,
       {sql.as_date('f[8]')} AS data_assinatura, {sql.as_date('f[9]')} AS data_inicio,
       {sql.as_date('f[10]')} AS data_final
FROM {sql.lenient_fields('execution_lines')}
"""


def load_bank_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the campaign files into a typed table, dropping the call duration column."""
    input_path = delivered_files(spark, data_dir, "bank_contact_lines")
    return loading.load_contacts(spark, input_path, scratch_path(spark, "contacts"))


LOAD_BANK_CONTACTS_SQL = (
    f"WITH {sql.PARSED_CONTACTS_CTE} SELECT * EXCLUDE (duration) FROM parsed"
)


def strict_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location and first validation error of every line that would fail the strict report."""
    institutions_df = line_checks.validate_institution_lines(
        read_table(spark, data_dir, "institution_lines")
    )
    executions_df = line_checks.validate_execution_lines(
        read_table(spark, data_dir, "execution_lines")
    )
    return line_checks.get_rejected_lines(institutions_df, executions_df, *PLACE)


STRICT_LINE_REJECTS_SQL = f"""
WITH checked AS (
    SELECT 'institution_lines' AS source, *,
           CASE WHEN {sql.as_integer('f[1]')} IS NULL THEN 1 WHEN f[3] IS NULL THEN 3 END AS field_no
    FROM {sql.strict_fields('institution_lines')}
    UNION ALL
    SELECT 'execution_lines', *,
           CASE WHEN {sql.as_integer('f[3]')} IS NULL THEN 3
                WHEN {sql.is_strict_amount('f[6]')} IS NOT TRUE THEN 6
                WHEN {sql.is_strict_amount('f[7]')} IS NOT TRUE THEN 7 END
    FROM {sql.strict_fields('execution_lines')}
)
SELECT source, line_id, file_name, line_no, field_no,
       CASE WHEN f[field_no] IS NULL THEN 'missing' WHEN f[field_no] = '' THEN 'empty' ELSE 'malformed' END AS reason
FROM checked WHERE field_no IS NOT NULL
"""


def execution_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per spending file and field, the values that ``overrun_report_by_name`` would parse as null."""
    return line_checks.audit_fields(read_table(spark, data_dir, "execution_lines"))


EXECUTION_FILE_AUDIT_SQL = f"""
WITH cells AS (
    SELECT file_name, unnest({EXECUTIONS.names}) AS field, unnest(list_resize(f, 10)) AS text
    FROM {sql.lenient_fields('execution_lines')}
), judged AS (
    SELECT file_name, field, CASE
        WHEN text IS NULL THEN 'absent'
        WHEN field LIKE 'id%' AND {sql.as_integer('text')} IS NOT NULL THEN 'readable'
        WHEN field LIKE 'id%' AND regexp_full_match(text, '[+-]?[0-9]+') THEN 'too_large'
        WHEN field LIKE 'valor%' AND {sql.as_amount('text', 'DECIMAL(10, 0)')} IS NOT NULL THEN 'readable'
        WHEN field LIKE 'valor%' AND regexp_full_match(replace(text, ',', ''), '{sql.NUMBER_PATTERN}') THEN 'too_large'
        WHEN field LIKE 'data%' AND {sql.as_date('text')} IS NOT NULL THEN 'readable'
        ELSE 'malformed' END AS verdict
    FROM cells
)
SELECT file_name, field,
       count(*) FILTER (verdict = 'readable') AS readable, count(*) FILTER (verdict = 'absent') AS absent,
       count(*) FILTER (verdict = 'malformed') AS malformed, count(*) FILTER (verdict = 'too_large') AS too_large
FROM judged GROUP BY file_name, field
"""


def contact_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each campaign file's header against the schema's field names and order."""
    return check_headers(read_table(spark, data_dir, "bank_contact_lines"))


CONTACT_HEADER_CHECK_SQL = f"""
WITH files AS (
    SELECT file_name, count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS data_lines
    FROM bank_contact_lines GROUP BY file_name
), headers AS (
    SELECT file_name, f FROM {sql.lenient_fields('bank_contact_lines')} WHERE line_no = 1
), compared AS (
    SELECT *, list_filter(
        {CONTACT_FIELDS.names},
        lambda name, i: name IS DISTINCT FROM translate(f[i], '{ascii_uppercase}.', '{ascii_lowercase}_')
    ) AS differing
    FROM files LEFT JOIN headers USING (file_name)
)
SELECT file_name, len(differing)::INT AS mismatches, differing[1] AS first_mismatch, data_lines FROM compared
"""


def contact_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location and invalid fields of every campaign line that would fail strict preparation."""
    return find_invalid_lines(read_table(spark, data_dir, "bank_contact_lines"))


_NAMES_IF_FAULTY = ", ".join(
    f"CASE WHEN {f'isfinite({name}) IS NOT TRUE' if name in NUMERIC_COLUMNS else f'{name} IS NULL'} THEN '{name}' END"
    for name in CONTACT_FIELDS.names
    if name != CALL_DURATION_COLUMN
)

CONTACT_LINE_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, list_filter([{_NAMES_IF_FAULTY}], lambda name: name IS NOT NULL) AS faulty_fields
FROM (SELECT line_id, file_name, line_no, {sql.CONTACT_COLUMNS} FROM {sql.lenient_fields('bank_contact_lines')})
WHERE line_no <> 1 AND len(faulty_fields) > 0
"""


def overrun_report_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient report job end to end, writing a CSV of overruns by name in whole currency units."""
    return overrun_reports.report_by_name(spark, *_report_paths(spark, data_dir)).rows


_LENIENT_PAYMENTS = f"""payments AS (
    SELECT {sql.as_integer('f[3]')} AS id_instituicao,
           {sql.as_amount('f[7]', 'DECIMAL(10, 0)')} - {sql.as_amount('f[6]', 'DECIMAL(10, 0)')} AS difference
    FROM {sql.lenient_fields('execution_lines')}
)"""

OVERRUN_REPORT_BY_NAME_SQL = f"""
WITH {_LENIENT_PAYMENTS}
SELECT nome, cnpj, sum(difference)::DECIMAL(21, 0) AS overrun
FROM payments JOIN ({LOAD_INSTITUTIONS_SQL}) USING (id_instituicao)
WHERE id_instituicao <> -1 GROUP BY nome, cnpj HAVING overrun > 0
"""


def overrun_report_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient report job as a SQL statement over the two named views."""
    return overrun_reports.report_by_name(
        spark, *_report_paths(spark, data_dir), use_sql=True
    ).rows


OVERRUN_REPORT_FROM_VIEWS_SQL = OVERRUN_REPORT_BY_NAME_SQL


def overrun_report_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict report job end to end, writing one text line per overpaid institution id."""
    return overrun_reports.report_by_id(spark, *_report_paths(spark, data_dir)).rows


# Exact for amounts with up to 24 integer digits and 12 decimal places; the job itself has no such limit.
_STRICT_SUMS = f"""strict_payments AS (
    SELECT {sql.as_integer('f[3]')} AS id_instituicao,
           try_cast(f[7] AS DECIMAL(36, 12)) - try_cast(f[6] AS DECIMAL(36, 12)) AS difference
    FROM {sql.strict_fields('execution_lines')}
    WHERE {sql.is_strict_amount('f[6]')} AND {sql.is_strict_amount('f[7]')}
), strict_sums AS (
    SELECT id_instituicao, sum(difference)::VARCHAR::DOUBLE AS overrun FROM strict_payments WHERE id_instituicao <> -1
    GROUP BY id_instituicao HAVING count(difference) = count(*)
)"""

OVERRUN_REPORT_BY_ID_SQL = f"""
WITH {_STRICT_SUMS}, entries AS (
    SELECT {sql.as_integer('f[1]')} AS id_instituicao, f[3] AS nome
    FROM {sql.strict_fields('institution_lines')} WHERE f[3] IS NOT NULL
)
SELECT id_instituicao, overrun, nome FROM strict_sums JOIN entries USING (id_instituicao) WHERE overrun > 0
"""


def overrun_disputed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids flagged as overpaid by only one of the two report jobs, because their parsing rules differ."""
    return line_totals.disputed_overruns(read_table(spark, data_dir, "execution_lines"))


OVERRUN_DISPUTED_IDS_SQL = f"""
WITH {_STRICT_SUMS}, {_LENIENT_PAYMENTS}, lenient_sums AS (
    SELECT id_instituicao, sum(difference)::DECIMAL(21, 0) AS lenient_overrun
    FROM payments WHERE id_instituicao <> -1 GROUP BY id_instituicao
)
SELECT id_instituicao, lenient_overrun, overrun AS strict_overrun,
       CASE WHEN lenient_overrun > 0 THEN 'lenient' ELSE 'strict' END AS overpaid_under
FROM lenient_sums FULL JOIN strict_sums USING (id_instituicao)
WHERE coalesce(lenient_overrun > 0, false) <> coalesce(overrun > 0, false)
"""


def _report_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    institutions_path, executions_path = run_concurrently(
        spark,
        lambda: delivered_files(spark, data_dir, "institution_lines"),
        lambda: delivered_files(spark, data_dir, "execution_lines"),
    )
    return institutions_path, executions_path, scratch_path(spark, "overruns")
