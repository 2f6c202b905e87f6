"""Contract overrun reports built from the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans import sql
from tallygrove.sources.tables import read_spending, read_table
from tallygrove.spending import reports


def overrun_by_name_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overruns grouped by institution name and tax ID, at cent precision."""
    return reports.by_name(*read_spending(spark, data_dir))


OVERRUN_BY_NAME_CENTS_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}
SELECT nome, cnpj, sum(difference) AS overrun
FROM counting JOIN institutions USING (id_instituicao) GROUP BY nome, cnpj HAVING overrun > 0
"""


def overrun_by_id_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overruns grouped by institution ID, so IDs that share a name stay separate."""
    return reports.by_id(*read_spending(spark, data_dir))


OVERRUN_BY_ID_CENTS_SQL = f"""
WITH {sql.OVERRUNS_CTE}
SELECT id_instituicao, overrun, nome FROM overruns JOIN institutions USING (id_instituicao) WHERE overrun > 0
"""


def overrun_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overruns by name after deduplicating the input rows."""
    return reports.by_name_deduplicated(*read_spending(spark, data_dir))


OVERRUN_WITHOUT_REPEATS_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}
SELECT nome, cnpj, count(*) AS execution_rows, sum(difference) AS overrun
FROM (SELECT DISTINCT * FROM counting)
JOIN (SELECT DISTINCT id_instituicao, nome, cnpj FROM institutions) USING (id_instituicao)
GROUP BY nome, cnpj HAVING overrun > 0
"""


def overrun_linked_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overruns per entity, transitively linking registrations that share a tax ID."""
    return reports.by_linked_entity(*read_spending(spark, data_dir))


OVERRUN_LINKED_INSTITUTIONS_SQL = f"""
WITH RECURSIVE {sql.OVERRUNS_CTE}, holders AS (
    SELECT DISTINCT id_instituicao, regexp_replace(cnpj, '[^0-9]', '', 'g') AS tax_id
    FROM institutions WHERE id_instituicao <> -1
), reach(origin, id_instituicao) AS (
    SELECT id_instituicao, id_instituicao FROM holders
    UNION
    SELECT origin, other.id_instituicao
    FROM reach JOIN holders own USING (id_instituicao) JOIN holders other USING (tax_id)
    WHERE trim(tax_id, '0') <> '' AND other.id_instituicao > origin
), bodies AS (
    SELECT id_instituicao, min(origin) AS body_id FROM reach GROUP BY id_instituicao
)
SELECT body_id, count(*) AS id_count, sum(overrun) AS overrun
FROM bodies LEFT JOIN overruns USING (id_instituicao) GROUP BY body_id HAVING sum(overrun) > 0
"""


def institution_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contracted and paid totals for every registered institution, whether overpaid or not."""
    return reports.statement(*read_spending(spark, data_dir))


INSTITUTION_STATEMENT_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}, {sql.NAMES_CTE}
SELECT id_instituicao, nome, count(difference) AS execution_rows, count(*) FILTER (difference > 0) AS overpaid_rows,
       coalesce(sum(valor_contrato), 0) AS contracted, coalesce(sum(valor_total), 0) AS paid,
       paid - contracted AS overrun, CASE WHEN contracted > 0 THEN overrun / contracted END AS overrun_ratio
FROM names LEFT JOIN counting USING (id_instituicao) GROUP BY id_instituicao, nome
"""


def overrun_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten registered institutions with the largest overruns."""
    return reports.largest_overruns(*read_spending(spark, data_dir), count=10)


OVERRUN_TOP_TEN_SQL = f"""
WITH {sql.OVERRUNS_CTE}, {sql.NAMES_CTE}
SELECT (row_number() OVER (ORDER BY overrun DESC, id_instituicao))::INT AS place, id_instituicao, nome, overrun
FROM overruns JOIN names USING (id_instituicao) WHERE overrun > 0 QUALIFY place <= 10
"""


def overrun_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all overpaid institutions, with the cumulative share of the total overrun at each rank."""
    return reports.concentration(read_table(spark, data_dir, "executions"))


OVERRUN_CONCENTRATION_SQL = f"""
WITH {sql.OVERRUNS_CTE}
SELECT id_instituicao, row_number() OVER ranking AS place, overrun, sum(overrun) OVER ranking AS cumulative_overrun,
       cumulative_overrun / sum(overrun) OVER () AS cumulative_share
FROM overruns WHERE overrun > 0 WINDOW ranking AS (ORDER BY overrun DESC, id_instituicao)
"""


def overrun_execution_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the executions that contribute to each reported overrun, for auditing."""
    return reports.execution_detail(*read_spending(spark, data_dir))


OVERRUN_EXECUTION_DETAIL_SQL = f"""
WITH {sql.OVERRUNS_CTE}, {sql.NAMES_CTE}
SELECT id_instituicao, nome, id_execucao, data_assinatura, valor_contrato, valor_total,
       difference::DECIMAL(19, 2) AS difference, overrun AS institution_overrun
FROM counting JOIN overruns USING (id_instituicao) JOIN names USING (id_instituicao)
WHERE overrun > 0 AND difference <> 0
"""


def overrun_worst_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's three most overpaid executions."""
    return reports.top_overpaid_executions(
        read_table(spark, data_dir, "executions"), count=3
    )


OVERRUN_WORST_EXECUTIONS_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}
SELECT id_instituicao,
       (row_number() OVER (PARTITION BY id_instituicao ORDER BY difference DESC, id_execucao NULLS LAST))::INT AS place,
       id_execucao, difference::DECIMAL(19, 2) AS difference,
       difference / sum(difference) OVER (PARTITION BY id_instituicao) AS share
FROM counting WHERE difference > 0 QUALIFY place <= 3
"""
