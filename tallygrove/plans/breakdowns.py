"""Cost overruns by project, tender, person, institution type and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans import sql
from tallygrove.sources.tables import read_spending, read_table
from tallygrove.spending import breakdowns, estimates


def overrun_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects that cost more than contracted, each with the institution contributing the largest overrun."""
    return breakdowns.by_project(read_table(spark, data_dir, "executions"))


OVERRUN_BY_PROJECT_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}, projects AS (
    SELECT id_empreendimento, count(*) AS execution_rows,
           count(DISTINCT nullif(id_instituicao, -1)) AS institution_count, sum(difference) AS overrun
    FROM priced WHERE id_empreendimento <> -1 GROUP BY id_empreendimento
), leaders AS (
    SELECT id_empreendimento, id_instituicao AS top_institution, sum(difference) AS top_overrun
    FROM counting GROUP BY id_empreendimento, id_instituicao
    QUALIFY row_number() OVER (PARTITION BY id_empreendimento ORDER BY top_overrun DESC, id_instituicao) = 1
)
SELECT * FROM projects LEFT JOIN leaders USING (id_empreendimento) WHERE overrun > 0
"""


def overrun_by_tender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenders that exceeded the awarded value, with the institutions paid under them."""
    return breakdowns.by_tender(read_table(spark, data_dir, "executions"))


OVERRUN_BY_TENDER_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT id_licitacao, min(data_assinatura) AS first_signed, sum(valor_contrato) AS contracted,
       sum(difference) AS overrun, CASE WHEN contracted > 0 THEN overrun / contracted END AS overrun_ratio,
       list_sort(list_distinct(list(nullif(id_instituicao, -1)))) AS institution_ids
FROM priced WHERE id_licitacao <> -1 GROUP BY id_licitacao HAVING overrun > 0
"""


def overrun_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpaid individuals, who are excluded from the institution reports."""
    return breakdowns.by_person(read_table(spark, data_dir, "executions"))


OVERRUN_BY_PERSON_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT id_pessoa_fisica, count(*) AS execution_rows, sum(valor_contrato) AS contracted, sum(difference) AS overrun
FROM priced WHERE id_pessoa_fisica <> -1 AND coalesce(id_instituicao, -1) = -1
GROUP BY id_pessoa_fisica HAVING overrun > 0
"""


def overrun_type_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overruns by institution type and signing year, with subtotals for each and a grand total."""
    return breakdowns.by_type_and_year(*read_spending(spark, data_dir))


OVERRUN_TYPE_YEAR_TOTALS_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}, classified AS (
    SELECT *, year(data_assinatura)::INT AS signed_year
    FROM counting JOIN (SELECT id_instituicao, min(id_tipo) AS id_tipo FROM institutions GROUP BY 1)
    USING (id_instituicao)
)
SELECT CASE grouping(id_tipo, signed_year) WHEN 0 THEN 'type_year' WHEN 1 THEN 'type' WHEN 2 THEN 'year'
            ELSE 'all' END AS grain,
       id_tipo, signed_year, count(*) AS execution_rows, sum(valor_contrato) AS contracted,
       sum(difference) AS overrun, coalesce(sum(difference) FILTER (difference > 0), 0) AS overpaid
FROM classified GROUP BY CUBE (id_tipo, signed_year) HAVING count(*) > 0
"""


def overrun_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's cumulative overrun by signing month, flagging months where it turns positive."""
    return breakdowns.monthly_balance(read_table(spark, data_dir, "executions"))


OVERRUN_MONTHLY_BALANCE_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}, months AS (
    SELECT id_instituicao, date_trunc('month', data_assinatura)::DATE AS signed_month,
           sum(difference) AS month_overrun
    FROM counting WHERE data_assinatura IS NOT NULL GROUP BY 1, 2
), balances AS (
    SELECT *, sum(month_overrun) OVER (PARTITION BY id_instituicao ORDER BY signed_month) AS balance FROM months
)
SELECT *, balance > 0 AND lag(balance, 1, 0) OVER (PARTITION BY id_instituicao ORDER BY signed_month) <= 0
          AS turned_positive
FROM balances
"""


def overrun_in_force_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active contracts per month, with their total value and overrun."""
    return breakdowns.active_contracts_by_month(
        read_table(spark, data_dir, "executions")
    )


OVERRUN_IN_FORCE_BY_MONTH_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}, running AS (
    SELECT valor_contrato, difference, unnest(generate_series(
        date_trunc('month', data_inicio), date_trunc('month', data_final), INTERVAL 1 MONTH
    ))::DATE AS active_month
    FROM counting WHERE data_inicio <= data_final
)
SELECT active_month, count(*) AS execution_rows, count(*) FILTER (difference > 0) AS overpaid_rows,
       sum(valor_contrato) AS contracted, sum(difference) AS overrun
FROM running GROUP BY active_month
"""


def overrun_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the overrun ratio per year."""
    return estimates.ratio_quantiles(read_table(spark, data_dir, "executions"))


def overrun_parties_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many institutions, projects and tenders had an overpayment, per year and overall."""
    return estimates.estimate_overpaid_party_counts(
        read_table(spark, data_dir, "executions")
    )
