"""Reconciliation checks for the overrun reports, and queries that apply revisions to stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.jobs import history, revisions
from tallygrove.plans import sql
from tallygrove.sources.scratch import scratch_path
from tallygrove.sources.tables import read_spending, read_table, table_path
from tallygrove.spending import reconciliation


def execution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize execution counts and amounts by outcome: reported, or the reason for exclusion."""
    return reconciliation.compute_coverage(*read_spending(spark, data_dir))


EXECUTION_COVERAGE_SQL = f"""
WITH {sql.OVERRUNS_CTE}, judged AS (
    SELECT valor_contrato, valor_total, CASE
        WHEN e.id_instituicao IS NULL THEN 'null_institution'
        WHEN e.id_instituicao = -1 THEN 'no_institution'
        WHEN NOT EXISTS (FROM institutions i WHERE i.id_instituicao = e.id_instituicao) THEN 'unregistered'
        WHEN valor_contrato IS NULL OR valor_total IS NULL THEN 'missing_amount'
        WHEN overrun > 0 THEN 'reported'
        ELSE 'within_contract' END AS outcome
    FROM executions e LEFT JOIN overruns USING (id_instituicao)
)
SELECT outcome, count(judged.outcome) AS execution_rows,
       coalesce(sum(valor_contrato), 0) AS contracted, coalesce(sum(valor_total), 0) AS paid
FROM (SELECT unnest({list(reconciliation.COVERAGE_OUTCOMES)}) AS outcome) LEFT JOIN judged USING (outcome)
GROUP BY outcome
"""


def overrun_unregistered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payees whose overruns go unreported because they are missing from the registry."""
    return reconciliation.find_unregistered_payees(*read_spending(spark, data_dir))


OVERRUN_UNREGISTERED_SQL = """
SELECT id_instituicao, count(*) AS execution_rows, min(data_assinatura) AS first_signed,
       max(data_assinatura) AS last_signed, sum(valor_total::DECIMAL(38, 2) - valor_contrato) AS overrun
FROM executions ANTI JOIN institutions USING (id_instituicao) WHERE id_instituicao <> -1 GROUP BY id_instituicao
"""


def overrun_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find institutions whose overrun or inclusion in the report changes when amounts are rounded to whole units."""
    return reconciliation.find_rounding_discrepancies(
        read_table(spark, data_dir, "executions")
    )


OVERRUN_ROUNDING_LOSS_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}, rounded AS (
    SELECT *, greatest(abs(round(valor_total)), abs(round(valor_contrato))) > 9999999999 AS oversized FROM counting
)
SELECT id_instituicao, sum(difference) AS exact_overrun,
       (sum(round(valor_total) - round(valor_contrato)) FILTER (NOT oversized))::DECIMAL(21, 0) AS whole_overrun,
       count(*) FILTER (oversized) AS oversized_rows,
       (exact_overrun > 0) <> coalesce(whole_overrun > 0, false) AS verdict_changes
FROM rounded GROUP BY id_instituicao HAVING exact_overrun IS DISTINCT FROM whole_overrun
"""


def overrun_hidden_by_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IDs that share a name and flag the overruns that net out in the by-name report."""
    return reconciliation.find_overruns_hidden_by_netting(
        *read_spending(spark, data_dir)
    )


OVERRUN_HIDDEN_BY_NETTING_SQL = f"""
WITH {sql.OVERRUNS_CTE}
SELECT DISTINCT nome, cnpj, id_instituicao, count(DISTINCT id_instituicao) OVER same_name AS id_count,
       coalesce(overrun, 0) AS own_overrun, sum(own_overrun) OVER same_name AS name_overrun,
       own_overrun > 0 AND name_overrun <= 0 AS hidden
FROM institutions LEFT JOIN overruns USING (id_instituicao) WHERE id_instituicao <> -1
WINDOW same_name AS (PARTITION BY nome, cnpj) QUALIFY id_count > 1
"""


def registry_repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate registry IDs and measure how much their join fan-out inflates the by-name report."""
    return reconciliation.find_registry_duplicates(*read_spending(spark, data_dir))


REGISTRY_REPEAT_INFLATION_SQL = f"""
WITH {sql.OVERRUNS_CTE}, repeated AS (
    SELECT id_instituicao, count(*) AS registry_rows, count(DISTINCT [nome, cnpj]) AS name_variants
    FROM institutions WHERE id_instituicao <> -1 GROUP BY id_instituicao HAVING count(*) > 1
)
SELECT repeated.*, coalesce(overrun, 0) AS overrun, coalesce(overrun, 0) * (registry_rows - 1) AS inflation
FROM repeated LEFT JOIN overruns USING (id_instituicao)
"""


def repeated_execution_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate execution IDs, distinguishing exact duplicates from conflicting versions."""
    return reconciliation.find_duplicate_executions(
        read_table(spark, data_dir, "executions")
    )


REPEATED_EXECUTION_IDS_SQL = """
SELECT id_execucao, count(*) AS copies, count(DISTINCT e) AS versions,
       min(valor_total) AS lowest_total, max(valor_total) AS highest_total
FROM executions e WHERE id_execucao IS NOT NULL GROUP BY id_execucao HAVING count(*) > 1
"""


def upsert_execution_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the executions, upsert the revisions and return the resulting table."""
    return revisions.merge_revisions(spark, *_revision_paths(spark, data_dir))


UPSERT_EXECUTION_REVISIONS_SQL = f"WITH {sql.REVISED_CTE} SELECT * FROM revised"


def overrun_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store overrun totals, refresh them from the revisions and return the changes to the report."""
    return revisions.refresh_totals(spark, *_revision_paths(spark, data_dir))


OVERRUN_REFRESH_CHANGES_SQL = f"""
WITH {sql.OVERRUNS_CTE}, {sql.REVISED_CTE}, later AS (
    SELECT id_instituicao, sum(valor_total::DECIMAL(38, 2) - valor_contrato) AS overrun
    FROM revised WHERE id_instituicao <> -1 GROUP BY id_instituicao
)
SELECT id_instituicao, coalesce(overruns.overrun, 0) AS overrun_before, coalesce(later.overrun, 0) AS overrun_after,
       CASE WHEN overrun_before > 0 AND overrun_after > 0 THEN 'changed'
            WHEN overrun_after > 0 THEN 'entered' WHEN overrun_before > 0 THEN 'left' END AS movement
FROM overruns FULL JOIN later USING (id_instituicao) WHERE overrun_before <> overrun_after AND movement IS NOT NULL
"""


def execution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each execution with its validity period (SCD Type 2)."""
    return history.record_history(spark, *_revision_paths(spark, data_dir))


EXECUTION_HISTORY_SQL = """
WITH counted AS (
    SELECT * FROM execution_revisions WHERE id_execucao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_execucao, revised_at ORDER BY revision_id DESC) = 1
)
SELECT *, 0::BIGINT AS version_no, NULL::BIGINT AS revision_id, NULL::TIMESTAMP AS valid_from,
       (SELECT min(revised_at) FROM counted WHERE counted.id_execucao = executions.id_execucao) AS valid_to
FROM executions
UNION ALL
SELECT * EXCLUDE (revision_id, revised_at), row_number() OVER timeline, revision_id, revised_at,
       lead(revised_at) OVER timeline
FROM counted WINDOW timeline AS (PARTITION BY id_execucao ORDER BY revised_at)
"""


def publish_overrun_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quarterly editions of the by-name report to a fixed path and return the latest three."""
    executions_path, revisions_path, store_path = _revision_paths(spark, data_dir)
    history.record_history(spark, executions_path, revisions_path, store_path)
    institutions_path = table_path(data_dir, "institutions")
    return history.publish_quarterly_reports(
        spark, institutions_path, store_path, scratch_path(spark, "report")
    )


PUBLISH_OVERRUN_EDITIONS_SQL = """
WITH usable AS (SELECT * FROM execution_revisions WHERE id_execucao IS NOT NULL), days AS (
    SELECT (date_trunc('quarter', revised_at) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS as_of FROM usable
    UNION SELECT NULL
), editions AS (
    SELECT (row_number() OVER (ORDER BY as_of NULLS FIRST) - 1)::INTEGER AS edition, as_of,
           edition = count(*) OVER () - 1 AS is_current
    FROM days ORDER BY edition DESC LIMIT 3
), winners AS (
    SELECT * FROM editions JOIN usable ON revised_at::DATE <= as_of
    QUALIFY row_number() OVER (PARTITION BY edition, id_execucao ORDER BY revised_at DESC, revision_id DESC) = 1
), states AS (
    SELECT edition, id_instituicao, valor_contrato, valor_total FROM winners
    UNION ALL
    SELECT edition, id_instituicao, valor_contrato, valor_total
    FROM (SELECT * FROM editions, executions) ANTI JOIN winners USING (edition, id_execucao)
)
SELECT edition, as_of, nome, cnpj, sum(valor_total::DECIMAL(38, 2) - valor_contrato) AS overrun, is_current
FROM states JOIN institutions USING (id_instituicao) JOIN editions USING (edition)
WHERE id_instituicao <> -1 GROUP BY ALL HAVING overrun > 0
"""


def _revision_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return (
        table_path(data_dir, "executions"),
        table_path(data_dir, "execution_revisions"),
        scratch_path(spark, "store"),
    )
