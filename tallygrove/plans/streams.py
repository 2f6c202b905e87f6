"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.jobs.scoring import publish_classifier
from tallygrove.plans import sql
from tallygrove.sources.scratch import scratch_path
from tallygrove.sources.tables import read_table, table_path
from tallygrove.streaming.landing import ExecutionLanding
from tallygrove.streaming.overruns import (
    StreamingMonthlyTotals,
    StreamingReportByName,
    StreamingRevisedReport,
)
from tallygrove.streaming.runner import stream_table, await_termination
from tallygrove.streaming.scoring import StreamingProspectScores


def stream_execution_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest spending lines exactly once, quarantine invalid ones and return control totals per file."""
    landing = ExecutionLanding(spark, scratch_path(spark, "landing"))
    await_termination(landing.start(stream_table(spark, data_dir, "execution_lines")))
    return landing.control_totals()


STREAM_EXECUTION_LANDING_SQL = f"""
WITH amounts AS (
    SELECT file_name, f, trim(f[6], ' ') AS contract_text, trim(f[7], ' ') AS total_text
    FROM {sql.strict_fields('execution_lines')}
), parsed AS (
    SELECT file_name, {sql.as_decimal('contract_text', 'DECIMAL(18, 2)')} AS contract,
           {sql.as_decimal('total_text', 'DECIMAL(18, 2)')} AS total,
           {sql.as_integer('f[3]')} IS NOT NULL AND contract IS NOT NULL AND total IS NOT NULL AS lands
    FROM amounts
)
SELECT file_name, count(*) FILTER (lands) AS landed, count(*) FILTER (NOT lands) AS rejected,
       coalesce(sum(contract) FILTER (lands), 0) AS contracted, coalesce(sum(total) FILTER (lands), 0) AS paid
FROM parsed GROUP BY file_name
"""


def stream_overrun_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the by-name report as executions arrive."""
    job = StreamingReportByName(spark, scratch_path(spark, "by-name"))
    await_termination(
        job.start(
            stream_table(spark, data_dir, "executions"),
            read_table(spark, data_dir, "institutions"),
        )
    )
    return job.report()


STREAM_OVERRUN_BY_NAME_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}
SELECT nome, cnpj, count(*) AS execution_rows, sum(difference) AS overrun
FROM counting JOIN institutions USING (id_instituicao) GROUP BY nome, cnpj HAVING overrun > 0
"""


def stream_monthly_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per signing month, with no cutoff for late-arriving executions."""
    job = StreamingMonthlyTotals(spark, scratch_path(spark, "by-month"))
    await_termination(job.start(stream_table(spark, data_dir, "executions")))
    return job.report()


STREAM_MONTHLY_OVERRUN_SQL = f"""
WITH {sql.ELIGIBLE_EXECUTIONS_CTE}
SELECT date_trunc('month', data_assinatura)::DATE AS signed_month, count(*) AS execution_rows,
       count(*) FILTER (difference > 0) AS overpaid_rows, sum(valor_contrato) AS contracted,
       sum(difference) AS overrun
FROM counting GROUP BY signed_month
"""


def stream_revised_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update overruns per institution as revisions are upserted into the executions."""
    job = StreamingRevisedReport(
        spark, table_path(data_dir, "executions"), scratch_path(spark, "revised")
    )
    await_termination(job.start(stream_table(spark, data_dir, "execution_revisions")))
    return job.report()


STREAM_REVISED_OVERRUN_SQL = f"""
WITH {sql.REVISED_CTE}, differences AS (
    SELECT id_instituicao, valor_total::DECIMAL(38, 2) - valor_contrato AS difference FROM revised
)
SELECT id_instituicao, count(difference) AS execution_rows, sum(difference) AS overrun
FROM differences WHERE id_instituicao <> -1 GROUP BY id_instituicao HAVING overrun > 0
"""


def stream_prospect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a classifier and use it to score prospects as they arrive."""
    model_dir = scratch_path(spark, "model")
    publish_classifier(
        read_table(spark, data_dir, "bank_contacts"), model_dir, allow_empty=True
    )
    job = StreamingProspectScores(spark, scratch_path(spark, "scores"))
    await_termination(
        job.start(stream_table(spark, data_dir, "bank_prospects"), model_dir)
    )
    return job.scores()
