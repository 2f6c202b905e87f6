"""Overruns by project, tender, person, institution type and time period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.functions.metrics import ratio
from tallygrove.operators.joins import skew_join
from tallygrove.schemas import NO_ID
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.spending.totals import (
    INSTITUTION_KEY,
    eligible_executions,
    is_overpaid,
    money_sum,
    is_valid_id,
    priced_executions,
    registered_institutions,
)

_METRIC_COLUMNS = ("execution_rows", "overpaid_rows", "contracted", "overrun")


def _metric_aggregates() -> list[Column]:
    aggregates = (
        F.count("*"),
        F.count_if(F.col("difference") > 0),
        money_sum("valor_contrato"),
        money_sum("difference"),
    )
    return [
        aggregate.alias(name)
        for name, aggregate in zip(_METRIC_COLUMNS, aggregates, strict=True)
    ]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _totals_by_id_and_payee(executions: DataFrame, id_column: str) -> DataFrame:
    """Aggregate executions by ``id_column`` and ``payee`` (the institution id, or null if there is none)."""
    payee = F.nullif(F.col(INSTITUTION_KEY), F.lit(NO_ID)).alias("payee")
    valid_executions = priced_executions(executions).filter(is_valid_id(id_column))
    return valid_executions.groupBy(id_column, payee).agg(
        *_metric_aggregates(), F.min("data_assinatura").alias("first_signed")
    )


def by_project(executions: DataFrame) -> DataFrame:
    """Return projects that cost more than contracted, each with the institution that has the largest overrun."""
    # The minimum of (negated overrun, id) selects the largest overrun and breaks ties by the smaller id.
    sort_key = F.when(
        F.col("payee").isNotNull(),
        F.struct((-F.col("overrun")).alias("negated"), "payee"),
    )
    projects = (
        _totals_by_id_and_payee(executions, "id_empreendimento")
        .groupBy("id_empreendimento")
        .agg(
            *_sum_columns("execution_rows", "overrun"),
            F.count("payee").alias("institution_count"),
            F.min(sort_key).alias("top"),
        )
    )
    return projects.filter(is_overpaid()).select(
        "id_empreendimento",
        "execution_rows",
        "institution_count",
        "overrun",
        F.col("top.payee").alias("top_institution"),
        (-F.col("top.negated")).alias("top_overrun"),
    )


def by_tender(executions: DataFrame) -> DataFrame:
    """Return tenders whose contracts exceeded the awarded value, with the institutions paid under them.

    Executions are pre-aggregated by tender and institution and filtered to overpaid tenders before
    ``collect_list``, so each task collects only values that appear in the result.
    """
    tender_key = "id_licitacao"
    payee_totals = ScratchFolder(executions.sparkSession).materialize(
        _totals_by_id_and_payee(executions, tender_key), "payees"
    )
    overpaid_tenders = (
        payee_totals.groupBy(tender_key)
        .agg(*_sum_columns("overrun"))
        .filter(is_overpaid())
        .select(tender_key)
    )
    return (
        skew_join(payee_totals, overpaid_tenders, tender_key, "left_semi")
        .groupBy(tender_key)
        .agg(
            F.min("first_signed").alias("first_signed"),
            *_sum_columns("contracted", "overrun"),
            ratio(F.sum("overrun"), F.sum("contracted")).alias("overrun_ratio"),
            F.sort_array(F.collect_list("payee")).alias("institution_ids"),
        )
    )


def by_person(executions: DataFrame) -> DataFrame:
    """Return overpaid individuals. Rows that also have an institution id are attributed to the institution."""
    person_executions = priced_executions(executions).filter(
        is_valid_id("id_pessoa_fisica") & ~is_valid_id(INSTITUTION_KEY)
    )
    return (
        person_executions.groupBy("id_pessoa_fisica")
        .agg(*_metric_aggregates())
        .filter(is_overpaid())
        .drop("overpaid_rows")
    )


def by_type_and_year(institutions: DataFrame, executions: DataFrame) -> DataFrame:
    """Aggregate registered ids by institution type and signing year, with subtotals and a grand total.

    ``grain`` distinguishes subtotals from groups with a null type or year. An id registered under
    multiple types is assigned the smallest type id.
    """
    institution_types = (
        registered_institutions(institutions)
        .groupBy(INSTITUTION_KEY)
        .agg(F.min("id_tipo").alias("id_tipo"))
    )
    yearly_totals = (
        eligible_executions(executions)
        .groupBy(INSTITUTION_KEY, F.year("data_assinatura").alias("signed_year"))
        .agg(
            *_metric_aggregates(),
            money_sum(F.greatest("difference", F.lit(0))).alias("overpaid"),
        )
    )
    metrics = ("execution_rows", "contracted", "overrun", "overpaid")
    # Pre-aggregate by type and year, because the cube expands each input row into four.
    type_year_totals = (
        yearly_totals.join(institution_types, INSTITUTION_KEY)
        .groupBy("id_tipo", "signed_year")
        .agg(*_sum_columns(*metrics))
    )
    grain = F.get(
        F.lit(["type_year", "type", "year", "all"]), F.grouping_id().cast("int")
    )
    cube = type_year_totals.cube("id_tipo", "signed_year").agg(
        grain.alias("grain"), *_sum_columns(*metrics)
    )
    return cube.select("grain", "id_tipo", "signed_year", *metrics)


def by_signing_month(executions: DataFrame) -> DataFrame:
    """Aggregate by signing month, grouping undated executions together. Also supports streaming DataFrames."""
    return (
        eligible_executions(executions)
        .groupBy(_truncate_to_month("data_assinatura").alias("signed_month"))
        .agg(*_metric_aggregates())
    )


def monthly_balance(executions: DataFrame) -> DataFrame:
    """Compute each id's cumulative overrun by signing month and flag the months in which it turns positive."""
    dated_executions = eligible_executions(executions).filter(
        F.col("data_assinatura").isNotNull()
    )
    monthly_totals = dated_executions.groupBy(
        INSTITUTION_KEY, _truncate_to_month("data_assinatura").alias("signed_month")
    ).agg(money_sum("difference").alias("month_overrun"))
    # Each window partition has one row per month, regardless of how many executions the id has.
    cumulative_window = (
        Window.partitionBy(INSTITUTION_KEY)
        .orderBy("signed_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balance = F.col("balance")
    return monthly_totals.withColumn(
        "balance", F.sum("month_overrun").over(cumulative_window)
    ).withColumn("turned_positive", (balance > 0) & (balance <= F.col("month_overrun")))


def active_contracts_by_month(executions: DataFrame) -> DataFrame:
    """Aggregate the contracts active in each calendar month, using their full amounts.

    An open-ended contract spans a thousand months, so executions are not exploded by month. Instead, each
    contributes a positive delta in its first month and a negative one after its last, and a running sum of the
    deltas gives the totals. The window has one row per calendar month, regardless of the number of executions.
    """
    valid_executions = eligible_executions(executions).filter(
        F.col("data_inicio") <= F.col("data_final")
    )
    intervals = valid_executions.groupBy(
        _truncate_to_month("data_inicio").alias("enters"),
        F.add_months(_truncate_to_month("data_final"), 1).alias("leaves"),
    ).agg(*_metric_aggregates())

    def build_delta(month_column: str, sign: int) -> Column:
        return F.struct(
            F.col(month_column).alias("month"),
            *((F.col(name) * sign).alias(name) for name in _METRIC_COLUMNS),
        )

    deltas = intervals.select(
        F.inline(F.array(build_delta("enters", 1), build_delta("leaves", -1)))
    )
    month_window = Window.orderBy("month")
    running_totals = (
        deltas.groupBy("month")
        .agg(*_sum_columns(*_METRIC_COLUMNS))
        .select(
            "month",
            F.months_between(F.lead("month").over(month_window), "month")
            .cast("int")
            .alias("months_unchanged"),
            *(F.sum(name).over(month_window).alias(name) for name in _METRIC_COLUMNS),
        )
    )
    active_months = running_totals.filter(F.col("execution_rows") > 0).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("months_unchanged") - 1))
    )
    return active_months.select(
        F.add_months("month", F.col("offset")).alias("active_month"), *_METRIC_COLUMNS
    )


def _truncate_to_month(date_column: str) -> Column:
    return F.trunc(date_column, "month")
