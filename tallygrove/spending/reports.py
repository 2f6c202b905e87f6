"""Reports of overpaid institutions, with supporting detail.

The two reports differ by design. The report *by name* groups by name and tax id: ids that share both are
netted together, and a duplicate registry row double-counts the executions. The report *by id* keeps ids
separate, and a duplicate registry row duplicates the output row without changing its total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.functions.metrics import ratio
from tallygrove.operators.components import connected_components
from tallygrove.operators.joins import KeySkew, skew_join, measure_key_skew
from tallygrove.operators.ranking import rank_rows
from tallygrove.schemas import EXECUTIONS
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.spending.totals import (
    INSTITUTION_KEY,
    NAME_COLUMNS,
    eligible_executions,
    institution_names,
    institution_overruns,
    institution_totals,
    is_overpaid,
    money_sum,
    or_zero,
    registered_institutions,
)


def measure_registry_skew(institutions: DataFrame) -> KeySkew:
    """Measure the registry's key skew, for callers of ``totals_by_name`` that are better placed to precompute it."""
    return measure_key_skew(registered_institutions(institutions), INSTITUTION_KEY)


def totals_by_name(
    institutions: DataFrame, totals: DataFrame, key_skew: KeySkew | None = None
) -> DataFrame:
    """Aggregate ``institution_totals`` by name and tax id, counting each id once per registry row."""
    entries = registered_institutions(institutions).select(
        INSTITUTION_KEY, *NAME_COLUMNS
    )
    return (
        skew_join(entries, totals, INSTITUTION_KEY, spread=key_skew)
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.sum("execution_rows").alias("execution_rows"),
            money_sum("overrun").alias("overrun"),
        )
    )


def registry_entries(institutions: DataFrame) -> DataFrame:
    """Return each distinct combination of id, name and tax id, with its row count in ``registry_rows``."""
    return (
        registered_institutions(institutions)
        .groupBy(INSTITUTION_KEY, *NAME_COLUMNS)
        .agg(F.count("*").alias("registry_rows"))
    )


def totals_by_entry(entries: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute ``totals_by_name`` from a registry pre-aggregated by ``registry_entries``."""
    registry_rows = F.col("registry_rows")
    return (
        skew_join(entries, totals, INSTITUTION_KEY)
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.sum(F.col("execution_rows") * registry_rows).alias("execution_rows"),
            money_sum(F.col("overrun") * registry_rows).alias("overrun"),
        )
    )


def by_name(institutions: DataFrame, executions: DataFrame) -> DataFrame:
    """Return ``nome``, ``cnpj`` and ``overrun`` for institutions paid more in total than contracted."""
    name_totals = totals_by_name(institutions, institution_totals(executions))
    return name_totals.filter(is_overpaid()).select(*NAME_COLUMNS, "overrun")


def by_name_deduplicated(institutions: DataFrame, executions: DataFrame) -> DataFrame:
    """Build the report by name after deduplicating both input tables."""
    totals = institution_totals(executions.select(EXECUTIONS.names).distinct())
    entries = (
        registered_institutions(institutions)
        .select(INSTITUTION_KEY, *NAME_COLUMNS)
        .distinct()
    )
    return totals_by_name(entries, totals, measure_registry_skew(institutions)).filter(
        is_overpaid()
    )


def join_institution_names(overruns: DataFrame, institutions: DataFrame) -> DataFrame:
    """Return ``id_instituicao``, ``overrun`` and ``nome`` for every registry row whose id is in ``overruns``."""
    entries = registered_institutions(institutions).select(INSTITUTION_KEY, "nome")
    return skew_join(entries, overruns, INSTITUTION_KEY).select(
        INSTITUTION_KEY, "overrun", "nome"
    )


def by_id(institutions: DataFrame, executions: DataFrame) -> DataFrame:
    """Return ``id_instituicao``, ``overrun`` and ``nome`` for every registry row of an overpaid id."""
    return join_institution_names(
        institution_overruns(executions).filter(is_overpaid()), institutions
    )


def by_linked_entity(institutions: DataFrame, executions: DataFrame) -> DataFrame:
    """Return overpaid *entities*: connected components of ids linked by shared tax ids.

    Tax ids are normalized to their digits, and those without a nonzero digit are ignored. Each entity is
    identified by its smallest institution id.
    """
    registry = registered_institutions(institutions)
    tax_ids = registry.filter(F.col("cnpj").rlike("[1-9]")).select(
        INSTITUTION_KEY, F.regexp_replace("cnpj", "[^0-9]+", "").alias("tax_id")
    )
    # Link each id to the smallest id with the same tax id, which connects them without generating all pairs.
    min_ids = tax_ids.groupBy("tax_id").agg(
        F.min(INSTITUTION_KEY).alias("first_holder")
    )
    edges = skew_join(tax_ids, min_ids, "tax_id")
    components = connected_components(
        edges, INSTITUTION_KEY, "first_holder"
    ).withColumnRenamed("node", INSTITUTION_KEY)

    registered_ids = registry.select(INSTITUTION_KEY).distinct()
    members = registered_ids.join(
        institution_overruns(executions), INSTITUTION_KEY, "left"
    ).join(components, INSTITUTION_KEY, "left")
    entities = members.groupBy(F.coalesce("component", INSTITUTION_KEY)).agg(
        F.min(INSTITUTION_KEY).alias("body_id"),
        F.count("*").alias("id_count"),
        money_sum("overrun").alias("overrun"),
    )
    return entities.filter(is_overpaid()).select("body_id", "id_count", "overrun")


def statement(institutions: DataFrame, executions: DataFrame) -> DataFrame:
    """Return contracted and paid totals and the overrun ratio for every registered id, overpaid or not."""
    totals = (
        eligible_executions(executions)
        .groupBy(INSTITUTION_KEY)
        .agg(
            F.count("*").alias("execution_rows"),
            F.count_if(F.col("difference") > 0).alias("overpaid_rows"),
            money_sum("valor_contrato").alias("contracted"),
            money_sum("valor_total").alias("paid"),
        )
    )
    zero_filled_metrics = {
        name: or_zero(name)
        for name in ("execution_rows", "overpaid_rows", "contracted", "paid")
    }
    return (
        institution_names(institutions)
        .join(totals, INSTITUTION_KEY, "left")
        .withColumns(zero_filled_metrics)
        .withColumn("overrun", F.col("paid") - F.col("contracted"))
        .withColumn("overrun_ratio", ratio(F.col("overrun"), F.col("contracted")))
    )


def largest_overruns(
    institutions: DataFrame, executions: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` registered ids by overrun, breaking ties by the smaller id."""
    sort_order = [F.desc("overrun"), F.asc(INSTITUTION_KEY)]
    overpaid = institution_overruns(executions).filter(is_overpaid())
    top_overruns = (
        overpaid.join(institution_names(institutions), INSTITUTION_KEY)
        .orderBy(*sort_order)
        .limit(count)
    )
    return top_overruns.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        INSTITUTION_KEY,
        "nome",
        "overrun",
    )


def concentration(executions: DataFrame) -> DataFrame:
    """Rank all overpaid ids by descending overrun, with their cumulative share of the total."""
    overpaid = institution_overruns(executions).filter(is_overpaid())
    ranked = rank_rows(
        overpaid,
        [F.desc("overrun"), F.asc(INSTITUTION_KEY)],
        "place",
        accumulate="overrun",
    )
    share = ratio(F.col("cumulative_overrun"), F.col("total_overrun"))
    return ranked.select(
        INSTITUTION_KEY,
        "place",
        "overrun",
        "cumulative_overrun",
        share.alias("cumulative_share"),
    )


def execution_detail(institutions: DataFrame, executions: DataFrame) -> DataFrame:
    """Return every overpaid or underpaid execution that contributes to the overrun of a reported id."""
    detail_columns = [
        "id_execucao",
        "data_assinatura",
        "valor_contrato",
        "valor_total",
        "difference",
    ]
    details = (
        eligible_executions(executions)
        .filter(F.col("difference") != 0)
        .select(INSTITUTION_KEY, *detail_columns)
    )
    names = institution_names(institutions).withColumn("is_registered", F.lit(True))
    totals = institution_totals(executions).join(names, INSTITUTION_KEY, "left")
    # Materialize the totals so Spark has size statistics to choose a join strategy. Include unreported ids,
    # because their executions still reach the join and they may be hot keys.
    totals = ScratchFolder(executions.sparkSession).materialize(totals, "ids")
    key_skew = measure_key_skew(totals, INSTITUTION_KEY, weight="execution_rows")
    reported = totals.filter(is_overpaid() & F.col("is_registered"))
    return skew_join(details, reported, INSTITUTION_KEY, spread=key_skew).select(
        INSTITUTION_KEY,
        "nome",
        *detail_columns,
        F.col("overrun").alias("institution_overrun"),
    )


def top_overpaid_executions(executions: DataFrame, count: int = 3) -> DataFrame:
    """Return each id's ``count`` most overpaid executions, with their share of its total overpayments."""
    overpaid = eligible_executions(executions).filter(F.col("difference") > 0)
    rank_window = Window.partitionBy(INSTITUTION_KEY).orderBy(
        F.desc("difference"), F.asc_nulls_last("id_execucao")
    )
    # When the window computes only the rank, Spark keeps just ``count`` rows per id and task before the shuffle.
    # Adding the sum to the same window would send all rows of an id to one task.
    top_executions = overpaid.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= count)
    overpayments = overpaid.groupBy(INSTITUTION_KEY).agg(
        money_sum("difference").alias("overpayments")
    )
    share = ratio(F.col("difference"), F.col("overpayments"))
    return top_executions.join(overpayments, INSTITUTION_KEY).select(
        INSTITUTION_KEY, "place", "id_execucao", "difference", share.alias("share")
    )
