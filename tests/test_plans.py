"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tallygrove.catalog import named_queries
from tallygrove.jobs.overrun_reports import (
    BY_NAME_SQL,
    EXECUTIONS_VIEW,
    INSTITUTIONS_VIEW,
)
from tallygrove.operators import joins
from tallygrove.operators.joins import filter_by_ids
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.sources.tables import read_spending, read_table
from tallygrove.spending import breakdowns, reports
from tallygrove.spending.line_totals import aggregate_lines
from tests.datasets import make_execution, write_data
from tests.support import LARGE_DATA_CONF, executed_plan, max_partition_rows, settings

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.fixture
def plan_of(spark, small_data):
    with settings(spark, LARGE_DATA_CONF | UNTRUNCATED_PLAN_CONF):
        yield lambda name: executed_plan(named_queries()[name].run(spark, small_data))


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_report_prunes_columns_and_pushes_down_filters(plan_of):
    (scan,) = find_file_scans(plan_of("overrun_by_name_cents"), "executions")
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == ["id_instituicao", "valor_contrato", "valor_total"]
    assert "Not(EqualTo(id_instituicao,-1))" in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("overrun_by_name_cents", "executions"),
        ("overrun_hidden_by_netting", "executions"),
        ("overrun_type_year_totals", "executions"),
        ("overrun_in_force_by_month", "executions"),
        ("overrun_monthly_balance", "executions"),
        ("overrun_parties_approx", "executions"),
        ("execution_coverage", "executions"),
        ("execution_file_audit", "execution_lines"),
        ("class_balance", "bank_contacts"),
        ("contact_column_audit", "bank_contacts"),
        ("subscription_rate_by_category", "bank_contacts"),
        ("threshold_class_metrics", "bank_contacts"),
    ],
)
def test_large_table_is_scanned_once_and_preaggregated_before_shuffle(
    plan_of, name, table
):
    plan = plan_of(name)
    (scan,) = find_file_scans(plan, table)
    assert "partial_" in plan.partition(scan)[0].rpartition("Exchange")[2]


def test_by_tender_aggregates_in_one_scan_and_filters_before_collect_list(
    spark, tmp_path, monkeypatch
):
    materialized_plans = []
    original_materialize = ScratchFolder.materialize

    def materialize_spy(scratch, df, label):
        materialized_plans.append(executed_plan(df))
        return original_materialize(scratch, df, label)

    monkeypatch.setattr(ScratchFolder, "materialize", materialize_spy)
    rows = [
        make_execution(0, 1, 100, 101, id_licitacao=1),
        *(make_execution(n, n, 9, 8, id_licitacao=2) for n in range(900)),
    ]
    with settings(spark, LARGE_DATA_CONF | UNTRUNCATED_PLAN_CONF):
        executions_df = read_table(
            spark, write_data(tmp_path, {"executions": rows}), "executions"
        )
        plan = executed_plan(breakdowns.by_tender(executions_df))
    (scan,) = find_file_scans("\n".join([*materialized_plans, plan]), "executions")
    assert (
        "partial_" in materialized_plans[0].partition(scan)[0].rpartition("Exchange")[2]
    )
    above_semi_join, _, below_semi_join = plan.partition("LeftSemi")
    assert "collect_list" in above_semi_join
    assert "overrun" in below_semi_join
    assert "collect_list" not in below_semi_join


def test_amounts_with_three_decimals_aggregate_to_one_row_per_id(spark):
    lines_df = spark.range(3000).selectExpr(
        "format_string('1;1;%d;0;0;%d.125;%d.375', id % 5, id, 2 * id) AS line_text"
    )
    assert aggregate_lines(lines_df).count() == 5


def test_worst_executions_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial", plan_of("overrun_worst_executions")
    )


def test_top_ten_avoids_global_sort(plan_of):
    plan = plan_of("overrun_top_ten")
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "strict_line_rejects",
        "contact_line_rejects",
        "contact_feature_entries",
        "encode_prospects",
        "oversample_minority",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize("paid", [101, 99], ids=["reported", "not reported"])
def test_execution_detail_salts_skewed_institution(spark, tmp_path, monkeypatch, paid):
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 20)
    executions = [
        make_execution(n, n, 100, 101) if n % 3 else make_execution(n, 0, 100, paid)
        for n in range(3000)
    ]
    tables = {
        "executions": executions,
        "institutions": [{"id_instituicao": n} for n in range(3000)],
    }
    with settings(spark, LARGE_DATA_CONF):
        detail_df = reports.execution_detail(
            *read_spending(spark, write_data(tmp_path, tables))
        )
        assert "_slice" in executed_plan(detail_df)
        assert max_partition_rows(detail_df) < 700


def test_by_name_sql_uses_aqe_skew_join_for_id_with_many_names(spark):
    ids_df = spark.range(30_000, numPartitions=8)
    institutions_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS id_instituicao",
        "md5(string(id)) AS nome",
        "'1' AS cnpj",
    )
    institutions_df.createOrReplaceTempView(INSTITUTIONS_VIEW)
    executions_df = ids_df.selectExpr(
        "id % 100 AS id_instituicao", "1 AS valor_contrato", "2 AS valor_total"
    )
    executions_df.createOrReplaceTempView(EXECUTIONS_VIEW)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        assert "skew=true" in executed_plan(spark.sql(BY_NAME_SQL))


def test_filter_by_ids_pushes_down_id_range_and_skips_scan_without_ids(
    spark, small_data
):
    executions_df = read_table(spark, small_data, "executions")
    ids_df = spark.range(5, 9).toDF("id_execucao")
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = executed_plan(filter_by_ids(executions_df, ids_df, "left_semi"))
        assert (
            "GreaterThanOrEqual(id_execucao,5), LessThanOrEqual(id_execucao,8)" in plan
        )
        plan = executed_plan(
            filter_by_ids(executions_df, ids_df.filter("id_execucao < 0"), "left_semi")
        )
        assert find_file_scans(plan, "executions") == []
