"""Tests comparing approximate queries with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallygrove.operators.quantiles import approximate_quantiles
from tallygrove.plans.breakdowns import overrun_parties_approx, overrun_quantiles_approx
from tallygrove.plans.features import contact_numeric_quantiles_approx
from tallygrove.schemas import NUMERIC_COLUMNS
from tallygrove.sources.tables import read_table
from tallygrove.spending.estimates import estimate_overpaid_party_counts
from tests.support import assert_matches_sql, assert_rows, run_checked_query


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(result, values_by_key, percentiles):
    quantiles_by_key = defaultdict(list)
    for key, percentile, count, value in result.orderBy("percent_point").collect():
        values = sorted(values_by_key[key])
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert count == len(values)
        assert lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * count - 1
        quantiles_by_key[key].append((value, percentile))
    assert quantiles_by_key.keys() == values_by_key.keys()
    for quantiles in quantiles_by_key.values():
        assert [percentile for _, percentile in sorted(quantiles)] == list(percentiles)


def test_overrun_ratio_quantiles_are_within_rank_error_bound(spark, data_dir):
    ratios_by_year = defaultdict(list)
    for row in read_table(spark, data_dir, "executions").collect():
        if (
            row.id_instituicao not in (None, -1)
            and row.valor_total is not None
            and (row.valor_contrato or 0) > 0
        ):
            year = row.data_assinatura and row.data_assinatura.year
            ratios_by_year[year].append(
                float(row.valor_total - row.valor_contrato) / float(row.valor_contrato)
            )
    assert_quantiles(
        run_checked_query(overrun_quantiles_approx, spark, data_dir),
        ratios_by_year,
        [1, 5, 25, 50, 75, 95, 99],
    )


def test_contact_numeric_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_column = defaultdict(list)
    for row in read_table(spark, data_dir, "bank_contacts").collect():
        for name in NUMERIC_COLUMNS:
            if row[name] is not None and math.isfinite(row[name]):
                values_by_column[name].append(row[name])
    assert_quantiles(
        run_checked_query(contact_numeric_quantiles_approx, spark, data_dir),
        values_by_column,
        range(5, 100, 5),
    )


def test_rank_error_bound_holds_when_merging_many_partition_summaries(spark):
    n_rows = 600_000
    df = spark.range(n_rows, numPartitions=40).selectExpr(
        "0 AS key", f"double(id * 7919 % {n_rows}) AS value"
    )
    assert_quantiles(
        approximate_quantiles(df, "key", "value", [1, 50, 99]),
        {0: range(n_rows)},
        [1, 50, 99],
    )


def test_party_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
    SELECT if(grouping(signed_year) = 1, 'all', 'year') AS grain, signed_year, count(*) AS overpaid_rows,
           count(DISTINCT nullif(id_instituicao, -1)) AS institution_count,
           count(DISTINCT nullif(id_empreendimento, -1)) AS project_count,
           count(DISTINCT nullif(id_licitacao, -1)) AS tender_count
    FROM (SELECT *, year(data_assinatura) AS signed_year FROM executions WHERE valor_total > valor_contrato)
    GROUP BY ROLLUP (signed_year)
    """
    assert_matches_sql(
        run_checked_query(overrun_parties_approx, spark, data_dir), exact_sql, data_dir
    )


def test_large_party_counts_are_within_tolerance_and_ignore_duplicates(spark):
    executions = spark.range(300_000).selectExpr(
        "id AS id_instituicao",
        "id % 50000 AS id_empreendimento",
        "-1L AS id_licitacao",
        "1 AS valor_contrato",
        "2 AS valor_total",
        "make_date(2020 + int(id % 3), 1, 1) AS data_assinatura",
    )
    estimates = estimate_overpaid_party_counts(executions).drop("overpaid_rows")
    overall = estimates.filter(F.col("grain") == "all").first()
    assert overall[2:] == (
        pytest.approx(300_000, rel=0.05),
        pytest.approx(50_000, rel=0.05),
        0,
    )
    assert_rows(
        estimate_overpaid_party_counts(
            executions.union(executions).repartition(5)
        ).drop("overpaid_rows"),
        estimates,
    )
