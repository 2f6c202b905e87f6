"""Tests for the generic operators against plain Python or plain Spark reference implementations."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygrove.operators import joins
from tallygrove.operators.components import connected_components
from tallygrove.operators.exact_sum import compute_exact_net, preaggregate_amounts
from tallygrove.operators.joins import skew_join, filter_by_ids, measure_key_skew
from tallygrove.operators.ranking import rank_rows
from tallygrove.operators.repetition import repeat_rows
from tallygrove.sources.filesystem import write_and_read
from tallygrove.sources.tables import create_small_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    executed_plan,
    max_partition_rows,
    settings,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 20)
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key", "id % 2 AS payload"
    )
    lookup_df = spark.range(400).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")
    assert len(measure_key_skew(df, "key").slices) == 2
    assert_rows(skew_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


def test_skew_join_salts_identical_rows_of_hot_key(spark):
    df = spark.range(9000, numPartitions=32).selectExpr("if(id % 3 = 0, 0, id) AS key")
    counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert max_partition_rows(df.join(counts_df, "key")) >= 3000
        assert max_partition_rows(skew_join(df, counts_df, "key")) < 900


def test_skew_join_salts_hot_key_from_single_file(spark, tmp_path):
    df = spark.range(9000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    df = write_and_read(df, str(tmp_path / "rows"))
    counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
    key_skew = measure_key_skew(counts_df, "key", weight="size")
    assert key_skew == measure_key_skew(df, "key")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            max_partition_rows(skew_join(df, counts_df, "key", spread=key_skew)) < 900
        )


def test_joins_reject_unsupported_join_and_key_types(spark):
    long_df = spark.range(3)
    int_df = spark.range(3).selectExpr("int(id) AS id")
    with pytest.raises(ValueError, match="full"):
        skew_join(long_df, long_df, "id", "full")
    with pytest.raises(TypeError, match="same type"):
        skew_join(long_df, int_df, "id")
    with pytest.raises(TypeError, match="known size"):
        filter_by_ids(int_df, int_df, "left_semi")


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "broadcast"), [("1KB", True), ("1023", False), ("-1", False)]
)
def test_filter_by_ids_respects_broadcast_threshold(spark, how, limit, broadcast):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS id"
    )
    ids_df = spark.range(100_000).filter("id < 128")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_df = filter_by_ids(df, ids_df, how)
        assert ("BroadcastHashJoin" in executed_plan(filtered_df)) == broadcast
        assert_rows(filtered_df, df.join(ids_df, "id", how))


def test_rank_rows_computes_ranks_and_running_totals_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (key, Decimal(rng.choice([5, 5, rng.randrange(-50, 50)])))
        for key in range(2000)
    ]
    df = create_small_table(
        spark, rows, "key bigint, amount decimal(38,2)"
    ).repartition(5)
    ranked_df = rank_rows(
        df, [F.desc("amount"), F.asc("key")], "place", accumulate="amount"
    )

    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(amount for _, amount in sorted_rows))
    assert_rows(
        ranked_df,
        [
            (*row, i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(sorted_rows)
        ],
    )
    assert max_partition_rows(ranked_df.filter("place > 0")) < 500


@pytest.mark.parametrize("block_copies", [4, 1000])
def test_repeat_rows_numbers_each_copy(spark, block_copies):
    repeat_counts = {1: 1, 2: 4, 3: 5, 4: 400}
    df = create_small_table(spark, repeat_counts.items(), "key int, times int")
    repeated_df = repeat_rows(df, F.col("times"), most=400, block_copies=block_copies)
    assert_rows(
        repeated_df,
        [
            (key, count, i + 1)
            for key, count in repeat_counts.items()
            for i in range(count)
        ],
    )
    assert (max_partition_rows(repeated_df) < 200) == (block_copies < 400)


def reference_components(edges):
    components = []
    for edge in map(set, edges):
        if None not in edge and len(edge) == 2:
            overlapping = [component for component in components if component & edge]
            components = [
                component for component in components if not component & edge
            ] + [edge.union(*overlapping)]
    return sorted(map(sorted, components))


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([(1, 1), (2, None)], id="no real link"),
        pytest.param(list(pairwise(range(600))), id="long chain"),
        pytest.param(
            [(0, node) for node in range(300)] * 2 + [(299, 300), (-5, -(2**63))],
            id="hub",
        ),
        pytest.param(
            [(node * 7 % 311, node * node % 307) for node in range(170)],
            id="many shapes",
        ),
    ],
)
def test_connected_components_match_reference(spark, links):
    components_df = connected_components(
        create_small_table(spark, links, "a bigint, b bigint"), "a", "b"
    )
    nodes_by_component = dict(
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes_by_component.values()) == reference_components(links)
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def net_of(spark, rows):
    amounts_df = create_small_table(spark, rows, "key int, plus string, minus string")
    return compute_exact_net(
        preaggregate_amounts(amounts_df, ["key"], "plus", "minus"), "key"
    )


def test_exact_sum_handles_values_beyond_double_and_decimal_limits(spark):
    rows = [
        (1, "0.1", "0"),
        (1, "0.2", "0.3"),
        (2, "1E400", "0"),
        (2, "0.01", "1" + "0" * 400),
        (3, "1", "0." + "9" * 60),
        (4, "1E-999999999", "0E999"),
        (5, "NaN", "1"),
        (5, "7", "1"),
        (6, "1E400", "1"),
        (7, "-.5", "+12."),
        *[(8, "0.125", "1E-3"), (8, "1.50", "0.25")] * 3,
    ]
    expected = [(1, 0.0, 0), (2, 0.01, 1), (3, 1e-60, 1), (4, 0.0, 1), (5, None, None)]
    assert_rows(
        net_of(spark, rows),
        [*expected, (6, float("inf"), 1), (7, -12.5, -1), (8, 4.122, 1)],
    )


NUMBERS = st.from_regex(
    r"[+-]?([019]{1,45}(\.[019]{0,45})?|\.[0-9]{1,4})([eE][+-]?[0-9]{1,2})?",
    fullmatch=True,
)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 9), NUMBERS, NUMBERS), min_size=25, max_size=40)
)
def test_exact_sum_matches_fraction_arithmetic(spark, rows):
    rows = rows + [(key, minus, plus) for key, plus, minus in rows[::2]]
    totals = {}
    for key, plus, minus in rows:
        totals[key] = totals.get(key, 0) + Fraction(plus) - Fraction(minus)
    assert_rows(
        net_of(spark, rows),
        [(key, float(net), (net > 0) - (net < 0)) for key, net in totals.items()],
    )
