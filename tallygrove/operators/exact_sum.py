"""Exact sums of numeric strings of arbitrary magnitude and precision.

Doubles would report 0.1 + 0.2 - 0.3 as positive, with an error that depends on row order, and Spark decimals
are limited to 38 digits. Only fixed-point amounts with up to 16 integer digits and 8 decimal places are therefore
summed as decimals. Any other number is split into terms, each a coefficient of at most 18 digits times a power of
ten. Terms with the same exponent are summed by a regular aggregation, and the few partial sums per key are then
combined in descending exponent order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.parsing import matches

_TERM_DIGITS = 18
_FIXED_POINT_PATTERN = r"[+-]?[0-9]{1,16}(?:\.[0-9]{0,8})?"
_MAX_EXPONENT = 1e15
_WIDE_DECIMAL = "decimal(38,0)"


def preaggregate_amounts(
    df: DataFrame, keys: Sequence[str], plus: str, minus: str
) -> DataFrame:
    """Pre-aggregate ``df`` by ``keys`` for ``compute_exact_net``, summing fixed-point amounts and counting others.

    The columns ``plus`` and ``minus`` must hold valid numeric strings without surrounding spaces, ``NaN`` or null.
    ``copies`` is the number of input rows aggregated into each output row.
    """
    is_fixed_point = matches(F.col(plus), _FIXED_POINT_PATTERN) & matches(
        F.col(minus), _FIXED_POINT_PATTERN
    )
    difference = F.col(plus).try_cast("decimal(24,8)") - F.col(minus).try_cast(
        "decimal(24,8)"
    )
    needs_fallback = F.col("everyday").isNull()
    return (
        df.withColumn("everyday", F.when(is_fixed_point, difference))
        .groupBy(
            *keys,
            F.when(needs_fallback, F.col(plus)).alias("plus"),
            F.when(needs_fallback, F.col(minus)).alias("minus"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.sum(F.col("everyday").cast("decimal(28,8)")).alias("everyday"),
        )
    )


def compute_exact_net(preaggregated_df: DataFrame, key: str) -> DataFrame:
    """Compute ``sum(plus) - sum(minus)`` per ``key`` from the output of ``preaggregate_amounts``.

    The result has ``net``, the sum as a double, and ``sign``, which is exact even where a double underflows.
    Both are null for a key with any ``NaN``.
    """
    decimal_sum = F.col("everyday")
    decimal_sums_df = (
        preaggregated_df.filter(decimal_sum.isNotNull())
        .groupBy(key)
        .agg(F.sum(decimal_sum).alias("everyday"))
    )
    fallback_df = preaggregated_df.filter(decimal_sum.isNull()).selectExpr(
        key, "stack(2, copies, plus, -copies, minus) AS (times, text)"
    )
    terms_df = fallback_df.select(
        key, "times", F.inline(_parse_terms(F.col("text")))
    ).select(
        key,
        "power",
        (F.col("times") * F.col("digits").cast("decimal(18,0)")).alias("digits"),
    )
    partial_sums_df = terms_df.groupBy(key, "power").agg(
        F.sum("digits").alias("digits")
    )
    terms_by_key_df = partial_sums_df.groupBy(key).agg(
        F.collect_list(F.struct("power", "digits")).alias("terms"),
        F.bool_and(F.col("power").isNotNull()).alias("defined"),
    )
    all_terms = F.sort_array(
        F.concat(
            "terms", _parse_terms(F.coalesce(decimal_sum.cast("string"), F.lit("0")))
        ),
        asc=False,
    )
    combined_df = decimal_sums_df.join(terms_by_key_df, key, "full").withColumn(
        "total", F.when(F.col("defined"), _sum_terms(all_terms))
    )
    decimal_only_net = F.when(F.col("terms").isNull(), decimal_sum.cast("double"))
    return combined_df.select(
        key,
        F.coalesce(
            decimal_only_net,
            F.concat_ws("E", "total.digits", "total.power").try_cast("double"),
        ).alias("net"),
        F.coalesce(F.signum(decimal_only_net), F.signum("total.digits"))
        .cast("int")
        .alias("sign"),
    )


def _make_term(power: Column, digits: Column, digits_type: str = "bigint") -> Column:
    return F.struct(
        power.cast("bigint").alias("power"), digits.cast(digits_type).alias("digits")
    )


def _parse_terms(text: Column) -> Column:
    integer_part = F.regexp_extract(text, r"\A[+-]?([0-9]*)", 1)
    digits = F.concat(integer_part, F.regexp_extract(text, r"\.([0-9]*)", 1))
    raw_exponent = F.coalesce(
        F.regexp_extract(text, r"[eE](.+)", 1).try_cast("double"), F.lit(0.0)
    )
    exponent = F.greatest(
        F.least(raw_exponent, F.lit(_MAX_EXPONENT)), F.lit(-_MAX_EXPONENT)
    )
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    chunks = F.regexp_extract_all(digits, F.lit(f"[0-9]{{1,{_TERM_DIGITS}}}"), 0)

    def chunk_to_term(chunk: Column, index: Column) -> Column:
        power = (
            exponent + F.length(integer_part) - index * _TERM_DIGITS - F.length(chunk)
        )
        return _make_term(power, sign * chunk.cast("bigint"))

    return F.when(
        text == "NaN", F.array(_make_term(F.lit(None), F.lit(None)))
    ).otherwise(F.transform(chunks, chunk_to_term))


def _sum_terms(terms: Column) -> Column:
    """Sum terms sorted by descending exponent, ignoring any that are 37 orders of magnitude below the total."""

    def add_term(acc: Column, term: Column) -> Column:
        rescaled = F.concat_ws(
            "E", acc["digits"], acc["power"] - term["power"]
        ).try_cast("decimal(37,0)")
        rescaled = F.when(acc["digits"] == 0, 0).otherwise(rescaled)
        return F.when(rescaled.isNull(), acc).otherwise(
            _make_term(term["power"], rescaled + term["digits"], _WIDE_DECIMAL)
        )

    return F.aggregate(terms, _make_term(F.lit(0), F.lit(0), _WIDE_DECIMAL), add_term)
