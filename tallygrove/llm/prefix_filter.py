"""Prefix, positional and length filters for an exact set-similarity join, using only built-in Spark functions.

Under a global token ordering, any two matching sets share a token in their prefixes. Sorting the rarest tokens
first reduces false-positive candidates. See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", WWW 2008.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.jaccard import JaccardThreshold, hamming_distance
from tallygrove.llm.runtime import ScratchWorkspace

BITMAP_WORDS = 4

_TOKEN_BITS = 54
_STEPS_PER_DOUBLING = 8


def find_shared_tokens(tokens: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Return the rows of ``tokens`` whose ``token`` occurs more than once, along with its ``count``.

    The counts use map-side partial aggregation and are materialized so that Spark can split skewed join partitions.
    """
    counts = workspace.materialize(
        tokens.groupBy("token").count().filter(F.col("count") > 1), "counts"
    )
    return tokens.join(counts.hint("shuffle_hash"), "token")


def build_rare_token_prefixes(
    sets: DataFrame, threshold: JaccardThreshold, workspace: ScratchWorkspace
) -> DataFrame:
    """Return one row per prefix token of each set, given ``set_id`` and its distinct 64-bit ``tokens``.

    Each token is identified by a ``key`` with its log count in the high bits and its hash in the low bits, so a
    numeric sort orders a set rarest first. Tokens unique to one set sort first and cannot match, so they occupy
    prefix positions but produce no rows. ``traits`` holds the statistics used by ``may_match``. ``centrality`` is
    high for a set whose tokens are widely shared, such as the source of many near-duplicates. The other columns of
    ``sets`` are passed through.
    """
    frequency_bits = F.shiftleft(
        F.floor(_STEPS_PER_DOUBLING * F.log2("count")), _TOKEN_BITS
    )
    key = frequency_bits.bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("token"), 64 - _TOKEN_BITS)
    ).alias("key")
    shared_tokens = find_shared_tokens(
        sets.select("set_id", F.explode("tokens").alias("token")), workspace
    ).select("set_id", key)
    # A task rarely holds two tokens of the same set, so partial aggregation before the shuffle would not help.
    sorted_sets = (
        shared_tokens.repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list("key")).alias("keys"),
            F.sum(F.shiftright("key", _TOKEN_BITS)).alias("commonness"),
            bitmap_agg("key").alias("bitmap"),
        )
    )
    size = F.col("size")
    num_shared = F.size("keys").cast("bigint")
    prefix_length = F.greatest(
        num_shared - threshold.smallest_partner(size) + 1, F.lit(0)
    ).cast("int")
    sets_with_size = sets.withColumn("size", F.size("tokens").cast("bigint")).drop(
        "tokens"
    )
    prefixes = sets_with_size.join(sorted_sets, "set_id").select(
        "*", F.posexplode(F.slice("keys", 1, prefix_length))
    )
    filter_stats = F.struct(
        "size",
        (num_shared - F.col("pos")).alias("remaining"),
        (size - num_shared).alias("private"),
        "bitmap",
    )
    derived_columns = {
        "key": F.col("col"),
        "centrality": F.col("commonness") / size,
        "traits": filter_stats,
    }
    return prefixes.withColumns(derived_columns).select(
        *sets.drop("tokens").columns, *derived_columns
    )


def bitmap_agg(hash_col: str) -> Column:
    """Aggregate ``hash_col`` into an XOR bitmap in which each value flips one bit."""
    word_index = f"({hash_col} >>> 6) % {BITMAP_WORDS}"
    bit_mask = f"1L << int({hash_col} & 63)"
    return F.array(
        *(
            F.expr(f"bit_xor(if({word_index} = {index}, {bit_mask}, 0))")
            for index in range(BITMAP_WORDS)
        )
    )


def symmetric_difference_lower_bound(one: Column, other: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two sets, given their ``traits`` structs."""
    return (
        one["private"]
        + other["private"]
        + hamming_distance(one["bitmap"], other["bitmap"], BITMAP_WORDS)
    )


def may_match(one: Column, other: Column, threshold: JaccardThreshold) -> Column:
    """Check whether two sets with these ``traits`` can match, assuming the current token is the first they share."""
    total_size = one["size"] + other["size"]
    passes_length_filter = threshold.is_reached(
        F.least(one["size"], other["size"]), total_size
    )
    passes_positional_filter = threshold.is_reached(
        F.least(one["remaining"], other["remaining"]), total_size
    )
    return (
        passes_length_filter
        & passes_positional_filter
        & (
            symmetric_difference_lower_bound(one, other)
            <= threshold.most_differences(total_size)
        )
    )
