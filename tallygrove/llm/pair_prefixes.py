"""A variant of ``prefix_filter`` that indexes token pairs, for sets whose individual tokens are too frequent.

Even a rare word occurs in a fixed fraction of all lines, so single-token candidates grow quadratically with the corpus.
Posting lists are therefore keyed by token pairs. If the prefixes of two matching sets are extended by m tokens, they
share m + 1 tokens, and with tokens partitioned into m classes, two of those fall in the same class. Indexing only the
pairs within each class therefore causes no false negatives.
See Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text", SIGMOD 2016.

Both sets must use the same m. It is derived from the larger set's size band, ``floor(log2(size))``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.functions.constants import literal_array
from tallygrove.llm.jaccard import JaccardThreshold, hamming_distance
from tallygrove.llm.linking import join_pair_attributes
from tallygrove.llm.prefix_filter import BITMAP_WORDS, bitmap_agg
from tallygrove.llm.runtime import ScratchWorkspace

_COUNTERS = 1 << 17
_STEPS_PER_DOUBLING = 4
_HASH_BITS = 24
_KEY_BITS = 48
_SIZE_BITS = 32
_BANDS = 40
# Pair generation is quadratic in the prefix length, so larger sets are indexed by single tokens.
_PAIRED_BANDS = 12
# Shuffle the posting lists in several passes, because together they are larger than the input sets.
_PASSES = 3
_SHORT_LIST_LIMIT = 16
_BLOOM_FILTER_WORDS = 1 << 18


def join_prefixes(
    sets: DataFrame, threshold: JaccardThreshold, workspace: ScratchWorkspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return candidate pairs from short posting lists, the postings of long lists, and the sets they reference.

    ``sets`` must have ``set_id`` and distinct 64-bit ``tokens``. Any two matching sets either appear as a candidate
    pair (``one`` and ``other``, in either order) or pass ``may_match`` within a long list. Long lists are left for
    the caller to expand, since it may not need all their pairs. Their rows follow the output of
    ``build_rare_token_prefixes``, plus the list's ``length``.
    """
    with ScratchWorkspace(sets.sparkSession) as temp_workspace:
        candidates = _find_candidates_in_passes(
            _build_prefixes(
                sets, _build_frequency_ranker(sets, temp_workspace), threshold
            ),
            threshold,
            temp_workspace,
        )
        matched_sets = bloom_filter_sets(
            sets,
            candidates.select(F.explode(F.array("set_id", "other")).alias("set_id")),
        )
        bitmaps = temp_workspace.materialize(_build_bitmaps(matched_sets), "bitmaps")
        short_list_pairs = candidates.filter(F.col("other").isNotNull())
        long_list_postings = candidates.filter(F.col("other").isNull())
        pairs = workspace.materialize(
            _apply_bitmap_filter(short_list_pairs, bitmaps, threshold), "pairs"
        )
        candidate_ids = long_list_postings.select("set_id").union(
            pairs.select(F.explode(F.array("one", "other")))
        )
        candidate_sets = workspace.materialize(
            bloom_filter_sets(sets, candidate_ids), "suspects"
        )
        long_lists = _with_set_metadata(long_list_postings, bitmaps).join(
            candidate_sets.drop("tokens"), "set_id"
        )
        return pairs, workspace.materialize(long_lists, "lists"), candidate_sets


def bloom_filter_sets(sets: DataFrame, set_ids: DataFrame) -> DataFrame:
    """Filter ``sets`` to the ``set_id`` values in ``set_ids``, using a Bloom filter to avoid shuffling the sets.

    The result may include false positives. The filter has a fixed size, so their rate increases as it fills up.
    """
    id_hash = F.xxhash64("set_id")
    word_index = F.shiftright(id_hash, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), id_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = set_ids.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return sets.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def _build_frequency_ranker(
    sets: DataFrame, workspace: ScratchWorkspace
) -> Callable[[Column], Column]:
    """Return a function mapping a token to a rarest-first sort key: log count in the high bits, hash in the low bits.

    All tokens are counted in a fixed number of hash buckets that fits in each task's memory. A rare token that
    collides with a frequent one just sorts later, and the join is exact for any token ordering.
    """

    def get_bucket(token: Column) -> Column:
        return token.bitwiseAND(_COUNTERS - 1)

    buckets = sets.select(F.explode("tokens").alias("token")).select(
        get_bucket(F.col("token")).alias("counter")
    )
    counts = workspace.materialize(
        buckets.groupBy("counter").count(), "counts"
    ).toArrow()
    log_counts = np.zeros(_COUNTERS, np.int64)
    log_counts[counts["counter"].to_numpy()] = _STEPS_PER_DOUBLING * np.log2(
        counts["count"].to_numpy()
    )
    log_count_lookup = literal_array(log_counts.tolist(), "bigint")

    def rank_token(token: Column) -> Column:
        frequency_bits = F.shiftleft(log_count_lookup[get_bucket(token)], _HASH_BITS)
        # A non-nullable result lets Spark sort the keys as a primitive array.
        return F.coalesce(
            frequency_bits.bitwiseOR(F.shiftrightunsigned(token, 64 - _HASH_BITS)),
            F.lit(0),
        )

    return rank_token


def _size_band(size: Column) -> Column:
    return F.length(F.bin(size)) - 1


def _num_token_classes(band: int, threshold: JaccardThreshold) -> int:
    """Return the number of token classes for a size band, or 0 if the band is indexed by single tokens.

    This is a power of two close to the number of unmatched tokens a set may have, and below its minimum overlap.
    """
    size = 1 << band
    min_overlap = -(-threshold.percent * size // 100)
    max_classes = (
        min(max(size - min_overlap, 1), min_overlap - 1) if band < _PAIRED_BANDS else 0
    )
    return (1 << max_classes.bit_length()) // 2


def _build_prefixes(
    sets: DataFrame, rank_token: Callable[[Column], Column], threshold: JaccardThreshold
) -> DataFrame:
    """Build each set's ``prefix`` for its own size ``band`` and for every higher band that could contain a match."""
    size, band = F.col("size"), F.col("band")
    sorted_sets = sets.select(
        "set_id",
        F.size("tokens").cast("bigint").alias("size"),
        F.sort_array(F.transform("tokens", rank_token)).alias("all"),
    )
    banded = sorted_sets.withColumn(
        "band",
        F.explode(
            F.sequence(_size_band(size), _size_band(threshold.largest_partner(size)))
        ),
    )
    num_classes = literal_array(
        (_num_token_classes(index, threshold) for index in range(_BANDS)), "int"
    )[band]
    band_start = F.expr("shiftleft(1L, band)")
    min_match_size = F.when(band_start > size, band_start).otherwise(
        threshold.smallest_partner(size)
    )
    prefix_length = (
        size - threshold.fewest_shared(size + min_match_size) + num_classes + 1
    ).cast("int")
    return banded.select(
        "set_id",
        size,
        band,
        num_classes.alias("classes"),
        F.slice("all", 1, prefix_length).alias("prefix"),
    )


def _find_candidates_in_passes(
    prefixes: DataFrame, threshold: JaccardThreshold, workspace: ScratchWorkspace
) -> DataFrame:
    """Run ``_match_postings`` on all passes. Caching copies each prefix whole; Parquet would encode every element."""
    prefixes = prefixes.persist(StorageLevel.DISK_ONLY)
    try:
        pass_results = [
            workspace.materialize(
                _match_postings(_build_postings(prefixes, pass_index), threshold), "met"
            )
            for pass_index in range(_PASSES)
        ]
    finally:
        prefixes.unpersist(blocking=True)
    return reduce(DataFrame.union, pass_results)


def _build_postings(prefixes: DataFrame, pass_index: int) -> DataFrame:
    """Build the postings for one pass by pairing each prefix token with every earlier token of the same class.

    Before their first shared pair, two sets share at most one token per class. These rows dominate the shuffle
    size, so ``extent`` packs the set size (high bits) and the maximum possible overlap (low bits) into one integer.
    """
    token = F.col("token")
    position = F.col("position")
    num_classes = F.col("classes")
    tokens = prefixes.select("*", F.posexplode("prefix").alias("position", "token"))
    tokens = tokens.filter(F.pmod(F.hash(token), _PASSES) == pass_index)
    # Filtering out the later tokens is cheaper than slicing the earlier ones.
    paired_tokens = F.when(num_classes == 0, F.array(token)).otherwise(F.col("prefix"))
    pairs = tokens.select("*", F.posexplode(paired_tokens).alias("at", "before"))
    pairs = pairs.filter((F.col("at") < position) | (num_classes == 0))
    max_overlap = F.col("size") - position + F.least(position, num_classes)
    return pairs.filter(
        token.bitwiseXOR(F.col("before")).bitwiseAND(num_classes - 1) == 0
    ).select(
        F.shiftrightunsigned(F.xxhash64("band", "before", token), 64 - _KEY_BITS).alias(
            "key"
        ),
        "set_id",
        F.shiftleft("size", _SIZE_BITS).bitwiseOR(max_overlap).alias("extent"),
    )


def _match_postings(postings: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Pair each posting in a short list with every ``other`` set in that list that passes the positional filter.

    The positional filter subsumes the length filter, since ``remaining`` never exceeds ``size``. A posting in a long
    list is emitted once with a null ``other``, and only if it passes against the list's most permissive bounds.
    """
    key_window = Window.partitionBy("key")
    size = F.col("size")
    is_long_list = F.col("length") > _SHORT_LIST_LIMIT
    shared_postings = postings.withColumn(
        "length", F.count("*").over(key_window)
    ).filter(F.col("length") > 1)
    max_overlap = F.col("extent").bitwiseAND((1 << _SIZE_BITS) - 1)
    shared_postings = shared_postings.withColumns(
        {"size": F.shiftright("extent", _SIZE_BITS), "remaining": max_overlap}
    )
    max_match_size = threshold.most_members(F.col("remaining")) - size
    annotated = shared_postings.select(
        "*",
        (
            (F.min(size).over(key_window) <= max_match_size)
            & (size <= F.max(max_match_size).over(key_window))
        ).alias("fits"),
        F.collect_list(
            F.when(
                ~is_long_list, F.struct("set_id", size, max_match_size.alias("reach"))
            )
        )
        .over(key_window)
        .alias("all"),
    )
    other = F.col("other")
    is_candidate_pair = (
        (other["set_id"] < F.col("set_id"))
        & (other["size"] <= max_match_size)
        & (size <= other["reach"])
    )
    candidates = (
        annotated.filter("fits")
        .withColumn("other", F.explode_outer("all"))
        .filter(is_long_list | is_candidate_pair)
    )
    return candidates.select(
        "set_id",
        other["set_id"].alias("other"),
        (size + other["size"]).alias("both_sizes"),
        *(
            F.when(is_long_list, F.col(name)).alias(name)
            for name in ("key", "length", "size", "remaining")
        ),
    )


def _build_bitmaps(sets: DataFrame) -> DataFrame:
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    return tokens.groupBy("set_id").agg(bitmap_agg("token").alias("bitmap"))


def _apply_bitmap_filter(
    candidates: DataFrame, bitmaps: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    pairs = candidates.select(
        F.col("set_id").alias("one"), "other", "both_sizes"
    ).distinct()
    distance = hamming_distance(
        F.col("one_bitmap"), F.col("other_bitmap"), BITMAP_WORDS
    )
    is_within_threshold = distance <= threshold.most_differences(F.col("both_sizes"))
    return (
        join_pair_attributes(pairs, bitmaps, "bitmap")
        .filter(is_within_threshold)
        .select("one", "other")
    )


def _with_set_metadata(postings: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``traits`` and ``centrality``, which is high for sets in many long lists (e.g. a near-duplicate source)."""
    centrality = F.sum(F.log2("length")).over(Window.partitionBy("set_id")) / F.col(
        "size"
    )
    filter_stats = F.struct("size", "remaining", F.lit(0).alias("private"), "bitmap")
    joined = postings.join(bitmaps, "set_id")
    return joined.select(
        "set_id",
        "key",
        "length",
        centrality.alias("centrality"),
        filter_stats.alias("traits"),
    )
