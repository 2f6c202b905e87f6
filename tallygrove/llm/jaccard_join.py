"""Exact partition-based Jaccard similarity join of documents on word shingles.

Sets are grouped into size bands, and each band hashes all shingles into its own number of segments. Suppose two sets
differ in at most H shingles and a budget of H + 1 probes is allocated across the segments, at most two each. By the
pigeonhole principle, some segment has fewer differences than probes. With one probe, the two subsets in that segment
are equal; with two, they may also differ by one shingle. Subsets and their one-deletion neighbourhoods are therefore
indexed, and each set allocates its probes to the shortest posting lists, which avoids boilerplate. See Deng, Li, Wen
and Feng, "An efficient partition based method for exact set similarity joins", VLDB 2015.

Identical texts are deduplicated first, and a set is not indexed if its unshared shingles alone rule out any match.
Candidates are verified on the actual shingles rather than their hashes.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.arrays import (
    counts_to_offsets,
    mix64,
    concat_ranges,
    iter_text_chunks,
)
from tallygrove.llm.columns import (
    has_word,
    select_id_and_text,
    sanitize_text,
    integer_divide,
)
from tallygrove.llm.jaccard import JaccardThreshold, hamming_distance
from tallygrove.llm.linking import (
    cluster_matching_sets,
    join_pair_attributes,
    with_representatives,
)
from tallygrove.llm.runtime import Batches, ScratchWorkspace, map_batches
from tallygrove.llm.shingles import count_unshared_shingles, shingle_hashes, shingle_set

_BITMAP_WORDS = 8


def similarity_components(
    docs: DataFrame, threshold: JaccardThreshold = JaccardThreshold(), width: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null.
    Documents are shingled as in ``shingles.shingle_set``, without truncation. A text that is null or has no words
    has an empty set and forms a singleton component. Duplicate rows match each other and are preserved in the
    output. Rows that share only an id are separate documents. Other columns are ignored.
    """
    joined = docs.select("doc_id", _digest()).join(
        _distinct_text_components(docs, threshold, width), "digest", "left"
    )
    return joined.select(
        "doc_id",
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: JaccardThreshold = JaccardThreshold(), width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_components`` cluster, preserving all columns.

    If several rows share that id, only one is kept. Rows with no words are always kept.
    """
    representatives = _distinct_text_components(docs, threshold, width).filter("leads")
    first_row = F.min_by(
        "row", F.struct(F.col("row.doc_id").isNull(), "row.doc_id")
    ).alias("row")
    first_rows = (
        docs.select(F.struct("*").alias("row"), _digest())
        .groupBy("digest")
        .agg(first_row)
    )
    return (
        first_rows.join(representatives, "digest", "left_semi")
        .select("row.*")
        .union(docs.filter(~has_word(sanitize_text())))
    )


def _digest() -> Column:
    return F.unhex(F.md5(sanitize_text())).alias("digest")


def _distinct_text_components(
    docs: DataFrame, threshold: JaccardThreshold, width: int
) -> DataFrame:
    """Return ``digest``, ``size``, ``component_id`` and ``leads`` for each distinct non-blank text."""

    def may_match(left: Column, right: Column) -> Column:
        max_diff = threshold.most_differences(left["size"] + right["size"])
        shared_size_diff = F.abs(
            (left["size"] - left["private"]) - (right["size"] - right["private"])
        )
        passes_size_filter = (
            left["private"] + right["private"] + shared_size_diff <= max_diff
        )
        return passes_size_filter & (
            hamming_distance(left["bitmap"], right["bitmap"], _BITMAP_WORDS) <= max_diff
        )

    spark = docs.sparkSession
    with ScratchWorkspace(spark) as workspace:
        with ScratchWorkspace(spark) as staging:
            texts = staging.materialize(_distinct_texts(docs, width), "texts")
            sets = workspace.materialize(texts.drop("text"), "sets")
            unshared_counts = staging.materialize(
                count_unshared_shingles(texts, width), "private"
            )
            candidate_sets = workspace.materialize(
                _filter_candidate_sets(texts, unshared_counts, threshold, width),
                "suspects",
            )
        index_keys = workspace.materialize(
            _build_index_keys(candidate_sets, threshold, width, workspace), "lookups"
        )
        probes, postings = (
            index_keys.select(
                F.explode(keys_col).alias("key"), "set_id", "traits", "centrality"
            )
            for keys_col in ("probed", "posted")
        )
        verify = partial(
            _verify, texts=candidate_sets, threshold=threshold, width=width
        )
        components = cluster_matching_sets(
            probes, postings, may_match, verify, workspace
        )
        return ScratchWorkspace(spark).materialize(
            with_representatives(sets, components, workspace), "components"
        )


def _distinct_texts(docs: DataFrame, width: int) -> DataFrame:
    def add_shingle_counts(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            yield chunk.append_column(
                "size", pa.array(np.diff(shingle_hashes(chunk["text"], width)[1]))
            )

    by_digest = (
        select_id_and_text(docs).filter(has_word(F.col("text"))).groupBy(_digest())
    )
    distinct = by_digest.agg(
        F.min("doc_id").alias("first_id"), F.first("text").alias("text")
    )
    with_sizes = map_batches(
        distinct,
        add_shingle_counts,
        "digest binary, first_id long, text string, size long",
    )
    return with_sizes.withColumn("set_id", F.monotonically_increasing_id())


def _filter_candidate_sets(
    texts: DataFrame, private: DataFrame, threshold: JaccardThreshold, width: int
) -> DataFrame:
    """Return ``text`` and ``traits`` for sets that share enough shingles with the rest of the corpus to allow a match."""

    def add_bitmaps(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            hashes, offsets = shingle_hashes(chunk["text"], width)
            bitmaps = np.zeros((len(chunk), _BITMAP_WORDS), np.uint64)
            rows = np.repeat(np.arange(len(chunk)), np.diff(offsets))
            np.bitwise_xor.at(
                bitmaps,
                (rows, (hashes >> 6) % _BITMAP_WORDS),
                np.uint64(1) << (hashes & 63),
            )
            yield chunk.append_column("bitmap", pa.array(list(bitmaps.view(np.int64))))

    with_counts = (
        texts.select("set_id", "text", "size")
        .join(private, "set_id", "left")
        .fillna({"private": 0})
    )
    candidate_sets = with_counts.filter(
        F.col("size") - F.col("private") >= threshold.smallest_partner(F.col("size"))
    )
    with_bitmaps = map_batches(
        candidate_sets,
        add_bitmaps,
        "set_id long, text string, size long, private long, bitmap array<long>",
    )
    return with_bitmaps.select(
        "set_id", "text", F.struct("size", "private", "bitmap").alias("traits")
    )


def _size_band(size: Column) -> Column:
    """Return the size band, defined as the bit length of ``size``."""
    return F.length(F.bin(size))


def _signatures(
    candidate_sets: DataFrame, threshold: JaccardThreshold, width: int
) -> DataFrame:
    """Return the ``signature`` of each segment's subset and its neighbours, for every band where a set may match.

    A signature is a sum of hashes, so a one-deletion neighbour's signature is that of the ``whole`` subset minus one
    hash. A set is ``indexed`` only in its own band. ``spare`` is the total number of probes it may skip, out of two
    per segment.
    """

    def compute_signatures(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            hashes, offsets = shingle_hashes(chunk["text"], width)
            counts = chunk["segments"].to_numpy()
            sizes = np.diff(offsets)
            segments, rows = concat_ranges(np.zeros_like(counts), counts), np.repeat(
                np.arange(len(chunk)), counts
            )
            subset_indices = np.repeat(counts_to_offsets(counts)[:-1], sizes) + (
                hashes >> 9
            ).view(np.int64) % np.repeat(counts, sizes)
            subset_hashes = mix64(
                (segments << 6 | chunk["band"].to_numpy()[rows]).view(np.uint64)
            )
            np.add.at(subset_hashes, subset_indices, hashes)
            take_indices = np.concatenate(
                [np.arange(len(subset_hashes)), subset_indices]
            )
            yield pa.record_batch(
                {
                    "signature": np.concatenate(
                        [subset_hashes, subset_hashes[subset_indices] - hashes]
                    ).view(np.int64),
                    "whole": np.arange(len(take_indices)) < len(subset_hashes),
                    "segment": segments[take_indices].astype(np.int32),
                    **{
                        name: chunk[name].take(rows[take_indices])
                        for name in ("set_id", "band", "indexed", "spare")
                    },
                }
            )

    size = F.col("traits.size")
    max_match_size = F.greatest(
        threshold.largest_partner(size, F.col("traits.private")), size
    )
    banded = candidate_sets.withColumn(
        "band",
        F.explode(
            F.sequence(
                _size_band(threshold.smallest_partner(size)), _size_band(max_match_size)
            )
        ),
    )
    band_max_size = F.pow(2, "band").cast("bigint") - 1
    # One more than the maximum symmetric difference between the band's largest set and any match.
    n_segments = (
        integer_divide((100 - threshold.percent) * band_max_size, threshold.percent) + 1
    )
    probe_budget = (
        threshold.most_differences(size + F.least(max_match_size, band_max_size)) + 1
    )
    probe_plans = banded.withColumns(
        {
            "segments": n_segments,
            "indexed": F.col("band") == _size_band(size),
            "spare": (2 * n_segments - probe_budget).cast("int"),
        }
    )
    schema = "signature long, whole boolean, segment int, set_id long, band int, indexed boolean, spare int"
    return map_batches(probe_plans.drop("traits"), compute_signatures, schema)


def _build_index_keys(
    candidate_sets: DataFrame,
    threshold: JaccardThreshold,
    width: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return the keys that each set looks up (``probed``) and is indexed under (``posted``).

    Posting lists that would only pair a set with itself are omitted.
    """
    signatures = _signatures(candidate_sets, threshold, width)
    is_whole = F.col("whole")
    is_indexed = F.col("indexed")
    posting_counts = signatures.groupBy("signature").agg(
        F.count_if(is_indexed & is_whole).alias("subsets"),
        F.count_if(is_indexed & ~is_whole).alias("neighbours"),
        (F.bool_or(is_whole) & F.bool_or(is_indexed) & (F.count("*") > 1)).alias(
            "is_met"
        ),
    )
    posting_counts = workspace.materialize(
        posting_counts.filter("is_met").drop("is_met"), "lists"
    )
    by_set = signatures.join(posting_counts.hint("shuffle_hash"), "signature").groupBy(
        "set_id"
    )
    index_keys = by_set.applyInArrow(
        _choose_posting_lists,
        "set_id long, probed array<long>, posted array<long>, centrality double",
    )
    return index_keys.join(candidate_sets.select("set_id", "traits"), "set_id")


def _choose_posting_lists(met: pa.Table) -> pa.Table:
    """Allocate one set's probe budget, using the length of the scanned posting lists as each probe's cost.

    A segment's first probe looks up its subset among the indexed subsets. The second also looks up the subset among
    indexed neighbours, and its neighbours among indexed subsets. Neighbour posting lists are keyed by the bitwise
    complement of the signature.
    """
    signature, is_whole, is_indexed, segment, band, spare, n_subsets, n_neighbours = (
        met[name].to_numpy()
        for name in (
            "signature",
            "whole",
            "indexed",
            "segment",
            "band",
            "spare",
            "subsets",
            "neighbours",
        )
    )
    first_cost = np.where(is_whole, n_subsets - is_indexed, 0)
    second_cost = np.where(is_whole, n_neighbours, n_subsets)
    probe_counts = np.zeros(len(met), np.int64)
    for rows in (np.flatnonzero(band == band_id) for band_id in np.unique(band)):
        costs = (
            np.bincount(segment[rows], cost[rows]) for cost in (first_cost, second_cost)
        )
        probe_counts[rows] = allocate_probe_budget(*costs, spare[rows[0]])[
            segment[rows]
        ]
    first_keys = signature[(probe_counts > 0) & (first_cost > 0)]
    second_keys = np.where(is_whole, ~signature, signature)[
        (probe_counts > 1) & (second_cost > 0)
    ]
    return pa.table(
        {
            "set_id": met["set_id"][:1],
            "probed": [np.concatenate([first_keys, second_keys])],
            "posted": [np.where(is_whole, signature, ~signature)[is_indexed]],
            "centrality": [np.sum(np.log1p(first_cost) / 2.0**band, where=is_indexed)],
        }
    )


def allocate_probe_budget(
    first_costs: np.ndarray, second_costs: np.ndarray, spare: int
) -> np.ndarray:
    """Return the number of probes (0 to 2) per segment after dropping the ``spare`` most expensive ones.

    Segments beyond the cost arrays have zero cost. A second probe requires the first, so when it is the cheaper of
    the two, both are assigned their mean cost.
    """
    mean_costs = (first_costs + second_costs) / 2
    probe_costs = np.column_stack(
        [np.minimum(first_costs, mean_costs), np.maximum(second_costs, mean_costs)]
    ).ravel()
    selected = np.argsort(probe_costs, kind="stable")[
        : max(len(probe_costs) - spare, 0)
    ]
    return np.bincount(selected // 2, minlength=len(mean_costs))


def _verify(
    pairs: DataFrame, texts: DataFrame, threshold: JaccardThreshold, width: int
) -> DataFrame:
    def filter_matches(batches: Batches) -> Batches:
        # Pairs arrive ordered by their second set, so the cache avoids re-shingling a set that is in many pairs.
        get_shingles = lru_cache(maxsize=2)(partial(shingle_set, width=width))
        for batch in batches:
            text_columns = (
                batch[name].cast(pa.large_binary())
                for name in ("one_text", "other_text")
            )
            set_pairs = (
                (get_shingles(left.as_py()), get_shingles(right.as_py()))
                for left, right in zip(*text_columns, strict=True)
            )
            matches = [
                threshold.is_reached(len(left & right), len(left) + len(right))
                for left, right in set_pairs
            ]
            yield batch.select(["one", "other"]).filter(pa.array(matches, pa.bool_()))

    return map_batches(
        join_pair_attributes(pairs, texts, "text"),
        filter_matches,
        "one long, other long",
    )
