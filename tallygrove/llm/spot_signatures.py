"""Document fingerprinting with spot signatures.

A signature is a stopword (the anchor) plus the chain of content words that follows it. Stopwords indicate prose, so
short navigation menus produce few signatures and a page is identified by its main content. See Theobald, Siddharth and
Paepcke, "SpotSigs: robust and efficient near duplicate detection in large web collections", SIGIR 2008.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.llm.arrays import (
    hash_words,
    mix64,
    sorted_unique_per_segment,
    iter_text_chunks,
)
from tallygrove.llm.columns import sanitize_text
from tallygrove.llm.jaccard import JaccardThreshold
from tallygrove.llm.linking import (
    cluster_matching_sets,
    join_pair_attributes,
    with_representatives,
)
from tallygrove.llm.prefix_filter import may_match, build_rare_token_prefixes
from tallygrove.llm.runtime import Batches, ScratchWorkspace, map_batches, ship_library

# Articles and the most frequent verbs, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = tuple(
    """a an the is are was were be has have and or that this it of to in on at by for from with as
    der die das den dem des ein eine ist sind war hat und nicht sich von zu mit im auf für
    le la les un une du de est sont et que qui en dans pour sur avec par au
    el los las una del al es son y con por para se""".split()
)

_SEPARATORS = (string.whitespace + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_HEX_DIGITS = 12


@dataclass(frozen=True)
class SpotSignatureSettings:
    """Signature settings: after each of the ``anchors``, take every ``spacing``-th content word, up to ``chain`` words.

    Case and ASCII punctuation are ignored. If a span without anchors has at least ``long_stretch`` words, or half of
    the text's content words, every word in it is treated as an anchor. This covers lists and unknown languages, so
    only a text with no words has no signature.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain: int = 3
    spacing: int = 1
    long_stretch: int = 20

    def of(self, column: pa.Array) -> pa.ListArray:
        """Return the distinct signatures of each text as 48-bit hashes in ascending order."""
        word_hashes, text_offsets = hash_words(pc.utf8_lower(column), _SEPARATORS)
        anchor_hashes, _ = hash_words(
            pc.utf8_lower(pa.array(self.anchors, pa.string())), _SEPARATORS
        )
        is_anchor = pc.is_in(word_hashes, pa.array(anchor_hashes)).to_numpy(
            zero_copy_only=False
        )
        content_offsets = np.concatenate([[0], np.cumsum(~is_anchor)])
        is_spot = is_anchor.copy()
        is_spot[~is_anchor] = self._in_long_stretch(
            content_offsets[:-1][is_anchor], content_offsets[text_offsets]
        )
        spot_indices = np.flatnonzero(is_spot)
        spot_offsets = np.searchsorted(spot_indices, text_offsets)

        content_hashes = np.append(word_hashes[~is_anchor], np.uint64(0))
        chain_starts = content_offsets[spot_indices + 1]
        text_ends = np.repeat(content_offsets[text_offsets[1:]], np.diff(spot_offsets))
        hashes = word_hashes[spot_indices]
        for step in range(1, self.chain + 1):
            positions = chain_starts + step * self.spacing - 1
            hashes = (
                mix64(hashes)
                + content_hashes[np.where(positions < text_ends, positions, -1)]
            )
        values, offsets = sorted_unique_per_segment(
            mix64(hashes) >> np.uint64(64 - 4 * _HEX_DIGITS), spot_offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))

    def _in_long_stretch(
        self, anchor_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of content words in long spans without anchors. Offsets are measured in content words."""
        span_offsets = np.sort(np.concatenate([anchor_offsets, text_offsets]))
        span_lengths, text_lengths = (
            np.repeat(np.diff(offsets), np.diff(offsets))
            for offsets in (span_offsets, text_offsets)
        )
        return (span_lengths >= self.long_stretch) | (2 * span_lengths >= text_lengths)


def fit_anchor_words(
    docs: DataFrame,
    spots: SpotSignatureSettings = SpotSignatureSettings(),
    words_per_language: int = 16,
    min_documents: int = 10,
) -> SpotSignatureSettings:
    """Return a copy of ``spots`` with the most frequent words of each ``lang`` in ``docs`` added to its anchors.

    A word is counted only in documents that repeat it, which is typical of prose but not of menus, and it must be
    repeated in at least ``min_documents`` documents. All documents are scanned. A null ``lang`` is treated as a
    language, and if the column is missing all documents share one. Fingerprints are comparable only if they were
    computed with the same fitted settings.
    """

    def count_repeated_words(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            term_freq, doc_freq = Counter(), Counter()
            texts = pc.utf8_lower(chunk["text"]).cast(pa.large_binary()).to_pylist()
            for lang, text in zip(chunk["lang"].to_pylist(), texts, strict=True):
                counts = Counter(text.translate(_TO_SPACES).split())
                repeated = {
                    (lang, word): count for word, count in counts.items() if count > 1
                }
                term_freq.update(repeated)
                doc_freq.update(repeated.keys())
            if term_freq:
                rows = [
                    (lang, word.decode(), count, doc_freq[lang, word])
                    for (lang, word), count in term_freq.items()
                ]
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows, strict=True))),
                    ["lang", "word", "uses", "users"],
                )

    lang = (
        sanitize_text("lang")
        if "lang" in map(str.lower, docs.columns)
        else F.lit("").alias("lang")
    )
    schema = "lang string, word string, uses bigint, users bigint"
    counts = map_batches(
        docs.select(lang, sanitize_text()), count_repeated_words, schema
    ).groupBy("lang", "word")
    counts = counts.agg(F.sum("uses").alias("uses"), F.sum("users").alias("users"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    ranked = counts.filter(F.col("users") >= min_documents).withColumn("place", rank)
    top_words = (
        ranked.filter(F.col("place") <= words_per_language)
        .select("word")
        .distinct()
        .collect()
    )
    return replace(
        spots, anchors=tuple(sorted({*spots.anchors, *(row.word for row in top_words)}))
    )


def with_signatures(
    df: DataFrame,
    spots: SpotSignatureSettings = SpotSignatureSettings(),
    **text_columns: str,
) -> DataFrame:
    """Add a signature column for each ``output_column=text_column`` keyword. Null text is treated as empty."""
    ship_library(df.sparkSession)

    @F.arrow_udf("array<bigint>")
    def compute_signatures(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                spots.of(chunk["text"])
                for chunk in iter_text_chunks([pa.record_batch({"text": column})])
            ]
        )

    return df.withColumns(
        {
            name: compute_signatures(sanitize_text(text_col))
            for name, text_col in text_columns.items()
        }
    )


def fingerprint(signatures: Column) -> Column:
    """Concatenate the signatures into one string of twelve hex digits per signature."""
    return F.array_join(
        F.transform(
            signatures, lambda signature: F.lpad(F.hex(signature), _HEX_DIGITS, "0")
        ),
        "",
    )


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If their sizes alone put it below ``min_similarity``, the comparison is skipped and the result is 0.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    jaccard = (min_size + max_size) / F.size(F.array_union(left, right)) - 1
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size < min_similarity * max_size, 0.0)
        .otherwise(jaccard)
    )


def length_partition(
    length: Column, threshold: JaccardThreshold = JaccardThreshold()
) -> Column:
    """Return the partition for a set of size ``length``.

    Partitions grow geometrically by the threshold ratio, so a set's matches are in the same or an adjacent partition.
    """
    return F.floor(F.log1p(length) / log(100 / min(threshold.percent, 99)))


def compare_versions(
    df: DataFrame,
    versions: Sequence[str],
    spots: SpotSignatureSettings = SpotSignatureSettings(),
) -> DataFrame:
    """Fingerprint ``text`` and each ``<version>_text``, adding their similarity as ``near_<version>``.

    Also adds ``n_signatures`` and ``length_partition``. Texts are not truncated, and null is treated as empty.
    Returns one row per input row; existing columns with the same names as the new ones are overwritten.
    """
    version_columns = {
        f"{version}_signatures": f"{version}_text" for version in versions
    }
    base_signatures = F.col("signatures")
    new_columns = {
        "fingerprint": fingerprint(base_signatures),
        "n_signatures": F.size(base_signatures),
    }
    for version, name in zip(versions, version_columns, strict=True):
        new_columns[f"{version}_fingerprint"] = fingerprint(F.col(name))
        new_columns[f"near_{version}"] = jaccard_similarity(
            base_signatures, F.col(name)
        )
    compared = with_signatures(
        df, spots, signatures="text", **version_columns
    ).withColumns(new_columns)
    return compared.withColumn(
        "length_partition", length_partition(F.col("n_signatures"))
    )


def match_documents(
    docs: DataFrame,
    threshold: JaccardThreshold = JaccardThreshold(),
    spots: SpotSignatureSettings = SpotSignatureSettings(),
) -> DataFrame:
    """Cluster documents by fingerprint and return ``doc_id`` and ``class_id``, the smallest id in the cluster.

    Each length partition has its own inverted index. A set probes with only its rarest signatures, and only in
    partitions that can contain a match; there are no false negatives. A text that is null or has no words forms a
    singleton cluster. Duplicate rows are preserved, ``class_id`` is null only if the cluster has no non-null id, and
    other columns are ignored.
    """
    doc_signatures = with_signatures(
        docs.select("doc_id", "text"), spots, tokens="text"
    )
    doc_signatures = doc_signatures.select(
        "doc_id",
        "tokens",
        F.unhex(F.md5(F.col("tokens").cast("string"))).alias("digest"),
    )
    with ScratchWorkspace(docs.sparkSession) as workspace:
        doc_signatures = workspace.materialize(doc_signatures, "signatures")
        by_digest = doc_signatures.filter(F.size("tokens") > 0).groupBy("digest")
        sets = by_digest.agg(
            F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens")
        )
        sets = workspace.materialize(
            sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
        )
        prefixes = workspace.materialize(
            build_rare_token_prefixes(sets, threshold, workspace), "prefixes"
        )

        size = F.col("traits.size")
        lengths = (
            threshold.smallest_partner(size),
            size,
            threshold.largest_partner(size),
        )
        min_partition, own_partition, max_partition = (
            length_partition(length, threshold) for length in lengths
        )
        probes, postings = (
            prefixes.withColumn("partition", partition).withColumn(
                "key", F.xxhash64("key", "partition")
            )
            for partition in (
                F.explode(F.sequence(min_partition, max_partition)),
                own_partition,
            )
        )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            is_match = threshold.is_reached_by(
                F.col("one_tokens"), F.col("other_tokens")
            )
            return (
                join_pair_attributes(pairs, sets, "tokens")
                .filter(is_match)
                .select("one", "other")
            )

        components = cluster_matching_sets(
            probes,
            postings,
            partial(may_match, threshold=threshold),
            verify_pairs,
            workspace,
        )
        joined = doc_signatures.join(
            with_representatives(sets.drop("tokens"), components, workspace),
            "digest",
            "left",
        )
        classes = joined.select(
            "doc_id", F.coalesce("component_id", "doc_id").alias("class_id")
        )
        return ScratchWorkspace(docs.sparkSession).materialize(classes, "classes")
