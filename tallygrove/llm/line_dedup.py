"""Remove near-duplicates of earlier lines with an exact set-similarity join, using only built-in Spark functions.

Lines are tokenized into words, ignoring case and whitespace, so changing one word changes only one token.
Tokens and lines are identified by 64-bit hashes.

1. Lines with identical token sequences are deduplicated, with map-side aggregation. Only the first is kept.
2. Tokens are sorted by ascending frequency, and each line is indexed by token pairs from its prefix.
3. Most lines share no posting list with another line. The rest are joined using positional and length filters.
4. Each candidate's Jaccard similarity is verified. One earlier match is enough to remove a line, so each line is
   first compared with the best earlier candidate in its long posting lists, then with progressively larger batches
   until a match is found or the lists are exhausted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.llm.columns import (
    has_word,
    join_runs,
    small_words,
    text_or_empty,
    unpack_with_text,
    distinct_word_hashes,
)
from tallygrove.llm.jaccard import JaccardThreshold
from tallygrove.llm.linking import candidate_pairs, join_pair_attributes
from tallygrove.llm.pair_prefixes import join_prefixes, bloom_filter_sets
from tallygrove.llm.prefix_filter import symmetric_difference_lower_bound, may_match
from tallygrove.llm.runtime import ScratchWorkspace
from tallygrove.operators.projection import with_projection_barrier

_LINES_PER_BUCKET = 1024
_ROUND_GROWTH_FACTOR = 8


def deduplicate_lines(
    docs: DataFrame,
    threshold: JaccardThreshold = JaccardThreshold(),
    token_words: int = 1,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row.

    Text is split on line feeds. A line is removed if it matches any earlier line, even one that is itself removed.
    Documents are ordered by ascending ``doc_id`` (nulls first), then by text hash. Rows with the same id and text
    count as one document and get the same result. Lines with no words are always kept, a null text stays null and
    has zero lines, and line length is unlimited. Other columns are ignored. Lines are compared as sets of word
    n-grams with n = ``token_words``; a line with fewer words is a single token.
    """
    return _with_deduplicated_text(docs, threshold, token_words).select(
        "doc.doc_id",
        "text",
        "n_lines",
        (F.col("n_lines") - F.col("n_left")).alias("n_removed"),
    )


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: JaccardThreshold = JaccardThreshold(),
    token_words: int = 1,
) -> DataFrame:
    """Apply ``deduplicate_lines`` while preserving all columns. Rows that lose all their words are dropped."""
    deduplicated = _with_deduplicated_text(docs, threshold, token_words)
    return unpack_with_text(
        deduplicated.filter(
            F.col("kept").isNotNull() | ~has_word(text_or_empty("row.text"))
        ),
        F.col("text"),
    )


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    ).alias("doc")


def _with_deduplicated_text(
    docs: DataFrame, threshold: JaccardThreshold, token_words: int
) -> DataFrame:
    if not 1 <= token_words <= 16:
        raise ValueError("a token has between 1 and 16 words")
    retained = _find_retained_lines(docs, threshold, token_words)
    joined = docs.select(F.struct("*").alias("row"), _document_key()).join(
        retained.hint("shuffle_hash"), "doc", "left"
    )
    joined = joined.withColumn("lines", F.explode(F.array(F.split("row.text", "\n"))))
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(~has_word(line), line_no))
    )
    retained_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce("kept", F.array()))
    )
    return joined.withColumn("left", retained_indices).withColumns(
        {
            "text": F.array_join(
                F.transform("left", lambda line_no: F.get("lines", line_no)), "\n"
            ),
            "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint"),
            "n_left": F.coalesce(F.array_size("left"), F.lit(0)),
        }
    )


def _find_retained_lines(
    docs: DataFrame, threshold: JaccardThreshold, token_words: int
) -> DataFrame:
    """Return the retained non-blank line numbers as ``kept``, for each ``doc`` that has any."""
    texts = docs.select(_document_key(), "text")
    with ScratchWorkspace(docs.sparkSession) as workspace:
        lines = workspace.materialize(_distinct_lines(texts, token_words), "lines")
        duplicates = _find_near_duplicate_lines(lines, threshold, workspace).select(
            "doc_id", "text_hash", F.col("line_no").alias("lost")
        )
        positions = lines.select("place.doc.*", "place.line_no").unionByName(
            duplicates, allowMissingColumns=True
        )
        # Repartition first: a task rarely holds two lines of one document, so map-side aggregation would not help.
        # Primitive keys also sort faster than a struct.
        by_document = positions.repartition("text_hash", "doc_id").groupBy(
            "text_hash", "doc_id"
        )
        retained = by_document.agg(
            F.array_except(F.collect_list("line_no"), F.collect_list("lost")).alias(
                "kept"
            )
        )
        retained = retained.select(F.struct("doc_id", "text_hash").alias("doc"), "kept")
        return ScratchWorkspace(docs.sparkSession).materialize(
            retained.filter(F.size("kept") > 0), "kept"
        )


def _with_tokens(lines: DataFrame, token_words: int) -> DataFrame:
    """Replace ``line`` with its distinct ``tokens``.

    Each pass combines every n-gram with a later one, up to doubling its width. Spark interprets expressions inside
    higher-order array functions, so the input arrays are computed beforehand, where codegen applies.
    """
    if token_words == 1:
        return lines.withColumn("tokens", distinct_word_hashes(F.col("line"))).drop(
            "line"
        )
    padding = F.array_repeat(F.lit(""), token_words - F.size("runs"))
    lines = lines.withColumn("runs", small_words(F.col("line"))).withColumn(
        "runs", F.concat("runs", padding)
    )
    width = 1
    while width < token_words:
        step = min(width, token_words - width)
        bigrams = F.zip_with(
            "runs", "later", lambda word, next_word: F.xxhash64(word, next_word)
        )
        ngrams = (
            bigrams if width == 1 else join_runs(F.col("runs"), F.col("later"), width)
        )
        lines = lines.withColumn("later", F.slice("runs", step + 1, F.size("runs")))
        lines = lines.withColumn("runs", F.slice(ngrams, 1, F.size("later")))
        width = width + step
    return lines.withColumn("tokens", F.array_distinct("runs")).drop(
        "line", "runs", "later"
    )


def _distinct_lines(texts: DataFrame, token_words: int) -> DataFrame:
    """Return each distinct ``tokens`` array with a ``set_id`` and the position of its first occurrence (``place``)."""
    # Codegen evaluates columns lazily, so without the barrier ``doc`` would be recomputed for every exploded row.
    lines = with_projection_barrier(texts).select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(has_word(F.col("line"))).select(
        F.struct("doc", "line_no").alias("place"), "line"
    )
    by_digest = _with_tokens(lines, token_words).groupBy(
        F.xxhash64("tokens").alias("digest")
    )
    distinct = by_digest.agg(
        F.min("place").alias("place"), F.first("tokens").alias("tokens")
    )
    return distinct.drop("digest").withColumn("set_id", F.monotonically_increasing_id())


def _find_near_duplicate_lines(
    lines: DataFrame, threshold: JaccardThreshold, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``set_id``, ``doc_id``, ``text_hash`` and ``line_no`` for each line that matches an earlier one."""
    pairs, prefixes, candidate_sets = join_prefixes(lines, threshold, workspace)

    def find_duplicates(candidates: DataFrame, sets: DataFrame) -> DataFrame:
        line_pairs = join_pair_attributes(
            candidates,
            sets.withColumn("line", F.struct("set_id", "place", "tokens")),
            "line",
        )
        matches = line_pairs.filter(
            threshold.is_reached_by(
                F.col("one_line.tokens"), F.col("other_line.tokens")
            )
        )
        later_lines = matches.selectExpr(
            "if(one_line.place > other_line.place, one_line, other_line) AS line"
        )
        duplicate_keys = later_lines.select(
            "line.set_id", "line.place.doc.*", "line.place.line_no"
        )
        return workspace.materialize(duplicate_keys.distinct(), "matched")

    list_length = F.col("length")
    duplicates = find_duplicates(
        workspace.materialize(
            pairs.union(_best_candidate_pairs(prefixes, threshold)), "candidates"
        ),
        candidate_sets,
    )
    is_candidate = may_match(F.col("one.traits"), F.col("other.traits"), threshold)
    is_candidate &= F.col("other.place") < F.col("one.place")
    posting_round = _round_for_depth(F.pmod(F.xxhash64("set_id"), list_length))
    last_round = _round_for_depth(list_length)
    for round_no in range(prefixes.agg(F.max(last_round) + 1).first()[0] or 0):
        probes = prefixes.filter(last_round >= round_no).join(
            duplicates, "set_id", "left_anti"
        )
        round_pairs = workspace.materialize(
            candidate_pairs(
                probes, prefixes.filter(posting_round == round_no), is_candidate
            ),
            "candidates",
        )
        round_sets = bloom_filter_sets(
            candidate_sets,
            round_pairs.select(F.explode(F.array("one", "other")).alias("set_id")),
        )
        duplicates = duplicates.union(find_duplicates(round_pairs, round_sets))
    return duplicates


def _round_for_depth(depth: Column) -> Column:
    """Return the round in which the posting list entry at ``depth`` is probed.

    The first round covers 64 lines, and coverage grows eightfold per round. A line with many matches finds one in
    an early round and stops, so it generates few candidate pairs.
    """
    return F.floor(
        F.log(
            float(_ROUND_GROWTH_FACTOR),
            F.greatest(depth / _ROUND_GROWTH_FACTOR, F.lit(1.0)),
        )
    )


def _best_candidate_pairs(
    prefixes: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Select at most one candidate per line: the most central earlier line or its predecessor in a posting list.

    Posting lists are partitioned by line length, and long lists are also salted, to avoid task skew.
    """
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("length") / _LINES_PER_BUCKET))
    window = Window.partitionBy(
        "key", F.floor(2 * F.log2("traits.size")), salt
    ).orderBy("place")
    line = F.struct("centrality", "set_id", "traits")
    earlier_lines = F.array(
        F.max(line).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag(line).over(window),
    )
    pairs = prefixes.withColumn("earlier", earlier_lines).select(
        "set_id", "traits", F.explode("earlier").alias("other")
    )
    candidates = pairs.filter(
        may_match(F.col("traits"), F.col("other.traits"), threshold)
    )
    best_candidate = F.min_by(
        "other.set_id",
        symmetric_difference_lower_bound(F.col("traits"), F.col("other.traits")),
    ).alias("other")
    return candidates.groupBy(F.col("set_id").alias("one")).agg(best_candidate)
