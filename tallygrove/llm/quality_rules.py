"""Filter out documents that do not resemble prose in any corpus language, using only built-in Spark functions.

Each text is summarized by two histograms: its character classes, and its frequencies of a language's most common
words. Each is compared with the language's reference profile using the Jensen-Shannon distance, which ranges from 0
to 1. The first detects all-caps text and symbol spam; the second detects keyword lists and gibberish. Histograms of
short texts are noisy, so very short texts are always rejected and the thresholds are looser for shorter texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.functions.constants import literal_array
from tallygrove.llm.columns import (
    has_word,
    hash_each,
    let,
    small_words,
    text_or_empty,
    ngram_hashes,
    words,
)
from tallygrove.llm.runtime import ScratchWorkspace
from tallygrove.operators.projection import with_projection_barrier

# Character classes in addition to lowercase, whitespace and "other": uppercase letters, digits, ordinary
# punctuation, and exclamation and question marks.
_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
    "!?",
)
_LOWERCASE_OR_SPACE = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_SYMBOLS = "#*$%&|<>"
_NUM_BUCKETS = 5
_FIXED_POINT_SCALE = 10**7
# Texts in one language use about the expected number of its common words; in a two-language mix they use half.
_MIN_AGREEMENT = 0.75
# In scripts without spaces, even the most common words cover less of a text than this and carry no signal.
_MIN_COVERAGE = 0.04
_NGRAM_SIZE = 3
_POSITION_MASK = (1 << 32) - 1
_REFERENCE_SCHEMA = (
    "struct<lang:string, n_documents:bigint, char_shares:array<double>,"
    " common_words:array<string>, word_shares:array<double>, agreement:double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    A text always fails if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them repeat.

    A text of n words may be up to ``sqrt(distance ** 2 + noise / n)`` from a reference, because sampling noise adds
    divergence proportional to 1 / n. A short text could meet that threshold with no common words at all, so a text
    must also contain more than ``min_common_percent`` of the common-word count expected for its length.

    A reference only applies to documents with the same ``lang`` if that ``lang`` is null, if its documents mix
    languages or have no common words, or if it was fitted on fewer than ``min_reference_documents`` documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    char_distance: float = 0.2
    char_noise: float = 2.0
    word_distance: float = 0.3
    word_noise: float = 4.0
    min_reference_documents: int = 10
    min_common_percent: int = 25


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference profile: the relative frequencies of its character classes and most common words.

    ``agreement`` is the ratio of distinct common words in a typical document to the number their frequencies predict.
    """

    lang: str
    n_documents: int
    char_shares: list[float]
    common_words: list[str]
    word_shares: list[float]
    agreement: float


@dataclass(frozen=True)
class LanguageReferences:
    """References for the ``frequent`` languages, inlined in the query plan, and a DataFrame of any ``further`` ones."""

    frequent: Sequence[LanguageReference]
    further: DataFrame | None = None


AnyReferences = LanguageReferences | Sequence[LanguageReference]


def fit_references(
    docs: DataFrame,
    min_words: int = QualityRules.min_words,
    num_common_words: int = 16,
    max_languages: int = 256,
) -> LanguageReferences:
    """Fit a reference profile for each value of ``lang``, including null.

    References for the ``max_languages`` most frequent languages are collected to the driver. The rest stay in a
    DataFrame and are joined to documents on ``lang``.

    All documents with at least ``min_words`` words are weighted equally. They are split into five buckets by length,
    and each frequency is the median across buckets, so no single group of duplicates can skew it, however large.
    Character ratios within a bucket are also medians, rounded to three decimals to keep per-task aggregation state
    small. Common words must contain a letter, which excludes list and menu separators.
    """
    n_words = F.size("words")

    def tokenize_and_bucket(tokenizer: Callable[[Column], Column]) -> DataFrame:
        tokenized = docs.select(_input_columns()).withColumn(
            "words", F.explode(F.array(tokenizer(F.col("text"))))
        )
        return tokenized.filter(n_words >= max(min_words, 1)).withColumn(
            "lane", F.floor(4 * F.log2(n_words)) % _NUM_BUCKETS
        )

    with ScratchWorkspace(docs.sparkSession) as workspace:
        common_words = workspace.materialize(
            _common_words(tokenize_and_bucket(small_words), num_common_words), "common"
        )
        profiles = _build_language_profiles(
            tokenize_and_bucket(words), common_words
        ).join(common_words, "lang")
        profiles = ScratchWorkspace(docs.sparkSession).materialize(
            profiles, "references"
        )
    top_rows = (
        profiles.orderBy(F.desc("n_documents"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    frequent = [LanguageReference(**row.asDict()) for row in top_rows[:max_languages]]
    infrequent = profiles.filter(
        ~F.col("lang").isin([reference.lang for reference in frequent])
    )
    return LanguageReferences(
        frequent, infrequent if len(top_rows) > max_languages else None
    )


def _common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent words per ``lang`` as ``common_words``, with their ``word_shares``."""
    word = F.col("word")
    is_total = F.col("word") == ""
    # Integer sums are order-independent. The empty-string sentinel has a full document's weight, so it ranks first.
    weighted = with_projection_barrier(
        texts.withColumn(
            "weight", (_FIXED_POINT_SCALE / F.size("words")).cast("bigint")
        )
    )
    weighted = weighted.withColumn("word", F.explode(F.array_append("words", "")))
    weighted = weighted.withColumn(
        "weight", F.when(is_total, _FIXED_POINT_SCALE).otherwise(F.col("weight"))
    )
    bucket_sums = F.array(
        *(
            F.sum(F.when(F.col("lane") == bucket, F.col("weight")).otherwise(0))
            for bucket in range(_NUM_BUCKETS)
        )
    )
    word_totals = with_projection_barrier(
        weighted.groupBy("lang", "word").agg(bucket_sums.alias("sums"))
    )
    word_totals = word_totals.filter(is_total | word.rlike(r"\p{L}"))
    frequency_order = (
        F.sort_array("sums")[_NUM_BUCKETS // 2].desc(),
        F.array_max("sums").desc(),
        "word",
    )
    ranked = word_totals.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("lang").orderBy(*frequency_order)),
    )
    top_words = ranked.filter(F.col("place") <= top_n + 1).groupBy("lang")
    top_words = top_words.agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "sums"))).alias("top")
    )
    bucket_totals = F.col("top")[0]["sums"]
    entries = F.slice("top", 2, top_n)
    word_ratios = F.transform(
        entries,
        lambda entry: _median(F.zip_with(entry["sums"], bucket_totals, F.try_divide)),
    )
    return top_words.select(
        "lang", entries["word"].alias("common_words"), word_ratios.alias("word_shares")
    )


def _build_language_profiles(texts: DataFrame, common_words: DataFrame) -> DataFrame:
    """Compute ``n_documents``, ``char_shares`` and ``agreement`` with ``common_words`` for each ``lang``."""
    expected_distinct = _array_sum(
        F.transform("word_shares", lambda ratio: 1 - F.pow(1 - ratio, F.size("words")))
    )
    metrics = _with_char_ratios(texts.join(common_words, "lang"))
    metrics = metrics.withColumn(
        "used", F.explode(F.array(F.size(F.array_intersect("words", "common_words"))))
    )
    metrics = metrics.select(
        "lang",
        "lane",
        "char_shares",
        F.try_divide("used", expected_distinct).alias("agreement"),
    )
    class_indices = range(len(_CHAR_CLASSES) + 3)
    by_bucket = (
        with_projection_barrier(metrics)
        .groupBy("lang", "lane")
        .agg(
            F.count("*").alias("n_documents"),
            F.array(
                *(
                    F.median(F.round(F.col("char_shares")[index], 3))
                    for index in class_indices
                )
            ).alias("medians"),
            F.median(F.round("agreement", 2)).alias("agreement"),
        )
    )
    by_language = by_bucket.groupBy("lang").agg(
        F.sum("n_documents").alias("n_documents"),
        F.array(*(F.median(F.col("medians")[index]) for index in class_indices)).alias(
            "medians"
        ),
        F.coalesce(F.median("agreement"), F.lit(0.0)).alias("agreement"),
    )
    char_ratios = F.transform(
        "medians",
        lambda ratio: F.coalesce(
            F.try_divide(ratio, _array_sum(F.col("medians"))), ratio
        ),
    )
    return by_language.select(
        "lang", "n_documents", char_ratios.alias("char_shares"), "agreement"
    )


def _median(values: Column) -> Column:
    """Return the median of the non-null elements of ``values``."""

    def median_of_sorted(sorted_values: Column) -> Column:
        lower, upper = (
            F.get(sorted_values, F.shiftright(F.size(sorted_values) - offset, 1))
            for offset in (1, 0)
        )
        return (lower + upper) / 2

    return let(F.sort_array(F.array_compact(values)), median_of_sorted)


def evaluate_quality(
    docs: DataFrame, references: AnyReferences, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag, computed in a single pass.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated trigram. ``base_failed`` flags texts that are too short or too repetitive.
    ``char_distance`` and ``word_distance`` are measured against ``nearest_lang``, so a wrong or null ``lang`` is
    tolerated; ties between languages are broken alphabetically. If a document's language has no reference, the word
    distribution checks are skipped. With no references at all, only the length and repetition checks apply.

    Null text is treated as empty and fails. Texts are not truncated, duplicate rows get the same result, and other
    columns are ignored.
    """
    return _apply_quality_rules(
        docs.select("doc_id", *_input_columns()), references, rules
    ).select(
        "doc_id",
        *(
            F.col(name).cast("bigint")
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")
        ),
        *("n_repeat_words", "base_failed", "kept", "nearest.nearest_lang"),
        *("nearest.char_distance", "nearest.word_distance"),
    )


def filter_by_quality(
    docs: DataFrame, references: AnyReferences, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns unchanged."""
    evaluated = _apply_quality_rules(
        docs.select(F.struct("*").alias("row"), *_input_columns()), references, rules
    )
    return (
        with_projection_barrier(evaluated.select("row", "kept"))
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays that each sum to 1."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    return F.sqrt(
        F.greatest(
            _array_sum(
                F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2,
            F.lit(0.0),
        )
    )


def _input_columns() -> list[Column]:
    return [text_or_empty().alias("text"), text_or_empty("lang").alias("lang")]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _append_remainder(ratios: Column) -> Column:
    return let(
        ratios,
        lambda values: F.concat(
            values, F.array(F.greatest(1 - _array_sum(values), F.lit(0.0)))
        ),
    )


def _join_language_reference(docs: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Add ``own``, an array holding the reference in ``profiles`` for the row's ``lang``, or empty if there is none."""
    empty_array = literal_array([], _REFERENCE_SCHEMA)
    if profiles is None:
        return docs.withColumn("own", empty_array)
    reference_array = F.array(
        F.struct(*(field.name for field in fields(LanguageReference)))
    ).alias("own")
    return docs.join(
        profiles.select("lang", reference_array), "lang", "left"
    ).withColumn("own", F.coalesce("own", empty_array))


def _apply_quality_rules(
    docs: DataFrame, references: AnyReferences, rules: QualityRules
) -> DataFrame:
    if not isinstance(references, LanguageReferences):
        references = LanguageReferences(references)
    docs = _join_language_reference(docs, references.further)
    n_words = F.col("n_words")
    nearest = F.col("nearest")
    # Tokenize inside a generator to use codegen; Spark would interpret the split inside a higher-order function.
    word_arrays = F.struct(
        words(F.col("text")).alias("words"),
        small_words(F.col("text")).alias("small_words"),
    )
    docs = docs.select("*", F.inline(F.array(word_arrays))).withColumn(
        "windows", _sorted_ngrams(F.col("words"))
    )
    metrics = _with_char_ratios(docs).withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "n_symbols": _count_chars(_SYMBOLS),
            "n_dup_lines": let(
                F.filter(F.split("text", "\n"), has_word),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(
                F.col("words"), F.col("windows")
            ).cast("bigint"),
        }
    )
    metrics = metrics.withColumn("nearest", _nearest_reference(references, rules))

    def is_within_threshold(distance: Column, threshold: float, noise: float) -> Column:
        return F.coalesce(
            distance <= F.sqrt(threshold**2 + noise / F.greatest(n_words, F.lit(1))),
            F.lit(True),
        )

    fails_base_checks = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_char_check = is_within_threshold(
        nearest["char_distance"], rules.char_distance, rules.char_noise
    )
    passes_word_check = is_within_threshold(
        nearest["word_distance"], rules.word_distance, rules.word_noise
    )
    passes_word_check &= ~F.coalesce(nearest["lacks_common_words"], F.lit(False))
    is_unknown_lang = ~F.col("lang").isin(
        [reference.lang for reference in references.frequent]
    ) & (F.size("own") == 0)
    passes_all_checks = (
        ~F.col("base_failed")
        & passes_char_check
        & (passes_word_check | is_unknown_lang)
    )
    return metrics.withColumn("base_failed", fails_base_checks).withColumn(
        "kept", passes_all_checks
    )


def _count_chars(characters: str) -> Column:
    return F.length(F.regexp_replace("marks", f"[^{characters}]+", ""))


def _with_char_ratios(docs: DataFrame) -> DataFrame:
    """Add ``word_chars``, ``char_shares`` and ``marks`` (the text without lowercase letters and whitespace)."""
    docs = docs.withColumns(
        {
            "marks": F.regexp_replace("text", _LOWERCASE_OR_SPACE, ""),
            "length": F.length("text"),
            "word_chars": F.length(F.concat_ws("", "words")),
        }
    ).withColumn("class_counts", F.array(*map(_count_chars, _CHAR_CLASSES)))
    length = F.col("length")
    num_special = F.length("marks")
    num_spaces = F.greatest(length - F.col("word_chars"), F.lit(0))
    class_counts = [F.col("class_counts")[index] for index in range(len(_CHAR_CLASSES))]
    counts = [
        length - num_spaces - num_special,
        num_spaces,
        *class_counts,
        num_special - sum(class_counts),
    ]
    return docs.withColumn(
        "char_shares",
        F.array(*(count / F.greatest(length, F.lit(1)) for count in counts)),
    )


def _sorted_ngrams(text_words: Column) -> Column:
    """Return word trigrams as ascending integers, with the hash in the high bits and the position in the low bits."""
    hashes = let(
        hash_each(text_words),
        lambda word_hashes: ngram_hashes(word_hashes, _NGRAM_SIZE),
    )
    return F.sort_array(
        F.transform(
            hashes,
            lambda ngram_hash, position: ngram_hash.bitwiseAND(
                ~_POSITION_MASK
            ).bitwiseOR(position),
        )
    )


def _count_repeated_words(text_words: Column, ngrams: Column) -> Column:
    """Count the words covered by repeated ``ngrams``. Candidates are found by hash, then verified by their text."""

    def filter_to_duplicates(
        sorted_entries: Column, key: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            ),
        )

    def decode_ngram(entry: Column) -> Column:
        position = entry.bitwiseAND(_POSITION_MASK).cast("int")
        ngram_text = F.concat_ws(
            " ",
            *(F.get(text_words, position + offset) for offset in range(_NGRAM_SIZE)),
        )
        return F.struct(ngram_text.alias("window"), position.alias("at"))

    candidates = F.transform(
        filter_to_duplicates(ngrams, lambda entry: F.shiftright(entry, 32)),
        decode_ngram,
    )
    repeated = let(
        F.sort_array(candidates),
        lambda sorted_entries: filter_to_duplicates(
            sorted_entries, lambda entry: entry["window"]
        ),
    )
    covered_positions = F.transform(
        repeated, lambda entry: F.sequence(entry["at"], entry["at"] + (_NGRAM_SIZE - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _word_counts(references: LanguageReferences) -> Column:
    """Map each common word of ``references`` that occurs in the text to its case-insensitive count."""
    vocabulary = sorted(
        {word for reference in references.frequent for word in reference.common_words}
    )

    def is_common(word: Column) -> Column:
        if references.further is None:
            return word.isin(vocabulary)
        return word.isin(vocabulary) | F.array_contains(
            F.get("own", 0)["common_words"], word
        )

    def count_occurrences(sorted_words: Column) -> Column:
        run_ends = F.transform(
            sorted_words,
            lambda word, index: F.when(
                ~word.eqNullSafe(F.get(sorted_words, index + 1)), index + 1
            ),
        )
        run_lengths = let(
            F.filter(run_ends, lambda end: end.isNotNull()),
            lambda ends: F.transform(
                ends,
                lambda end, index: end - F.coalesce(F.get(ends, index - 1), F.lit(0)),
            ),
        )
        return F.map_from_arrays(F.array_distinct(sorted_words), run_lengths)

    return let(F.sort_array(F.filter("small_words", is_common)), count_occurrences)


def _is_fallback_reference(reference: LanguageReference, rules: QualityRules) -> bool:
    return (
        reference.lang != ""
        and reference.n_documents >= rules.min_reference_documents
        and reference.agreement >= _MIN_AGREEMENT
        and sum(reference.word_shares) >= _MIN_COVERAGE
    )


def _nearest_reference(references: LanguageReferences, rules: QualityRules) -> Column:
    fallback_langs = [
        reference.lang
        for reference in references.frequent
        if _is_fallback_reference(reference, rules)
    ]
    eligible = F.filter(
        F.concat(
            literal_array(map(asdict, references.frequent), _REFERENCE_SCHEMA), "own"
        ),
        lambda entry: entry["lang"].isin(fallback_langs)
        | (entry["lang"] == F.col("lang")),
    )

    def compute_distances(profile: Column, reference: Column) -> Column:
        word_ratios = F.transform(
            reference["common_words"],
            lambda word: F.coalesce(
                F.try_element_at(profile["word_counts"], word) / profile["n_words"],
                F.lit(0.0),
            ),
        )
        word_distance = jensen_shannon_distance(
            _append_remainder(word_ratios), _append_remainder(reference["word_shares"])
        )
        char_distance = jensen_shannon_distance(
            profile["char_shares"], reference["char_shares"]
        )
        expected_coverage = _array_sum(reference["word_shares"])
        expects_common_words = (expected_coverage >= _MIN_COVERAGE) | (
            reference["lang"] == ""
        )
        return F.struct(
            word_distance.alias("word_distance"),
            char_distance.alias("char_distance"),
            reference["lang"].alias("nearest_lang"),
            (
                expects_common_words
                & (
                    100 * _array_sum(word_ratios)
                    <= rules.min_common_percent * expected_coverage
                )
            ).alias("lacks_common_words"),
        )

    n_words = F.greatest("n_words", F.lit(1)).alias("n_words")
    doc_profile = F.struct(
        _word_counts(references).alias("word_counts"), "char_shares", n_words
    )
    return let(
        doc_profile,
        lambda profile: F.array_min(
            F.transform(
                eligible, lambda reference: compute_distances(profile, reference)
            )
        ),
    )
