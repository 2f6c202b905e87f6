"""Tests for the quality rules and classifier. Junk documents are synthetic, deliberately corrupted prose."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygrove.llm.classifier import (
    ClassifierSettings,
    SubwordModel,
    classify,
    fit_classifier,
)
from tallygrove.llm.quality_rules import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from tallygrove.sources.tables import create_small_table
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows

TEXT_CORRUPTORS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 5),
    lambda words: " ".join(word for word in words[:8] for _ in range(20)),
]
CLEAN = [
    (i, generate_prose(i, 50 + i % 100 * 4, lang), lang)
    for i, lang in enumerate(["en", "en", "de"] * 30, start=100)
]
JUNK = [
    (doc_id, TEXT_CORRUPTORS[doc_id % 4](generate_prose(doc_id, 150).split()))
    for doc_id in range(300, 324)
]


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    """References fitted on a corpus dominated by near-duplicates of one junk document."""
    near_duplicates = [(1000 + i, f"{JUNK[0][1]} {i}") for i in range(200)]
    return fit_references(
        with_conflicting_columns(
            documents(spark, CLEAN + JUNK + near_duplicates + make_edge_case_rows())
        )
    )


def test_jensen_shannon_distance_is_sqrt_of_base2_divergence(spark):
    distributions = ([1.0, 0.0], [0.0, 1.0], [0.5, 0.5])
    distances = spark.range(1).select(
        *(
            jensen_shannon_distance(F.lit([1.0, 0.0]), F.lit(probs))
            for probs in distributions
        )
    )
    assert distances.first() == pytest.approx((0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5))


def test_metrics_match_python_counts_without_language_references(spark):
    multiline_row = (400, "a b c\n\n\na b c\n a b c\na b c\nA b c <d> & e")
    rows = [
        *CLEAN[:5],
        *JUNK[:4],
        *make_edge_case_rows(),
        multiline_row,
        (
            401,
            f"{generate_prose(5, 25)} {generate_prose(6, 50)} {generate_prose(5, 25)}",
        ),
    ]
    quality_df = evaluate_quality(documents(spark, rows), [])
    expected = [(row[0], *reference_metrics(row[1] or "")) for row in rows]
    assert_rows(
        quality_df.select(quality_df.columns[:8]),
        [(*row, not row[-1]) for row in expected],
    )


def test_filter_drops_junk_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    mislabelled = [
        (500, generate_prose(500, 200, "de"), "en"),
        (501, generate_prose(501, 200), None),
        (502, generate_prose(502, 200), "new"),
    ]
    gibberish = (
        503,
        " ".join(word for word in generate_prose(503, 900).split() if len(word) > 5),
    )
    docs = with_conflicting_columns(
        documents(
            spark, [*CLEAN, *JUNK, *mislabelled, gibberish, (504, None), (505, "")]
        )
    )
    filtered_df = filter_by_quality(docs, references)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text", "lang", "kept"),
        [(*row, "kept") for row in CLEAN + mislabelled],
    )


def generate_gibberish(seed, length):
    """Generate gibberish with prose-like letters and punctuation by dropping short words."""
    return " ".join(
        [word for word in generate_prose(seed, 4 * length).split() if len(word) > 5][
            :length
        ]
    )


def test_text_without_stop_words_is_rejected_at_every_length(spark, references):
    no_stop_words = [
        (length, generate_gibberish(length, length))
        for length in (50, 55, 60, 80, 120, 185, 400)
    ]
    one_stop_word = [(-length, f"{text} the") for length, text in no_stop_words]
    assert_rows(
        filter_by_quality(documents(spark, no_stop_words + one_stop_word), references),
        [],
    )


@pytest.mark.parametrize("label", [None, "mixed"])
def test_null_or_mixed_language_reference_applies_only_to_its_own_documents(
    spark, label
):
    group = [
        (i, generate_prose(i, 100 + i % 100 * 9, lang), label)
        for i, lang in enumerate(["en", "de"] * 8, start=600)
    ]
    bilingual = (700, f"{generate_prose(700, 200)} {generate_prose(701, 200, 'de')}")
    docs = documents(
        spark, [*CLEAN, *group, bilingual, (701, generate_gibberish(701, 50), label)]
    )
    results_by_id = {
        row.doc_id: row
        for row in evaluate_quality(docs, fit_references(docs)).collect()
    }
    assert results_by_id[700].nearest_lang in ("en", "de")
    assert not results_by_id[701].kept
    assert all(results_by_id[row[0]].kept for row in CLEAN + group)


def test_languages_beyond_max_languages_use_their_own_reference(spark):
    gibberish = (
        800,
        " ".join(
            word for word in generate_prose(800, 900, "de").split() if len(word) > 5
        ),
        "de",
    )
    docs = with_conflicting_columns(documents(spark, [*CLEAN, gibberish]))
    results = evaluate_quality(docs, fit_references(docs, max_languages=1)).collect()
    assert {row.doc_id: row.nearest_lang for row in results if row.kept} == {
        row[0]: row[2] for row in CLEAN
    }


def test_classifier_predicts_held_out_labels_after_save_and_load(spark, tmp_path):
    true_labels = {row[0]: int(row in CLEAN) for row in CLEAN + JUNK}
    train_labels = [
        (doc_id, label) for doc_id, label in true_labels.items() if doc_id % 5
    ]
    labels_df = create_small_table(
        spark,
        [*train_labels, *train_labels[:3], (None, 1), (5, None), (6, 7), (999, 0)],
        "doc_id long, label int",
    )
    docs = with_conflicting_columns(
        documents(spark, CLEAN + JUNK + make_edge_case_rows())
    )
    model = fit_classifier(docs, labels_df)
    assert (
        fit_classifier(docs.repartition(5), labels_df).embeddings.tobytes()
        == model.embeddings.tobytes()
    )

    model.save(spark, f"{tmp_path}/model.npz")
    scores = classify(docs, SubwordModel.load(spark, f"{tmp_path}/model.npz")).collect()
    assert [sum(row.probabilities) for row in scores] == pytest.approx(
        [1] * docs.count()
    )
    assert {
        row.doc_id: round(row.probabilities[1])
        for row in scores
        if row.doc_id in true_labels
    } == true_labels


def test_classifier_without_labels_predicts_uniform_probabilities(spark):
    docs = documents(spark, [(1, None), (2, "text")])
    model = fit_classifier(
        docs,
        create_small_table(spark, [], "doc_id long, label int"),
        ClassifierSettings(classes=4),
    )
    assert_rows(classify(docs, model), [(1, [0.25] * 4), (2, [0.25] * 4)])
