from __future__ import annotations

import re
import string
from itertools import groupby, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallygrove.llm.spot_signatures import (
    SpotSignatureSettings,
    compare_versions,
    fit_anchor_words,
    jaccard_similarity,
    match_documents,
)
from tests.llm.corpora import (
    component_ids,
    documents,
    make_near_duplicates,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def reference_signatures(text, settings=SpotSignatureSettings()):
    words = re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+", (text or "").lower()
    )
    anchor_positions, n_content = [], sum(
        word not in settings.anchors for word in words
    )
    for is_anchor, run in groupby(
        range(len(words)), lambda pos: words[pos] in settings.anchors
    ):
        positions = list(run)
        if is_anchor or len(positions) >= min(settings.long_stretch, n_content / 2):
            anchor_positions += positions

    def build_chain(pos):
        content_words = [
            word for word in words[pos + 1 : pos + 99] if word not in settings.anchors
        ]
        return content_words[settings.spacing - 1 :: settings.spacing][: settings.chain]

    return {(words[pos], *build_chain(pos)) for pos in anchor_positions}


@pytest.mark.parametrize(
    "spots",
    [SpotSignatureSettings(), SpotSignatureSettings(("the", "is"), chain=2, spacing=2)],
)
def test_hashed_signature_overlap_matches_reference(spots):
    texts = [
        *make_near_duplicates(4, [3, 40]),
        "",
        "...",
        "the",
        "The cat; THE CAT!",
        "no anchors here",
        "Für Ärzte",
        "für ärzte",
    ]
    hashed = list(map(set, spots.of(pa.array(texts)).to_pylist()))
    unhashed = [reference_signatures(text, spots) for text in texts]
    assert [len(a & b) for a, b in product(hashed, hashed)] == [
        len(a & b) for a, b in product(unhashed, unhashed)
    ]


def test_leading_navigation_menu_does_not_change_fingerprint():
    original, with_menu = (
        SpotSignatureSettings()
        .of(
            pa.array(
                [
                    generate_prose(1, 80),
                    f"Home | News | Contact\n{generate_prose(1, 80)}",
                ]
            )
        )
        .to_pylist()
    )
    assert original == with_menu


@pytest.mark.parametrize("length", [14, 200])
def test_single_anchor_does_not_shrink_list_fingerprint(length):
    items = " ".join(f"item{i}" for i in range(length))
    original, with_anchor = map(
        set, SpotSignatureSettings().of(pa.array([items, f"{items} a"])).to_pylist()
    )
    assert len(original) == length and original < with_anchor


def test_fingerprint_includes_long_list_after_prose():
    items = " ".join(f"item{i}" for i in range(25))
    list_only, with_prose = map(
        set,
        SpotSignatureSettings()
        .of(pa.array([items, f"{generate_prose(1, 300)} {items}"]))
        .to_pylist(),
    )
    assert list_only < with_prose


def test_learns_anchors_for_language_missing_from_defaults(spark):
    # Synthetic language whose only stop words are "ja" and "että".
    texts = [
        " ".join(f"Ja sana{i}x{j}, että muu{i}x{j}" for j in range(5))
        for i in range(12)
    ]
    rows = [
        *((1, f"Koti | Uutiset\n{text}", "xx") for text in texts),
        *((2, generate_prose(seed, 900)) for seed in range(60)),
    ]
    anchors = set(
        fit_anchor_words(
            with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
        ).anchors
    )
    assert {"ja", "että", *SpotSignatureSettings().anchors} <= anchors
    assert not {"koti", "uutiset"} & anchors


def test_compare_versions_uses_signature_jaccard_similarity(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).withColumn(
        "cut_text", F.left("text", F.lit(200))
    )
    for row in compare_versions(docs, ["cut"]).collect():
        original = reference_signatures(row.text)
        truncated = reference_signatures(row.cut_text)
        assert row.near_cut == pytest.approx(
            len(original & truncated) / len(original | truncated) if original else 1
        )
        assert (row.fingerprint == row.cut_fingerprint) == (original == truncated)
        assert len(row.fingerprint) == 12 * len(original)


def test_jaccard_prunes_pairs_with_size_ratio_below_threshold(spark):
    left, right = F.lit([1, 2]), F.lit([1, 2, 3, 4])
    assert_rows(
        spark.range(1).select(
            jaccard_similarity(left, right, 0.5), jaccard_similarity(left, right, 0.6)
        ),
        [(0.5, 0.0)],
    )


def test_clusters_match_all_pairs_comparison(spark):
    rows = [
        *enumerate(make_near_duplicates(20, [5, 14, 40, 90, 200]), start=100),
        *(row[:2] for row in make_edge_case_rows()),
    ]
    ids = [doc_id for doc_id, _ in rows]
    expected = component_ids(ids, [reference_signatures(text) for _, text in rows])
    assert_rows(
        match_documents(with_conflicting_columns(documents(spark, rows))),
        zip(ids, expected, strict=True),
    )
