from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrove.llm import jaccard_join
from tallygrove.llm.jaccard import JaccardThreshold
from tallygrove.llm.jaccard_join import (
    allocate_probe_budget,
    drop_near_duplicates,
    similarity_components,
)
from tallygrove.llm.shingles import count_unshared_shingles, shingle_hashes, shingle_set
from tallygrove.sources.tables import create_small_table
from tests.llm.corpora import (
    component_ids,
    documents,
    mutate_text,
    make_near_duplicates,
    make_edge_case_rows,
    generate_prose,
    shingles,
    with_conflicting_columns,
)
from tests.support import assert_rows

TEXTS = st.lists(
    st.sampled_from(
        [
            "a",
            "A",
            "É",
            "é",
            "a-very-long-word-indeed",
            " ",
            " ",
            "\n",
            "\x0b",
            " ",
            "\0",
        ]
    )
)


@settings(deadline=None)
@given(st.lists(TEXTS.map("".join), min_size=2, max_size=5), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = shingle_hashes(pa.array(texts), width)
    hashed = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    reference = [shingles(text, width) for text in texts]
    assert [len(shingle_set(text.encode(), width)) for text in texts] == [
        len(expected) for expected in reference
    ]
    assert len(hashes) == sum(map(len, reference))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_counts_unshared_shingles_exactly(spark):
    texts = dict(
        zip(range(0, 9_000, 100), make_near_duplicates(10, [6, 40, 200]), strict=False)
    )
    doc_freq = Counter(shingle for text in texts.values() for shingle in shingles(text))
    rows = [(set_id, text, len(shingles(text))) for set_id, text in texts.items()]
    expected = [
        (set_id, sum(doc_freq[shingle] == 1 for shingle in shingles(text)))
        for set_id, text in texts.items()
    ]
    actual_df = count_unshared_shingles(
        create_small_table(spark, rows, "set_id bigint, text string, size bigint"), 5
    )
    assert_rows(actual_df, [row for row in expected if row[1]])


def test_probe_budget_avoids_long_posting_lists():
    assert list(
        allocate_probe_budget(
            np.array([900, 1, 4, 3]), np.array([0, 700, 0, 5]), spare=4
        )
    ) == [0, 1, 2, 1]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (60, 2)])
def test_components_match_brute_force(spark, percent, width):
    # These lengths put sets on both sides of the size band boundaries.
    texts = make_near_duplicates(30, [2, 6, 7, 8, 11, 19, 35, 66, 130, 250])
    texts += [f"{generate_prose(7, 100)} {generate_prose(i, i)}" for i in range(10, 50)]
    rows = [*enumerate(texts, start=100), *(row[:2] for row in make_edge_case_rows())]
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    actual_df = similarity_components(
        documents(spark, rows), JaccardThreshold(percent), width
    )
    assert_rows(
        actual_df,
        zip(
            ids,
            map(len, shingle_sets),
            component_ids(ids, shingle_sets, percent),
            strict=True,
        ),
    )


def test_keeps_one_row_per_component_without_verifying_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_verify(pairs, **kwargs)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    near_duplicates = [
        (1000 + i, mutate_text(generate_prose(9, 150), i, i % 3)) for i in range(400)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *near_duplicates])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [*(row[:2] for row in make_edge_case_rows()[2:]), near_duplicates[0]],
    )
    assert sum(pair_counts) < 15 * len(near_duplicates)
