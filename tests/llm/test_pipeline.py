"""Test the pipeline end to end, and every query on an empty corpus."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallygrove.llm import queries
from tallygrove.sources.tables import create_small_table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def test_each_stage_transforms_previous_stage_output(
    spark, tmp_path, monkeypatch, encode
):
    def spy_on_stage(name, stage):
        def run(spark, docs, data_dir):
            stage_inputs[name] = docs
            return stage(spark, docs, data_dir)

        return name, run

    stage_inputs = {}
    boilerplate = generate_prose(30, 12)
    words = generate_prose(31, 200).split()
    rows = [
        *make_edge_case_rows()[:5],
        *make_edge_case_rows()[7:],
        (20, f"{boilerplate}\n{generate_prose(20, 90)}", "en", "books"),
        (21, f"{generate_prose(21, 90)}\n{boilerplate}", "en", None),
        (22, " ".join(words)),
        (
            23,
            "\n".join(
                " ".join(words[start : start + 20]) for start in range(0, 200, 20)
            ),
        ),
        (24, " ".join(f"{word}###" for word in words)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert all(df.dtypes == docs.dtypes for df in stage_inputs.values())
    assert_rows(
        stage_inputs["line_dedup"].select("doc_id"),
        zip([None, 1, 1, 1, 20, 21, 22, 23]),
    )
    assert_rows(
        stage_inputs["near_duplicates"].filter("doc_id = 21").select("text"),
        [(generate_prose(21, 90),)],
    )
    assert_rows(
        stage_inputs["source_mixing"].select("doc_id"), zip([None, 1, 1, 20, 21, 22])
    )
    mixed_rows = stage_inputs["packing"].collect()
    assert [row.doc_id for row in mixed_rows].count(20) >= 3
    assert sum(row.n_tokens for row in sequences) == sum(
        len(encode(row.text)) + 1 for row in mixed_rows
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    create_small_table(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_table(
        spark, [], "page_id long, url string, html string"
    ).write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.packed_pieces,
        queries.language_model_scores,
        queries.source_mix,
        queries.token_file_checksums,
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.fingerprint_classes,
        queries.quality_scores,
        queries.page_texts,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert_rows(query(spark, empty_corpus), [])
