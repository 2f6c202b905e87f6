"""Tests that tokenization, packing and token files preserve every token exactly once and in position."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, chain, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygrove.llm.packing import Piece, pack_best_fit, pack_documents, with_input_ids
from tallygrove.llm.token_files import (
    SequenceFile,
    read_token_documents,
    write_token_files,
)
from tallygrove.llm.tokenizing import TOKEN_TYPE, Vocabulary
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF
from tests.support import settings as session_settings

FRAGMENTS = [
    *"a É 1 . 's ' ll 漢 😀 à <|endoftext|>".split(),
    *"   \n\n\t\r\x0b\x1c\x00\x85\xa0   　",
]
ROWS = [
    *make_edge_case_rows(),
    *((doc_id, generate_prose(doc_id, doc_id * 7 % 90)) for doc_id in range(100, 220)),
]


def unpack_token_ids(packed):
    return np.frombuffer(packed, TOKEN_TYPE).tolist()


def encode_texts(tokenizer_json, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ((_, ids, offsets),) = Vocabulary(
        SimpleNamespace(value=tokenizer_json), 0, end_id=7
    ).encode([batch])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def definition(vocabulary_path):
    return Path(vocabulary_path).read_text(encoding="utf-8")


def test_cached_tokenization_matches_full_text_tokenization(definition, encode):
    @settings(deadline=None, max_examples=400, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check_token_ids(texts):
        assert encode_texts(definition, texts) == [[*encode(text), 7] for text in texts]

    check_token_ids()


def test_other_tokenizer_type_falls_back_to_full_text_tokenization(vocabulary_path):
    tokenizer_json = (
        Path(vocabulary_path).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode(generate_prose(1, 30), add_special_tokens=False)
        .ids
    )
    assert encode_texts(tokenizer_json, [generate_prose(1, 30), ""]) == [
        [*expected, 7],
        [7],
    ]


def test_packing_picks_best_fit_and_emits_fullest_window_when_none_fits():
    pieces = (Piece(size, size, 0, bytes(4 * size)) for size in (5, 7, 2, 6, 4, 23))
    emitted = [
        (list(map(len, window.pieces)), is_leftover)
        for window, is_leftover in pack_best_fit(pieces, 10, open_windows=2)
    ]
    assert emitted == [
        ([7, 2], False),
        ([6, 4], False),
        ([10], False),
        ([10], False),
        ([5, 3], True),
    ]


def test_every_token_is_packed_once_with_little_padding(spark, encode):
    docs = with_conflicting_columns(documents(spark, ROWS))
    sequences = pack_documents(
        docs, Vocabulary.load(spark, end_id=1), length=256, open_windows=8
    ).collect()
    token_counts = Counter()
    for sequence in sequences:
        ids, pieces = unpack_token_ids(sequence.token_ids), sequence.pieces
        assert [*(piece.offset for piece in pieces), len(ids)] == [
            0,
            *accumulate(piece.length for piece in pieces),
        ]
        assert len(ids) == sequence.n_tokens <= 256
        for doc_id, start, length, doc_tokens, offset in pieces:
            token_counts.update(
                (doc_id, doc_tokens, start + i, ids[offset + i]) for i in range(length)
            )
    encoded_docs = [(row[0], [*encode(row[1]), 1]) for row in ROWS]
    assert token_counts == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    assert (
        len({sequence.sequence_id for sequence in sequences})
        == len(sequences)
        < 1.03 * token_counts.total() / 256
    )


def test_input_ids_are_padded_to_sequence_length(spark):
    sequences = spark.range(1).selectExpr("X'0500000050C30000' AS token_ids")
    assert with_input_ids(sequences, length=4, pad_id=9).first().input_ids == [
        5,
        50_000,
        9,
        9,
    ]


@pytest.mark.parametrize("end_id", [0, 70_000], ids=["two bytes", "four bytes"])
def test_token_files_are_sorted_by_doc_id_and_support_zero_copy_reads(
    spark, encode, tmp_path, end_id
):
    docs = with_conflicting_columns(documents(spark, ROWS))
    output_dir = tmp_path / "token files"
    with session_settings(spark, LARGE_DATA_CONF):
        manifest = write_token_files(
            docs,
            str(output_dir),
            Vocabulary.load(spark, end_id),
            length=64,
            batch_rows=4,
        )
    # A lost task can leave an orphan file that is not listed in the manifest.
    (output_dir / "sequences" / "orphan.arrows").write_bytes(b"cut short")

    stored_docs = (
        read_token_documents(spark, str(output_dir)).orderBy("start").collect()
    )
    expected = Counter((row[0], (*encode(row[1]), end_id)) for row in ROWS)
    assert (
        Counter(
            (row.doc_id, tuple(unpack_token_ids(row.token_ids))) for row in stored_docs
        )
        == expected
    )
    assert [row.doc_id for row in stored_docs] == [
        None,
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row.start for row in stored_docs] == [
        0,
        *accumulate(row.n_tokens for row in stored_docs[:-1]),
    ]

    files = manifest.orderBy("first_row").collect()
    allocated_before = pa.total_allocated_bytes()
    rows = [
        row
        for entry in files
        for row in SequenceFile(str(output_dir / "sequences" / entry.file))
    ]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(files) > 1
    assert {len(ids) for ids, _ in rows} == {64}
    unpadded = chain.from_iterable(ids[mask.to_pylist()] for ids, mask in rows)
    assert list(unpadded) == unpack_token_ids(
        b"".join(row.token_ids for row in stored_docs)
    )


def test_write_token_files_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(tmp_path), Vocabulary.load(spark, end_id=0)
        )
