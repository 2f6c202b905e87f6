"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

A byte-level vocabulary never merges the end of a word with the following whitespace, so a text can be split at those
boundaries and its pieces encoded independently. About 90% of pieces are cache hits, and only the misses are sent to
the tokenizer. Other vocabulary types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallygrove.errors import SetupError
from tallygrove.llm.arrays import (
    TextBuffer,
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 32
_PIECES_PER_CALL = 256
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file broadcast to the executors, with the end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, end_id: int, path: str | None = None
    ) -> Vocabulary:
        """Load the vocabulary from ``path``, which defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise SetupError(
                    "name a vocabulary file, or set TOKENIZER_DIR to the folder that holds them"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        definition = Path(path).read_text(encoding="utf-8")
        size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
        return cls(spark.sparkContext.broadcast(definition), size, end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, flat token ids and per-document offsets for each chunk of ``doc_id`` and ``text``."""
        encoder = _get_encoder(self.definition.value)
        for chunk in iter_text_chunks(batches, limit=2 << 20):
            ids, offsets = encoder.encode(chunk["text"])
            yield chunk["doc_id"], np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


class _WholeTextEncoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                column.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_TYPE), counts_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


class _PieceEncoder(_WholeTextEncoder):
    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known: dict[bytes, bytes] = {}
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBuffer.of(column)
        offsets = _piece_offsets(texts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_TYPE.itemsize
        )
        indices = pieces.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), TOKEN_TYPE)[
            concat_ranges(counts_to_offsets(counts)[indices], counts[indices])
        ]
        return (
            ids,
            counts_to_offsets(counts[indices])[np.searchsorted(offsets, texts.bounds)],
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._tokenize([pieces[index] for index in cache_misses]),
            strict=True,
        ):
            encoded[index] = ids
            if len(pieces[index]) <= _MAX_CACHED_PIECE_BYTES:
                self._known[pieces[index]] = ids
        # Frequent pieces are cached early, so evict the most recently added entries first.
        while len(self._known) > _MAX_CACHED_PIECES:
            self._known.popitem()
        return encoded

    def _tokenize(self, pieces: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [[piece.decode() for piece in batch]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, TOKEN_TYPE)
            piece_offsets = counts_to_offsets(np.fromiter(map(len, batch), np.int64))
            id_offsets = (
                TOKEN_TYPE.itemsize
                * np.searchsorted(
                    counts_to_offsets(self._token_bytes[ids]), piece_offsets
                )
            ).tolist()
            yield from map(
                ids.tobytes().__getitem__, map(slice, id_offsets, id_offsets[1:])
            )


def _piece_offsets(texts: TextBuffer) -> np.ndarray:
    """Return split offsets: text boundaries, plus each space or newline known to follow a non-whitespace character."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _splits_at_spaces(definition: str) -> bool:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_safe = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_are_safe
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _WholeTextEncoder:
    """Return one shared encoder per Python worker, so that its cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        _PieceEncoder(definition)
        if _splits_at_spaces(definition)
        else _WholeTextEncoder(definition)
    )
