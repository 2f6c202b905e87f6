"""NumPy views of Arrow text columns, for vectorized processing of about a megabyte of text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def sorted_unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate ``values`` within each segment of ``offsets``, and return them with their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``limit`` bytes of ``column``, not counting each chunk's last row."""
    for batch in batches:
        starts = counts_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)[:-1]
        for start, end in pairwise(run_offsets(starts // limit).tolist()):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, before: bytes = b"", after: bytes = b""
    ) -> TextBuffer:
        """Build a buffer from a column without nulls, adding prefix ``before`` and suffix ``after`` to each text."""
        column = column.cast(pa.large_binary())
        if before or after:
            prefix, suffix, separator = (
                pa.scalar(part, column.type) for part in (before, after, b"")
            )
            column = pc.binary_join_element_wise(prefix, column, suffix, separator)
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def eight_bytes(self) -> np.ndarray:
        """Return the eight-byte sliding window at each position as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        windows = self.eight_bytes()
        lengths = ends - starts
        hashes = mix64(
            windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        if len(long_spans := np.flatnonzero(lengths > 8)):
            counts = (lengths[long_spans] - 1) // 8
            span_ids = np.repeat(long_spans, counts)
            offsets = 8 * concat_ranges(np.ones_like(counts), counts)
            parts = (
                windows[starts[span_ids] + offsets]
                & _BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
            )
            hashes[long_spans] += np.add.reduceat(
                mix64(mix64(parts) + offsets.astype(np.uint64)),
                counts_to_offsets(counts)[:-1],
            )
        return mix64(hashes)


def hash_words(
    column: pa.Array, separators: bytes = b" \t\n\x0b\x0c\r"
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on ``separators`` and return a 64-bit hash per word, plus each text's offsets into the hashes."""
    texts = TextBuffer.of(column, after=separators[:1])
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(texts.data), prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return texts.span_hashes(starts, ends), np.searchsorted(starts, texts.bounds)
