"""Compute word shingles and count those that are unique to one text in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.arrays import (
    counts_to_offsets,
    hash_words,
    mix64,
    concat_ranges,
    run_offsets,
    sorted_unique_per_segment,
    iter_text_chunks,
)
from tallygrove.llm.runtime import Batches, map_batches
from tallygrove.session import get_shuffle_partitions

# A shingle is shuffled as one 64-bit entry: the high bits of its hash and its set's offset in a page of consecutive ids.
_OFFSET_BITS = 12
_PAGE_BITS = _OFFSET_BITS - 1
_OFFSET_MASK = np.uint64((1 << _OFFSET_BITS) - 1)
_SHARED_SENTINEL = _OFFSET_MASK
_MAX_BUFFERED_ENTRIES = 2_000_000


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of ``width`` words.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``shingle_set`` as sorted 64-bit hashes, along with the per-text offsets."""
    word_hashes, text_offsets = hash_words(pc.ascii_lower(column))
    lengths = np.diff(text_offsets)
    # Zero-pad each text so that a short text still fills one shingle.
    starts = text_offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + width * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(lengths - (width - 1), lengths > 0)
    return sorted_unique_per_segment(
        mix64(window_hashes[concat_ranges(starts, counts)]), counts_to_offsets(counts)
    )


def count_unshared_shingles(sets: DataFrame, width: int) -> DataFrame:
    """Count the shingles of each ``text`` that occur in no other row, returned as ``private`` per ``set_id``.

    Sets with no such shingles are omitted. ``sets`` must also have a ``size`` column, and its ids should form long
    consecutive runs. Hash collisions can cause undercounting but never overcounting. Entries are shuffled as packed
    arrays at eight bytes each, and repeated shingles are deduplicated map-side.
    """
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    num_shards = num_partitions * ceil(
        (sets.agg(F.sum("size")).first()[0] or 1)
        / num_partitions
        / _MAX_BUFFERED_ENTRIES
    )

    def shard_entries(batches: Batches) -> Batches:
        shard_starts = (
            np.arange(num_shards, dtype=np.uint64)
            * np.uint64(((1 << 64) - 1) // num_shards)
            & ~_OFFSET_MASK
        )
        for page, entries in _iter_pages(batches, width):
            entries.sort()
            hash_runs = run_offsets(entries >> _OFFSET_BITS)
            entries = entries[hash_runs[:-1]]
            entries[np.diff(hash_runs) > 1] |= _SHARED_SENTINEL
            offsets = np.append(np.searchsorted(entries, shard_starts), len(entries))
            columns = {
                "shard": np.arange(num_shards),
                "page": np.full(num_shards, page),
                "entries": _pack_binary(entries, offsets),
            }
            yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    sharded = map_batches(
        sets.select("set_id", "text"),
        shard_entries,
        "shard long, page long, entries binary",
    )
    # Hash partitioning on the shard id would give some tasks several shards and others none.
    partitioned = sharded.withColumn(
        "shard", F.col("shard").cast("int")
    ).repartitionById(num_partitions, "shard")
    shard_counts = partitioned.groupBy("shard").applyInArrow(
        _count_unshared_in_shard, "page long, tallies binary"
    )
    return shard_counts.groupBy("page").applyInArrow(
        _merge_shard_counts, "set_id long, private long"
    )


def _iter_pages(batches: Batches, width: int) -> Iterator[tuple[int, np.ndarray]]:
    page, buffer = 0, []
    for chunk in iter_text_chunks(batches):
        ids = chunk["set_id"].to_numpy()
        hashes, offsets = shingle_hashes(chunk["text"], width)
        entries = hashes & ~_OFFSET_MASK | np.repeat(
            ids % (1 << _PAGE_BITS), np.diff(offsets)
        ).view(np.uint64)
        for start, end in pairwise(run_offsets(ids >> _PAGE_BITS)):
            if buffer and (
                ids[start] >> _PAGE_BITS != page
                or sum(map(len, buffer)) >= _MAX_BUFFERED_ENTRIES
            ):
                yield page, np.concatenate(buffer)
                buffer = []
            page = ids[start] >> _PAGE_BITS
            buffer.append(entries[offsets[start] : offsets[end]])
    if buffer:
        yield page, np.concatenate(buffer)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (values.itemsize * offsets).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_binary(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _count_unshared_in_shard(shard: pa.Table) -> pa.Table:
    """Count unshared entries per set in each page, packed with the count in the high bits and the offset in the low."""
    entries = _unpack_binary(shard["entries"])
    hashes = entries >> _OFFSET_BITS
    sorted_hashes = np.sort(hashes)
    is_shared = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).to_numpy(zero_copy_only=False)
    pages, page_index = np.unique(shard["page"].to_numpy(), return_inverse=True)
    set_keys = np.repeat(
        page_index.astype(np.uint64) << _OFFSET_BITS,
        pc.binary_length(shard["entries"]).to_numpy() // 8,
    )
    set_keys |= entries & _OFFSET_MASK
    set_keys, counts = np.unique(
        set_keys[~is_shared & (entries & _OFFSET_MASK != _SHARED_SENTINEL)],
        return_counts=True,
    )
    page_runs = run_offsets(set_keys >> _OFFSET_BITS)
    packed_counts = counts.astype(np.uint64) << _OFFSET_BITS | set_keys & _OFFSET_MASK
    return pa.table(
        {
            "page": pages[set_keys[page_runs[:-1]] >> _OFFSET_BITS],
            "tallies": _pack_binary(packed_counts, page_runs),
        }
    )


def _merge_shard_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << _PAGE_BITS, np.uint64)
    for batch in batches:
        packed_counts = _unpack_binary(batch["tallies"])
        np.add.at(totals, packed_counts & _OFFSET_MASK, packed_counts >> _OFFSET_BITS)
    offsets = np.flatnonzero(totals)
    yield pa.record_batch(
        {
            "set_id": (key[0].as_py() << _PAGE_BITS) + offsets,
            "private": totals[offsets].view(np.int64),
        }
    )
