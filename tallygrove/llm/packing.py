"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task keeps a fixed number of bins open. A document goes into the open bin with the tightest fit; if it fits
none, the fullest bin is emitted and replaced with a new one. See Csirik and Johnson, "Bounded space on-line bin
packing: best is better than first", Algorithmica 2001. This step only splits documents that exceed the sequence
length. Bins still open when the tasks finish are then merged into full ones, and only those bins are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import islice, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallygrove.llm.columns import select_id_and_text, integer_divide
from tallygrove.llm.runtime import Batches, ScratchWorkspace, map_batches
from tallygrove.llm.tokenizing import TOKEN_TYPE, Vocabulary

_ID_BYTES = TOKEN_TYPE.itemsize
_TASKS_PER_MERGE = 16
_BINS_PER_BATCH = 512

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_BIN_SCHEMA = pa.schema(
    [
        ("n_tokens", pa.int64()),
        ("token_ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
    ]
)


@dataclass(frozen=True, slots=True)
class Piece:
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, offset: int, length: int) -> Piece:
        return replace(
            self,
            start=self.start + offset,
            ids=self.ids[_ID_BYTES * offset : _ID_BYTES * (offset + length)],
        )


@dataclass(slots=True)
class SequenceBin:
    """A training sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece)


def pack_best_fit(
    documents: Iterable[Piece], length: int, open_windows: int
) -> Iterator[tuple[SequenceBin, bool]]:
    """Yield ``(bin, is_leftover)`` as each bin closes. Leftovers are the bins still open at the end of the input."""
    by_capacity = attrgetter("room")
    open_bins: list[SequenceBin] = []
    for document in documents:
        for offset in range(0, len(document), length):
            piece = document.part(offset, length)
            index = bisect_left(open_bins, len(piece), key=by_capacity)
            seq_bin = (
                open_bins.pop(index) if index < len(open_bins) else SequenceBin(length)
            )
            seq_bin.add(piece)
            if not seq_bin.room:
                yield seq_bin, False
                continue
            if len(open_bins) == open_windows:
                yield open_bins.pop(0), False
            insort(open_bins, seq_bin, key=by_capacity)
    for seq_bin in open_bins:
        yield seq_bin, True


def merge_leftovers(pieces: Iterable[Piece], length: int) -> Iterator[SequenceBin]:
    """Concatenate pieces into bins, splitting them at bin boundaries. Only the last bin may be partially filled."""
    seq_bin = SequenceBin(length)
    for piece in pieces:
        while len(piece) >= seq_bin.room:
            head = piece.part(0, seq_bin.room)
            seq_bin.add(head)
            yield seq_bin
            seq_bin = SequenceBin(length)
            piece = piece.part(len(head), length)
        if len(piece):
            seq_bin.add(piece)
    if seq_bin.pieces:
        yield seq_bin


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, open_windows: int = 128
) -> DataFrame:
    """Pack ``docs`` into one row per sequence of at most ``length`` tokens. Each token is in exactly one sequence.

    The output columns are a unique ``sequence_id``, ``n_tokens``, the unpadded ``token_ids`` as little-endian
    unsigned 32-bit integers, and ``pieces``. Each piece records its ``doc_id``, ``start`` in the document,
    ``length``, the document's token count ``doc_tokens``, and ``offset`` in the sequence.

    Null or empty text is encoded as just the end-of-text token. Null ids are passed through, duplicate rows are
    packed once per occurrence, and other columns are ignored. Best-fit ties go to the least recently updated bin.
    Empty input produces no sequences.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("packing needs at least one open window of at least one token")

    def pack_partition(batches: Batches) -> Batches:
        documents = (
            Piece(doc_id, end - start, 0, token_ids[start:end].tobytes())
            for doc_ids, token_ids, bounds in vocabulary.encode(batches)
            for doc_id, (start, end) in zip(
                doc_ids.to_pylist(), pairwise(bounds.tolist()), strict=True
            )
        )
        closed_bins = pack_best_fit(documents, length, open_windows)
        while chunk := list(islice(closed_bins, _BINS_PER_BATCH)):
            bins, is_leftover = zip(*chunk, strict=True)
            yield _to_record_batch(bins).append_column(
                "leftover", pa.array(is_leftover)
            )

    def merge_group(leftovers: pa.Table) -> pa.Table:
        leftovers = leftovers.sort_by("sequence_id")
        merged = pa.table(
            _to_record_batch(merge_leftovers(_iter_pieces(leftovers), length))
        )
        return merged.append_column(
            "sequence_id", leftovers["sequence_id"][: len(merged)]
        )

    packed = map_batches(
        select_id_and_text(docs),
        pack_partition,
        from_arrow_schema(_BIN_SCHEMA).add("leftover", "boolean"),
    ).withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "merge_group": integer_divide(F.spark_partition_id(), _TASKS_PER_MERGE),
        }
    )
    # A recomputed task may see its rows in a different order, so materialize the bins before splitting off leftovers.
    packed = ScratchWorkspace(docs.sparkSession).materialize(packed, "windows")
    leftovers = packed.where("leftover").groupBy("merge_group")
    merged = leftovers.applyInArrow(
        merge_group, from_arrow_schema(_BIN_SCHEMA).add("sequence_id", "long")
    )
    return (
        packed.where("NOT leftover")
        .select("sequence_id", *_BIN_SCHEMA.names)
        .unionByName(merged)
    )


def with_input_ids(
    sequences: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Replace ``token_ids`` with ``input_ids``, an array of ``n_tokens`` ids right-padded to ``length``."""

    @F.arrow_udf("array<int>")
    def pad_token_ids(column: pa.Array) -> pa.Array:
        padding = pad_id.to_bytes(_ID_BYTES, "little") * length
        input_ids = np.frombuffer(
            b"".join(packed + padding[len(packed) :] for packed in column.to_pylist()),
            "<i4",
        )
        return pa.FixedSizeListArray.from_arrays(input_ids, length)

    return sequences.withColumn("input_ids", pad_token_ids("token_ids")).drop(
        "token_ids"
    )


def _to_record_batch(bins: Iterable[SequenceBin]) -> pa.RecordBatch:
    rows = []
    for seq_bin in bins:
        offset, pieces = 0, []
        for piece in seq_bin.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
            )
            offset += len(piece)
        rows.append(
            {
                "n_tokens": offset,
                "token_ids": b"".join(piece.ids for piece in seq_bin.pieces),
                "pieces": pieces,
            }
        )
    return pa.RecordBatch.from_pylist(rows, _BIN_SCHEMA)


def _iter_pieces(bins: pa.Table) -> Iterator[Piece]:
    for token_ids, pieces in zip(
        bins["token_ids"].to_pylist(), bins["pieces"].to_pylist(), strict=True
    ):
        for piece in pieces:
            start = piece["offset"]
            end = piece["offset"] + piece["length"]
            yield Piece(
                piece["doc_id"],
                piece["doc_tokens"],
                piece["start"],
                token_ids[_ID_BYTES * start : _ID_BYTES * end],
            )
