"""Store token ids as Arrow stream files that a trainer can memory-map for zero-copy access.

A token directory contains::

    sequences/*.arrows    the concatenated token ids of a range of documents, split into fixed-length rows
    manifest/             a Parquet table with one row per file, including its global token and row offsets

Each row of a file has ``input_ids`` and ``attention_mask``, both fixed-size lists. ``doc_ids`` and ``doc_ends``
record the documents that end in that row. Only the last row of a file is padded, and the mask is false for padding.

Each task attempt writes its own file, and only files listed in the manifest are part of the dataset, so failed or
duplicate attempts do not affect the result.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrove.llm.columns import select_id_and_text
from tallygrove.llm.runtime import Batches, ScratchWorkspace, map_batches
from tallygrove.llm.tokenizing import TOKEN_TYPE, Vocabulary
from tallygrove.session import get_shuffle_partitions
from tallygrove.sources.filesystem import ManagedFolder, StorePath, write_and_read

PAD_ID = 0


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    length: int = 2048,
    batch_rows: int = 256,
) -> DataFrame:
    """Tokenize ``docs`` in ascending ``doc_id`` order, write them to a new ``output_dir``, and return the manifest.

    Token ids use two bytes if the vocabulary fits and four otherwise. A null or empty text produces only the
    end-of-document id, and a long text spans multiple rows. Null ids sort first, ties on id are broken by a hash of
    the text, and duplicate rows are preserved. Other columns are ignored. Empty input produces no token files.
    """
    spark = docs.sparkSession
    sequences_uri = ManagedFolder(
        spark, f"{ManagedFolder(spark, output_dir).uri()}/sequences"
    ).uri()
    id_dtype = np.dtype("<u2") if vocabulary.size <= 1 << 16 else TOKEN_TYPE

    def write_partition(batches: Batches) -> Batches:
        output_batches = _sequence_batches(
            vocabulary.encode(batches), length, batch_rows, id_dtype
        )
        if (first_batch := next(output_batches, None)) is None:
            return
        entry = {
            "file": f"{uuid.uuid4().hex}.arrows",
            "n_rows": 0,
            "n_tokens": 0,
            "n_documents": 0,
        }
        filesystem, path = _resolve_filesystem(f"{sequences_uri}/{entry['file']}")
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], output_batches):
                writer.write_batch(batch)
                entry["n_rows"] += len(batch)
                entry["n_tokens"] += batch["attention_mask"].values.true_count
                entry["n_documents"] += len(batch["doc_ids"].values)
        yield pa.RecordBatch.from_pylist([entry])

    # Including the source partition id lets range partitioning split a large group of identical rows.
    keyed = select_id_and_text(docs).withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = keyed.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    files = map_batches(
        sorted_docs,
        write_partition,
        "file string, n_rows long, n_tokens long, n_documents long",
    )
    with ScratchWorkspace(spark) as workspace:
        files = workspace.materialize(
            files.withColumn("file_no", F.spark_partition_id()), "files"
        )
        # An unpartitioned window is safe: there is one row per shuffle partition, regardless of corpus size.
        window = Window.orderBy("file_no")
        offsets = {
            f"first_{unit}": F.sum(f"n_{unit}s").over(window) - F.col(f"n_{unit}s")
            for unit in ("row", "token")
        }
        return write_and_read(files.withColumns(offsets), f"{output_dir}/manifest")


def read_token_documents(spark: SparkSession, token_dir: str) -> DataFrame:
    """Reconstruct the tokenized documents from the files in a token directory.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and ``token_ids`` encoded as
    little-endian unsigned 32-bit integers.
    """
    sequences_uri = StorePath(spark, f"{token_dir}/sequences").uri()

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _resolve_filesystem(f"{sequences_uri}/{entry['file']}")
            with filesystem.open_input_stream(path) as source:
                yield from _document_batches(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    manifest = spark.read.parquet(f"{token_dir}/manifest").repartitionById(
        get_shuffle_partitions(spark), "file_no"
    )
    return map_batches(
        manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


class SequenceFile:
    """Random-access reader for one local token file, for use in a trainer. Opening it reads only the batch headers."""

    def __init__(self, path: str) -> None:
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._rows = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a row's input ids and attention mask as views of the memory-mapped file."""
        batch_index, offset = divmod(range(self._rows)[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][offset].values.to_numpy(),
            batch["attention_mask"][offset].values,
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _sequence_batches(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    length: int,
    batch_rows: int,
    id_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Split a stream of encoded documents into batches of ``batch_rows`` rows; only the last may have fewer."""
    tokens_per_batch = length * batch_rows
    ids = np.empty(0, id_dtype)
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    for new_doc_ids, new_ids, offsets in encoded:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        ends = np.concatenate([ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, new_ids.astype(id_dtype)])
        while len(ids) >= tokens_per_batch:
            num_complete = np.searchsorted(ends, tokens_per_batch, side="right")
            yield _sequence_batch(
                ids[:tokens_per_batch],
                doc_ids[:num_complete],
                ends[:num_complete],
                length,
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[num_complete:]
            ends = ends[num_complete:] - tokens_per_batch
    if len(ids):
        yield _sequence_batch(ids, doc_ids, ends, length)


def _sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=PAD_ID)
    row_offsets = pa.array(
        np.searchsorted(ends, np.arange(0, len(padded) + 1, length), side="right"),
        pa.int32(),
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), length
            ),
            "doc_ids": pa.ListArray.from_arrays(row_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                row_offsets, pa.array((ends - 1) % length + 1, pa.int32())
            ),
        }
    )


def _document_batches(
    batches: Iterable[pa.RecordBatch], first_token: int
) -> Iterator[pa.RecordBatch]:
    remainder = np.empty(0, TOKEN_TYPE)
    for batch in batches:
        input_ids = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        ends = (
            doc_ends.value_parent_indices().to_numpy() * input_ids.type.list_size
            + doc_ends.flatten().to_numpy()
        )
        offsets = np.concatenate([[0], len(remainder) + ends])
        ids = np.concatenate(
            [
                remainder,
                input_ids.flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy(),
            ]
        )
        buffers = [
            None,
            pa.py_buffer((TOKEN_TYPE.itemsize * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.Array.from_buffers(pa.binary(), len(ends), buffers),
            }
        )
        remainder = ids[offsets[-1] :]
        first_token = first_token + offsets[-1]
