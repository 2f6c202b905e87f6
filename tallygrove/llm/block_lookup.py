"""Score texts against a model that grows with the corpus, without exploding to one row per token.

Each text maps to a list of keys, such as words or byte n-grams, and its score is the sum of their values in a lookup
table. The table is too large to broadcast, and a per-token join would shuffle many times the corpus size. Instead,
documents are grouped into blocks of several megabytes; each block looks up its distinct keys and is scored against
the results. Even the most frequent key is then looked up only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.arrays import iter_text_chunks
from tallygrove.llm.columns import select_id_and_text, sanitize_text
from tallygrove.llm.runtime import Batches, ScratchWorkspace, map_batches

BLOCK_BYTES = 16 << 20

# Maps each text in a column to a non-empty list of keys.
KeyExtractor = Callable[[pa.Array], pa.ListArray]


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return the ``count`` of each ``key`` across all texts, pre-aggregating per block before the shuffle."""

    def count_per_block(batches: Batches) -> Batches:
        for _, chunks in groupby(
            _iter_block_chunks(batches, BLOCK_BYTES), itemgetter(0)
        ):
            yield from _count_block_keys(
                map(itemgetter(1), chunks), extract_keys
            ).to_batches()

    partial_counts = map_batches(
        docs.select(sanitize_text()), count_per_block, f"key {key_type}, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


class TextBlocks:
    """The rows of ``docs``, each with a unique ``row_id``, materialized in blocks of about ``block_bytes`` of text."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        def assign_blocks(batches: Batches) -> Batches:
            for block_id, chunk in _iter_block_chunks(batches, block_bytes):
                yield chunk.append_column(
                    "block", pa.array(np.full(len(chunk), block_id))
                )

        df = map_batches(
            select_id_and_text(docs),
            assign_blocks,
            "doc_id long, text string, block long",
        ).withColumns(
            {
                "row_id": F.monotonically_increasing_id(),
                "block": F.shiftleft(F.spark_partition_id().cast("bigint"), 32)
                + F.col("block"),
            }
        )
        self._rows = ScratchWorkspace(docs.sparkSession).materialize(df, "blocks")

    def requests(self, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
        """Return the keys to look up, as one row per distinct ``key`` in each ``block``."""

        def emit_block_keys(batches: Batches) -> Batches:
            chunks = (
                (block_id, chunk)
                for batch in batches
                for block_id in batch["block"].unique().to_pylist()
                for chunk in iter_text_chunks(
                    [batch.filter(pc.equal(batch["block"], block_id))]
                )
            )
            for block_id, group in groupby(chunks, itemgetter(0)):
                keys = _count_block_keys(map(itemgetter(1), group), extract_keys)["key"]
                yield from pa.table(
                    {"key": keys, "block": np.full(len(keys), block_id)}
                ).to_batches()

        return map_batches(
            self._rows.select("text", "block"),
            emit_block_keys,
            f"key {key_type}, block long",
        )

    def add_up(
        self, extract_keys: KeyExtractor, lookup_results: DataFrame
    ) -> DataFrame:
        """Return each row's key count (``n_keys``), match count (``n_found``) and sum of matched values (``total``).

        ``lookup_results`` holds the rows of ``requests`` that matched, each with its ``value``.
        """

        def score_block(rows: pa.Table, lookup: pa.Table) -> pa.Table:
            lookup_keys = lookup["key"].combine_chunks()
            values = np.append(lookup["value"].to_numpy(), 0.0)
            scored = []
            for chunk in iter_text_chunks(rows.to_batches()):
                key_lists = extract_keys(chunk["text"])
                keys = key_lists.flatten().dictionary_encode()
                offsets = key_lists.offsets.to_numpy().astype(np.int64)
                indices = (
                    pc.index_in(keys.dictionary, lookup_keys)
                    .fill_null(-1)
                    .to_numpy()
                    .take(keys.indices.to_numpy())
                )
                sums = {
                    "n_keys": np.diff(offsets),
                    "n_found": np.add.reduceat(
                        indices >= 0, offsets[:-1], dtype=np.int64
                    ),
                    "total": np.add.reduceat(values.take(indices), offsets[:-1]),
                }
                scored.append(
                    pa.record_batch(
                        {"row_id": chunk["row_id"], "doc_id": chunk["doc_id"], **sums}
                    )
                )
            return pa.Table.from_batches(scored)

        lookup_results = lookup_results.select(
            F.col("block").alias("asked_by"), "key", "value"
        )
        cogrouped = self._rows.groupBy("block").cogroup(
            lookup_results.groupBy("asked_by")
        )
        return cogrouped.applyInArrow(
            score_block,
            "row_id long, doc_id long, n_keys long, n_found long, total double",
        )


def _iter_block_chunks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    bytes_read = 0
    for chunk in iter_text_chunks(batches, limit=max(1, block_bytes // 16)):
        yield bytes_read // block_bytes, chunk
        bytes_read += chunk.nbytes


def _count_block_keys(
    chunks: Iterable[pa.RecordBatch], extract_keys: KeyExtractor
) -> pa.Table:
    counts = [
        pa.RecordBatch.from_struct_array(
            extract_keys(chunk["text"]).flatten().value_counts()
        )
        for chunk in chunks
    ]
    totals = (
        pa.Table.from_batches(counts)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return pa.table({"key": totals["values"], "count": totals["counts_sum"]})
