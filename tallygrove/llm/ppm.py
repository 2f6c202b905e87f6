"""Language model scoring with prediction by partial matching (PPM).

Each byte is predicted from the longest preceding context seen in training. If the byte never followed that context,
the model escapes to the next shorter one and excludes the bytes already ruled out. The escape count is the number
of distinct successors of the context, which is method C of Moffat, "Implementing the PPM data compression scheme",
IEEE Transactions on Communications 1990.

The context trie is a DataFrame of counts over all training text. It is never pruned, collected or broadcast.
A byte path is encoded as an integer with a leading 1 bit, so shifting out its last byte gives its context.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrove.llm.arrays import TextBuffer
from tallygrove.llm.block_lookup import TextBlocks, count_keys
from tallygrove.llm.runtime import ScratchWorkspace

# This byte never occurs in UTF-8, so it is safe to use as start padding and as the end-of-text marker.
_BOUNDARY = b"\xff"
_SYMBOLS = 256
_MAX_ORDER = 6


@dataclass(frozen=True)
class ContextTrie:
    """Stores a ``count`` per ``path``: a context of ``depth`` bytes (at most ``order``) plus the next byte."""

    edges: DataFrame
    order: int

    def save(self, path: str) -> None:
        self.edges.write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ContextTrie:
        edges = spark.read.parquet(path)
        return cls(edges, edges.agg(F.max("depth")).first()[0] or 0)


def train_ppm(docs: DataFrame, order: int = 4) -> ContextTrie:
    """Count each byte and end marker of ``text`` in all its contexts. Nulls count as empty; duplicates are included."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order lies between 0 and {_MAX_ORDER}")
    ngram_counts = count_keys(docs, partial(_byte_ngrams, order=order), "long")
    edges = (
        _with_suffixes(ngram_counts, order)
        .groupBy("depth", "path")
        .agg(F.sum("count").alias("count"))
    )
    return ContextTrie(
        ScratchWorkspace(docs.sparkSession).materialize(edges, "trie"), order
    )


def score_ppm(blocks: TextBlocks, trie: ContextTrie) -> DataFrame:
    """Return ``row_id``, ``doc_id``, ``score`` (log10 probability of the text and end marker) and ``bits_per_byte``.

    Each text is scored independently and in full, so identical texts get the same score. Null text is treated as
    empty, so only its end marker is scored. An empty trie gives a uniform distribution over all 256 symbols.
    """
    workspace = ScratchWorkspace(trie.edges.sparkSession)
    extract_ngrams = partial(_byte_ngrams, order=trie.order)
    requests = workspace.materialize(
        blocks.requests(extract_ngrams, "long"), "requests"
    )
    log_probs = _compute_log_probs(requests.select("key").distinct(), trie, workspace)
    total = F.col("total")
    return blocks.add_up(extract_ngrams, requests.join(log_probs, "key")).select(
        "row_id",
        "doc_id",
        total.alias("score"),
        (-total / log10(2) / F.col("n_keys")).alias("bits_per_byte"),
    )


def _byte_ngrams(column: pa.Array, order: int) -> pa.ListArray:
    """Encode each byte and end marker of each text, together with the preceding ``order`` bytes, as one integer."""
    texts = TextBuffer.of(column, before=_BOUNDARY * order, after=_BOUNDARY)
    is_valid_start = np.ones(len(texts.data), bool)
    for offset_from_end in range(1, order + 1):
        is_valid_start[texts.bounds[1:] - offset_from_end] = False
    ngrams = texts.eight_bytes().view(">u8").astype(np.uint64)[
        is_valid_start
    ] >> np.uint64(8 * (7 - order))
    offsets = texts.bounds - order * np.arange(len(texts.bounds))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ngrams.view(np.int64))


def _suffix(ngram: Column, depth: Column) -> Column:
    """Return the trie path for the last symbol of ``ngram`` with ``depth`` bytes of context."""
    leading_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), 8 * (depth + 1))
    return ngram.bitwiseAND(leading_bit - 1).bitwiseOR(leading_bit)


def _with_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    exploded = ngrams.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    return exploded.withColumn("path", _suffix(F.col("key"), F.col("depth")))


def _aggregate_contexts(edges: DataFrame) -> DataFrame:
    """Compute the ``total`` count and the number of distinct successors (``followers``) for each ``context``.

    ``ruled_out`` is the exclusion count: the total count of those successors in the next shorter context.
    """
    lower_order = edges.select(
        F.col("path").alias("shorter"), F.col("count").alias("shorter_count")
    )
    joined = edges.withColumn(
        "shorter", _suffix(F.col("path"), F.col("depth") - 1)
    ).join(lower_order, "shorter", "left")
    return joined.groupBy(F.shiftright("path", 8).alias("context")).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("followers"),
        F.sum("shorter_count").alias("ruled_out"),
    )


def _compute_log_probs(
    ngrams: DataFrame, trie: ContextTrie, workspace: ScratchWorkspace
) -> DataFrame:
    """Compute ``value``, the log10 probability of the last symbol of each ``key`` given the preceding symbols.

    Every successor of a context is also a successor of its suffixes, so exclusion only needs the next longer context.
    """
    context_stats = (
        _with_suffixes(ngrams, trie.order)
        .withColumn("context", F.shiftright("path", 8))
        .join(
            workspace.materialize(_aggregate_contexts(trie.edges), "contexts"),
            "context",
            "left",
        )
        .join(trie.edges.drop("depth"), "path", "left")
        .fillna(0)
    )

    def get_higher_order(col_name: str) -> Column:
        return F.lead(col_name, 1, 0).over(Window.partitionBy("key").orderBy("depth"))

    count = F.col("count")
    escape_count = F.col("followers") - get_higher_order("followers")
    weight = F.when(count > 0, count).otherwise(escape_count)
    is_context_used = (get_higher_order("count") == 0) & (escape_count > 0)
    context_log_prob = F.when(
        is_context_used,
        F.log10(
            weight / (F.col("total") - get_higher_order("ruled_out") + escape_count)
        ),
    ).otherwise(0.0)
    unseen_log_prob = F.when(
        (F.col("depth") == 0) & (count == 0), -F.log10(_SYMBOLS - F.col("followers"))
    ).otherwise(0.0)
    terms = context_stats.select(
        "key", (context_log_prob + unseen_log_prob).alias("value")
    )
    return workspace.materialize(
        terms.groupBy("key").agg(F.sum("value").alias("value")), "chances"
    )
