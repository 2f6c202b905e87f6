"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

from __future__ import annotations

from math import log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.block_lookup import TextBlocks, count_keys
from tallygrove.llm.runtime import ScratchWorkspace


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` per token ``key``. Tokens are ASCII-lowercased words plus an empty end-of-text token."""
    return ScratchWorkspace(docs.sparkSession).materialize(
        count_keys(docs, _tokenize, "string"), "tokens"
    )


def score_unigrams(blocks: TextBlocks, counts: DataFrame) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and the log10 ``base_score`` per row.

    A null or empty text has only the end-of-text token. All out-of-vocabulary words share one extra vocabulary entry.
    """
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    log_counts = (
        blocks.requests(_tokenize, "string")
        .join(counts, "key")
        .withColumn("value", F.log10(F.col("count") + 1))
    )
    scores = blocks.add_up(_tokenize, log_counts).select(
        "row_id",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_found").alias("n_known"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (F.col("total") - F.col("n_keys") * log10(total_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    return ScratchWorkspace(counts.sparkSession).materialize(scores, "scores")


def _tokenize(column: pa.Array) -> pa.ListArray:
    """Split texts into words, appending a space to produce the empty end token. Empty text yields only that token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(column))
    space = pa.scalar(" ", column.type)
    empty = pa.scalar("", column.type)
    terminated = pc.if_else(
        pc.equal(trimmed, empty),
        trimmed,
        pc.binary_join_element_wise(trimmed, empty, space),
    )
    return pc.ascii_split_whitespace(terminated)
