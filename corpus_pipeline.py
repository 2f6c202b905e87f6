"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.llm import jaccard_join, line_dedup, mixing, packing, quality_rules
from tallygrove.llm.queries import PACKING_END_ID, SOURCE_WEIGHTS
from tallygrove.llm.runtime import ScratchWorkspace
from tallygrove.llm.tables import read_documents
from tallygrove.llm.tokenizing import Vocabulary


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones. Duplicate rows get the same result."""
    return quality_rules.filter_by_quality(docs, quality_rules.fit_references(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words as a result.

    Null and blank texts pass through unchanged, null ids sort first, and duplicate rows get the same result.
    """
    return line_dedup.remove_duplicate_lines(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Identical rows count as duplicates. Texts with no words are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights of 5, 2 and 1, assigned round-robin. Null counts as a source.

    Texts with no words are never sampled, and duplicate rows count as separate documents.
    """
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS)
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. A null text yields only the end token."""
    return packing.pack_documents(docs, Vocabulary.load(spark, PACKING_END_ID))


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    workspace = ScratchWorkspace(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir), name)
    return docs
