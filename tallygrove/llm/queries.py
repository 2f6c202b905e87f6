"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.llm import (
    classifier,
    html_text,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    ppm,
    quality_rules,
    spot_signatures,
    token_files,
    unigrams,
)
from tallygrove.llm.block_lookup import TextBlocks
from tallygrove.llm.tables import read_documents, read_labels, read_pages
from tallygrove.llm.tokenizing import TOKEN_TYPE, Vocabulary
from tallygrove.sources.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 0


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold, so they are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus from each document."""
    return line_dedup.deduplicate_lines(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    sequences = packing.pack_documents(
        read_documents(spark, data_dir), Vocabulary.load(spark, PACKING_END_ID)
    )
    byte_offset, byte_length = (
        (TOKEN_TYPE.itemsize * F.col(name)).cast("int") for name in ("offset", "length")
    )
    checksum = F.crc32(F.substring("token_ids", byte_offset + 1, byte_length))
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        checksum.alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose spot signatures have a Jaccard similarity of at least 75%."""
    docs = read_documents(spark, data_dir)
    return spot_signatures.match_documents(
        docs, spots=spot_signatures.fit_anchor_words(docs)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    blocks = TextBlocks(docs)
    train_docs = docs.filter(~is_held_out)
    baseline = unigrams.score_unigrams(blocks, unigrams.count_tokens(train_docs))
    scores = ppm.score_ppm(blocks, ppm.train_ppm(train_docs)).join(baseline, "row_id")
    return scores.withColumn("held_out", is_held_out).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with round-robin source weights of 5, 2 and 1 and at most three epochs."""
    return mixing.mix_sources(
        read_documents(spark, data_dir), mixing.round_robin_weights(SOURCE_WEIGHTS)
    ).shares()


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, read them back, and return each document's offset and checksum."""
    output_dir = scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        Vocabulary.load(spark, TOKEN_FILE_END_ID),
    )
    token_docs = token_files.read_token_documents(spark, output_dir)
    return token_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using language references fitted on the full corpus."""
    docs = read_documents(spark, data_dir)
    return quality_rules.evaluate_quality(docs, quality_rules.fit_references(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingles have a Jaccard similarity of at least 75%."""
    return jaccard_join.similarity_components(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    labels = (
        read_labels(spark, data_dir)
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    score = F.col("probabilities")[1]
    return classifier.classify(docs, classifier.fit_classifier(docs, labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate and markup."""
    return html_text.extract_main_text(
        read_pages(spark, data_dir).select("page_id", "url", "html")
    )
