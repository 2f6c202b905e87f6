"""A fastText-style text classifier based on averaged subword embeddings.

Words, word bigrams and byte n-grams of length three to five are hashed into an embedding table. A document is the
mean of its embeddings, with the three feature groups weighted equally, and a softmax layer maps that to class
probabilities. See Joulin et al., "Bag of tricks for efficient text classification", EACL 2017.

Training runs stochastic gradient descent in NumPy, streaming a sample of at most ``ClassifierSettings.max_examples``
labelled documents through a single task. Inference reads every document in full and needs no shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.llm.arrays import TextBuffer, hash_words, iter_text_chunks
from tallygrove.llm.columns import select_id_and_text
from tallygrove.llm.runtime import Batches, map_batches
from tallygrove.sources.filesystem import StorePath
from tallygrove.sources.scratch import ScratchFolder

_NGRAM_SIZES = (3, 4, 5)
_CHUNK_BYTES = 1 << 18
_MAX_EPOCHS = 50
# Averaging gives each feature a tiny gradient, so scale up the embedding learning rate to compensate.
_EMBEDDING_GAIN = 1000
# The Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters. The embedding table is ``2 ** bucket_bits`` by ``dimensions`` for any corpus, 8 MB by default.

    Small samples are trained for more than ``epochs`` epochs, up to 50, to reach ``min_steps`` SGD steps.
    """

    classes: int = 2
    bucket_bits: int = 18
    dimensions: int = 8
    max_examples: int = 10_000
    epochs: int = 2
    min_steps: int = 3_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket, plus the weights and biases of the softmax layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> SubwordModel:
        return cls(**np.load(io.BytesIO(content)))

    def save(self, spark: SparkSession, path: str) -> None:
        StorePath(spark, path).write_bytes(self.to_bytes())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordModel:
        return cls.from_bytes(
            spark.read.format("binaryFile").load(path).first().content
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> SubwordModel:
    """Train a classifier on the texts in ``docs`` and the zero-based ``label`` in ``labels``, joined on ``doc_id``.

    Null ids and null or out-of-range labels are dropped. Rows are deduplicated, an id with two labels is an example
    of both classes, and an id with several texts uses the lexicographically smallest. Null text is treated as empty.
    With no examples the model predicts a uniform distribution. Training is deterministic for the same rows and seed.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.filter(F.col("label").isin(*range(settings.classes))).select(
        "doc_id", F.col("label").cast("int")
    )
    matched_labels = valid_labels.distinct().join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    sample = matched_labels.orderBy(
        F.xxhash64(F.lit(settings.seed), "doc_id", "label")
    ).limit(settings.max_examples)
    examples = (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        examples = scratch.materialize(examples, "examples")
        if not (num_examples := examples.count()):
            return _train_sgd([], 0, settings)
        epochs = max(
            settings.epochs, min(ceil(settings.min_steps / num_examples), _MAX_EPOCHS)
        )

        def train(batches: Batches) -> Batches:
            labelled_features = (
                example
                for chunk in iter_text_chunks(batches, limit=_CHUNK_BYTES)
                for example in zip(
                    _extract_features(chunk["text"], settings.bucket_bits),
                    chunk["label"].to_pylist(),
                    strict=True,
                )
            )
            yield pa.record_batch(
                {
                    "model": [
                        _train_sgd(
                            labelled_features, epochs * num_examples, settings
                        ).to_bytes()
                    ]
                }
            )

        train_df = (
            examples.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
            .repartition(1)
            .sortWithinPartitions(
                "epoch", F.xxhash64(F.lit(settings.seed), "epoch", "doc_id", "label")
            )
        )
        return SubwordModel.from_bytes(
            map_batches(train_df, train, "model binary").collect()[0].model
        )


def classify(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id`` and class ``probabilities`` for each row, using only its text. Null is treated as empty."""
    # The output layer is linear, so apply it once per embedding instead of once per document.
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.output @ model.embeddings.T, model.bias)
    )
    bucket_bits = len(model.embeddings).bit_length() - 1

    def score(batches: Batches) -> Batches:
        bucket_logits, bias = broadcast_weights.value
        for chunk in iter_text_chunks(batches, limit=_CHUNK_BYTES):
            logits = [
                sum(
                    bucket_logits.take(buckets, axis=1).sum(axis=1) / len(buckets)
                    for buckets in groups
                )
                / len(groups)
                for groups in _extract_features(chunk["text"], bucket_bits)
            ]
            probabilities = _softmax(np.array(logits, np.float64) + bias)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "probabilities": list(probabilities)}
            )

    return map_batches(
        select_id_and_text(docs), score, "doc_id long, probabilities array<double>"
    )


def _extract_features(column: pa.Array, bucket_bits: int) -> Iterator[list[np.ndarray]]:
    """Yield each text's hash buckets per non-empty feature group. Boundary markers give even empty text features."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * _HASH_MULTIPLIER) >> np.uint64(64 - bucket_bits)).view(
            np.int64
        )

    texts = TextBuffer.of(column, before=b"\x02\x02", after=b"\x03\x03")
    windows = texts.eight_bytes().copy()
    ngrams = {
        n: to_buckets((windows & np.uint64((1 << 8 * n) - 1)) | np.uint64(n << 48))
        for n in _NGRAM_SIZES
    }
    hashes, word_offsets = hash_words(column)
    # Using the hash difference maps every repeated word to the same bigram, so repetition is detected in unseen words.
    unigrams = to_buckets(hashes)
    bigrams = to_buckets(np.diff(hashes))
    for row in range(len(column)):
        (start, end), (first, last) = (
            texts.bounds[row : row + 2],
            word_offsets[row : row + 2],
        )
        row_ngrams = [buckets[start : end - n + 1] for n, buckets in ngrams.items()]
        yield list(
            filter(
                len,
                [
                    unigrams[first:last],
                    bigrams[first : max(first, last - 1)],
                    np.concatenate(row_ngrams),
                ],
            )
        )


def _bucket_weights(feature_groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct buckets and the weight of each in its mean embedding."""
    histograms = [
        np.unique(buckets.astype(np.int32), return_counts=True)
        for buckets in feature_groups
    ]
    buckets, inverse = np.unique(
        np.concatenate([bucket_ids for bucket_ids, _ in histograms]),
        return_inverse=True,
    )
    weights = np.bincount(
        inverse, np.concatenate([counts / counts.sum() for _, counts in histograms])
    ) / len(feature_groups)
    return buckets, weights.astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    examples: Iterable[tuple[list[np.ndarray], int]],
    steps: int,
    settings: ClassifierSettings,
) -> SubwordModel:
    """Minimize cross-entropy with one SGD step per example, decaying the learning rate to zero over ``steps``."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (settings.classes, settings.dimensions)
    ).astype(np.float32)
    bias = np.zeros(settings.classes, np.float32)
    for step, (feature_groups, label) in enumerate(examples):
        buckets, weights = _bucket_weights(feature_groups)
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(output @ hidden + bias)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(
            _EMBEDDING_GAIN * weights, error @ output
        )
        # Damp the update; otherwise noisy labels make the two layers amplify each other's gradients and diverge.
        output -= np.outer(error, hidden) / (1 + hidden @ hidden)
        bias -= error
    return SubwordModel(embeddings, output, bias)
