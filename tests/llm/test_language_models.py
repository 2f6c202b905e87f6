from __future__ import annotations

from collections import Counter, defaultdict
from math import log10

import pytest

from tallygrove.llm.block_lookup import TextBlocks
from tallygrove.llm.ppm import ContextTrie, score_ppm, train_ppm
from tallygrove.llm.unigrams import count_tokens, score_unigrams
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows

TRAINING = [
    *((i, generate_prose(i, 100)) for i in range(20, 40)),
    (1, None),
    (2, "one É"),
    (2, "one É"),
]
END_SYMBOL = 255


class ReferencePpm:
    """Reference implementation of PPM method C with exclusion, scoring one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for offset in range(order + 1):
                    self.followers[context[offset:]][symbol] += 1

    def steps(self, text):
        data = (
            bytes([END_SYMBOL] * self.order)
            + (text or "").encode()
            + bytes([END_SYMBOL])
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def chance(self, context, symbol):
        excluded = set()
        for offset in range(self.order + 1):
            counts = {
                sym: count
                for sym, count in self.followers[context[offset:]].items()
                if sym not in excluded
            }
            if counts:
                yield counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if symbol in counts:
                return
            excluded |= set(counts)
        yield 1 / (256 - len(excluded))

    def score(self, text):
        return sum(
            log10(factor) for step in self.steps(text) for factor in self.chance(*step)
        )


@pytest.fixture(scope="module")
def blocks(spark):
    return TextBlocks(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        block_bytes=700,
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm([text for _, text in TRAINING], 3)
    for context in (b" th", b"xyz", b"xhe"):
        assert sum(
            10 ** sum(map(log10, model.chance(context, symbol)))
            for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "training"),
    [(4, TRAINING), (6, TRAINING[:1]), (0, [])],
    ids=["4", "6", "nothing"],
)
def test_ppm_scores_match_reference(spark, blocks, tmp_path, order, training):
    train_ppm(documents(spark, training), order).save(f"{tmp_path}/trie")
    scores = score_ppm(blocks, ContextTrie.load(spark, f"{tmp_path}/trie"))
    model = ReferencePpm([text for _, text in training], order)
    assert_rows(
        scores.select("doc_id", "score"),
        [(row[0], model.score(row[1])) for row in make_edge_case_rows()],
    )


def test_unigram_scores_match_reference(spark, blocks):
    def tokenize(text):
        return [*WORD_PATTERN.findall((text or "").encode().lower().decode()), None]

    counts = Counter(token for _, text in TRAINING for token in tokenize(text))
    total, expected = counts.total(), []
    for row in make_edge_case_rows():
        token_freqs = [counts[token] for token in tokenize(row[1])]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_freqs
        )
        expected.append((len(token_freqs), sum(map(bool, token_freqs)), total, score))
    assert_rows(
        score_unigrams(blocks, count_tokens(documents(spark, TRAINING))).drop("row_id"),
        expected,
    )
