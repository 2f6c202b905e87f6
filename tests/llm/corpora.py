"""Small synthetic test corpora and brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.sources.tables import create_small_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_STOPWORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
_SYLLABLES = {
    "en": "th er on an re he ed nd ha at en es ly".split(),
    "de": "en sch ge ung ä ü ber ch te ie ß".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "key",
    "size",
    "digest",
    "words",
    "kept",
    "lane",
    "block",
    "set_id",
    "count",
    "a.b",
)


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences totaling ``num_words`` words, about a third of them stopwords."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(5, 14))
        words = [
            (
                rng.choice(_STOPWORDS[lang])
                if rng.random() < 0.33
                else "".join(rng.choices(_SYLLABLES[lang], k=3))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= sentence_length
    return " ".join(sentences)


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(9)}"], [], [words[index], "also"]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, Unicode, whitespace, and duplicate rows and ids."""
    base_text = generate_prose(1, 80)
    return [
        (1, base_text),
        (1, base_text),
        (1, generate_prose(2, 70)),
        (None, generate_prose(3, 60)),
        (None, None, None, None),
        (-(2**63), base_text.upper(), None, "other"),
        (2**63 - 1, generate_prose(4, 12_000), "en", None),
        (5, None),
        (6, ""),
        (7, " \t\n\r\x0b\x0c\n"),
        (8, "one"),
        (9, "ONE\tline\r\nof   É é 漢字 😀   x\x00y  \n\n it's <|endoftext|> 12 "),
        (10, "x" * 5_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_table(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in _CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tokens")
    )


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def meets_jaccard_threshold(left: set, right: set, percent: int = 75) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def component_ids(
    ids: Sequence[int | None], shingle_sets: Sequence[set], percent: int = 75
) -> list[int | None]:
    """Return the minimum id in each set's connected component, using all-pairs Jaccard comparison."""
    labels = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (label, doc_id)
        for label, doc_id in zip(labels, ids, strict=True)
        if doc_id is not None
    ]
    return [
        min(
            (doc_id for doc_label, doc_id in labeled_ids if doc_label == label),
            default=None,
        )
        for label in labels
    ]


def make_near_duplicates(count: int, lengths: Sequence[int]) -> list[str]:
    """Generate an original text and ``count`` variants per length, many of them near the Jaccard threshold."""
    texts = []
    for length in lengths:
        rng = random.Random(length)
        variants = [generate_prose(100 + length, length)]
        for i in range(count):
            base_text = variants[0] if i % 2 else rng.choice(variants)
            if i % 3 == 0:
                variants.append(
                    f"{base_text} {generate_prose(i, rng.randint(1, 1 + length // 3))}"
                )
            else:
                variants.append(
                    mutate_text(base_text, i * length, rng.randint(1, 1 + length // 25))
                )
        texts += variants
    random.Random(0).shuffle(texts)
    return texts
