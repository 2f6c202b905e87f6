"""Native Spark column expressions for text. Words are delimited by the six ASCII whitespace characters."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RARE_WHITESPACE = "\t\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def sanitize_text(name: str = "text") -> Column:
    """Make the column safe for Python workers: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name)).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text())


def _replace_rare_whitespace(text: Column) -> Column:
    # Literal replaces plus a single-character split are twice as fast as a regex; checking first is faster still.
    replaced = reduce(
        lambda column, char: F.replace(column, F.lit(char), F.lit(" ")),
        _RARE_WHITESPACE,
        text,
    )
    has_rare = reduce(or_, map(text.contains, _RARE_WHITESPACE))
    return F.when(has_rare, replaced).otherwise(text)


def _normalize_whitespace(text: Column) -> Column:
    return F.replace(_replace_rare_whitespace(text), F.lit("\n"), F.lit(" "))


def words(text: Column) -> Column:
    return F.array_remove(F.split(_normalize_whitespace(text), " "), "")


def small_words(text: Column) -> Column:
    """Split the text into lowercase words."""
    return F.array_remove(F.split(F.lower(_normalize_whitespace(text)), " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def has_word(text: Column) -> Column:
    return F.ltrim(text, F.lit(f" \n{_RARE_WHITESPACE}")) != ""


def hash_each(values: Column) -> Column:
    return F.transform(values, lambda value: F.xxhash64(value))


def distinct_word_hashes(line: Column) -> Column:
    """Return the distinct hashes of the lowercase words in ``line``, which must not contain newlines.

    Empty tokens from consecutive spaces are hashed too and removed last, to avoid copying the word array.
    """
    tokens = F.split(F.lower(_replace_rare_whitespace(line)), " ")
    return F.array_remove(F.array_distinct(hash_each(tokens)), F.xxhash64(F.lit("")))


def join_runs(runs: Column, following: Column, shift: int = 1) -> Column:
    """Combine the n-gram hashes in ``runs`` and ``following`` into longer n-gram hashes; 0 where either is missing.

    The result contains no nulls, which lets Spark sort it as a primitive array.
    """
    zero = F.lit(0).cast("bigint")
    return F.zip_with(
        runs,
        following,
        lambda left, right: F.coalesce(
            F.shiftleft(left, shift).bitwiseXOR(right), zero
        ),
    )


def ngram_hashes(word_hashes: Column, width: int) -> Column:
    """Hash each n-gram of ``width`` words from the 64-bit word hashes. Empty if there are too few words."""
    num_ngrams = F.greatest(F.size(word_hashes) - (width - 1), F.lit(0))
    return reduce(
        join_runs,
        [F.slice(word_hashes, offset + 1, num_ngrams) for offset in range(width)],
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` does not cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct column, replacing its text with ``text`` and updating ``n_chars`` if present."""
    fields = {field.name.lower(): field for field in df.schema["row"].dataType}
    with_new_text = df.select("row", text.alias("text"))
    row = F.col("row").withField(fields["text"].name, F.col("text"))
    if length_field := fields.get("n_chars"):
        row = row.withField(
            length_field.name, F.length("text").cast(length_field.dataType)
        )
    return with_new_text.select(row.alias("row")).select("row.*")
