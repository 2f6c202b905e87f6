"""Size and overlap bounds implied by a Jaccard threshold, in integer arithmetic to avoid rounding errors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygrove.llm.columns import integer_divide


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold: two sets match if ``100 * |intersection| >= percent * |union|``."""

    percent: int = 75

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("a similarity threshold lies between 1 and 100 percent")

    def is_reached(
        self, overlap: Column | int, size_sum: Column | int
    ) -> Column | bool:
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def is_reached_by(self, left: Column, right: Column) -> Column:
        """Return whether two arrays of distinct values meet the threshold."""
        overlap = F.size(F.array_intersect(left, right)).cast("bigint")
        return self.is_reached(overlap, F.size(left).cast("bigint") + F.size(right))

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return integer_divide(self.percent * size.cast("bigint") + 99, 100)

    def largest_partner(self, size: Column, n_unshared: Column | int = 0) -> Column:
        """Return the maximum size of a matching set, given that ``n_unshared`` elements occur only in this set."""
        return (
            integer_divide(100 * (size.cast("bigint") - n_unshared), self.percent)
            - n_unshared
        )

    def fewest_shared(self, size_sum: Column) -> Column:
        """Return the minimum overlap required for two sets to match."""
        return integer_divide(
            self.percent * size_sum.cast("bigint") + 99 + self.percent,
            100 + self.percent,
        )

    def most_members(self, overlap: Column) -> Column:
        """Return the maximum sum of the sizes of two matching sets that share ``overlap`` elements."""
        return integer_divide(
            (100 + self.percent) * overlap.cast("bigint"), self.percent
        )

    def most_differences(self, size_sum: Column) -> Column:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return integer_divide(
            (100 - self.percent) * size_sum.cast("bigint"), 100 + self.percent
        )


def hamming_distance(left: Column, right: Column, n_words: int) -> Column:
    """Return the Hamming distance between two set bitmaps, a lower bound on the symmetric difference size.

    Each set element toggles one bit of its bitmap. See Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact
    set similarity joins with bitwise operations", Information Systems 2020.
    """
    return sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(n_words))
