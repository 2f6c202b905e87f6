"""Mix sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

1. The weights become targets in words. No source is repeated beyond a limit; what it cannot give is reshared.
2. Each source's documents are laid end to end in a seeded order, on a ring that is cut into equal blocks.
   Only the block in which a source reaches its limit is shorter.
3. The k-th block of a source bids target / (2k - 1), and the highest quotients win the seats of the mix. The divisor
   is twice the distance to the block's middle, so a shorter block bids more and a small source is not crowded out.
   Consecutive seats form a shard. The method never takes a seat back as the house grows, so the first n shards
   are a fair apportionment for every n, and training may stop after any of them.
4. A source fills its seats with consecutive blocks from a seeded one on. So all its documents are used equally
   often, give or take one, and no more than two of them are cut.

Sources are never collected, and no step gathers the documents of one source in a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.functions.constants import literal_array, map_lookup
from tallygrove.llm.columns import (
    text_or_empty,
    integer_divide,
    unpack_with_text,
    word_count,
)
from tallygrove.operators.joins import skew_join
from tallygrove.operators.ranking import rank_rows
from tallygrove.operators.repetition import repeat_rows
from tallygrove.session import get_shuffle_partitions
from tallygrove.sources.scratch import ScratchFolder

_BUCKETS_PER_PARTITION = 16
_MIN_BLOCKS_PER_SOURCE = 1000


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """The weight of each named source; others, and the null source, get ``default``."""
    return F.coalesce(map_lookup("source", weights, "double"), F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """``weights``, over and over, for the sources in order of their code points with null last."""
    return F.get(
        literal_array(weights, "double"),
        ((F.col("source_no") - 1) % len(weights)).cast("int"),
    )


@dataclass(frozen=True)
class SourceMixture:
    """The apportionment of a corpus.

    ``sources`` has each ``source`` with its ``source_size``, ``weight``, ``target`` and ``seats``. ``blocks`` has a
    row per ``seat`` with its ``shard``, ``source``, ``block_size`` and ``block_start``, in words from the start of the
    source's ring.
    """

    sources: DataFrame
    blocks: DataFrame
    block_words: int
    _placed: DataFrame

    def quotas(self) -> DataFrame:
        """The whole number of ``blocks`` that each ``source`` has in each ``shard``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def shares(self) -> DataFrame:
        """For each input row its ``size``, its source's size and ``target``, and the words ``taken`` from it."""

        def words_before(point: Column) -> Column:
            ring = F.greatest("source_size", F.lit(1))
            last_lap = F.least(
                F.greatest(point % ring - F.col("position"), F.lit(0)), "size"
            )
            return integer_divide(point, ring) * F.col("size") + last_lap

        taken = words_before(F.col("taken_to")) - words_before(F.col("taken_from"))
        return self._placed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken.alias("taken"),
            "source",
            "position",
        )

    def documents(self) -> DataFrame:
        """The mixed corpus, in the columns of the input: a row for each time that a document is taken.

        Where the first or the last block of a source ends inside a document, the row has only the words taken.
        """
        laps = F.sequence(
            F.lit(0),
            integer_divide(F.col("taken_to"), F.greatest("source_size", F.lit(1))),
        )
        start = F.col("lap") * F.col("source_size") + F.col("position")
        first = F.greatest(F.col("taken_from") - start, F.lit(0))
        count = F.least(F.col("taken_to") - start, "size") - first
        copies = self._placed.withColumn("lap", F.explode(laps)).filter(count > 0)
        spaced_words = F.regexp_extract_all("row.text", F.lit(r"\S+\s*"), 0)
        part = F.array_join(
            F.slice(spaced_words, (first + 1).cast("int"), count.cast("int")), ""
        )
        return unpack_with_text(
            copies, F.when(count == F.col("size"), F.col("row.text")).otherwise(part)
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> SourceMixture:
    """Apportion ``share`` times the words of ``docs`` to their sources.

    ``weight`` is an expression on ``source``, ``source_no`` and ``source_size``; a source without a positive weight
    gets nothing. Blocks hold ``block_words`` words, or fewer if that leaves under 1,000 for the average source.
    Equal quotients go to the earlier source.

    The result depends on the rows and ``seed``, not on their order or partitions. The null source is a source. A null
    or empty text has no words and is never taken, and a long one spans many blocks. Repeated rows and null ids count
    like any others, extra columns are carried along, and no rows give an empty mix.
    """
    if share < 0 or min(max_repeats, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and the limits must be at least 1"
        )
    scratch = ScratchFolder(docs.sparkSession)
    drawn = _with_random_order(docs, seed)
    lanes = scratch.materialize(
        drawn.groupBy("lane").agg(F.sum("size").alias("size")), "lanes"
    )
    sources = scratch.materialize(
        _compute_source_weights(lanes, weight, max_repeats), "sources"
    )
    sources, total, count, largest = _with_targets(sources, share)
    block_words = max(
        1, min(block_words, int(total / max(count, 1) / _MIN_BLOCKS_PER_SOURCE))
    )

    seats = _apportion_blocks(sources, total, block_words, largest)
    won = seats.groupBy("source_no").agg(
        F.count("*").alias("seats"), F.sum("block_size").alias("words_won")
    )
    ring_blocks = F.greatest(
        integer_divide(F.col("source_size"), block_words), F.lit(1)
    )
    sources = (
        sources.join(won, "source_no", "left")
        .fillna({"seats": 0, "words_won": 0})
        .withColumn(
            "taken_from",
            F.pmod(F.xxhash64(F.lit(seed), "source"), ring_blocks) * block_words,
        )
        .withColumn("taken_to", F.col("taken_from") + F.col("words_won"))
    )
    sources = scratch.materialize(sources, "seats")
    blocks = seats.join(sources, "source_no").select(
        "seat",
        integer_divide(F.col("seat") - 1, shard_blocks).alias("shard"),
        "source",
        (
            (F.col("taken_from") + (F.col("copy_no") - 1) * block_words)
            % F.col("source_size")
        ).alias("block_start"),
        "block_size",
    )
    placed = _with_source_positions(drawn, lanes, sources, scratch)
    return SourceMixture(
        sources.select("source", "source_size", "weight", "target", "seats"),
        blocks,
        block_words,
        placed,
    )


def _with_random_order(docs: DataFrame, seed: int) -> DataFrame:
    """Each row with its ``draw``, which orders its source, and its ``lane``, a short stretch of that order."""
    lane_width = (1 << 62) // (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)
    lane = F.struct(
        F.col("source").cast("string").alias("source"),
        integer_divide(draw, lane_width).alias("stretch"),
    )
    size = word_count(text_or_empty())
    return docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        size.alias("size"),
        draw.alias("draw"),
        lane.alias("lane"),
    )


def _compute_source_weights(
    lanes: DataFrame, weight: Column, max_repeats: int
) -> DataFrame:
    sizes = lanes.groupBy(F.col("lane.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    return rank_rows(
        sizes, [F.asc_nulls_last("source")], "source_no", "source_size"
    ).select(
        "source",
        "source_no",
        "source_size",
        (F.col("cumulative_source_size") - F.col("source_size")).alias("source_start"),
        F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(
            "weight"
        ),
        (F.col("source_size") * max_repeats).alias("limit"),
    )


def _with_targets(
    sources: DataFrame, share: float
) -> tuple[DataFrame, float, int, int]:
    """Add ``target``; also give the sum of the targets, the number of sources and the largest limit.

    The words per unit of weight are raised until they put no further source above its limit.
    """
    rate, full_before = 0.0, None
    while True:
        is_full = F.col("weight") * rate > F.col("limit")
        target = F.least(F.col("weight") * rate, F.col("limit").cast("double"))
        sums = sources.agg(
            F.count("*").alias("sources"),
            F.count_if(is_full).alias("full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_full, F.col("limit"))).alias("given"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("open_weight"),
            F.sum(target).alias("total"),
            F.max("limit").alias("largest"),
        )
        sums = sums.fillna(0).first()
        if sums.full == full_before or not sums.open_weight:
            return (
                sources.withColumn("target", target),
                round(sums.total),
                sums.sources,
                sums.largest,
            )
        rate = max(rate, (share * sums.words - sums.given) / sums.open_weight)
        full_before = sums.full


def _apportion_blocks(
    sources: DataFrame, total: int, block_words: int, largest_limit: int
) -> DataFrame:
    """The ``seat``, ``source_no``, ``block_size`` and ``copy_no``, counted within the source, of each winning block.

    A block wins if its middle lies within the ``total`` words of the mix.
    """
    available = integer_divide(F.col("limit") + (block_words - 1), block_words)
    bidders = sources.filter(F.col("target") > 0).select("source_no", "target", "limit")
    before = F.col("copy_no") - 1
    size = F.least(F.col("limit") - before * block_words, F.lit(block_words))
    quotient = F.col("target") / (2 * before + size / block_words)
    bids = repeat_rows(bidders, available, largest_limit // block_words + 1).select(
        "source_no", "copy_no", size.alias("block_size"), quotient.alias("quotient")
    )
    ranked = rank_rows(
        bids, [F.desc("quotient"), F.asc("source_no")], "seat", "block_size"
    )
    return ranked.filter(
        2 * F.col("cumulative_block_size") - F.col("block_size") <= 2 * total
    )


def _with_source_positions(
    drawn: DataFrame, lanes: DataFrame, sources: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Each row with its source's figures and its ``position``: the words before it on the source's ring."""
    ranked = rank_rows(
        lanes,
        [F.asc_nulls_last("lane.source"), F.asc("lane.stretch")],
        "lane_no",
        "size",
    )
    # Arrays compare their nulls as equal, so the null source finds its row too.
    starts = ranked.select(
        "lane",
        F.array("lane.source").alias("key"),
        (F.col("cumulative_size") - F.col("size")).alias("start"),
    )
    starts = skew_join(
        starts, sources.withColumn("key", F.array("source")), "key"
    ).select(
        "lane",
        (F.col("start") - F.col("source_start")).alias("start"),
        *("source", "source_size", "target", "taken_from", "taken_to"),
    )
    so_far = (
        Window.partitionBy("lane")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = drawn.join(scratch.materialize(starts, "starts"), "lane")
    return placed.withColumn(
        "position", F.col("start") + F.sum("size").over(so_far) - F.col("size")
    )
