"""Exact similarity self-join: find all name pairs within an edit budget without a cross join.

If two names are at most ``k`` edits apart, then among any ``k + 1`` disjoint chunks of the longer
name, at least one occurs unchanged and at nearly the same position in the shorter name (Qin et
al., 2011). Each name is therefore indexed by its ``k + 1`` rarest chunks, and only names that
share a chunk are compared. There is no sampling or capping, so no pair is missed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.numbers import integer_divide, sum_or_zero
from lakewarden.functions.structures import all_of
from lakewarden.functions.text import first_word
from lakewarden.operators.joins import suffix_columns, estimate_task_count, tiled_join
from lakewarden.session import concurrently
from lakewarden.sources.scratch import materialize, materialize_with_count

# Up to this many names, prefiltering a block by length and bigrams is cheaper than indexing it.
SMALL_BLOCK_NAMES = 512

_NAMES_PER_TASK = 2_000
# Columns holding the bitmap into which a name's character bigrams are hashed.
_CHAR_BITMAP_COLUMNS = ("letters0", "letters1", "letters2")
# Chunks at or beyond this position share one index position, keeping cost linear in name length.
_MAX_POSITION = 8


@dataclass(frozen=True)
class EditBudget:
    """Maximum edits per character of the longer name; a negative rate matches no pairs.

    ``same_word_rate`` applies to names with the same first word and is never lower than ``rate``.
    """

    rate: Fraction
    same_word_rate: Fraction


def find_fuzzy_name_pairs(
    names: DataFrame, budget: EditBudget, max_small_block_size: int = SMALL_BLOCK_NAMES
) -> DataFrame:
    """Return each unordered pair of different names in a block that is within the budget, once.

    Takes distinct, non-null ``(block, name)`` rows; returns ``(block, name_a, name_b, distance)``.
    """
    features = materialize(
        with_name_features(names).withColumn("tag", F.xxhash64("block", "name"))
    )
    large_blocks, large_block_count = materialize_with_count(
        features.groupBy("block").count().filter(F.col("count") > max_small_block_size)
    )
    unindexed = (
        features.join(large_blocks, "block", "left_anti")
        if large_block_count
        else features
    )
    candidates = suffix_columns(unindexed, "a", "block").join(
        suffix_columns(unindexed, "b", "block"), "block"
    )
    if large_block_count:
        name_count = large_blocks.agg(sum_or_zero("count")).first()[0]
        num_tasks = estimate_task_count(names.sparkSession, name_count, _NAMES_PER_TASK)
        names_to_index = features.join(large_blocks, "block", "left_semi").repartition(
            num_tasks, "tag"
        )
        candidates = candidates.unionByName(_indexed_candidates(names_to_index, budget))

    longer_first = F.struct("length_a", "tag_a", "name_a") > F.struct(
        "length_b", "tag_b", "name_b"
    )
    similar_pairs = filter_within_budget(candidates, budget, longer_first)
    return similar_pairs.select("block", "name_a", "name_b", "distance")


def with_name_features(df: DataFrame) -> DataFrame:
    """Add the first word, length and bigram bitmap of ``name``.

    ``filter_within_budget`` uses these features to prune most pairs cheaply.
    """
    name = F.col("name")

    def hash_bigram(start: Column) -> Column:
        return F.pmod(
            F.hash(F.substring(name, start, 2)), F.lit(64 * len(_CHAR_BITMAP_COLUMNS))
        )

    base_features = {
        "word": first_word(name),
        "length": F.length(name).cast("long"),
        "_bits": F.transform(F.sequence(F.lit(1), F.length(name)), hash_bigram),
    }
    bitmap = {
        column: _bitmap_part(F.col("_bits"), part)
        for part, column in enumerate(_CHAR_BITMAP_COLUMNS)
    }
    return df.withColumns(base_features).withColumns(bitmap).drop("_bits")


def filter_within_budget(
    pairs: DataFrame, budget: EditBudget, *conditions: Column
) -> DataFrame:
    """Keep the pairs that satisfy the edit budget and ``conditions``, and add their ``distance``.

    Both sides must have the columns added by ``with_name_features``.
    """
    max_length = F.greatest("length_a", "length_b")
    max_edits = F.when(
        F.col("word_a") == F.col("word_b"),
        _max_edits(max_length, budget.same_word_rate),
    ).otherwise(_max_edits(max_length, budget.rate))
    prefiltered = pairs.filter(
        all_of([_edit_distance_prefilter(max_edits), *conditions])
    )
    return with_edit_distance(prefiltered, max_edits).filter(F.col("distance") >= 0)


def with_edit_distance(pairs: DataFrame, max_edits: Column | None = None) -> DataFrame:
    """Add the Levenshtein ``distance`` of ``name_a`` and ``name_b``, or -1 if above ``max_edits``."""
    threshold_args = [] if max_edits is None else [max_edits.cast("int")]
    distance = F.call_function(
        "levenshtein", F.col("name_a"), F.col("name_b"), *threshold_args
    )
    # Wrap the distance in explode() so that it is computed once. As a plain column, the optimizer
    # would inline it into every filter that depends on it.
    return pairs.select("*", F.explode(F.array(distance)).alias("distance"))


def _max_edits(length: Column, rate: Fraction) -> Column:
    return integer_divide(length * rate.numerator, rate.denominator)


def _bitmap_part(bit_positions: Column, part: int) -> Column:
    def set_bit(acc: Column, bit: Column) -> Column:
        is_in_part = (F.shiftright(bit, 6) == part).cast("long")
        return acc.bitwiseOR(F.call_function("shiftleft", is_in_part, bit % 64))

    return F.aggregate(bit_positions, F.lit(0).cast("long"), set_bit)


def _edit_distance_prefilter(max_edits: Column) -> Column:
    """Build a cheap length and bitmap predicate that never rejects a pair within ``max_edits``.

    One edit changes the length by at most one and removes at most two bigrams.
    """

    def count_missing(side: str, other_side: str) -> Column:
        parts = (
            (F.col(f"{part}_{side}"), F.col(f"{part}_{other_side}"))
            for part in _CHAR_BITMAP_COLUMNS
        )
        return sum(
            F.bit_count(bits.bitwiseAND(F.bitwise_not(other_bits)))
            for bits, other_bits in parts
        )

    similar_length = F.abs(F.col("length_a") - F.col("length_b")) <= max_edits
    return (
        similar_length
        & (count_missing("a", "b") <= max_edits * 2)
        & (count_missing("b", "a") <= max_edits * 2)
    )


def _indexed_candidates(names: DataFrame, budget: EditBudget) -> DataFrame:
    """Return candidate pairs that share a chunk signature. The index holds only fixed-width rows."""
    indexes = [_ChunkIndex(("block",), budget.rate)] if budget.rate > 0 else []
    if budget.same_word_rate > budget.rate:
        indexes.append(_ChunkIndex(("block", "word"), budget.same_word_rate))
    feature_cols = ("tag", "length", *_CHAR_BITMAP_COLUMNS)

    def concat_entries(get_entries: Callable[[_ChunkIndex], Column]) -> Column:
        return F.concat(*map(get_entries, indexes))

    def select_rarest_chunks() -> DataFrame:
        chunks = names.select(
            *feature_cols, F.inline(concat_entries(_ChunkIndex.chunks))
        )
        signature_counts = materialize(
            chunks.groupBy("signature").count().filter(F.col("count") > 1)
        )
        rarest_first = Window.partitionBy(*feature_cols, "scope").orderBy(
            "count", "signature"
        )
        return materialize(
            chunks.join(signature_counts, "signature", "left")
            .withColumn("rarity", F.row_number().over(rarest_first))
            .filter(F.col("rarity") <= F.col("edits") + 1)
            .select(*feature_cols, "edits", "signature")
        )

    def build_probes() -> DataFrame:
        signature = F.explode(concat_entries(_ChunkIndex.probes)).alias("signature")
        return materialize(names.select(*feature_cols, signature))

    indexed, probes = concurrently(
        names.sparkSession, select_rarest_chunks, build_probes
    )
    longer = suffix_columns(indexed, "a", "signature")
    shorter = suffix_columns(probes, "b", "signature")
    return (
        tiled_join(longer, shorter, ["signature"])
        .filter(
            (F.col("length_a") >= F.col("length_b"))
            & _edit_distance_prefilter(F.col("edits_a"))
        )
        .select("tag_a", "tag_b")
        .distinct()
        .join(suffix_columns(names, "a", "block"), "tag_a")
        .join(suffix_columns(names, "b", "block"), ["block", "tag_b"])
    )


class _ChunkIndex:
    """Builds join signatures for names with equal ``scope`` columns and within the edit ``rate``."""

    def __init__(self, scope: tuple[str, ...], rate: Fraction):
        self._scope = scope
        self._rate = rate
        # Produce about 1.5x the chunks the budget requires, so that frequent ones can be skipped.
        self._size = max(1, math.floor(Fraction(2, 3) / rate + Fraction(1, 10)))

    def chunks(self) -> Column:
        """Return all disjoint chunks of a name, used when it is the longer name in a pair."""

        def build_chunk(chunk_number: Column) -> Column:
            position = F.least(chunk_number, F.lit(_MAX_POSITION))
            return F.struct(
                F.lit(len(self._scope)).alias("scope"),
                _max_edits(F.col("length"), self._rate).alias("edits"),
                self._signature(position, chunk_number * self._size).alias("signature"),
            )

        return F.transform(
            _inclusive_range(F.lit(0), integer_divide(F.col("length") - 1, self._size)),
            build_chunk,
        )

    def probes(self) -> Column:
        """Return signatures of all substrings that could match a chunk of a longer, similar name."""
        max_edits = _max_edits(F.col("length"), self._rate / (1 - self._rate))
        last_start = F.col("length") - 1

        def probes_at(position: Column) -> Column:
            # A shift to the right has to be undone later, so it costs two edits per character.
            offset = position * self._size
            max_start = F.when(
                position < _MAX_POSITION, offset + integer_divide(max_edits, 2)
            )
            starts = _inclusive_range(
                F.greatest(offset - max_edits, F.lit(0)), F.least(max_start, last_start)
            )
            return F.transform(starts, lambda start: self._signature(position, start))

        return F.array_distinct(
            F.flatten(
                F.transform(_inclusive_range(F.lit(0), F.lit(_MAX_POSITION)), probes_at)
            )
        )

    def _signature(self, position: Column, start: Column) -> Column:
        substring = F.substring("name", (start + 1).cast("int"), self._size)
        return F.xxhash64(*self._scope, position.cast("long"), substring)


def _inclusive_range(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive; empty if ``last < first``."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())
