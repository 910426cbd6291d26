"""Document quality scoring with weak supervision, using only DataFrame expressions.

Rules act as labeling functions: they vote or abstain based on cheap text signals. A label model
estimates each rule's reliability from their agreement, so a single negative vote does not reject a
document, as it would if every rule had to pass. Signals are computed per row; no text is shuffled.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.arrays import array_sum, let
from lakewarden.llm.documents import (
    WORD_PATTERN,
    columns_except,
    text_or_empty,
    split_words,
)
from lakewarden.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from lakewarden.sources.scratch import materialize

_WINDOW_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, including their first occurrences."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(sorted_ngrams, index + step)["text"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(_WINDOW_WORDS))

        return array_sum(F.transform(starts, non_overlapping_length))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda text, start: F.struct(text.alias("text"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        starts = let(F.sort_array(indexed_ngrams), find_repeated_starts)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    def ngram_at(start: Column) -> Column:
        return F.array_join(F.slice(words, start, _WINDOW_WORDS), " ")

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1), ngram_at
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(ngrams, count_from_ngrams)
    ).otherwise(0)


def text_signals(text: Column | str) -> Column:
    """Return a struct of counts over the whole text; all are 0 for null or empty text.

    Lines are split on line feeds and counted only if they contain a word.
    """
    text = text_or_empty(text)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def ends_sentence(line: Column) -> Column:
        return F.right(F.rtrim(line), F.lit(3)).rlike(
            r"[.!?:…。！？।؟][\p{Pe}\p{Pf}\"'\r]*$"
        )

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_marks": count_matches(r"[\p{P}\p{S}]"),
            "n_lines": F.size(lines),
            "n_sentence_lines": F.size(F.filter(lines, ends_sentence)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(all_lines, lambda lines: build_signals(words, lines)),
    )


def vote(good: Column, bad: Column) -> Column:
    """Return a rule's vote, abstaining if both conditions are false or null."""
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_quality_rules(signals: Column) -> dict[str, Column]:
    """Return the default rules, which target prose in any language with space-separated words."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(signals[numerator], signals[denominator])

    def vote_by_threshold(value: Column, good_up_to: float, bad_above: float) -> Column:
        return vote(value <= good_up_to, value > bad_above)

    word_count = signals["n_words"]
    mean_word_length = ratio("word_chars", "n_words")
    sentence_ratio = ratio("n_sentence_lines", "n_lines")
    # Unlike the plain type-token ratio, the log ratio barely decreases as a text gets longer.
    lexical_diversity = F.try_divide(
        F.log(signals["n_distinct_words"]), F.log(word_count)
    )
    return {
        "length": vote(word_count >= 50, word_count < _MIN_WORDS),
        "word_length": vote(
            mean_word_length.between(4, 7), ~mean_word_length.between(3, 10)
        ),
        "symbols": vote_by_threshold(ratio("n_symbols", "n_words"), 0.02, 0.1),
        "punctuation": vote_by_threshold(ratio("n_marks", "word_chars"), 0.06, 0.12),
        "capitals": vote_by_threshold(ratio("n_capitals", "word_chars"), 0.1, 0.4),
        "digits": vote_by_threshold(ratio("n_digits", "word_chars"), 0.05, 0.5),
        "repeated_lines": vote_by_threshold(ratio("n_dup_lines", "n_lines"), 0.1, 0.3),
        "repeated_phrases": vote_by_threshold(
            ratio("n_repeat_words", "n_words"), 0.05, 0.2
        ),
        "variety": vote(lexical_diversity >= 0.85, lexical_diversity < 0.7),
        "sentences": vote(sentence_ratio >= 0.95, sentence_ratio < 0.3),
    }


def score_quality(
    docs: DataFrame,
    *,
    text_column: str = "text",
    rules: Callable[[Column], Mapping[str, Column]] = default_quality_rules,
    min_probability: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``quality``: the ``text_signals``, ``votes``, ``probability``, ``base_failed``, ``kept``.

    A document with under 10 words (including null or empty text), or with over 20% of its words in
    repeated n-grams, fails the base check and is never kept. The label model is fitted to the votes
    on all other rows, including duplicates, and keeps those whose probability of being good is at
    least ``min_probability``. The rows and their signals are materialized once;
    ``keep_text=False`` omits the text column.
    """
    passthrough_cols = columns_except(
        docs, "quality", *([] if keep_text else [text_column])
    )
    signals_df = materialize(
        docs.select(*passthrough_cols, text_signals(text_column).alias("quality"))
    )
    signals = F.col("quality")
    base_failed = (signals["n_words"] < _MIN_WORDS) | (
        100 * signals["n_repeat_words"] > _MAX_REPEATED_PERCENT * signals["n_words"]
    )
    votes_by_rule = rules(signals)
    votes = list(votes_by_rule.values())
    probability = fit_label_model(signals_df.filter(~base_failed), votes).posterior(
        votes
    )
    quality = F.struct(
        "quality.*",
        F.map_from_arrays(F.lit(list(votes_by_rule)), F.array(*votes)).alias("votes"),
        probability.alias("probability"),
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
    )
    return signals_df.withColumn("quality", quality)


def drop_low_quality(
    docs: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all their original columns."""
    rows = docs.select(
        F.struct(docs["*"]).alias("row"), F.col(text_column).alias("text")
    )
    return (
        score_quality(rows, keep_text=False, **options)
        .filter("quality.kept")
        .select("row.*")
    )
