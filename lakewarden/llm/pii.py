"""Detect and redact PII using only DataFrame expressions, without a shuffle.

Each recognizer matches candidate spans with a regex, validates them, and adjusts their scores based
on context words. The patterns limit backtracking, so run time is linear even on adversarial input.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.arrays import array_sum, let, prefix_sums
from lakewarden.llm.documents import text_or_empty

MIN_SCORE = 0.5

_SPANS_SCHEMA = (
    "array<struct<start: long, rank: int, kind: string, end: long, score: double>>"
)
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20
_CUE_BONUS, _DOUBT_PENALTY = 0.3, 0.2
# Context words that suggest a number or code is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "checksum",
    "commit",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)


def _extract_digits(found: Column) -> Column:
    return F.regexp_extract_all(found, F.lit("[0-9]"), 0).cast("array<int>")


def passes_luhn(found: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when(index % 2 == 1, doubled).otherwise(digit)

    return (
        array_sum(F.transform(F.reverse(_extract_digits(found)), weight_digit)) % 10
        == 0
    )


def passes_mod_97(found: Column) -> Column:
    """Check whether an account number passes the ISO 7064 mod-97 checksum used by IBANs."""
    rotated = F.concat(F.substr(found, F.lit(5)), F.left(found, F.lit(4)))

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def passes_routing_check(found: Column) -> Column:
    """Check whether nine digits pass the 3-7-1 checksum of an ABA routing number."""
    weights = F.lit([3, 7, 1] * 3)
    return (
        array_sum(
            F.zip_with(
                _extract_digits(found), weights, lambda digit, weight: digit * weight
            )
        )
        % 10
        == 0
    )


def _is_card_number(found: Column) -> Column:
    return F.size(_extract_digits(found)).between(12, 19) & passes_luhn(found)


def _is_ipv4_address(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII. Texts with no match for ``trigger`` are skipped."""

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull
    trigger: str = "[0-9]"


_PHONE_CONTEXT_WORDS = ("call", "fax", "mobile", "phone", "tel", "telefon", "telephone")

# Countries whose IBANs end with a full four-character group, keyed by IBAN length. Only the length
# distinguishes the last group from a following word or number, such as "BIC".
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_GROUP_PATTERN = "(?: [A-Z0-9]{4})"
_IBAN_PATTERNS = (
    *(
        f"(?:{countries})[0-9]{{2}}{_IBAN_GROUP_PATTERN}{{{length // 4 - 1}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    "[A-Z]{2}[0-9]{2}" + _IBAN_GROUP_PATTERN + "{2,7}(?: [A-Z0-9]{1,3})?",
    "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
)

# The first five recognizers meet MIN_SCORE in any context; the rest need a positive context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        ("host", "ip", "server"),
        _is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.8,
        ("card", "credit", "debit", "visa"),
        _is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        lambda found: F.size(_extract_digits(found)).between(9, 15),
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(_IBAN_PATTERNS)})\b",
        0.8,
        ("account", "bank", "iban", "konto"),
        passes_mod_97,
    ),
    Recognizer(
        "routing", r"\b[0-9]{9}\b", 0.3, ("aba", "routing"), passes_routing_check
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.4,
        ("social security", "ssn"),
        lambda found: ~found.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "local_number",
        r"(?<![0-9][ .-]?|\+)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        0.3,
        ("apikey", "bearer", "key", "password", "secret", "token"),
        lambda found: found.rlike("[0-9]") & found.rlike("[A-Za-z]"),
    ),
)


def _has_context_word(context: Column, words: Sequence[str]) -> Column:
    alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return an array with a scored span for each valid match and null for each invalid one."""

    def score_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            left_context = F.right(gaps[index], F.lit(_CHARACTERS_BEFORE))
            context = F.concat_ws(
                " ", left_context, F.left(gaps[index + 1], F.lit(_CHARACTERS_AFTER))
            )
            score = (
                recognizer.score
                + _CUE_BONUS * _has_context_word(context, recognizer.cues)
                - _DOUBT_PENALTY * _has_context_word(context, _NEGATIVE_CONTEXT_WORDS)
            )
            start = end - F.length(matches[index])
            kind = F.lit(recognizer.kind)
            span = F.struct(
                start, F.lit(rank), kind, end, F.round(F.least(score, F.lit(1.0)), 4)
            )
            return F.when(recognizer.confirm(matches[index]), span)

        offset_deltas = F.transform(
            matches, lambda found, index: F.length(gaps[index]) + F.length(found)
        )
        return F.transform(prefix_sums(offset_deltas), build_span).cast(_SPANS_SCHEMA)

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: score_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def detect_pii(
    docs: DataFrame,
    *,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: an array of ``(kind, start, end, score)`` in code points, end exclusive.

    Within a kind, matches are leftmost and non-overlapping, and substrings of a match that fails
    validation are not retried. Spans of different kinds may overlap; they are sorted by start, then
    by recognizer order. Null and empty texts have no spans. Each row is processed independently.
    """
    text = text_or_empty(text_column)
    spans_by_trigger: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_trigger.setdefault(recognizer.trigger, []).append(
            _find_spans(text, recognizer, rank)
        )
    candidate_spans = (
        F.when(text.rlike(trigger), F.concat(*spans)).otherwise(F.array())
        for trigger, spans in spans_by_trigger.items()
    )
    accepted_spans = F.filter(
        F.concat(*candidate_spans), lambda span: span["score"] >= min_score
    )

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    return docs.withColumn(
        "spans", F.transform(F.sort_array(accepted_spans), select_output_fields)
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a ``<KIND>`` placeholder, merging overlapping spans into one.

    ``spans`` must be sorted by start. A null text stays null. The output is assembled in one pass,
    so the text is not copied again for each span.
    """

    def replace_spans(utf32_text: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            # A span starts a new placeholder only if all preceding spans have ended.
            placeholder = F.format_string("<%S>", span["kind"])
            start = span["start"]
            return F.when(
                start >= ends[index],
                F.concat(slice_text(ends[index], start), placeholder),
            )

        suffix = slice_text(F.element_at(ends, -1), F.length(utf32_text) / 4)
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(sorted_ends, partial(replace_spans, utf32_text)),
    )
