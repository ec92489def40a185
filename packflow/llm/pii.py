"""PII detection and redaction using only built-in Spark functions.

Regular expressions find candidate spans, validators such as Luhn and mod-97 check them, and context
keywords adjust their scores. ``pii_kinds`` defines all three for each kind.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from packflow.llm.corpus import let, text_or_empty, with_struct_fields
from packflow.llm.pii_kinds import KINDS, PiiKind

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25

_MATCHES_TYPE = "array<struct<start: int, rank: int, end: int>>"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def find_pii(
    docs: DataFrame, min_score: float = 0.5, kinds: Sequence[PiiKind] = KINDS
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code points, and the end is exclusive. Each kind uses its leftmost
    non-overlapping matches; substrings of a match that fails validation are not retried. Spans of
    different kinds may overlap. Spans are sorted by start, then by the order of ``kinds``.

    A null or empty text has no spans. Texts of any length are scanned in full, in near-linear time.
    Rows, including duplicates, are processed independently without a shuffle. Empty input returns
    no rows.
    """
    text, matches_by_hint = text_or_empty(), {}
    for rank, kind in enumerate(kinds):
        matches_by_hint.setdefault(kind.hint, []).append(
            _find_valid_matches(text, kind, rank)
        )
    candidates = concat(
        *(
            _array_or_empty(text.rlike(hint), concat(*matches), _MATCHES_TYPE)
            for hint, matches in matches_by_hint.items()
        )
    )

    def score_and_filter(spans: Column) -> Column:
        scored_spans = let(
            _to_utf32(text),
            lambda wide: transform(spans, partial(_score_span, kinds, wide)),
        )
        filtered_spans = F.filter(scored_spans, lambda span: span.score >= min_score)
        return _array_or_empty(size(spans) > 0, filtered_spans, _SPANS_TYPE)

    return with_struct_fields(
        docs, struct(let(sort_array(candidates), score_and_filter).alias("spans"))
    )


def redact_pii(
    docs: DataFrame, min_score: float = 0.5, kinds: Sequence[PiiKind] = KINDS
) -> DataFrame:
    """Add ``spans`` from ``find_pii`` and ``redacted``, the text with spans replaced by ``[kind]``.

    Overlapping spans are merged and labeled with the first span's kind. A null text stays null.
    """
    spans = col("spans")

    def replace_spans(wide: Column, max_ends: Column) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            fragment = concat(
                _cut(wide, prev_end, span.start), lit("["), span.kind, lit("]")
            )
            return when(span.start >= prev_end, fragment)

        suffix = substr("text", array_max(max_ends) + 1)
        return concat(array_join(transform(spans, build_fragment), ""), suffix)

    running_max_ends = _prefix_scan(spans["end"], greatest)
    redacted = let(
        _to_utf32(col("text")),
        lambda wide: let(running_max_ends, partial(replace_spans, wide)),
    )
    redacted = when(size(spans) > 0, redacted).otherwise(col("text"))
    return with_struct_fields(
        find_pii(docs, min_score, kinds), struct(redacted.alias("redacted"))
    )


def filter_spans_by_kind(spans: Column | str, *kinds: PiiKind) -> Column:
    """Return only the spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin([kind.name for kind in kinds]))


def listed(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _find_valid_matches(text: Column, kind: PiiKind, rank: int) -> Column:
    """Return the spans of valid matches, deriving offsets from cumulative match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(matches))
        strides = zip_with(gaps, matches, lambda gap, match: length(gap) + match.length)

        def build_span(match: Column, end: Column) -> Column:
            return when(match.valid, struct(end - match.length, lit(rank), end))

        spans = zip_with(matches, _prefix_scan(strides, lambda a, b: a + b), build_span)
        valid_spans = F.filter(spans, lambda span: span.isNotNull())
        return _array_or_empty(
            array_contains(matches.valid, True), valid_spans, _MATCHES_TYPE
        )

    def validate_match(match: Column) -> Column:
        return struct(length(match).alias("length"), kind.confirm(match).alias("valid"))

    return let(
        transform(regexp_extract_all(text, lit(kind.pattern), 0), validate_match),
        locate_matches,
    )


def _score_span(kinds: Sequence[PiiKind], wide: Column, span: Column) -> Column:
    before = _cut(wide, greatest(span.start - CONTEXT_CHARACTERS, lit(0)), span.start)
    after = _cut(wide, span.end, span.end + CONTEXT_CHARACTERS)
    # Drop the word at the edge of a full window: if truncated, it could falsely match a keyword.
    before = regexp_replace(before, rf"(?s)\A(?=.{{{CONTEXT_CHARACTERS}}})\p{{L}}+", "")
    after = regexp_replace(after, rf"(?s)\p{{L}}++\z(?<=.{{{CONTEXT_CHARACTERS}}})", "")

    def score_in_context(context: Column) -> Column:
        def score_for_kind(kind: PiiKind) -> Column:
            net_support = _keyword_indicator(
                context, kind.support
            ) - _keyword_indicator(context, kind.oppose)
            score = F.round(
                least(kind.score + CONTEXT_WEIGHT * net_support, lit(1.0)), 6
            )
            name = lit(kind.name).alias("kind")
            return struct(name, span.start, span.end, score.alias("score"))

        return coalesce(
            *(
                when(span.rank == rank, score_for_kind(kind))
                for rank, kind in enumerate(kinds)
            )
        )

    return let(concat_ws(" ", before, after), score_in_context)


def _keyword_indicator(context: Column, keywords: str) -> Column:
    """Return 1 if the context contains any keyword as a whole word (case-insensitive), else 0."""
    if not keywords:
        return lit(0)
    choices = "|".join(map(re.escape, keywords.split()))
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{choices})(?!\p{{L}})").cast("int")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan by doubling strides, since appending per element is quadratic."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    powers = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return aggregate(powers, values, scan_step)


def _to_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so slicing does not have to scan from the start."""
    return encode(text, "UTF-32")


def _cut(wide: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to keep the slice intact.
    bom = lit("\ufeff".encode("utf-32-be"))
    return decode(concat(bom, substr(wide, 4 * start + 1, 4 * (end - start))), "UTF-32")


def _array_or_empty(condition: Column, values: Column, array_type: str) -> Column:
    return when(condition, values.cast(array_type)).otherwise(array().cast(array_type))
