"""Personal data (PII) detection by bootstrapping from validated seeds, using built-in Spark functions.

Email addresses, IP addresses, card numbers and international phone numbers can be recognized by format alone. These
seeds reveal the context patterns that surround personal data in a corpus, such as ``call me on _``. The patterns and
the candidate identifiers they match form a bipartite graph, in which confidence propagates from identifiers to
patterns and back until convergence. This discovers identifiers in unknown formats, such as local phone numbers.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.columns import (
    evaluate_once,
    row_key,
    running,
    text_or_empty,
    temp_column_name,
)
from assayhouse.llm.common.joins import broadcast_if_fits
from assayhouse.operators.joins import salted_join, union_all
from assayhouse.storage.scratch import materialize, scratch_scope

MIN_CONFIDENCE = 0.65

# Pattern scoring: the penalty per unlabeled value, and a smoothing prior of misses added to every pattern.
_UNKNOWN_WEIGHT, _PRIOR_MISSES = 0.25, 2
_MIN_IDENTIFIER_CHARS, _CONTEXT_CHARS = 5, 60
# Alphanumeric runs joined by punctuation or digit group separators, containing at least one digit or "@".
_IDENTIFIER = (
    r"(?<![\p{L}\p{N}_./+%@-])(?=\(?[\p{L}_./+%-]*+[0-9@])[+(@]?[\p{L}\p{N}]++"
    r"(?:(?:[-_./@+%]|(?<=[0-9])[ ()-]{1,2}(?=[0-9]))[\p{L}\p{N}]++)*+"
)
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, confidence double>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


@dataclass(frozen=True)
class SeedKind:
    """Rule selecting leftmost, non-overlapping ``pattern`` matches that pass ``is_valid``. All contain ``sign``."""

    name: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
SEED_KINDS = (
    SeedKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    SeedKind(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"\A(?>{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}\z"),
    ),
    SeedKind(
        "card",
        "",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(16, 19)
        & _passes_luhn(_extract_digits(value)),
    ),
    SeedKind(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapResult:
    """The accepted ``patterns`` (pattern, kind, confidence) and new ``identifiers`` (value, kind, confidence)."""

    patterns: DataFrame
    identifiers: DataFrame


@scratch_scope()
def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    min_confidence: float = MIN_CONFIDENCE,
    name: str = "spans",
) -> DataFrame:
    """Add an array column ``name`` of (kind, start, end, confidence), sorted by start, to ``docs`` (doc_id, text).

    Offsets are zero-based code points with exclusive ends. ``SEED_KINDS`` matches have confidence 1, and matches of
    different kinds may overlap. ``seeds`` (value, kind) adds known identifiers, which may be of custom kinds. A
    discovered identifier takes the confidence of its best pattern and is tagged wherever it occurs.

    Null text is treated as empty, and duplicate texts add no evidence. All rows and other columns are preserved; an
    existing ``name`` column is replaced. Texts are shuffled only if the discovered spans are too large to broadcast.
    """
    key_col = temp_column_name("key")
    learned_col = temp_column_name("learned")
    mentions = materialize(find_mentions(docs))
    identifiers = bootstrap(mentions, seeds, min_confidence=min_confidence).identifiers
    if seeds is not None:
        identifiers = identifiers.unionByName(_with_full_confidence(seeds))

    unvalidated = mentions.filter(F.col("kind").isNull()).drop("kind", "patterns")
    matched = salted_join(
        unvalidated, identifiers, ["value"], spread_by=["row"], salts=1
    )
    span = F.struct("kind", "start", "end", "confidence")
    spans_by_row = matched.groupBy(F.col("row").alias(key_col)).agg(
        F.collect_set(span).alias(learned_col)
    )
    # Only span positions remain in scratch storage after this call, never the identifier values.
    spans_by_row = broadcast_if_fits(
        materialize(spans_by_row, scoped=False), 64 + 64 * F.size(learned_col)
    )

    spans = F.concat(
        find_seed_spans("text"), F.coalesce(learned_col, F.array().cast(_SPANS_SCHEMA))
    )
    joined = docs.join(
        spans_by_row, row_key("doc_id", "text") == F.col(key_col), "left"
    )
    return joined.withColumn(name, sort_spans(spans, lambda s: s.start)).drop(
        key_col, learned_col
    )


def redact_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, **options
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in each text with placeholders such as ``[EMAIL]``."""
    spans_col = temp_column_name("spans")
    annotated = find_personal_data(docs, seeds, name=spans_col, **options)
    return annotated.withColumn("text", redact(F.col("text"), F.col(spans_col))).drop(
        spans_col
    )


def find_seed_spans(text: Column | str) -> Column:
    """Return the spans of validated matches in a text, in ``SEED_KINDS`` order and then by start."""

    def find_kind_spans(kind: SeedKind, content: Column) -> Column:
        search_text = F.when(content.contains(kind.sign), content).otherwise("")
        valid_matches = F.filter(
            _find_matches(search_text, kind.pattern),
            lambda match: kind.is_valid(match.value),
        )
        return F.transform(
            valid_matches,
            lambda match: F.struct(
                F.lit(kind.name), match.start, match.end, F.lit(1.0)
            ),
        ).cast(_SPANS_SCHEMA)

    return evaluate_once(
        _prefilter_text(text),
        lambda content: F.concat(
            *(find_kind_spans(kind, content) for kind in SEED_KINDS)
        ),
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract each candidate identifier's row, start, end, value, seed ``kind`` (or null) and context ``patterns``."""
    matches = _find_matches(_prefilter_text("text"), _IDENTIFIER)
    # inline_outer stops the optimizer from adding a non-empty filter that would search each text a second time.
    mentions = docs.select(row_key("doc_id", "text").alias("row"), "text").select(
        "row", F.inline_outer(matches)
    )

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)

    before, after = F.col("before"), F.col("after")
    slot, space = F.lit("_"), F.lit(" ")
    contexts = (
        (F.get(before, 0), slot),
        (F.get(before, 1), F.get(before, 0), slot),
        (F.get(before, 0), slot, F.get(after, 0)),
        (slot, F.get(after, 0), F.get(after, 1)),
    )
    patterns = (
        reduce(lambda left, right: F.concat(left, space, right), context)
        for context in contexts
    )
    kinds = (
        F.when(
            F.exists(
                F.regexp_extract_all("value", F.lit(kind.pattern), 0), kind.is_valid
            ),
            kind.name,
        )
        for kind in SEED_KINDS
    )
    return (
        mentions.filter(F.length("value") >= _MIN_IDENTIFIER_CHARS)
        .withColumns({"before": F.reverse(tokenize(before)), "after": tokenize(after)})
        .withColumns(
            {
                "kind": F.coalesce(*kinds),
                "patterns": F.array_compact(F.array(*patterns)),
            }
        )
        .drop("before", "after")
    )


def bootstrap(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    *,
    min_confidence: float = MIN_CONFIDENCE,
) -> BootstrapResult:
    """Alternately score patterns and identifiers in materialized ``find_mentions`` output until convergence.

    A pattern's confidence is the fraction of its distinct values that belong to its dominant kind, each weighted by
    its own confidence. Values of other kinds count as full misses and unlabeled values as partial misses. Confidence
    therefore decays with each hop from the seeds, which prevents semantic drift.
    """
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    validated = mentions.select("value", "kind")
    known_dfs = [
        materialize(
            _with_full_confidence(
                validated
                if seeds is None
                else validated.union(seeds.select("value", "kind"))
            )
        )
    ]
    while True:
        labeled_edges = salted_join(
            edges,
            union_all(known_dfs),
            ["value"],
            "left",
            spread_by=["pattern"],
            salts=1,
        )
        patterns = materialize(
            _score_patterns(labeled_edges).filter(F.col("confidence") >= min_confidence)
        )
        unlabeled_edges = labeled_edges.filter(F.col("kind").isNull()).select(
            "pattern", "value"
        )
        candidates = salted_join(
            unlabeled_edges, patterns, ["pattern"], spread_by=["value"]
        )
        best_labels = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        known_dfs.append(
            materialize(best_labels.select("value", "best.kind", "best.confidence"))
        )
        if known_dfs[-1].isEmpty():
            return BootstrapResult(patterns, union_all(known_dfs[1:]))


def sort_spans(spans: Column, key: Callable[[Column], Column]) -> Column:
    """Sort spans by ``key``, breaking ties on the span's fields."""
    keyed = F.transform(
        spans, lambda span: F.struct(key(span).alias("key"), span.alias("span"))
    )
    return F.transform(F.sort_array(keyed), lambda entry: entry.span)


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, which must be sorted by start, with ``[KIND]`` placeholders. Overlapping spans are merged."""

    def replace_spans(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, length: Column) -> Column:
            # Prepend a byte order mark so that the decoder does not strip one at the start of the slice.
            return F.decode(
                F.concat(
                    F.lit(b"\0\0\xfe\xff"),
                    F.substring(encoded, 4 * start + 1, 4 * length),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start - prev_end), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # UTF-32 uses four bytes per character, so slicing does not have to scan the preceding text.
    utf32_text = F.encode(text_or_empty(text), "UTF-32")
    redacted = evaluate_once(
        utf32_text,
        lambda encoded: evaluate_once(
            running(spans.end, F.greatest), lambda ends: replace_spans(encoded, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _prefilter_text(text: Column | str) -> Column:
    """Return the text if it contains a digit or "@", as every identifier does, or an empty string otherwise."""
    return F.when(F.rlike(text, F.lit("[0-9@]")), text_or_empty(text)).otherwise("")


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's start, end, value, and ``before`` and ``after`` context, bounded by adjacent matches."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(running(segment_lengths, operator.add), build_match)

    def search(content: Column) -> Column:
        def locate_values(values: Column) -> Column:
            return evaluate_once(
                F.when(F.size(values) > 0, F.split(content, pattern)),
                lambda gaps: build_matches(values, gaps),
            )

        return evaluate_once(
            F.regexp_extract_all(content, F.lit(pattern), 0), locate_values
        )

    return evaluate_once(text, search)


def _with_full_confidence(identifiers: DataFrame) -> DataFrame:
    labeled = identifiers.select("value", "kind").dropna()
    return labeled.groupBy("value").agg(
        F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )


def _score_patterns(labeled_edges: DataFrame) -> DataFrame:
    kind_stats = labeled_edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"),
        F.sum(F.when(F.col("kind").isNull(), _UNKNOWN_WEIGHT).otherwise(1)).alias(
            "trials"
        ),
    )
    dominant = F.max(F.struct("support", "kind"))
    confidence = F.round(dominant.support / (F.sum("trials") + _PRIOR_MISSES), 12)
    return kind_stats.groupBy("pattern").agg(
        dominant.kind.alias("kind"), confidence.alias("confidence")
    )
