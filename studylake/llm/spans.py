"""Helpers for text spans (`kind`, `start`, `end`, `score`). Offsets are 0-based code points; `end` is exclusive."""

import codecs
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from studylake.llm.arrays import prefix_scan, bind_once


def find_matches(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches, with `start`, `end`, `value` and the unmatched text `before` and `after`.

    Spark does not return match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return bind_once(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def span(kind: str, match: Column, score: Column) -> Column:
    """Build a span struct from a match returned by `find_matches`."""
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        score.alias("score"),
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def sort_spans_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    keyed_spans = F.transform(
        spans, lambda s, i: F.struct(s["start"], i, s.alias("span"))
    )
    return F.transform(F.sort_array(keyed_spans), lambda entry: entry["span"])


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `<KIND>`. Overlapping spans are merged and use the first span's kind."""

    def replace_spans(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        # UTF-32 is fixed-width, so positions map directly to byte offsets. UTF-8 would need a scan for every span.
        def text_before_span(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap_bytes = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32_text, start * 4 + 1, (end - start) * 4),
            )
            return F.when(start <= end, F.decode(gap_bytes, "UTF-32"))

        parts = F.transform(
            sorted_spans,
            lambda s, i: F.concat(
                text_before_span(i, s["start"]),
                F.lit("<"),
                F.upper(s["kind"]),
                F.lit(">"),
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            text_before_span(F.size(sorted_spans), F.length(text)),
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(
            F.transform(sorted_spans, lambda s: s["end"]), F.greatest
        )
        return bind_once(
            F.encode(text, "UTF-32"),
            lambda utf32_text: bind_once(
                running_max_ends,
                lambda max_ends: replace_spans(utf32_text, sorted_spans, max_ends),
            ),
        )

    return F.when(
        F.size(spans) > 0, bind_once(sort_spans_by_start(spans), redact_sorted_spans)
    ).otherwise(text)
