"""Column expressions for spans: a ``kind`` and a ``[start, end)`` range in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each span in ``text`` with ``mask``, merging overlapping or adjacent spans."""
    starts = F.concat(F.sort_array(spans["start"]), F.array(F.length(text)))
    ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))

    # Even when spans overlap, each unredacted gap runs from the nth sorted end to the next start.
    def extract_gaps(chars: Column) -> Column:
        ranges = F.zip_with(
            ends, starts, lambda left, right: F.array(left, right - left)
        )
        gaps = F.filter(
            ranges, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == F.size(spans))
        )
        return F.transform(
            gaps, lambda gap: F.concat_ws("", F.slice(chars, gap[0] + 1, gap[1]))
        )

    # Split once to keep the cost linear: each substring call would rescan the text from the start.
    unredacted_parts = F.transform(F.array(F.split(text, "")), extract_gaps)[0]
    return F.when(F.size(spans) > 0, F.array_join(unredacted_parts, mask)).otherwise(
        text
    )
