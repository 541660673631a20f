"""Column expressions over arrays of spans, each a struct with ``kind``, ``start`` and ``end``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    labels = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(labels, ",")


def span_summary(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    """Return ``n_<kind>`` per base kind, a checksum of those spans, and all spans formatted."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
