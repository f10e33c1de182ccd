"""Found text spans as a column, and the compact summary columns derived from them.

A span is (kind, start, end, score, base): code-point offsets, end exclusive.
``base`` marks spans that the plain patterns of a kind find by themselves;
the others were added by a further check (a checksum, context, novelty).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPANS_TYPE = T.ArrayType(
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("score", T.DoubleType())
    .add("base", T.BooleanType())
)
ARROW_SPANS = to_arrow_type(SPANS_TYPE)


def in_order(spans: list[tuple], kinds: Sequence[str]) -> list[dict]:
    """Spans by start, then in the order of ``kinds``, then by end, as rows of ``SPANS_TYPE``."""
    rank = {kind: n for n, kind in enumerate(kinds)}
    spans = sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2]))
    return [dict(zip(("kind", "start", "end", "score", "base"), s, strict=True)) for s in spans]


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined; no spans give the empty string."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(found: DataFrame, kinds: Sequence[str], id_col: str = "doc_id", spans_col: str = "spans") -> DataFrame:
    """Per row: base spans counted by kind, a SHA-256 over all of them, and every span written out."""
    spans = F.col(spans_col)

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in kinds]
    base = written(F.filter(spans, lambda s: s["base"]))
    return found.select(id_col, *counts, F.sha2(base, 256).alias("base_sha256"), written(spans).alias("spans"))
