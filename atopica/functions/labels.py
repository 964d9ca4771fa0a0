"""Segment codes, their legacy aliases and ordinals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atopica.functions.numbers import col_of

# Segment codes in ordinal order (1, 2, 3).
SEGMENTS = ("respiratory", "asthma_combined", "atopic_march")
# Legacy label codes and the segment each stands for.
LEGACY_ALIASES = {"runny_sneezing": "respiratory", "congestion": "asthma_combined", "hypersensitive": "atopic_march"}
# Rule-based comorbidity segments of rhinitis patients, in display order.
RULE_SEGMENTS = ("rhinitis_asthma", "rhinitis_eczema", "rhinitis_only")


def _label_map() -> Column:
    pairs = [(s, s) for s in SEGMENTS] + list(LEGACY_ALIASES.items())
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def normalized_label(label) -> Column:
    return F.lower(F.trim(col_of(label)))


def canonical_segment(label) -> Column:
    """Current and legacy labels (trimmed, any case) to a segment code; anything else is null."""
    return F.try_element_at(_label_map(), normalized_label(label))


def segment_ordinal(segment) -> Column:
    s = col_of(segment)
    expr = F.when(s.isNull(), F.lit(None).cast("int"))
    for i, name in enumerate(SEGMENTS, start=1):
        expr = expr.when(s == name, F.lit(i))
    return expr


def is_legacy_label(label) -> Column:
    return F.coalesce(normalized_label(label).isin(*LEGACY_ALIASES), F.lit(False))


def segment_id(segment) -> Column:
    """0-based class id of a segment code (respiratory 0, asthma_combined 1, atopic_march 2)."""
    return segment_ordinal(segment) - 1


def rule_segment(asthma_start, eczema_start) -> Column:
    """Comorbidity segment of a rhinitis patient: asthma first, then eczema, else rhinitis only."""
    return (
        F.when(col_of(asthma_start).isNotNull(), F.lit(RULE_SEGMENTS[0]))
        .when(col_of(eczema_start).isNotNull(), F.lit(RULE_SEGMENTS[1]))
        .otherwise(F.lit(RULE_SEGMENTS[2]))
    )
