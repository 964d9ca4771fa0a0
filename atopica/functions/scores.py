"""Symptom-score expressions: severity, shares, visual-analogue bands, precipitation labels
and the fifteen risk rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atopica.functions.numbers import col_of

# The four symptom scores of a scored record, in display order.
SYMPTOMS = ("rhinorrhea", "congestion", "sneezing", "ocular")
SCORE_COLUMNS = tuple(f"symptom_{s}" for s in SYMPTOMS)
# The four diary scores, in the same symptom order.
DIARY_SCORES = ("nasal_discharge", "nasal_congestion", "sneezing", "eye_itching")
MAX_TOTAL = 40.0

# Severity bands: upper bounds (exclusive) of mild, moderate and caution; above is severe.
SEVERITY_BANDS = ((25.0, "mild"), (50.0, "moderate"), (75.0, "caution"))
# Visual-analogue bands: inclusive ranges and their labels.
VAS_BANDS = ((0.0, 0.0, "0"), (1.0, 2.0, "1-2"), (3.0, 4.0, "3-4"), (5.0, 6.0, "5-6"), (7.0, 8.0, "7-8"), (9.0, 10.0, "9-10"))
ALERT_LEVELS = ("error", "warning", "info")


def total_score(cols=SCORE_COLUMNS) -> Column:
    total = None
    for c in cols:
        total = col_of(c) if total is None else total + col_of(c)
    return total


def severity(cols=SCORE_COLUMNS) -> Column:
    """Sum of the four scores as a percentage of 40; null if any score is null."""
    return total_score(cols).cast("double") / MAX_TOTAL * 100.0


def severity_band(sev) -> Column:
    s = col_of(sev)
    expr = F.when(s.isNull(), F.lit(None).cast("string"))
    for bound, name in SEVERITY_BANDS:
        expr = expr.when(s < bound, F.lit(name))
    return expr.otherwise(F.lit("severe"))


def score_share(score, total) -> Column:
    """A score's share of the total, for scores above 0; null for zero or null."""
    s, t = col_of(score), col_of(total)
    return F.when((s > 0) & (t > 0), s.cast("double") / t)


def vas_band(score) -> Column:
    """Visual-analogue band of a score; values in no band (2.5, -1, NaN, null) give ''."""
    s = col_of(score)
    expr = F.when(s.isNull() | F.isnan(s), F.lit(""))
    for lo, hi, name in VAS_BANDS:
        expr = expr.when((s >= lo) & (s <= hi), F.lit(name))
    return expr.otherwise(F.lit(""))


def precipitation_label(value) -> Column:
    """'none' for null, NaN or 0; otherwise the value to one decimal (half to even) with ' mm'."""
    v = col_of(value)
    return F.when(v.isNull() | F.isnan(v) | (v == 0), F.lit("none")).otherwise(
        F.format_string("%.1f mm", F.bround(v, 1))
    )


def _rule(cond: Column, rule: int, level: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(level).alias("level")))


def _first(*cases: Column) -> Column:
    return F.coalesce(*cases)


def risk_rules(segment, sev, pm10, pm25, humidity, rhinorrhea, congestion, sneezing, ocular) -> Column:
    """Fired risk rules in output order, as an array of struct<rule:int, level:string>.

    Within each group only the first matching rule fires; a null input fires nothing.
    """
    seg, s = col_of(segment), col_of(sev)
    p10, p25, hum = col_of(pm10), col_of(pm25), col_of(humidity)
    r, c, z, o = col_of(rhinorrhea), col_of(congestion), col_of(sneezing), col_of(ocular)
    resp, asth, march = seg == "respiratory", seg == "asthma_combined", seg == "atopic_march"
    groups = [
        _first(_rule(s >= 75, 1, "error"), _rule(s >= 50, 2, "warning")),
        _first(_rule(p10 > 150, 3, "error"), _rule(p10 > 80, 4, "warning"), _rule(p10 > 30, 5, "info")),
        _rule(p25 > 35, 6, "warning"),
        _first(_rule(hum >= 70, 7, "warning"), _rule(hum <= 30, 8, "warning")),
        _rule(resp & (p10 > 30), 9, "info"),
        _rule(resp & (F.coalesce(r >= 7, F.lit(False)) | F.coalesce(z >= 7, F.lit(False))), 10, "warning"),
        _rule(asth & (hum < 40), 11, "info"),
        _rule(asth & (c >= 7), 12, "warning"),
        _rule(asth & (p10 > 80), 13, "error"),
        _rule(march & (p25 > 35), 14, "error"),
        _rule(march & (o >= 7), 15, "warning"),
    ]
    return F.array_compact(F.array(*groups))


def worst_level(levels) -> Column:
    """Most serious level in an array of levels: error over warning over info; null if none."""
    arr = col_of(levels)
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for lvl in ALERT_LEVELS:
        expr = expr.when(F.array_contains(arr, lvl), F.lit(lvl))
    return expr
