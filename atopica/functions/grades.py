"""Air-quality grades, alert levels and pollen grade names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atopica.functions.numbers import col_of

# Inclusive upper bounds of the good, moderate and bad grades; anything above is very_bad.
PM10_BOUNDS = (30.0, 80.0, 150.0)
PM25_BOUNDS = (15.0, 35.0, 75.0)
O3_BOUNDS = (0.030, 0.090, 0.150)
GRADE_NAMES = ("good", "moderate", "bad", "very_bad")

# Ozone alert levels, checked in this order: (lower bound, inclusive, level).
OZONE_ALERTS = ((0.50, True, "emergency"), (0.30, True, "warning"), (0.12, True, "advisory"), (0.090, False, "bad"))

# Pollen grade names by grade; any other grade is 'unknown'.
POLLEN_GRADE_NAMES = {0: "absent", 1: "low", 2: "moderate", 3: "high", 4: "very_high"}
POLLEN_SPECIES = ("pine", "oak", "birch", "mugwort")
WEED_SPECIES = ("mugwort",)


def grade(value, bounds=PM10_BOUNDS) -> Column:
    """Grade by inclusive upper bounds; null stays null."""
    v = col_of(value)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for bound, name in zip(bounds, GRADE_NAMES):
        expr = expr.when(v <= bound, F.lit(name))
    return expr.otherwise(F.lit(GRADE_NAMES[-1]))


def ozone_alert(o3) -> Column:
    v = col_of(o3)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for bound, inclusive, level in OZONE_ALERTS:
        expr = expr.when(v >= bound if inclusive else v > bound, F.lit(level))
    return expr.otherwise(F.lit("none"))


def dust_alert(pm10, pm25) -> Column:
    """bad if pm10 > 80 or pm25 > 35, else moderate if pm10 > 30 or pm25 > 15, else good.

    A null side is ignored; both null gives null.
    """
    a, b = col_of(pm10), col_of(pm25)

    def over(c, t):
        return F.coalesce(c > t, F.lit(False))

    return (
        F.when(a.isNull() & b.isNull(), F.lit(None).cast("string"))
        .when(over(a, 80) | over(b, 35), F.lit("bad"))
        .when(over(a, 30) | over(b, 15), F.lit("moderate"))
        .otherwise(F.lit("good"))
    )


def humidity_alert(humidity) -> Column:
    h = col_of(humidity)
    return F.when(h >= 70, F.lit("high")).when(h <= 30, F.lit("low")).when(h.isNotNull(), F.lit("none"))


def pollen_grade_name(g) -> Column:
    g = col_of(g)
    expr = F.when(g.isNull(), F.lit(None).cast("string"))
    for k, name in POLLEN_GRADE_NAMES.items():
        expr = expr.when(g == k, F.lit(name))
    return expr.otherwise(F.lit("unknown"))


def pollen_level(g) -> Column:
    g = col_of(g)
    return F.when(g >= 4, F.lit("error")).when(g == 3, F.lit("warning")).when(g.isNotNull(), F.lit("info"))
