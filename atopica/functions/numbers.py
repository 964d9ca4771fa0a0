"""Numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number written as text: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value passes unchanged."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def text_to_number(text) -> Column:
    """Text holding a plain decimal number as a double; anything else ('-', '1.0mm', 'NaN') is null."""
    t = col_of(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn`` as a lambda variable.

    Expressions that refer to one costly sub-expression several times (a parsed JSON value, a
    variant field) would otherwise have that sub-expression copied into every reference when
    Spark merges projections; binding it keeps the work and the plan linear.
    """
    return F.transform(F.array(value), fn)[0]


NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def variant_number(v, path: str) -> Column:
    """A JSON field read as a number: JSON numbers as they are, strings only when plain decimals.

    Booleans, objects, arrays, other text and null give null.
    """

    def read(item: Column) -> Column:
        # Most values are plain decimals, as text or as a number; only the others need their type looked up.
        other = F.when(F.schema_of_variant(item).rlike(NUMERIC_VARIANT), nan_to_null(F.try_variant_get(item, "$", "double")))
        return F.coalesce(bind(F.try_variant_get(item, "$", "string"), text_to_number), other)

    return bind(F.try_variant_get(col_of(v), path, "variant"), read)


def clip(c, lo, hi) -> Column:
    """Clip into [lo, hi]; null stays null (``least``/``greatest`` would skip the null)."""
    c = col_of(c)
    return F.when(c < lo, F.lit(lo) if not isinstance(lo, Column) else lo).when(
        c > hi, F.lit(hi) if not isinstance(hi, Column) else hi
    ).otherwise(c)


def keyed_uniform_int(key, salt: str, lo: int, hi: int) -> Column:
    """A repeatable integer in [lo, hi] from a hash of ``salt:key`` (first 8 hex digits of md5)."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), col_of(key).cast("string"))), 1, 8), 16, 10).cast("bigint")
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def seeded_hash(key, seed) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an integer: a repeatable shuffle order."""
    return F.conv(
        F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))), 1, 8), 16, 10
    ).cast("bigint")
