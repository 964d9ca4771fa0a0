"""Validation of scoring-request bodies (JSON text) against the request schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atopica.functions.numbers import bind
from atopica.session import spread

# Request fields in check order: (name, kind, lowest, highest, default); a default of None
# marks a required field, a highest of None an open upper bound.
REQUEST_FIELDS = (
    ("has_asthma", "int", 0, 1, None),
    ("has_atopic_derm", "int", 0, 1, None),
    ("has_food_allergy", "int", 0, 1, None),
    ("rhinitis_onset_age", "number", 0.0, None, None),
    ("food_allergy_count", "int", 0, 10, 0),
    ("rhinitis_duration", "number", 0.0, None, 0.0),
    ("atopic_march", "int", 0, 1, 0),
    ("symptom_rhinorrhea", "int", 0, 10, 0),
    ("symptom_congestion", "int", 0, 10, 0),
    ("symptom_sneezing", "int", 0, 10, 0),
    ("symptom_ocular", "int", 0, 10, 0),
    ("is_female", "int", 0, 1, 0),
)

_NUMERIC_KIND = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _check(e: Column) -> Column:
    """Reason (or null) and typed value of one field entry struct<name, is_int, lo, hi, required, default, x>."""
    x = e["x"]

    def from_text(text: Column) -> Column:
        as_int = F.when(text.rlike(_INT_TEXT), F.trim(text).try_cast("bigint").cast("double"))
        return F.when(e["is_int"], as_int).otherwise(F.when(text.rlike(_NUMBER_TEXT), F.trim(text).try_cast("double")))

    def read(k: Column) -> Column:
        value = F.when(k == "STRING", bind(F.try_variant_get(x, "$", "string"), from_text)).when(
            k.rlike(_NUMERIC_KIND), bind(F.try_variant_get(x, "$", "double"), lambda n: F.when(~e["is_int"] | (n == F.floor(n)), n))
        )
        return F.struct((x.isNull() | (k == "VOID") | (k == "NULL")).alias("absent"), value.alias("value"))

    def decide(parsed: Column) -> Column:
        absent, p = parsed["absent"], parsed["value"]
        in_range = (p >= e["lo"]) & (e["hi"].isNull() | (p <= e["hi"]))
        reason = (
            F.when(absent & e["required"], F.concat(e["name"], F.lit(":missing")))
            .when(absent, F.lit(None).cast("string"))
            .when(p.isNull() | F.isnan(p), F.concat(e["name"], F.lit(":type")))
            .when(~in_range, F.concat(e["name"], F.lit(":range")))
        )
        value = F.when(absent, e["default"]).otherwise(p)
        return F.struct(reason.alias("reason"), value.alias("value"))

    return bind(bind(F.schema_of_variant(x), read), decide)


def validate_frame(df: DataFrame, body: str = "body", prefix: str = "") -> DataFrame:
    """Add ``valid``, ``reasons`` and the typed request fields (null unless valid).

    The body is parsed once; the twelve field checks run as one ``transform`` over an array of
    field entries, so every intermediate value is bound once per row. The result is generated by
    ``inline``: a later filter on it can't be moved below and repeat the checks.
    """
    fields = "struct<" + ", ".join(f"{n}: variant" for n in FIELD_NAMES) + ">"

    def entries(v: Column) -> Column:
        return F.when(F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), bind(F.try_variant_get(v, "$", fields), of_fields))

    def of_fields(obj: Column) -> Column:
        return F.array(
            *[
                F.struct(
                    F.lit(name).alias("name"),
                    F.lit(kind == "int").alias("is_int"),
                    F.lit(float(lo)).alias("lo"),
                    F.lit(None if hi is None else float(hi)).cast("double").alias("hi"),
                    F.lit(default is None).alias("required"),
                    F.lit(None if default is None else float(default)).cast("double").alias("default"),
                    obj[name].alias("x"),
                )
                for name, kind, lo, hi, default in REQUEST_FIELDS
            ]
        )

    checks = F.transform(bind(F.try_parse_json(F.col(body)), entries), _check)

    def summarize(c: Column) -> Column:
        reasons = F.when(c.isNull(), F.array(F.lit("body:unparsable"))).otherwise(
            F.filter(F.transform(c, lambda r: r["reason"]), lambda r: r.isNotNull())
        )
        valid = F.size(reasons) == 0
        return F.struct(
            reasons.alias("reasons"),
            valid.alias("valid"),
            F.when(valid, F.transform(c, lambda r: r["value"])).alias("values"),
        )

    out = spread(df).select("*", F.inline(F.transform(F.array(checks), summarize)).alias("__reasons", "__valid", "__values"))
    cols = {f"{prefix}reasons": F.col("__reasons"), f"{prefix}valid": F.col("__valid")}
    for i, (name, kind, *_rest) in enumerate(REQUEST_FIELDS):
        v = F.col("__values")[i]
        cols[f"{prefix}{name}"] = v.cast("int") if kind == "int" else v
    return out.withColumns(cols).drop("__reasons", "__valid", "__values")


FIELD_NAMES = tuple(f[0] for f in REQUEST_FIELDS)
