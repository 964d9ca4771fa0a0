"""Parsers for stored feed responses (air quality, short-range forecast, pollen risk).

Payloads are JSON whose shape varies (a list or a single object, numbers or strings, missing or
extra fields), so they are parsed once into Spark's VARIANT type and read with typed
``try_variant_get`` paths. Everything stays in JVM expressions; each payload is expanded inside
its own row, so parsing needs no shuffle. Payloads that cannot be used go to a rejects frame
with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atopica.functions.numbers import bind, variant_number
from atopica.functions.times import forecast_timestamp, hour24_timestamp
from atopica.session import spread


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _get(v, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v if isinstance(v, Column) else F.col(v), path, type_)


def _variant_array(v: Column) -> Column:
    """A variant holding a JSON array as array<variant>, a single object as a one-element array."""
    return F.coalesce(_get(v, "$", "array<variant>"), F.when(_kind(v).startswith("OBJECT"), F.array(v)))


# Air payload shape: readings under response.body.items; values stay VARIANT because they
# arrive as numbers, numeric strings or placeholders such as '-'.
AIR_PAYLOAD = (
    "struct<response: struct<body: struct<items: array<struct<"
    "dataTime: string, pm10Value: variant, pm25Value: variant, o3Value: variant>>>>>"
)
AIR_VALUES = (("pm10Value", "pm10"), ("pm25Value", "pm25"), ("o3Value", "o3"))


def parse_air(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored air responses to (readings, rejects).

    readings: payload_id, item (0-based position), station, fetched_at, reading_time, date,
    pm10, pm25, o3. rejects: payload_id, station, fetched_at, reason (unparsable, error
    response, empty items).
    """
    parsed = spread(feed).withColumn("__s", F.from_json("payload", AIR_PAYLOAD))
    items = F.col("__s.response.body.items")
    # Only payloads without items are parsed a second time, to name the reason.
    v = F.try_parse_json("payload")
    body = _get(v, "$.response.body")
    reason = F.when(
        items.isNull() | (F.size(items) == 0),
        F.when(v.isNull(), F.lit("unparsable"))
        .when(body.isNull() | F.is_variant_null(body), F.lit("error response"))
        .otherwise(F.lit("empty items")),
    )
    tagged = parsed.withColumn("__reason", reason)
    rejects = tagged.where(F.col("__reason").isNotNull()).select(
        "payload_id", "station", "fetched_at", F.col("__reason").alias("reason")
    )
    # Without items there is nothing to expand; a filter on the reason would parse every payload again.
    exploded = parsed.select("payload_id", "station", "fetched_at", F.posexplode(items).alias("item", "__it"))
    reading_time = hour24_timestamp(F.col("__it.dataTime"))
    readings = exploded.select(
        "payload_id",
        F.col("item").cast("int").alias("item"),
        "station",
        "fetched_at",
        reading_time.alias("reading_time"),
        F.to_date(reading_time).alias("date"),
        *[variant_number(F.col(f"__it.{src}"), "$").alias(dst) for src, dst in AIR_VALUES],
    )
    return readings, rejects


FORECAST_CATEGORIES = {"TMP": "temperature", "REH": "humidity", "PCP": "precipitation"}


def parse_forecast(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored forecast responses to (hourly rows, rejects).

    Items with category TMP, REH or PCP are pivoted to temperature, humidity and precipitation
    per (payload, fcst_date, fcst_time); a category repeated for one hour takes the later item.
    The pivot runs with higher-order functions inside each payload's row, so no shuffle is needed.
    """
    parsed = spread(feed)

    def items(v: Column) -> Column:
        return bind(_get(v, "$.response.body.items.item"), _variant_array)

    def problem(v: Column) -> Column:
        body = _get(v, "$.response.body")
        return (
            F.when(v.isNull(), F.lit("unparsable"))
            .when(body.isNull() | F.is_variant_null(body), F.lit("error response"))
            .when(F.coalesce(F.size(items(v)), F.lit(0)) <= 0, F.lit("empty items"))
        )

    reason = bind(F.try_parse_json("payload"), problem)
    rejects = parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("payload_id", "fetched_at", "reason")

    def of_category(arr: Column, cat: str) -> Column:
        """Hours and values of a category, the last item first."""
        found = F.reverse(F.filter(arr, lambda x: _get(x, "$.category", "string") == cat))
        hour = lambda x: F.struct(_get(x, "$.fcstDate", "string").alias("d"), _get(x, "$.fcstTime", "string").alias("t"))
        return bind(found, lambda f: F.struct(F.transform(f, hour).alias("hours"), F.transform(f, lambda x: variant_number(x, "$.fcstValue")).alias("values")))

    def pivot(series: Column) -> Column:
        def value(cat: str, hour: Column) -> Column:
            return bind(F.array_position(series[cat]["hours"], hour), lambda i: F.when(i > 0, F.get(series[cat]["values"], i.cast("int") - 1)))

        hours = F.array_distinct(F.concat(*[series[c]["hours"] for c in FORECAST_CATEGORIES]))
        return F.transform(hours, lambda h: F.struct(h["d"].alias("d"), h["t"].alias("t"), *[value(c, h).alias(c) for c in FORECAST_CATEGORIES]))

    series = lambda arr: F.struct(*[of_category(arr, c).alias(c) for c in FORECAST_CATEGORIES])
    # One expression from text to hours: each payload is parsed once, and unusable ones have no hours.
    hours = bind(bind(bind(F.try_parse_json("payload"), items), series), pivot)
    keyed = parsed.select("payload_id", "nx", "ny", "base_date", "base_time", "fetched_at", F.explode(hours).alias("__k"))
    hourly = keyed.select(
        "payload_id",
        "nx",
        "ny",
        "base_date",
        "base_time",
        "fetched_at",
        F.col("__k.d").alias("fcst_date"),
        F.col("__k.t").alias("fcst_time"),
        forecast_timestamp(F.col("__k.d"), F.col("__k.t")).alias("forecast_time"),
        *[F.col(f"__k.{c}").alias(name) for c, name in FORECAST_CATEGORIES.items()],
    )
    return hourly, rejects


def _truthy(v: Column) -> Column:
    """Python-style truthiness of a JSON value: null, '' and 0 are false."""
    k = _kind(v)
    numeric = k.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    return (
        F.when(v.isNull() | (k == "VOID") | (k == "NULL"), F.lit(False))
        .when(k == "STRING", _get(v, "$", "string") != "")
        .when(numeric, _get(v, "$", "double") != 0)
        .when(k == "BOOLEAN", _get(v, "$", "boolean"))
        .otherwise(F.lit(True))
    )


def _as_int(v: Column) -> Column:
    """A JSON value read as an integer: integral numbers and strings of digits; else null."""
    k = _kind(v)
    numeric = k.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    text = F.trim(_get(v, "$", "string"))
    num = _get(v, "$", "double")
    return (
        F.when(k == "STRING", F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int")))
        .when(numeric & (num == F.floor(num)), num.cast("int"))
    )


def pollen_grade(payload: Column) -> Column:
    """Grade of a pollen response: first item's first truthy of h0, today, value, as an integer."""

    def from_payload(v: Column) -> Column:
        items = _get(v, "$.response.body.items")
        item_field = _get(v, "$.response.body.items.item")
        return F.coalesce(
            _get(v, "$.response.body.items.item[0]"),
            F.when(_kind(item_field).startswith("OBJECT"), item_field),
            F.when(_kind(items).startswith("ARRAY"), _get(v, "$.response.body.items[0]")),
        )

    def from_item(first: Column) -> Column:
        candidates = F.array(*[_get(first, f"$.{f}") for f in ("h0", "today", "value")])
        return F.try_element_at(F.filter(candidates, _truthy), F.lit(1))

    chosen = bind(bind(F.try_parse_json(payload), from_payload), from_item)
    return bind(chosen, _as_int)


POLLEN_SPECIES = ("pine", "oak", "birch", "mugwort")


def parse_pollen(feed: DataFrame) -> DataFrame:
    """One row per (area_no, slot) with the grade of each species.

    Per (area_no, slot, species) the payload with the latest fetched_at, then highest
    payload_id, counts; the choice is a map-side-combined ``max_by``.
    """
    latest = feed.groupBy("area_no", "slot", "species").agg(
        F.max_by("payload", F.struct("fetched_at", "payload_id")).alias("payload")
    )
    graded = latest.withColumn("grade", pollen_grade(F.col("payload")))
    return graded.groupBy("area_no", "slot").agg(
        *[F.max(F.when(F.col("species") == s, F.col("grade"))).cast("int").alias(s) for s in POLLEN_SPECIES]
    )
