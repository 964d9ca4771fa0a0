"""Environment jobs: parsing the stored air, forecast and pollen feeds, grading readings,
resolving request locations, as-of lookups of the air and forecast at request time, daily
station exposure for diary entries, and a per-station conditions board.

``stations`` (one row per monitoring place) and ``segment_guide`` are fixed dimension tables
and are broadcast. Deduplicated readings are bounded by stations x hours in the covered span,
not by how many overlapping payloads repeat them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions import grades
from atopica.functions.scores import precipitation_label
from atopica.functions.times import (
    forecast_base_date,
    forecast_base_time,
    forecast_issue,
    pollen_slot,
    to_local,
)
from atopica.operators.asof import asof_backward
from atopica.operators.ranking import top_k_per_group
from atopica.plans.common import output_dir, store
from atopica.sources import feeds
from atopica.sources.tables import read_table

FALLBACK_PLACE = "Central Square"


def _air(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return feeds.parse_air(read_table(spark, data_dir, "air_feed"))


def air_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per reading of every usable air payload; unusable payloads are stored as rejects."""
    readings, rejects = _air(spark, data_dir)
    store(rejects, f"{output_dir(spark, 'air_readings', out_dir)}/rejects")
    return readings.select("payload_id", "item", "station", "reading_time", "date", "pm10", "pm25", "o3")


def with_air_grades(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pm10_grade": grades.grade("pm10", grades.PM10_BOUNDS),
            "pm25_grade": grades.grade("pm25", grades.PM25_BOUNDS),
            "o3_grade": grades.grade("o3", grades.O3_BOUNDS),
            "ozone_alert": grades.ozone_alert("o3"),
            "dust_alert": grades.dust_alert("pm10", "pm25"),
        }
    )


def environment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of each air reading and its ozone and dust alert levels."""
    readings, _ = _air(spark, data_dir)
    return with_air_grades(readings).select(
        "payload_id", "item", "pm10_grade", "pm25_grade", "o3_grade", "ozone_alert", "dust_alert"
    )


def unique_readings(readings: DataFrame, valid_only: bool = True) -> DataFrame:
    """One reading per (station, reading_time): latest fetch, then highest payload_id, lowest item."""
    r = readings.where(F.col("reading_time").isNotNull())
    if valid_only:
        r = r.where(F.col("pm10").isNotNull())
    picked = r.groupBy("station", "reading_time").agg(
        F.max_by(
            F.struct("payload_id", "item", "fetched_at", "pm10", "pm25", "o3"),
            F.struct("fetched_at", "payload_id", (-F.col("item")).alias("neg_item")),
        ).alias("r")
    )
    return picked.select("station", "reading_time", "r.*")


def station_series_edge(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """The n latest valid dust readings of each station, rank 1 the newest."""
    readings, _ = _air(spark, data_dir)
    uniq = unique_readings(readings).select("station", "reading_time", "pm10")
    return top_k_per_group(uniq, ["station"], [F.col("reading_time").desc()], n).select(
        "station", "rank", "reading_time", "pm10"
    )


def _forecast(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return feeds.parse_forecast(read_table(spark, data_dir, "forecast_feed"))


def forecast_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast responses pivoted to temperature, humidity and precipitation per forecast hour."""
    hourly, rejects = _forecast(spark, data_dir)
    store(rejects, f"{output_dir(spark, 'forecast_readings', out_dir)}/rejects")
    return hourly.select(
        "payload_id", "nx", "ny", "base_date", "base_time", "fcst_date", "fcst_time", "forecast_time",
        "temperature", "humidity", "precipitation",
    )


def precipitation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of each forecast hour's precipitation."""
    hourly, _ = _forecast(spark, data_dir)
    return hourly.select("payload_id", "fcst_date", "fcst_time", precipitation_label("precipitation").alias("label"))


def pollen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (area_no, slot) with the pollen grade of each species."""
    return feeds.parse_pollen(read_table(spark, data_dir, "pollen_feed"))


def worst_species(pollen: DataFrame) -> DataFrame:
    """Per row, the species with the highest grade (ties in species order), its level and group."""
    cand = F.array(
        *[
            F.struct(F.col(s).alias("g"), F.lit(-i).alias("o"), F.lit(s).alias("s"))
            for i, s in enumerate(feeds.POLLEN_SPECIES)
        ]
    )
    best = F.array_max(F.filter(cand, lambda x: x["g"].isNotNull()))
    return pollen.withColumn("__best", best).select(
        "area_no",
        "slot",
        F.col("__best.s").alias("species"),
        F.col("__best.g").cast("int").alias("grade"),
        grades.pollen_grade_name(F.col("__best.g")).alias("grade_name"),
        F.when(F.col("__best.s").isin(*grades.WEED_SPECIES), F.lit("weed"))
        .when(F.col("__best.s").isNotNull(), F.lit("tree"))
        .alias("plant_group"),
        grades.pollen_level(F.col("__best.g")).alias("level"),
    )


def worst_pollen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and issue slot, the species with the highest grade, its level and plant group."""
    return worst_species(pollen_readings(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def feed_issue_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast issue and pollen slot current at each request's local time."""
    req = _requests(spark, data_dir).withColumn("__t", to_local("requested_at"))
    issue = forecast_issue("__t")
    return req.select(
        "request_id",
        forecast_base_date(issue).alias("base_date"),
        forecast_base_time(issue).alias("base_time"),
        pollen_slot("__t").alias("pollen_slot"),
    )


def resolve_places(df: DataFrame, stations: DataFrame, place_col: str = "place", fallback: str = FALLBACK_PLACE) -> DataFrame:
    """Add place_used, station, nx, ny, province, area_no and fallback for each row's place.

    Places match stations.place trimmed and case-insensitively; null or unmatched places use the
    fallback place; a null area_no takes the fallback place's area_no. Without a fallback place in
    ``stations``, such rows stay, with null columns.
    """
    st = stations.select(
        F.lower(F.trim("place")).alias("__pk"),
        F.col("place").alias("__place"),
        F.col("station").alias("__station"),
        F.col("nx").alias("__nx"),
        F.col("ny").alias("__ny"),
        F.col("province").alias("__province"),
        F.col("area_no").alias("__area"),
    )
    fb = stations.where(F.lower(F.trim("place")) == F.lower(F.trim(F.lit(fallback)))).select(
        F.col("place").alias("__fplace"),
        F.col("station").alias("__fstation"),
        F.col("nx").alias("__fnx"),
        F.col("ny").alias("__fny"),
        F.col("province").alias("__fprovince"),
        F.col("area_no").alias("__farea"),
    ).limit(1)
    joined = (
        df.withColumn("__pk", F.lower(F.trim(F.col(place_col))))
        .join(F.broadcast(st), "__pk", "left")
        .join(F.broadcast(fb), F.lit(True), "left")
    )
    matched = F.col("__station").isNotNull()
    return joined.withColumns(
        {
            "place_used": F.when(matched, F.col("__place")).otherwise(F.col("__fplace")),
            "station": F.when(matched, F.col("__station")).otherwise(F.col("__fstation")),
            "nx": F.when(matched, F.col("__nx")).otherwise(F.col("__fnx")),
            "ny": F.when(matched, F.col("__ny")).otherwise(F.col("__fny")),
            "province": F.when(matched, F.col("__province")).otherwise(F.col("__fprovince")),
            "area_no": F.coalesce(F.when(matched, F.col("__area")).otherwise(F.col("__farea")), F.col("__farea")),
            "fallback": ~matched,
        }
    ).drop(*[c for c in joined.columns if c.startswith("__")])


def resolve_location(spark: SparkSession, data_dir: str, fallback: str = FALLBACK_PLACE) -> DataFrame:
    """Each request's monitoring station, forecast grid cell, province and area code."""
    req = _requests(spark, data_dir)
    resolved = resolve_places(req, read_table(spark, data_dir, "stations"), "place", fallback)
    return resolved.select("request_id", "place_used", "station", "nx", "ny", "province", "area_no", "fallback")


def located_requests(spark: SparkSession, data_dir: str, fallback: str = FALLBACK_PLACE) -> DataFrame:
    req = _requests(spark, data_dir).withColumn("local_time", to_local("requested_at"))
    return resolve_places(req, read_table(spark, data_dir, "stations"), "place", fallback)


def latest_air(located: DataFrame, readings: DataFrame, key: str = "request_id", time_col: str = "local_time") -> DataFrame:
    """Add ``air``: the station's latest valid reading at or before ``time_col``."""
    uniq = unique_readings(readings)
    return asof_backward(
        located, uniq, key, ["station"], time_col, "reading_time", ["pm10", "pm25", "o3"], out="air"
    )


def latest_air_reading(spark: SparkSession, data_dir: str, fallback: str = FALLBACK_PLACE) -> DataFrame:
    """For each request, the station's most recent air reading with dust data at request time."""
    located = located_requests(spark, data_dir, fallback)
    readings, _ = _air(spark, data_dir)
    matched = latest_air(located, readings)
    return matched.select(
        "request_id",
        "station",
        F.col("air.reading_time").alias("reading_time"),
        F.col("air.pm10").alias("pm10"),
        F.col("air.pm25").alias("pm25"),
        F.col("air.o3").alias("o3"),
    )


def forecast_issues(hourly: DataFrame) -> DataFrame:
    """Per (nx, ny, issue): the issue time and its hours, one per forecast_time (latest fetch),
    with a temperature, sorted by forecast_time. Bounded by cells x issues x hours per issue."""
    issue_time = F.try_to_timestamp(
        F.concat("base_date", F.lpad("base_time", 4, "0")), F.lit("yyyyMMddHHmm")
    ).cast("timestamp_ntz")
    parsed = hourly.withColumn("issue_time", issue_time).where(F.col("issue_time").isNotNull())
    usable = F.col("temperature").isNotNull() & F.col("forecast_time").isNotNull()
    per_hour = parsed.groupBy("nx", "ny", "issue_time", "forecast_time").agg(
        F.max(F.struct("fetched_at", "payload_id", "base_date", "base_time")).alias("b"),
        F.max_by(F.struct("temperature", "humidity", "precipitation"), F.when(usable, F.struct("fetched_at", "payload_id"))).alias("v"),
    )
    hour = F.when(F.col("v").isNotNull(), F.struct("forecast_time", "v.temperature", "v.humidity", "v.precipitation"))
    issues = per_hour.groupBy("nx", "ny", "issue_time").agg(F.max("b").alias("b"), F.array_sort(F.collect_list(hour)).alias("hours"))
    return issues.select("nx", "ny", "issue_time", "b.base_date", "b.base_time", "hours")


def next_forecast_for(located: DataFrame, hourly: DataFrame, key: str = "request_id", time_col: str = "local_time", issue_col: str | None = None) -> DataFrame:
    """Add ``forecast``: from the latest issue at the row's cell not later than its current
    issue, the first hour at or after ``time_col``, else that issue's last hour.

    Issues are looked up once per cell and current issue. Rows then meet only the few hours that can apply to them.
    """
    slot = ["nx", "ny", "__issue"]
    asks = located.withColumn("__issue", F.col(issue_col) if issue_col else forecast_issue(time_col))
    slots = asks.groupBy(*slot).agg(F.min(time_col).alias("__first"), F.max(time_col).alias("__last"))
    found = asof_backward(
        slots, forecast_issues(hourly), "__issue", ["nx", "ny"], "__issue", "issue_time", ["base_date", "base_time", "hours"], grain="day", out="__iss"
    )
    hours = F.col("__iss.hours")
    end = F.try_element_at(F.filter(hours, lambda h: h["forecast_time"] >= F.col("__last")), F.lit(1))["forecast_time"]
    due = F.filter(hours, lambda h: (h["forecast_time"] >= F.col("__first")) & (F.col("__end").isNull() | (h["forecast_time"] <= F.col("__end"))))
    choice = found.withColumn("__end", end).select(
        *slot, "__iss.base_date", "__iss.base_time", due.alias("__due"), F.try_element_at(hours, F.lit(-1)).alias("__final")
    ).withColumnsRenamed({"base_date": "__date", "base_time": "__time"})
    upcoming = F.filter("__due", lambda h: h["forecast_time"] >= F.col(time_col))
    picked = asks.join(choice, slot, "left").withColumn("__hour", F.coalesce(F.try_element_at(upcoming, F.lit(1)), "__final"))
    fields = [F.col(f"__hour.{c}").alias(c) for c in ("forecast_time", "temperature", "humidity", "precipitation")]
    forecast = F.struct(F.col("__date").alias("base_date"), F.col("__time").alias("base_time"), *fields)
    return picked.withColumn("forecast", F.when(F.col("__hour").isNotNull(), forecast)).drop("__issue", "__date", "__time", "__due", "__final", "__hour")


def next_forecast(spark: SparkSession, data_dir: str, fallback: str = FALLBACK_PLACE) -> DataFrame:
    """For each request, the forecast hour that applies at request time."""
    located = located_requests(spark, data_dir, fallback)
    hourly, _ = _forecast(spark, data_dir)
    out = next_forecast_for(located, hourly)
    return out.select("request_id", *[F.col(f"forecast.{c}").alias(c) for c in ("base_date", "base_time", "forecast_time", "temperature", "humidity", "precipitation")])


def daily_dust(readings: DataFrame) -> DataFrame:
    """Mean dust per station and day, over one reading per hour."""
    hours = unique_readings(readings, valid_only=False)
    return hours.groupBy("station", F.to_date("reading_time").alias("date")).agg(
        F.avg("pm10").alias("pm10_mean"), F.avg("pm25").alias("pm25_mean"), F.count("pm10").alias("n_readings")
    )


def diary_air_exposure(spark: SparkSession, data_dir: str, fallback: str = FALLBACK_PLACE) -> DataFrame:
    """Each diary entry with the daily mean dust at its user's monitoring station."""
    readings, _ = _air(spark, data_dir)
    station_day = daily_dust(readings)
    panel = read_table(spark, data_dir, "diary_panel").select("user_id", "place")
    users = resolve_places(panel, read_table(spark, data_dir, "stations"), "place", fallback).select("user_id", "station")
    same_place = F.lower(F.trim("place")) == F.lower(F.trim(F.lit(fallback)))
    fb_station = read_table(spark, data_dir, "stations").where(same_place).select(F.col("station").alias("__fb")).limit(1)
    diary = read_table(spark, data_dir, "diary").select("entry_id", "date", "user_id")
    placed = (
        diary.join(users, "user_id", "left")
        .join(F.broadcast(fb_station), F.lit(True), "left")
        .withColumn("station", F.coalesce("station", "__fb"))
        .drop("__fb")
    )
    return placed.join(station_day, ["station", "date"], "left").select(
        "entry_id",
        "date",
        "user_id",
        "station",
        "pm10_mean",
        "pm25_mean",
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
    )


def local_environment_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily environment of every place: dust of its station, weather of its forecast cell, pollen of its area.

    Of several forecasts for an hour the latest issue counts. Days without any measure have no row.
    """
    air = daily_dust(_air(spark, data_dir)[0]).select("station", "date", F.col("pm10_mean").alias("pm10"), F.col("pm25_mean").alias("pm25"))
    latest = F.struct("base_date", "base_time", "fetched_at", "payload_id", "fcst_time")
    hours = _forecast(spark, data_dir)[0].where("forecast_time is not null").groupBy("nx", "ny", "forecast_time").agg(
        F.max_by(F.struct("temperature", "humidity"), latest).alias("v")
    )
    weather = hours.groupBy("nx", "ny", F.to_date("forecast_time").alias("date")).agg(
        F.avg("v.temperature").alias("temperature"), F.avg("v.humidity").alias("humidity")
    )
    day = F.try_to_timestamp(F.left("slot", F.lit(8)), F.lit("yyyyMMdd")).cast("date")
    pollen = pollen_readings(spark, data_dir).groupBy("area_no", day.alias("date")).agg(
        F.max(F.greatest(*feeds.POLLEN_SPECIES)).cast("double").alias("pollen_index")
    )
    places = F.broadcast(read_table(spark, data_dir, "stations").select("place", "station", "nx", "ny", "area_no"))
    parts = [places.join(t, keys).drop("station", "nx", "ny", "area_no") for t, keys in ((air, "station"), (weather, ["nx", "ny"]), (pollen, "area_no"))]
    together = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).where("date is not null")
    measures = ("pm10", "pm25", "temperature", "humidity", "pollen_index")
    days = together.groupBy("place", "date").agg(*[F.max(c).alias(c) for c in measures]).where(F.coalesce(*measures).isNotNull())
    return store(days, f"{output_dir(spark, 'local_environment_daily', out_dir)}/days")


def history_dust_backfill(spark: SparkSession, data_dir: str, max_age_hours: int = 24) -> DataFrame:
    """History dust values; missing ones (null, NaN or the stored default 0) from the latest reading at the user's station.

    A reading older than ``max_age_hours`` does not count; what cannot be filled is null.
    """
    history = read_table(spark, data_dir, "score_history").select("id", "user_id", "pm10", "pm25", to_local("created_at").alias("local_time"))
    panel = read_table(spark, data_dir, "diary_panel").select("user_id", "place")
    located = resolve_places(history.join(panel, "user_id", "left"), read_table(spark, data_dir, "stations"))
    matched = latest_air(located, _air(spark, data_dir)[0], key="id")
    recent = F.col("air.reading_time") >= F.col("local_time") - F.make_dt_interval(hours=F.lit(max_age_hours))
    missing = {c: F.col(c).isNull() | F.isnan(c) | (F.col(c) == 0) for c in ("pm10", "pm25")}
    measured = {c: F.when(recent, F.col(f"air.{c}")) for c in missing}
    filled = [missing[c] & measured[c].isNotNull() for c in missing]
    return matched.select("id", *[F.when(missing[c], measured[c]).otherwise(F.col(c)).alias(c) for c in missing], (filled[0] | filled[1]).alias("filled"))


def station_conditions_board(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Current conditions for every station at ``as_of`` (local time).

    Without ``as_of`` the board is drawn at the latest valid air reading time in the feed.
    """
    stations = read_table(spark, data_dir, "stations")
    readings, _ = _air(spark, data_dir)
    uniq = unique_readings(readings)
    if as_of is None:
        instant = uniq.agg(F.max("reading_time").alias("__as_of"))
    else:
        instant = spark.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("__as_of"))
    board = stations.crossJoin(F.broadcast(instant)).withColumn("__key", F.col("place"))
    air = asof_backward(board, uniq, "__key", ["station"], "__as_of", "reading_time", ["pm10", "pm25", "o3"], out="air")
    hourly, _ = _forecast(spark, data_dir)
    fc = next_forecast_for(air, hourly, key="__key", time_col="__as_of")
    pollen = worst_pollen(spark, data_dir).select(
        "area_no", F.col("slot").alias("__slot"), F.col("species").alias("pollen_species"), F.col("grade").alias("pollen_grade")
    )
    with_slot = fc.withColumn("__slot", pollen_slot("__as_of"))
    full = with_slot.join(pollen, ["area_no", "__slot"], "left")
    return full.select(
        "place",
        "station",
        F.col("air.reading_time").alias("reading_time"),
        F.col("air.pm10").alias("pm10"),
        F.col("air.pm25").alias("pm25"),
        F.col("air.o3").alias("o3"),
        grades.grade(F.col("air.pm10"), grades.PM10_BOUNDS).alias("pm10_grade"),
        grades.grade(F.col("air.pm25"), grades.PM25_BOUNDS).alias("pm25_grade"),
        grades.dust_alert(F.col("air.pm10"), F.col("air.pm25")).alias("dust_alert"),
        F.col("forecast.forecast_time").alias("forecast_time"),
        F.col("forecast.temperature").alias("temperature"),
        F.col("forecast.humidity").alias("humidity"),
        F.when(F.col("forecast").isNotNull(), precipitation_label(F.col("forecast.precipitation"))).alias("precipitation_label"),
        grades.humidity_alert(F.col("forecast.humidity")).alias("humidity_alert"),
        "pollen_species",
        F.col("pollen_grade").cast("int").alias("pollen_grade"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

FEED_ISSUE_SLOTS_SQL = """
SELECT request_id, strftime(issue, '%Y%m%d') AS base_date, strftime(issue, '%H') || '00' AS base_time,
  strftime(t, '%Y%m%d') || CASE WHEN hour(t) < 18 THEN '06' ELSE '18' END AS pollen_slot
FROM (SELECT request_id, t,
        date_trunc('day', t - INTERVAL 130 MINUTE) + to_hours((floor(hour(t - INTERVAL 130 MINUTE) / 3) * 3 + 2)::INT) AS issue
      FROM (SELECT request_id, requested_at + INTERVAL 9 HOUR AS t FROM score_requests))
"""

RESOLVE_LOCATION_SQL = """
WITH fb AS (SELECT * FROM stations WHERE place = 'Central Square' LIMIT 1)
SELECT r.request_id,
  coalesce(s.place, fb.place) AS place_used, coalesce(s.station, fb.station) AS station,
  CASE WHEN s.station IS NOT NULL THEN s.nx ELSE fb.nx END AS nx,
  CASE WHEN s.station IS NOT NULL THEN s.ny ELSE fb.ny END AS ny,
  CASE WHEN s.station IS NOT NULL THEN s.province ELSE fb.province END AS province,
  coalesce(CASE WHEN s.station IS NOT NULL THEN s.area_no ELSE fb.area_no END, fb.area_no) AS area_no,
  s.station IS NULL AS fallback
FROM score_requests r LEFT JOIN stations s ON lower(trim(r.place)) = lower(trim(s.place)) CROSS JOIN fb
"""
