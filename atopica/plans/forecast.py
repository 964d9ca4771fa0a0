"""Forecasting how severe a user's next diary entry will be."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atopica.functions.numbers import clip
from atopica.functions.scores import DIARY_SCORES
from atopica.operators.cleaning import dedupe_first, nan_as_null
from atopica.plans.common import output_dir, store
from atopica.plans.exposure import ENV_MEASURES
from atopica.sources.tables import read_table

CUTOFF = "2025-07-01"
EARLIER = 10


def forecast_rows(diary: DataFrame, env: DataFrame) -> DataFrame:
    """Per complete entry with at least ``EARLIER`` earlier ones of its user: its severity and what was known before it.

    Missing environment values count as 0 and are flagged.
    """
    complete = F.forall(F.array(*DIARY_SCORES), lambda x: x.isNotNull() & x.between(0, 10))
    entries = dedupe_first(diary.where(complete).select("user_id", "date", "entry_id", *DIARY_SCORES), ["user_id", "date"], ["entry_id"])
    severity = sum((F.col(c) for c in DIARY_SCORES), F.lit(0.0)) / 40 * 100
    by_date = Window.partitionBy("user_id").orderBy("date")
    known = entries.select("user_id", "date", severity.alias("actual")).withColumns({
        "earlier": F.row_number().over(by_date) - 1,
        "previous": F.lag("actual").over(by_date),
        "gap": F.log1p(F.date_diff("date", F.lag("date").over(by_date))),
        **{f"mean{n}": F.avg("actual").over(by_date.rowsBetween(-n, -1)) for n in (3, EARLIER)},
        "mean_all": F.avg("actual").over(by_date.rowsBetween(Window.unboundedPreceding, -1)),
    })
    days = nan_as_null(env, ENV_MEASURES).groupBy("date").agg(*[F.avg(c).alias(c) for c in ENV_MEASURES])
    joined = known.where(F.col("earlier") >= EARLIER).join(days, "date", "left")
    return joined.withColumns({f"no_{c}": F.col(c).isNull().cast("int") for c in ENV_MEASURES}).na.fill(0.0, list(ENV_MEASURES))


def symptom_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Predict the severity of every entry from ``cutoff`` on with a linear model of the earlier ones.

    The model is saved, and beside it the mean absolute errors of the prediction and of the previous entry's severity.
    """
    out = output_dir(spark, "symptom_forecast", out_dir)
    rows = store(forecast_rows(read_table(spark, data_dir, "diary"), read_table(spark, data_dir, "env_daily")), f"{out}/rows")
    inputs = [c for c in rows.columns if c not in ("user_id", "date", "actual", "earlier")]
    data = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
    later = F.col("date") >= F.lit(cutoff).cast("date")
    model = LinearRegression(labelCol="actual", predictionCol="predicted", regParam=0.01).fit(data.where(~later))
    model.write().save(f"{out}/model")
    scored = model.transform(data.where(later)).withColumn("predicted", clip("predicted", 0.0, 100.0))
    result = store(scored.select("user_id", "date", "actual", "previous", "predicted"), f"{out}/predictions")
    errors = [F.avg(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error") for c in ("predicted", "previous")]
    store(result.agg(*errors), f"{out}/errors")
    return result
