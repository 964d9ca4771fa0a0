"""Soft scoring of symptom records against fixed segment profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atopica.functions.scores import SCORE_COLUMNS

# Static symptom profile of each segment: rhinorrhea, congestion, sneezing, ocular.
SEGMENT_PROFILES = {
    "respiratory": (8.0, 3.0, 8.0, 5.0),
    "asthma_combined": (5.0, 9.0, 5.0, 3.0),
    "atopic_march": (6.0, 5.0, 7.0, 7.0),
}


def profile_probabilities(
    df: DataFrame,
    score_cols: Sequence[str] = SCORE_COLUMNS,
    profiles: dict[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Add ``p_<segment>`` (rounded to 4 decimals), ``segment`` and ``confidence``.

    Null scores count as 0. With d the Euclidean distance to each profile, w = 1 / (1 + d) and
    p = w / sum(w). The segment is the highest unrounded p, ties to the earlier profile; the
    confidence is its rounded p. All arithmetic is column expressions over literal profiles.
    """
    profiles = dict(profiles or SEGMENT_PROFILES)
    names = list(profiles)
    x = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in score_cols]
    weights: dict[str, Column] = {}
    for name in names:
        sq = None
        for xi, ci in zip(x, profiles[name]):
            term = (xi - F.lit(float(ci))) * (xi - F.lit(float(ci)))
            sq = term if sq is None else sq + term
        weights[name] = F.lit(1.0) / (F.lit(1.0) + F.sqrt(sq))
    out = df.withColumns({f"__w_{n}": w for n, w in weights.items()})
    total = None
    for n in names:
        total = F.col(f"__w_{n}") if total is None else total + F.col(f"__w_{n}")
    out = out.withColumns({f"__p_{n}": F.col(f"__w_{n}") / total for n in names})
    best = F.lit(names[0])
    best_p = F.col(f"__p_{names[0]}")
    for n in names[1:]:
        better = F.col(f"__p_{n}") > best_p
        best = F.when(better, F.lit(n)).otherwise(best)
        best_p = F.when(better, F.col(f"__p_{n}")).otherwise(best_p)
    out = out.withColumns({f"p_{n}": F.bround(F.col(f"__p_{n}"), 4) for n in names}).withColumn("segment", best)
    conf = F.lit(None).cast("double")
    for n in names:
        conf = F.when(F.col("segment") == n, F.col(f"p_{n}")).otherwise(conf)
    out = out.withColumn("confidence", conf)
    return out.drop(*[f"__w_{n}" for n in names], *[f"__p_{n}" for n in names])


def profile_frame(spark, profiles: dict[str, Sequence[float]] | None = None) -> DataFrame:
    """The static profiles as rows (segment, symptom, score) in symptom order."""
    profiles = dict(profiles or SEGMENT_PROFILES)
    symptoms = [c.removeprefix("symptom_") for c in SCORE_COLUMNS]
    rows = [(seg, sym, float(v)) for seg, vals in profiles.items() for sym, v in zip(symptoms, vals)]
    return spark.createDataFrame(rows, "segment string, symptom string, profile_score double")

