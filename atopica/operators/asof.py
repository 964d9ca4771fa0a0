"""As-of lookups: for each left row, the latest right row of the same key at or before its time.

Spark has no as-of join, and a window over (key, time) puts a whole key in one task, which is
a bottleneck when one station or cell carries a large share of the requests. ``asof_backward``
splits the time into buckets (an hour by default) and builds one lookup row per key and bucket: the
bucket's right rows in time order, and the latest one of all earlier buckets. That table is bounded
by keys x buckets in the time span, so its per-key window stays small however many left rows share a
key. The left rows meet it in one join and are neither grouped nor sorted with values attached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    columns: Sequence[str],
    grain: str = "hour",
    out: str = "match",
) -> DataFrame:
    """Add struct column ``out`` (``right_time`` and ``columns``) of the latest right row with
    the same ``by`` values and ``right_time <= left_time``; null when there is none.

    Left rows may share their ``key`` or have none. Right rows with a null time never match; those of one
    bucket are kept together, so they should be few, such as one for each time.
    """
    by = list(by)
    bucket = [*by, "__bucket"]
    rec = F.struct(F.col(right_time).alias(right_time), *[F.col(c) for c in columns])
    known = right.where(F.col(right_time).isNotNull()).withColumn("__bucket", F.date_trunc(grain, right_time))
    rows = known.groupBy(*bucket).agg(F.sort_array(F.collect_list(rec)).alias("__rows"))
    asked = left.select(*by, F.date_trunc(grain, left_time).alias("__bucket")).distinct()
    earlier = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    lookup = asked.join(rows, bucket, "full").withColumn("__before", F.last(F.try_element_at("__rows", F.lit(-1)), ignorenulls=True).over(earlier))
    within = F.filter("__rows", lambda r: r[right_time] <= F.col(left_time))
    return (
        left.withColumn("__bucket", F.date_trunc(grain, left_time))
        .join(lookup, bucket, "left")
        .withColumn(out, F.coalesce(F.try_element_at(within, F.lit(-1)), "__before"))
        .drop("__rows", "__before", "__bucket")
    )
