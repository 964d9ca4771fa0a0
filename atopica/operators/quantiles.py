"""Exact quantiles of columns of any size.

The built-in ``percentile`` keeps all distinct values of a column in one buffer. Here equal values are counted, the counts are
divided by value ranges, and a running count inside each range plus the sizes of the earlier ranges tells which values stand
at the wanted positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atopica.session import run_dir, store


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """One row with an array per column: its quantiles at ``shares``, interpolated linearly between neighbours.

    Nulls are ignored; the array of a column without values is null.
    """
    spark = df.sparkSession
    values = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)])
    counted = df.select(F.inline(values)).where("x is not null").groupBy("c", "x").agg(F.count("*").alias("n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Stored, because Spark samples the range bounds anew for every plan that divides the rows.
    divided = counted.repartitionByRange(parts, "c", "x").withColumn("part", F.spark_partition_id())
    ranges = store(divided, run_dir(spark, "quantiles"))

    of_column = Window.partitionBy("c")
    sizes = ranges.groupBy("part", "c").agg(F.sum("n").alias("size")).select(
        "part", "c", F.sum("size").over(of_column).alias("total"),
        (F.sum("size").over(of_column.orderBy("part")) - F.col("size")).alias("before"),
    )
    running = F.sum("n").over(Window.partitionBy("part", "c").orderBy("x"))
    placed = ranges.withColumn("end", running).join(F.broadcast(sizes), ["part", "c"]).withColumn("end", F.col("before") + F.col("end"))

    def value_at(place):
        return F.max(F.when((place < F.col("end")) & (place >= F.col("end") - F.col("n")), F.col("x")))

    found = []
    for i, share in enumerate(shares):
        place = share * (F.col("total") - 1)
        found += [value_at(F.floor(place)).alias(f"low{i}"), value_at(F.ceil(place)).alias(f"high{i}"), F.max(place - F.floor(place)).alias(f"rest{i}")]
    between = [F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * F.col(f"rest{i}") for i in range(len(shares))]
    quantiles = placed.groupBy("c").agg(*found).select("c", F.array(*between).alias("q"))
    return quantiles.agg(*[F.max(F.when(F.col("c") == i, F.col("q"))).alias(c) for i, c in enumerate(columns)])
