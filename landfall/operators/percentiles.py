"""Exact percentiles per group without holding a whole group in one task.

``percentile_disc`` keeps every value of a group in memory.  Here the value
range is cut into bins: per (group, bin) counts are small, a running count over
the bins of each group finds the bin holding each target rank, and only the
rows of those few bins are ranked exactly.  Each step is bounded by the number
of bins or by the rows of one bin, not by the size of a group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.scratch import stored


def exact_percentiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                      bin_width: float, count_name: str = "n") -> DataFrame:
    """Per group: the count and, for each named probability q, the smallest
    value v with at least q of the group's values <= v (rank ceil(q * n)).
    """
    counts = stored(df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("c")),
                    "value-counts")  # the rows are read once, all else comes from these
    binned = counts.withColumn("bin", F.floor(F.col(value) / F.lit(bin_width)))
    sizes = counts.groupBy(group).agg(F.sum("c").alias(count_name))
    per_bin = binned.groupBy(group, "bin").agg(F.sum("c").alias("c"))
    w = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_bin.withColumn("upto", F.sum("c").over(w))

    spark = df.sparkSession
    qs = spark.createDataFrame([(k, Decimal(str(q))) for k, q in probs.items()], "name string, q decimal(10,6)")
    targets = sizes.crossJoin(F.broadcast(qs)).select(  # probabilities: a handful of rows
        group, "name", F.greatest(F.lit(1), F.ceil(F.col("q") * F.col(count_name))).cast("bigint").alias("rank"))
    located = (cum.join(targets, group)
               .where((F.col("upto") - F.col("c") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
               .select(group, "bin", "name", (F.col("rank") - (F.col("upto") - F.col("c"))).alias("k")))
    per_value = binned.join(located, [group, "bin"]).select(group, "name", "k", value, "c")
    w2 = Window.partitionBy(group, "name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = (per_value.withColumn("upto", F.sum("c").over(w2))
              .where((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("c") < F.col("k")))
              .select(group, "name", value))
    wide = picked.groupBy(group).pivot("name", list(probs)).agg(F.first(value))
    return sizes.join(wide, group, "left").select(group, count_name, *list(probs))
