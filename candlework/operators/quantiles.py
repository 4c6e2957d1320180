"""Exact order statistics of large groups, without sorting or collecting a group.

Values are first counted in coarse steps. Running counts over the steps tell in which step a rank lies, and only the distinct
values of that step are then looked at one by one. A group of any size is thus spread over all tasks; what is ordered
are its steps and the distinct values of one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int], step: int) -> DataFrame:
    """For each group and each p of `percents` the smallest value that at least p percent of the group do not exceed.

    value: a column of whole numbers, counted in steps of `step` first; nulls are left out, and a group of nulls gives
    no row. Returns the keys, `percent` and `quantile`. Keys must not be null.
    """
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    stepped = counted.withColumn("_step", F.floor(F.col("_value") / F.lit(step)))
    steps = stepped.groupBy(*keys, "_step").agg(F.sum("_n").alias("_n"))
    all_rows = F.sum("_n").over(Window.partitionBy(*keys))
    up_to = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_step"))
    # The rank of a quantile: the least whole number of rows that is p percent or more, and 1 at least.
    ranked = steps.select(*keys, "_step", (up_to - F.col("_n")).alias("_before"), up_to.alias("_up_to"), all_rows.alias("_all")).select(
        "*", F.explode(F.array(*map(F.lit, percents))).alias("percent")
    )
    rank = F.greatest(F.ceil(F.col("_all") * F.col("percent") / F.lit(100)), F.lit(1))
    hit = ranked.withColumn("_rank", rank).where((F.col("_before") < F.col("_rank")) & (F.col("_up_to") >= F.col("_rank")))
    inside = stepped.join(hit.select(*keys, "_step", "percent", "_before", "_rank"), [*keys, "_step"])
    reached = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "percent").orderBy("_value"))
    return inside.withColumn("_reached", reached).where(F.col("_reached") >= F.col("_rank")).groupBy(*keys, "percent").agg(F.min("_value").alias("quantile"))
