"""Nearest-rank percentiles per group, exact and approximate.

The exact form returns, for each group of n non-NULL values, the value at
ascending position ceil(p * n). Spark's exact percentile aggregates keep all of
a group's values in one task, and a window sorts a whole group in one task; both
break when one token-day holds a third of all rows. Here one plan serves groups
of every size:

1. Count equal values, so that ties become one row.
2. Sort the counted values into ranges by group and value, and write them with
   the number of their range. A large group spans many ranges.
3. Sum the counts per group and range: the running sums tell which range holds
   the wanted rank.
4. Only in those ranges, add up the counts in order of the values.

The approximate form is a single sketch aggregate, as a mergeable sketch is
meant to be used on large tables.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.storage import materialize

SKETCH_ACCURACY = 10_000


def nearest_rank(p: float, n: int) -> int:
    """ceil(p * n) in exact arithmetic (p as written in decimal), at least 1."""
    f = Fraction(str(p))
    return max(1, -(-f.numerator * n // f.denominator))


def _rank(p: float) -> Column:
    """nearest_rank as a column, for the group size ``_n``."""
    f = Fraction(str(p))
    return F.greatest(F.lit(1).cast("long"), F.expr(f"(_n * {f.numerator} + {f.denominator - 1}) div {f.denominator}"))


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    percentiles: dict[str, float],
    *,
    count_col: str = "n",
) -> DataFrame:
    """One row per group with a non-NULL value: the count and each percentile.

    Rows with a NULL in a group column are left out. The result is written once,
    because reports read it more than once.
    """
    counted = (
        df.select(*group_cols, F.col(value_col).cast("double").alias("_x"))
        .filter("_x is not null")
        .groupBy(*group_cols, "_x")
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    ranges = materialize(
        counted.repartitionByRange(*group_cols, "_x").withColumn("_range", F.spark_partition_id())
    )

    # A row per group and range that it spans.
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        ranges.groupBy(*group_cols, "_range")
        .agg(F.sum("_count").alias("_size"))
        .withColumn("_n", F.sum("_size").over(group))
        .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    )
    ranks = F.array(*[_rank(p) for p in percentiles.values()])
    holding = sizes.filter(
        F.exists(ranks, lambda k: (k > F.col("_before")) & (k <= F.col("_before") + F.col("_size")))
    ).drop("_size")

    in_range = Window.partitionBy(*group_cols, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranges.join(holding, [*group_cols, "_range"]).withColumn(
        "_reached", F.col("_before") + F.sum("_count").over(in_range)
    )

    def at_rank(p: float) -> Column:
        return F.max(F.when((_rank(p) <= F.col("_reached")) & (_rank(p) > F.col("_reached") - F.col("_count")), F.col("_x")))

    return materialize(
        reached.groupBy(*group_cols).agg(
            F.max("_n").alias(count_col), *[at_rank(p).alias(name) for name, p in percentiles.items()]
        )
    )


def approx_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    percentiles: dict[str, float],
    *,
    count_col: str = "n",
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Per group, the count and each percentile from a mergeable quantile sketch.

    Spark's sketch has a rank error of at most n / accuracy; partial sketches
    are built per task and merged, so no group is gathered in one place.
    """
    x = F.col(value_col).cast("double")
    return (
        df.filter(x.isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias(count_col),
            *[F.percentile_approx(x, p, accuracy).alias(name) for name, p in percentiles.items()],
        )
    )
