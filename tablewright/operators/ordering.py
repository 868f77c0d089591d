"""Global positions over a total order, without moving all rows into one partition.

``row_number()`` over a window with no partitioning pulls every row into a single task.
Instead we range-partition by the ordering (a distributed sort), number rows inside each
sorted partition, checkpoint that numbering so it is computed once, and add to each
partition the number of rows in the partitions before it. Only one count per partition
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import scratch_dir


def with_global_position(df: DataFrame, order: Sequence[Column] = (), name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in the given total order (ties broken arbitrarily).

    Without an order the rows are numbered as they come, and nothing is sorted or shuffled.
    """
    spark = df.sparkSession
    scratch_dir(spark)
    numbered = (
        (df.orderBy(*order) if order else df)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    numbered = numbered.withColumn(
        "_local", F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_n"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("long")).limit(0)
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    return (
        numbered.join(F.broadcast(offset_df), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1))
        .drop("_part", "_local", "_offset")
    )


def with_total_before(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come earlier in ``order``, 0 for the first.

    Expects one row per group and ``order``, without NULL in either. Rows are range-partitioned by both, so one
    group spreads over many tasks. Each partition sums its own rows and adds the totals of the partitions before it.
    """
    scratch_dir(df.sparkSession)
    ranged = df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_part").agg(F.sum(value).alias("_total"))
    earlier = F.coalesce(F.sum("_total").over(before(group).orderBy("_part")), F.lit(0))
    own = F.coalesce(F.sum(value).over(before(group, "_part").orderBy(order)), F.lit(0))
    counted = ranged.withColumn("_own", own).join(totals.select(group, "_part", earlier.alias("_earlier")), [group, "_part"])
    return counted.withColumn(name, F.col("_earlier") + F.col("_own")).drop("_part", "_own", "_earlier")
