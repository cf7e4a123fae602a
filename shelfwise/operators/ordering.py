"""Global row positions without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shared_root, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order``; ``order`` must be a total order.

    The table is range-partitioned on ``order`` (an explicit repartition, so
    adaptive execution keeps its partition count) and sorted within each
    partition. ``monotonically_increasing_id`` then carries (partition,
    index in partition); the offset of each partition comes from a table of
    per-partition counts with one row per partition, which is broadcast.
    The partitioned table is checkpointed to the shared checkpoint folder.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or shuffle_partitions(spark)
    # Range bounds come from sampling, so the partitioned table is checkpointed
    # once: the counts and the numbering must see the very same partitions,
    # also when a lost executor forces a recomputation.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranged = ranged.withColumns({
        "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1) + 1})
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part") \
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_mid", "_part", "_local", "_offset")
