"""Exact quantiles of columns with any number of distinct values.

Equal values are counted first, within each task and then over all. The distinct
values are then dealt to tasks in ranges; the counts of whole ranges tell which
of them holds a wanted rank, and only those ranges are looked through. So no task
and no aggregate ever holds all distinct values of a column.
"""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shared_root, shuffle_partitions


def exact_quantiles(df: DataFrame, columns: list[str], at: list[float]) -> dict[str, list[float | None]]:
    """For each column, its quantiles ``at`` (0 to 1), interpolated between the closest ranks.

    Missing values don't count; a column without values, or one that the table
    lacks, gives None for each. The table is read once.
    """
    result = {c: [None] * len(at) for c in columns}
    present = [c for c in result if c in df.columns]
    if not present:
        return result
    shared_root(df.sparkSession)
    cells = F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("double").alias("value"))
                               for i, c in enumerate(present)]))
    counts = df.select(cells).where("value is not null").groupBy("place", "value").agg(F.count("*").alias("n"))
    # Range bounds come from a sample, so the dealt values are stored before they are used twice.
    dealt = (counts.repartitionByRange(shuffle_partitions(df.sparkSession), "place", "value")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    # One row for each range and column.
    ranges = dealt.groupBy("place", "part").agg(F.sum("n").alias("n")).orderBy("place", "part").collect()
    totals = {i: sum(r.n for r in ranges if r.place == i) for i in range(len(present))}
    positions = {i: [q * (n - 1) for q in at] for i, n in totals.items() if n}
    wanted, before = [], {}
    for r in ranges:
        start = before.get(r.place, 0)
        before[r.place] = start + r.n
        ranks = {f(p) for p in positions[r.place] for f in (floor, ceil)}
        wanted += [(r.place, r.part, rank, rank - start) for rank in sorted(ranks) if start <= rank < start + r.n]
    if not wanted:
        return result
    picks = df.sparkSession.createDataFrame(wanted, "place int, part int, rank long, within long")
    up_to = F.sum("n").over(Window.partitionBy("place", "part").orderBy("value"))
    inside = dealt.join(F.broadcast(picks.select("place", "part").distinct()), ["place", "part"], "left_semi")
    found = (inside.withColumn("up_to", up_to).join(F.broadcast(picks), ["place", "part"])
             .where((F.col("within") < F.col("up_to")) & (F.col("within") >= F.col("up_to") - F.col("n"))))
    value = {(r.place, r.rank): r.value for r in found.collect()}
    for i, places in positions.items():
        for k, p in enumerate(places):
            low, high = value[i, floor(p)], value[i, ceil(p)]
            result[present[i]][k] = low if low == high or p == floor(p) else (ceil(p) - p) * low + (p - floor(p)) * high
    return result
