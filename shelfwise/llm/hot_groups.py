"""Joins of rows with their groups where a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import shared_root

#: A group of more than this share of all rows is hot, so there are fewer hot groups than its inverse.
HOT_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group; ``size`` names the column with its number of rows.

    ``keys`` are never null, and every row has a group. Hot groups are broadcast
    (their number is bounded), so their rows stay where they are; the rows of the
    others meet their group in a shuffle.
    """
    shared_root(rows.sparkSession)
    groups = groups.checkpoint()
    hot = F.col(size) > groups.agg(F.sum(size)).first()[0] * HOT_SHARE if groups.head(1) else F.lit(False)
    large = groups.where(hot)
    others = rows.join(F.broadcast(large.select(keys)), keys, "left_anti").join(groups.where(~hot), keys)
    return rows.join(F.broadcast(large), keys).unionByName(others)
