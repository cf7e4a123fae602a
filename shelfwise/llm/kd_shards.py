"""Shards of near-equal size by a k-d tree over document metadata.

The documents of a node are split at a weighted median (by bytes) along the
dimension in which they spread widest, until each leaf is a shard. Medians come
from counts of bytes by key prefix, so neither documents nor keys are gathered.

Large groups of equal texts are given to shards first, and the tree fills up what
they leave, so that such a group stays together wherever it fits into a shard.
"""

from __future__ import annotations

from heapq import heapify, heapreplace
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir, shuffle_partitions

#: A key holds the place along its dimension, then bits of a hash that part equal places.
_PLACE_BITS, _HASH_BITS, _STEP_BITS = 12, 20, 16


#: Groups of equal texts with more than this share of a shard are placed before the tree grows.
_LARGE_SHARE = 0.01


class Split(NamedTuple):
    """Documents with a key below ``cut`` in dimension ``key`` go left, the others right."""

    key: str
    cut: int
    left: "Split | int"
    right: "Split | int"


def shard_of(tree: Split | int) -> Column:
    """The leaf that a row falls into."""
    if isinstance(tree, int):
        return F.lit(tree)
    return F.when(F.col(tree.key) < tree.cut, shard_of(tree.left)).otherwise(shard_of(tree.right))


def _keys(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """One integer key for each dimension; null places come first."""
    ends = docs.agg(*[f(F.col(d).cast("double")).alias(f"{f.__name__}_{d}")
                      for d in dimensions for f in (F.min, F.max)]).first()
    fine = F.shiftrightunsigned(F.xxhash64("text_crc32", "size", F.when(F.col("large"), F.col("doc_id"))),
                                64 - _HASH_BITS)
    keys = {}
    for i, d in enumerate(dimensions):
        low, high = ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0
        place = (F.col(d).cast("double") - low) / ((high - low) or 1.0) * ((1 << _PLACE_BITS) - 1)
        keys[f"key_{i}"] = F.shiftleft(F.coalesce(F.floor(place), F.lit(0)).cast("long"), _HASH_BITS) + fine
    return docs.withColumns(keys)


def place_groups(sizes: list[int], shards: int) -> list[int]:
    """A shard for each group, the largest first, always the one with the fewest bytes so far."""
    loads = [(0, k) for k in range(shards)]
    heapify(loads)
    homes = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, homes[i] = loads[0]
        heapreplace(loads, (load + sizes[i], homes[i]))
    return homes


def _cut(rows: DataFrame, wanted: dict[int, tuple[str, float]]) -> dict[int, int]:
    """For each node, the key at which the bytes below it come nearest to a target.

    ``rows`` has ``node`` and ``size`` and the keys; ``wanted`` the key and the
    target of each node. Two passes count bytes by the upper and then the lower
    half of the key.
    """
    base = {n: 0 for n in wanted}
    left = {n: target for n, (_, target) in wanted.items()}
    of_node = lambda values: F.element_at(F.create_map(*[F.lit(x) for kv in values.items() for x in kv]), F.col("node"))
    key = F.coalesce(*[F.when(F.col("node") == n, F.col(k)) for n, (k, _) in wanted.items()])
    for shift in (_PLACE_BITS + _HASH_BITS - _STEP_BITS, 0):
        inside = rows.where(F.col("node").isin(list(wanted))).withColumn("key", key)
        if not shift:
            inside = inside.where(F.shiftright("key", _STEP_BITS) == F.shiftright(of_node(base), _STEP_BITS))
        sums = inside.groupBy("node", F.shiftright("key", shift).alias("step")).agg(F.sum("size").alias("size"))
        # At most 2**16 rows for each node.
        up_to = F.sum("size").over(Window.partitionBy("node").orderBy("step"))
        found = (sums.withColumn("up_to", up_to).where(F.col("up_to") >= of_node(left))
                 .groupBy("node").agg(F.min(F.struct("step", "up_to", "size")).alias("x")).collect())
        for n, (step, up_to_, size) in ((r.node, r.x) for r in found):
            before = up_to_ - size
            base[n] = step << shift
            if not shift and up_to_ - left[n] < left[n] - before:
                base[n] += 1
            left[n] -= before
    return base


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int | None = None,
                  target_bytes: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of each row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and the numeric ``dimensions``. ``size``
    is the text's UTF-8 bytes (null: none) plus 8. The number of shards is
    given, or follows from ``target_bytes``. ``slot`` numbers the documents of
    a shard from 0 without gaps. Rows with equal texts share a shard, unless
    they hold more bytes than an average one or, in small groups, differ in their
    ``dimensions``. Sizes are as equal as these groups and whole documents allow.
    """
    session = docs.sparkSession
    folder = new_run_dir(session, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    docs = docs.select("doc_id", size.alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
                       .alias("text_crc32"), *[F.col(d).alias(f"d_{i}") for i, d in enumerate(dimensions)])
    docs.write.parquet(f"{folder}/metadata")
    places = [f"d_{i}" for i in range(len(dimensions))]
    rows = session.read.parquet(f"{folder}/metadata")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, ceil(total / target_bytes))
    group = ["text_crc32", "size"]
    # At most a hundred groups for each shard.
    large = (rows.groupBy(*group).agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > total / shards * _LARGE_SHARE).orderBy(F.desc("bytes"), *group).collect())
    # Those too large for a shard have no home: the tree parts their rows.
    parted = [g for g in large if g["bytes"] > total / shards]
    whole = large[len(parted):]
    homes = place_groups([g["bytes"] for g in whole], shards)
    known = session.createDataFrame(
        [(g["text_crc32"], g["size"], home) for g, home in zip(large, [None] * len(parted) + homes)],
        "text_crc32 long, size long, home int").withColumn("large", F.lit(True))
    _keys(rows.join(F.broadcast(known), group, "left"), places).write.parquet(f"{folder}/keys")
    rows = session.read.parquet(f"{folder}/keys")
    # What each shard has left for the tree, summed up.
    room = [total / shards] * shards
    for g, home in zip(whole, homes):
        room[home] = max(room[home] - g["bytes"], 0.0)
    room = list(accumulate(room, initial=0.0))

    # Nodes are named by their first shard; each holds a run of shards.
    nodes, splits = {0: shards}, {}

    def tree(first: int, count: int) -> Split | int:
        if (first, count) not in splits:
            return first
        key, cut = splits[first, count]
        return Split(key, cut, tree(first, count // 2), tree(first + count // 2, count - count // 2))

    while any(count > 1 for count in nodes.values()):
        now = rows.where("home is null").withColumn("node", shard_of(tree(0, shards)))
        keys = [f"key_{i}" for i in range(len(places))]
        spread = {r.node: r for r in now.groupBy("node").agg(F.sum("size").alias("size"), *[
            (F.shiftright(F.max(k), _HASH_BITS) - F.shiftright(F.min(k), _HASH_BITS)).alias(k) for k in keys]).collect()}
        open_ = {n: c for n, c in nodes.items() if c > 1}
        share = lambda n, c: (room[n + c // 2] - room[n]) / ((room[n + c] - room[n]) or 1.0)
        wanted = {n: (max(keys, key=lambda k: spread[n][k]), spread[n]["size"] * share(n, c))
                  for n, c in open_.items() if n in spread}
        cuts = _cut(now, wanted) if wanted else {}
        for n, c in open_.items():
            splits[n, c] = (wanted[n][0], cuts[n]) if n in wanted else (keys[0], 0)
            nodes[n], nodes[n + c // 2] = c // 2, c - c // 2

    blocks = shuffle_partitions(session)
    placed = rows.withColumn("shard", F.coalesce("home", shard_of(tree(0, shards)))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    # One row for each shard and block.
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = counts.select("shard", "block", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("number", number).join(before, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot"))
