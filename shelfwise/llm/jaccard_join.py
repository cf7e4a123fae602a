"""Documents whose sets of word shingles are similar, as connected groups.

The join is a sparse product of the document-by-shingle incidence matrix with
its transpose, taken in blocks. Before it, exact bounds that follow from the
set sizes discard what can't reach the threshold ``t``:

* a document linked with a different set shares at least ``t`` of its own shingles
  with such sets, so one with fewer has no partner. Copies of a set don't count
  here, or every repeated text would go on to the steps below;
* of its shingles in any fixed order, the first ``n - ceil(t n) + 1`` hold one
  of the partner's. With the rarest first, only documents that share such a
  shingle can be linked, and their connected groups are the blocks.

Documents with equal sets are one row of the matrix. No pairs are written:
each block yields the links that span its groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.text_windows import (U64, Words, mix, pack, pack_steps, pieces, unpack,
                                        unpack_steps, window_hashes, words_of)
from shelfwise.session import new_run_dir, shuffle_partitions

#: Rows of the matrix in one block.
BLOCK_ROWS = 1024
#: Counters of shingle frequency, which only set the order of shingles.
COUNTERS = 1 << 20
#: Counters in one row of the table of frequencies.
_SLICE = 1 << 14
#: Bytes of a shingle's hash that its set keeps.
_KEPT = 6
_BUCKET_SCHEMA = "bucket int, hashes binary, at binary, ids binary, set_keys binary"
_SHARED_SCHEMA = "part int, ids binary, counts binary"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the distinct shingle hashes of text i, ascending, are ``hashes[first[i]:first[i+1]]``.

    Texts are read with A-Z as a-z. One with fewer than ``size`` words has all
    its words as its only shingle, one without words has none.
    """
    words = words_of(texts, lower=True)
    counts = np.diff(words.first)
    at, hashes = window_hashes(words, size)
    owner = [words.text_of()[at]]
    found = [hashes]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            spots = words.first[short][:, None] + np.arange(few)
            own = Words(words.hashes[spots].ravel(), np.arange(len(short) + 1) * few)
            owner.append(short)
            found.append(window_hashes(own, few)[1])
    owner, found = np.concatenate(owner), np.concatenate(found)
    order = np.argsort(found)
    order = order[np.argsort(owner[order], kind="stable")]
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(owner) != 0) | (found[1:] != found[:-1])
    owner, found = owner[new], found[new]
    return found, np.searchsorted(owner, np.arange(len(counts) + 1))


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each set; equal sets have equal keys."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ U64(0x5851F42D4C957F2D)))))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)


def _rows(columns: dict[str, tuple[list | np.ndarray, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def _runs(sorted_values: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    """Cut ``order`` where the values that it sorts change."""
    return [r for r in np.split(order, np.flatnonzero(np.diff(sorted_values)) + 1) if len(r)]


def _deal_shingles(size: int, buckets: int):
    """Send each shingle, with its document's id and set, to a bucket of its hash."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first = shingle_sets(piece.column("text"), size)
                if not len(hashes):
                    continue
                ids = pack_steps(_ids(piece.column("doc_id")))
                keys = pack(set_keys(hashes, first))
                owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint32), np.diff(first))
                bucket = ((hashes >> U64(32)) % U64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                runs = _runs(bucket[order], order)
                yield _rows({
                    "bucket": ([bucket[r[0]] for r in runs], pa.int32()),
                    "hashes": ([pack(hashes[r], 4) for r in runs], pa.binary()),
                    "at": ([pack_steps(owner[r]) for r in runs], pa.binary()),
                    "ids": ([ids] * len(runs), pa.binary()),
                    "set_keys": ([keys] * len(runs), pa.binary())})
    return deal


def _count_shared(parts: int):
    """How many of one bucket's shingles each document shares with a different set.

    Hashes are cut to four bytes here, which can only raise a count.
    """
    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = np.concatenate([unpack(r["hashes"], np.uint32) for r in rows])
        at = [unpack_steps(r["at"], np.uint32) for r in rows]
        ids = np.concatenate([unpack_steps(r["ids"], np.int64)[a] for r, a in zip(rows, at)])
        keys = np.concatenate([unpack(r["set_keys"], np.int64)[a] for r, a in zip(rows, at)])
        order = np.argsort(hashes, kind="stable")
        heads = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        keys = keys[order]
        several = np.minimum.reduceat(keys, heads) != np.maximum.reduceat(keys, heads)
        shared = order[np.repeat(several, np.diff(heads, append=len(order)))]
        ids, counts = np.unique(ids[shared], return_counts=True)
        part = ids % parts
        order = np.argsort(part, kind="stable")
        runs = _runs(part[order], order)
        return pa.Table.from_batches([_rows({
            "part": ([part[r[0]] for r in runs], pa.int32()),
            "ids": ([pack_steps(ids[r]) for r in runs], pa.binary()),
            "counts": ([pack(counts[r].astype(np.uint32)) for r in runs], pa.binary())})])
    return count


def _least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """Fewest shingles that a set of ``n`` shares with a linked one."""
    return -(-n * percent // 100)


def _build_sets(size: int, percent: int):
    """Sets of one part's documents; their shingles only where enough of them are shared."""
    def build(docs: pa.Table, shared: pa.Table) -> pa.Table:
        none = np.empty(0, np.int64)
        rows = shared.to_pylist()
        ids, spot = np.unique(np.concatenate([none, *(unpack_steps(r["ids"], np.int64) for r in rows)]),
                              return_inverse=True)
        counts = np.bincount(spot, np.concatenate([none, *(unpack(r["counts"], np.uint32) for r in rows)]),
                             minlength=len(ids) + 1)
        ids = np.append(ids, np.iinfo(np.int64).max)
        out = []
        for piece in pieces(docs, "text"):
            hashes, first = shingle_sets(piece.column("text"), size)
            own, n = _ids(piece.column("doc_id")), np.diff(first)
            at = np.searchsorted(ids, own)
            fit = (n > 0) & (np.where(ids[at] == own, counts[at], 0) >= _least_shared(n, percent))
            out.append(_rows({
                "doc_id": (piece.column("doc_id"), pa.int64()), "n_shingles": (n, pa.int64()),
                "set_key": (set_keys(hashes, first), pa.int64()),
                "hashes": ([pack(hashes[a:b], _KEPT) if f else None
                            for a, b, f in zip(first[:-1], first[1:], fit)], pa.binary())}))
        return pa.Table.from_batches(out, pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                                                     ("set_key", pa.int64()), ("hashes", pa.binary())]))
    return build


def _count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for packed in batch.column("hashes").to_pylist():
            counts += np.bincount(_counter(unpack(packed, np.uint64, _KEPT)), minlength=COUNTERS)
    if counts.any():
        yield _rows({"slice": (np.arange(COUNTERS // _SLICE), pa.int32()),
                     "counts": ([pack(c) for c in counts.reshape(-1, _SLICE)], pa.binary())})


def _sum_frequencies(table: pa.Table) -> pa.Table:
    counts = sum(unpack(c, np.int64) for c in table.column("counts").to_pylist())
    return pa.table({"slice": table.column("slice")[:1], "counts": pa.array([pack(counts)], pa.binary())})


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % U64(COUNTERS)).astype(np.int64)


def _rare_shingles(frequencies, percent: int):
    """The rarest shingles of each set, of which one must meet one of a linked set."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in batches:
            found, sizes = [np.empty(0, np.uint64)], []
            for packed in batch.column("hashes").to_pylist():
                own = unpack(packed, np.uint64, _KEPT)
                some = len(own) - _least_shared(len(own), percent) + 1
                found.append(own[np.lexsort((own, counts[_counter(own)]))[:some]])
                sizes.append(some)
            yield _rows({"shingle": (np.concatenate(found).view(np.int64), pa.int64()),
                         "node": (np.repeat(batch.column("set_key").to_numpy(), sizes), pa.int64())})
    return choose


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets: the incidence matrix times its transpose.

    Columns with many rows are multiplied densely, the others entry by entry.
    """
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    product = np.diag(np.bincount(row[df[column] == 1], minlength=n)).astype(np.float32)
    dense = df >= max(2, n // 8)
    number = np.cumsum(dense) - 1
    for lo in range(0, int(dense.sum()), 4096):
        some = dense[column] & (number[column] >= lo) & (number[column] < lo + 4096)
        block = np.zeros((n, 4096), np.float32)
        block[row[some], number[column[some]] - lo] = 1
        product += block @ block.T
    sparse = (df[column] > 1) & ~dense[column]
    order = np.flatnonzero(sparse)[np.argsort(column[sparse], kind="stable")]
    row, group = row[order], df[column[order]]
    if len(order):
        heads = np.flatnonzero(np.diff(column[order], prepend=-1))
        head = np.repeat(heads, np.diff(np.append(heads, len(order))))
        ends = np.cumsum(group)
        at = 0
        while at < len(order):  # bounded numbers of entries
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + (1 << 22))))
            size = group[at:to]
            left = np.repeat(row[at:to], size)
            offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            right = row[np.repeat(head[at:to], size) + offset]
            product += np.bincount(left * n + right, minlength=n * n).reshape(n, n)
            at = to
    return product


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, first row of its group) of each row but the first, for a symmetric boolean matrix."""
    first = np.full(len(linked), -1)
    for seed in range(len(linked)):
        if first[seed] >= 0:
            continue
        reach = np.array([seed])
        first[seed] = seed
        while len(reach):
            reach = np.flatnonzero(linked[reach].any(0) & (first < 0))
            first[reach] = seed
    others = np.flatnonzero(first != np.arange(len(first)))
    return others, first[others]


def _link_block(percent: int):
    def link(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_numpy()
        sets = [unpack(h, np.uint64, _KEPT) for h in table.column("hashes").to_pylist()]
        n = np.array([len(s) for s in sets], np.float64)
        both = overlaps(sets)
        a, b = spanning_links((100 + percent) * both >= percent * (n[:, None] + n))
        return pa.table({"a": keys[a], "b": keys[b]})
    return link


def _blocks(groups: DataFrame) -> DataFrame:
    """(node, block): small groups share blocks; of larger ones, each pair of parts is a block."""
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    bins = F.lit(groups.count() // BLOCK_ROWS + 1)
    parts = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda i: i != part)
    pairs = F.transform(others, lambda i: F.struct(
        F.col("root").alias("of"), F.least(i, part).alias("i"), F.greatest(i, part).alias("j")))
    bin_ = F.struct(F.pmod(F.xxhash64("root"), bins).alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
    return groups.join(sizes, "root").select(
        "node", F.explode(F.when(parts > 1, pairs).otherwise(F.array(bin_))).alias("block"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (``doc_id`` integer, ``text``).

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for
    their sets of ``size``-word shingles (A-Z read as a-z). ``component_id`` is
    the least ``doc_id`` reachable by links, the document's own included. Texts
    that are null or hold no word have an empty set and no link; a shorter text
    is one shingle. A row with a null id is linked like any other but never
    names a component unless all ids in it are null.

    Working tables are written under the shared folder.
    """
    session = docs.sparkSession
    spark = session.sparkContext
    folder = new_run_dir(session, "similar_groups")
    parts = shuffle_partitions(session)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = (docs.mapInArrow(_deal_shingles(size, parts), _BUCKET_SCHEMA)
              .groupBy("bucket").applyInArrow(_count_shared(parts), _SHARED_SCHEMA))
    part = F.pmod(F.coalesce("doc_id", F.lit(-1)), F.lit(parts)).cast("int")
    (docs.groupBy(part.alias("part")).cogroup(shared.groupBy("part"))
     .applyInArrow(_build_sets(size, percent), "doc_id long, n_shingles long, set_key long, hashes binary")
     .write.parquet(f"{folder}/sets"))
    sets = session.read.parquet(f"{folder}/sets")
    (sets.where("hashes is not null").select("set_key", "hashes").dropDuplicates(["set_key"])
     .write.parquet(f"{folder}/matrix"))
    matrix = session.read.parquet(f"{folder}/matrix")

    counts = np.zeros((COUNTERS // _SLICE, _SLICE), np.int64)
    for row in (matrix.select("hashes").mapInArrow(_count_frequencies, "slice int, counts binary")
                .groupBy("slice").applyInArrow(_sum_frequencies, "slice int, counts binary").collect()):
        counts[row.slice] = unpack(row.counts, np.int64)
    frequencies = spark.broadcast(counts.ravel())
    rare = matrix.mapInArrow(_rare_shingles(frequencies, percent), "shingle long, node long")
    least = rare.groupBy("shingle").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    near = connected_components(rare.join(least, "shingle").select(F.col("node").alias("a"), "b"))

    links = (_blocks(near).join(matrix, F.col("node") == F.col("set_key")).select("block", "set_key", "hashes")
             .groupBy("block").applyInArrow(_link_block(percent), "a long, b long"))
    roots = connected_components(links)
    known = (sets.select("doc_id", "n_shingles", "set_key")
             .join(roots, F.col("set_key") == F.col("node"), "left")
             .withColumn("set_key", F.coalesce("root", "set_key")))
    least = known.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("component_id"))
    return known.join(least, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
