"""Near-duplicate vectors by spherical-cap filters.

Filters are directions on the sphere; a vector falls into each one that it
exceeds a fixed cosine with. Similar vectors share a filter with a set
probability, so only vectors of one filter are compared, exactly. The
directions form random product codes: each joins one code word from either
half of a turned space, so that a vector's filters are decoded from a few dot
products instead of one for every filter.

The filters of a code follow from the number of vectors, so that each holds
about as many vectors at any size; the number of codes follows from the wanted
recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.jaccard_join import spanning_links
from shelfwise.session import new_run_dir

#: Vectors that a filter holds on average.
PER_FILTER = 128
#: Vectors of one filter compared at once; fuller filters are cut into parts.
PART_ROWS = 1024


class Plan(NamedTuple):
    """Least cosine with a filter, code words for each half of the space, and number of codes."""

    cap: float
    words: int
    codes: int


def _tail(dim: int) -> tuple[np.ndarray, np.ndarray]:
    """(t, P(first coordinate of a random direction >= t)) on a grid."""
    t = np.linspace(-1, 1, 20_001)
    density = (1 - t**2) ** max((dim - 3) / 2, 0)
    mass = np.cumsum(density[::-1])[::-1]
    return t, mass / mass[0]


def plan_filters(n: int, dim: int, cosine: float, recall: float) -> Plan:
    """Filters for ``n`` vectors that bring a pair at ``cosine`` together with probability ``recall``.

    How often one code misses such a pair is measured on random pairs; codes
    with turned spaces miss independently.
    """
    if dim < 4:
        return Plan(-2.0, 1, 1)  # one filter for all
    t, tail = _tail(dim)
    share = min(0.05, PER_FILTER / max(n, 1))
    at = int(np.searchsorted(-tail, -share))
    cap = t[at]
    x, weight = t[at:-1], -np.diff(tail[at:])
    rest = np.sqrt((1 - cosine**2) * np.maximum(1 - x**2, 1e-12))
    grid, other = _tail(dim - 1)
    both = float((weight * np.interp((cap - cosine * x) / rest, grid, other)).sum())
    one = Plan(float(cap), int(np.ceil(np.sqrt(2 / both))), 1)
    random = np.random.default_rng(5)
    a, b = random.normal(size=(2, 2000, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    missed = np.mean([not len(np.intersect1d(i, j)) for i, j in zip(decode_filters(a, one), decode_filters(b, one))])
    codes = np.log(1 - recall) / np.log(np.clip(missed, 0.001, 0.99))
    return one._replace(codes=int(np.ceil(codes)))


def _code(dim: int, words: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rotation of the space, code words of the first half, of the second half)."""
    random = np.random.default_rng(number)
    turn = np.linalg.qr(random.normal(size=(dim, dim)))[0]
    halves = [random.normal(size=(words, k)) for k in (dim // 2, dim - dim // 2)]
    return turn, *(h / np.linalg.norm(h, axis=1, keepdims=True) / np.sqrt(2) for h in halves)


def decode_filters(vectors: np.ndarray, plan: Plan) -> list[np.ndarray]:
    """Ascending numbers of the filters of each unit vector."""
    dim = vectors.shape[1]
    if dim < 4:
        return [np.zeros(1, np.int64)] * len(vectors)
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    for number in range(plan.codes):
        turn, first, second = _code(dim, plan.words, number)
        turned = vectors @ turn
        left, right = turned[:, :dim // 2] @ first.T, turned[:, dim // 2:] @ second.T
        for own, a, b in zip(found, left, right):
            i, j = np.flatnonzero(a >= plan.cap - b.max()), np.flatnonzero(b >= plan.cap - a.max())
            k, m = np.nonzero(a[i, None] + b[j] >= plan.cap)
            own.append((number * plan.words + i[k]) * plan.words + j[m])
    return [np.concatenate(own) for own in found]


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # neither overflow nor underflow in the norm
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _filters(unit: np.ndarray, plans: dict[int, Plan]) -> list[np.ndarray]:
    """Filters of vectors of one length, numbered apart from those of other lengths."""
    dim = unit.shape[1]
    return [own * 4096 + dim % 4096 for own in decode_filters(unit, plans[dim])]


def _deal(plans: dict[int, Plan]):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.values.to_numpy(zero_copy_only=False) for v in batch.column("vector")]
            dims = np.array([len(v) for v in vectors])
            filters: list[np.ndarray] = [np.empty(0)] * len(vectors)
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                for k, own in zip(rows, _filters(_unit([vectors[k] for k in rows]), plans)):
                    filters[k] = own
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(filters, pa.list_(pa.int64()))], ["node", "filters"])
    return deal


def _met_before(filters: list[np.ndarray], this: int) -> np.ndarray:
    """Pairs of rows that share a filter of a lower number than ``this``."""
    row = np.repeat(np.arange(len(filters)), [len(f) for f in filters])
    numbers, spot, count = np.unique(np.concatenate(filters), return_inverse=True, return_counts=True)
    use = ((numbers < this) & (count > 1))[spot]
    _, column = np.unique(spot[use], return_inverse=True)
    shared = np.zeros((len(filters), int(column.max()) + 1 if len(column) else 1), np.float32)
    shared[row[use], column] = 1
    return shared @ shared.T > 0


def compare_within_filters(cosine: float, plans: dict[int, Plan]):
    """Links among the vectors of one length in each filter of a block, each pair counted in its first common filter."""
    def compare(table: pa.Table) -> pa.Table:
        number, part = (table.column(c).to_numpy() for c in ("filter", "part"))
        nodes, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
        vectors = [v.values.to_numpy(zero_copy_only=False) for v in table.column("vector")]
        lengths = np.array([len(v) for v in vectors])
        order = np.lexsort((lengths, number))
        ends = np.flatnonzero((np.diff(number[order]) != 0) | (np.diff(lengths[order]) != 0)) + 1
        out: list[np.ndarray] = []
        across = table.column("block")[0].as_py()
        across = across["i"] != across["j"]
        for rows in np.split(order, ends):
            if len(rows) < 2:
                continue
            unit = _unit([vectors[r] for r in rows])
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            some = linked.any(1)
            if not some.any():
                continue
            rows, linked = rows[some], linked[np.ix_(some, some)]
            fresh = linked & ~_met_before(_filters(unit[some], plans), int(number[rows[0]]))
            if across:
                fresh &= part[rows][:, None] != part[rows]
            roots = np.arange(len(rows))
            others, seeds = spanning_links(linked)
            roots[others] = seeds
            out.append(np.stack((nodes[rows], nodes[rows][roots], fresh @ copies[rows])))
        found = np.concatenate(out, 1) if out else np.empty((3, 0), np.int64)
        return pa.table({"a": found[0], "b": found[1], "links": found[2].astype(np.int64)})
    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.9999) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of ``vectors`` (``vec_id`` integer, ``embedding``).

    Two rows are linked when the cosine of their vectors, in double precision,
    is at least ``cosine``; a pair at just that cosine is found with probability
    ``recall``, closer pairs almost surely. ``component_id`` is the least
    ``vec_id`` reachable by links, the row's own included. Vectors that are
    null, empty or zero or hold null or non-finite numbers have no link, nor
    have vectors of different length.

    Equal vectors are compared as one. Links within a group of similar vectors
    are counted, not written. Working tables are written under the shared folder.
    """
    session = vectors.sparkSession
    folder = new_run_dir(session, "near_duplicate_vectors")
    v = F.col("embedding")
    sound = (F.coalesce(F.size(v), F.lit(0)) > 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, v).alias("vector")).withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = session.read.parquet(f"{folder}/distinct")
    # One row for each length of vectors.
    sizes = distinct.groupBy(F.size("vector").alias("dim")).count().collect()
    plans = {r.dim: plan_filters(r["count"], r.dim, cosine, recall) for r in sizes}
    (distinct.select("node", "vector").mapInArrow(_deal(plans), "node long, filters array<long>")
     .write.parquet(f"{folder}/dealt"))
    spots = session.read.parquet(f"{folder}/dealt").select("node", F.explode("filters").alias("filter"))
    full = (spots.groupBy("filter").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).where("parts > 1"))
    bins = spots.count() // (8 * PART_ROWS) + 1
    parts, part = F.coalesce("parts", F.lit(1)), F.col("part")
    block = F.when(parts > 1, F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(
        F.col("filter").alias("of"), F.least(i, part).alias("i"), F.greatest(i, part).alias("j")))).otherwise(
        F.array(F.struct(F.pmod(F.xxhash64("filter"), F.lit(bins)).alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))))
    found = (spots.join(full, "filter", "left")
             .withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
             .select("node", "filter", "part", F.explode(block).alias("block")).join(distinct, "node")
             .groupBy("block").applyInArrow(compare_within_filters(cosine, plans), "a long, b long, links long"))
    found.write.parquet(f"{folder}/links")
    found = session.read.parquet(f"{folder}/links")

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"))
    about = (distinct.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "node").alias("root")))
    known = rows.select("vec_id", "node").join(about, "node", "left")
    least = known.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return known.join(least, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
