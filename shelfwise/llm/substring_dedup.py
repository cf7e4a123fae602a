"""Removal of passages that already stand in an earlier document.

Every window of ``size`` words gets a Rabin-Karp hash. Windows travel to a
bucket of their hash, where each learns the smallest document id it starts in;
those of greater ids are repeats. Repeated windows merge into maximal intervals
of words, which are cut from the text.

Windows travel as packed arrays, and of copies within one piece of the input
only those of its smallest document carry their hash, so a passage that stands
in a third of all documents adds a few bytes for each of them to its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_windows import (U64, pack, pack_steps, pieces, text_buffers, unpack,
                                        unpack_steps, window_hashes, words_of)
from shelfwise.session import shuffle_partitions

#: Bytes of a window's hash that travel; its bucket holds the rest of it.
HASH_BYTES = 7
#: Stands for a null document id: after all others.
LAST_ID = np.iinfo(np.int64).max
_BUCKET_SCHEMA = "bucket int, hashes binary, at binary, sure binary, ids binary, tags binary, first binary"
_CUT_SCHEMA = "part int, ids binary, tags binary, at binary"


def _ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(LAST_ID).to_numpy(zero_copy_only=False)


def _tags(words) -> np.ndarray:
    """Two bytes of each text's content; they tell rows apart that share an id."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes * (words.hashes >> U64(7)))))
    return (sums[words.first[1:]] - sums[words.first[:-1]]).astype(np.uint16)


def _group_min(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, the least value among the entries of its key."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    low = np.minimum.reduceat(values[order], heads)
    out = np.empty_like(values)
    out[order] = np.repeat(low, np.diff(np.append(heads, len(keys))))
    return out


def _deal_windows(size: int, buckets: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = words_of(piece.column("text"))
                at, hashes = window_hashes(words, size)
                if not len(at):
                    continue
                ids = _ids(piece.column("doc_id"))
                own = ids[words.text_of()[at]]
                sure = own > _group_min(hashes, own)
                bucket = ((hashes >> U64(24)) % U64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                shared = [pack_steps(ids), pack(_tags(words)), pack_steps(words.first[:-1])]
                rows = []
                for run in np.split(order, cuts[1:]):
                    known, open_ = run[sure[run]], run[~sure[run]]
                    rows.append([bucket[run[0]], pack(hashes[open_], HASH_BYTES),
                                 pack_steps(at[open_].astype(np.uint32)),
                                 pack_steps(at[known].astype(np.uint32)), *shared])
                yield _batch(rows, ["bucket", "hashes", "at", "sure", "ids", "tags", "first"])
    return deal


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


def _find_repeats(parts: int):
    def find(table: pa.Table) -> pa.Table:
        hashes, ids, tags, at, sure = [], [], [], [], []
        for row in table.to_pylist():
            first = unpack_steps(row["first"], np.int64)
            doc, tag = unpack_steps(row["ids"], np.int64), unpack(row["tags"], np.uint16)
            for name, certain in (("at", False), ("sure", True)):
                word = unpack_steps(row[name], np.uint32).astype(np.int64)
                text = np.searchsorted(first, word, "right") - 1
                ids.append(doc[text])
                tags.append(tag[text])
                at.append((word - first[text]).astype(np.uint32))
                sure.append(np.full(len(word), certain))
            hashes.append(unpack(row["hashes"], np.uint64, HASH_BYTES))
        ids, tags, at, sure = map(np.concatenate, (ids, tags, at, sure))
        repeat = sure.copy()
        if not sure.all():
            own = ids[~sure]
            repeat[~sure] = own > _group_min(np.concatenate(hashes), own)
        ids, tags, at = ids[repeat], tags[repeat], at[repeat]
        part = ids % parts
        order = np.lexsort((at, tags, ids, part))
        rows = [[part[run[0]], pack_steps(ids[run]), pack(tags[run]), pack(at[run])]
                for run in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(run)]
        return pa.Table.from_batches([_batch(rows, ["part", "ids", "tags", "at"])])
    return find


def _cut_part(size: int, schema: pa.Schema):
    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        rows = found.to_pylist()
        none = np.empty(0, np.int64)
        ids = np.concatenate([none, *(unpack_steps(r["ids"], np.int64) for r in rows)])
        tags = np.concatenate([none, *(unpack(r["tags"], np.uint16) for r in rows)])
        at = np.concatenate([none, *(unpack(r["at"], np.uint32) for r in rows)])
        order = np.lexsort((tags, ids))
        ids, tags, at = ids[order], tags[order], at[order]
        out = [_cut_piece(p, size, ids, tags, at, schema) for p in pieces(docs, "text")]
        return pa.Table.from_batches(out, schema)
    return cut


def _cut_piece(piece: pa.RecordBatch, size: int, ids: np.ndarray, tags: np.ndarray, at: np.ndarray,
               schema: pa.Schema) -> pa.RecordBatch:
    words = words_of(piece.column("text"))
    own, own_tags = _ids(piece.column("doc_id")), _tags(words)
    data, offsets = text_buffers(piece.column("text"))
    data = data.tobytes()
    counts = np.diff(words.first)
    texts, removed, spans = [], [], []
    for i, (doc, tag) in enumerate(zip(own, own_tags)):
        lo, hi = np.searchsorted(ids, doc, "left"), np.searchsorted(ids, doc, "right")
        starts = at[lo:hi][tags[lo:hi] == tag]
        if not len(starts):
            texts.append(piece.column("text")[i].as_py())
            removed.append(0)
            spans.append([])
            continue
        steps = np.zeros(counts[i] + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + size, -1)
        gone = np.cumsum(steps[:-1]) > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
        text = data[offsets[i]:offsets[i + 1]]
        texts.append(_without(text, edges, int(counts[i])))
        removed.append(int(gone.sum()))
        spans.append([{"start": int(a), "stop": int(b)} for a, b in edges])
    made = {"text": texts, "n_words": counts, "n_removed": removed, "removed": spans}
    return pa.RecordBatch.from_arrays(
        [pa.array(made[f.name], f.type) if f.name in made else piece.column(f.name).cast(f.type)
         for f in schema], schema=schema)


def _without(text: bytes, spans: np.ndarray, n_words: int) -> str:
    """The text without the given word spans; what stays keeps its own white space."""
    solid = np.concatenate(([False], ~np.isin(np.frombuffer(text, np.uint8), [32, 9, 10, 11, 12, 13]), [False]))
    edges = np.flatnonzero(np.diff(solid))
    starts, ends = edges[::2], edges[1::2]
    keep = np.concatenate(([0], spans.ravel(), [n_words])).reshape(-1, 2)
    return b" ".join(text[starts[a]:ends[b - 1]] for a, b in keep if b > a).decode()


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Cut from each text the words of windows that also start in a smaller ``doc_id``.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns stay as they
    are. Added or replaced: ``text`` (unchanged where nothing is cut, otherwise
    the kept stretches joined by a space), ``n_words`` (before), ``n_removed``
    and ``removed`` (maximal cut intervals as word positions, stop excluded).

    Windows are judged on the input. The first document of a passage keeps it,
    and repeats within one document stay. A null text has no words and stays
    null. Rows that share an id don't cut each other; a null id counts as
    greater than all others.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    session = docs.sparkSession
    parts = shuffle_partitions(session)
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(_deal_windows(size, parts), _BUCKET_SCHEMA)
             .groupBy("bucket").applyInArrow(_find_repeats(parts), _CUT_SCHEMA))
    own = ["n_words", "n_removed", "removed"]
    kept = [f for f in docs.schema if f.name not in own]
    schema = StructType.fromDDL("n_words long, n_removed long, removed array<struct<start: long, stop: long>>")
    schema = StructType(kept + schema.fields)
    part = F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST_ID))), F.lit(parts)).cast("int")
    return (docs.select([f.name for f in kept]).groupBy(part.alias("part"))
            .cogroup(found.groupBy("part"))
            .applyInArrow(_cut_part(size, to_arrow_schema(schema)), schema))
