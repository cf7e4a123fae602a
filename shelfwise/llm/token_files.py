"""Token ids of documents in compact binary files, and reading them back.

Ids are ranked by their frequency over all documents, so that most ranks fit
one byte. A rank takes one to four bytes; its length stands apart, as two bits
in a stream of control bytes. Each file covers a range of document ids in
ascending order and consists of

* ``part-N.data``: the bytes of the ranks,
* ``part-N.control``: the lengths, four to a byte, each document beginning a new one,
* ``part-N.index``: per document its id, number of ids, and number of data bytes (int64 each).

``ranks.ids`` holds the id of each rank (uint32). All numbers are little-endian.
Files are written and read through the file systems that pyarrow knows (local,
S3, GCS, HDFS); a repeated task writes the same files again. Each text is encoded
once: its ids wait in a folder of their own until the ranks are known.
"""

from __future__ import annotations

import json
import re
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.text_windows import Words, hash_spans, pack, pieces, text_buffers, unpack, word_spans
from shelfwise.llm.word_cache import WordCache
from shelfwise.session import new_run_dir, shuffle_partitions

#: Split pattern of tokenizers that drop white space and encode each word apart.
_BY_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Lower-case words of Latin letters, with the full stops and commas that follow.
_PLAIN_WORD = re.compile("([a-zß-öø-ÿā-ſ]+)([.,]*)")
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
#: Ids decoded at once, beyond those of one document.
_DECODED = 1 << 20
_encoders: dict[str, "Encoder"] = {}


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Encodes text columns with a tokenizer given as JSON, without special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        steps = json.loads(definition)
        splits = (steps.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        changes = [x["type"] for x in (steps.get("normalizer") or {}).get("normalizers", [])]
        by_word = (splits[0].get("pattern") == {"Regex": _BY_WORD} and splits[0].get("behavior") == "Removed"
                   and changes == ["NFC", "Replace", "Lowercase"])
        self.words = WordCache(self._word, self.split) if by_word else None
        self.letters = _byte_letters()
        self.after: dict[str, list[int]] = {"": []}

    @staticmethod
    def split(texts: pa.Array) -> Words:
        """Words, and apart from them a full stop or comma at the end of one, with A-Z as a-z.

        Words with ``<`` keep their case, as they may hold the name of a special token.
        """
        data, offsets = text_buffers(texts)
        starts, ends = word_spans(data, offsets)
        last = data[ends - 1]
        before = data[np.maximum(ends - 2, 0)] | 32
        cut = ((last == 44) | (last == 46)) & (ends - starts > 1) & (before >= 97) & (before <= 122)
        marks = ends[cut] - 1
        starts, ends = (np.sort(np.concatenate((x, marks)), kind="stable") for x in (starts, ends))
        hashes = hash_spans(data, starts, ends, lower=True)
        if (data == 60).any():
            seen = np.concatenate(([0], np.cumsum(data == 60)))
            hashes = np.where(seen[ends] > seen[starts], hash_spans(data, starts, ends) + np.uint64(1), hashes)
        return Words(hashes, np.searchsorted(starts, offsets), starts, ends)

    def _word(self, word: str) -> list[int]:
        plain = _PLAIN_WORD.fullmatch(word.lower())
        if not plain or not unicodedata.is_normalized("NFC", word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        core, marks = plain.groups()
        if marks not in self.after:
            self.after[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        core = "".join(self.letters[b] for b in core.encode())
        return [t.id for t in self.tokenizer.model.tokenize(core)] + self.after[marks]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text); null texts are empty."""
        if self.words:
            return self.words.ids(texts)
        found = [e.ids for e in self.tokenizer.encode_batch(
            texts.fill_null("").to_pylist(), add_special_tokens=False)]
        return np.concatenate([np.empty(0, np.uint32), *(np.array(x, np.uint32) for x in found)]), \
            np.array([len(x) for x in found], np.int64)


def _encoder(definition: str) -> Encoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1


def _encode_part(definition: str, end_id: int, folder: str):
    """Ids of one part's documents, as they are, and how often each occurs."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, times = _encoder(definition), np.zeros(end_id + 1, np.int64)
        store, root = fs.FileSystem.from_uri(folder)
        part, docs = TaskContext.get().partitionId(), 0
        with (store.open_output_stream(f"{root}/{part}.ids", compression="zstd") as out,
              store.open_output_stream(f"{root}/{part}.docs") as index):
            for piece in (p for b in batches for p in pieces(b, "text")):
                ids, counts = _with_end(*encoder.ids(piece.column("text")), end_id)
                own = np.bincount(ids, minlength=len(times))
                own[:len(times)] += times
                times, docs = own, docs + len(counts)
                out.write(pack(ids))
                doc_ids = piece.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
                index.write(np.stack([doc_ids, counts], 1).astype("<i8").tobytes())
                index.write(np.array([-1, -1], "<i8").tobytes())  # the end of a piece
        ids = np.flatnonzero(times)
        same = lambda value: np.full(len(ids), value, np.int64)
        yield pa.record_batch({"part": same(part), "n_docs": same(docs), "n_tokens": same(times.sum()), "id": ids, "n": times[ids]})
    return encode


def encode_ranks(ranks: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, np.ndarray]:
    """(control bytes, data bytes, data bytes of each document) of ranks in a row."""
    lengths = 1 + (ranks > 0xFF).astype(np.int64) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    used = np.arange(4) < lengths[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    padded = -(-counts // 4) * 4
    first = np.cumsum(padded) - padded
    control = np.zeros(int(padded.sum()), np.uint8)
    control[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(len(ranks))] = lengths - 1
    control = control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    sizes = np.diff(np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))])
    return control.sum(1, dtype=np.uint8).tobytes(), data.tobytes(), sizes


def decode_ranks(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """Inverse of ``encode_ranks``."""
    padded = -(-counts // 4) * 4
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()
    inside = np.arange(len(lengths)) - np.repeat(np.cumsum(padded) - padded, padded) < np.repeat(counts, padded)
    lengths = lengths[inside]
    start = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
    value = raw[start]
    for k in range(1, 4):
        value |= raw[start + k] << np.uint32(8 * k)
    return value & _MASKS[lengths]


def _rank_parts(encoded: str, folder: str, ranks):
    """Write the files of whole parts from their ids."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, root), (_, raw) = fs.FileSystem.from_uri(folder), fs.FileSystem.from_uri(encoded)
        for part in (p for b in batches for p in b.column("part").to_pylist()):
            with store.open_input_file(f"{raw}/{part}.docs") as f:
                docs = np.frombuffer(f.read(), "<i8").reshape(-1, 2)
            names = [f"{root}/part-{part}.{x}" for x in ("control", "data", "index")]
            control, data, index = map(store.open_output_stream, names)
            with control, data, index, store.open_input_stream(f"{raw}/{part}.ids", compression="zstd") as ids:
                at = 0
                for end in np.flatnonzero(docs[:, 1] < 0).tolist():
                    own, counts = docs[at:end].T
                    lengths, values, sizes = encode_ranks(ranks.value[unpack(ids.read(4 * int(counts.sum())), np.uint32)], counts)
                    control.write(lengths)
                    data.write(values)
                    index.write(np.stack([own, counts, sizes], 1).astype("<i8").tobytes())
                    at = end + 1
            yield pa.record_batch({"part": [part]})
    return write


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Encode ``text`` of each row, append ``end_id``, and write the files to ``folder``.

    ``docs`` has ``doc_id`` (integer) and ``text``. Null texts are empty; null
    ids come first; rows that share an id are ordered by their text.
    ``definition`` is the tokenizer's JSON. Returns (part, n_docs, n_tokens),
    a row for each file.
    """
    session = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    store, root = fs.FileSystem.from_uri(folder)
    encoded = f"{folder}/encoded-{uuid.uuid4().hex}"
    store.create_dir(fs.FileSystem.from_uri(encoded)[1])
    stage = f"{new_run_dir(session, 'token_counts')}/parts"
    (docs.repartitionByRange(shuffle_partitions(session), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encode_part(definition, end_id, encoded), "part long, n_docs long, n_tokens long, id long, n long")
     .write.parquet(stage))
    parts = session.read.parquet(stage)
    # One row for each id of the vocabulary that occurs.
    counts = parts.groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").toPandas()
    by_rank = counts["id"].to_numpy(np.uint32)
    if not len(by_rank):
        by_rank = np.array([end_id], np.uint32)
    rank = np.zeros(int(by_rank.max()) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    with store.open_output_stream(f"{root}/ranks.ids") as out:
        out.write(by_rank.astype("<u4").tobytes())
    # One row for each file.
    parts = session.createDataFrame(parts.select("part", "n_docs", "n_tokens").distinct().collect(), "part long, n_docs long, n_tokens long")
    ranks = session.sparkContext.broadcast(rank)
    (parts.select("part").repartition(shuffle_partitions(session), "part")
     .mapInArrow(_rank_parts(encoded, folder, ranks), "part long").count())
    store.delete_dir(fs.FileSystem.from_uri(encoded)[1])
    return parts


def _read_parts(folder: str, before: dict[int, int]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{root}/ranks.ids") as f:
            by_rank = np.frombuffer(f.read(), "<u4")
        for part in (p for b in batches for p in b.column("id").to_pylist()):
            if part not in before:
                continue
            control, data, index = (store.open_input_file(f"{root}/part-{part}.{x}")
                                    for x in ("control", "data", "index"))
            with control, data, index:
                docs = np.frombuffer(index.read(), "<i8").reshape(-1, 3)
                start, at = before[part], 0
                ends = np.cumsum(docs[:, 1])
                while at < len(docs):
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + _DECODED)))
                    own, counts, sizes = docs[at:to].T
                    ids = by_rank[decode_ranks(control.read(int((-(-counts // 4)).sum())),
                                               data.read(int(sizes.sum())), counts)].astype("<u4")
                    cuts = np.concatenate(([0], np.cumsum(counts)))
                    flat = pa.Array.from_buffers(pa.large_binary(), len(own), [
                        None, pa.py_buffer(4 * cuts), pa.py_buffer(ids)])
                    yield pa.record_batch({
                        "doc_id": pa.array(own, mask=own == np.iinfo(np.int64).min), "start": start + cuts[:-1],
                        "n_tokens": counts, "ids": flat.cast(pa.binary())})
                    start, at = start + int(cuts[-1]), to
    return read


def read_token_files(session: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids): documents as ``write_token_files`` wrote them.

    ``start`` is the number of ids before the document in all files; ``ids``
    are little-endian unsigned 32-bit numbers. ``parts`` is what the writer returned.
    """
    before, total = {}, 0
    for row in parts.orderBy("part").collect():
        before[row.part] = total
        total += row.n_tokens
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not before:
        return session.createDataFrame([], schema)
    last = max(before) + 1
    return session.range(0, last, 1, last).mapInArrow(_read_parts(folder, before), schema)
