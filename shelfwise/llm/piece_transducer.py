"""SentencePiece encoding and decoding by a weighted finite-state transducer.

A model is compiled once: its normaliser writes a space as the mark U+2581 and
puts one before the text; its pieces are the arcs of a trie; characters that no
piece covers pass through arcs of their UTF-8 bytes. A text composed with it is
a lattice of pieces, and its ids are the path of least weight in the tropical
semiring (weights along a path add up, the least path wins).

For a unigram model an arc weighs the negated score of its piece. A pair-merging
(BPE) model has no additive scores; there, the weight stands between
neighbouring arcs: nothing if merging their joined text gives just these two
pieces, else infinity. One path of finite weight is left, the one that merging
the whole text gives. It costs nothing, so the search tries the longest arcs
first and stops at the first way through the lattice, most of which is never
built.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwise.llm.text_windows import Words, hash_spans, pieces, text_buffers
from shelfwise.llm.word_cache import WordCache

MARK = "▁"
#: Pairs of pieces whose weight is remembered.
_REMEMBERED_PAIRS = 100_000
_compiled: dict[bytes, "PieceTransducer"] = {}


class PieceTransducer:
    """``model`` is a serialised SentencePiece model with byte fallback and no character map."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (
                rules.add_dummy_prefix and rules.escape_whitespaces and spec.trainer_spec.byte_fallback):
            raise ValueError("only models with the identity normaliser, a leading mark and byte fallback")
        kinds = proto.ModelProto.SentencePiece
        self.merging = spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        self.scores = [p.score for p in spec.pieces]
        self.texts = [p.piece for p in spec.pieces]
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.of_text = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.arcs = {t[:k]: -1 for t in self.of_text for k in range(1, len(t))} | self.of_text
        self.bytes_of = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                         else b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN)
                         else p.piece.replace(MARK, " ").encode() for p in spec.pieces]
        lengths = np.array([len(b) for b in self.bytes_of])
        self.lengths, self.at = lengths, np.cumsum(lengths) - lengths
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.fits: dict[int, bool] = {}
        inside = {c for t in self.of_text for c in t}
        self.alone = np.array([b < 32 and chr(b) not in inside for b in range(256)])
        if any(MARK in t.lstrip(MARK) for t in self.of_text):
            raise ValueError("pieces that run over a space aren't handled")
        # For each piece, the longest shorter one that it starts with.
        self.shorter = {i: next((self.of_text[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in self.of_text), -1)
                        for t, i in self.of_text.items()}
        one_way = self.merging and inside <= self.of_text.keys()
        self.words = WordCache(self.only_path if one_way else self.shortest_path, self.split)

    def split(self, texts: pa.Array) -> Words:
        """Stretches that no piece crosses: spaces with the word after them, and lone control characters."""
        data, offsets = text_buffers(texts)
        start = np.zeros(len(data) + 1, bool)
        if len(data):
            space, alone = data == 32, self.alone[data]
            start[1:-1] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
        start[offsets] = True
        edges = np.flatnonzero(start)
        starts, ends = edges[:-1], edges[1:]
        return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)

    def merged(self, text: str) -> list[str]:
        """Pieces that merging gives: the neighbours of the best joined score first, the left ones of equals."""
        parts = list(text)
        while True:
            best, where = -inf, -1
            for i in range(len(parts) - 1):
                piece = self.of_text.get(parts[i] + parts[i + 1])
                if piece is not None and self.scores[piece] > best:
                    best, where = self.scores[piece], i
            if where < 0:
                return parts
            parts[where:where + 2] = [parts[where] + parts[where + 1]]

    def weight(self, before: int, piece: int) -> float:
        """Weight of the arc ``piece`` after the arc ``before`` (-1: none or a byte)."""
        if not self.merging:
            return -self.scores[piece]
        pair = before * len(self.texts) + piece
        fits = self.fits.get(pair)
        if fits is None:
            if len(self.fits) > _REMEMBERED_PAIRS:
                self.fits.clear()
            a, b = self.texts[before] if before >= 0 else "", self.texts[piece]
            fits = self.fits[pair] = self.merged(a + b) == [x for x in (a, b) if x]
        return 0.0 if fits else inf

    def shortest_path(self, text: str) -> list[int]:
        """Ids of one stretch of text, spaces included as they stand."""
        text = text.replace(" ", MARK)
        n = len(text)
        cost = [0.0] + [inf] * n
        arc, origin = [-1] * (n + 1), [0] * (n + 1)
        for start in range(n):
            so_far = cost[start]
            if so_far == inf:
                continue
            for end in range(start + 1, n + 1):
                piece = self.arcs.get(text[start:end])
                if piece is None:
                    break
                if piece >= 0 and (total := so_far + self.weight(arc[start], piece)) < cost[end]:
                    cost[end], arc[end], origin[end] = total, piece, start
            if text[start] not in self.of_text and cost[start + 1] == inf:
                cost[start + 1], arc[start + 1], origin[start + 1] = so_far, -1, start
        ids, end = [], n
        while end:
            start = origin[end]
            ids += [arc[end]] if arc[end] >= 0 else [self.byte_ids[b] for b in reversed(text[start].encode())]
            end = start
        return ids[::-1]

    def only_path(self, text: str) -> list[int]:
        """As ``shortest_path``, for merging models whose pieces consist of characters that are pieces too.

        Every start of a text then has one path of finite weight, so an arc that
        leads nowhere is taken back and the next shorter one tried.
        """
        text = text.replace(" ", MARK)
        ids: list[int] = []
        path: list[int] = []  # arcs since the last character that no piece covers
        arcs, known, fits, shorter, texts = self.arcs, self.of_text, self.fits, self.shorter, self.texts
        at, n, count = 0, len(text), len(texts)
        piece = None
        while at < n:
            if piece is None:
                if text[at] not in known:
                    ids += path
                    ids += [self.byte_ids[b] for b in text[at].encode()]
                    path.clear()
                    at += 1
                    continue
                for end in range(at + 1, n + 1):
                    arc = arcs.get(text[at:end])
                    if arc is None:
                        break
                    if arc >= 0:
                        piece = arc
            before = path[-1] if path else -1
            while piece >= 0:
                fit = fits.get(before * count + piece)
                if fit if fit is not None else self.weight(before, piece) == 0:
                    break
                piece = shorter[piece]
            if piece >= 0:
                path.append(piece)
                at += len(texts[piece])
                piece = None
            else:
                piece = path.pop()
                at -= len(texts[piece])
                piece = shorter[piece]
        return ids + path

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each); null and empty texts have none."""
        texts = texts.fill_null("")
        return self.words.ids(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of ids in a row; bytes that aren't UTF-8 become U+FFFD."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        flat = self.flat[np.repeat(self.at[ids] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        cuts = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))]
        raw = flat.tobytes()
        return pa.array([raw[a + (raw[a:a + 1] == b" "):b].decode(errors="replace")
                         for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.string())


def _transducer(model: bytes) -> PieceTransducer:
    if model not in _compiled:
        _compiled.clear()
        _compiled[model] = PieceTransducer(model)
    return _compiled[model]


def _with(piece: pa.RecordBatch, schema: pa.Schema, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [column if f.name == name else piece.column(f.name).cast(f.type) for f in schema], schema=schema)


def _added(df: DataFrame, ddl: str) -> StructType:
    new = StructType.fromDDL(ddl)
    return StructType([f for f in df.schema if f.name != new[0].name] + new.fields)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int), the ids of ``text``; null and empty texts have none.

    Texts of any length are encoded whole; repeated rows stay and get equal ids.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = _added(docs, "piece_ids array<int>")
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, counts = transducer.encode(piece.column("text"))
                cuts = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                own = pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids.astype(np.int32)))
                yield _with(piece, arrow, "piece_ids", own.cast(arrow.field("piece_ids").type))

    return docs.mapInArrow(encode, schema)


def decode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``piece_ids``; null ids give an empty text."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = _added(docs, "decoded string")
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                own = piece.column("piece_ids")
                counts = pc.list_value_length(own).fill_null(0).to_numpy(zero_copy_only=False)
                ids = own.flatten().to_numpy(zero_copy_only=False)
                yield _with(piece, arrow, "decoded", transducer.decode(ids, counts))

    return docs.mapInArrow(decode, schema)
