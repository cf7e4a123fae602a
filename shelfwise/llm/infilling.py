"""Fill-in-the-middle examples: texts cut at two unit boundaries and reordered.

The bytes of many texts at once become a wavelet matrix over character classes.
Its rank queries count the classes in any stretch, and sums of ranks count units:
lines are line feeds (and a rest without one), words are the bytes that begin
one, characters are all bytes but the later ones of a UTF-8 sequence. Both cuts
are found by bisection on those counts, for all texts together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.text_windows import pieces, text_buffers

#: Classes of bytes. A word begins after white space or at the start of its text.
OTHER, LATER, LINE_FEED, WORD_START = range(4)
_LEVELS = 2
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Classes that begin a unit (characters, words) or end one (lines).
_COUNTED = {"character": (OTHER, LINE_FEED, WORD_START), "word": (WORD_START,), "line": (LINE_FEED,)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Text worked on at once; a longer document is taken alone.
_PIECE_BYTES = 2 << 20


class WaveletMatrix:
    """Rank queries over a sequence of small numbers, one row of bits for each binary digit.

    Each level holds the digit of every number, in the order that the levels
    above leave (all zeros before all ones), as running counts of ones.
    """

    def __init__(self, values: np.ndarray, levels: int = _LEVELS):
        self.ones, self.zeros, self.size = [], [], len(values)
        for level in reversed(range(levels)):
            bits = (values >> level & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(bits, dtype=np.int32))).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate((values[~bits], values[bits]))

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each position of ``at``."""
        low, high = np.zeros_like(at), at
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            if value >> (len(self.ones) - 1 - level) & 1:
                low, high = zeros + ones[low], zeros + ones[high]
            else:
                low, high = low - ones[low], high - ones[high]
        return high - low

    def ranks(self, values: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        return sum(self.rank(v, at) for v in values)


def classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of some texts (``text_buffers``)."""
    space = _SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)  # white space or another text stands before
    fresh[1:] = space
    fresh[offsets] = True
    found = np.where((data & 0xC0) == 0x80, LATER, OTHER).astype(np.uint8)
    found[fresh[:-1] & ~space] = WORD_START
    found[data == 10] = LINE_FEED
    return found


class Units(NamedTuple):
    """Units of each text, found through ranks."""

    matrix: WaveletMatrix
    kind: str
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def boundary(self, wanted: np.ndarray) -> np.ndarray:
        """The byte at which ``wanted`` units of each text have ended (0: its start, all: its end).

        For lines, the least position with that many line feeds before it; for
        words and characters, the start of the next one.
        """
        counted = _COUNTED[self.kind]
        before = self.matrix.ranks(counted, self.starts)
        # The least position with ``need`` counted bytes before it stands right after the last of them.
        need = before + wanted + (self.kind != "line")
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.matrix.ranks(counted, middle) >= need
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        found = low - (self.kind != "line")
        return np.where(wanted <= 0, self.starts, np.where(wanted >= self.counts, self.ends, found))


def units_of(data: np.ndarray, offsets: np.ndarray, kind: str) -> Units:
    """``kind`` is line, word or character."""
    matrix = WaveletMatrix(classes(data, offsets))
    starts, ends = offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64)
    counts = matrix.ranks(_COUNTED[kind], ends) - matrix.ranks(_COUNTED[kind], starts)
    if kind == "line" and len(data):
        counts = counts + ((ends > starts) & (data[np.maximum(ends - 1, 0)] != 10))  # a rest without line feed
    return Units(matrix, kind, starts, ends, counts)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that follow from a row's key and the seed."""
    digest = F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), "UTF-8"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def reorder(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its cuts at two byte positions, in one of the forms."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    return {"plain": text, "psm": p + prefix + s + suffix + m + middle, "spm": s + suffix + p + prefix + m + middle}[form]


def _infill(kind: str, rate: int, suffix_first: int, place: int, schema: pa.Schema):
    def infill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b, f"c{place}", _PIECE_BYTES)):
            data, offsets = text_buffers(piece.column(place))
            units = units_of(data, offsets, kind)
            one, two, changed, turned = (piece.column(f"draw{i}").to_numpy() for i in range(4))
            one, two = one % (units.counts + 1), two % (units.counts + 1)
            cuts = [units.boundary(f(one, two)) for f in (np.minimum, np.maximum)]
            chars = [units.matrix.ranks(_COUNTED["character"], at) for at in (units.starts, *cuts)]
            raw, forms, texts = data.tobytes(), [], []
            for start, a, b, end, keep, turn in zip(units.starts.tolist(), *(c.tolist() for c in cuts), units.ends.tolist(),
                                                    (changed % 100 >= rate).tolist(), (turned % 100 < suffix_first).tolist()):
                text = raw[start:end]
                plain = keep or not text or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
                forms.append("plain" if plain else "spm" if turn else "psm")
                texts.append(reorder(text, a - start, b - start, forms[-1]).decode())
            plain = np.array([f == "plain" for f in forms])
            made = {f"c{place}": pa.array(texts, pa.string()), "n_units": pa.array(units.counts), "form": pa.array(forms),
                    "prefix_chars": pa.array(chars[1] - chars[0], mask=plain),
                    "middle_chars": pa.array(chars[2] - chars[1], mask=plain)}
            yield pa.RecordBatch.from_arrays(
                [(made[f.name] if f.name in made else piece.column(f.name)).cast(f.type) for f in schema], schema=schema)
    return infill


def infill_texts(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` with ``text`` made ready for infilling, and n_units, form, prefix_chars, middle_chars.

    Each text is cut before two of its ``unit``s (line, word or character), drawn
    from ``doc_id`` and ``seed``, so equal rows get equal cuts in any run. Of a
    hundred texts about ``rate`` are changed; of those about ``suffix_first`` in a
    hundred take the form ``spm`` (suffix, prefix, middle), the others ``psm``.
    Texts that are empty or hold one of the marks stay as they are (``plain``,
    without lengths). Null texts become empty; a null id draws like an empty one.
    A text of any length is cut whole. Repeated rows stay; columns named as the added ones are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    added = "n_units long, form string, prefix_chars long, middle_chars long"
    new = StructType.fromDDL(added)
    docs = docs.drop(*new.names)
    names, place = docs.columns, docs.columns.index("text")
    draws = {f"draw{i}": d for i, d in enumerate(_draws(F.col(f"c{names.index('doc_id')}"), seed))}
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    schema = StructType(plain.schema.fields + new.fields)
    made = plain.withColumns(draws).mapInArrow(_infill(unit, rate, suffix_first, place, to_arrow_schema(schema)), schema)
    return made.toDF(*names, *new.names)


def restored_text(text: Column, form: Column) -> Column:
    """The text before ``infill_texts`` changed it."""
    part = lambda begin, end: F.substring_index(F.substring_index(text, begin, -1), end, 1)
    middle = F.substring_index(text, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))).otherwise(text))
