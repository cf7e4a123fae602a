"""Phrases whose words stand together more often than their parts would suggest.

Texts are first written as chunks of one language: lower-case words with one
space between them and a line feed between pieces, so that every phrase is one
stretch of bytes. Prefix sums of a polynomial (Rabin-Karp) give the fingerprint
of any such stretch.

A phrase is frequent only if all phrases inside it are. So words and pairs are
counted first, by part of their fingerprint, and a table of fixed size marks the
frequent ones. Then longer phrases are counted that hold no unmarked pair, and a
second table marks them. Fuller tables let more through but lose nothing. At last
each chunk writes out its marked phrases as text, and the counts of equal texts are
added up, which parts phrases that share a mark. Neither texts nor places of other
phrases ever leave their chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text_windows import (PIECE_BYTES, U64, hash_spans, mix, pack, pack_steps, pieces, text_buffers, unpack,
                                        unpack_steps)
from shelfwise.session import new_run_dir, shuffle_partitions

LONGEST = 4
_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_GAP = _BREAK | np.isin(np.arange(256), [32, 9])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Text of one chunk (a longer text is taken alone), text read at once, and text whose entries meet in one task.
_CHUNK_BYTES, _READ_BYTES, _BUCKET_BYTES = PIECE_BYTES, 1 << 18, 8 << 20
#: Unfinished chunks that a task holds together, if there are many languages.
_HELD_BYTES = 8 * _CHUNK_BYTES
#: Bits of a fingerprint that are sent.
_MARK = 40
#: Bits of a table that marks frequent phrases, and those in one row of it.
TABLE_BITS, _SLICE_BITS = 1 << 27, 1 << 20


def plain_words(texts: pa.Array) -> np.ndarray:
    """Bytes of the texts' words, A-Z as a-z: a space after each, a line feed where a piece or text ends."""
    large = pa.large_string()
    data, _ = text_buffers(pc.binary_join_element_wise(texts.cast(large), pa.scalar("", large), pa.scalar("\n", large)))
    solid = ~_GAP[data]
    after = np.zeros(len(data), bool)
    after[1:] = solid[:-1] & ~solid[1:]
    ends = np.flatnonzero(after)
    breaks = np.concatenate(([0], np.cumsum(_BREAK[data])))
    starts = np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1])))
    data = _LOWER[data]
    data[ends] = np.where(breaks[np.append(starts[1:], len(data))[:len(ends)]] > breaks[ends], 10, 32)
    return data[solid | after]


def phrases_of(data: np.ndarray, longest: int = LONGEST) -> list[tuple[np.ndarray, np.ndarray]]:
    """(starts, ends) of all phrases of 1, 2, ... words in ``plain_words``, pieces never crossed."""
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(ends)]
    piece = np.cumsum(data[ends] == 10) - (data[ends] == 10)
    found = []
    for n in range(1, longest + 1):
        whole = piece[n - 1:] == piece[:max(0, len(piece) - n + 1)]
        found.append((starts[:len(whole)], np.where(whole, ends[n - 1:], -1)))
    return found


def _chunk(lang: str, parts: list[np.ndarray]) -> pa.RecordBatch:
    data = np.concatenate(parts)
    n = int(((data == 32) | (data == 10)).sum())
    return pa.record_batch({"lang": [lang], "n": pa.array([n], pa.int64()), "words": pa.array([data.tobytes()], pa.binary())})


def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language in chunks as full as can be: the fuller, the more phrases are counted on the spot."""
    held: dict[str, list[np.ndarray]] = {}
    size = lambda name: sum(map(len, held.get(name, [])))
    for piece in (p for b in batches for p in pieces(b, "text", _READ_BYTES)):
        lang = piece.column("lang")
        for name in lang.unique().to_pylist():
            data = plain_words(piece.column("text").filter(pc.equal(lang, name)))
            if name in held and size(name) + len(data) > _CHUNK_BYTES:
                yield _chunk(name, held.pop(name))
            if len(data):
                held.setdefault(name, []).append(data)
        if sum(map(size, held)) > _HELD_BYTES:
            yield from (_chunk(name, held.pop(name)) for name in list(held))
    yield from (_chunk(name, parts) for name, parts in held.items())


def _fingerprints(data: np.ndarray, spans: tuple[np.ndarray, np.ndarray], lang: str, bits: int) -> np.ndarray:
    own = np.frombuffer(lang.encode() + b"\n", np.uint8)
    return mix(hash_spans(data, *spans) + hash_spans(own, np.array([0]), np.array([len(own)]))) >> U64(64 - bits)


def _runs(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    for run in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(run):
            yield int(bucket[run[0]]), run


def _bucket(marks: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of marks, so that neighbours in one are close and pack well."""
    return ((marks >> U64(_MARK - 32)) * U64(buckets) >> U64(32)).astype(np.int32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("lang")[i].as_py(), np.frombuffer(batch.column("words")[i].as_buffer(), np.uint8)


def _likely(data: np.ndarray, lang: str, tables: list[np.ndarray], longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(starts, ends) of the phrases of 1, 2, ... words that may be frequent.

    The first table marks frequent phrases of one and two words, the second
    those of three and four. Lengths without a table yet are judged by the
    shorter phrases inside.
    """
    found, fit = [], None
    for n, (starts, ends) in enumerate(phrases_of(data, longest), 1):
        fit = ends >= 0 if fit is None else (ends >= 0) & fit[:-1] & fit[1:]
        if (n - 1) // 2 < len(tables):
            at = np.flatnonzero(fit)
            place = _fingerprints(data, (starts[at], ends[at]), lang, _MARK) % U64(TABLE_BITS)
            fit[at] = (tables[(n - 1) // 2][place >> U64(3)] >> (7 - (place & U64(7))).astype(np.uint8)) & 1
        found.append((starts[fit], ends[fit]))
    return found


def _deal_marks(buckets: int, tables: list):
    """Marks and numbers of a chunk's phrases of the next two lengths, by bucket."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [t.value for t in tables]
        for lang, data in _chunks(batches):
            spans = _likely(data, lang, known, 2 * len(known) + 2)[-2:]
            marks = np.concatenate([_fingerprints(data, s, lang, _MARK) for s in spans])
            marks, counts = np.unique(marks, return_counts=True)
            runs = list(_runs(_bucket(marks, buckets)))
            yield pa.record_batch({"bucket": pa.array([b for b, _ in runs], pa.int32()),
                                   "marks": pa.array([pack_steps(marks[r]) for _, r in runs], pa.binary()),
                                   "counts": pa.array([pack(counts[r].astype(np.uint32)) for _, r in runs], pa.binary())})
    return deal


def _joined(column: pa.ChunkedArray, read) -> np.ndarray:
    return np.concatenate([read(x) for x in column.to_pylist()])


def _frequent_marks(least: int):
    """Places of one bucket's frequent marks in the table of bits, by slice."""
    def count(table: pa.Table) -> pa.Table:
        marks = _joined(table.column("marks"), lambda x: unpack_steps(x, np.uint64))
        counts = _joined(table.column("counts"), lambda x: unpack(x, np.uint32))
        marks, spot = np.unique(marks, return_inverse=True)
        places = np.unique(marks[np.bincount(spot, counts, len(marks)) >= least] % U64(TABLE_BITS)).astype(np.uint32)
        runs = list(_runs((places // _SLICE_BITS).astype(np.int32)))
        return pa.table({"slice": pa.array([s for s, _ in runs], pa.int32()),
                         "places": pa.array([pack_steps(places[r]) for _, r in runs], pa.binary())})
    return count


def _mark_slice(table: pa.Table) -> pa.Table:
    bits = np.zeros(_SLICE_BITS, bool)
    bits[_joined(table.column("places"), lambda x: unpack_steps(x, np.uint32)) % _SLICE_BITS] = True
    return pa.table({"slice": table.column("slice")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _mark_frequent(words: DataFrame, least: int, buckets: int, tables: list) -> np.ndarray:
    """The table of bits that marks frequent phrases of the next two lengths."""
    table = np.zeros((TABLE_BITS // _SLICE_BITS, _SLICE_BITS // 8), np.uint8)
    places = (words.mapInArrow(_deal_marks(buckets, tables), "bucket int, marks binary, counts binary")
              .repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_frequent_marks(least), "slice int, places binary"))
    for row in places.groupBy("slice").applyInArrow(_mark_slice, "slice int, bits binary").collect():  # 128 rows at most
        table[row.slice] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _texts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _write_phrases(tables: list):
    """Text and number of each marked phrase of a chunk."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [t.value for t in tables]
        for lang, data in _chunks(batches):
            starts, ends = (np.concatenate(x) for x in zip(*_likely(data, lang, known, LONGEST)))
            _, first, counts = np.unique(_fingerprints(data, (starts, ends), lang, 64), return_index=True, return_counts=True)
            starts, lengths = starts[first], (ends - starts)[first]
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // _CHUNK_BYTES)) + 1
            for s, n, times in zip(*(np.split(x, cuts) for x in (starts, lengths, counts))):
                yield pa.record_batch({"lang": pa.array([lang] * len(s), pa.string()), "phrase": _texts(data, s, n),
                                       "times": pa.array(times, pa.int64())})
    return write


def count_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, n_words, times), (lang, n)): phrases of 1 to 4 words that occur ``least`` times, and all words.

    ``docs`` has ``lang`` and ``text``; see ``collocations`` for how texts are read.
    """
    session = docs.sparkSession
    folder = new_run_dir(session, "phrases")
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
     .mapInArrow(write_chunks, "lang string, n long, words binary")
     .write.option("compression", "zstd").parquet(f"{folder}/chunks"))
    chunks = session.read.parquet(f"{folder}/chunks")
    size = chunks.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    buckets = max(shuffle_partitions(session), size // _BUCKET_BYTES + 1)
    words = chunks.select("lang", "words")
    tables = []
    for _ in range(LONGEST // 2):
        tables.append(session.sparkContext.broadcast(_mark_frequent(words, least, buckets, list(tables))))
    found = words.mapInArrow(_write_phrases(tables), "lang string, phrase string, times long")
    (found.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
     .withColumn("n_words", F.size(F.split("phrase", " "))).write.parquet(f"{folder}/phrases"))
    return session.read.parquet(f"{folder}/phrases"), chunks.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to 4 words.

    ``docs`` has ``lang`` (null: ``und``) and ``text``. A-Z is read as a-z; full
    stops, commas, ``;:!?`` and line ends part pieces, spaces and tabs part words;
    a phrase lies within a piece. ``a`` is its number of occurrences, overlapping
    ones too, at least ``least``. Cut in two, its parts occur ``l`` and ``r``
    times, and ``score`` is 2000000 a / (l + r), rounded down, at the cut where
    that is least (the first of equals): a million if the parts never part. ``n`` counts all
    words of the language. A phrase inside a longer one that occurs at least
    ``covered`` percent as often is left out. Equal scores are ordered by ``a``, then by text.

    Null and blank texts have no words; repeated rows count each time; an empty
    table has no phrases. Texts of any length are read whole.
    """
    known, totals = count_phrases(docs, least)
    word = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(word, start, size), " ")
    longer = (known.where("n_words > 2").select("lang", "times", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("n_words") - 1),
        lambda m: F.transform(F.sequence(F.lit(1), F.col("n_words") - m + 1), lambda i: part(i, m))))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("times").alias("longest_times")))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    phrases = (known.where("n_words > 1").join(longer, ["lang", "phrase"], "left")
               .where(F.coalesce(100 * exact("longest_times") < covered * exact("times"), F.lit(True))))
    cuts = phrases.select("lang", "phrase", F.col("times").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"), "n_words")
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("n_words") - F.col("k"))})
    times = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
    scored = cuts.join(times("left", "l"), ["lang", "left"]).join(times("right", "r"), ["lang", "right"])
    # Whole-number division of decimals: the product may pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    return _best(scored.withColumn("score", score), top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """Each phrase at its lowest-scoring cut, ranked within its language."""
    least = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (least.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("long")))
