import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.block_names import equal_texts
from shelfwise.llm.collocations import collocations, write_chunks
from shelfwise.llm.infilling import infill_texts, restored_text
from tests.llm.helpers import DOCS, LOWER, docs_table, rows_of


@pytest.mark.parametrize("block_chars, bits", [(4096, 64), (40, 2)])
def test_equal_texts_match_brute_force(spark, block_chars, bits):
    docs = DOCS + [(20, "just  three\twords "), (21, "just three words"), (22, "y" * 5000), (23, "y" * 4999 + "z")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as row", "2 as bucket", "3 as name")
    solid = [re.sub("[\x20\x09-\x0D]", "", t or "") for _, t in docs]
    order = lambda k: (-len(docs[k][1] or ""), docs[k][0] is None, docs[k][0] or 0)
    best = {s: min((k for k in range(len(docs)) if solid[k] == s), key=order) for s in solid}
    sizes = Counter(solid)
    expected = [(i, docs[best[s]][0], sizes[s], best[s] == k, hashlib.sha256(s.encode()).hexdigest())
                for k, ((i, _), s) in enumerate(zip(docs, solid))]
    assert rows_of(equal_texts(table, block_chars, bits), "doc_id", "keep_id", "group_size", "kept",
                   "text_sha256") == sorted(expected, key=repr)


# Phrases invented for the test, with repeats, breaks, odd spaces and bytes beyond ASCII.
TALK = [("en", "New York is big. New York is old, new york\tis  loud!"), ("en", "in New York\nYork is new york is"), ("en", None),
        ("de", "so gut wie neu; so gut wie alt: so gut"), (None, "a a a a a a"), ("und", "a a"), ("fr", " .,;\n "),
        ("de", "über über über über. ÜBER über"), ("en", "the cat the dog the cat the dog the cat " * 3)]


def _expected_phrases(least, top, covered):
    times, n = Counter(), Counter()
    for lang, text in TALK:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            times.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    known = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    rows = {}
    for (lang, w), a in known.items():
        inside = lambda v: len(v) > len(w) and any(v[i:i + len(w)] == w for i in range(len(v)))
        if any(other == lang and inside(v) and 100 * b >= covered * a for (other, v), b in known.items()):
            continue
        cuts = [(2000000 * a // (times[lang, w[:k]] + times[lang, w[k:]]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), times[lang, w[:k]], times[lang, w[k:]]))
    return [(lang, rank, p.decode(), -a, l, r, n[lang], -score) for lang, found in rows.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("least, top, covered", [(2, 2000, 80), (3, 2, 101)])
def test_collocations_match_brute_force(spark, least, top, covered):
    table = spark.createDataFrame(TALK, "lang string, text string").selectExpr("*", "1 as n", "'x' as phrase", "2 as chunk")
    got = collocations(table.repartition(3), least, top, covered)
    assert rows_of(got, "lang", "rank", "phrase", "a", "l", "r", "n", "score") == sorted(
        _expected_phrases(least, top, covered), key=repr)


def test_chunks_of_each_language_are_full():
    """Texts of four languages in turn: five of them fill a chunk, whatever stands between them."""
    text = "word " * 40_000
    batches = [pa.record_batch({"lang": ["de", "en", "es", "fr"], "text": [text] * 4})] * 12
    chunks = [row for b in write_chunks(iter(batches)) for row in b.to_pylist()]
    assert sorted((c["lang"], c["n"]) for c in chunks) == sorted(
        (lang, n * 40_000) for lang in ("de", "en", "es", "fr") for n in (5, 5, 2))
    assert all(len(c["words"]) == 5 * c["n"] for c in chunks)


UNITS = {"line": r"[^\n]*\n|[^\n]+", "word": r"(?:^[ \t-\r]+)?[^ \t-\r]+[ \t-\r]*", "character": r"(?s)."}


@pytest.mark.parametrize("unit", UNITS)
def test_infilling_cuts_at_units_and_restores_the_text(spark, unit):
    texts = [t for _, t in DOCS] + ["a\nb\n\nc", "\n", "é\n日本語 🎉\nend", "  lead and trail  ", "has <S> in it", "one\r\ntwo\r\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' as form", "'b' as c0")
    made = infill_texts(table, unit).withColumn("restored", restored_text(F.col("text"), F.col("form"))).collect()
    assert len(made) == len(texts)
    for row in made:
        text = texts[row.doc_id] or ""
        units = re.findall(UNITS[unit], text)
        digest = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        one, two, _, turn = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
        first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        p, m, s = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
        expected = (f"<S>{s}<P>{p}<M>{m}", "spm") if turn % 100 < 50 else (f"<P>{p}<S>{s}<M>{m}", "psm")
        sizes = (len(p), len(m))
        if not text or "<S>" in text:
            expected, sizes = (text, "plain"), (None, None)
        if text.strip() or unit != "word":
            assert (row.text, row.form, row.n_units, row.prefix_chars, row.middle_chars) == (*expected, len(units), *sizes)
        assert row.restored == text and row.c0 == "b"


def test_empty_tables(spark):
    docs = docs_table(spark).withColumn("lang", F.lit("en")).where("false")
    for found in (equal_texts(docs), collocations(docs), infill_texts(docs)):
        assert found.count() == 0
