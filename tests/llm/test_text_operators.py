import os

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm.decontamination import find_benchmark_passages
from shelfwise.llm.jaccard_join import _count_shared, _deal_shingles, overlaps, similar_groups
from shelfwise.llm.kd_shards import assign_shards
from shelfwise.llm.substring_dedup import remove_repeated_passages
from shelfwise.llm.text_windows import unpack, unpack_steps
from shelfwise.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from tests.llm.helpers import DOCS, LOWER, PASSAGE, WORD, docs_table, groups, rows_of


def test_repeated_passages_match_brute_force(spark):
    last = 2**62
    words = [(last if i is None else i, WORD.findall(t or "")) for i, t in DOCS]
    first = {}
    for i, w in words:
        for k in range(len(w) - 12):
            first[tuple(w[k:k + 13])] = min(i, first.get(tuple(w[k:k + 13]), i))
    expected = []
    for (i, _), (own, w) in zip(DOCS, words):
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < own:
                gone[k:k + 13] = [True] * 13
        expected.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    found = remove_repeated_passages(docs_table(spark))
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert found.where("doc_id = 1").first().text == DOCS[0][1]
    assert all(r.n_removed == sum(s.stop - s.start for s in r.removed) for r in found.collect())


def test_similar_groups_match_brute_force(spark):
    sets = []
    for _, text in DOCS:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = [(i, len(s), c) for (i, _), s, c in zip(DOCS, sets, groups(links, [i for i, _ in DOCS]))]
    assert rows_of(similar_groups(docs_table(spark)), "doc_id", "n_shingles", "component_id") == sorted(expected, key=repr)


def test_copies_alone_are_no_candidates_for_similar_sets():
    texts = [PASSAGE, PASSAGE.upper(), "a b c d e f", "a b c d e g"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": texts})
    counted = _count_shared(1)(pa.Table.from_batches(_deal_shingles(5, 1)([batch]))).to_pylist()
    assert [unpack_steps(r["ids"], np.int64).tolist() for r in counted] == [[3, 4]]
    assert [unpack(r["counts"], np.uint32).tolist() for r in counted] == [[1, 1]]


def test_overlaps_of_dense_and_sparse_columns():
    random = np.random.default_rng(0)
    sets = [np.unique(random.integers(0, top, 40)).astype(np.uint64) for top in [30] * 20 + [400] * 60 + [10**6] * 20]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert (overlaps(sets) == np.array(expected)).all()


def test_benchmark_passages_match_brute_force(spark):
    import re

    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, "W3, w4 w5 w6 w7 w8 w9 w10 w11 w12 W13"), (2, "three words"), (3, None), (4, "!?"), (5, "x"),
             (6, "w28 w29 w0 w1 w2 w3 w4 w5 w6 w7 w8"), (7, "nothing of this is in any of the documents at all")]
    windows = {}
    for i, text in items:
        w = word.findall((text or "").translate(LOWER))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(str(i))
    expected = []
    for i, text in DOCS:
        w = word.findall((text or "").translate(LOWER))
        hits, found = set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    hits |= set(range(k, k + size))
                    found |= own
        expected.append((i, len(w), sorted(hits), sorted(found)))
    got = find_benchmark_passages(docs_table(spark), spark.createDataFrame(items, "item_id long, text string"))
    assert rows_of(got, "doc_id", "n_words", "hits", "item_ids") == sorted(expected, key=repr)
    assert {"part", "bucket", "key", "node"} <= set(got.columns)


@pytest.mark.parametrize("counts", [[], [0], [1, 0, 4, 5], [300]])
def test_ranks_survive_a_round_trip(counts):
    counts = np.array(counts, np.int64)
    ranks = (np.random.default_rng(1).integers(0, 2**32, counts.sum()) >> np.arange(counts.sum()) % 32).astype(np.uint32)
    control, data, sizes = encode_ranks(ranks, counts)
    assert sizes.sum() == len(data)
    assert (decode_ranks(control, data, counts) == ranks).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, out_dir):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    folder = f"file://{out_dir}/ids"
    parts = write_token_files(docs_table(spark), folder, definition, end_id=2)
    rows = sorted(read_token_files(spark, folder, parts).collect(), key=lambda r: r.start)
    ordered = sorted(DOCS, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, d[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(rows, ordered, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'a hot text', repeat('z', int(id % 97))) as text", "id % 7 as a",
        "if(id % 5 = 0, null, 1.5) as b")
    rows = assign_shards(docs, ["a", "b"], 7).collect()
    assert len(rows) == 3000
    sizes = [sum(r["size"] for r in rows if r.shard == k) for k in range(7)]
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 7
    for k in range(7):
        own = sorted(r.slot for r in rows if r.shard == k)
        assert own == list(range(len(own)))


def test_equal_texts_share_a_shard_wherever_they_fit(spark):
    # Groups of 200, 100 and 50 equal texts among single ones; the last group is larger than a shard.
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "case when id < 200 then repeat('a', 90) when id < 300 then repeat('b', 99) "
        "when id < 350 then 'c' when id >= 3000 then repeat('d', 95) else concat(id, repeat('z', int(id % 97))) end as text",
        "id % 7 as a")
    rows = assign_shards(docs, ["a"], 4).collect()
    homes = {}
    for r in rows:
        homes.setdefault("abc"[(r.doc_id >= 200) + (r.doc_id >= 300)] if r.doc_id < 350 else "d" if r.doc_id >= 3000 else "", set()).add(r.shard)
    assert [len(homes[g]) for g in "ab"] == [1, 1] and len(homes["d"]) > 1
    sizes = [sum(r["size"] for r in rows if r.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 4
    assert sorted((r.shard, r.slot) for r in rows) == [(k, i) for k in range(4) for i in range(sum(r.shard == k for r in rows))]


def test_target_bytes_set_the_number_of_shards(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "concat(id, repeat('z', 88)) as text", "id as a")
    rows = assign_shards(docs, ["a"], target_bytes=20_000).collect()
    total = sum(r["size"] for r in rows)
    assert {r.shard for r in rows} == set(range(-(-total // 20_000)))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (remove_repeated_passages(docs), similar_groups(docs), find_benchmark_passages(docs, items),
                  assign_shards(docs.selectExpr("*", "1 as a"), ["a"], 3)):
        assert found.count() == 0
