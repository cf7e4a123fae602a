import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.llm.cap_filters import Plan, compare_within_filters, near_duplicate_vectors
from shelfwise.llm.main_text import extract_main_text, main_text
from shelfwise.llm.perspectives import rotate_perspectives
from shelfwise.llm.piece_transducer import PieceTransducer, decode_pieces, encode_pieces
from shelfwise.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.helpers import DOCS, docs_table, groups, rows_of


def test_near_duplicate_vectors_match_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 16))
    vectors = [c + random.normal(scale=0.12, size=16) for c in centres for _ in range(12)] + [centres[0]] * 5
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, []), (502, [0.0] * 16), (503, [1.0, None]), (504, [float("nan")] * 16),
           (505, [1.0, 2.0]), (506, [2.0, 4.0]), (507, [1e-30] * 16), (508, [1e30] * 16)]
    unit = np.array([v for _, v in rows] + [[1.0] * 16] * 2)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    ids = [i for i, _ in rows] + [507, 508]
    component = groups(np.argwhere(linked).tolist(), ids)
    expected = list(zip(ids, linked.sum(1).tolist(), component)) + [(i, 0, i) for i in range(500, 505)] + [
        (505, 1, 505), (506, 1, 505)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = near_duplicate_vectors(table)
    assert rows_of(got, "vec_id", "n_links", "component_id") == sorted(expected, key=repr)


def test_vectors_of_another_length_in_a_filter_take_no_links_away():
    block = {"i": -1, "j": -1}
    table = pa.table({"block": [block] * 3, "filter": [2] * 3, "part": [0] * 3, "node": [1, 2, 3], "copies": [1] * 3,
                      "vector": [[1.0, 2.0], [1.0] * 4098, [2.0, 4.0]]})
    found = compare_within_filters(0.9, {2: Plan(-2.0, 1, 1), 4098: Plan(-2.0, 1, 1)})(table).to_pylist()
    assert {r["a"]: r["links"] for r in found} == {1: 1, 3: 1}


def test_main_text_leaves_out_what_stands_beside_the_article(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <div class="top-menu"><a href="/">Home</a> <a href="/b">More</a></div><div id=cookieNotice>Cookies!</div>
      <div><h1>Rain &amp; wind</h1><p>First <b>bold</b>ly said.<br>Then 3 < 4.<p>A short end.</div>
      <aside>Side</aside><section id="comments"><p>Nice post, thanks a lot for writing it!</p></section>
      <form>Name <input name=q></form><footer>&copy; me</footer></body></html>"""
    text = "Rain & wind First boldly said. Then 3 < 4. A short end."
    assert main_text(page) == text
    assert main_text(page.replace("<div><h1>", "<article><h1>").replace("end.</div>", "end.</article>")) == text
    table = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "", None), (4, "<nav>Menu</nav>", "")],
                                  "page_id long, html string, text string")
    assert rows_of(extract_main_text(table), "page_id", "text") == [(1, text), (2, ""), (3, ""), (4, "")]


# A sentence made up for the test pages.
SAID = "The river rose all night while the town slept on, and nobody heard the bells."


def test_main_text_keeps_wrappers_named_after_their_surroundings():
    for tag in ('div class="content has-sidebar"', 'main class="with-sidebar"', 'div class="sidebar-left"',
                'article class="post tag-cookies"', "form id=search"):
        page = f"<nav>Menu</nav><{tag}><h2>Flood</h2><p>{SAID}</p><div class=ad>Buy</div></{tag.split()[0]}><footer>Me</footer>"
        assert main_text(page) == f"Flood {SAID}", tag
    comments = f"<section id=comments>{f'<p>{SAID}</p>' * 9}</section>"
    assert main_text(f"<div><h1>Flood</h1><p>Short.</p></div>{comments}") == "Flood Short."
    assert main_text(f"<div class=cookie-consent>{SAID}</div>") == ""


def test_main_text_ends_elements_without_end_tags():
    assert main_text(f'<article><p class="ad">Buy<p>{SAID}</article>') == SAID
    assert main_text(f"<article><ul><li class=share>Share<li>{SAID}</ul></article>") == SAID
    assert main_text(f"<article><div><div class=promo>Buy</div><p class=ad>Buy</div>{SAID}</article>") == SAID


def test_main_text_goes_on_after_parts_in_its_midst():
    advert, links = "<div class=ad><p>Buy</p></div>", "<ul>" + "<li><a href=x>More</a>" * 4 + "</ul>"
    for piece in ("<p>{}</p>", "<div>{}</div>", "<section id=s7><h2>{}</h2><p>.</p></section>"):
        pieces = [piece.format(f"{k} {SAID}") for k in range(4)]
        story = main_text(f"<div>{''.join(pieces)}</div>")
        assert story.count(SAID) == 4
        page = f"<body><p class=menu>Menu</p><div id=story>{advert.join(pieces)}</div><footer>Me</footer></body>"
        assert main_text(page) == story, piece
    assert main_text(f"<div><p>{SAID}</p>{links}<p>{SAID}</p></div>") == f"{SAID} More More More More {SAID}"
    # Text of another container stays apart.
    assert main_text(f"<div id=top>Ours</div><nav>Menu</nav><div id=story><p>{SAID}</p><p>.</p></div>") == f"{SAID} ."


def test_main_text_prefers_a_long_story_to_teasers_in_articles():
    story, card = f"<div><p>{SAID}</p><p>{SAID}</p></div>", "<article><a href=x>Storm</a></article>"
    assert main_text(story + card) == main_text(card * 40 + story) == f"{SAID} {SAID}"
    assert main_text(story.replace("</p><p>", f"</p>{card}<p>")) == f"{SAID} {SAID}"
    # All articles of a page of articles, and no text beside them.
    assert main_text(f"<p>Our river news</p>{f'<article>{SAID}</article>' * 3}<p>All rights reserved</p>") == " ".join([SAID] * 3)


def test_main_text_reads_past_lists_of_options_and_closed_drawings():
    assert main_text(f"<article><datalist id=x><option>Ann<option>Bob</datalist><p>{SAID}</article>") == SAID
    assert main_text(f"<article><svg class=i /><p>{SAID}</p><svg><text>x</text></svg><p>End.</article>") == f"{SAID} End."


def test_main_text_searches_articles_too():
    menu = "<ul>" + "<li><a href=x>More</a>" * 5 + "</ul>"
    for page in (f"{menu}<p>{SAID}</p><p>End.</p>", f"<p>{SAID}</p><p>End.</p>{menu}", f"<div>{SAID}</div>{menu}<div>End.</div>"):
        assert main_text(f"<article>{page}</article>") == f"{SAID} End.", page
    # Sources between paragraphs, a linked heading and a linked last paragraph are text.
    page = f"<article><h1><a href=x>Flood</a></h1><p>{SAID}</p>{menu}<p>End.</p><p><a href=y>Report</a></p></article>"
    assert main_text(page) == f"Flood {SAID} {'More ' * 5}End. Report"
    teaser = "<article><h3><a href=y>Storm</a></h3><p>Soon.</p></article>"
    assert main_text(f"<article><p>{SAID}</p></article>{teaser}") == SAID
    assert main_text(f"<article><p>{SAID}</p><div class=responses><p>{SAID}</p></div></article>") == SAID


def test_main_text_keeps_sections_named_after_their_topic():
    for name in ("class=social", "id=related-work"):
        page = f"<article><p>Start.</p><section {name}><h2>Towns</h2><p>{SAID}</p></section><p>End.</p></article>"
        assert main_text(page) == f"Start. Towns {SAID} End."
        links = "<ul>" + "<li><a href=x>Another story</a>" * 4 + "</ul>"
        assert main_text(f"<article><p>{SAID}</p><section {name}><h2>See</h2>{links}</section></article>") == SAID


def test_every_speaker_becomes_the_assistant_once(spark):
    # Dialogue invented for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"),
             (1, 3, "ann", "Bye"), (1, None, None, "?"), (2, 0, "system", "Alone"), (None, 1, "cy", "No id")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {}
    for r in sorted(rotate_perspectives(table, part_turns=2, context_turns=0).collect(), key=lambda r: tuple(r.part)):
        text, learned = rows.get((r.conv_id, r.participant), ("", []))
        rows[r.conv_id, r.participant] = text + r.text, learned + [r.text[s.start:s.stop] for s in r.learn]
    assert set(rows) == {(1, "ann"), (1, "bob"), (None, "cy")}
    assert rows[1, "ann"] == (
        "<|user unknown|>\n?<|end|>\n<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n"
        "<|system|>\nBe kind.<|end|>\n<|user bob|>\n<|end|>\n<|assistant|>\nBye<|end|>\n", ["Hi < |end|><|end|>\n", "Bye<|end|>\n"])
    assert rows[1, "bob"][1] == ["<|end|>\n"]


def test_later_parts_start_with_the_system_turn_and_masked_context(spark):
    # A dialogue of 150 turns and a short one, invented for the test; turn numbers have a gap.
    turns = [("long", k + 500 * (k > 100), "system" if k == 0 else ("ann", "bob")[k % 2], f"says {k}.") for k in range(150)]
    turns += [("short", k, ("system", "ann")[k], f"told {k}.") for k in range(2)]
    table = spark.createDataFrame(turns, "conv_id string, turn long, role string, text string")
    found = rotate_perspectives(table).collect()
    for speaker in ("ann", "bob"):
        parts = sorted((r for r in found if (r.conv_id, r.participant) == ("long", speaker)), key=lambda r: tuple(r.part))
        assert len(parts) > 2 and sum(r.n_turns for r in parts) == 150
        seen = 0
        for r in parts:
            shown = [int(x) for x in re.findall(r"says (\d+)\.", r.text)]
            assert r.text.startswith("<|system|>\nsays 0.<|end|>\n") and r.text.count("<|system|>") == 1
            assert shown == sorted({0, *range(max(seen - 8, 0), seen + r.n_turns)})
            learned = [r.text[s.start:s.stop] for s in r.learn]
            own = [k for k in range(max(seen, 1), seen + r.n_turns) if ("ann", "bob")[k % 2] == speaker]
            assert learned == [f"says {k}.<|end|>\n" for k in own]
            seen += r.n_turns
    assert [(r.n_turns, r.text) for r in found if r.conv_id == "short"] == [
        (2, "<|system|>\ntold 0.<|end|>\n<|assistant|>\ntold 1.<|end|>\n")]


def _model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_first_way_through_the_lattice_is_the_least_path():
    import sentencepiece

    # Made-up words that merge in many ways, with characters that no piece covers.
    rng = np.random.default_rng(5)
    letters = np.array(list("aaabeeinnorstt  lh=-_.0()é中\U0001f9ff\x01\n"))
    words = ["".join(rng.choice(letters, n)) for n in rng.integers(1, 40, 3000)] + ["a" * 99, "=" * 70, " " * 33, "the" * 30]
    model = _model()
    transducer = PieceTransducer(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for word in words:
        ids = transducer.only_path(" " + word)
        assert ids == transducer.shortest_path(" " + word) == library.encode(word), word


def test_pieces_equal_the_library_and_restore_the_text(spark):
    import sentencepiece

    texts = [t for _, t in DOCS] + ["  two  spaces\n\nand\ta tab ", "日本語 🎉 ok", "a" * 60, "http://x.example/?a=1", "\x00"]
    model = _model()
    ids, counts = PieceTransducer(model).encode(pa.array(texts, pa.string()))
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts])
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
    decoded = decode_pieces(encode_pieces(docs_table(spark), model), model)
    assert decoded.where("decoded <> coalesce(text, '')").count() == 0
    assert decoded.count() == len(DOCS)


# Made-up words; "grumf" and "zonk" with any ending are the insults.
PLAIN = [f"{a}{b}{c}" for a in "bdfkl" for b in "aeiou" for c in ("rta", "nso", "mpi", "lve")]


def _insults():
    random = np.random.default_rng(3)
    rows = []
    for i in range(600):
        words = list(random.choice(PLAIN, random.integers(20, 90)))
        if i % 4 == 0:
            for _ in range(3):
                words.insert(random.integers(len(words)), random.choice(["grumf", "zonk"]) + random.choice(["a", "os", "ing"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_of_held_out_documents(spark):
    table = spark.createDataFrame(_insults(), "doc_id long, text string, toxic int")
    chain = fit_toxicity(table.where("doc_id < 400"))
    scored = score_toxicity(table.where("doc_id >= 400"), chain).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    found = next(r for r in scored if r.toxic)
    assert all("grumf" in found.text[s.start:s.stop] or "zonk" in found.text[s.start:s.stop] for s in found.passages)


def test_toxicity_learns_from_every_text_beside_a_very_long_one(spark):
    table = spark.createDataFrame(_insults(), "doc_id long, text string, toxic int")
    # The text that comes first of its label, with one of the insults at its end.
    first = table.where("doc_id < 400 and toxic = 1").orderBy(F.xxhash64("doc_id")).first().doc_id
    long = " ".join(np.random.default_rng(4).choice(PLAIN, 70_000)) + " grumfos"
    table = table.withColumn("text", F.when(F.col("doc_id") == first, long).otherwise(F.col("text")))
    scored = score_toxicity(table.where("doc_id >= 400"), fit_toxicity(table.where("doc_id < 400"))).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    marked = " ".join(r.text[s.start:s.stop] for r in scored for s in r.passages)
    assert "grumf" in marked and "zonk" in marked


def test_toxicity_without_labels_scores_every_text_low(spark):
    docs = docs_table(spark)
    scored = score_toxicity(docs, fit_toxicity(docs.selectExpr("doc_id", "text", "cast(null as int) as toxic"))).collect()
    assert len(scored) == len(DOCS)
    assert {round(r.score, 3) for r in scored} == {0.047}
