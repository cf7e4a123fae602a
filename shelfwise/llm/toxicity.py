"""Toxic passages by a linear-chain conditional random field.

Labels are known for documents, not for words. Words and beginnings of words
that are far commoner in toxic than in clean training documents, in many texts
that aren't copies of each other, label the words of the toxic ones; a chain
with the states clean and toxic is fitted to those. In any text, forward-backward then gives each
word's probability of being toxic. Their sum over the words that stand out, the
expected number of toxic words, gives the document's score; words above one
half are its offending passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.jaccard_join import shingle_sets
from shelfwise.llm.text_windows import U64, Words, hash_spans, mix, pieces, text_buffers, words_of
from shelfwise.session import shared_root

#: Weights of words and of their beginnings, by their hash.
FEATURES = 1 << 18
#: Bytes of a word's beginnings; they catch inflected forms that training never saw.
BEGINNINGS = (4, 5, 6)
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A word marks toxic documents when its odds there are e**3 times those in clean ones.
_LOG_ODDS = 3.0
#: Text scored at once; each byte takes about a hundred in between.
_PIECE_BYTES = 2 << 20
#: Words of a lower probability don't count, however many a long text has.
_STANDS_OUT = 0.2


class Chain(NamedTuple):
    """Log weights: of words in the toxic state, of transitions [from, to], of the toxic state at the start;
    then offset and slope from the expected number of toxic words to a document's log odds."""

    words: np.ndarray
    steps: np.ndarray
    start: float
    offset: float = 0.0
    slope: float = 1.0


def split(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """(words, features of each word): lower-cased runs of letters and digits.

    Characters beyond ASCII count as letters. The features are hashes of the
    word and of its beginnings.
    """
    words = words_of(texts, lower=True, between=_BETWEEN)
    data, _ = text_buffers(texts)
    parts = [hash_spans(data, words.starts, np.minimum(words.starts + k, words.ends), True) + U64(k)
             for k in BEGINNINGS]
    return words, np.stack([words.hashes, *parts])


def _products(m: np.ndarray, longest: int) -> np.ndarray:
    """Running products of 2x2 matrices ``m[..., i]``, each scaled to sum to 1, over ``longest`` at least."""
    m = m / m.sum((0, 1))
    reach = 1
    while reach < longest:
        old, new = m[:, :, :-reach], m[:, :, reach:]
        joined = np.stack([np.stack([old[i, 0] * new[0, j] + old[i, 1] * new[1, j] for j in (0, 1)]) for i in (0, 1)])
        m = np.concatenate((m[:, :, :reach], joined / joined.sum((0, 1))), 2)
        reach *= 2
    return m


def marginals(chain: Chain, words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(P(toxic) of each word, P(previous state, state) of each word that has a previous one).

    Products restart at each text, as the matrices at its ends forget what lies beyond.
    """
    n = len(words.hashes)
    if not n:
        return np.empty(0), np.empty((2, 2, 0))
    counts = np.diff(words.first)
    heads, tails = words.first[:-1][counts > 0], words.first[1:][counts > 0] - 1
    emit = np.stack((np.ones(n), np.exp(np.clip(chain.words[(features % U64(FEATURES)).astype(np.int64)].sum(0), -30, 30))))
    steps = np.exp(chain.steps)
    ahead = steps[:, :, None] * emit
    ahead[:, :, heads] = np.array([1, np.exp(chain.start)])[:, None] * emit[:, heads]
    back = np.roll(ahead, -1, 2)
    back[:, :, tails] = 1
    longest = int(counts.max())
    alpha = _products(ahead, longest)[0]
    beta = _products(back[:, :, ::-1].transpose(1, 0, 2), longest).transpose(1, 0, 2)[:, 0, ::-1]
    each = alpha * beta
    inner = np.setdiff1d(np.arange(n), heads, assume_unique=True)
    pairs = alpha[:, None, inner - 1] * ahead[:, :, inner] * beta[None, :, inner]
    return each[1] / each.sum(0), pairs / pairs.sum((0, 1))


def _marking_features(words: Words, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words and beginnings that mark toxic documents."""
    text = np.tile(words.text_of(), len(features))
    once = np.unique(mix(features.ravel() + mix(text.astype(np.uint64))), return_index=True)[1]
    keys, spot = np.unique(features.ravel()[once], return_inverse=True)
    bad = toxic[text[once]]
    in_toxic = np.bincount(spot[bad], minlength=len(keys))
    in_clean = np.bincount(spot[~bad], minlength=len(keys))
    odds = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((in_clean + 0.5) / ((~toxic).sum() + 1))
    return keys[(odds >= _LOG_ODDS) & (in_toxic >= max(2, 0.02 * toxic.sum()))]


def _near_marks(words: Words, marked: np.ndarray, texts: np.ndarray, most: int) -> np.ndarray:
    """Positions of about ``most`` words of ``texts``: short texts whole, of long ones the words next to marking ones.

    Each text has the same share, and what short ones leave of theirs goes to
    the others. The first place of each marking word of a text is always among them.
    """
    if not len(texts):
        return np.empty(0, np.int64)
    counts = np.diff(words.first)[texts]
    ordered = np.sort(counts)
    # Words taken in all if no text gives more than the k-th shortest has.
    taken = np.cumsum(ordered) + ordered * np.arange(len(ordered) - 1, -1, -1)
    whole = int(np.searchsorted(taken, most, "right"))
    share = int(ordered[-1]) if whole == len(ordered) else int(most - ordered[:whole].sum()) // (len(ordered) - whole)
    found = []
    for start, count in zip(words.first[texts].tolist(), counts.tolist()):
        if count <= share:
            found.append(np.arange(start, start + count))
            continue
        marks = np.flatnonzero(marked[start:start + count])
        marks = np.sort(marks[np.unique(words.hashes[start + marks], return_index=True)[1]])
        places = np.arange(count)
        if len(marks):
            after = np.searchsorted(marks, places)
            distance = np.minimum(np.abs(places - marks[np.maximum(after - 1, 0)]),
                                  np.abs(places - marks[np.minimum(after, len(marks) - 1)]))
            places = np.argsort(distance, kind="stable")
        found.append(start + places[:max(share, len(marks))])
    return np.concatenate(found)


def _stretches(words: Words, places: np.ndarray) -> Words:
    """The words at ``places``, in order; each run of neighbours within a text is a text of its own."""
    owner = words.text_of()[places]
    new = np.flatnonzero((np.diff(places) > 1) | (np.diff(owner) > 0)) + 1
    return words._replace(hashes=words.hashes[places], starts=words.starts[places], ends=words.ends[places],
                          first=np.concatenate(([0], new, [len(places)])))


def _fit_words(words: Words, features: np.ndarray, labels: np.ndarray, rounds: int = 40) -> Chain:
    """Maximum likelihood of the word labels, by gradient steps of adapted size, with a weak prior."""
    inner = np.ones(len(labels), bool)
    heads = words.first[:-1][np.diff(words.first) > 0]
    inner[heads] = False
    inner = np.flatnonzero(inner)
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (labels[inner - 1], labels[inner]), 1)
    used, place = np.unique((features % U64(FEATURES)).astype(np.int64), return_inverse=True)
    place = place.reshape(features.shape)
    total = lambda of_word: sum(np.bincount(p, of_word, len(used)) for p in place)
    seen = np.concatenate((total(labels), seen_steps.ravel(), [labels[heads].sum()]))
    value = np.zeros(len(seen))
    value[len(used):] = [0, -3, 0, 0, -3]
    first, second = np.zeros(len(seen)), np.zeros(len(seen))
    for turn in range(1, rounds + 1):
        weights = np.zeros(FEATURES)
        weights[used] = value[:len(used)]
        chain = Chain(weights, value[len(used):-1].reshape(2, 2), value[-1])
        each, pairs = marginals(chain, words, features)
        expected = np.concatenate((total(each), pairs.sum(2).ravel(), [each[heads].sum()]))
        slope = seen - expected - 0.05 * value
        first, second = 0.8 * first + 0.2 * slope, 0.95 * second + 0.05 * slope**2
        value += 0.3 * (first / (1 - 0.8**turn)) / (np.sqrt(second / (1 - 0.95**turn)) + 1e-3)
    return chain


def _fit_score(expected: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton steps with a weak prior."""
    x = np.stack((np.ones(len(expected)), expected), 1)
    b = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(2), x.T @ (toxic - p) - 0.05 * b)
    return float(b[0]), float(max(b[1], 0.0))


def fit_toxicity(labelled: DataFrame, sample: int = 600, chained: int = 60_000) -> Chain:
    """Fit a chain to ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    At most ``sample`` documents of each label, picked by a hash of their id,
    are used, but for those that look like copies of an earlier one; the chain
    itself is fitted to about ``chained`` words of each label, from every one of
    the documents used, next to the words that mark toxic ones.
    Null labels and texts are left out. Without both labels, every text gets
    the same low score.
    """
    known = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", "toxic")
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).toArrow()
              for k in (1, 0)]
    chain = Chain(np.zeros(FEATURES), np.array([[0.0, -20.0], [0.0, -20.0]]), -20.0, -3.0, 1.0)
    if not all(t.num_rows for t in picked):
        return chain
    table = pa.concat_tables(t.filter(pa.array(_without_copies(t.column("text").combine_chunks()))) for t in picked)
    toxic = table.column("toxic").to_numpy() == 1
    texts = table.column("text").combine_chunks()
    words, features = split(texts)
    marks = _marking_features(words, features, toxic)
    marked = np.isin(features, marks).any(0)
    if marked.any():
        labels = marked & toxic[words.text_of()]
        near = np.concatenate([_near_marks(words, marked, own, chained)
                               for own in (np.flatnonzero(toxic), np.flatnonzero(~toxic))])
        near.sort()
        chain = _fit_words(_stretches(words, near), features[:, near], labels[near].astype(np.int64))
    expected = np.concatenate([_expected(chain, *split(p.column("text"))) for p in pieces(table, "text")])
    offset, slope = _fit_score(expected, toxic.astype(float))
    return chain._replace(offset=offset, slope=slope)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = 600) -> DataFrame:
    """(doc_id, text, toxic) of the documents that ``fit_toxicity`` would pick, without moving the others' texts.

    ``labels`` has one row (``doc_id``, ``toxic``) for each labelled document.
    """
    shared_root(docs.sparkSession)
    known = docs.where("text is not null").select("doc_id").join(labels.where("toxic in (0, 1)"), "doc_id")
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = picked[0].unionAll(picked[1]).select("doc_id", "toxic").distinct()  # twice ``sample`` rows at most
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()


def _without_copies(texts: pa.Array) -> np.ndarray:
    """False for texts that share the least or the greatest shingle with an earlier one."""
    hashes, first = shingle_sets(texts, 5)
    keep = np.diff(first) > 0
    for end in (first[:-1], first[1:] - 1):
        own = hashes[np.minimum(end, max(len(hashes) - 1, 0))] if len(hashes) else np.zeros(len(end), np.uint64)
        once = np.zeros(len(keep), bool)
        once[np.unique(own, return_index=True)[1]] = True
        keep &= once
    return keep


def _expected(chain: Chain, words: Words, features: np.ndarray) -> np.ndarray:
    return _sum_by_text(marginals(chain, words, features)[0], words)


def _sum_by_text(each: np.ndarray, words: Words) -> np.ndarray:
    """Expected number of toxic words of each text, of those that stand out."""
    sums = np.concatenate(([0.0], np.cumsum(np.where(each >= _STANDS_OUT, each, 0))))
    return sums[words.first[1:]] - sums[words.first[:-1]]


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``passages``.

    Only ``text`` is read, as a whole; null is scored as an empty text.
    ``passages`` are the offending stretches as character positions, stop
    excluded. Other columns stay; those named as the added ones are replaced.
    Texts of any length are scored whole; repeated rows stay and get equal scores.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL("score double, passages array<struct<start: int, stop: int>>")
    schema = StructType([f for f in docs.schema if f.name not in new.names] + new.fields)
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE_BYTES):
                words, features = split(piece.column("text"))
                each = marginals(own, words, features)[0]
                odds = own.offset + own.slope * _sum_by_text(each, words)
                made = {"score": pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))),
                        "passages": _passages(piece.column("text"), words, each > 0.5)}
                yield pa.RecordBatch.from_arrays(
                    [made[f.name].cast(f.type) if f.name in made else piece.column(f.name).cast(f.type)
                     for f in arrow], schema=arrow)

    return docs.mapInArrow(score, schema)


def _passages(texts: pa.Array, words: Words, toxic: np.ndarray) -> pa.Array:
    """Runs of toxic words as character positions within their text."""
    data, offsets = text_buffers(texts)
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    owner = words.text_of()
    hit = np.flatnonzero(toxic)
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)
    last = np.append(new[1:], True)[:len(hit)]
    begin = letters[offsets[owner[hit]]][new]
    spans = pa.StructArray.from_arrays(
        [pa.array((letters[words.starts[hit[new]]] - begin).astype(np.int32)),
         pa.array((letters[words.ends[hit[last]]] - begin).astype(np.int32))], ["start", "stop"])
    cuts = np.searchsorted(owner[hit[new]], np.arange(len(words.first)))
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans)
