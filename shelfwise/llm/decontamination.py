"""Training documents that contain passages of benchmark items, found by winnowing.

Of the hashes of all ``gram`` consecutive words, the least in each run of
``window - gram + 1`` is a text's fingerprint. Two texts that share ``window``
words share the run, hence its least hash, so joining fingerprints finds every
shared window. Hits are then extended to whole windows and compared word by
word. All steps are built-in functions and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir

#: What stands between words: all of ASCII but digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z read as a-z; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(plain, _BETWEEN), "")


def _starts(words_: Column, size: int) -> Column:
    """1-based positions at which ``size`` words begin."""
    n = F.size(words_)
    return F.when(n >= size, F.sequence(F.lit(1), n - (size - 1))).otherwise(F.array().cast("array<int>"))


def _grams(words_: Column, size: int) -> Column:
    return F.transform(_starts(words_, size), lambda i: F.xxhash64(*[F.get(words_, i + k) for k in range(-1, size - 1)]))


def _least_grams(grams: Column, run: int) -> Column:
    return F.array_distinct(F.transform(
        _starts(grams, run), lambda i: F.least(*[F.get(grams, i + k) for k in range(-1, run - 1)])))


def _benchmark_prints(items: DataFrame, window: int, gram: int) -> DataFrame:
    """(print, size, item_id, item_words, item_lead): fingerprints with the words around them."""
    lead = window - gram
    items = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    long_ = (items.where(F.size("w") >= window).withColumn("g", _grams(F.col("w"), gram))
             .withColumn("least", _least_grams(F.col("g"), lead + 1))
             .select("item_id", "w", "least", F.posexplode("g").alias("at", "print"))
             .where(F.array_contains("least", F.col("print")))
             .select("print", F.lit(window).alias("size"), "item_id",
                     F.slice("w", F.greatest(F.col("at") - lead, F.lit(0)) + 1, window + lead).alias("item_words"),
                     F.least("at", F.lit(lead)).alias("item_lead")))
    short = items.where(F.size("w") < window)
    for size in range(1, window):
        own = short.where(F.size("w") == size)
        long_ = long_.unionAll(own.select(
            F.explode(_grams(F.col("w"), size)).alias("print"), F.lit(size), "item_id", F.col("w"), F.lit(0)))
    return long_


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``item_ids``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns of ``docs`` stay, those named as the added ones are
    replaced. A window is ``window`` consecutive words of an item, or the whole
    item if it has fewer. ``hits`` holds the 0-based positions of all document
    words inside an occurrence of a window, ``item_ids`` the items with an
    occurring window as sorted strings; both are empty for clean documents.
    Null texts have no words; items without words or id match nothing.

    The fingerprints of all documents are written under the shared folder.
    """
    session = docs.sparkSession
    folder = new_run_dir(session, "benchmark_passages")
    docs = docs.drop("n_words", "hits", "item_ids")
    key = F.xxhash64("doc_id", "text")
    prints = _benchmark_prints(items.where("item_id is not null"), window, gram)
    prints.write.parquet(f"{folder}/benchmark")
    prints = session.read.parquet(f"{folder}/benchmark")
    # At most window - 1 numbers: the lengths of items that are one short window.
    short = [r[0] for r in prints.where(F.col("size") < window).select("size").distinct().collect()]

    w = F.col("w")
    tokens = docs.select(key.alias("key"), words(F.col("text")).alias("w"))
    own = _least_grams(F.col("g"), window - gram + 1)
    (tokens.withColumn("g", _grams(w, gram))
     .select("key", F.size("w").alias("n_words"),
             (F.concat(own, *[_grams(w, size) for size in sorted(short)]) if short else own).alias("prints"))
     .write.parquet(f"{folder}/documents"))
    seen = session.read.parquet(f"{folder}/documents")
    matched = (seen.select("key", F.explode("prints").alias("print"))
               .join(prints.select("print").distinct(), "print")
               .groupBy("key").agg(F.collect_set("print").alias("prints")))

    lead = window - gram
    near = (docs.select(key.alias("key"), "text").join(matched, "key")
            .dropDuplicates(["key"]).select("key", "prints", words(F.col("text")).alias("w")))
    spots = None
    for size in sorted({gram, *short}):
        at = (near.select("key", "w", "prints", F.posexplode(_grams(w, size)).alias("at", "print"))
              .where(F.array_contains("prints", F.col("print")))
              .select("key", "at", "print", F.lit(size).alias("gram"),
                      F.slice("w", F.greatest(F.col("at") - lead, F.lit(0)) + 1, window + lead).alias("doc_words"),
                      F.least("at", F.lit(lead)).alias("doc_lead")))
        spots = at if spots is None else spots.unionAll(at)
    size = F.col("size")
    windows = F.filter(F.sequence(F.lit(0), F.least("doc_lead", "item_lead")), lambda back: (
        F.size(F.slice("doc_words", F.col("doc_lead") - back + 1, size)) == size) & (
        F.slice("doc_words", F.col("doc_lead") - back + 1, size)
        == F.slice("item_words", F.col("item_lead") - back + 1, size)))
    found = (spots.join(prints, "print")
             .select("key", "item_id", F.explode(windows).alias("back"), "at", "size")
             .select("key", "item_id", F.sequence(F.col("at") - F.col("back"),
                                                  F.col("at") - F.col("back") + F.col("size") - 1).alias("hit"))
             .groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit")))).alias("hits"),
                                 F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    counts = seen.select("key", "n_words").dropDuplicates(["key"])
    about = counts.join(found, "key", "left").select(
        "key", "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    return docs.join(about, F.xxhash64(docs["doc_id"], docs["text"]) == about["key"]).drop(about["key"])
