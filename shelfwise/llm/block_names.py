"""Exact duplicates by naming: one integer name for each distinct text.

Texts are cut into blocks of a fixed number of characters. Distinct blocks are
dealt to numbered buckets by a hash and sorted within; the numbers of bucket and
place are the block's name. Then neighbouring names are paired, and the pairs are
named in the same way, until each text has one name. Two texts of one length have the same
name only if they are equal, whatever the hash: contents that meet in a bucket
get different places.

Buckets with more than one content are rare, so only their names are looked up,
and text is shuffled once, after repeated blocks have collapsed in each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hot_groups import join_groups
from shelfwise.session import new_run_dir

#: Characters in a block.
BLOCK_CHARS = 4096
#: Bits of the bucket's number.
BUCKET_BITS = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _bucket(content: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(content), 64 - bits)


def _name(rows: DataFrame, content: str, bits: int, folder: str) -> DataFrame:
    """``rows`` with the name of ``content`` in its place; working tables go to ``folder``."""
    rows = rows.withColumn("bucket", _bucket(F.col(content), bits))
    # Sets are joined within each task before the shuffle, so a content that many rows share is sent once a task.
    met = (rows.groupBy("bucket").agg(F.sort_array(F.collect_set(content)).alias("contents")).where(F.size("contents") > 1)
           .select(F.col("bucket").alias("in_bucket"), F.posexplode("contents").alias("place", "known")))
    met.write.parquet(f"{folder}/met")
    met = rows.sparkSession.read.schema(met.schema).parquet(f"{folder}/met")
    same = (F.col("bucket") == F.col("in_bucket")) & (F.col(content) == F.col("known"))
    name = F.concat_ws(".", "bucket", F.coalesce("place", F.lit(0))).alias("name")
    kept = [c for c in rows.columns if c not in (content, "bucket")]
    rows.join(met, same, "left").select(*kept, name).write.parquet(f"{folder}/named")
    return rows.sparkSession.read.parquet(f"{folder}/named")


def name_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS, bits: int = BUCKET_BITS) -> DataFrame:
    """(doc_id, n_chars, length, text_sha256, row, name) for each row of ``docs`` (``doc_id``, ``text``).

    White space doesn't count: ``length`` and ``text_sha256`` are those of the
    text without it, ``n_chars`` is the length with it. Rows with equal
    ``length`` and ``name`` have equal texts but for white space, and the other
    way round. ``row`` numbers the rows, with gaps.
    """
    folder = new_run_dir(docs.sparkSession, "block_names")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.length(text).cast("long").alias("n_chars"),
                       F.regexp_replace(text, WHITE_SPACE, "").alias("solid"))
    blocks = F.regexp_extract_all("solid", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    rows = rows.select("row", "doc_id", "n_chars", F.length("solid").cast("long").alias("length"),
                       F.sha2(F.encode("solid", "UTF-8"), 256).alias("text_sha256"),
                       F.posexplode(F.when(F.length("solid") > 0, blocks).otherwise(F.array(F.lit("")))).alias("at", "content"))
    named = _name(rows, "content", bits, f"{folder}/blocks")
    one = F.col("length") <= block_chars
    now = named.where(~one).select("row", "at", "name")
    level = 0
    while longest := now.agg(F.max("at")).first()[0]:
        pairs = (now.groupBy("row", F.shiftright("at", 1).alias("at"))
                 .agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("pair"))
                 .select("row", "at", F.array_join("pair.name", " ").alias("pair")))
        now = _name(pairs, "pair", bits, f"{folder}/pairs-{level}")
        level += 1
        if longest == 1:
            break
    long_texts = named.where(~one).where("at = 0").drop("at", "name").join(now.select("row", "name"), "row")
    return named.where(one).drop("at").unionByName(long_texts)


def equal_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS, bits: int = BUCKET_BITS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``docs`` (``doc_id``, ``text``).

    Texts are equal if they are so without white space; null and blank texts are
    equal to empty ones. Of a group, the row with the longest text as it stands
    is kept, then the one with the least ``doc_id`` (nulls last); ``keep_id`` is
    its id. Of repeated rows one is kept. ``text_sha256`` is the hash of the text
    without white space. Texts of any length are compared whole.
    """
    rows = name_texts(docs, block_chars, bits)
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = rows.groupBy("length", "name").agg(F.count("*").alias("group_size"), best.alias("best"))
    return join_groups(rows, groups, ["length", "name"], "group_size").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256")
