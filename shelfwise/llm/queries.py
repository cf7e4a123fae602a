"""Jobs over a folder of text tables, with production parameters.

Each takes (spark, folder holding the tables) and returns one table of results,
in most cases digests of what the operator makes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.block_names import equal_texts
from shelfwise.llm.cap_filters import near_duplicate_vectors
from shelfwise.llm.collocations import collocations
from shelfwise.llm.decontamination import find_benchmark_passages
from shelfwise.llm.infilling import infill_texts, restored_text
from shelfwise.llm.jaccard_join import similar_groups
from shelfwise.llm.kd_shards import assign_shards
from shelfwise.llm.main_text import extract_main_text
from shelfwise.llm.perspectives import rotate_perspectives
from shelfwise.llm.piece_transducer import decode_pieces, encode_pieces
from shelfwise.llm.substring_dedup import remove_repeated_passages
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.llm.toxicity import Chain, fit_toxicity, labelled_sample, score_toxicity
from shelfwise.session import new_run_dir
from shelfwise.sources.tables import table_path

#: A document of this score or more is called toxic.
TOXIC_SCORE = 0.7
SHARDS = 24


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, and each vector's links."""
    found = near_duplicate_vectors(read_table(spark, root, "embeddings"), cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of each web page."""
    found = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), size=5, percent=75)


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier one has, as digests."""
    found = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"), size=13)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(kept, "UTF-8"), 256).alias("kept_sha256"))


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation rendered with each of its speakers as the assistant."""
    return rotate_perspectives(read_table(spark, root, "conversations"))


def token_file_digests(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Documents as token ids in binary files, read back."""
    folder = f"{new_run_dir(spark, 'token_files')}/ids"
    definition = tokenizer_file("word_bpe_49k.json", tokenizer_folder).decode()
    parts = write_token_files(read_table(spark, root, "documents"), folder, definition, end_id=2)
    return read_token_files(spark, folder, parts).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents' words inside passages of ten words or more from benchmark items."""
    found = find_benchmark_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                                    read_table(spark, root, "benchmark"), window=10)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("item_ids", ","), "UTF-8"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents in shards of near-equal bytes, near ones in length, script and word length together."""
    size, length = F.octet_length("text"), F.length("text")
    words = length - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.log2(size + 1).alias("log_size"),
        F.try_divide(size, length).alias("char_bytes"), F.log2(length / words + 1).alias("word_length"))
    return assign_shards(docs, ["log_size", "char_bytes", "word_length"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def piece_ids(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them restores its text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_folder)
    docs = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), model)
    return decode_pieces(docs, model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """A toxicity model of the labels that aren't held out."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(labelled_sample(docs, known))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, with the offending passages."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_chain(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "passages")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of them stays."""
    return equal_texts(read_table(spark, root, "documents"))


def frequent_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 closest-knit phrases of each language."""
    return collocations(read_table(spark, root, "documents"), least=30, top=2000)


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Documents cut at two line ends for learning to fill in the middle, as digests."""
    made = infill_texts(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest(F.col("text")).alias("output_sha256"),
                       digest(restored_text(F.col("text"), F.col("form"))).alias("restored_sha256"))
