"""Whole jobs over a data folder: each applies one operator to its table and reports digests of the result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.llm import bpe, chat, exact_dup, near_dup, packing, quality, repeats, sharding, topk, urls, whitening
from wattrail.sources.tables import read_table

URL_RULES = (
    urls.UrlRule("block", "net"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)
SHARDS = 24


def vocabulary_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and digests what was recovered and what a model is trained on."""
    def start():
        return [0, hashlib.sha256(), 0, hashlib.sha256(), 0]

    def step(state, turn, formatted):
        state[0] += 1
        state[1].update(f"{turn.role}\n{turn.text}\n".encode())
        loss = chat.loss_text(turn)
        state[2] += len(loss)
        state[3].update(loss.encode())
        state[4] += len(formatted)
        return state

    def finish(conv_id, state):
        return {"conv_id": conv_id, "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2],
                "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}

    return chat.fold_turns(chat.format_turns(conversations), start, step, finish,
                           "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Removes every 400-byte string that occurs more than once among all documents; digests of what is left."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(documents).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one of its class to keep."""
    classes = near_dup.near_duplicates(read_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document by byte-level BPE and decodes it again; digests of the ids and of the bytes."""
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return encoded.select("doc_id", "n_tokens", bpe.decimal_digest(F.col("ids")).alias("ids_sha256"),
                          F.sha2(bpe.decoded(F.col("ids"), os.path.basename(path)), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences; one row per piece with a checksum of its ids."""
    packed = packing.pack(read_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures every document and says which fail the two base rules and which pass all rules."""
    measured = quality.measure_texts(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), lang="lang")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & quality.passes()).alias("kept"), "mean_word_chars", "symbol_ratio", "same_word_ratio", "stop_word_ratio", "dup_line_ratio")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    judged = urls.filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth embedding, against all others."""
    vectors = topk.quantise(read_table(spark, folder, "embeddings"))
    return topk.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document on one of 24 shards, and shows where one more shard would take it."""
    tree = sharding.even_tree(SHARDS)
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(documents, "doc_id", tree)
    return sharding.assign_shards(sharding.number_slots(placed, "shard", "doc_id"), "doc_id", sharding.grown_tree(tree), "grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them is kept."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(exact_dup.normalised(F.col("text")), 256).alias("text_sha256"))
    return exact_dup.exact_duplicates(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, in steps of 1/64 from an origin that keeps them positive."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(x, lambda c: F.floor(c * 64.0) + 1_000_000)
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("v"))
    return whitening.whiten(vectors)
