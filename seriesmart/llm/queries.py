"""The corpus operators applied to whole tables: each job takes (spark, data_dir).

Results are digests that can be compared across runs and tools: counts, hashes and
positions, one row per document, piece or search result. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm import (
    bpe_transducer, jaccard_join, knn_quality, lexical_search, license_scan, line_dedup, packing, pii, repetition, sharding,
    token_files, top_products,
)
from seriesmart.llm.tables import read_table
from seriesmart.sources.store import new_run_dir

SHARDS = 16


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest and the places of all spans."""
    found = pii.find_pii(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pii_plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k.name) for k in pii.PLAIN_KINDS),
        F.sha2(pii.span_text("pii_plain"), 256).alias("base_sha256"), pii.span_text("pii_spans").alias("spans"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes. Documents are ordered
    by a hash of the text, so that copies lie together."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"))
    return sharding.shard_by_size(rows, "key", "size", "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document or line holds."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return repetition.judge_repetition(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every 50th vector with all others."""
    return top_products.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of at most 4096 tokens, one row for each piece."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files in order of id, and read back from them."""
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), new_run_dir(spark, "tokens"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(files)


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that no model learns from: a third of all ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labels that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scores = knn_quality.score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def transducer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return bpe_transducer.round_trip_digests(
        read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest id among its near duplicates."""
    return jaccard_join.similar_components(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document: their number, places and labels."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    words = F.col("places.word")
    best = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(words).cast("long").alias("first_word"), F.array_max(words).cast("long").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    return lexical_search.search_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
