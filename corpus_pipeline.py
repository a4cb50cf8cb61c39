"""From raw documents to packed training windows, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns
of `documents`, including any others that the table may have.

Defined results for odd input: an empty table stays empty; null and empty texts fail the
quality rules; rows that repeat id and text are reduced to one among the near duplicates.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm import jaccard_join, line_dedup, packing, pii, repetition
from seriesmart.llm.tables import read_table, stored


def _with_lengths(docs: DataFrame) -> DataFrame:
    """n_chars brought up to date after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return repetition.keep_good_texts(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages seen earlier; those of which nothing is left go."""
    removed = f"removed_{uuid4().hex}"  # can't be a column of `docs`
    kept = line_dedup.drop_repeated_lines(docs, removed=removed)
    return _with_lengths(kept.where(f"{removed} = 0 or length(trim(text)) > 0").drop(removed))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def masked_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_lengths(pii.mask_pii(docs))


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in windows of up to 4096 tokens. Its workers share the executors'
    memory with what earlier stages left there, so they remember less."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2, most_chunks=250_000)


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", fresh_lines),
    ("near duplicates", distinct_texts),
    ("personal data", masked_texts),
    ("packing", packed_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
