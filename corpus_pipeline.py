"""From a raw document table to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), the documents the stage before it kept
and the folder with the other tables, and returns a DataFrame. All but the last
return the columns of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import mixing, ngram_join, packing, quality, repeated_spans
from fleetlens.llm.tables import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the compression classifier takes for bad ones."""
    return quality.keep_good(docs, quality.trained(docs, read(spark, folder, "labels")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = ngram_join.near_duplicates(docs)
    return docs.join(groups.filter("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages that earlier documents hold, and documents of which nothing else is left."""
    cut = repeated_spans.remove_repeated_spans(docs)
    left = cut.filter((F.col(cut.columns[-1]) == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of scarce languages until the target shares are met; none is dropped."""
    labelled = mixing.language_labels(docs, read(spark, folder, "labels"))
    return mixing.mixed(docs, labelled, mixing.LANGUAGE_SHARES, least=1.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the documents' tokens into sequences that all hold the same mix of sources."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_per_group),
    ("substring dedup", remove_repeated_passages),
    ("mixing to target weights", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
