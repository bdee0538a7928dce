"""From stored documents to training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.llm import exact_dedup, jaccard_join, mixing, packing, quality
from cinemetrics.llm.queries import read
from cinemetrics.plans.common import write_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With one document of all that have the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drawn so that sources, languages and topics approach their target shares."""
    return mixing.draw_mixture(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of the documents, packed into sequences of 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", unlike_documents),
    ("mixture", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the stored documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
