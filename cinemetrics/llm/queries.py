"""The corpus operators applied to the stored tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm import (byte_pairs, conversation_repair, exact_dedup, jaccard_join, languages, licenses, mixing, neighbours,
                             packing, prefix_trie, quality)
from cinemetrics.llm import personal_data as personal
from cinemetrics.llm.chats import by_conversation
from cinemetrics.plans.common import write_table
from cinemetrics.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(parts: int) -> Column:
    """The fold of a document, from 0: a checksum of its id, so that it never changes."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned without the held-out fifth."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    score = quality.quality_scorer(quality.train_quality(docs, labels.filter(fold(5) != 0)))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return licenses.license_summary(read(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned without the held-out quarter."""
    docs = read(spark, tables_dir, "documents")
    model = languages.LanguageModel(languages.count_features(docs.filter(fold(4) != 2)))
    found = languages.label_languages(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read(spark, tables_dir, "documents"), ranks)


def corpus_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each document in a flatter mix of sources, languages and topics."""
    return mixing.mix_to_targets(read(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(read(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses and numbers of persons in all documents."""
    docs = read(spark, tables_dir, "documents")
    return personal.find_personal_data(docs, personal.train_field(docs))


def encoded_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts and digests of all documents' token ids, and of the texts that they decode to.

    Digests are made where the texts are encoded, so that no token ids leave the Python workers.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs.read_byte_pairs(file)
        for batch in batches:
            rows = []
            for ids in map(np.ndarray.tolist, byte_pairs.encode_all(pairs, batch["text"].tolist())):
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(pairs.decode(ids).encode()).hexdigest()))
            made = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            made.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield made

    return read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids of all conversations that end at a node, ascending.

    Ids are first joined in stretches; a node's digest then reads these texts one after another.
    """
    stretches = ends.groupBy("node", F.shiftright("conv_id", 16).alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for batch in batches:
            done = []
            for next_node, ids in zip(batch["node"], batch["ids"]):
                if next_node == node:
                    sha.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, sha.hexdigest()))
                    node, sha = next_node, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, sha.hexdigest())], columns=["node", "ends_sha256"])

    return stretches.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids").mapInPandas(
        digest, "node string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The beginnings that conversations share, with a digest of the ids of those that end at each."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    return nodes.join(digests_of_ids(ends), "node", "left").drop("node").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"])


REPAIRED = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                      ("repaired_sha256", pa.string())])


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults of each conversation, the letters and cost of the edits that mend it, and a digest of the result.

    ``conversations`` lists the ids to report on, also those without turns.
    """
    faults = write_table(turns.sparkSession, conversation_repair.find_faults(turns), "turn_faults")
    none = F.lit(0).cast("long")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), none).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"))

    def digest(conv_id: object, edits: Iterator[dict]) -> Iterator[tuple]:
        cost, letters, sha, joint = 0, [], hashlib.sha256(), ""
        for edit in edits:
            cost += edit["cost"]
            letters.append(edit["edit"])
            if edit["edit"] != "D":
                sha.update(f"{joint}{edit['role']}:{edit['text']}".encode())
                joint = "\n"
        yield conv_id, cost, "".join(letters), sha.hexdigest()

    mended = by_conversation(conversation_repair.repair(faults), ["position", "step"], digest, REPAIRED)
    ids = conversations.select("conv_id").distinct()
    return ids.join(counts, "conv_id", "left").join(mended, "conv_id", "left").fillna(
        0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna("", ["audit"]).fillna(
        hashlib.sha256().hexdigest(), ["repaired_sha256"])
