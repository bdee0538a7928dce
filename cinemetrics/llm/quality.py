"""A text quality classifier over hashed word n-grams.

A text is a sparse vector of its words, marks and their pairs, hashed into a
fixed number of features. Logistic regression learns the weights with
follow-the-regularised-leader updates: each shard of the sample learns its own,
and the shards' weights are averaged. A score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.words import word_hashes

FEATURE_BITS = 18
# Stands for any pair of words that the text has had before.
REPEATED = np.uint64(0x9E3779B97F4A7C15)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; the squares of the values sum to 1."""
    tokens = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
    words = word_hashes(["", *tokens])
    pairs = words[:-1] * np.uint64(0x2545F4914F6CDD1D) + words[1:]
    distinct = np.unique(pairs)
    repeats = np.full(len(pairs) - len(distinct), REPEATED)
    features, counts = np.unique(np.concatenate([words, distinct, repeats]) >> np.uint64(64 - FEATURE_BITS),
                                 return_counts=True)
    return features.astype(np.int64), np.sqrt(counts / counts.sum())


def learn(texts: list[str], good: np.ndarray, passes: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights from one pass after the other over the rows, in their order."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2))

    rows = [(*text_features(t), y) for t, y in zip(texts, good)]
    for _ in range(passes):
        for at, x, y in rows:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-w @ x)) - y) * x
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(slice(None))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, shard_rows: int = 2500, passes: int = 10,
                  rate: float = 5.0, l1: float = 0.01, l2: float = 0.001) -> np.ndarray:
    """Feature weights learned from ``labels(doc_id, quality)`` of ``docs(doc_id, text)``.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their
    id. Rows without an id or a label are left out. Without any labelled row
    all weights are 0 and every text scores one half.
    """
    sample = (labels.select("doc_id", F.col("quality").cast("double").alias("good")).dropna()
              .orderBy(F.xxhash64("doc_id"), "good").limit(sample_rows))

    shards = max(1, sample.count() // shard_rows)

    def learn_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["position", "text"])
        w = learn(rows["text"].tolist(), rows["good"].to_numpy(), passes, rate, l1, l2)
        return pd.DataFrame({"feature": np.flatnonzero(w), "weight": w[w != 0]})

    # The sample is bounded, so it may go to every task.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    rows = rows.select("text", "good", F.xxhash64("doc_id", F.lit("order")).alias("position"))
    learned = (rows.groupBy(F.pmod("position", F.lit(shards)).alias("shard"))
               .applyInPandas(learn_shard, "feature long, weight double")
               .groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas())
    weights = np.zeros(1 << FEATURE_BITS)
    weights[learned["feature"]] = learned["weight"] / shards
    return weights


def quality_scorer(weights: np.ndarray) -> Callable[[str], Column]:
    """A function of a text column: the probability that the text is good. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([weights[at] @ x for at, x in map(text_features, texts)])
        return pd.Series(1 / (1 + np.exp(-sums)), dtype=float)

    return score


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""
    return docs.filter(quality_scorer(train_quality(docs, labels))("text") >= threshold)
