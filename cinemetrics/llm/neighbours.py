"""Nearest neighbours by largest inner product, from a forest of hash prefixes.

The vectors are dealt to shards of a bounded size. In each shard, every tree
turns a vector into a string of symbols: the axis, with its sign, that a random
rotation brings it closest to, for one rotation after the other. The strings lie
sorted. A query finds the vectors that share its longest prefix in each tree; all
trees then go up together, a symbol at a time, and what they hold is compared
exactly. They stop when a vector nearer than those found would most likely have
been met already, or when they hold enough candidates. So a query with close
neighbours is compared with few vectors, and one without with many. The best of
all shards are merged.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


COSINES = np.linspace(0, 1, 41)


@lru_cache
def same_symbol(axes: int, samples: int = 4000) -> np.ndarray:
    """For each of ``COSINES``, how often two vectors at that angle get the same symbol, by simulation."""
    random = np.random.default_rng(7)
    one, other = random.normal(size=(2, samples, axes))
    rows, axis = np.arange(samples), np.abs(one).argmax(axis=1)
    shares = []
    for cosine in COSINES:
        turned = cosine * one + np.sqrt(1 - cosine ** 2) * other
        same = (np.abs(turned).argmax(axis=1) == axis) & (turned[rows, axis] * one[rows, axis] > 0)
        shares.append(same.mean())
    return np.maximum.accumulate(shares)


class PrefixForest:
    """Sorted strings of symbols for the vectors of a shard."""

    def __init__(self, vectors: np.ndarray, trees: int, symbols: int):
        self.vectors = vectors
        self.longest = np.sqrt((vectors ** 2).sum(axis=1).max())
        # A further axis gives all vectors one length, so that near means a large product.
        rest = np.sqrt((self.longest ** 2 - (vectors ** 2).sum(axis=1)).clip(0))
        axes = vectors.shape[1] + 1
        random = np.random.default_rng(20_011)
        self.rotations = [[np.linalg.qr(random.normal(size=(axes, axes)))[0].astype(np.float32)
                           for _ in range(symbols)] for _ in range(trees)]
        self.base = 2 * axes
        strings = self.strings(np.column_stack([vectors, rest]))
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order)]

    def strings(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each tree the rows' symbols, read as the digits of one number."""
        found, rows = [], (rows / self.longest).astype(np.float32)
        for rotations in self.rotations:
            string = np.zeros(len(rows), np.int64)
            for rotation in rotations:
                turned = rows @ rotation
                axis = np.abs(turned).argmax(axis=1)
                string = string * self.base + 2 * axis + (turned[np.arange(len(rows)), axis] > 0)
            found.append(string)
        return found

    def holds_nearest(self, query: np.ndarray, found: np.ndarray, k: int, shared: int, sure: float) -> bool:
        """Whether a vector nearer than the k-th found shares so many symbols in some tree with chance ``sure``."""
        if len(found) <= k:
            return False
        # One more than k, as the query itself may be among them.
        last = np.partition(self.vectors[found] @ query, -k - 1)[-k - 1]
        cosine = last / self.longest / np.sqrt((query ** 2).sum())
        same = np.interp(cosine, COSINES, same_symbol(len(query) + 1))
        return 1 - (1 - same ** shared) ** len(self.rotations) >= sure

    def candidates(self, queries: np.ndarray, k: int, wanted: int, sure: float):
        """For each query the numbers of vectors that hold its ``k`` nearest with chance ``sure``,
        of at least ``wanted`` vectors, or of all there are."""
        lengths = np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
        strings = np.array(self.strings(np.column_stack([queries / lengths * self.longest, np.zeros(len(queries))])))
        waiting = np.arange(len(queries))
        for level in range(len(self.rotations[0])):
            width = self.base ** level
            low = strings[:, waiting] // width * width
            spans = [(np.searchsorted(s, a), np.searchsorted(s, a + width)) for s, a in zip(self.sorted, low)]
            short = []
            for i, query in enumerate(waiting):
                found = np.unique(np.concatenate([o[a[i]:b[i]] for o, (a, b) in zip(self.order, spans)]))
                shared = len(self.rotations[0]) - level
                if len(found) >= wanted or self.holds_nearest(queries[query], found, k, shared, sure):
                    yield query, found
                else:
                    short.append(query)
            waiting = np.array(short, dtype=int)
        for query in waiting:
            yield query, slice(None)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 48, symbols: int = 6,
            wanted: int = 4000, sure: float = 0.98, shard_rows: int = 20_000, block_rows: int = 50_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A
    query is not its own neighbour. Equal scores go to the smaller id. Vectors
    that are null, empty or zero, or hold null or non-finite numbers, take no
    part, and vectors meet only those of their own length. Rows that repeat an id
    are vectors of their own. In each shard a query is compared with more and
    more vectors until they hold its nearest with chance ``sure`` or number
    ``wanted``.
    """
    usable = ("vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND "
              "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    rows, asked = (t.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                   .filter(usable).withColumn("axes", F.size("embedding")) for t in (vectors, queries))
    shards = rows.count() // shard_rows + 1
    blocks = asked.count() // block_rows + 1
    rows = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(points: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(questions):
            ids, asked_ids = points["vec_id"].to_numpy(), questions["vec_id"].to_numpy()
            table, asked_vectors = np.stack(points["embedding"]), np.stack(questions["embedding"])
            for i, near in PrefixForest(table, trees, symbols).candidates(asked_vectors, k, wanted, sure):
                near = np.arange(len(ids))[near]
                near = near[ids[near] != asked_ids[i]]
                products = table[near] @ asked_vectors[i]
                if len(near) > k:
                    # Keeps all that may tie with the last place; products are summed alike below.
                    near = near[products >= np.partition(products, -k)[-k] - 1e-9 * (1 + abs(products).max())]
                scores = (table[near] * asked_vectors[i]).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": asked_ids[i], "vec_id": ids[near[best]],
                                           "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["shard", "block", "axes"]
    best = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    place = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return best.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
