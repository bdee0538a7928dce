"""Packing tokenised documents into sequences of a fixed length.

A document is cut into full sequences and one shorter rest. The rests are the
orders of a cutting-stock problem: which lengths to cut from sequences so that
few sequences are needed. Only the histogram of lengths, of at most a few
hundred classes, reaches the driver:

1. a linear program picks how often to use each pattern of lengths,
2. a knapsack over the program's prices finds better patterns until none is left,
3. the counts are rounded down and what remains is filled greedily,
4. Spark ranks the rests of each class and deals them to the patterns' places.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.byte_pairs import BytePairs
from cinemetrics.plans.common import write_table

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


# The text that the vocabulary reads as one token of its own, numbered after all others.
END_OF_TEXT = "<|endoftext|>"

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_BLANKS = re.compile(r"\s{10000}")


class TokenBytes:
    """Token ids of texts as little-endian 32-bit integers.

    Words are encoded once and remembered. The split pattern never joins a
    blank and the word after it to the text before, so the ids of the words
    with their blanks, strung together, are the ids of the text. Where several
    white-space characters meet, or the end-of-text token stands in it, the text
    is encoded as a whole. ``tiktoken`` cannot split very long white space; such
    texts go through :class:`BytePairs`.
    """

    def __init__(self, ranks_file: str, remembered: int = 800_000):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.pairs = BytePairs(ranks, ranks, {END_OF_TEXT: len(ranks)})
        self.remembered = remembered
        self.after_blank: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if LONG_BLANKS.search(text):
            return self.pairs.encode([text])[0].tobytes()
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __call__(self, text: str) -> bytes:
        if END_OF_TEXT in text or re.search(r"\s\s", text):
            return self.encode(text)
        first, *words = text.split(" ")
        known = self.after_blank
        if len(known) > self.remembered:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.encode(" " + word)
        return self.encode(first) + b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def token_bytes(ranks_file: str) -> TokenBytes:
    """One encoder for each Python worker, so that it remembers words across tasks."""
    return TokenBytes(ranks_file)


def token_pieces(docs: DataFrame, ranks_file: str, length: int) -> DataFrame:
    """The documents' tokens and a closing 0, cut after every ``length`` ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_bytes(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + b"\0\0\0\0"
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within the capacity, by dynamic programming."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fitting = np.searchsorted(sizes, room, side="right")
        if fitting:
            worth = value[room - sizes[:fitting]] + prices[:fitting]
            best = int(worth.argmax())
            if worth[best] > value[room]:
                value[room], taken[room] = worth[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return value[capacity], pattern


def cutting_plan(sizes: np.ndarray, orders: np.ndarray, capacity: int,
                 max_columns: int = 3000) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` pairs that fill all orders with few sequences.

    ``sizes`` ascend and fit the capacity. The linear program is solved by the
    simplex method with generated columns; stopping it at ``max_columns`` costs
    some padding but no order.
    """
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / patterns.diagonal())
    for _ in range(max_columns):
        value, column = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value < 1.002:  # no plan is better by more than this
            break
        times, change = inverse @ orders, inverse @ column
        ratios = np.divide(times, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        leaving = int(ratios.argmin())
        patterns[:, leaving] = column
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    times = np.floor(np.linalg.solve(patterns, orders) + 1e-6).clip(0)
    plan, left = [], orders.astype(float).copy()
    for n, pattern in zip(times, patterns.T):
        n = min([n, *(left[pattern > 0] // pattern[pattern > 0])])
        if n > 0:
            plan.append((int(n), pattern.astype(int)))
            left -= n * pattern
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), dtype=int)
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        n = int(min(left[pattern > 0] // pattern[pattern > 0]))
        plan.append((n, pattern))
        left -= n * pattern
    return plan


def places(plan: list[tuple[int, np.ndarray]], classes: np.ndarray) -> pd.DataFrame:
    """``size_class, first_rank, first_sequence, times``: where the ranks of a class go.

    From ``first_rank`` on, ranks run through the ``times`` sequences of a
    pattern, once for each copy of the class that the pattern holds.
    """
    rows, used, sequence = [], np.zeros(len(classes), dtype=int), 0
    for times, pattern in plan:
        for i in np.flatnonzero(pattern):
            rows.append((classes[i], used[i], sequence, times))
            used[i] += times * pattern[i]
        sequence += times
    return pd.DataFrame(rows, columns=["size_class", "first_rank", "first_sequence", "times"]).sort_values(
        ["size_class", "first_rank"])


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 1024, classes: int = 128,
                   rows_per_group: int = 100_000) -> DataFrame:
    """Every document's tokens, dealt to sequences of ``length`` tokens.

    ``ranks_file`` holds a byte-level vocabulary, a token in base64 and its id
    on each line. Reads ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. A null or empty text is its closing token. Repeated rows are
    packed once each. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    unit = max(1, length // classes)
    pieces = write_table(spark, token_pieces(docs, ranks_file, length), "packing_pieces")
    pieces = pieces.withColumn("size_class", F.ceil(F.col("length") / unit).cast("int"))

    # Ranks are counted in groups of a bounded size, however common a length is.
    groups = pieces.count() // rows_per_group + 1
    pieces = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    counts = pieces.groupBy("size_class", "rank_group").agg(F.count("*").alias("n"))
    before = counts.select("size_class", "rank_group", F.expr(
        "sum(n) OVER (PARTITION BY size_class ORDER BY rank_group) - n").alias("ranks_before"))
    ranked = pieces.withColumn("place", F.expr(
        "row_number() OVER (PARTITION BY size_class, rank_group ORDER BY doc_id, start, ids_crc32)")).join(
        before, ["size_class", "rank_group"]).withColumn("rank", F.expr("ranks_before + place - 1"))

    histogram = counts.groupBy("size_class").agg(F.sum("n").alias("n")).orderBy("size_class").toPandas()
    sizes = histogram["size_class"].to_numpy(dtype=int)
    plan = cutting_plan(sizes, histogram["n"].to_numpy(dtype=float), length // unit)
    table = places(plan, sizes)
    starts = table["size_class"].to_numpy(dtype=np.int64) << 40 | table["first_rank"].to_numpy(dtype=np.int64)
    first_rank, first_sequence, times = (table[c].to_numpy(dtype=np.int64) for c in
                                         ("first_rank", "first_sequence", "times"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(starts, batch["size_class"].to_numpy(np.int64) << 40 | batch["rank"], "right") - 1
            batch["sequence_id"] = first_sequence[at] + (batch["rank"] - first_rank[at]) % times[at]
            yield batch.drop(columns=["size_class", "rank"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    dealt = ranked.select(*columns, "size_class", "rank").mapInPandas(deal, f"{PIECES}, sequence_id long")
    return dealt.withColumn("offset", F.expr(
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, doc_id, start, ids_crc32"
        " ROWS UNBOUNDED PRECEDING) - length"))
