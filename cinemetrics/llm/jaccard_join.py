"""Documents that share most of their word n-grams, joined to each other.

A text is the set of its n-grams, and two texts are linked when their sets have
a Jaccard similarity of ``threshold`` or more.

1. Texts with equal sets become one, whatever their number.
2. MinHash values, taken in bands, put like texts into common buckets.
3. In a bucket, the values of two texts are compared a few at a time. A pair is
   dropped as soon as the probability that it reaches the threshold, given the
   matches so far, falls below ``tolerance``. What is left ties texts to families.
4. In a family, the same pruning goes before an exact comparison of the sets.

Large buckets and families are compared block by block in separate tasks. Tasks
return each text with its links counted, never the pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.row_ids import with_row_ids
from cinemetrics.llm.words import word_hashes
from cinemetrics.operators.components import connected_components
from cinemetrics.plans.common import write_table

BANDS, BAND_VALUES = 24, 5
VALUES = BANDS * BAND_VALUES
STEP = 24  # values compared before the next look at the odds
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 1 << 31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32)


def word_ngrams(text: str, n: int) -> np.ndarray:
    """The sorted distinct hashes of the word n-grams; a shorter text is one n-gram."""
    words = word_hashes(re.findall(r"\w+", text.lower()))
    n = min(n, len(words))
    if not n:
        return words
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - n + 1 + i]
    return np.unique(mixed * np.uint64(0xD6E8FEB86659FD93))


def minhash(ngrams: np.ndarray) -> np.ndarray:
    """The smallest value of the n-grams under each of ``VALUES`` hash functions."""
    short = (ngrams >> np.uint64(32)).astype(np.uint32)
    return np.min([(short[i:i + 20_000] * FACTORS + OFFSETS).min(axis=1)
                   for i in range(0, len(short), 20_000)], axis=0)


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """``(values compared, matches needed)``: fewer matches make the threshold too unlikely.

    With every similarity equally likely beforehand, the probability of one of
    at least ``threshold`` after m matches in n is that of at most m successes
    in n + 1 trials that succeed with ``threshold``.
    """
    looks = []
    for n in range(STEP, VALUES + 1, STEP):
        sums = np.cumsum([math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m) for m in range(n + 1)])
        looks.append((n, int(np.searchsorted(sums, tolerance))))
    return looks


def likely(values: np.ndarray, left: np.ndarray, right: np.ndarray, looks: list[tuple[int, int]]) -> np.ndarray:
    """Which of the pairs of rows may still reach the threshold after all looks."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for n, needed in looks:
        matches = matches + (values[left[alive], done:n] == values[right[alive], done:n]).sum(axis=1)
        alive, matches, done = alive[matches >= needed], matches[matches >= needed], n
    return alive


def smallest_linked(left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that the links connect it with."""
    smallest = ids.copy()
    while len(left):
        before = smallest.copy()
        low = np.minimum(smallest[left], smallest[right])
        np.minimum.at(smallest, left, low)
        np.minimum.at(smallest, right, low)
        if (before == smallest).all():
            break
    return smallest


def in_blocks(rows: DataFrame, key: str, size: str, block_rows: int) -> DataFrame:
    """``rows`` under ``key, low, high`` so that any two of one key meet, with at most
    some ``2 * block_rows`` rows together. Rows of one ``block`` meet where low = high."""
    return (rows.withColumn("blocks", F.ceil(F.col(size) / block_rows).cast("int"))
            .withColumn("block", F.expr("int(pmod(xxhash64(doc_id), blocks))"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other").repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "doc_id"))


def group_by_group(handle: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], key: str):
    """A function for ``mapInPandas`` over the rows of :func:`in_blocks`.

    ``handle`` gets whole groups and for each row the number of the row after
    its group.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def ends(rows: pd.DataFrame) -> np.ndarray:
            changes = np.flatnonzero((rows[[key, "low", "high"]].diff() != 0).any(axis=1).to_numpy())
            limits = np.append(changes, len(rows))
            return np.repeat(limits[1:], np.diff(limits))

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            rows = pd.concat([*waiting, batch], ignore_index=True)
            if not len(rows):
                continue
            end = ends(rows)
            last = int(np.searchsorted(end, len(rows)))
            waiting = [rows[last:]]
            if last:
                yield handle(rows[:last], end[:last])
        if waiting and len(waiting[0]):
            rows = waiting[0].reset_index(drop=True)
            yield handle(rows, ends(rows))

    return run


def sketch(docs: DataFrame, ngram: int) -> DataFrame:
    """``doc_id, same, bands, minhash``: what finds equal and like sets of n-grams.
    A text without a word has nulls."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for text in batch["text"]:
                ngrams = word_ngrams(text, ngram)
                if len(ngrams):
                    values = minhash(ngrams)
                    bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed) - (1 << 63)
                             for seed, band in enumerate(values.reshape(BANDS, BAND_VALUES))]
                    made.append((xxhash.xxh3_128_digest(ngrams.tobytes()), bands,
                                 values.astype(np.uint16).tobytes()))
                else:
                    made.append((None, None, None))
            out = pd.DataFrame(made, columns=["same", "bands", "minhash"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, same binary, bands array<long>, minhash binary")


def family_links(texts: DataFrame, threshold: float, tolerance: float, block_rows: int) -> DataFrame:
    """``node, near``: links that tie the likely pairs of every bucket together."""
    looks = least_matches(threshold, tolerance)

    def compare(rows: pd.DataFrame, end: np.ndarray) -> pd.DataFrame:
        values = np.frombuffer(b"".join(rows["minhash"]), np.uint16).reshape(-1, VALUES)
        block, apart = rows["block"].to_numpy(), (rows["low"] != rows["high"]).to_numpy()
        left, links, distance = np.arange(len(rows)), [], 0
        while True:
            distance += 1
            left = left[left + distance < end[left]]
            if not len(left):
                break
            pairs = left[~apart[left] | (block[left] != block[left + distance])]
            pairs = pairs[likely(values, pairs, pairs + distance, looks)]
            links.append(np.column_stack([pairs, pairs + distance]))
        # A row stands for a text in one bucket, so the ids are those of rows.
        pairs = np.concatenate(links) if links else np.zeros((0, 2), int)
        first = smallest_linked(pairs[:, 0], pairs[:, 1], np.arange(len(rows)))
        ids, tied = rows["doc_id"].to_numpy(), np.flatnonzero(first != np.arange(len(rows)))
        return pd.DataFrame({"node": ids[tied], "near": ids[first[tied]]})

    buckets = texts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    rows = buckets.join(shared, "bucket").join(texts.select("doc_id", "minhash"), "doc_id")
    return in_blocks(rows, "bucket", "n", block_rows).mapInPandas(
        group_by_group(compare, "bucket"), "node long, near long").distinct()


def exact_links(docs: DataFrame, families: DataFrame, threshold: float, tolerance: float, ngram: int,
                block_rows: int) -> DataFrame:
    """``doc_id, links, near``: for each text of ``families(doc_id, root, n, copies)`` the
    documents that it is linked with in a block, and the smallest id that connects to it there."""
    looks = least_matches(threshold, tolerance)

    def compare(rows: pd.DataFrame, end: np.ndarray) -> pd.DataFrame:
        ids, copies = rows["doc_id"].to_numpy(), rows["copies"].to_numpy()
        block, apart = rows["block"].to_numpy(), (rows["low"] != rows["high"]).to_numpy()
        links, smallest = np.zeros(len(rows), np.int64), ids.copy()
        for start in np.unique(np.searchsorted(end, end)):
            members = range(start, end[start])
            sets = [word_ngrams(text, ngram) for text in rows["text"][start:end[start]]]
            values = np.array([minhash(s) for s in sets])
            sizes = np.array([len(s) for s in sets])
            codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
            own = np.zeros(sum(sizes), bool)
            pairs = []
            for i in range(len(members) - 1):
                others = np.arange(i + 1, len(members))
                others = others[(np.minimum(sizes[i], sizes[others]) >= threshold * np.maximum(sizes[i], sizes[others]))
                                & (~apart[start] | (block[start + i] != block[start + others]))]
                others = others[likely(values, np.full(len(others), i), others, looks)]
                if len(others):
                    own[codes[i]] = True
                    common = np.array([np.count_nonzero(own[codes[j]]) for j in others])
                    own[codes[i]] = False
                    others = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
                    links[start + i] += copies[start + others].sum()
                    links[start + others] += copies[start + i]
                    pairs.append(np.column_stack([np.full(len(others), i), others]))
            if pairs:
                tied = np.concatenate(pairs)
                smallest[start:end[start]] = smallest_linked(tied[:, 0], tied[:, 1], ids[start:end[start]])
        return pd.DataFrame({"doc_id": ids, "links": links, "near": smallest})

    # Copies are counted in the family, so a repeated row comes here once.
    rows = docs.select("doc_id", "text").join(families, "doc_id").dropDuplicates(["doc_id"])
    return in_blocks(rows, "root", "n", block_rows).mapInPandas(
        group_by_group(compare, "root"), "doc_id long, links long, near long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, ngram: int = 5, tolerance: float = 1e-4,
                    block_rows: int = 2000) -> DataFrame:
    """``doc_id, class_id, n_links``: a row per row of ``docs``, with the group it belongs to.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``n_links`` counts
    the other documents at ``threshold`` or more, copies included. ``class_id``
    is the smallest id that links lead to. Words are letters and digits in small
    letters. Texts without a word, null and empty ones too, are linked with
    nothing. Repeated rows are copies; different texts must not share an id. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sketches = write_table(spark, sketch(docs, ngram), "jaccard_sketches")
    texts = write_table(spark, sketches.filter("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
        F.first("bands").alias("bands"), F.first("minhash").alias("minhash")), "jaccard_texts")

    families = connected_components(family_links(texts, threshold, tolerance, block_rows))
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    sizes = families.groupBy("root").agg(F.count("*").alias("n"))
    members = families.join(sizes, "root").withColumnRenamed("node", "doc_id").join(
        texts.select("doc_id", "copies"), "doc_id")
    links = write_table(spark, exact_links(
        docs, members, threshold, tolerance, ngram, block_rows), "jaccard_links")
    roots = connected_components(links.select(F.col("doc_id").alias("node"), "near"))
    linked = (links.groupBy("doc_id").agg(F.sum("links").alias("links"))
              .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"))
    classes = texts.select("same", "doc_id", "copies").join(linked, "doc_id", "left").select(
        "same", F.coalesce("root", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("doc_id", "same").join(classes, "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of each group of near copies in ``docs``, with all its columns.

    Texts without a word are in no group and stay, but each repeated row once.
    """
    rows = with_row_ids(docs)
    found = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), **options)
    dropped = found.filter("doc_id != class_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(dropped, "row_id", "left_anti").drop("row_id")
