"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from cinemetrics.llm import exact_dedup
from cinemetrics.llm.exact_dedup import directory, drop_exact_duplicates, exact_duplicates, in_buckets, text_index
from cinemetrics.llm.jaccard_join import keep_one_of_each, near_duplicates
from cinemetrics.operators.components import connected_components
from tests.llm.conftest import sentence


def test_exact_duplicates_on_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    expected = []
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text)
        keep = min(groups[plain])[1]
        expected.append((doc_id, keep, len(groups[plain]), doc_id == keep, hashlib.sha256(plain.encode()).hexdigest()))
    for bucket_rows in (1_000_000, 1):
        assert sorted(map(tuple, exact_duplicates(odd_docs, bucket_rows).collect())) == sorted(expected)
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({e[1] for e in expected})
    assert exact_duplicates(no_docs).count() == 0


def test_one_row_stays_for_each_text(spark):
    # Made-up rows: some are repeated, and ids 1 and 2 and the null are used for several texts.
    a, b, c, d = (sentence(i) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (1, c), (3, c), (4, d), (4, d), (None, d), (None, sentence(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for keep_one in (drop_exact_duplicates, keep_one_of_each):
        assert sorted(r.text for r in keep_one(docs).collect()) == sorted([a, b, c, d, sentence(5)])


def test_directory_splits_only_full_buckets(spark):
    # Half of the keys lie under one prefix of four bits; the others are spread.
    keys = [(i << 40,) for i in range(64)] + [(i << 58,) for i in range(0, 32)]
    found = directory(spark.createDataFrame(keys, "text_key long"), 40).collect()
    assert len({r.bucket for r in found}) > 1
    assert len({r.prefix for r in found}) == len(found)


def test_rows_meet_in_the_bucket_of_their_hash(spark):
    # Each hash has two copies of one text and one other text that collides with it.
    rows = spark.createDataFrame([(3 * i + n, 1, text, (i - 32) << 58) for i in range(64) for n, text in enumerate("aab")],
                                 "doc_id long, n_chars int, plain string, text_key long")
    index = text_index(in_buckets(rows, directory(rows.select("text_key").distinct(), 8))).collect()
    assert sorted((r.text_key, r.keep_id, r.group_size) for r in index) == [
        ((i - 32) << 58, 3 * i + n, size) for i in range(64) for n, size in ((0, 2), (2, 1))]
    buckets = {}
    for row in index:
        buckets.setdefault(row.bucket, set()).add(row.text_key)
    assert len(buckets) == 8 and all(len(keys) == 8 for keys in buckets.values())


def test_near_duplicates_match_brute_force(spark):
    docs = []
    for group in range(6):
        base = sentence(group, 150).split()
        for version in range(12):
            words = base.copy()
            for place in range(version):
                words[place * 12] = "changed" + str(version * group)
            docs.append((len(docs), " ".join(words)))
    docs += [(len(docs) + i, t) for i, t in enumerate(["", None, "...", "two words", "Two, words!", docs[3][1]])]

    def ngrams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {doc_id: ngrams(text) for doc_id, text in docs}
    linked = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
              for a in sets}

    def class_of(doc_id):
        seen, waiting = {doc_id}, [doc_id]
        while waiting:
            new = linked[waiting.pop()] - seen
            seen |= new
            waiting += new
        return min(seen)

    expected = {(a, class_of(a), len(linked[a])) for a in sets}
    table = spark.createDataFrame(docs, "doc_id long, text string")
    # Small blocks send the pairs of one group to many tasks.
    for block_rows in (2000, 5):
        assert set(map(tuple, near_duplicates(table, block_rows=block_rows).collect())) == expected


def test_near_duplicates_on_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert {found[i].class_id for i in range(5)} == {0}
    assert all(found[i].class_id == i and found[i].n_links == 0 for i in (6, 7, 8, 9, 10))
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and 4 not in {r.doc_id for r in kept.collect()}
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "node long, near long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 140)}


def test_repeated_rows_are_counted_as_copies(spark):
    text = sentence(40)
    rows = [(1, text), (1, text), (2, text + " more")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2)]


def test_directory_stays_small(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_BUCKETS", 4)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("string(id div 2)").alias("text"))
    keys = docs.select(F.xxhash64("text").alias("text_key")).distinct()
    assert exact_dedup.directory(keys, 1).count() <= 4 * 16
    found = exact_dedup.exact_duplicates(docs, bucket_rows=1)
    assert found.filter("keep_id = doc_id - doc_id % 2 AND group_size = 2").count() == 3000
