"""License mentions found by votes on offset diagonals.

Every pair of neighbouring words of a document is hashed and joined to the
word pairs of the license templates. A match at document word ``i`` and template
word ``j`` votes for the diagonal ``i - j``, the place where the template would
start. Diagonals next to each other, which an added or missing word separates,
are merged. A span counts when enough of the template's pairs voted for it.

One changed word costs two pairs, which may be all that tells two licenses apart.
So the words that do, such as a version number, vote by themselves: each must
stand in the span, and no word of a similar license may stand there before it.

A span in which every pair of a template voted for one diagonal holds the
template word for word, since equal 64-bit hashes stand for equal pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that must stand word for word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Longer wordings that may differ a little, and their labels.
WORDINGS = {
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "without warranties or conditions of any kind either express or implied": "apache-text",
    "this program is free software you can redistribute it and or modify it": "gpl-text",
    "under the terms of the gnu general public license as published by the free software foundation either version 3":
        "gpl-3.0",
    "under the terms of the gnu general public license as published by the free software foundation either version 2":
        "gpl-2.0",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
}

# For each label the words that its wordings need, where they have them, and what
# stands in the place of each in similar licenses.
KEYS = {
    "gpl-3.0": {"gnu": "", "general": "affero lesser library", "3": "1 2"},
    "gpl-2.0": {"gnu": "", "general": "affero lesser library", "2": "1 3"},
    "apache-2.0": {"apache": "", "2": "1"},
    "cc-by-nc-4.0": {"cc": "", "nc": "nd sa", "noncommercial": "noderivatives sharealike",
                     "4": "1 2 3 nd sa noderivatives sharealike"},
    "cc-by-sa-4.0": {"cc": "", "sa": "nc nd", "sharealike": "noncommercial noderivatives",
                     "4": "1 2 3 nc nd noncommercial noderivatives"},
    "cc-by-4.0": {"cc": "", "4": "1 2 3 nc nd sa noncommercial noderivatives sharealike"},
    "mit-notice": {"mit": ""},
    "mit-text": {"software": "font"},
    "gpl-text": {"program": "library"},
}

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Stands for the end of a document, so that every document has a row.
END = 0


def with_words(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``words``: those of the text, A to Z in lower case. Null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = rows.withColumn("words", F.split(lowered, BETWEEN_WORDS))
    # A separator at either end of the text leaves an empty part there.
    return parts.withColumn("words", F.expr(
        "slice(words, 1 + int(words[0] = ''), size(words) - int(words[0] = '')"
        " - int(size(words) > 1 AND element_at(words, -1) = ''))"))


def pair_hashes(words: str) -> Column:
    """The rolling hashes of neighbouring words of an array, then ``END`` at the number of words."""
    return F.expr(f"transform(sequence(1, size({words}) + 1), "
                  f"i -> if(i > size({words}), {END}L, xxhash64(get({words}, i - 1), get({words}, i))))")


def template_votes(spark: SparkSession, phrases: dict[str, str], wordings: dict[str, str],
                   keys: dict[str, dict[str, str]]) -> DataFrame:
    """A row for every pair and key word of every template, under its ``hash``.

    ``vote``, ``own`` and ``rival`` have a bit for the pair, for the key word and
    for the key word whose place another word takes; ``needed`` has those of all
    key words of the template. A template without a label is matched only by the
    end of a document.
    """
    rows = [(text, label, text in phrases,
             [] if text in phrases else [(own, word, 1 << n) for n, (own, rivals) in enumerate(keys.get(label, {}).items())
                                         for word in (own, *rivals.split())])
            for text, label in [*phrases.items(), *wordings.items()]]
    templates = with_words(spark.createDataFrame(
        [*rows, ("", None, True, [])],
        "template string, label string, exact boolean, keys array<struct<own string, word string, bit long>>"), "template")
    templates = (templates
                 .withColumn("template_pairs", F.greatest(F.size("words") - 1, F.lit(1)))
                 .withColumn("needed", F.expr("aggregate(filter(keys, k -> array_contains(words, k.own)), 0L, "
                                              "(bits, k) -> bits | k.bit)")))
    template = ["template", "label", "exact", "template_pairs", "needed"]
    pairs = (templates.select(*template, F.posexplode(pair_hashes("words")).alias("template_at", "hash"))
             .filter("template = '' OR template_at < template_pairs")
             .selectExpr(*template, "template_at", "hash", "shiftleft(1L, template_at) AS vote", "0L AS own", "0L AS rival"))
    words = (templates.select(*template, "keys", F.posexplode("words").alias("template_at", "at_place"))
             .select(*template, "template_at", F.expr("inline(filter(keys, k -> k.own = at_place))"))
             .selectExpr(*template, "template_at", "xxhash64(word) AS hash", "0L AS vote",
                         "if(word = own, bit, 0L) AS own", "if(word = own, 0L, bit) AS rival"))
    return pairs.unionByName(words)


def license_places(docs: DataFrame, phrases: dict[str, str] = PHRASES, wordings: dict[str, str] = WORDINGS,
                   slack: int = 2, coverage: float = 0.9, lost: int = 2,
                   keys: dict[str, dict[str, str]] = KEYS) -> DataFrame:
    """``doc_id, n_words, places``: a row per document with its license mentions.

    Reads ``doc_id`` and ``text``; other columns are ignored. A place has
    ``label, exact, first_word, score``, with the document's words counted from
    0. Phrases must stand word for word. Wordings need all but ``lost`` of their
    pairs, or the part ``coverage`` of them if that is less, on diagonals at most
    ``slack`` apart, and the ``keys`` of their label; ``score`` is the part of the
    pairs found. Templates have 2 to 65 words. Null and empty texts have no words
    and no places; rows that repeat an id count as one document.
    """
    key_words = sorted({word for own in keys.values() for key, rivals in own.items() for word in (key, *rivals.split())})
    pairs = F.transform(pair_hashes("words"), lambda pair, at: F.struct(at.alias("at"), pair.alias("hash")))
    singles = F.filter(F.transform("words", lambda word, at: F.when(
        word.isin(key_words), F.struct(at.alias("at"), F.xxhash64(word).alias("hash")))), F.isnotnull)
    places = with_words(docs.select("doc_id", "text"), "text").select("doc_id", F.inline(F.concat(pairs, singles)))
    # The templates are the arguments, some kilobytes, so every task gets them whole.
    votes = places.join(F.broadcast(template_votes(docs.sparkSession, phrases, wordings, keys)), "hash")
    template = ["doc_id", "template", "label", "exact", "template_pairs", "needed"]
    diagonals = votes.groupBy(*template, (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        *(F.bit_or(bits).alias(bits) for bits in ("vote", "own", "rival")))
    # A gap to the diagonal before that is wider than the slack starts a new span.
    order = "PARTITION BY doc_id, template ORDER BY diagonal"
    spans = (diagonals
             .withColumn("gap", F.expr(f"diagonal - lag(diagonal) OVER ({order})"))
             .withColumn("starts", F.expr(f"int(gap IS NULL OR exact OR gap > {slack})"))
             .withColumn("span", F.expr(f"sum(starts) OVER ({order})"))
             # Words of similar licenses that come before the template's own.
             .withColumn("rival", F.expr(
                 "rival & ~bit_or(own) OVER (PARTITION BY doc_id, template, span ORDER BY diagonal)"))
             .groupBy(*template, "span")
             .agg(F.max_by("diagonal", F.bit_count("vote")).alias("diagonal"),
                  F.bit_count(F.bit_or("vote")).alias("votes"), F.bit_or("own").alias("own"),
                  F.bit_or("rival").alias("rival"))
             .withColumn("score", F.col("votes") / F.col("template_pairs"))
             .filter(F.expr(f"if(exact, score = 1, own = needed AND rival = 0 AND "
                            f"(votes >= template_pairs - {lost} OR score >= {coverage}))")))
    place = F.struct("label", "exact", F.greatest("diagonal", F.lit(0)).cast("long").alias("first_word"), "score")
    return spans.groupBy("doc_id").agg(
        F.max(F.when(F.col("label").isNull(), F.col("diagonal"))).cast("long").alias("n_words"),
        F.collect_list(F.when(F.col("label").isNotNull(), place)).alias("places"))


def license_summary(docs: DataFrame) -> DataFrame:
    """A row per document: its words, its exact phrases and the labels of all its licenses."""
    exact = "filter(places, p -> p.exact)"
    starts = f"transform({exact}, p -> p.first_word)"
    labels = "concat_ws(',', array_sort(array_distinct(transform({}, p -> p.label))))"
    return license_places(docs).selectExpr(
        "doc_id", "n_words", f"bigint(size({exact})) AS n_base", f"array_min({starts}) AS first_word",
        f"array_max({starts}) AS last_word", f"{labels.format(exact)} AS base_labels",
        f"{labels.format('places')} AS labels",
        "coalesce(array_max(transform(places, p -> p.score)), 0D) AS score")
