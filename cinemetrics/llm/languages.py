"""Languages of a text, word by word.

The script of a word narrows the languages it can be in. The letters of the
word, each with its neighbours, then score those languages, and the Viterbi
algorithm finds the best labels for all words of a text when each change of
language costs a penalty. That gives the spans of a mixed text, and the language
with the most letters is the text's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 16

# The first and last code points of scripts; letters outside count as Latin.
SCRIPTS = {
    "greek": (0x370, 0x3FF), "cyrillic": (0x400, 0x52F), "armenian": (0x530, 0x58F), "hebrew": (0x590, 0x5FF),
    "arabic": (0x600, 0x77F), "devanagari": (0x900, 0x97F), "bengali": (0x980, 0x9FF), "tamil": (0xB80, 0xBFF),
    "thai": (0xE00, 0xE7F), "georgian": (0x10A0, 0x10FF), "kana": (0x3040, 0x30FF), "han": (0x3400, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its small letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


class Words:
    """The words of some texts: their places, letters and letter features."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
        small = letters()[codes]
        at = np.flatnonzero(small)
        before, after = small[at - 1], small[np.minimum(at + 1, len(small) - 1)]
        mixed = (before * np.uint32(0x9E3779B1) + small[at]) * np.uint32(0x85EBCA6B) + after
        self.features = (mixed * np.uint32(0xC2B2AE35) >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)
        self.first = np.flatnonzero(before == 0)  # of each word, among the letters
        self.lengths = np.diff(np.append(self.first, len(at)))
        self.scripts = np.zeros(len(self.first), np.int64)
        heads = small[at[self.first]]
        for number, (low, high) in enumerate(SCRIPTS.values(), 1):
            self.scripts[(heads >= low) & (heads <= high)] = number
        text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(text_starts, at[self.first], "right") - 1
        self.start = at[self.first] - text_starts[self.text]


def count_features(docs: DataFrame, sample_rows: int = 20_000) -> pd.DataFrame:
    """``lang, feature, n`` over about ``sample_rows`` of the rows with a language,
    chosen by a hash of the text. Numbers past the letter features stand for scripts."""
    rows = docs.select("text", "lang").dropna()
    part = min(1.0, sample_rows / max(1, rows.count()))
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                counts = np.zeros((1 << FEATURE_BITS) + len(SCRIPTS) + 1, np.int64)
                texts = group["text"].tolist()
                for i in range(0, len(texts), 100):
                    words = Words(texts[i:i + 100])
                    counts += np.bincount(np.concatenate([words.features, words.scripts + (1 << FEATURE_BITS)]),
                                          minlength=len(counts))
                yield pd.DataFrame({"lang": lang, "feature": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = rows.mapInPandas(count, "lang string, feature long, n long")
    return counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()


class LanguageModel:
    """Scores of letter features, and the languages of each script."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        table = np.zeros(((1 << FEATURE_BITS) + len(SCRIPTS) + 1, max(1, len(self.langs))))
        for i, lang in enumerate(self.langs):
            own = counts[counts["lang"] == lang]
            table[own["feature"], i] = own["n"]
        seen, scripts = table[:1 << FEATURE_BITS] + 0.5, table[1 << FEATURE_BITS:]
        self.scores = np.log(seen / seen.sum(axis=0)).astype(np.float32)
        # A script belongs to the languages that write a hundredth of their words in it.
        allowed = scripts >= 0.01 * scripts.sum(axis=0).clip(1)
        allowed[~allowed.any(axis=1)] = True
        self.barred = np.where(allowed, 0, -1e6).astype(np.float32)

    def label(self, words: Words, n_texts: int, penalty: float) -> np.ndarray:
        """The best language number of every word, for all texts side by side."""
        scores = np.add.reduceat(self.scores[words.features], words.first) + self.barred[words.scripts]
        per_text = np.bincount(words.text, minlength=n_texts)
        order = np.argsort(-per_text, kind="stable")
        first = (np.cumsum(per_text) - per_text)[order]
        steps = np.searchsorted(-per_text[order], -np.arange(per_text.max()), "left")  # texts that reach each step
        came = np.empty(scores.shape, np.int16)
        labels = np.empty(len(scores), np.int16)
        stay = np.arange(len(self.langs), dtype=np.int16)
        best = np.zeros((n_texts, len(self.langs)), np.float32)
        for step, n in enumerate(steps):
            now, top = best[:n], best[:n].argmax(axis=1)
            switched = now[np.arange(n), top][:, None] - penalty
            came[first[:n] + step] = np.where(switched > now, top[:, None], stay)
            best[:n] = np.maximum(now, switched) + scores[first[:n] + step]
            best[:n] -= best[:n].max(axis=1, keepdims=True)
        label = best.argmax(axis=1)
        for step, n in reversed(list(enumerate(steps))):
            labels[first[:n] + step] = label[:n]
            label[:n] = came[first[:n] + step, label[:n]]
        return labels


def slices(texts: list[str], characters: int = 1_000_000) -> Iterator[list[int]]:
    """Numbers of texts of like length, up to so many characters or one text at a time."""
    chosen, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if chosen and size + len(texts[i]) > characters:
            yield chosen
            chosen, size = [], 0
        chosen.append(i)
        size += len(texts[i])
    if chosen:
        yield chosen


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """``doc_id, lang_pred, score, spans``: the languages of every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``lang_pred`` has
    the most letters, and ``score`` is its part of all letters. A span has its
    ``lang`` and the place of its first character. Texts without a letter,
    empty and null ones too, get ``und``, a score of 0 and no spans, and so do
    all texts if the model knows no language.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            found = [("und", 0.0, [])] * len(texts)
            for chosen in slices(texts) if model.langs else ():
                words = Words([texts[i] for i in chosen])
                if not len(words.first):
                    continue
                labels = model.label(words, len(chosen), penalty)
                sums = np.zeros((len(chosen), len(model.langs)))
                np.add.at(sums, (words.text, labels), words.lengths)
                starts = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(labels, prepend=-1))
                spans = [[] for _ in chosen]
                for text, lang, start in zip(words.text[starts], labels[starts], words.start[starts].tolist()):
                    spans[text].append({"lang": model.langs[lang], "start": start})
                for i, own, s in zip(chosen, sums, spans):
                    if s:
                        found[i] = (model.langs[own.argmax()], own.max() / own.sum(), s)
            out = pd.DataFrame(found, columns=["lang_pred", "score", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(label, "doc_id long, lang_pred string, score double, "
                                   "spans array<struct<lang: string, start: long>>")
