"""Personal data in texts: exact patterns, and a skip-chain conditional random field.

The patterns find addresses and numbers that are written in full. The field then
labels every piece of text that has a digit or an @. Neighbouring pieces share a
potential, and so do pieces that repeat the same number or name anywhere in the
document, so a phone number found once in full is also found where it is
abbreviated. Messages pass along both kinds of link until the labels agree.

The field is trained piece by piece on what the patterns find: a logistic
regression for single pieces, and counts of label pairs for the two kinds of link.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # the label of a piece that is no personal data
FEATURES = 1 << 12

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s|\Z")

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_address(dotted: str) -> bool:
    """Whether all parts are at most 255. A part may have any number of digits."""
    parts = [part.lstrip("0") for part in dotted.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """The addresses around each @. Searching from the @ takes linear time on any text."""
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            used = domain.end()
            yield start, used
        at = text.find("@", max(at + 1, used))


def written_in_full(text: str) -> list[Span]:
    """The spans that the patterns find, by start and then in the order of ``KINDS``."""
    spans = [(start, 0, end) for start, end in emails(text)]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        for match in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", match[0])
            if (is_address(match[0]) if kind == 1 else
                    14 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 10 <= len(digits) <= 15):
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


def pieces(text: str) -> Iterator[tuple[int, int]]:
    """The words with a digit or an @, without marks at their ends."""
    done = 0
    while mark := MARK.search(text, done):
        start, end = mark.start(), SPACE.search(text, mark.end()).start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = end
        while text[end - 1] not in ")@" and not text[end - 1].isalnum():
            end -= 1
        while text[start] not in "(+@" and not text[start].isalnum():
            start += 1
        yield start, end


def shape(word: str) -> str:
    """The word with its letters and digits made alike; the number of digits stays."""
    word = re.sub(r"[^\W\d_]+", "a", word[:60])
    return re.sub(r"\d+", lambda digits: f"9{len(digits[0])}", word)[:30]


class Graph:
    """The pieces of some documents, with their features and links."""

    def __init__(self, texts: list[str], known: list[list[Span]]):
        self.spans, self.labels, features, chain, skip = [], [], [], [], []
        for text, (words, spans) in enumerate(zip(texts, known)):
            last_seen, before = {}, (-9, "")
            for start, end in pieces(words):
                node, word = len(self.spans), words[start:end]
                self.spans.append((text, start, end))
                self.labels.append(next((k for s, k, e in spans if s < end and start < e), OTHER))
                joined = start - before[0] <= 1
                own = shape(word)
                features.append([own, "after " + (before[1] if joined else ""), "before "])
                if joined:
                    chain.append((node - 1, node))
                    features[-2][2] += own
                digits = re.sub(r"\D", "", word)
                same = digits if len(digits) >= 4 else word.lower()
                if same in last_seen:
                    skip.append((last_seen[same], node))
                last_seen[same], before = node, (end, own)
        self.labels = np.array(self.labels, int)
        self.features = np.array([[xxhash.xxh3_64_intdigest(f) % FEATURES for f in row] for row in features],
                                 int).reshape(-1, 3)
        self.links = [np.array(links, int).reshape(-1, 2) for links in (chain, skip)]


class Field:
    """The potentials of the random field, learned from counts of labelled pieces."""

    def __init__(self, counts: pd.DataFrame, steps: int = 300):
        labels = OTHER + 1
        single = counts[counts["factor"] == 0]
        rows = single[["a", "b", "c"]].to_numpy(int)
        label, n = single["label"].to_numpy(int), single["n"].to_numpy(float)
        self.weights, slopes = np.zeros((FEATURES, labels)), np.full((FEATURES, labels), 1e-6)
        for _ in range(steps if len(rows) else 0):
            gradient = self.single(rows)
            gradient = np.exp(gradient)
            gradient[np.arange(len(rows)), label] -= 1
            slope = 1e-3 * self.weights
            for column in rows.T:
                np.add.at(slope, column, gradient * (n / n.sum())[:, None])
            slopes += slope ** 2
            self.weights -= 0.5 * slope / np.sqrt(slopes)
        self.pairs = []
        for factor in (1, 2):
            seen = np.full((labels, labels), 0.1)
            own = counts[counts["factor"] == factor]
            np.add.at(seen, (own["a"].to_numpy(int), own["label"].to_numpy(int)), own["n"].to_numpy(float))
            share = seen / seen.sum()
            self.pairs.append(np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0))).clip(-4, 4))

    def single(self, features: np.ndarray) -> np.ndarray:
        """The log probability of each label for each piece by itself."""
        scores = self.weights[features].sum(axis=1)
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)

    def probabilities(self, graph: Graph, rounds: int = 20) -> np.ndarray:
        """The probability of each label for each piece, by loopy belief propagation.
        Pieces that the patterns found keep their label."""
        alone = self.single(graph.features)
        found = graph.labels != OTHER
        alone[found] = -20
        alone[found, graph.labels[found]] = 0
        source, target, tables = [], [], []
        for links, table in zip(graph.links, self.pairs):
            source += [links[:, 0], links[:, 1]]
            target += [links[:, 1], links[:, 0]]
            tables += [np.broadcast_to(t, (len(links), *t.shape)) for t in (table, table.T)]
        half = [len(s) for s in source]
        back = np.concatenate([np.arange(half[0]) + half[0], np.arange(half[0]),
                               np.arange(half[2]) + 2 * half[0] + half[2], np.arange(half[2]) + 2 * half[0]])
        source, target, tables = map(np.concatenate, (source, target, tables))
        messages, belief = np.zeros((len(source), OTHER + 1)), alone
        for _ in range(rounds if len(source) else 0):
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
            messages = (messages + sent) / 2
            belief = alone.copy()
            np.add.at(belief, target, messages)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def marked(docs: DataFrame) -> DataFrame:
    return docs.select("text").filter(F.col("text").rlike("[0-9@]"))


def train_field(docs: DataFrame, sample_rows: int = 20_000) -> Field:
    """The field learned from about ``sample_rows`` of the texts with a digit or an @,
    chosen by a hash of the text. No label is needed."""
    rows = marked(docs)
    part = min(1.0, sample_rows / max(1, rows.count()))
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            graph = Graph(texts, [written_in_full(t) for t in texts])
            counts = Counter((0, *f, k) for f, k in zip(graph.features.tolist(), graph.labels.tolist()))
            for factor, links in enumerate(graph.links, 1):
                counts.update((factor, a, 0, 0, b) for a, b in graph.labels[links].tolist())
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["factor", "a", "b", "c", "label", "n"])

    counts = rows.mapInPandas(count, "factor int, a int, b int, c int, label int, n long")
    return Field(counts.groupBy("factor", "a", "b", "c", "label").agg(F.sum("n").alias("n"))
                 .orderBy("factor", "a", "b", "c", "label").toPandas())


def inferred(graph: Graph, probabilities: np.ndarray, known: list[list[Span]], least: float) -> list[list[Span]]:
    """For each text the spans that only the field finds; neighbouring pieces of a kind make one."""
    found: list[list[Span]] = [[] for _ in known]
    best = probabilities.argmax(axis=1)
    for i in np.flatnonzero((best != OTHER) & (probabilities.max(axis=1) >= least) & (graph.labels == OTHER)):
        text, start, end = graph.spans[i]
        spans, kind = found[text], int(best[i])
        if spans and spans[-1][1] == kind and start - spans[-1][2] <= 1:
            start = spans.pop()[0]
        spans.append((start, kind, end))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: Field, least: float = 0.95) -> DataFrame:
    """A row per row of ``docs`` with its personal data.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    the number of spans of each kind that the patterns find, ``base_sha256`` of
    their list, and ``spans``, the list of those and of what the field adds with
    a probability of ``least``. Places count characters from 0, ends excluded.
    Null and empty texts have none.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            known: list[list[Span]] = [[] for _ in texts]
            every = [""] * len(texts)
            chosen = [i for i, text in enumerate(texts) if MARK.search(text)]
            if chosen:
                own = [texts[i] for i in chosen]
                base = [written_in_full(t) for t in own]
                graph = Graph(own, base)
                for i, spans, more in zip(chosen, base, inferred(graph, field.probabilities(graph), base, least)):
                    known[i], every[i] = spans, listed(spans + more)
            out = pd.DataFrame({f"n_{kind}": [sum(k == number for _, k, _ in spans) for spans in known]
                                for number, kind in enumerate(KINDS)})
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            out["base_sha256"] = [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in known]
            out["spans"] = every
            yield out

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        find, f"doc_id long, {counts}, base_sha256 string, spans string")
