"""Byte-pair encoding of texts into token ids, and back.

The vocabulary is a byte-level one as ``tokenizers`` stores it. Text is split
into words; within a word, the pair of neighbouring parts that the vocabulary
merges first is merged, until no pair is left to merge.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level vocabularies split a text before they merge bytes. White space is written
# out as Unicode defines it, since the regex module counts four control characters too.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(rf"'(?:[sdmt]|ll|ve|re)| ?\p{{L}}++| ?\p{{N}}++| ?[^{SPACE}\p{{L}}\p{{N}}]++"
                      rf"|[{SPACE}]++(?![^{SPACE}])|[{SPACE}]+(?=[{SPACE}])|[{SPACE}]")

SPACES = re.compile(r"\s\s")

# Texts whose words are merged at the same time.
TOGETHER = 500

# The rank of a pair that never merges.
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + i): byte for i, byte in enumerate(others)}


class BytePairs:
    """Encodes and decodes texts.

    ``ids`` has the number of each token, ``ranks`` tells which tokens are made
    first (the lowest), and ``special`` has tokens that stand in texts as such.
    """

    def __init__(self, ids: dict[bytes, int], ranks: dict[bytes, int], special: dict[str, int], short: int = 64,
                 remembered: int = 200_000):
        self.ids, self.ranks, self.special, self.short, self.remembered = ids, ranks, special, short, remembered
        self.special_words = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.tokens = {number: token for token, number in ids.items()}
        self.tokens |= {number: token.encode() for token, number in special.items()}
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers, which take little memory

        # All pairs that merge, by the ids of both parts, with their rank and what they become.
        self.n_ids = max(ids.values()) + 1
        made = sorted((rank, ids[token]) for token, rank in ranks.items() if len(token) > 1)
        pairs = [(ids[token[:at]] * self.n_ids + ids[token[at:]], rank) for token, rank in ranks.items()
                 for at in range(1, len(token)) if token[:at] in ids and token[at:] in ids]
        self.pairs, self.pair_ranks = np.array(sorted(pairs), np.int64).T
        self.becomes = np.full(made[-1][0] + 1, -1)
        self.becomes[[rank for rank, _ in made]] = [number for _, number in made]
        self.bytes = np.array([ids.get(bytes([byte]), -1) for byte in range(256)])

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of parts."""
        wanted = left * self.n_ids + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NEVER)

    def merge_short(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of words of one length, each a row of parts and a row of the ranks of neighbouring parts.

        In each step, every word's ranks are scanned for the lowest, the boundary there is
        deleted and the ranks beside it are refreshed. Words without a pair to merge are done.
        """
        done: dict[bytes, bytes] = {}
        order = np.arange(len(words))
        parts = self.bytes[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
        ranks = self.rank_pairs(parts[:, :-1], parts[:, 1:])
        while len(order):
            lowest = ranks.min(axis=1, initial=NEVER)
            merging = lowest < NEVER
            if not merging.all():
                ids, size = parts[~merging].astype(np.int32).tobytes(), 4 * parts.shape[1]
                done |= {words[i]: ids[n * size:(n + 1) * size] for n, i in enumerate(order[~merging].tolist())}
                order, parts, ranks, lowest = order[merging], parts[merging], ranks[merging], lowest[merging]
                if not len(order):
                    break
            rows, at = np.arange(len(order)), ranks.argmin(axis=1)
            parts[rows, at] = self.becomes[lowest]
            parts = parts[np.arange(parts.shape[1]) != at[:, None] + 1].reshape(len(order), -1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(order), -1)
            for beside in (at - 1, at):
                inside = (beside >= 0) & (beside < ranks.shape[1])
                i, j = rows[inside], beside[inside]
                ranks[i, j] = self.rank_pairs(parts[i, j], parts[i, j + 1])
        return done

    def merge_long(self, word: bytes) -> bytes:
        """The same for one long word, with a heap instead of scans, whose time would grow with the square of its length."""
        end = len(word)
        after = list(range(1, end + 1)) + [end]
        before = list(range(-1, end))
        joined = bytearray(end + 1)
        rank = self.ranks.get

        def pair(start: int) -> tuple[int, int, int]:
            stop = after[after[start]] if after[start] < end else end + 1
            return (rank(word[start:stop], NEVER) if stop <= end else NEVER), start, stop

        heap = [entry for entry in map(pair, range(end)) if entry[0] < NEVER]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = after[start]
            if joined[start] or middle == end or after[middle] != stop:
                continue  # one of the two parts has grown since
            joined[middle] = 1
            after[start], before[stop] = stop, start
            for first in (before[start], start):
                if first >= 0 and (entry := pair(first))[0] < NEVER:
                    heapq.heappush(heap, entry)
        bounds = [start for start in range(end) if not joined[start]] + [end]
        return np.array([self.ids[word[start:stop]] for start, stop in zip(bounds, bounds[1:])], np.int32).tobytes()

    def merge(self, words: set[str]) -> dict[str, bytes]:
        """The ids of different words."""
        lengths = defaultdict(list)
        for raw in map(str.encode, words):
            lengths[len(raw)].append(raw)
        found: dict[bytes, bytes] = {}
        for length, same in lengths.items():
            found |= self.merge_short(same) if length <= self.short else {raw: self.merge_long(raw) for raw in same}
        return {raw.decode(): ids for raw, ids in found.items()}

    def cut(self, text: str) -> list[str]:
        """The text in pieces that begin and end with a word.

        A single blank always begins a word; only where white space follows
        other white space are the words needed to tell.
        """
        pieces: list[str] = []
        for i, part in enumerate(self.special_words.split(text) if self.special else [text]):
            if i % 2:
                pieces.append(part)
            elif SPACES.search(part):
                pieces += WORDS.findall(part)
            elif part:
                first, *others = part.split(" ")
                pieces += [first] if first else []
                pieces += [" " + piece for piece in others]
        return pieces

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; the vocabulary's special tokens are found in them as such."""
        if len(self.known) > self.remembered:
            self.known.clear()
        known = self.known
        cut = [self.cut(text) for text in texts]
        known |= {piece: np.int32(number).tobytes() for piece, number in self.special.items()}
        unknown = set().union(*cut).difference(known)
        words = {piece: WORDS.findall(piece) for piece in unknown if not piece.removeprefix(" ").isalpha()}
        merged = self.merge(unknown.difference(words).union(*words.values()))
        known |= merged
        known |= {piece: b"".join(map(merged.__getitem__, found)) for piece, found in words.items()}
        ids = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in cut]
        for piece in merged.keys() | words.keys():
            if len(piece) > self.short:
                del known[piece]
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def read_byte_pairs(tokenizer_file: str) -> BytePairs:
    """The encoder of a vocabulary file; one for each Python worker, so that it remembers words across tasks."""
    with open(tokenizer_file, encoding="utf-8") as lines:
        stored = json.load(lines)
    splits = stored["pre_tokenizer"]
    if stored.get("normalizer") or splits["type"] != "ByteLevel" or splits["add_prefix_space"]:
        raise ValueError(f"{tokenizer_file} holds no plain byte-level vocabulary")
    letters = byte_letters()

    def as_bytes(token: str) -> bytes:
        return bytes(letters[letter] for letter in token)

    return BytePairs(
        {as_bytes(token): number for token, number in stored["model"]["vocab"].items()},
        {as_bytes("".join(pair)): rank for rank, pair in enumerate(stored["model"]["merges"])},
        {token["content"]: token["id"] for token in stored["added_tokens"]})


def encode_all(pairs: BytePairs, texts: list[str]) -> Iterator[np.ndarray]:
    """The token ids of each text; only some texts are in work at a time."""
    for at in range(0, len(texts), TOGETHER):
        yield from pairs.encode(texts[at:at + TOGETHER])


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """The token ids of a text column as an array; none for a null or empty text.

    ``tokenizer_file`` is read on the executors.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = read_byte_pairs(tokenizer_file)
        for texts in batches:
            yield pd.Series(list(encode_all(pairs, texts.fillna("").tolist())), dtype=object)

    return ids(text)


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """The text of a column of token ids; a null array is an empty text.

    An id that the vocabulary lacks makes the job fail.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = read_byte_pairs(tokenizer_file)
        for arrays in batches:
            yield pd.Series(["" if ids is None else pairs.decode(ids.tolist()) for ids in arrays], dtype=object)

    return texts(ids)
