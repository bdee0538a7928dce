"""Operators on the structure of conversations, against brute force. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from cinemetrics.llm import conversation_repair
from cinemetrics.llm import prefix_trie as tries
from cinemetrics.llm.queries import conversation_trie, repaired_conversations

TURNS = "conv_id long, turn long, role string, text string, node string, position int"
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def table(spark, rows):
    """Turns in a mixed order, with columns whose names clash with the operators' own."""
    rows = [(*row, "n", 7) for row in rows]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def trie_of(conversations):
    """All nodes by walking through every beginning of every conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        found = members[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(found) - 1) * words
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        rows.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tries, "STRETCH", 2)  # so that stretches of a conversation are joined
    pick = random.Random(2)
    conversations = {1: [("user", "a b")] * 40, 2: [("user", "a b")] * 16, 3: [("user", "a b")] * 39 + [("user", "c")],
                     70_000: [("user", "a b")] * 40, 5: [], 6: [("", "")], 7: [("use", "r a b")]}
    for conv_id in range(100, 160):
        conversations[conv_id] = [(pick.choice(["user", "assistant"]), pick.choice(["x", "y\x0bz "]))
                                  for _ in range(pick.randint(1, 20))]
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(table(spark, [*rows, (None, 1, "user", "no conversation")]), ids)
    assert found.columns == NODE
    assert sorted(map(tuple, found.collect()), key=str) == trie_of(conversations)


def test_trie_of_no_conversations(spark):
    assert conversation_trie(table(spark, [(1, 0, "user", "a")]).limit(0)).count() == 0


def cheapest_edits(turns):
    """``cost, letters, turns`` of the cheapest edits, by a search through all of them in order of cost and letters."""
    done, heap = set(), [(0, "", 0, "", ())]
    while True:
        cost, letters, at, last, made = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, letters, made
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, letters + "I", at, role[0], (*made, (role, ""))))
        if at < len(turns):
            own, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last, made))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(heap, (cost + 2, letters + "R", at + 1, role[0], (*made, (role, text))))
                if own[:1] == role[0] or last == "" and own[:1] == "s":
                    heapq.heappush(heap, (cost, letters + "K", at + 1, own[0], (*made, (own, text))))


def report_on(conv_id, turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        found.append((role, text, fault))
        seen.add((role, text))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, letters, made = cheapest_edits(found)
    return (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == fault for _, _, f in found) for fault in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:])),
            cost, letters, hashlib.sha256("\n".join(map(":".join, made)).encode()).hexdigest())


def test_repair_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "CHUNK", 3)  # so that chunks depend on each other
    pick = random.Random(3)
    conversations = {1: [(None, "user", "a.")] * 9 + [(3, "user", "b.")], 2: [(0, "system", "s.")], 3: [],
                     4: [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(30)],
                     5: [(7, "", "x?"), (9, "tool", "a\x0b")], 6: [(None, "", "")]}
    for conv_id in range(10, 70):
        conversations[conv_id] = sorted(
            (pick.randint(0, 30), pick.choice(["system", "user", "user", "assistant", "assistant", ""]),
             pick.choice(["", "\n", "a.", "b! ", f"{pick.random()}", f"{pick.random()}?", f"{pick.random()}."]))
            for _ in range(pick.randint(1, 25)))
    rows = [(c, turn, role or None, text or None) for c, turns in conversations.items() for turn, role, text in turns]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = repaired_conversations(table(spark, rows), ids)
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(report_on(*item) for item in conversations.items())


def test_repair_of_no_conversations(spark):
    none = table(spark, [(1, 0, "user", "a")]).limit(0)
    assert repaired_conversations(none, none).count() == 0
