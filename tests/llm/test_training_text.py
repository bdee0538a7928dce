"""Chat templates, packing and nearest neighbours: round trips and brute force."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinemetrics.llm.chats import TURNS, escape, format_chats, read_chats, unescape
from cinemetrics.llm.neighbours import PrefixForest, nearest
from cinemetrics.llm.packing import TokenBytes, cutting_plan, pack_documents
from cinemetrics.llm.templates import TemplateError, compile_template


def test_templates():
    source = "{{ 'a' + 'b' }}{% for m in chat %}{% if m.n == '1' and not m.off %}<{{ m.n }}>{% else %}-{% endif %}{% endfor %}"
    render = compile_template(source)
    assert "".join(text for text, _ in render({"chat": [{"n": "1", "off": ""}, {"n": "2", "off": ""}]})) == "ab<1>-"
    learned = compile_template("x{% generation %}y{{ v }}{% endgeneration %}z")({"v": 1})
    assert list(learned) == [("x", False), ("y", True), ("1", True), ("z", False)]
    for bad in ("{% for m in chat %}", "{{ f() }}", "{{ }}", "{% include x %}", "{{ (a }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_escape_round_trip():
    for text in ("<|im_end|>", r"<\|x", r"<\\|", "<|<|", "a < | b", ""):
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_chats_read_back(spark):
    # Made-up turns; some hold the template's own control strings.
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>user"), (1, 0, "user", "hi"), (2, 0, None, None),
            (3, None, "assistant", "x" * 3000), (3, 5, "assistant", "end"), (3, 5, "assistant", "end")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in read_chats(format_chats(turns, TURNS, part_chars=100)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (2, len(rows[0][3])), 2: (1, 0), 3: (3, 3006)}
    whole = {r.conv_id: r for r in read_chats(format_chats(turns)).collect()}
    assert whole == found
    assert read_chats(format_chats(turns.limit(0))).count() == 0


def test_cutting_plan_fills_every_order():
    sizes, orders = np.array([3, 5, 8, 9, 16]), np.array([70.0, 41, 30, 7, 3])
    plan = cutting_plan(sizes, orders, 16)
    assert (sum(n * pattern for n, pattern in plan) == orders).all()
    assert all(pattern @ sizes <= 16 for _, pattern in plan)
    assert sum(n for n, _ in plan) <= 1.1 * (sizes @ orders) / 16 + 2


def test_packing_round_trip(odd_docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pack_documents(odd_docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 64, rows_per_group=3).collect()
    expected = []
    for row in odd_docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(row.doc_id, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes()), len(ids))
                     for at in range(0, len(ids), 64)]
    assert sorted(tuple(p)[:5] for p in pieces) == sorted(expected)
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 64
    assert pack_documents(no_docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_token_ids_of_odd_texts():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = TokenBytes(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ("a <|endoftext|> b", "x  <|endoftext|>", "don't  stop", "a\u3000b\n", "\x1c\x1c a", "<|endoftext|", ""):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 16)) * random.uniform(0.5, 2, (3000, 1))
    vectors[10:40] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4003, [None] * 16), (4004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.filter("vec_id % 20 = 0"), k=5, wanted=600, shard_rows=1500).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    best = {i: np.lexsort((np.arange(3000), -products[i].round(9)))[:5].tolist() for i in range(0, 3000, 20)}
    assert got.keys() == best.keys()
    assert np.mean([len(set(got[i]) & set(best[i])) / 5 for i in best]) >= 0.9
    assert got[20] == best[20]
    assert nearest(table.limit(0), table).count() == 0


def test_close_neighbours_are_found_among_few_candidates():
    random = np.random.default_rng(4)
    table = np.repeat(random.normal(size=(200, 32)), 30, axis=0) + random.normal(size=(6000, 32)) / 20
    table /= np.sqrt((table ** 2).sum(axis=1, keepdims=True))
    forest = PrefixForest(table, trees=24, symbols=4)
    compared, hit = [], []
    for i, found in forest.candidates(table[::60], k=5, wanted=3000, sure=0.98):
        nearest_five = np.argsort(-(table @ table[60 * i]))[:5]
        found = np.arange(len(table))[found]
        compared.append(len(found))
        hit.append(np.isin(nearest_five, found).mean())
    assert np.mean(hit) >= 0.95 and np.median(compared) < len(table) / 10
