"""Packed sequences hold every token once and respect all limits."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from vitrina.llm import packing


def test_round_trip(docs, nothing):
    path, limits = packing.default_tokenizer(), packing.Limits(tokens=256, segments=5, loss_tokens=240)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, limits).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.length * 4 == len(row.ids)
        whole[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc in docs.collect():
        parts = sorted(whole[doc.doc_id], key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, packing.END]
        assert {row.doc_tokens for row in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda row: row.offset)
        lengths = [row.length for row in parts]
        assert [row.offset for row in parts] == [sum(lengths[:i]) for i in range(len(parts))]
        assert sum(lengths) <= 256 and len(parts) <= 5 and sum(lengths) - len(parts) <= 240
    assert packing.pack(nothing, path).count() == 0


def test_pieces_are_cut_where_whole_ones_leave_room(spark):
    """Two long documents never share a sequence whole, and the short ones can't fill what they leave."""
    texts = [("the " * (2099 if i % 3 == 0 else 299),) for i in range(600)]
    frame = spark.createDataFrame([(i, *text) for i, text in enumerate(texts)], "doc_id long, text string").coalesce(1)
    rows = packing.pack(frame, packing.default_tokenizer()).drop("ids").collect()
    tokens = sum(row.length for row in rows)
    assert tokens == 200 * 2100 + 400 * 300
    assert len({row.sequence_id for row in rows}) <= 1.01 * tokens / 4096 + 1


def test_words_are_encoded_as_in_their_text():
    encoder = packing.Encoder(packing.default_tokenizer())
    texts = ["It's 12.5, ok. o.k., ﬁn.\u00a0\u0301x <|endoftext|>. É.,\x1c a!. b", "THE END.\nThe end,\tthe. .", "'s.", ""]
    want = [one.ids for one in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == want


def test_random_texts_are_encoded_as_by_the_tokenizer():
    """Made-up texts of letters, marks and spaces that are easily told apart wrongly."""
    encoder, pick = packing.Encoder(packing.default_tokenizer()), random.Random(1)
    signs = "a|B|é|É|İ|Σ|ς|ß|'s|'|’|1|½|汉|_|-|.|,| |\n|e\u0301|\u0301|ǅ|ю|\u212a|\u200b|\xa0|ﬁ|ª|º|\x85|…|\x1c|the|tion".split("|")
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(1, 12))) for _ in range(5000)] + ["x" * 63 + "é", "x" * 65, "é" * 64]
    want = [one.ids for one in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == want


def test_placement_is_complete_and_within_limits():
    pick, limits = np.random.default_rng(3), np.array([100, 6, 60])
    tokens = pick.integers(1, 60, 400)
    sizes = np.stack([tokens, np.ones(400, int), pick.integers(0, tokens + 1)], axis=1)
    groups = packing.place(sizes, limits)
    assert sorted(item for group in groups for item in group) == list(range(400))
    assert all((sizes[group].sum(axis=0) <= limits).all() for group in groups)
    assert len(groups) <= 1.1 * max(sizes.sum(axis=0) / limits) + 2
