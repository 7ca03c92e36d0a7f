"""Packing of whole texts: ids of the tokenizers library, whole documents, few sequences."""

from __future__ import annotations

import collections
import functools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import best_fit, token_ids


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("kind, name", [(token_ids.ByteLevelIds, "byte_bpe_50k.json"), (token_ids.LowerCaseIds, "word_bpe_49k.json")])
def test_ids_are_those_of_the_tokenizer(kind, name):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    encoder, tokenizer = kind(definition, 2), Tokenizer.from_str(definition)
    draw = random.Random(13)
    parts = ["a", "The", "ing", " ", "  ", "\n", "\t", "é", "İ", "ß", "µ", "語", "😀", "1", "!", "'s", "\x0b", "\r", "\x1c", "\x1d", "\x85", "\xa0", "\u3000", "​",
             "<|endoftext|>", "<|EndOfText|>", ".", ",", "\u0301", "Å", "\u212b", "'"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(20_000)] + ["a" * 5000, " " * 500, "x\n\n y ", None]
    texts += ["ADALETİ.", "DEVLETİ, VE", "e\u0301. x", "É, x"]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)).to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def _least_sequences(sizes, length):
    """The fewest sequences that hold all texts, by trying every sequence for each text."""

    @functools.cache
    def least(left, rooms):
        if not left:
            return len(rooms)
        size, rest = left[0], left[1:]
        tries = [least(rest, tuple(sorted([*rooms[:i], rooms[i] - size, *rooms[i + 1 :]]))) for i in range(len(rooms)) if rooms[i] >= size and rooms[i] not in rooms[:i]]
        return min([*tries, least(rest, tuple(sorted([*rooms, length - size])))])

    return least(tuple(sorted(sizes, reverse=True)), ())


def test_plans_are_good_and_need_no_texts():
    draw = random.Random(14)
    for _ in range(60):
        length = draw.choice([12, 20, 30])
        sizes = [draw.randint(length // 3 + 1, length - 1) for _ in range(8)]  # pairs only: the matching is exact
        assert best_fit.Plan(collections.Counter(sizes), length).total == _least_sequences(sizes, length)
        sizes = [draw.randint(1, length - 1) for _ in range(8)]
        assert best_fit.Plan(collections.Counter(sizes), length).total <= _least_sequences(sizes, length) + 1
    counts = {size: draw.randint(1, 10**9) for size in range(1, 1024)}
    plan = best_fit.Plan(counts)
    tokens, halves = sum(s * n for s, n in counts.items()), sum(n for s, n in counts.items() if s > 512)
    assert plan.total <= 1.01 * max(tokens / 1024, halves) and len(plan.sizes) < 20_000


def test_packing(spark, definition):
    """Made-up texts: empty, null, long, of exactly one sequence, and with clashing column names."""
    from tokenizers import Tokenizer

    draw = random.Random(15)
    texts = [" ".join(draw.choices(["one", "two,", "three", "élan"], k=draw.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "a" + " a" * 30, "a" + " a" * 31, "a" + " a" * 62, "a" + " a" * 500]
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)] + [(None, "no id", "x", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string, short int, ids string").repartition(5)
    pieces = best_fit.pack_whole_texts(docs, definition, length=32).collect()
    tokenizer = Tokenizer.from_str(definition)
    own, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        own[p.doc_id].append((p.piece, p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for i, text, *_ in rows:
        parts = sorted(own[i])
        ids = np.frombuffer(b"".join(x for *_, x in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, best_fit.END_TOKEN]
        assert [p for p, *_ in parts] == list(range(-(-len(ids) // 32)))
        assert [s for _, s, _ in parts] == [0, *range(len(ids) % 32 or 32, len(ids), 32)]
    for parts in sequences.values():
        place = 0
        for offset, size in sorted(parts):
            assert offset == place
            place += size
        assert place <= 32
    tokens = sum(len(p.ids) // 4 for p in pieces)
    assert len(sequences) <= 1.1 * tokens / 32 + 1
    assert best_fit.pack_whole_texts(docs.limit(0), definition).count() == 0
