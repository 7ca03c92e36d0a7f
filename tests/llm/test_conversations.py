"""Repair and prefix trie of made-up conversations, against brute force."""

from __future__ import annotations

import collections
import hashlib
import heapq
import random

import pytest

from shelfwise.llm import turn_repair, turn_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, part string, hashes int"
END_MARKS = ".!?"


def _rows():
    """Made-up turns with faults, repeats, nulls, other roles, one long conversation and one of equal turns."""
    draw = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and then", "ok. ", "", " \n", None, "Long. text", "É.", "a.b"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    rows = [
        (c, None if draw.random() < 0.05 else t + draw.choice([0, 0, 0, 2]), draw.choice(roles), draw.choice(texts))
        for c in range(60)
        for t in range(draw.randint(1, 9))
    ]
    rows += [(100, t, draw.choice(["user", "assistant"]), f"line {t}{draw.choice(['.', ''])}") for t in range(300)]
    rows += [(101, 1, "user", "Same.")] * 50 + [(101, t, "user", "Same.") for t in range(20)]
    return [(*r, "x", "y", 1) for r in rows]


def _in_order(rows):
    turns = collections.defaultdict(list)
    for c, t, role, text, *_ in rows:
        turns[c].append((t is not None, t or 0, (role or "").encode(), (text or "").encode()))
    return {c: [(t if known else None, r.decode(), x.decode()) for known, t, r, x in sorted(v)] for c, v in turns.items()}


def _cheapest(turns):
    """Search over all edits, the cheapest first and then by letters."""
    faults, seen = [], set()
    for _, role, text in turns:
        written = text.strip(turn_repair.WHITE_SPACE)
        faults.append("blank" if not written else "duplicate" if (role, text) in seen else "truncated" if written[-1] not in END_MARKS else None)
        seen.add((role, text))
    todo, best = [(0, "", 0, "", ())], {}
    while True:
        cost, edits, at, form, left = heapq.heappop(todo)
        if at == len(turns) and (not left or form == "a"):
            break
        if best.setdefault((at, form), (cost, edits)) < (cost, edits):
            continue
        role = "assistant" if form == "u" else "user"
        heapq.heappush(todo, (cost + 2, edits + "I", at, role[0], (*left, (role, ""))))
        if at < len(turns):
            _, own, text = turns[at]
            heapq.heappush(todo, (cost + 3, edits + "D", at + 1, form, left))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                heapq.heappush(todo, (cost + 2 + extra, edits + "R", at + 1, role[0], (*left, (role, text))))
                if own[:1] == role[0] or own[:1] == "s" and not left:
                    heapq.heappush(todo, (cost + extra, edits + "K", at + 1, own[0], (*left, (own, text))))
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest()), list(left)


@pytest.mark.parametrize("piece_turns", [turn_repair.PIECE_TURNS, 3])
def test_repair_is_the_cheapest(spark, piece_turns):
    rows = _rows()
    pieces = turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(4), piece_turns=piece_turns).collect()
    reports = {p.conv_id: tuple(p)[5:] for p in pieces if p.audit is not None}
    turns = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.part, p.piece)):
        turns[p.conv_id] += [(t.role, t.text) for t in p.turns]
    for conversation, own in _in_order(rows).items():
        report, left = _cheapest(own)
        assert reports[conversation] == report
        assert turns[conversation] == left
    assert len(reports) == len({r[0] for r in rows})


def test_repair_of_no_turns(spark):
    assert turn_repair.repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_runs_take_few_steps():
    """Every second turn of a million user turns goes to the assistant; the choices are unrolled from halves."""
    before = turn_repair._choices.cache_info().misses
    letters, state = turn_repair._choices("u", 1_000_000, turn_repair.START, turn_repair._level(turn_repair.END)[0])
    assert turn_repair._choices.cache_info().misses - before < 500
    assert turn_repair._before("u", 1_000_000, turn_repair.END)[0] == 500_000 * turn_repair.REROLE
    assert letters == "KR" * 500_000 and state == turn_repair.ASSISTANT


def _trie(rows, more=()):
    turns = collections.defaultdict(list)
    for c, t, role, text, *_ in rows:
        turns[c].append((t is not None, t or 0, role or "", text or ""))
    found = {c: tuple((r, x) for *_, r, x in sorted(v)) for c, v in turns.items() if c is not None} | {c: () for c in more}
    members, children, below = collections.defaultdict(list), collections.defaultdict(list), {}
    for c in sorted(found):
        for depth in range(len(found[c]) + 1):
            members[found[c][:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node])
    nodes = {(m[0], len(n)): (members[n[:-1]][0] if n else None, len(m), len(children[n]), *below[n]) for n, m in members.items()}
    return nodes, {(m[0], len(n)): [c for c in m if found[c] == n] for n, m in members.items()}


@pytest.mark.parametrize("shard_turns", [turn_trie.SHARD_TURNS, 40])
def test_trie(spark, shard_turns, monkeypatch):
    """Made-up conversations with common beginnings, many equal ones, a long one and some without turns."""
    monkeypatch.setattr(turn_trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(12)
    rows = [(c, t, *draw.choice([("user", "a"), ("user", "é"), (None, None), ("assistant", "")])) for c in range(80) for t in range(draw.randint(1, 5))]
    rows += [(c, t, "user", f"same {t}") for c in range(200, 260) for t in range(3)]
    rows += [(c, t, "user", f"same {t}") for c in (300, 301) for t in range(50)] + [(None, 1, "user", "no id")]
    turns = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(4)
    trie = turn_trie.conversation_trie(turns, turns.select("conv_id").union(spark.range(400, 402).toDF("conv_id")))
    nodes, ends = _trie(rows, (400, 401))
    got = trie.nodes.collect()
    assert len(got) == len(nodes)
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in got} == nodes
    listed = collections.defaultdict(list)
    for r in sorted(trie.ends.collect(), key=lambda r: r.shard):
        listed[r.conv_id, r.depth] += r.members
    assert listed == {n: members for n, members in ends.items() if members}
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in turn_trie.member_digests(trie.ends).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for n, m in listed.items()}


def test_trie_of_no_turns(spark):
    trie = turn_trie.conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0
