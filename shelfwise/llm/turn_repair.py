"""Repair of the order of turns in conversations, at the least cost.

A conversation should be an optional system turn, then user and assistant in
turn, ending with the assistant. Every turn is kept, given another role or
deleted, and empty turns can be put in between. What a turn costs depends only
on its role and its fault, so equal neighbours form runs. The cheapest cost of
a run is its min-plus transition matrix raised to the run's length, taken from
cached binary powers; the choices are then unrolled from the same halves.

Conversations are cut into pieces where they are long, or lie across tasks. The
transition costs of all pieces of one conversation tell what each piece has to
reckon with after its end, so that no task holds more than a piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved

KEEP, DELETE, INSERT, REROLE, TRUNCATED = 0, 3, 2, 2, 1
#: Turns and characters after which a conversation is cut into another piece.
PIECE_TURNS = 4096
PIECE_CHARACTERS = 1 << 24
WHITE_SPACE = " \t\n\v\f\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next user or assistant turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What inserting the missing turns costs at the end.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 50
#: Symbol of a turn that has to go.
FAULTY = "x"

Costs = tuple[int, ...]


def _kept(state: int, symbol: str) -> int | None:
    """The state after keeping the turn, or None if its role does not fit."""
    role = symbol.lower()
    if role == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if role == {USER: "u", ASSISTANT: "a"}[NEXT[state]] else None


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn, by letter."""
    yield "D", DELETE, state
    if symbol != FAULTY:
        extra = TRUNCATED if symbol.isupper() else 0
        if (after := _kept(state, symbol)) is not None:
            yield "K", KEEP + extra, after
        yield "R", REROLE + extra, NEXT[state]


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Costs from each state to each other over 2 ** exponent turns with this symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half)
    rows = []
    for start in range(4):
        row, state, paid = [NEVER] * 4, start, 0
        for _ in range(3):  # more than two inserted turns lead to a state reached before
            for _, cost, after in _edits(symbol, state):
                row[after] = min(row[after], paid + cost)
            state, paid = NEXT[state], paid + INSERT
        rows.append(tuple(row))
    return tuple(rows)


@lru_cache(maxsize=100_000)
def _before(symbol: str, count: int, after: Costs) -> Costs:
    """The least cost from each state before a run, given those after it."""
    exponent = 0
    while count:
        if count & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in _power(symbol, exponent))
        count >>= 1
        exponent += 1
    return after


@lru_cache(maxsize=100_000)
def _choices(symbol: str, count: int, state: int, after: Costs) -> tuple[str, int]:
    """Letters of the cheapest edits of a run, the least of equal ones, and the state they lead to."""
    if count > 1:
        rest = count // 2
        first, state = _choices(symbol, count - rest, state, _level(_before(symbol, rest, after))[0])
        second, state = _choices(symbol, rest, state, after)
        return first + second, state
    costs, letters = _before(symbol, 1, after), ""
    while True:
        found = {letter: to for letter, cost, to in _edits(symbol, state) if cost + after[to] == costs[state]}
        if "D" not in found and INSERT + costs[NEXT[state]] == costs[state]:
            letters, state = letters + "I", NEXT[state]
            continue
        letter = min(found)
        return letters + letter, found[letter]


def _level(costs: Costs) -> tuple[Costs, int]:
    """Costs less their least, and that least: only differences decide, and few of them occur."""
    least = min(costs)
    return tuple(c - least for c in costs), least


def _runs(symbols: Iterable[str], copies: Iterable[int]) -> list[tuple[str, int]]:
    """Equal neighbours collapsed; further copies of a turn have to go."""
    runs: list[tuple[str, int]] = []
    for symbol, count in zip(symbols, copies):
        for own, times in ((symbol, 1), (FAULTY, count - 1)):
            if runs and runs[-1][0] == own:
                times += runs.pop()[1]
            if times:
                runs.append((own, times))
    return runs


def _costs_after(runs: list[tuple[str, int]], after: Costs) -> list[Costs]:
    """The least costs from each state before all runs, then after each of them."""
    found = [after]
    for symbol, count in reversed(runs):
        level, least = _level(found[-1])
        found.append(tuple(c + least for c in _before(symbol, count, level)))
    return found[::-1]


def _transitions(runs: list[tuple[str, int]]) -> list[int]:
    """Costs from each state before the runs to each after them, row by row."""
    to = [_costs_after(runs, tuple(0 if i == end else NEVER for i in range(4)))[0] for end in range(4)]
    return [min(to[end][start], NEVER) for start in range(4) for end in range(4)]


#: What is known of each different turn: ``copies`` of equal turns count once, ``symbol`` is its role's initial.
TURN = {"turn": pa.int64(), "role": pa.string(), "text": pa.string(), "copies": pa.int64(), "symbol": pa.string(), "fault": pa.string()}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class _Conversation:
    """A conversation under repair, piece by piece."""

    def __init__(self) -> None:
        self.state, self.audit, self.digest, self.separator = START, [], hashlib.sha256(), ""
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first = self.latest = self.initial = None

    def _count(self, turn: int | None, role: str, copies: int, fault: str | None) -> None:
        if turn is not None and turn != self.latest:
            # All numbers but the first between two different turns are missing.
            self.counts["gaps"] += 0 if self.latest is None else turn - self.latest - 1
            self.latest = turn
        if fault:
            self.counts[fault] += 1
        self.counts["blank" if fault == "blank" else "duplicate"] += copies - 1
        if self.initial is not None:
            self.counts["illegal"] += self.initial + role[:1] not in ("su", "ua", "au")
        self.counts["illegal"] += copies - 1
        self.initial = role[:1]

    def repair(self, piece: dict[str, list], after: Costs, last: bool) -> tuple[str, list[dict[str, str]]]:
        """Edits of the next piece, given the least costs after it, and the turns they leave."""
        for row in zip(piece["turn"], piece["role"], piece["copies"], piece["fault"]):
            self._count(*row)
        runs = _runs(piece["symbol"], piece["copies"])
        costs = _costs_after(runs, after)
        if not self.audit:
            self.counts["cost"] = costs[0][START]
        letters, state = [], self.state
        for (symbol, count), rest in zip(runs, costs[1:]):
            chosen, state = _choices(symbol, count, state, _level(rest)[0])
            letters.append(chosen)
        edits = "".join(letters) + "I" * (END[state] // INSERT * last)
        self.audit.append(edits)
        turns = self._apply(edits, piece["role"], piece["text"], piece["copies"])
        for turn in turns:
            self.digest.update(f"{self.separator}{turn['role']}:{turn['text']}".encode())
            self.separator = "\n"
        return edits, turns

    def _apply(self, edits: str, roles: list[str], texts: list[str], copies: list[int]) -> list[dict[str, str]]:
        turns, at = [], 0

        def add(role: str | None, text: str) -> None:
            self.state = SYSTEM if role and role[0] == "s" else NEXT[self.state]
            turns.append({"role": role or ROLES[self.state], "text": text})

        for role, text, count in zip(roles, texts, copies):
            while edits[at] == "I":
                add(None, "")
                at += 1
            if edits[at] != "D":
                add(role if edits[at] == "K" else None, text)
            at += count  # all further copies are deleted
        for _ in edits[at:]:
            add(None, "")
        return turns


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _cut(most: int):
    """Pieces of up to ``most`` turns of a task's conversations, whose turns come in order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        turns: list[tuple] = []
        done: list[tuple] = []
        key = schema = None
        number = characters = waiting = 0
        # The first and the last conversation of a task may have turns in other tasks.
        whole = False

        def close() -> None:
            columns = [list(c) for c in zip(*turns)]
            costs = None if whole else _transitions(_runs(columns[4], columns[3]))
            done.append((key, part, number, whole, costs, *columns))
            turns.clear()

        for batch in batches:
            keys, *columns = (batch.column(batch.schema.get_field_index(c)) for c in ("key", *TURN))
            lists = [(n, pa.list_(t)) for n, t in TURN.items()]
            schema = pa.schema([("key", keys.type), ("part", pa.int32()), ("piece", pa.int32()), ("whole", pa.bool_()), ("costs", pa.list_(pa.int64())), *lists])
            for own, *turn in zip(keys.to_pylist(), *(c.to_pylist() for c in columns)):
                new = own != key
                if turns and (new or len(turns) >= most or characters > PIECE_CHARACTERS):
                    whole = whole and new
                    close()
                    number, characters, whole = number + 1, 0, new
                key = own
                turns.append(tuple(turn))
                characters += len(turn[2])
                waiting += len(turn[2]) + 100
                if waiting > PIECE_CHARACTERS and done:
                    yield _batch(done, schema)
                    done.clear()
                    waiting = 0
        if turns:
            whole = False
            close()
            yield _batch(done, schema)

    return rows


def _look_ahead(pieces: pd.DataFrame) -> pd.DataFrame:
    """The least costs after each piece of one conversation."""
    pieces = pieces.sort_values(["part", "piece"], ascending=False)
    after, found = END, []
    for costs in pieces["costs"]:
        found.append(list(after))
        after = tuple(min(int(costs[4 * s + e]) + after[e] for e in range(4)) for s in range(4))
    return pieces[["part", "piece"]].assign(after=found, last=[True] + [False] * (len(found) - 1))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired pieces; those of one conversation follow each other."""
    conversation = _Conversation()
    for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
        done = []
        for piece in batch.to_pylist():
            edits, turns = conversation.repair(piece, tuple(piece["after"]), piece["last"])
            report = [None] * (len(COUNTS) + 2)
            if piece["last"]:
                report = [*conversation.counts.values(), "".join(conversation.audit), conversation.digest.hexdigest()]
                conversation = _Conversation()
            done.append((piece["key"], piece["part"], piece["piece"], edits, turns, *report))
        text = pa.string()
        turns = pa.list_(pa.struct([("role", text), ("text", text)]))
        schema = pa.schema(
            [("key", batch.schema.field("key").type), ("part", pa.int32()), ("piece", pa.int32()), ("edits", text), ("turns", turns)]
            + [(c, pa.int64()) for c in COUNTS] + [("audit", text), ("repaired_sha256", text)]
        )
        yield _batch(done, schema)


def with_faults(turns: DataFrame) -> DataFrame:
    """Different turns of all conversations with their ``copies``, first ``fault`` and ``symbol``.

    ``turns`` has the columns key, turn, role and text, none of the last two null.
    """
    turns = turns.groupBy("key", "turn", "role", "text").agg(F.count("*").alias("copies"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    number = F.struct("turn")  # in a struct, null comes before all numbers
    seen = turns.groupBy(F.col("key").alias("in"), F.col("role").alias("by"), digest.alias("digest"))
    seen = seen.agg(F.min(number).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    turns = turns.join(seen, F.col("key").eqNullSafe(F.col("in")) & (F.col("role") == F.col("by")) & (digest == F.col("digest")), "left")
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(written == "", "blank")
        .when(number > F.col("first"), "duplicate")
        .when(~F.substring(written, -1, 1).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    turns = turns.withColumn("fault", fault)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), FAULTY).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    return turns.select("key", "turn", "role", "text", "copies", symbol.alias("symbol"), "fault")


def repair_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Pieces of all conversations, repaired: ``turns`` that are left and ``edits``, a letter for each.

    K keeps a turn, D deletes it, R gives it the other role and I inserts an empty
    one. Blank turns and those whose role and text came before have to go; turns
    that do not end a sentence cost more. Most conversations are one piece; ``part``
    and ``piece`` order them. The last piece also has the conversation's numbers of
    missing turns (``gaps``), ``blank``, ``duplicate`` and ``truncated`` turns and
    ``illegal`` neighbours, the ``cost``, all edits as ``audit`` and the SHA-256 of
    the repaired ``role:text`` lines; elsewhere these are null.

    Turns are ordered by number, null first, then by role and text. A null role or
    text counts as empty; an empty table gives no rows.
    """
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("role", role), ("text", text))],
    )
    kind = rows.schema["key"].dataType.simpleString()
    ordered = with_faults(rows).repartitionByRange("key", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("key", "turn", "role", "text")
    lists = ", ".join(f"{n} array<{'bigint' if t == pa.int64() else 'string'}>" for n, t in TURN.items())
    pieces = saved(ordered.mapInArrow(_cut(piece_turns), f"key {kind}, part int, piece int, whole boolean, costs array<bigint>, {lists}"), "conversation-pieces")
    whole = pieces.filter("whole").withColumns({"after": F.lit(list(END)).cast("array<bigint>"), "last": F.lit(True)})
    split = pieces.filter("not whole")
    ahead = split.select("key", "part", "piece", "costs").groupBy("key").applyInPandas(_look_ahead, "part int, piece int, after array<bigint>, last boolean")
    # Pieces of one conversation pass through one task in order, one at a time.
    split = split.join(ahead, ["part", "piece"]).repartition("key").sortWithinPartitions("key", "part", "piece")
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    repaired = whole.unionByName(split).mapInArrow(
        _repair, f"key {kind}, part int, piece int, edits string, turns array<struct<role:string,text:string>>, {counts}, audit string, repaired_sha256 string"
    )
    return repaired.withColumnRenamed("key", key)
