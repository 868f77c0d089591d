"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Every turn is kept (K, cost 0), given the role user or assistant (R, 2) or deleted (D, 3), and empty turns can be
inserted (I, 2). Turns without a visible character and turns equal to an earlier one must go; keeping or re-roling a turn
that does not end a sentence adds 1. The cheapest edits win, and of equally cheap ones the first in alphabetical order.

The turns are sorted over the whole cluster, so a conversation of any length is spread over tasks, and every
Arrow batch of sorted turns is solved at once:

1. *Cost.* Each turn is a 4 x 4 table of the least cost from one grammar state to another. Products of these tables
   (sums and minima), over spans that double, give every node (place, state, exit state) its cost to go.
2. *Audit.* The first letter of each node's cheapest edits leads to the next node. Nodes are then ranked by
   audits of 2, 4, 8, ... letters, from the ranks and pointers of half the length. Ranks choose among
   equally cheap exits, and the doubled pointers read off the chosen audit.

A conversation that lies in one batch gives one audit there; one that is cut gives an audit per pair of entry and exit
state, and a fold over its few pieces joins them.

Defined results for odd rows: a null role or text counts as empty; turns without a number come first; turns with equal numbers
are ordered by role and text; repeated rows are duplicates; roles are told apart by their first letter, and a
turn with any other role cannot be kept as it is. Other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import stored

LETTERS = np.frombuffer(b"DIKR", np.uint8)
# Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after inserting or re-roling a turn.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: The state after keeping a turn, by state and role (other, system, user, assistant); -1: not allowed.
KEEP = np.array([[-1, SYSTEM, USER, -1], [-1, -1, USER, -1], [-1, -1, -1, ASSISTANT], [-1, -1, USER, -1]])
DELETE_COST, ROLE_COST, INSERT_COST = 3, 2, 2
#: Empty turns still to be inserted at the end of a conversation, by state.
TRAILING = np.array([0, 2, 1, 0])
CLOSED = 4  # the exit of a piece that ends its conversation
_FAR = 1 << 40
_AUDIT_CELLS = 4_000_000
#: Whether a role may follow another: a user after system or assistant, an assistant after a user.
_FOLLOWS = np.zeros((4, 4), bool)
_FOLLOWS[[1, 2, 3], [2, 3, 2]] = True

_VISIBLE = r"[^\x20\x09-\x0D]"
_ARC = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
_PIECE = (
    "part int, batch int, blank long, duplicate long, truncated long, illegal long, turns long, "
    "first_turn long, last_turn long, first_role int, last_role int, "
    "arcs array<struct<entry:int,exit:int,cost:bigint,audit:string>>"
)
_PIECE_NAMES = ["part", "batch", "blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn", "first_role", "last_role", "arcs"]


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least cost of going through ``a`` and then ``b``, for stacks of cost tables."""
    return np.minimum((a[:, :, :, None] + b[:, None, :, :]).min(axis=2), _FAR)


def costs_to_go(role: np.ndarray, delete: np.ndarray, extra: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Per turn, the least cost from each state before it to each state after the last turn of its piece.

    ``left`` is the number of turns that follow in the piece.
    """
    states = np.arange(4)
    turn = np.full((len(role), 4, 4), _FAR, np.int64)
    free = np.flatnonzero(~delete)
    for state in states:
        turn[free, state, NEXT[state]] = ROLE_COST + extra[free]
        keep = KEEP[state, role[free]]
        can = free[keep >= 0]
        turn[can, state, keep[keep >= 0]] = extra[can]
    turn[:, states, states] = DELETE_COST
    insert = np.full((1, 4, 4), _FAR, np.int64)
    insert[0, states, NEXT], insert[0, states, states] = INSERT_COST, 0
    span = _then(_then(insert, insert), turn)
    step = 1
    while step <= left.max(initial=0):
        more = np.flatnonzero(left >= step)
        span[more] = _then(span[more], span[more + step])
        step *= 2
    return span


class SolvedPieces:
    """The cheapest edits of several pieces of conversations, from and to every grammar state.

    A node is ``(place * 4 + state) * 4 + exit``; a place is before a turn or, once per piece, after its last turn.
    """

    def __init__(self, role: np.ndarray, delete: np.ndarray, extra: np.ndarray, first: np.ndarray):
        n, ends = len(role), np.r_[first[1:], len(role)]
        piece = np.repeat(np.arange(len(first)), ends - first)
        place = np.arange(n) + piece
        cost = np.full((n + len(first), 4, 4), _FAR, np.int64)
        cost[ends + np.arange(len(first))] = np.where(np.eye(4, dtype=bool), 0, _FAR)
        cost[place] = costs_to_go(role, delete, extra, ends[piece] - 1 - np.arange(n))
        self.cost, self.first_place = cost.ravel(), first + np.arange(len(first))

        node = np.arange(cost.size).reshape(cost.shape)
        after, extra, free = node[place + 1], extra[:, None, None], ~delete[:, None, None]
        keep = KEEP[:, role].T
        kept = after[np.arange(n)[:, None], keep]
        target, letter = node.copy(), np.full(cost.shape, -1)
        # From the last letter to the first, so that the first of equally cheap edits stays.
        for edit, to, price, allowed in (
            (3, after[:, NEXT], ROLE_COST + extra, free),
            (2, kept, extra, free & (keep >= 0)[:, :, None]),
            (1, node[place][:, NEXT], INSERT_COST, True),
            (0, after, DELETE_COST, True),
        ):
            best = allowed & (cost[place] < _FAR) & (price + self.cost[to] == cost[place])
            target[place] = np.where(best, to, target[place])
            letter[place] = np.where(best, edit, letter[place])
        self.letter, pointer = letter.ravel(), target.ravel()
        self.pointers, self.rank = [pointer], self.letter + 1
        while (self.letter[pointer] >= 0).any():
            pairs = self.rank * (self.rank.max() + 1) + self.rank[pointer]
            self.rank = np.unique(pairs, return_inverse=True)[1]
            pointer = pointer[pointer]
            self.pointers.append(pointer)

    def audits(self, nodes: np.ndarray, trailing: np.ndarray) -> pa.Array:
        """The edits from each node to its exit, and then ``trailing`` insertions."""
        text, lengths = [], []
        step = max(1, _AUDIT_CELLS >> len(self.pointers))
        for at in range(0, len(nodes), step):
            path = nodes[at : at + step, None]
            for pointer in self.pointers[:-1]:
                path = np.concatenate([path, pointer[path]], axis=1)
            inserted = np.where(np.arange(2) < trailing[at : at + step, None], 1, -1)
            letters = np.concatenate([self.letter[path], inserted], axis=1)
            text.append(LETTERS[letters[letters >= 0]])
            lengths.append((letters >= 0).sum(axis=1))
        where = np.r_[0, np.cumsum(np.concatenate(lengths))].astype(np.int32)
        return pa.StringArray.from_buffers(len(nodes), pa.py_buffer(where), pa.py_buffer(np.concatenate(text)))

    def arcs(self, opened: np.ndarray, closed: np.ndarray) -> pa.Array:
        """Per piece, its cheapest edits for every entry and exit that the rest of the conversation may need.

        A piece that is ``opened`` has its conversation's first turn, a ``closed`` one the last.
        """
        piece, entry, leave = (a.ravel() for a in np.indices((len(opened), 4, 4)))
        node = (self.first_place[piece] * 4 + entry) * 4 + leave
        trailing = np.where(closed[piece], TRAILING[leave], 0)
        cost = self.cost[node] + INSERT_COST * trailing
        use = np.flatnonzero((self.cost[node] < _FAR) & ((entry == START) | ~opened[piece]))
        use = use[np.lexsort((self.rank[node[use]], cost[use], entry[use], piece[use]))]
        group = piece[use] * 4 + entry[use]
        use = use[~closed[piece[use]] | np.r_[True, group[1:] != group[:-1]]]
        leave = np.where(closed[piece], CLOSED, leave)
        columns = [pa.array(entry[use].astype(np.int32)), pa.array(leave[use].astype(np.int32)), pa.array(cost[use])]
        found = pa.StructArray.from_arrays([*columns, self.audits(node[use], trailing[use])], fields=list(_ARC))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(piece[use], np.arange(len(opened) + 1)).astype(np.int32)), found)


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and batch of sorted turns."""
    part, previous = TaskContext.get().partitionId(), None
    for number, batch in enumerate(b for b in batches if b.num_rows):
        turns = pa.Table.from_batches([batch] if previous is None else [previous, batch]).combine_chunks()
        new = ~np.asarray(_equal_to_previous(turns["conv_id"]))
        equal = ~new
        for name in ("turn", "hash", "other_hash"):
            equal &= _equal_to_previous(turns[name])
        if previous is not None:
            new, equal = new[1:], equal[1:]
        opened_first = previous is not None and bool(new[0])
        new[0] = True
        previous = batch.slice(batch.num_rows - 1)

        role, blank, ends, seen = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("role", "blank", "ends", "seen"))
        duplicate = (seen | equal) & ~blank
        truncated = ~(blank | duplicate | ends)
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(new)] - 1
        solved = SolvedPieces(role, blank | duplicate, truncated.astype(np.int64), first)
        opened, closed = np.ones(len(first), bool), np.ones(len(first), bool)
        opened[0], closed[-1] = opened_first, False

        known = batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
        turn = batch.column("turn").fill_null(0).to_numpy()
        new_turn = known & (new | np.r_[True, (turn[1:] != turn[:-1]) | ~known[:-1]])
        least = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), first)
        illegal = ~new & ~np.r_[False, _FOLLOWS[role[:-1], role[1:]]]
        total = lambda flags: pa.array(np.add.reduceat(flags.astype(np.int64), first))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(pa.array(first)),
                pa.array(np.full(len(first), part, np.int32)), pa.array(np.full(len(first), number, np.int32)),
                total(blank), total(duplicate), total(truncated), total(illegal), total(new_turn),
                pa.array(least, mask=~known[last]), pa.array(turn[last], mask=~known[last]),
                pa.array(role[first]), pa.array(role[last]), solved.arcs(opened, closed),
            ],
            names=["conv_id", *_PIECE_NAMES],
        )


def _equal_to_previous(column: pa.ChunkedArray) -> np.ndarray:
    """Whether each value equals the one before it, nulls being equal; the first does not."""
    codes = column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.r_[False, codes[1:] == codes[:-1]]


def _in_order(turns: DataFrame) -> list[Column]:
    return [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _plain(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with their hashes and whether an earlier turn number has the same role and text."""
    number = F.coalesce("turn", F.lit(-(2**63)))
    hashed = turns.withColumns({"hash": F.xxhash64("role", "text"), "other_hash": F.xxhash64("text", F.lit(1), "role")})
    keys = ["conv_id", "hash", "other_hash"]
    again = hashed.groupBy(F.struct(*keys).alias("same")).agg(F.min(number).alias("earliest"), F.max(number).alias("latest"))
    again = stored(again.where("earliest < latest").drop("latest"), "repeated-turns")
    marked = hashed.withColumn("same", F.struct(*keys)).join(again, "same", "left").drop("same")
    return marked.withColumn("seen", F.coalesce(number > F.col("earliest"), F.lit(False)))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` per conversation of ``conv_id, turn, role, text``.

    ``gaps`` counts missing turn numbers, the next three the turns by their first fault, ``illegal`` the neighbours whose
    roles do not follow each other; ``audit`` holds one letter per edit.
    """
    marked = _marked(_plain(turns))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    light = marked.orderBy(*_in_order(marked)).select(
        "conv_id", "turn", "hash", "other_hash", "seen", role.alias("role"),
        (~F.col("text").rlike(_VISIBLE)).alias("blank"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ends"),
    )
    schema = f"conv_id {light.schema['conv_id'].dataType.simpleString()}, {_PIECE}"
    pieces = light.mapInArrow(_solve_batches, schema)
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*_PIECE_NAMES))).alias("pieces"))

    before = lambda i: F.get("pieces", i)
    later = F.slice("pieces", F.lit(2), F.size("pieces"))
    follows = lambda a, b: ((b == 2) & (a != 2) & (a != 0)) | ((a == 2) & (b == 3))
    breaks = F.size(F.filter(later, lambda p, i: ~follows(before(i)["last_role"], p["first_role"])))
    shared = F.size(F.filter(later, lambda p, i: before(i)["last_turn"] == p["first_turn"]))
    total = lambda name: F.aggregate(F.col(f"pieces.{name}"), F.lit(0).cast("long"), lambda a, b: a + b)

    end = lambda cost, audit: F.struct(F.lit(cost).cast("long").alias("cost"), F.lit(audit).alias("audit"))
    ends = [end(INSERT_COST * int(n), "I" * int(n)) for n in TRAILING]

    def joined(rest: Column, piece: Column) -> Column:
        def best(state: int) -> Column:
            arcs = F.filter(piece["arcs"], lambda a: a["entry"] == state)
            return F.array_min(F.transform(arcs, lambda a: F.struct(
                (a["cost"] + rest[a["exit"]]["cost"]).alias("cost"), F.concat(a["audit"], rest[a["exit"]]["audit"]).alias("audit")
            )))

        return F.array(*[best(state) for state in range(4)], end(0, ""))

    solved = F.aggregate(F.reverse("pieces"), F.array(*ends, end(0, "")), joined)[START]
    span = F.array_max("pieces.last_turn") - F.array_min("pieces.first_turn") + 1
    return whole.select(
        "conv_id", F.coalesce(span - (total("turns") - shared), F.lit(0)).alias("gaps"),
        total("blank").alias("blank"), total("duplicate").alias("duplicate"), total("truncated").alias("truncated"),
        (total("illegal") + breaks).alias("illegal"), solved.alias("solved"),
    ).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "solved.cost", "solved.audit")


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply audits to the turns that follow them; reads and writes one batch at a time."""
    audit, at, last, step, system = "", 0, 0, 0, 0
    for batch in batches:
        out: dict[str, list] = {name: [] for name in ("row", "step", "role", "text")}

        def say(row: int, role: str | None, text: str) -> None:
            nonlocal step
            for name, value in zip(out, (row, step, role or ("user", "assistant")[(step - system) % 2], text), strict=True):
                out[name].append(value)
            step += 1

        columns = (batch.column(name).to_pylist() for name in ("is_turn", "role", "text"))
        for row, (is_turn, role, text) in enumerate(zip(*columns, strict=True)):
            if not is_turn:
                # An odd number of turns begins with a system turn, which has no part in the alternation.
                audit, at, last, step = text, 0, len(text.rstrip("I")), 0
                system = (len(audit) - audit.count("D")) % 2
                continue
            while audit[at] == "I":
                say(row, None, "")
                at += 1
            if audit[at] != "D":
                say(row, role if audit[at] == "K" else None, text)
            at += 1
            if at == last:
                for _ in audit[last:]:
                    say(row, None, "")
        ids = batch.column("conv_id").take(pa.array(out["row"], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(out["step"], pa.int64()), pa.array(out["role"], pa.string()), pa.array(out["text"], pa.string())],
            names=["conv_id", "step", "role", "text"],
        )


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, ``conv_id, step, role, text``, by the audits of :func:`plan_repairs`.

    The turns of a conversation follow each other in order within one partition. They pass through as a stream, so a
    long conversation costs time but no memory beyond its audit, one byte per turn.
    """
    turns = _plain(turns)
    audits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    rows = audits.unionByName(turns.withColumn("is_turn", F.lit(True))).repartition("conv_id")
    conv, *rest = _in_order(rows)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, step long, role string, text string"
    return rows.sortWithinPartitions(conv, "is_turn", *rest).mapInArrow(_edit_batches, schema)
