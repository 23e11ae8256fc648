"""Repairing the structure of conversations: the cheapest edits that make user and assistant alternate.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn.  Turns are kept, given another role, deleted, or put in empty; each edit has a cost, and the
cheapest edits are found by dynamic programming over the turns.

Rows are dealt out by conversation and sorted by turn, so that a task reads one conversation after the
other in Arrow batches.  Only the state of the program travels from batch to batch: the cost of each
place in the pattern and the order of the edits that lead there.  Costs count from the cheapest place,
so there are few different states, and each is worked out once.  What a turn did to the state is one
number; these, and the turns themselves, wait in a spool that goes to disk when a conversation is large.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import pickle
import tempfile
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit, and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
STEPS_READ = 1 << 16  # from the spool at a time
ROWS_WRITTEN = 1_000
SPOOL_BYTES = 16 << 20  # of a conversation in memory; more is on disk while the task reads it
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"

#: Places in the pattern: nothing yet, after a system turn, after a user turn, after a pair.
NOTHING, SYSTEM, USER, PAIR = range(4)
COMPLETE = (NOTHING, PAIR)
NEXT = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", PAIR), PAIR: ("user", USER)}
AFTER = {"user": "assistant", "assistant": "user"}
#: What can happen to a turn: how many turns are put in before it, and its own edit.
EDITS = ["I" * more + own for more in range(3) for own in "DKR"]
REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

Turn = tuple[str | None, str, str, str | None]  # number, role, text, fault
State = tuple[tuple[int, int, int], ...]  # (place, cost, order of its edits) of every place that can be reached


def moves(place: int, initial: str, fault: str | None) -> Iterator[tuple[int, str, int]]:
    """(cost, edits, next place) for one turn: turns put in before it, then what happens to it."""
    for more in range(3):
        edits = "I" * more
        cost = INSERT * more
        yield cost + DELETE, edits + "D", place
        if fault not in (BLANK, DUPLICATE):
            stay = cost + TRUNCATED * (fault == CUT)
            role, after = NEXT[place]
            if initial == role[0]:
                yield stay + KEEP, edits + "K", after
            if initial == "s" and place == NOTHING:
                yield stay + KEEP, edits + "K", SYSTEM
            yield stay + REROLE, edits + "R", after
        place = NEXT[place][1]


class Program:
    """The dynamic program, as an automaton whose states are made when they are first met."""

    BEGIN: State = ((NOTHING, 0, 0),)

    def __init__(self) -> None:
        self.states: list[State] = [self.BEGIN]
        self.number = {self.BEGIN: 0}
        self.steps: dict[tuple[int, str, str | None], int] = {}
        self.taken: list[tuple[int, int, dict[int, tuple[int, str]]]] = []  # next state, cost, edits by place

    def step(self, state: int, initial: str, fault: str | None) -> int:
        """The number of the step that a turn takes from a state."""
        key = (state, initial if initial in ("s", "u", "a") else "", fault)
        if key not in self.steps:
            best: dict[int, tuple[int, int, str, int]] = {}
            for place, cost, order in self.states[state]:
                for more, edits, after in moves(place, *key[1:]):
                    found = (cost + more, order, edits, place)
                    best[after] = min(best.get(after, found), found)
            least = min(x[0] for x in best.values())
            # edits that lead to different places differ before either ends, so their order lasts
            order = {x: k for k, x in enumerate(sorted(best, key=lambda x: best[x][1:3]))}
            after = tuple((x, best[x][0] - least, order[x]) for x in sorted(best))
            if after not in self.number:
                self.number[after] = len(self.states)
                self.states.append(after)
            self.steps[key] = len(self.taken)
            self.taken.append((self.number[after], least, {x: (v[3], v[2]) for x, v in best.items()}))
        return self.steps[key]

    def end(self, state: int) -> tuple[int, int, str]:
        """Cost, place and last edits of the cheapest end: turns are put in until the pattern is complete."""
        found = []
        for place, cost, order in self.states[state]:
            at, more = place, ""
            while at not in COMPLETE:
                at, more = NEXT[at][1], more + "I"
            found.append((cost + INSERT * len(more), order, more, place))
        cost, _, more, place = min(found)
        return cost, place, more



class Conversation:
    """One conversation while it is read: counts, a spool of its turns, and a spool of the steps they took."""

    def __init__(self, program: Program) -> None:
        self.program, self.state, self.cost = program, 0, 0
        self.faults: Counter = Counter()
        self.first = self.last = self.role = None
        self.numbers = self.illegal = 0
        self.turns = tempfile.SpooledTemporaryFile(SPOOL_BYTES)
        self.steps = tempfile.SpooledTemporaryFile(SPOOL_BYTES)

    def add(self, rows: list[Turn]) -> None:
        taken = array("I")
        for number, role, _, fault in rows:
            taken.append(self.program.step(self.state, role[:1], fault))
            self.state, cost, _ = self.program.taken[taken[-1]]
            self.cost += cost
            self.faults[fault] += 1
            self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
            self.role = role
            if number is not None and number != self.last:
                self.first, self.last = self.first or number, number
                self.numbers += 1
        self.steps.write(taken.tobytes())
        pickle.dump(rows, self.turns, pickle.HIGHEST_PROTOCOL)

    @property
    def gaps(self) -> int:
        """How many numbers are missing between the first and the last turn."""
        return int(self.last) - int(self.first) + 1 - self.numbers if self.numbers else 0

    def repaired(self) -> Iterator[tuple[str, Turn]]:
        """Every edit in order with its turn; one that was put in has no turn number and an empty text.

        Also completes ``cost``.
        """
        cost, place, last = self.program.end(self.state)
        self.cost += cost
        chosen = bytearray()
        width, at = array("I").itemsize, self.steps.tell()
        while at:
            before = max(0, at - width * STEPS_READ)
            self.steps.seek(before)
            block = array("I")
            block.frombytes(self.steps.read(at - before))
            for number in reversed(block):
                place, edits = self.program.taken[number][2][place]
                chosen.append(EDITS.index(edits))
            at = before
        chosen.reverse()
        self.turns.seek(0)
        role, done = "user", 0
        while done < len(chosen):
            for turn in pickle.load(self.turns):
                edits = EDITS[chosen[done]]
                done += 1
                for _ in edits[:-1]:
                    yield "I", (None, role, "", None)
                    role = AFTER[role]
                if edits[-1] == "R":
                    turn = (turn[0], role, *turn[2:])
                yield edits[-1], turn
                if edits[-1] != "D" and turn[1][:1] != "s":
                    role = AFTER[role]
        for _ in last:
            yield "I", (None, role, "", None)
            role = AFTER[role]


def conversations(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str | None, Conversation]]:
    """Each conversation of a partition sorted by conv_id, once all its rows are read."""
    program, name, current = Program(), None, None
    for batch in batches:
        ids = batch["conv_id"].tolist()
        rows = list(zip(*(batch[x].tolist() for x in ("turn", "role", "text", "fault"))))
        start = 0
        while start < len(ids):
            if current is None or ids[start] != name:
                if current is not None:
                    yield name, current
                name, current = ids[start], Conversation(program)
            stop = start + 1
            while stop < len(ids) and ids[stop] == name:
                stop += 1
            current.add(rows[start:stop])
            start = stop
    if current is not None:
        yield name, current


def read_in_order(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault of every turn, conversation by conversation, in order.

    Turns without a number come first; turns with the same number are in order of role and text.  Null
    roles and texts are empty, and rows without a conv_id are one conversation.  A turn is ``blank``
    without anything but white space, else a ``duplicate`` if its role and text stood earlier in the
    conversation, else ``truncated`` if it doesn't end with ``.``, ``!`` or ``?``.
    """
    plain = rows.select("conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("again"), DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT))
    # as text, since pandas would turn whole numbers beside nulls into floating ones
    return (plain.withColumn("again", earlier).sortWithinPartitions("conv_id", "turn", "role", "text", "again")
            .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", fault.alias("fault")))


def repair(rows: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest edits: conv_id, turn (from 0), role, text and edit.

    ``edit`` is K (kept), R (given another role) or I (put in, with an empty text).  Conversations of
    which nothing is left have no rows.  See ``read_in_order`` for odd rows.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, found in conversations(batches):
            kept = ((edit, turn) for edit, turn in found.repaired() if edit != "D")
            for first in itertools.count(0, ROWS_WRITTEN):
                part = [(name, str(first + k), turn[1], turn[2], edit)
                        for k, (edit, turn) in enumerate(itertools.islice(kept, ROWS_WRITTEN))]
                if not part:
                    break
                yield pd.DataFrame(part, columns=["conv_id", "turn", "role", "text", "edit"])

    return read_in_order(rows).mapInPandas(read, "conv_id string, turn string, role string, text string, edit string").withColumns(
        {"conv_id": F.col("conv_id").cast("long"), "turn": F.col("turn").cast("long")})


def report(rows: DataFrame) -> DataFrame:
    """One row a conversation: what was wrong with it, what the repair costs, and a digest of the result.

    gaps counts the numbers missing between the first and the last turn, illegal the neighbours whose
    roles can't follow each other.  ``audit`` has the initial of every edit in order; of equally cheap
    repairs the one with the least audit is taken.  ``repaired_sha256`` is over ``role:text`` of the
    turns after the repair, joined by line feeds.  See ``read_in_order`` for odd rows.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        for name, found in conversations(batches):
            audit, digest, between = io.StringIO(), hashlib.sha256(), b""
            for edit, turn in found.repaired():
                audit.write(edit)
                if edit != "D":
                    digest.update(between + f"{turn[1]}:{turn[2]}".encode())
                    between = b"\n"
            done.append((name, found.gaps, *(found.faults[x] for x in (BLANK, DUPLICATE, CUT)), found.illegal, found.cost,
                         audit.getvalue(), digest.hexdigest()))
            if len(done) == ROWS_WRITTEN:
                yield pd.DataFrame(done, columns=REPORT)
                done = []
        yield pd.DataFrame(done, columns=REPORT)

    counts = ", ".join(f"{x} long" for x in REPORT[1:7])
    return read_in_order(rows).mapInPandas(read, f"conv_id string, {counts}, audit string, repaired_sha256 string").withColumn(
        "conv_id", F.col("conv_id").cast("long"))
