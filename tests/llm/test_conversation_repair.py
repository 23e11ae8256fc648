"""Conversation repair against all possible edits; the chat turns are made up for the test."""

import hashlib
import itertools
import random

import pytest

from churnspark.llm import conversation_repair as repair


def plain_faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\r\v\f")
        out.append("blank" if not bare.strip(" \t\n\r\v\f") else "duplicate" if (role, text) in seen
                   else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def plain_repair(rows, faults):
    """The least (cost, audit) of all edits, with the turns they leave, by trying them all."""
    best = None
    queue = [(0, "", 0, ())]  # cost, audit, next row, turns left
    while queue:
        cost, audit, at, left = queue.pop()
        if best and cost > best[0] or audit.count("I") > 3:
            continue
        initials = "".join(r[:1] or "-" for r, _ in left)
        body = initials[1:] if initials[:1] == "s" else initials
        if any(x != "ua"[k % 2] for k, x in enumerate(body)):
            continue
        if at == len(rows) and len(body) % 2 == 0 and initials != "s":
            best = min(best or (cost, audit, left), (cost, audit, left))
        for role in ("user", "assistant"):
            queue.append((cost + 5, audit + "I", at, (*left, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            queue.append((cost + 2, audit + "D", at + 1, left))
            if faults[at] in (None, "truncated"):
                stay = cost + 5 * (faults[at] == "truncated")
                queue.append((stay, audit + "K", at + 1, (*left, (role, text))))
                queue.extend((stay + 1, audit + "R", at + 1, (*left, (x, text))) for x in ("user", "assistant"))
    return best


def made():
    dice = random.Random(2)
    for size in (1, 2, 3, 4, 5):
        for _ in range(14):
            turns = sorted(dice.sample(range(9), size))
            yield [(t, dice.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                    dice.choice(["Yes.", "No!", "Well", " ", "a? \n", f"Line {t}."])) for t in turns]


def test_repairs_are_the_cheapest(spark):
    talks = list(made())
    rows = [(k, *turn, "x") for k, talk in enumerate(talks) for turn in talk]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: r for r in repair.report(frame).collect()}
    turns = {k: [] for k in range(len(talks))}
    for r in repair.repair(frame).orderBy("conv_id", "turn").collect():
        turns[r.conv_id].append((r.role, r.text))
    for k, talk in enumerate(talks):
        faults = plain_faults(talk)
        cost, audit, left = plain_repair(talk, faults)
        row = found[k]
        assert (row.cost, row.audit) == (cost, audit), talk
        assert turns[k] == list(left)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert row.gaps == talk[-1][0] - talk[0][0] + 1 - len(talk)
        assert row.illegal == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(talk))


@pytest.mark.parametrize("spool", [64, 1 << 24])
def test_a_giant_conversation_beside_odd_rows(spark, monkeypatch, spool):
    """One conversation over many batches gives the same whether or not it is spooled to disk."""
    program = repair.Program()
    monkeypatch.setattr(repair, "SPOOL_BYTES", spool)
    monkeypatch.setattr(repair, "STEPS_READ", 100)
    talk = repair.Conversation(program)
    for k in range(0, 5000, 500):
        talk.add([(str(i), ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(k, k + 500)])
    edits, turns = zip(*talk.repaired())
    assert set(edits) == {"K"} and talk.cost == 0 and talk.gaps == 0 and turns[4321][2] == "Turn 4321."
    rows = [(1, None, None, None), (1, 3, "user", "A."), (1, 3, "user", "A."), (None, 0, "user", "B."), (None, 1, "assistant", "C.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair.report(frame).collect()}
    assert (found[1].audit, found[1].blank, found[1].duplicate, found[1].gaps) == ("DDD", 1, 1, 0) and found[None].audit == "KK"
    assert repair.report(frame.limit(0)).count() == repair.repair(frame.limit(0)).count() == 0
