"""Repaired conversations, against a search through all edits turn by turn."""

import hashlib
import random
import re

import pytest

from supplystar.llm import conversation_repair
from supplystar.llm.conversation_repair import repair_report, repaired

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string, place int"
BEFORE = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(turns):
    """The report's row for one conversation, by the cheapest (cost, audit) for each role that comes last."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda row: (row[0] is not None, row))
    numbers = {t for t, _, _ in turns if t is not None}
    counts, seen, steps = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for _, role, text in turns:
        ending = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        steps.append((role, text, fault))

    def with_insertions(best):
        for _ in range(3):
            for last, (cost, audit, lines) in list(best.items()):
                for role in BEFORE[last].replace("s", ""):
                    new = cost + 2, audit + "I", lines + [("user:" if role == "u" else "assistant:")]
                    best[role] = min(new, best.get(role, new))
        return best

    best = with_insertions({"": (0, "", [])})
    for role, text, fault in steps:
        after = {}
        for last, (cost, audit, lines) in best.items():
            options = [(last, (cost + 3, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] and role[0] in BEFORE[last]:
                    options.append((role[0], (cost + extra, audit + "K", lines + [f"{role}:{text}"])))
                for new in BEFORE[last].replace("s", ""):
                    options.append((new, (cost + 2 + extra, audit + "R", lines + [("user" if new == "u" else "assistant") + ":" + text])))
            for end, option in options:
                after[end] = min(option, after.get(end, option))
        best = with_insertions(after)
    cost, audit, lines = min(best[end] for end in ("", "a") if end in best)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(steps, steps[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed, conversations, length):
    """Made-up chat turns with all kinds of faults."""
    pick = random.Random(seed)
    for conv in range(conversations):
        for turn in range(pick.randrange(1, length)):
            role = pick.choice(["user", "assistant"] * 4 + ["system", "tool", "", None, "User"]) if pick.random() < 0.5 else ("user", "assistant")[turn % 2]
            text = pick.choice([f"Say {turn}.", f"Say {turn}.", f"No {pick.randrange(3)}!", f"cut {turn}", "", " \t", None, "Ok? \n"])
            yield conv, pick.choice([turn] * 9 + [turn + 3, None]), role, text


@pytest.mark.parametrize("seed,conversations,length,block", [(1, 150, 9, 4096), (2, 12, 90, 8)])
def test_all_edits_searched(spark, monkeypatch, seed, conversations, length, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rows = list(made_up(seed, conversations, length))
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(table, table).collect()}
    assert found == {conv: searched([row[1:] for row in rows if row[0] == conv]) for conv in range(conversations)}


def test_repaired_turns(spark):
    """A made-up chat: a blank turn, a missing answer and a wrong role."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", " "), (1, 3, "user", "Hello?"), (1, 5, "assistant", "Yes."), (1, 6, "tool", "More."), (1, 7, "assistant", "Done.")]
    out = repaired(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA))
    turns = out.turns.orderBy("place", "step").select("role", "text", "edit").collect()
    assert [tuple(t) for t in turns] == [
        ("system", "Be kind.", "K"), ("user", "Hi.", "K"), ("assistant", "", "I"), ("user", "Hello?", "K"), ("assistant", "Yes.", "K"), ("user", "More.", "R"), ("assistant", "Done.", "K")]
    assert out.conversations.first()["audit"] == "KKDIKKRK"


def test_conversations_without_turns(spark):
    table = spark.createDataFrame([(None, 0, "user", "Hi.", "x", 1), (None, 1, "assistant", "Yes.", "x", 1), (2, 0, "user", "Hi.", "x", 1)], SCHEMA)
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(table.where("conv_id is null"), table).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert found == {None: (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()), 2: (0, 0, 0, 0, 0, 0, "", empty)}
    assert repair_report(table.limit(0), table.limit(0)).collect() == []
