"""Conversations put back in order at the least cost, by parsing their turns.

A sound conversation may open with a system turn, and then user and assistant take turns, the assistant
last. Repairs keep a turn, give it another role, delete it or insert an empty one. Which repairs a
conversation needs is a parsing problem: a weighted grammar derives every repaired span of turns, and
the cheapest derivation of the whole is the answer.

The grammar is in Chomsky normal form. Its symbols say what a span leads from and to, such as "from a
user's turn to an assistant's", so a span's symbols follow from those of its two parts, whichever way it
is cut. That allows the chart to be filled bottom-up by span length, each length twice the one before,
and a long conversation to be parsed in parts: blocks of turns first, then their results.

Each cell holds its symbol's least (cost, audit), the audit being the edits' initials in order. Two
audits of a cell with equal costs have equally many turns and never one inside the other's beginning, so
the least parts make the least whole. Insertions are closed over before spans are combined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.stored import Stored

BLANKS = " \t\n\v\f\r"
#: Turns of one conversation that one task parses at a time.
BLOCK = 4_096
#: Costs of the edits, and of keeping or renaming a turn whose text breaks off.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# What a span can lead from and to: nothing yet, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
COMPLETE = (START, ASSISTANT)
#: (from, to) -> (cost, audit)
Cells = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cells, right: Cells) -> Cells:
    """The symbols of a span from those of its two parts."""
    out: Cells = {}
    for (a, b), (cost, audit) in left.items():
        for c in range(4):
            if (b, c) in right:
                more, rest = right[b, c]
                whole = cost + more, audit + rest
                if (a, c) not in out or whole < out[a, c]:
                    out[a, c] = whole
    return out


def _inserted() -> Cells:
    """What insertions alone lead to, at the least cost."""
    cells: Cells = {(a, a): (0, "") for a in range(4)}
    one = {(a, b): (INSERT, "I") for (role, a), b in NEXT.items() if role != "s"} | cells
    for _ in range(3):
        cells = _joined(cells, one)
    return cells


INSERTED = _inserted()


@lru_cache(maxsize=None)
def _turn(code: str) -> Cells:
    """The symbols of one turn. Its code is its role's initial, upper case if the text breaks off; '-' must go."""
    cells: Cells = {(a, a): (DELETE, "D") for a in range(4)}
    if code != "-":
        extra = TRUNCATED if code.isupper() else 0
        for (role, a), b in NEXT.items():
            edits = [(KEEP + extra, "K")] if role == code.lower() else []
            edits += [(REROLE + extra, "R")] if role != "s" else []
            if edits:
                cells[a, b] = min(edits)
    return _joined(_joined(INSERTED, cells), INSERTED)


@lru_cache(maxsize=50_000)
def _short(codes: str) -> Cells:
    return _combined([_turn(code) for code in codes])


def _combined(spans: list[Cells]) -> Cells:
    """The symbols of neighbouring spans together, by ever longer spans."""
    while len(spans) > 1:
        odd = spans[len(spans) // 2 * 2 :]
        spans = [_joined(a, b) for a, b in zip(spans[::2], spans[1::2])] + odd
    return spans[0] if spans else {(a, a): (0, "") for a in range(4)}


def _charts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        found = []
        for codes in batch.column("codes").to_pylist():
            cells = _short(codes) if len(codes) <= 16 else _combined([_turn(code) for code in codes])
            found.append([{"a": a, "b": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in cells.items()])
        yield batch.append_column("cells", pa.array(found, kind))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the best parse, cut into the edits of each block."""
    part = pa.struct([("first", pa.int64()), ("edits", pa.string()), ("before", pa.int64())])
    for batch in batches:
        costs, audits, illegal, parts = [], [], [], []
        for blocks in batch.column("blocks").to_pylist():
            whole = _combined([{(c["a"], c["b"]): (c["cost"], c["audit"]) for c in block["cells"]} for block in blocks])
            cost, audit = min(whole[START, end] for end in COMPLETE if (START, end) in whole)
            seams = ["".join(pair) for pair in zip((b["initials"][-1] for b in blocks), (b["initials"][0] for b in blocks[1:]))]
            illegal.append(sum(b["illegal"] for b in blocks) + sum(seam not in ("su", "ua", "au") for seam in seams))
            costs.append(cost)
            audits.append(audit)
            turns = np.flatnonzero(np.frombuffer(audit.encode(), np.uint8) != ord("I"))
            ends = np.cumsum([len(block["codes"]) for block in blocks])
            cuts = [0, *(int(turns[end - 1]) + 1 for end in ends[:-1]), len(audit)]
            some, before = [], 0
            for block, start, end in zip(blocks, cuts, cuts[1:]):
                some.append({"first": block["first"], "edits": audit[start:end], "before": before})
                before += end - start - audit.count("D", start, end)
            parts.append(some)
        columns = {"conv_id": batch.column("conv_id"), "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string()),
                   "illegal": pa.array(illegal, pa.int64()), "parts": pa.array(parts, pa.list_(part))}
        yield pa.RecordBatch.from_pydict(columns)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit but deletions: the turn's place, its order within the place, its new role."""
    for batch in batches:
        for conv, first, edits, before, opens in zip(*(batch.column(i).to_pylist() for i in range(5))):
            letters = np.frombuffer(edits.encode(), np.uint8)
            turn = letters != ord("I")
            # An inserted turn stands before the next given one, in the order of insertion.
            place = first + np.cumsum(turn) - turn
            kept = np.flatnonzero(letters != ord("D"))
            number = before + np.arange(len(kept)) - opens
            roles = np.where(letters[kept] == ord("K"), None, np.where(number % 2 == 0, "user", "assistant"))
            yield pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv] * len(kept), pa.int64()), "place": pa.array(place[kept], pa.int64()), "step": pa.array(kept, pa.int64()),
                "edit": pa.array([edits[i] for i in kept], pa.string()), "new_role": pa.array(roles.tolist(), pa.string())})


@dataclass
class Repairs:
    """``conversations``: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``turns``: the repaired turns (conv_id, place, step, role, text, edit), in order of place and step.
    """

    conversations: DataFrame
    turns: DataFrame


def repaired(turns: DataFrame) -> Repairs:
    """Finds the faults of every conversation and repairs it at the least cost.

    Reads conv_id, turn, role and text. Turns are taken by turn number, those without one first; equal
    numbers by role and text. A null role or text counts as one space, and a null conv_id is a
    conversation of its own. Each turn's first fault counts: it is blank, repeats an earlier turn's role
    and text, or breaks off without a full stop, question or exclamation mark. Blank and repeated turns
    must go. ``gaps`` are turn numbers missing between the least and the greatest. An empty table gives
    empty results. However long a conversation is, its turns are parsed in blocks; only its audit, a
    letter for each edit, is in one place.
    """
    store = Stored(turns.sparkSession, "conversation-repair")
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Ranges cut up a conversation that holds a third of all turns; the order goes on from one to the next.
    ordered = given.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = store.keep(ordered.withColumn("place", F.monotonically_increasing_id()))

    ending = F.rtrim("text", F.lit(BLANKS))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    same = F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256))
    facts = store.keep(ordered.select("conv_id", "turn", "place", initial.alias("initial"), (ending == "").alias("is_blank"),
                                      (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("breaks_off"), same.alias("same")))
    again = facts.groupBy(F.col("conv_id").alias("conv"), F.col("same").alias("like")).agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    facts = facts.join(again, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("same") == F.col("like")), "left")
    fault = F.when(F.col("is_blank"), "blank").when(F.col("place") > F.col("earliest"), "duplicate").when(F.col("breaks_off"), "truncated")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    facts = store.keep(facts.withColumn("fault", fault).select("conv_id", "turn", "place", "initial", "fault", code.alias("code")))

    numbers = facts.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    numbers = numbers.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])

    in_order = F.sort_array(F.collect_list(F.struct("place", "code", "initial")))
    blocks = facts.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(in_order.alias("rows"))
    text = lambda name: F.array_join(F.transform("rows", lambda row: row[name]), "")
    initials = F.col("initials")
    adjacent = F.transform(F.sequence(F.lit(1), F.length(initials)), lambda i: F.substring(initials, i, F.lit(2)))
    illegal = F.size(F.filter(adjacent, lambda pair: (F.length(pair) == 2) & ~pair.isin("su", "ua", "au")))
    blocks = blocks.select("conv_id", F.col("rows")[0]["place"].alias("first"), text("code").alias("codes"), text("initial").alias("initials"))
    blocks = blocks.withColumn("illegal", illegal.cast("bigint"))
    cells = "cells array<struct<a: int, b: int, cost: bigint, audit: string>>"
    charts = blocks.mapInArrow(_charts, f"conv_id bigint, first bigint, codes string, initials string, illegal bigint, {cells}")
    whole = charts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "codes", "initials", "illegal", "cells"))).alias("blocks"))
    parsed = store.keep(whole.mapInArrow(
        _parsed, "conv_id bigint, cost bigint, audit string, illegal bigint, parts array<struct<first: bigint, edits: string, before: bigint>>"))
    summary = numbers.withColumnRenamed("conv_id", "conv").join(parsed, F.col("conv").eqNullSafe(F.col("conv_id")))
    summary = summary.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    # An odd number of turns is left only if a system turn opens.
    left = F.length(F.replace("audit", F.lit("D"), F.lit("")))
    parts = parsed.select("conv_id", F.explode("parts").alias("part"), F.pmod(left, F.lit(2)).cast("bigint").alias("opens"))
    edits = parts.select("conv_id", "part.first", "part.edits", "part.before", "opens").mapInArrow(
        _edits, "conv_id bigint, place bigint, step bigint, edit string, new_role string")
    old = ordered.select("place", "role", "text")
    given, inserted = edits.where("edit != 'I'").join(old, "place"), edits.where("edit = 'I'")
    columns = ["conv_id", "place", "step"]
    fixed = given.select(*columns, F.coalesce("new_role", "role").alias("role"), "text", "edit").union(
        inserted.select(*columns, F.col("new_role").alias("role"), F.lit("").alias("text"), "edit"))
    return Repairs(summary, fixed)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What repairing ``turns`` takes, for every conv_id of ``conversations``, and a digest of the outcome.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    found = repaired(turns)
    asked = conversations.select(F.col("conv_id").alias("conv")).distinct()
    left = digests(found.turns).withColumnRenamed("conv_id", "id")
    joined = asked.join(found.conversations, F.col("conv").eqNullSafe(F.col("conv_id")), "left").join(left, F.col("conv").eqNullSafe(F.col("id")), "left")
    numbers = [F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("conv").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = lambda conv, digest: pa.RecordBatch.from_pydict({"conv_id": pa.array(conv, pa.int64()), "sha256": pa.array(digest, pa.string())})
    current, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for conv, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
            if digest is None or conv != current:
                if digest is not None:
                    ids.append(current)
                    digests.append(digest.hexdigest())
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield out(ids, digests)
    if digest is not None:
        yield out([current], [digest.hexdigest()])


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's repaired turns, as lines ``role:text``.

    A digest can't be put together from parts. So one task reads a conversation from its first turn to
    its last, sorted and batch by batch.
    """
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return in_order.select("conv_id", "role", "text").mapInArrow(_hashed, "conv_id bigint, sha256 string")
