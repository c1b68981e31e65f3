"""Repair of conversations whose turns are blank, repeated, cut off, missing or given to the wrong role.

A whole conversation has an optional system turn, then user and assistant turns in alternation, ending
with the assistant. The repair keeps, reassigns, deletes or inserts turns at the least total cost. It is
found by dynamic programming from the last turn backwards. The costs are stored only before every
square-rootth turn; walking forward again, each stretch is recomputed from the stored costs at its end,
and the edit with the first letter that the least cost allows is taken.

Rows are spread by ranges of conversation and turn, so the turns of one very long conversation are
examined by many tasks. Only one letter for each turn comes together to find its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.steps import written

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
CUT_OFF_COST = 3

BLANK = r"\x20\x09-\x0D"
BLOCK_BITS = 12

# What the repaired conversation ends with so far.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ALTERNATE = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER, ("a", _USER): _ASSISTANT,
         ("u", _ASSISTANT): _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}
_PLAIN = str.maketrans("SUAO0123", "suaosuao")

_STEP = "struct<edit: string, place: bigint, role: string>"
_PLAN = f"conv_id bigint, illegal bigint, cost bigint, audit string, steps array<{_STEP}>"

Costs = tuple[float, float, float, float]


def _with_inserts(costs: list[float]) -> Costs:
    """Allow any number of inserted turns first."""
    user = min(costs[_USER], COSTS[INSERT] + costs[_ASSISTANT])
    assistant = min(costs[_ASSISTANT], COSTS[INSERT] + costs[_USER])
    return (min(costs[_START], COSTS[INSERT] + user), min(costs[_SYSTEM], COSTS[INSERT] + user), user, assistant)


_ENDS = _with_inserts([0, inf, inf, 0])


def _edits(code: str, state: int) -> Iterator[tuple[str, int, float]]:
    """The edits of a turn that a state allows, by letter: the edit, the state after it and its cost."""
    yield DELETE, state, COSTS[DELETE]
    if not code.isdigit():
        extra = CUT_OFF_COST if code.isupper() else 0
        if (code.lower(), state) in _KEPT:
            yield KEEP, _KEPT[code.lower(), state], COSTS[KEEP] + extra
        yield REROLE, _ALTERNATE[state], COSTS[REROLE] + extra


_EDITS = {code: [list(_edits(code, state)) for state in range(4)] for code in "suaoSUAO0123"}


def _before(code: str, after: Costs) -> Costs:
    """The least cost from each state before a turn, given those after it."""
    return _with_inserts([min(cost + after[to] for _, to, cost in options) for options in _EDITS[code]])


def cheapest_edits(codes: str) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """The least cost of repairing a conversation, and its edits in order.

    ``codes`` has a letter for each turn: the initial of its role (``o`` for other roles), upper case if it
    is cut off; ``0`` to ``3`` stand for turns of the same roles that must go. An edit is its letter, the
    turn that it is about (None for an insert) and the turn's new role, if it changes. Of all edits with the
    least cost, those whose letters come first in ASCII order are returned.
    """
    n, width = len(codes), isqrt(len(codes)) + 1
    stored, costs = {}, _ENDS
    for turn in reversed(range(n)):
        if (turn + 1) % width == 0:
            stored[turn + 1] = costs
        costs = _before(codes[turn], costs)
    total, state, steps = int(costs[_START]), _START, []

    def insert_while(now: Costs, after: Costs | None) -> None:
        nonlocal state
        while now[state]:
            deleted = after is not None and now[state] == COSTS[DELETE] + after[state]
            if deleted or now[state] != COSTS[INSERT] + now[_ALTERNATE[state]]:
                return
            state = _ALTERNATE[state]
            steps.append((INSERT, None, _ROLES[state]))

    for first in range(0, n, width):
        last = min(first + width, n)
        stretch = [stored.get(last, _ENDS)]
        for turn in reversed(range(first, last)):
            stretch.append(_before(codes[turn], stretch[-1]))
        for turn in range(first, last):
            now, after = stretch[last - turn], stretch[last - turn - 1]
            insert_while(now, after)
            edit, to = next((edit, to) for edit, to, cost in _EDITS[codes[turn]][state]
                            if cost + after[to] == now[state])
            steps.append((edit, turn, _ROLES[to] if edit == REROLE else None))
            state = to
    insert_while(_ENDS, None)
    return total, steps


def with_places(messages: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) in order, with a place that rises by one from turn to turn within
    each task's stretch. NULL roles and texts are empty; NULL turns come first, and rows of the same turn
    follow one another by role and text."""
    rows = messages.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
                           *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    spread = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    in_order = spread.sortWithinPartitions("conv_id", "turn", "role", "text")
    return written(in_order.withColumn("place", F.monotonically_increasing_id()), "placed_turns")


def with_faults(placed: DataFrame) -> DataFrame:
    """For each placed turn its first fault, if any: blank, duplicate (of an earlier turn's role and text)
    or truncated (no full stop, exclamation or question mark at the end)."""
    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    firsts = firsts.select("place", F.lit(True).alias("is_first"))
    narrow = placed.select(
        "conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"),
        F.col("text").rlike(f"[^{BLANK}]").alias("has_text"), F.col("text").rlike(rf"[.!?][{BLANK}]*\z").alias("is_whole"))
    fault = F.when(~F.col("has_text"), "blank").when(F.col("is_first").isNull(), "duplicate").when(
        ~F.col("is_whole"), "truncated")
    return narrow.join(firsts, "place", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def _code(initial: Column, fault: Column) -> Column:
    """The letter for a turn that ``cheapest_edits`` takes."""
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), F.translate(known, "suao", "0123")).when(
        fault == "truncated", F.upper(known)).otherwise(known)


def plan_repairs(faults: DataFrame) -> DataFrame:
    """For each conversation of ``with_faults``: illegal (neighbouring turns whose roles may not follow one
    another), cost, audit (the letters of all edits) and steps (edit, place and new role)."""
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = pa.struct([("edit", pa.string()), ("place", pa.int64()), ("role", pa.string())])
        for batch in batches:
            found = []
            for conv_id, stretches in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes = "".join(s["codes"] for s in stretches)
                places = [p for s in stretches for p in range(s["place"], s["place"] + len(s["codes"]))]
                cost, steps = cheapest_edits(codes)
                initials = codes.translate(_PLAIN)
                illegal = sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
                found.append((conv_id, illegal, cost, "".join(edit for edit, *_ in steps),
                              [(edit, None if turn is None else places[turn], role) for edit, turn, role in steps]))
            if found:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(step))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)],
                                      ["conv_id", "illegal", "cost", "audit", "steps"])

    coded = faults.select("conv_id", "place", _code(F.col("initial"), F.col("fault")).alias("code"))
    turns = F.array_sort(F.collect_list(F.struct("place", "code")))
    stretches = coded.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("place"), F.array_join(turns["code"], "").alias("codes"))
    whole = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "codes"))).alias("stretches"))
    return written(whole.mapInArrow(plan, _PLAN), "repair_plans")


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0; deleted turns leave gaps), role and text.
    Inserted turns have an empty text."""
    steps = plans.select("conv_id", F.posexplode("steps").alias("position", "step")).where(F.col("step.edit") != DELETE)
    steps = steps.select("conv_id", "position", F.col("step.place").alias("place"), F.col("step.role").alias("new_role"))
    texts = placed.select("place", "role", "text")
    return steps.join(texts, "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines. One task reads a conversation from first to
    last, as the digest demands, but holds none of it."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([i for i, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.string())],
                                   ["conv_id", "repaired_sha256"])

        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if running is None or conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield packed(done)
        if running is not None:
            yield packed([(current, running.hexdigest())])

    spread = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return spread.select("conv_id", "role", "text").mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def repair_report(messages: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``messages`` (conv_id, turn, role, text) and its repair.

    Returns conv_id; gaps (numbers missing between the first and last turn; 0 if all are NULL); the rows
    that are blank, duplicate or truncated; illegal, cost and audit as in ``plan_repairs``; and the digest of
    the repaired conversation. A NULL conv_id is a conversation of its own. Other columns are ignored.
    """
    placed = with_places(messages)
    faults = written(with_faults(placed), "turn_faults")
    plans = plan_repairs(faults)
    digests = conversation_digests(repaired_turns(placed, plans))
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)
          for name in ("blank", "duplicate", "truncated")))
    return counts.join(plans, counts["conv_id"].eqNullSafe(plans["conv_id"])).join(
        digests, counts["conv_id"].eqNullSafe(digests["conv_id"]), "left").select(
        counts["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
