"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from credence.llm.conversation_repair import cheapest_edits, repair_report

MESSAGES = "conv_id long, turn long, role string, text string, place string, fault int"
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}


def brute_force(rows):
    """The cheapest (cost, letters, turns) by trying all edits in order of cost and letters."""
    faults, seen = [], set()
    for role, text in rows:
        plain = "".join(c for c in text if c not in " \t\n\v\f\r")
        faults.append("blank" if not plain else "duplicate" if (role, text) in seen
                      else "truncated" if plain[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, last, turns = heapq.heappop(queue)
        if place == len(rows) and last in ("", "a"):
            return faults, cost, audit, turns
        if (place, last) in done:
            continue
        done.add((place, last))
        follow = [role for role in ("user", "assistant") if role[0] in FOLLOWING[last]]
        for role in follow:
            heapq.heappush(queue, (cost + 3, audit + "I", place, role[0], (*turns, (role, ""))))
        if place < len(rows):
            role, text = rows[place]
            heapq.heappush(queue, (cost + 4, audit + "D", place + 1, last, turns))
            if faults[place] in (None, "truncated"):
                cost += 3 * (faults[place] is not None)
                if role[:1] and role[0] in FOLLOWING[last]:
                    heapq.heappush(queue, (cost, audit + "K", place + 1, role[0], (*turns, (role, text))))
                for new in follow:
                    heapq.heappush(queue, (cost + 3, audit + "R", place + 1, new[0], (*turns, (new, text))))


def test_reports_match_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(150):
        turns = sorted(rng.sample(range(20), rng.randrange(1, 14)))
        rows += [(conv, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  rng.choice(["Yes.", "No", " \n", "So! ", "a.b", f"{t}?"]), "x", 0) for t in turns]
    rows += [(None, 1, "user", "Hello.", "x", 0), (200, None, None, None, "x", 0)]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, MESSAGES).repartition(5)).collect()}
    assert len(found) == 152
    for conv, report in found.items():
        own = [r for r in rows if r[0] == conv]
        faults, cost, audit, turns = brute_force([(role or "", text or "") for _, _, role, text, *_ in own])
        places = [t for _, t, *_ in own if t is not None]
        roles = [(role or "")[:1] for _, _, role, *_ in own]
        assert report.gaps == (places[-1] - places[0] + 1 - len(places) if places else 0)
        assert [report.blank, report.duplicate, report.truncated] == [
            faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert (report.cost, report.audit) == (cost, audit)
        assert report.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()


def test_repeated_rows_and_turns_of_one_number(spark):
    rows = [(1, 0, "user", "a.", "", 0)] * 2 + [(1, 1, "assistant", "b.", "", 0), (1, 1, "assistant", "a.", "", 0)]
    report = repair_report(spark.createDataFrame(rows, MESSAGES)).first()
    assert (report.gaps, report.duplicate, report.illegal, report.audit) == (0, 1, 2, "KDKIK")


def test_one_long_conversation_spread_over_tasks(spark):
    turns = spark.range(30_000).selectExpr(
        "5L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text", "'' place", "0 fault")
    report = repair_report(turns.where("turn <> 20001")).first()
    assert (report.gaps, report.cost, report.audit) == (1, 3, "K" * 20001 + "I" + "K" * 9998)


def test_empty_table_and_empty_conversation(spark):
    assert repair_report(spark.createDataFrame([], MESSAGES)).collect() == []
    assert cheapest_edits("") == (0, [])
