"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

from tickframe.llm.turn_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place string"
NEXT_ROLE = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits, new roles and texts) by trying edits in order of cost, then of their letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = NEXT_ROLE[last][-1]
        name = {"u": "user", "a": "assistant"}[wanted]
        heapq.heappush(heap, (cost + 5, edits + "I", i, wanted, (*out, (name, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last, out))
            extra = 5 if fault == "truncated" else 0
            if fault in (None, "truncated"):
                if role[:1] and role[:1] in NEXT_ROLE[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role[0], (*out, (role, text))))
                heapq.heappush(heap, (cost + 1 + extra, edits + "R", i + 1, wanted, (*out, (name, text))))


def expected(turns):
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    seen, faulty = set(), []
    for _, _, role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faulty.append((role, text, fault))
    cost, edits, out = cheapest(faulty)
    numbers = {n for known, n, _, _ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    count = lambda f: sum(x[2] == f for x in faulty)
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, edits, digest


def made_up(spark):
    rng = random.Random(3)
    rows = []
    for conv in [*range(120), None]:
        sound = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(0, 6)
        for turn, role in enumerate(sound):
            text = rng.choice(["Yes.", "No!", "Why?", "and then", "", " \n", "Well. \t", None, f"Part {turn}.", f"{conv}:{turn}."])
            role = role if rng.random() < 0.8 else rng.choice(["user", "assistant", "system", "tool", "", None])
            rows += [(conv, turn if rng.random() < 0.9 else None, role, text)] * rng.choice([1, 1, 1, 1, 2])
    rows += [(500, i, "user", f"Again {i}.") for i in range(4200)]  # one long run
    rows += [(501, i, "assistant", "The same.") for i in range(300)] + [(502, 7, "user", "word " * 50_000)]
    rng.shuffle(rows)
    return rows, spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)


def test_cheapest_repair_of_each_conversation(spark):
    rows, turns = made_up(spark)
    by_conv = {}
    for conv, *turn in rows:
        by_conv.setdefault(conv, []).append(turn)
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert found.keys() == by_conv.keys()
    for conv, own in by_conv.items():
        assert found[conv] == expected(own), conv


def test_repaired_turns_are_sound(spark):
    _, turns = made_up(spark)
    repaired = {}
    for r in repair_conversations(turns).orderBy("conv_id", "place").collect():
        assert r.fault not in ("blank", "duplicate") or r.edit == "D"
        repaired.setdefault(r.conv_id, []).append("" if r.edit == "D" else r.role[0])
    assert all(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in repaired.values())


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    none = spark.createDataFrame([], SCHEMA)
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert sorted(map(tuple, repair_report(none, ids).collect()), key=str) == [(1, *empty), (None, *empty)]
    assert repair_conversations(none).count() == repair_report(none).count() == 0
