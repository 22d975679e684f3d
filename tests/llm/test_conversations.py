"""Conversation repair against a search over all edits, on small random chats made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from quarterhour.llm import conversations

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Cost, audit and repaired turns by a plain shortest-path search ordered by cost, then audit."""
    roles = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}
    queue = [(0, "", 0, "", ())]
    seen = set()
    while queue:
        cost, audit, at, last, turns = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, turns
        if (at, last) in seen:
            continue
        seen.add((at, last))
        options = []
        for who in ("user", "assistant"):
            options.append((2, "I", at, who, ""))
        if at < len(rows):
            role, text, fault = rows[at]
            options.append((3, "D", at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                options.append((int(fault == "truncated"), "K", at + 1, role, text))
                options += [(2 + (fault == "truncated"), "R", at + 1, who, text) for who in ("user", "assistant")]
        for more, letter, then, role, text in options:
            if role is None:
                heapq.heappush(queue, (cost + more, audit + letter, then, last, turns))
            elif last in roles.get(role[:1], {}):
                heapq.heappush(queue, (cost + more, audit + letter, then, role[0], (*turns, (role, text))))


def expected(rows):
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen
                       else "truncated" if end not in ".!?" else None))
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, turns = cheapest(faults)
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in turns))
    kinds = [f for _, _, f in faults]
    lines = "\n".join(f"{r}:{t}" for r, t in turns)
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(lines.encode()).hexdigest()), turns


def made_up_chats():
    rnd = random.Random(4)
    chats = {}
    for i in range(300):
        turns, at = [], rnd.choice([0, 1, -3])
        for _ in range(rnd.choice([1, 2, 3, 5, 8, 8, 13])):
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", "", "User"])
            turns.append((at, role, rnd.choice(["Yes.", "No!", "Why", "", " \n", "So? \t", f"It is {at}.", "é\x1c"])))
            at += rnd.choice([1, 1, 1, 2, 5])
        if rnd.random() < 0.2:
            turns.insert(0, (None, "user", "First of all."))
        if rnd.random() < 0.3:
            turns.insert(1, turns[0])
        chats[i] = turns
    chats[None] = [(0, "user", "Hello?"), (1, "assistant", "Hello.")]
    chats[400] = [(t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(2000)]
    return chats


def test_reports_and_repairs_equal_a_plain_search(spark, monkeypatch):
    chats = made_up_chats()
    rows = [(i, *turn) for i, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as key", "'y' as report")
    want = {i: expected(turns) for i, turns in chats.items()}
    got = {r[0]: tuple(r)[1:] for r in conversations.report_repairs(turns).collect()}
    assert got == {i: w[0] for i, w in want.items()}
    repaired = {}
    for r in sorted(conversations.repair_conversations(turns).collect(), key=lambda r: r.place):
        repaired.setdefault(r.key, []).append((r.role, r.text))
    assert repaired == {i: list(w[1]) for i, w in want.items() if w[1]}


def test_nulls_count_as_a_space_and_equal_numbers_have_a_fixed_order(spark):
    rows = [(1, 0, None, None), (1, 1, "user", None), (2, 5, "user", "A?"), (2, 5, "assistant", "B."), (3, None, None, "C.")]
    runs = [conversations.report_repairs(spark.createDataFrame(r, SCHEMA)).collect() for r in (rows, rows[::-1])]
    assert sorted(runs[0]) == sorted(runs[1])
    found = {r.conv_id: r for r in runs[0]}
    assert (found[1].blank, found[1].audit, found[3].audit, found[3].gaps) == (2, "DD", "D", 0)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.report_repairs(empty).count() == conversations.repair_conversations(empty).count() == 0


def test_conversations_are_never_split_between_tables(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(conversations, "TURNS_TOGETHER", 5)
    keys = [None] * 3 + [1] * 9 + [2, 3, 4, 4, 5] + [6] * 4
    for size in (1, 2, 3, 7, 50):
        batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(size)
        tables = [t.column(0).to_pylist() for t in conversations._whole_conversations(batches)]
        assert sum(tables, []) == keys and len(tables) > 1
        assert all(not set(a) & set(b) for a, b in zip(tables, tables[1:]))
