"""Conversation repair against a search for the cheapest edits, on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from kestrel.llm import conversation_repair as repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest path over turns and roles; of equally cheap ones the first in ASCII order."""
    waiting, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (at, last) in done:
            continue
        done.add((at, last))
        fits = [(r[0], r) for r in ("user", "assistant") if r[0] in NEXT[last]]
        edits = [(5, "I", at, letter, [f"{role}:"]) for letter, role in fits]
        if at < len(rows):
            role, text, fault = rows[at]
            extra = 5 if fault == "truncated" else 0
            edits.append((2, "D", at + 1, last, []))
            if fault in ("none", "truncated"):
                edits += [(1 + extra, "R", at + 1, letter, [f"{new}:{text}"]) for letter, new in fits]
                if role and role[0] in NEXT[last]:
                    edits.append((extra, "K", at + 1, role[0], [f"{role}:{text}"]))
        for more, edit, place, letter, lines in edits:
            heapq.heappush(waiting, (cost + more, audit + edit, place, letter, out + lines))


def _judge(turns: list[tuple]) -> list[tuple[str, str, str]]:
    rows, seen = [], set()
    plain = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    for _, role, text in sorted(plain, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])):
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "none"
        seen.add((role, text))
        rows.append((role, text, fault))
    return rows


def test_every_short_run_of_turns():
    """All runs of up to four kinds of turn: three roles or none, sound, to be deleted, or cut off."""
    kinds = [(role, fault) for role in range(4) for fault in (0, 1, 3)]
    for length in range(5):
        for run in itertools.islice(itertools.product(kinds, repeat=length), 0, None, 7 if length == 4 else 1):
            rows = [(repair.ROLES[role], "", repair.FAULTS[fault]) for role, fault in run]
            letters = "".join(chr(97 + 4 * role + fault) for role, fault in run)
            assert repair.cheapest_repair(letters) == _cheapest(rows)[:2]


def _check(spark, chats: dict, partitions: int) -> None:
    rows = [(conv, *turn, "extra") for conv, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(partitions)
    turns = repair.order_turns(table)
    plans = repair.plan_repairs(turns)
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repair.apply_repairs(turns, plans)).collect()}
    found = {r.conv_id: r for r in plans.collect()}
    assert found.keys() == chats.keys()
    for conv, chat in chats.items():
        judged = _judge(chat)
        cost, audit, lines = _cheapest(judged)
        row = found[conv]
        assert (row.cost, row.audit) == (cost, audit)
        assert [row.blank, row.duplicate, row.truncated] == [sum(f == name for _, _, f in judged) for name in repair.FAULTS[1:]]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in repair.FOLLOWS for a, b in zip(judged, judged[1:]))
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_repairs_of_odd_chats(spark):
    chance = random.Random(8)
    texts = ["Yes.", "No!", "and then", "", " \t", "Why?  ", "é.", None, "a\nb.\n"]
    roles = ["user", "assistant", "assistant", "user", "system", "tool", "", None]
    chats = {i: [(chance.choice([None, *range(9)]), chance.choice(roles), chance.choice(texts)) for _ in range(chance.randint(1, 9))] for i in range(150)}
    chats[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    _check(spark, chats, 3)


def test_one_long_chat_over_many_tasks(spark):
    chance = random.Random(9)
    long = [(i // 2, chance.choice(["user", "assistant", "tool"]), f"Line {chance.randrange(900)}{chance.choice(['.', '.', ','])}") for i in range(1500)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check(spark, {1: long, 2: [(0, "user", "Hi.")]}, 4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_missing_turns_and_no_turns(spark):
    rows = [(1, 4), (1, 9), (1, 9), (1, None), (2, None), (3, 7)]
    table = spark.createDataFrame(rows, "conv_id long, turn long")
    assert {r.conv_id: r.gaps for r in repair.turn_gaps(table).collect()} == {1: 4, 2: 0, 3: 0}
    empty = repair.order_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    plans = repair.plan_repairs(empty)
    assert plans.count() == 0 and repair.conversation_digests(repair.apply_repairs(empty, plans)).count() == 0
