"""Conversation repair against a cheapest-path search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from airlake.llm.conversation_repair import repair_report, repaired_conversations
from airlake.llm.edit_search import run_table, whole_repair

TURNS = "conv_id long, turn long, role string, text string, span string, n string"


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and ``role:text`` lines of the first cheapest repair; rows are role, text and fault."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, letters, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        follows = "assistant" if last == "u" else "user"
        edits = [("I", 3, i, follows[0], (f"{follows}:",))]
        if i < len(rows):
            role, text, fault = rows[i]
            edits.append(("D", 4, i + 1, last, ()))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                if role[:1] == follows[0] or (role[:1] == "s" and last == ""):
                    edits.append(("K", extra, i + 1, role[0], (f"{role}:{text}",)))
                edits.append(("R", 3 + extra, i + 1, follows[0], (f"{follows}:{text}",)))
        for letter, more, j, then, line in edits:
            heapq.heappush(queue, (cost + more, letters + letter, j, then, out + line))


def expected(turns: list[tuple]) -> dict[int, tuple]:
    """Gaps, faults, illegal neighbours, cost, letters and digest of each conversation."""
    out = {}
    for conv in {t[0] for t in turns}:
        rows = [(n, " " if r is None else r, " " if t is None else t) for c, n, r, t in turns if c == conv]
        rows.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
        seen, checked = set(), []
        for _, role, text in rows:
            visible = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
            seen.add((role, text))
            checked.append((role, text, fault))
        numbers = {n for n, _, _ in rows if n is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(checked, checked[1:]))
        cost, letters, lines = cheapest(checked)
        faults = [sum(f == kind for *_, f in checked) for kind in ("blank", "duplicate", "truncated")]
        out[conv] = (gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def reported(spark, turns: list[tuple]) -> dict[int, tuple]:
    rows = spark.createDataFrame([(*t, "other", "other") for t in turns], TURNS).repartition(3)
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    return {r.conv_id: tuple(r[c] for c in columns) for r in repair_report(rows).collect()}


def test_repairs_equal_the_cheapest_path(spark):
    draw = random.Random(5)
    texts = ["Yes.", "No!", "why?", "cut off", "", " \t", None, "Is it so? ", "long " * 40_000 + "."]
    turns = []
    for conv in range(60):
        for _ in range(draw.randrange(1, 14)):
            turns.append((conv, draw.choice([None, 0, 1, 2, 3, 70, 150, -3]), draw.choice(["user", "assistant", "system", "tool", "", None]), draw.choice(texts)))
    # One conversation with many equal turns, spread over many turn numbers.
    turns += [(99, n // 3, "user" if n % 2 else "assistant", f"Turn {n % 40}.") for n in range(600)]
    assert reported(spark, turns) == expected(turns)


@pytest.mark.parametrize("codes, cost, letters", [("ua", 0, "KK"), ("sua", 0, "KKK"), ("u", 3, "KJ"), ("uu", 3, "KS"), ("xx", 8, "DD"), ("s", 4, "D"), ("A", 4, "D"), ("uaUa", 3, "KKKK")])
def test_small_repairs(codes, cost, letters):
    found, parts = whole_repair([run_table(codes)])
    assert (found, "".join(parts)) == (cost, letters)


def test_edits_hold_the_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 3, "user", "Bye.")], "conv_id long, turn long, role string, text string")
    edits, summary = repaired_conversations(turns)
    rows = edits.orderBy("span", "at", "step").select("edit", "role", "text").collect()
    assert [tuple(r) for r in rows] == [("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Hello."), ("R", "assistant", "Bye.")]
    assert summary.first().cost == 6
    assert summary.first().gaps == 1


def test_no_turns_give_no_rows(spark):
    assert reported(spark, []) == {}
