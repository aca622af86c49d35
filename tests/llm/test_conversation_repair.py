"""Repairs compared with a search over all edits, on made-up conversations."""

import heapq
import random
import re

import pytest

from grimoire.llm.conversation_repair import VECTORS, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    found, seen = [], set()
    for role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired rows) by trying edits in order of cost and letters."""
    marks = faults(rows)
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, i, out = heapq.heappop(queue)
        roles = "".join(r[:1] or "?" for r, _ in out)
        if i == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, list(out)
        state = (i, roles[-1:])
        if state in done:
            continue
        done.add(state)

        def push(more, letter, at, added, cost=cost, audit=audit, out=out, roles=roles):
            new = roles + "".join(r[:1] or "?" for r, _ in added)
            if re.fullmatch(r"s?(ua)*u?", new):
                heapq.heappush(queue, (cost + more, audit + letter, at, (*out, *added)))

        for role in ("user", "assistant"):
            push(2, "I", i, [(role, "")])
        if i < len(rows):
            push(3, "D", i + 1, [])
            if marks[i] in ("", "truncated"):
                extra = marks[i] == "truncated"
                push(extra, "K", i + 1, [rows[i]])
                for role in ("user", "assistant"):
                    push(2 + extra, "R", i + 1, [(role, rows[i][1])])


def conversations():
    draw = random.Random(4)
    made = {}
    for conv in range(60):
        roles = draw.choice([["user", "assistant"], ["user"], ["user", "assistant", "system", "tool", ""]])
        n = draw.randint(1, 14)
        texts = ["Yes.", "no", " ", "", "What?", *[f"Text {i}." for i in range(9)], "open \n"]
        made[conv] = [(i + (i > 4) * 3, draw.choice(roles), draw.choice(texts)) for i in range(n)]
    made[100] = [(i, "user", f"Line {i}.") for i in range(23)]  # costs that never agree by themselves
    made[101] = [(i, "user", "Same.") for i in range(17)]
    return made


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_equals_a_search_over_all_edits(spark, chunk_bits):
    made = conversations()
    rows = [(c, *row) for c, turns in made.items() for row in turns]
    random.Random(1).shuffle(rows)
    edited, report = repair_conversations(spark.createDataFrame(rows, SCHEMA), chunk_bits)
    out = {}
    for r in repaired_turns(edited).orderBy("position", "part").collect():
        out.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    reports = {r["conv_id"]: r for r in report.collect()}
    assert set(reports) == set(made)
    for conv, turns in made.items():
        pairs, row = [(r, t) for _, r, t in turns], reports[conv]
        cost, audit, repaired = cheapest(pairs)
        assert (row["cost"], row["audit"], out.get(conv, [])) == (cost, audit, repaired), pairs
        marks = faults(pairs)
        assert [row[x] for x in ("blank", "duplicate", "truncated")] == [marks.count(x) for x in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for r, _ in pairs]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = [n for n, _, _ in turns]
        assert row["gaps"] == max(numbers) - min(numbers) + 1 - len(set(numbers))


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (7, None, None, "Who?"), (7, None, "user", None)]
    edited, report = repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as steps", "2 as position"))
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["audit"]) for r in report.collect()}
    assert found == {None: (0, 1, 1, "DKDI"), 7: (0, 1, 0, "DD")}
    assert edited.count() == len(rows)
    edited, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert edited.count() == report.count() == repaired_turns(edited).count() == 0


def test_few_cost_vectors():
    assert len(VECTORS) < 100
