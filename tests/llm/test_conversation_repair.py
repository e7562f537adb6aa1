"""Conversation repair against every possible edit of short conversations, which are made up for the test."""

import hashlib
import random
import re
from itertools import groupby

from lodestar.llm.conversation_repair import border_states, edit_log, part_costs, repair, repair_report

LEGAL = re.compile(r"(s?(ua)+)?")
BEGINNING = re.compile(r"s?(ua)*u?")


def cheapest(turns):
    """(cost, letters, result) of the best repair of [(role, text, fault)], by trying all with up to two inserts in a row."""
    best = [(10**9, "", None)]

    def go(at, cost, letters, result, inserted):
        roles = "".join(r[:1] or "?" for r, _ in result)
        if cost > best[0][0] or not BEGINNING.fullmatch(roles):
            return
        if at == len(turns) and LEGAL.fullmatch(roles):
            best[0] = min(best[0], (cost, letters, result), key=lambda b: b[:2])
        if inserted < 2:
            for role in ("user", "assistant"):
                go(at, cost + 2, letters + "I", [*result, (role, "")], inserted + 1)
        if at < len(turns):
            role, text, fault = turns[at]
            go(at + 1, cost + 3, letters + "D", result, 0)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                go(at + 1, cost + extra, letters + "K", [*result, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(at + 1, cost + 2 + extra, letters + "R", [*result, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best[0]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, turns, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = {r[0] for r in rows if r[0] is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, result = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(), illegal, cost, letters, digest)


def test_report_equals_trying_every_edit(spark):
    random.seed(13)
    rows, want = [], {}
    for conv in [None, *range(60)]:
        texts = ["Fine.", "Also fine?", "cut of", " ", None, "", "é!\n", "long " * 50 + "."]
        turns = [(random.choice([n, n, None, 3 * n]) if conv else n, random.choice(["user", "assistant", "system", "tool", None, ""]),
                  random.choice(texts)) for n in range(random.randint(1, 4))]
        numbers = [t[0] for t in turns]
        if len(set(numbers)) < len(numbers):  # the order of equal numbers is tested elsewhere
            turns = [(n, *t[1:]) for n, t in enumerate(turns)]
        rows += [(conv, *t, 1) for t in turns]
        want[conv] = expected(turns)
    random.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = repair_report(frame).collect()
    assert len(got) == len(want)
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == want
    assert repair_report(frame.limit(0)).count() == 0


def test_parts_join_to_the_repair_of_the_whole():
    random.seed(7)
    for _ in range(300):
        turns = bytes(random.choice([0, 1, 1, 2, 2, 3, 5, 9, 10]) for _ in range(random.randint(2, 30)))
        cuts = sorted(random.sample(range(1, len(turns)), min(3, len(turns) - 1)))
        parts = [turns[a:b] for a, b in zip([0, *cuts], [*cuts, len(turns)])]
        states = border_states([part_costs(p) for p in parts])
        assert [x for p, s in zip(parts, states) for x in repair(p, *s)] == repair(turns)


def test_one_conversation_over_all_partitions(spark):
    n = 3000
    rows = [(1, t, "user" if t % 2 == 0 or t % 50 == 1 else "assistant", f"Turn {t % 2900}.") for t in range(n)]
    log = edit_log(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [r["turn"] for r in log if r["turn"] is not None] == list(range(n))
    roles = [r["role"] for r in log if r["role"]]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert sum(r["fault"] == "duplicate" for r in log) == 100 == sum(r["edit"] == "D" for r in log)
    assert "".join(r["edit"] for r in log) == "".join(repair(bytes(
        1 + (t % 2 == 1 and t % 50 != 1) + 4 * (t >= 2900) for t in range(n))))


def test_equal_turn_numbers_go_by_role_and_text(spark):
    rows = [(1, 0, "user", "B."), (1, 0, "assistant", "A."), (1, 0, "user", "B.")]
    log = edit_log(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    given = [(r["given_role"], r["fault"]) for r in log if r["turn"] is not None]
    assert [k for k, _ in groupby(given)] == [("assistant", None), ("user", None), ("user", "duplicate")]
