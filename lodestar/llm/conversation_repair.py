"""Repair the turn structure of conversations with the fewest edits.

A repaired conversation has an optional system turn and then user and assistant turns in
alternation, or no turns at all.  Every turn is kept, given another role or deleted, and empty
turns can be inserted.  Reading the turns in order, only four states matter: nothing yet, and
a last turn by the system, the user or the assistant.

The best edits are found by divide and conquer: costs run forward from the start and backward
from the end and meet in the middle, where the best state to pass through is chosen.  Both
halves are then solved on their own, so nothing but the current costs is kept.  Of equally
cheap repairs the one whose edit letters come first is taken: each state's forward cost
carries the rank of its best letters among the states.

Turns are sorted over all tasks, so a long conversation lies in several.  Each task sums up
its part as costs from state to state, a few numbers.  These are joined in order, which fixes
the states at the borders, and every part is then repaired where it lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import materialise

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
# Turns to insert after the last one, and what they cost.
CLOSING = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
CLOSING_COSTS = {state: COSTS["I"] * len(letters) for state, letters in CLOSING.items()}
INITIALS = "sua"
SPACES = " \t\n\x0b\x0c\r"
# A turn as a number: its role's place in INITIALS (3 for others), plus these.
DELETED, CUT_SHORT = 4, 8
FAULTS = {"blank": DELETED, "duplicate": DELETED, "truncated": CUT_SHORT}

Costs = dict[int, tuple[int, int]]  # state: (cost, rank of its letters)


def kept(state: int, initial: int) -> int | None:
    """The state after keeping a turn with this initial, or None where it may not stand."""
    target = (SYSTEM, USER, ASSISTANT, None)[initial]
    return target if target == FOLLOWING[state] or (target, state) == (SYSTEM, START) else None


def ways(turn: int) -> list[list[tuple[int, int, str]]]:
    """For each state before ``turn``: the cheapest (state after it, cost, edit letters)."""
    result = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        state, letters = start, ""
        for _ in range(3):  # after two inserts the states repeat
            options = [("D", state, 0)]
            if not turn & DELETED:
                extra = TRUNCATED_COST * bool(turn & CUT_SHORT)
                options += [("R", FOLLOWING[state], extra), ("K", kept(state, turn % 4), extra)]
            for letter, target, extra in options:
                if target is not None:
                    price = COSTS["I"] * len(letters) + COSTS[letter] + extra
                    best[target] = min(best.get(target, (price, "~")), (price, letters + letter))
            state, letters = FOLLOWING[state], letters + "I"
        result.append([(target, price, text) for target, (price, text) in best.items()])
    return result


WAYS = [ways(turn) for turn in range(16)]


def advance(costs: Costs, steps: list[list[tuple]]) -> Costs:
    """Costs after one more turn (or a whole part), where ``steps`` leads from each state."""
    reached: dict[int, tuple] = {}
    for state, (cost, rank) in costs.items():
        for target, price, label in steps[state]:
            option = (cost + price, rank, label)
            if target not in reached or option < reached[target]:
                reached[target] = option
    # Letters from different states differ before either ends, so their ranks decide before the new letters do.
    order = sorted(reached, key=lambda t: reached[t][1:])
    return {t: (reached[t][0], i) for i, t in enumerate(order)}


def meeting_state(forward: Costs, backward: dict[int, int]) -> int:
    """The state with the least total cost; of several, the one whose letters come first."""
    return min((forward[s][0] + backward[s], forward[s][1], s) for s in forward.keys() & backward.keys())[2]


def edits(turns: bytes, start: int, ends: dict[int, int]) -> list[str]:
    """The cheapest edit letters for each of ``turns``, from state ``start`` to one of ``ends`` (state: further cost)."""
    if len(turns) == 1:
        return [min((price + ends[t], letters) for t, price, letters in WAYS[turns[0]][start] if t in ends)[1]]
    middle = len(turns) // 2
    forward: Costs = {start: (0, 0)}
    for turn in turns[:middle]:
        forward = advance(forward, WAYS[turn])
    backward = ends
    for turn in reversed(turns[middle:]):
        backward = {s: min(c) for s in range(4) if (c := [p + backward[t] for t, p, _ in WAYS[turn][s] if t in backward])}
    state = meeting_state(forward, backward)
    return edits(turns[:middle], start, {state: 0}) + edits(turns[middle:], state, ends)


@lru_cache(maxsize=100_000)
def repair(turns: bytes, start: int = START, end: int | None = None) -> list[str]:
    """Edit letters for each of ``turns``; where the conversation ends here (``end`` is None), closing inserts included."""
    letters = edits(turns, start, CLOSING_COSTS if end is None else {end: 0})
    if end is None:
        state = start
        for text, turn in zip(letters, turns):
            state = after(state, text, turn % 4)
        letters[-1] += CLOSING[state]
    return letters


def after(state: int, letters: str, initial: int) -> int:
    """The state after ``letters`` are applied to a turn with this initial."""
    for letter in letters:
        if letter == "K":
            state = kept(state, initial)
        elif letter != "D":
            state = FOLLOWING[state]
    return state


def part_costs(turns: bytes) -> list[list[tuple[int, int, int]]]:
    """For each state before ``turns``: (state after them, cost, rank)."""
    result = []
    for start in range(4):
        costs: Costs = {start: (0, 0)}
        for turn in turns:
            costs = advance(costs, WAYS[turn])
        result.append([(t, cost, rank) for t, (cost, rank) in costs.items()])
    return result


def border_states(parts: list[list[list[tuple[int, int, int]]]]) -> list[tuple[int, int | None]]:
    """The states before and after each part of one conversation (None after the last)."""
    costs: list[Costs] = [{START: (0, 0)}]
    for part in parts:
        costs.append(advance(costs[-1], part))
    end, states = meeting_state(costs[-1], CLOSING_COSTS), [None]
    for before, part in zip(reversed(costs[:-1]), reversed(parts)):
        end = meeting_state(before, {s: cost for s in range(4) for t, cost, _ in part[s] if t == end})
        states.append(end)
    states.reverse()
    return list(zip(states[:-1], states[1:]))


PLACE = ["conv_id", "turn", "role", "key", "second_key", "copy"]
PLACE_TYPE = "conv_id long, turn long, role string, key long, second_key long, copy int"


def _given(conversations: DataFrame) -> DataFrame:
    """The turns with nulls filled and two hashes of their text, which together stand for it."""
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.select("conv_id", "turn", "role", F.xxhash64("text").alias("key"),
                       F.xxhash64(F.lit(1), "text").alias("second_key"), "text")


def _sorted_turns(given: DataFrame) -> DataFrame:
    """Every turn without its text: its place, fault and number, sorted over all partitions (``part``)."""
    same = Window.partitionBy("conv_id", "role", "key", "second_key").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    light = given.select("conv_id", "turn", "role", "key", "second_key", last.alias("last")).withColumn("copy", F.row_number().over(same))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    number = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    number = F.when(F.col("role") == "", 3).otherwise(number)
    extra = F.create_map(*[F.lit(x) for item in FAULTS.items() for x in item])
    ready = light.select(*PLACE, fault.alias("fault")).withColumn("number", number + F.coalesce(extra[F.col("fault")], F.lit(0)))
    tasks = int(given.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialise(ready.repartitionByRange(tasks, *PLACE).sortWithinPartitions(*PLACE)
                       .withColumn("part", F.spark_partition_id()))


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _divided(turns: DataFrame) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """Border states of conversations that lie in several partitions, by (part, conv_id): at most two for each partition."""

    def run(batches):
        open_parts = []
        for (part, conv), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            # Only the first and the last conversation of a partition can go on in another.
            open_parts[1:] = [(part, conv, bytes(r[2] for r in rows))]
        for part, conv, numbers in open_parts:
            costs = [[list(way) for way in ways_on] for ways_on in part_costs(numbers)]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([conv], pa.int64()),
                                              pa.array([costs], pa.list_(pa.list_(pa.list_(pa.int64()))))],
                                             names=["part", "conv_id", "costs"])

    found = turns.select("part", "conv_id", "number").mapInArrow(run, "part int, conv_id long, costs array<array<array<long>>>")
    states = {}
    by_conversation = sorted(found.collect(), key=lambda r: (r["conv_id"] is None, r["conv_id"] or 0, r["part"]))
    for conv, parts in groupby(by_conversation, key=lambda r: r["conv_id"]):
        parts = list(parts)
        if len(parts) > 1:
            states.update(zip([(r["part"], conv) for r in parts], border_states([r["costs"] for r in parts])))
    return states


def _edited(turns: DataFrame) -> DataFrame:
    """The place, fault and edit letters of every turn."""
    states = _divided(turns)

    def run(batches):
        out = []
        for (part, conv), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            rows = list(rows)
            letters = repair(bytes(r[-1] for r in rows), *states.get((part, conv), (START, None)))
            out += [(*r[1:-1], text) for r, text in zip(rows, letters)]
            if len(out) > 5000:
                yield _batch(out, PLACE_TYPE + ", fault string, edits string")
                out = []
        yield _batch(out, PLACE_TYPE + ", fault string, edits string")

    return turns.select("part", *PLACE, "fault", "number").mapInArrow(run, PLACE_TYPE + ", fault string, edits string")


ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, t in zip(columns, types)], names=list(names))


EDIT_LOG = "conv_id long, turn long, given_role string, fault string, edit string, role string, text string"


def edit_log(conversations: DataFrame) -> DataFrame:
    """Return (conv_id, turn, given_role, fault, edit, role, text): every edit of every conversation, in order.

    ``conversations`` has the columns (conv_id, turn, role, text).  Its turns are taken by ``turn``, nulls first, then by
    role and text.  Null roles and texts count as one space, and null ids as one conversation.  ``fault`` is the first
    that applies: ``blank`` (nothing but white space), ``duplicate`` (role and text were there before) or ``truncated``
    (no end mark).  ``edit`` is K (kept), R (new role), D (deleted) or I (inserted, with an empty text).  ``role`` and
    ``text`` are those of the repaired turn, null where it is deleted; an inserted turn has no number and no given role.
    The rows of a conversation lie in one partition, in order.
    """
    given = _given(conversations)
    edited = _edited(_sorted_turns(given))
    # A text comes just before the edits of the turns that have it.
    texts = given.withColumn("copy", F.lit(0)).withColumn("fault", F.lit(None).cast("string")).withColumn("edits", F.lit(None).cast("string"))
    both = texts.unionByName(edited.withColumn("text", F.lit(None).cast("string")))
    tasks = int(given.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        out, size, conv, state, text = [], 0, object(), START, ""
        for row in _rows(batches):
            if row[0] != conv:
                conv, state = row[0], START
            if row[3] == 0:
                text = row[6]
                continue
            _, turn, role, _, fault, letters, _ = row
            for letter in letters:
                state = after(state, letter, INITIALS.find(role[0]) if role else 3)
                if letter == "I":
                    out.append((conv, None, None, None, "I", NAMES[state], ""))
                elif letter == "D":
                    out.append((conv, turn, role, fault, "D", None, None))
                else:
                    out.append((conv, turn, role, fault, letter, role if letter == "K" else NAMES[state], text))
                    size += len(text)
            if len(out) > 5000 or size > 4_000_000:
                yield _batch(out, EDIT_LOG)
                out, size = [], 0
        yield _batch(out, EDIT_LOG)

    return (both.repartition(tasks, "conv_id").sortWithinPartitions(*PLACE)
            .select("conv_id", "turn", "role", "copy", "fault", "edits", "text").mapInArrow(run, EDIT_LOG))


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Return one row for each conversation: what was wrong with it, its repair's cost and letters, and the result's hash.

    ``gaps`` counts the numbers missing between the first and last turn, ``illegal`` the neighbouring turns whose roles
    may not follow each other, and ``audit`` holds the edit letters of ``edit_log`` in order.  ``repaired_sha256`` is the
    hash of the repaired turns as ``role:text``, joined by line feeds.  Nulls are treated as in ``edit_log``.
    """

    def run(batches):
        out = []
        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            digest, audit, counts = hashlib.sha256(), [], dict.fromkeys(FAULTS, 0)
            turns, first, last, before, illegal, cost, line = 0, None, None, None, 0, 0, ""
            for _, turn, given, fault, edit, role, text in rows:
                audit.append(edit)
                cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
                if role is not None:
                    digest.update(f"{line}{role}:{text}".encode())
                    line = "\n"
                if edit == "I":
                    continue
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != last:
                    turns, first, last = turns + 1, turn if first is None else first, turn
                illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
                before = given[:1]
            gaps = last - first + 1 - turns if turns else 0
            out.append((conv, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()))
            if len(out) > 5000:
                yield _batch(out, REPORT)
                out = []
        yield _batch(out, REPORT)

    return edit_log(conversations).mapInArrow(run, REPORT)
