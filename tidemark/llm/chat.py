"""Chat formatting: the cheapest repair of each conversation's roles, then rendering.

A legal conversation has at most one system turn, at its start, and then user
and assistant turns in alternation, the user first and the assistant last. A
turn may be merged with the one before it, get another role, or be preceded by
an empty turn; dynamic programming over the automaton of legal turns finds the
changes with the lowest total cost.

Long conversations are repaired in parts of ``PART`` turns. Each part is
summarised by the cheapest way from every state to every other one; these small
tables decide the states between parts, and the parts are then repaired on
their own. Turn numbers deal out the parts; where they repeat so often that a
part has more turns, it is cut further by the order of its turns. No task holds
a whole long conversation.

Turns are taken in order of ``turn``, ties by role and text, null first; a
repeated row is a turn of its own. A null or unknown role must be replaced, and
a null text is empty. Turns without a conversation id form one conversation. An
empty table gives an empty result, and other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import stored
from tidemark.storage import run_dir

PART = 1000
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: role for role, state in ROLES.items()}
MERGE, RELABEL, INSERT, NEVER = 1, 6, 4, 1 << 40


def step(state: int, role: int) -> tuple[int, int | None]:
    """The cost of a turn of ``role`` after ``state``, and the empty turn that must come before it."""
    if state == role:
        return MERGE, None
    if role == SYSTEM:
        return (0, None) if state == START else (NEVER, None)
    if role == USER or state == USER:
        return 0, None
    return INSERT, USER


def best_paths(roles: list[int | None], state: int) -> list[dict[int, tuple[int, int]]]:
    """For each turn: its possible roles with the lowest cost up to it and the role before."""
    costs, steps = {state: 0}, []
    for role in roles:
        now = {}
        for to in (SYSTEM, USER, ASSISTANT):
            change = 0 if role == to else RELABEL
            total, before = min((cost + step(at, to)[0] + change, at) for at, cost in costs.items())
            if total < NEVER:
                now[to] = (total, before)
        steps.append(now)
        costs = {to: total for to, (total, _) in now.items()}
    return steps


def repaired(roles: list[int | None], first: int, last: int) -> list[int]:
    """The cheapest legal roles from state ``first`` to state ``last``."""
    steps, out = best_paths(roles, first), [last]
    for at in reversed(steps[1:]):
        out.append(at[out[-1]][1])
    return out[::-1]


def part_states(costs: list[dict[tuple[int, int], int]]) -> list[tuple[int, int]]:
    """The states before and after each part on the cheapest way to a legal end."""
    best, trail = {START: 0}, []
    for table in costs:
        now = {}
        for (a, b), cost in sorted(table.items()):
            if a in best and best[a] + cost < now.get(b, (NEVER, 0))[0]:
                now[b] = (best[a] + cost, a)
        trail.append(now)
        best = {b: cost for b, (cost, _) in now.items()}
    end = min(best, key=lambda s: (best[s] + {ASSISTANT: 0, USER: INSERT}.get(s, 2 * INSERT), s))
    states = []
    for now in reversed(trail):
        states.append((now[end][1], end))
        end = now[end][1]
    return states[::-1]


def rendered(turns: list[tuple[int, str]], before: int, ends: bool) -> list[str]:
    """ChatML text of each repaired turn; the mark that ends a turn is written when the next one begins."""
    out = []

    def begin(role: int, before: int) -> str:
        return ("" if before == START else "<|im_end|>\n") + f"<|im_start|>{NAMES[role]}\n"
    for role, text in turns:
        empty, mark = step(before, role)[1], ""
        if empty:
            mark, before = begin(empty, before), empty
        mark += "\n" if role == before else begin(role, before)
        # Marks inside a text must not end its turn.
        out.append(mark + text.replace("<|im_", "<| im_"))
        before = role
    if ends:
        for role in {ASSISTANT: (), USER: (ASSISTANT,)}.get(before, (USER, ASSISTANT)):
            out[-1] += begin(role, before)
            before = role
        out[-1] += "<|im_end|>\n"
    return out


def turn_costs(given: list[int | None], roles: list[int], before: int, ends: bool) -> list[int]:
    """What the repair of each turn costs; the last one also pays for the empty turns after it."""
    costs = [step(at, role)[0] + (RELABEL if role != old else 0)
             for at, role, old in zip([before, *roles], roles, given, strict=False)]
    if ends:
        costs[-1] += {ASSISTANT: 0, USER: INSERT}.get(roles[-1], 2 * INSERT)
    return costs


def _groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[tuple, list[dict]]]:
    """Neighbouring rows with equal keys."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, lambda r: tuple(r[k] for k in keys)):
        yield key, list(group)


def _in_parts(turns: DataFrame) -> DataFrame:
    """``turns`` with ``part`` and ``piece``, which together mark at most ``PART`` turns and follow their order."""
    # Turn numbers, not row numbers, deal out the parts: that needs no sort of a whole conversation.
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-1)))
    crowded = turns.groupBy("conv_id", "part").count().where(F.col("count") > PART).alias("c")
    same = F.expr("t.conv_id <=> c.conv_id and t.part = c.part")
    # Equal turns may be parted anywhere, so a row number makes them differ.
    order = ["conv_id", "part", "turn", "role", "text", "row"]
    ordered = turns.alias("t").join(crowded, same, "left_semi").withColumn("row", F.monotonically_increasing_id()) \
        .repartitionByRange(*order).sortWithinPartitions(*order)
    # These numbers rise within and between the ranges. They are stored, as other ranges may be drawn next time.
    pieces = stored(ordered.withColumn("piece", F.floor(F.monotonically_increasing_id() / PART)).drop("row"),
                    run_dir(turns.sparkSession, "crowded-turns"))
    return turns.alias("t").join(crowded, same, "left_anti").withColumn("piece", F.lit(0).cast("bigint")) \
        .unionByName(pieces)


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, cost, rendered): one row for each of the turns (conv_id, turn, role, text).

    ``position`` counts a conversation's turns from 0, and ``role`` is the
    repaired one. Joined in this order, ``rendered`` is the conversation's text:
    empty turns that had to be added are part of the turn beside them, and a
    merged turn goes on without a mark.
    """
    kind = turns.schema["conv_id"].dataType
    # Ids of any type are compared as text.
    turns = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    turns = _in_parts(turns)
    parts = turns.repartition("conv_id", "part", "piece") \
        .sortWithinPartitions("conv_id", "part", "piece", "turn", "role", "text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, part, piece), rows in _groups(batches, ("conv_id", "part", "piece")):
            roles = [ROLES.get(r["role"]) for r in rows]
            ways = [{"a": a, "b": b, "cost": cost} for a in range(4)
                    for b, (cost, _) in best_paths(roles, a)[-1].items()]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "part": part, "piece": piece, "n": len(rows), "ways": ways}], summary)

    def decide(ways: list) -> list:
        return part_states([{(w["a"], w["b"]): w["cost"] for w in table} for table in ways])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                states = decide([p["ways"] for p in row["parts"]])
                starts = accumulate((p["n"] for p in row["parts"]), initial=0)
                rows += [{"conv_id": row["conv_id"], "part": p["part"], "piece": p["piece"], "start": start,
                          "first": a, "last": b, "ends": p is row["parts"][-1]}
                         for p, (a, b), start in zip(row["parts"], states, starts, strict=False)]
            yield pa.RecordBatch.from_pylist(rows, chosen)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, _, _), rows in _groups(batches, ("conv_id", "part", "piece")):
            start, first, last, ends = (rows[0][k] for k in ("start", "first", "last", "ends"))
            given = [ROLES.get(r["role"]) for r in rows]
            roles = repaired(given, first, last)
            texts = rendered([(role, r["text"]) for role, r in zip(roles, rows, strict=True)], first, ends)
            yield pa.RecordBatch.from_arrays([
                pa.array([conv] * len(rows), pa.string()), pa.array(range(start, start + len(rows)), pa.int64()),
                pa.array([NAMES[r] for r in roles]), pa.array(turn_costs(given, roles, first, ends), pa.int64()),
                pa.array(texts, pa.string())], names=["conv_id", "position", "role", "cost", "rendered"])

    way = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64())]))
    summary = pa.schema([("conv_id", pa.string()), ("part", pa.int64()), ("piece", pa.int64()),
                         ("n", pa.int64()), ("ways", way)])
    chosen = pa.schema([("conv_id", pa.string()), ("part", pa.int64()), ("piece", pa.int64()), ("start", pa.int64()),
                        ("first", pa.int32()), ("last", pa.int32()), ("ends", pa.bool_())])
    ways = parts.select("conv_id", "part", "piece", "role").mapInArrow(
        summarise, "conv_id string, part bigint, piece bigint, n bigint, ways array<struct<a:int,b:int,cost:bigint>>")
    states = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "piece", "n", "ways"))).alias("parts")) \
        .mapInArrow(choose, "conv_id string, part bigint, piece bigint, start bigint, first int, last int, ends boolean")
    joined = turns.alias("t").join(states.alias("s"), F.expr(
        "t.conv_id <=> s.conv_id and t.part = s.part and t.piece = s.piece")) \
        .select("t.*", "start", "first", "last", "ends")
    return joined.repartition("conv_id", "part", "piece") \
        .sortWithinPartitions("conv_id", "part", "piece", "turn", "role", "text") \
        .mapInArrow(repair, "conv_id string, position bigint, role string, cost bigint, rendered string") \
        .withColumn("conv_id", F.col("conv_id").cast(kind))
