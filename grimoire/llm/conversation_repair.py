"""Repairing the order of turns in conversations with as little change as possible.

A repaired conversation is empty, or has an optional system turn followed by user and assistant turns in
alternation, ending with an assistant. A turn may be kept (cost 0), given the role it needs (2) or
deleted (3), and an empty turn may be inserted anywhere (2). Blank turns and repeats of an earlier turn
have to go; a turn kept without a closing mark costs 1 more. Among the cheapest repairs, the one whose
letters (D delete, I insert, K keep, R role) come first in ASCII order is taken.

The cheapest repair is a shortest path over four states, what the turn before was, found backwards from
the end. Costs ahead matter only up to a constant, and only a few vectors of such costs can occur. Long
conversations are therefore cut into chunks that start from every possible vector at once. Within a
few turns most vectors become equal up to a constant, and the chunk needs nothing from the rest. Where some
stay apart, passes join each chunk with twice as many chunks each time, until they do agree or reach
the end. The stitched costs then drive one pass forward that picks the edits. No task ever holds more
than a chunk, however long a conversation is.

Turns follow their number (null first), then role and text hash. A null role or text counts as empty.
Equal rows are repeats. Extra columns are dropped. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grimoire.llm.tables import BLANKS, saved

START, SYSTEM, USER, ASSISTANT = range(4)
KEEP, ROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
#: State after a turn of the needed role, by state: a user turn unless a user spoke last.
NEEDED = (USER, USER, ASSISTANT, USER)
_INITIALS, _FAULTS = "sua", ("", "truncated", "gone")
_LEGAL = {"su", "ua", "au"}
_REPAIR = T.StructType().add("steps", T.ArrayType(T.StringType())).add("cost", T.LongType()).add("illegal", T.LongType())

Costs = tuple[int, ...]


def _code(initial: int, fault: int) -> str:
    return chr(97 + 4 * fault + initial)


def _relative(costs: list[int]) -> Costs:
    return tuple(x - min(costs) for x in costs)


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):
        costs = [min(x, INSERT + costs[NEEDED[q]]) for q, x in enumerate(costs)]
    return costs


#: Costs ahead once no turn is left: after a system turn two are missing, after a user one.
END = _relative(_with_inserts([0, 99, 99, 0]))


def _edits(ahead: Costs, code: str, state: int) -> list[tuple[int, str, int]]:
    """(total cost, step, next state) of the ways to take a turn; a step is D, K, or U or A for a new role."""
    fault, initial = divmod(ord(code) - 97, 4)
    ways = [(DELETE + ahead[state], "D", state)]
    if fault == 2:
        return ways
    extra = UNFINISHED * fault
    to = NEEDED[state]
    if initial == 0 and state == START:
        ways.append((KEEP + extra + ahead[SYSTEM], "K", SYSTEM))
    elif initial == to - 1:
        ways.append((KEEP + extra + ahead[to], "K", to))
    ways.append((ROLE + extra + ahead[to], "U" if to == USER else "A", to))
    return ways


def _before(ahead: Costs, code: str) -> list[int]:
    return _with_inserts([min(_edits(ahead, code, q))[0] for q in range(4)])


@lru_cache(maxsize=None)
def _turn(ahead: Costs, code: str, state: int) -> tuple[str, int, int]:
    """Steps (u and a insert a turn), next state and cost that take one turn in the cheapest, then least way."""
    costs, steps, spent = _before(ahead, code), "", 0
    while True:
        ways = [(total, {"D": "D", "K": "K"}.get(step, "R"), step, to) for total, step, to in _edits(ahead, code, state)]
        to = NEEDED[state]
        ways.append((INSERT + costs[to], "I", "u" if to == USER else "a", to))
        total, letter, step, to = min(ways)
        spent += total - (costs[to] if letter == "I" else ahead[to])
        steps, state = steps + step, to
        if letter != "I":
            return steps, state, spent


def _possible_costs() -> tuple[list[Costs], dict[str, list[int]]]:
    """Every vector of relative costs that turns can lead to from END, and by code the vector each leads to."""
    codes = [_code(i, f) for f in range(len(_FAULTS)) for i in range(4)]
    vectors, number = [END], {END: 0}
    moves: dict[str, list[int]] = {c: [] for c in codes}
    for vector in vectors:
        for code in codes:
            found = _relative(_before(vector, code))
            if found not in number:
                number[found] = len(vectors)
                vectors.append(found)
            moves[code].append(number[found])
    return vectors, moves


VECTORS, MOVES = _possible_costs()


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _vectors_before(codes: pd.Series) -> pd.Series:
    """For every vector of costs after a chunk, the vector before it."""

    def run(chunk: str) -> list[int]:
        now = list(range(len(VECTORS)))
        for code in reversed(chunk):
            moves = MOVES[code]
            now = [moves[x] for x in now] if len(now) > 1 else [moves[now[0]]]
            if len(now) > 1 and len(set(now)) == 1:
                now = now[:1]
        return now * (len(VECTORS) // len(now))

    return codes.map(run)


def _trace(chunk: str, after: int, state: int) -> tuple[list[str], int, int]:
    ahead = [after]
    for code in reversed(chunk):
        ahead.append(MOVES[code][ahead[-1]])
    steps, cost = [], 0
    for code, vector in zip(chunk, reversed(ahead[:-1]), strict=True):
        step, state, spent = _turn(VECTORS[vector], code, state)
        steps.append(step)
        cost += spent
    return steps, state, cost


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _states_after(codes: pd.Series, after: pd.Series) -> pd.Series:
    """For every state before a chunk, the state after it."""
    return pd.Series([[_trace(c, v, q)[1] for q in range(4)] for c, v in zip(codes, after, strict=True)], dtype=object)


@F.pandas_udf(_REPAIR)
def _repair(codes: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series, previous: pd.Series) -> pd.DataFrame:
    """Steps per turn, their cost, and neighbors with roles that may not follow each other."""
    rows = []
    for chunk, vector, start, ends, before in zip(codes, after, state, last, previous, strict=True):
        steps, end, cost = _trace(chunk, vector, start)
        if ends and end in (SYSTEM, USER):
            missing = "ua" if end == SYSTEM else "a"
            steps[-1] += missing
            cost += INSERT * len(missing)
        roles = [(_INITIALS + "?")[(ord(x) - 97) % 4] for x in (before or "") + chunk]
        rows.append((steps, cost, sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))))
    return pd.DataFrame(rows, columns=["steps", "cost", "illegal"])


def _arriving(links: DataFrame, start: int) -> DataFrame:
    """(chain, n, value): what reaches link n when `start` enters link 0 and every link maps it by `moves`.

    Each pass joins a link with twice as many before it, until its result no longer depends on them.
    """
    links, span = saved(links, "links"), 1
    while not links.where((F.col("n") >= span) & (F.size(F.array_distinct("moves")) > 1)).isEmpty():
        earlier = links.select("chain", (F.col("n") + span).alias("n"), F.col("moves").alias("earlier"))
        joined = links.join(earlier, ["chain", "n"], "left")
        moves = F.expr("if(earlier is null, moves, transform(earlier, x -> moves[x]))")
        links, span = saved(joined.select("chain", "n", moves.alias("moves")), "links"), 2 * span
    return links.select("chain", (F.col("n") + 1).alias("n"), F.col("moves")[start].alias("value"))


def _chunks(turns: DataFrame, chunk_bits: int) -> DataFrame:
    """Runs of up to 2 ** chunk_bits turns of a conversation, with a letter per turn for role and fault."""
    text_key = F.sha2(F.concat_ws("\0", F.length("role"), "role", "text"), 256)
    firsts = turns.groupBy("conv_id", text_key.alias("text_key")).agg(F.min("position").alias("position"))
    seen = turns.select("conv_id", "position", "turn", "role", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("end"))
    seen = seen.join(firsts.select("position", F.lit(True).alias("first")), "position", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    initial = F.coalesce(F.nullif(F.instr(F.lit(_INITIALS), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    level = F.when(fault.isin("blank", "duplicate"), 2).when(fault == "truncated", 1).otherwise(0)
    row = F.struct("position", "turn", F.char(97 + 4 * level + initial).alias("code"), fault.alias("fault"))
    rows = seen.groupBy("conv_id", F.shiftright("position", chunk_bits).alias("chunk")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    own = Window.partitionBy("conv_id")
    order = own.orderBy("chunk")
    listed = rows.select(
        "conv_id", "chunk", F.col("rows.position").alias("positions"), F.col("rows.fault").alias("faults"),
        F.array_join("rows.code", "").alias("codes"), F.array_distinct(F.filter("rows.turn", lambda x: x.isNotNull())).alias("turns"),
    )
    return listed.select(
        F.min(F.col("positions")[0]).over(own).alias("chain"), (F.row_number().over(order) - 1).alias("n"),
        F.count(F.lit(1)).over(own).alias("chunks"), F.lag(F.right("codes", F.lit(1))).over(order).alias("previous"),
        F.lag(F.array_max("turns")).over(order).alias("previous_turn"), "*",
    )


def repair_conversations(turns: DataFrame, chunk_bits: int = 12) -> tuple[DataFrame, DataFrame]:
    """The turns in order with their steps, and a report per conversation.

    The first table holds conv_id, position, turn, role, text and steps: what happens at a turn, as D, K, U or A
    (new role user or assistant), with u or a for turns inserted before or after it. The second holds
    conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal, cost and audit.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]
    ordered = saved(filled.orderBy(*order).withColumn("position", F.monotonically_increasing_id()), "turns")
    chunks = saved(_chunks(ordered, chunk_bits), "turn-chunks")

    long = chunks.where("chunks > 1")
    backward = long.select("chain", (F.col("chunks") - 1 - F.col("n")).alias("n"), _vectors_before("codes").alias("moves"))
    after = _arriving(backward, 0).withColumnRenamed("value", "after").withColumnRenamed("n", "from_end")
    known = long.withColumn("from_end", F.col("chunks") - 1 - F.col("n")).join(after, ["chain", "from_end"], "left")
    known = saved(known.select("chain", "n", "codes", F.coalesce("after", F.lit(0)).alias("after")), "turn-costs")
    forward = known.select("chain", "n", _states_after("codes", "after").alias("moves"))
    state = _arriving(forward, START).withColumnRenamed("value", "state")
    stitched = known.select("chain", "n", "after").join(state, ["chain", "n"], "left")

    traced = chunks.join(stitched, ["chain", "n"], "left").withColumns(
        {"after": F.coalesce("after", F.lit(0)), "state": F.coalesce("state", F.lit(START)), "last": F.col("n") + 1 == F.col("chunks")}
    )
    repaired = saved(traced.withColumn("repair", _repair("codes", "after", "state", "last", "previous")), "turn-repairs")
    steps = repaired.select(F.explode(F.arrays_zip("positions", F.col("repair.steps").alias("steps"))).alias("x"))
    edited = ordered.join(steps.select(F.col("x.positions").alias("position"), "x.steps"), "position")
    return edited.select("conv_id", "position", "turn", "role", "text", "steps"), _report(repaired)


def _report(repaired: DataFrame) -> DataFrame:
    letters = F.translate(F.array_join("repair.steps", ""), "UAua", "RRII")
    counts = [F.expr(f"sum(size(filter(faults, x -> x = '{fault}')))").alias(fault) for fault in ("blank", "duplicate", "truncated")]
    again = F.coalesce(F.array_contains("turns", F.col("previous_turn")), F.lit(False)).cast("int")
    gaps = F.max(F.array_max("turns")) - F.min(F.array_min("turns")) + 1 - F.sum(F.size("turns") - again)
    audits = F.sort_array(F.collect_list(F.struct("n", letters.alias("letters"))))
    return repaired.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *counts, F.sum("repair.illegal").alias("illegal"),
        F.sum("repair.cost").alias("cost"), F.array_join(audits["letters"], "").alias("audit"),
    )


def repaired_turns(edited: DataFrame) -> DataFrame:
    """(conv_id, position, part, role, text) of the repaired conversations, in order of position and part."""
    letters = F.expr("transform(sequence(1, length(steps)), i -> substr(steps, i, 1))")
    parts = edited.select("*", F.posexplode(letters).alias("part", "step")).where("step <> 'D'")
    role = F.when(F.upper("step") == "U", "user").when(F.upper("step") == "A", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("step").isin("u", "a"), "").otherwise(F.col("text"))
    return parts.select("conv_id", "position", "part", role.alias("role"), text.alias("text"))
