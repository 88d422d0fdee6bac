"""Repair of conversations whose turns were lost, emptied, cut or repeated.

A sound conversation is nothing, or an optional system turn and then turns of
user and assistant in alternation, ending with the assistant.  Turns can be
kept (no cost), given another role (1), deleted (2), and turns with an empty
text can be put in (5).  Blank and repeated turns have to go; one that was cut
off costs 5 more if it stays.  The cheapest edits are a shortest path over a
lattice of places and roles, which an auction finds: a path from each node
grows along its best arc, and shrinks, raising the node's price, where no arc
is worth the price.  Places are settled from the last to the first, so a path
ends as soon as it meets one whose price is final.  In the end the arcs that
cost just the difference of their prices are exactly those on cheapest paths,
and following the first of them by letter gives the first of all cheapest
edits in alphabetical order.

A long conversation is cut into blocks.  The price of passing a block for each
role at either end is worked out for all blocks at once; only these prices, and
no turns, are then put together along the conversation.
"""

from __future__ import annotations

from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.shared import written
from roadpulse.llm.turns import numbered, sequence_digests

#: Turns of one conversation that one task repairs at a time.
BLOCK = 4096
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# What came last: nothing, a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
#: What ends a conversation soundly after each state, and its cost.
ENDINGS = ("", "ua", "a", "")
ENDING_COSTS = tuple(INSERT * len(e) for e in ENDINGS)
NEVER = 1 << 60
#: Edits by letter: u and a put a turn in, U and A relabel one, K keeps and D deletes one.
INITIALS = ("uaUA", "IIRR")
VISIBLE = r"[^\x20\x09-\x0D]"
WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


@cache
def arcs(role: str, fault: str, state: int) -> tuple[tuple[str, int, int, bool], ...]:
    """Edits open to a turn after `state`, by initial: letter, cost, next state,
    and whether the turn is done with."""
    to = NEXT[state]
    out = [("D", DELETE, state, True), ("ua"[to == ASSISTANT], INSERT, to, False)]
    if fault != "x":
        more = CUT_OFF if fault == "t" else 0
        if role == "ua"[to == ASSISTANT]:
            out.append(("K", more, to, True))
        elif role == "s" and state == START:
            out.append(("K", more, SYSTEM, True))
        out.append(("UA"[to == ASSISTANT], RELABEL + more, to, True))
    return tuple(out)


@lru_cache(20_000)
def auction(roles: str, faults: str, after: tuple[int, ...]) -> list[list[int]]:
    """The price of every state before each turn and after the last, where it
    is `after`: the least cost from there on."""
    places = [list(after)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        ahead = places[-1]
        # No arc costs less than nothing, so no price starts too high.
        price, settled = [min(ahead)] * 4, [False] * 4
        if after[USER] == after[ASSISTANT] == NEVER:  # no way leads back to the start of a conversation
            price[USER] = price[ASSISTANT] = NEVER
            settled[USER] = settled[ASSISTANT] = True
        for origin in STATES:
            path = [origin]
            while not settled[path[-1]]:
                node = path[-1]
                worth, _, to, done = min((min(cost + (ahead if done else price)[to], NEVER), not done, to, done)
                                         for _, cost, to, done in arcs(role, fault, node))
                if price[node] < worth:
                    price[node] = worth
                    if len(path) > 1:
                        path.pop()
                elif done:
                    break
                else:
                    path.append(to)
            for node in path:
                settled[node] = True
        places.append(price)
    return places[::-1]


def passing_costs(roles: str, faults: str) -> list[list[int]]:
    """For each state at the end of a block, the cost from each at its start."""
    return [auction(roles, faults, tuple(0 if s == end else NEVER for s in STATES))[0] for end in STATES]


def costs_after(blocks: list[list[list[int]]]) -> list[list[int]]:
    """The least cost after each block of a conversation, by state."""
    out = [list(ENDING_COSTS)]
    for costs in reversed(blocks[1:]):
        out.append([min(min(costs[end][start] + out[-1][end] for end in STATES), NEVER) for start in STATES])
    return out[::-1]


def traced(roles: str, faults: str, after: list[int], first: bool, last: bool) -> list[tuple[int, int, list[str]]]:
    """For each state that a block may start in: its price, the state at the
    end and the edits at each turn."""
    places, out = auction(roles, faults, tuple(after)), []
    for state in STATES[:1] if first else STATES:
        price, steps = places[0][state], []
        for here, ahead, role, fault in zip(places, places[1:], roles, faults):
            step, done = "", price >= NEVER
            while not done:
                letter, _, state, done = min(
                    (a for a in arcs(role, fault, state) if a[1] + (ahead if a[3] else here)[a[2]] == here[state]),
                    key=lambda a: a[0].translate(str.maketrans(*INITIALS)))
                step += letter
            steps.append(step)
        if last:
            steps[-1] += ENDINGS[state]
        out.append((price, state, steps))
    return out


def states_before(blocks: list[list[int]]) -> list[int]:
    """The state before each block, from the state at its end for each at its start."""
    out = [START]
    for ends in blocks[:-1]:
        out.append(ends[out[-1]])
    return out


def _along(blocks: DataFrame, column: str, result: str, function, kind: str) -> DataFrame:
    """Apply `function` to a column's values along each conversation of
    several blocks: conv_id, block and the value that it gives for each."""
    values = F.array_sort(F.collect_list(F.struct("block", column))).getField(column)
    chained = blocks.where("n_blocks > 1").groupBy("conv_id").agg(values.alias("v"))
    return chained.select("conv_id", F.posexplode(F.udf(function, f"array<{kind}>", useArrow=True)("v")).alias("block", result))


def marked(turns: DataFrame) -> DataFrame:
    """Every turn of `numbered` with its first fault, `x` for a blank one or a
    repeat of an earlier role and text, `t` for one cut off, and `-`: conv_id,
    depth, turn, letter, blank, duplicate, truncated, fault."""
    text = F.rtrim("text", F.lit(WHITE))
    initial = F.left("role", F.lit(1))
    rows = turns.select("conv_id", "depth", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("letter"),
                        (~F.col("text").rlike(VISIBLE)).alias("blank"), (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("cut"),
                        F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256).alias("digest"))
    first = rows.groupBy("conv_id", "digest").agg(F.min("depth").alias("first"), F.count("depth").alias("n")).where("n > 1").drop("n")
    duplicate = ~F.col("blank") & (F.col("depth") > F.coalesce("first", "depth"))
    truncated = ~F.col("blank") & ~duplicate & F.col("cut")
    return rows.join(first, ["conv_id", "digest"], "left").select(
        "conv_id", "depth", "turn", "letter", "blank", duplicate.alias("duplicate"), truncated.alias("truncated"),
        F.when(F.col("blank") | duplicate, "x").when(truncated, "t").otherwise("-").alias("fault"))


def edits(marks: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in blocks: conv_id, block,
    letters, price (of all that follows), steps (the edits at each turn)."""
    members = F.array_sort(F.collect_list(F.struct("depth", "letter", "fault")))
    blocks = (marks.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).cast("int").alias("block")).agg(members.alias("m"))
              .select("conv_id", "block", *[F.array_join(f"m.{c}", "").alias(c) for c in ("letter", "fault")],
                      F.count("block").over(Window.partitionBy("conv_id")).alias("n_blocks")))
    blocks = written(blocks, "turn-blocks")
    crossing = blocks.where("n_blocks > 1").withColumn("costs", F.udf(passing_costs, "array<array<bigint>>", useArrow=True)("letter", "fault"))
    after = _along(crossing, "costs", "after", costs_after, "array<bigint>")
    trace = F.udf(traced, "array<struct<price:bigint,state:int,steps:array<string>>>", useArrow=True)
    ways = written(blocks.join(after, ["conv_id", "block"], "left").withColumn("ways", trace(
        "letter", "fault", F.coalesce("after", F.array(*map(F.lit, ENDING_COSTS))), F.col("block") == 0, F.col("block") == F.col("n_blocks") - 1)), "turn-edits")
    ends = ways.withColumn("ends", F.col("ways.state"))
    before = _along(ends, "ends", "before", states_before, "int")
    way = F.get("ways", F.coalesce("before", F.lit(START)))
    return ways.join(before, ["conv_id", "block"], "left").select("conv_id", "block", "letter", way["price"].alias("price"), way["steps"].alias("steps"))


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of `numbered` after the edits: conv_id, depth and part (their
    order), role, text."""
    place = (F.col("depth") - 1)
    steps = (turns.withColumn("block", F.floor(place / BLOCK).cast("int")).join(found.select("conv_id", "block", "steps"), ["conv_id", "block"])
             .select("conv_id", "depth", "role", "text", F.posexplode(F.split(F.get("steps", (place % BLOCK).cast("int")), "")).alias("part", "edit"))
             .where("edit not in ('', 'D')"))
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return steps.select("conv_id", "depth", "part", role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def _total(column: str | Column) -> Column:
    return F.sum(F.col(column).cast("long") if isinstance(column, str) else column)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns (see `repaired`) and a report for each conversation that
    has turns: gaps (turn numbers missing between its first and last), blank,
    duplicate, truncated, illegal (neighbours whose roles don't follow each
    other), cost, audit (the initials of all edits), repaired_sha256 (of the
    lines `role:text`).

    `turns` holds conv_id, turn, role and text; other columns are ignored.
    Null roles and texts count as one space, so such a turn is blank or has a
    role that must change.  Turns are ordered as `numbered` says.  A
    conversation without a sound turn ends up empty.
    """
    known = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = numbered(known)
    marks = written(marked(rows), "turn-marks")
    found = written(edits(marks), "repairs")
    result = repaired(rows, found)
    counts = marks.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[_total(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    before = F.lag(F.right("letter", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("block"))
    letters = found.withColumn("letter", F.concat(F.coalesce(before, F.lit("")), "letter"))
    initials = F.translate(F.array_join("steps", ""), *INITIALS)
    audits = letters.groupBy("conv_id").agg(
        _total(F.length("letter") - 1 - F.regexp_count("letter", F.lit("(?=su|ua|au)"))).alias("illegal"),
        F.min_by("price", "block").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", initials.alias("a")))).getField("a"), "").alias("audit"))
    digests = sequence_digests(result.withColumn("piece", F.concat_ws(":", "role", "text")), "conv_id", ["depth", "part"], "\n")
    report = counts.join(audits, "conv_id").join(digests, "conv_id", "left").select(
        *counts.columns, "illegal", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    return result, report


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of `repair` for all `conversations` (conv_id); one without
    turns has no faults and needs no edits."""
    report = repair(turns)[1]
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(report, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c) for c in report.columns if c != "conv_id"])
