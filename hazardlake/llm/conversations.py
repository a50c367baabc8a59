"""Repair of conversation structure by the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in pairs. Turns can
be kept (K, free), given the role user or assistant (R, 1) or deleted (D, 2), and empty user or
assistant turns inserted (I, 5). Blank turns and repeats of an earlier turn must go; a turn that breaks off
costs 5 more wherever it stays. Of all cheapest ways the one whose letters, in order, are least is taken.

The edits are paths through a lattice of (turns read, role last written). Two Dijkstra searches, one
from either end, run until they have met and no crossing of equal cost is left; the least letters
over all crossings win. Long conversations are cut into segments of :data:`SEGMENT_TURNS` turns, searched
in parallel between all pairs of states; a small table of costs and ranks then tells which
searches join up best. So no task reads all turns of a conversation.

Turns are ordered by number (nulls first), then role and text. A null text is blank; null roles are
equal. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.positions import with_positions

SEGMENT_TURNS = 256
WHITE_SPACE = " \t\n\v\f\r"

#: The role last written, as a state, and where user (u), assistant (a) and system (s) turns lead from it.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: States in which a conversation may end.
ENDS = (START, ASSISTANT)
REROLE_COST, DELETE_COST, INSERT_COST, BROKEN_COST = 1, 2, 5, 5
SOUND_PAIRS = ("su", "ua", "au")

#: One character per turn for the search: its role's initial (o: any other) in lower case, in upper case
#: if it breaks off, and as a digit if it must go.
CODES = {"sound": "suao", "truncated": "SUAO", "gone": "0123"}

_OPTION = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()),
                     ("audit", pa.string())])
_OPTION_FIELDS = "array<struct<entry:int,exit:int,cost:bigint,rank:int,audit:string>>"


class Repair(NamedTuple):
    """``report``: faults, cost and edits per conversation; ``turns``: the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _lattice(codes: str, last: bool) -> tuple[dict, dict]:
    """Edges (letter, cost, node) from and to every node (turns read, state).

    Turns can be inserted before a turn, and behind all turns only in the last segment; so no list
    of edits of a segment is the beginning of another.
    """
    onward, back = {}, {}
    for read in range(len(codes) + 1):
        for state, steps in STEPS.items():
            edges = []
            written = next(steps[role] for role in "ua" if role in steps)
            if read < len(codes):
                code = codes[read]
                edges.append(("D", DELETE_COST, (read + 1, state)))
                if not code.isdigit():
                    broken = BROKEN_COST if code.isupper() else 0
                    edges.append(("R", REROLE_COST + broken, (read + 1, written)))
                    if code.lower() in steps:
                        edges.append(("K", broken, (read + 1, steps[code.lower()])))
            if read < len(codes) or last:
                edges.append(("I", INSERT_COST, (read, written)))
            onward[read, state] = edges
            for letter, cost, node in edges:
                back.setdefault(node, []).append((letter, cost, (read, state)))
    return onward, back


def cheapest_path(lattice: tuple[dict, dict], source: tuple, target: tuple) -> tuple[int, str] | None:
    """Least cost from source to target and the least letters of that cost; None without a path."""
    labels = ({source: (0, "")}, {target: (0, "")})
    heaps = ([(0, "", source)], [(0, "", target)])
    best = 0 if source == target else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, audit, node = heappop(heaps[side])
        if labels[side][node] != (cost, audit):
            continue
        for letter, extra, reached in lattice[side].get(node, ()):
            found = (cost + extra, letter + audit if side else audit + letter)
            if reached in labels[side] and labels[side][reached] <= found:
                continue
            labels[side][reached] = found
            heappush(heaps[side], (*found, reached))
            if reached in labels[1 - side]:
                total = found[0] + labels[1 - side][reached][0]
                best = total if best is None else min(best, total)
    return min(((labels[0][node][0] + labels[1][node][0], labels[0][node][1] + labels[1][node][1])
                for node in labels[0].keys() & labels[1].keys()), default=None)


@lru_cache(100_000)
def segment_options(codes: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a segment between all states before and behind it.

    ``rank`` orders the options by their letters.
    """
    lattice = _lattice(codes, last)
    found = [(entry, exit_, cheapest_path(lattice, (0, entry), (len(codes), exit_)))
             for entry in ([START] if first else STEPS) for exit_ in (ENDS if last else STEPS)]
    found = [(entry, exit_, *path) for entry, exit_, path in found if path]
    order = sorted({audit for *_, audit in found})
    return [{"entry": entry, "exit": exit_, "cost": cost, "rank": order.index(audit), "audit": audit}
            for entry, exit_, cost, audit in found]


def join_options(segments: list[list[dict]]) -> list[int]:
    """The option to take in each segment, given costs and ranks of all."""
    reached = {START: (0, 0)}
    taken = []
    for options in segments:
        ways = {}
        for number, option in enumerate(options):
            if option["entry"] in reached:
                cost, rank = reached[option["entry"]]
                way = (cost + option["cost"], (rank, option["rank"]), number)
                ways[option["exit"]] = min(way, ways.get(option["exit"], way))
        order = sorted({ranks for _, ranks, _ in ways.values()})
        reached = {state: (cost, order.index(ranks)) for state, (cost, ranks, _) in ways.items()}
        taken.append({state: number for state, (_, _, number) in ways.items()})
    state = min(reached, key=reached.get)
    chosen = []
    for options, ways in zip(reversed(segments), reversed(taken)):
        chosen.append(ways[state])
        state = options[ways[state]]["entry"]
    return chosen[::-1]


def edited_turns(codes: str, entry: int, audit: str) -> list[tuple[int | None, str | None]]:
    """What is left: the place of each turn in the segment (None: inserted) and its new role (None: its own)."""
    turns, read, state = [], 0, entry
    for letter in audit:
        if letter != "D":
            role = codes[read].lower() if letter == "K" else next(r for r in "ua" if r in STEPS[state])
            state = STEPS[state][role]
            turns.append((None if letter == "I" else read, None if letter == "K" else {"u": "user", "a": "assistant"}[role]))
        read += letter != "I"
    return turns


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        options = [segment_options(*row) for row in zip(*(batch[name].to_pylist() for name in ("codes", "first", "last")))]
        yield batch.append_column("options", pa.array(options, pa.list_(_OPTION)))


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chosen = [join_options(segments) for segments in batch["segments"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conversation"], pa.array(chosen, pa.list_(pa.int32()))], ["conversation", "chosen"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(conversation, segment, number, None if place is None else begin + place, role)
                for conversation, segment, begin, codes, entry, audit in zip(*(column.to_pylist() for column in batch.columns))
                for number, (place, role) in enumerate(edited_turns(codes, entry, audit))]
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["conversation", "segment", "number", "position", "new_role"])


def _with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their position, the first fault of each and its code for the search."""
    name = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = with_positions(turns.select(name.alias("conversation"), "conv_id", "turn", "role", "text"),
                          "conversation", ["turn", "role", "text"])
    same = F.sha2(F.to_json(F.struct("conversation", "role", "text")), 256)
    repeated = rows.groupBy(same.alias("same")).agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.withColumn("same", same).join(repeated, "same", "left")
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    fault = F.when(text == "", "blank").when(F.col("position") > F.col("first"), "duplicate").when(
        ~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = F.when(fault.isin("blank", "duplicate"), F.translate(initial, CODES["sound"], CODES["gone"])).when(
        fault == "truncated", F.upper(initial)).otherwise(initial)
    return rows.select("conversation", "conv_id", "turn", "role", "text", "position", "group_rows",
                       fault.alias("fault"), initial.alias("initial"), kind.alias("code"))


def repair(turns: DataFrame) -> Repair:
    """Find the faults of conversations (conv_id, turn, role, text) and repair their structure.

    The report has conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit (the edits' letters). The
    repaired turns have conv_id, segment, number, role and text, ordered by segment and number.
    """
    rows = _with_faults(turns).checkpoint()
    segment = F.floor(F.col("position") / SEGMENT_TURNS)
    # The first turn of a segment is also told to the segment before, whose last pair it completes.
    shared = (F.col("position") % SEGMENT_TURNS == 0) & (F.col("position") > 0)
    placed = rows.select("conversation", "position", "group_rows", "code", "initial",
                         F.explode(F.when(shared, F.array(segment, segment - 1)).otherwise(F.array(segment))).alias("segment"))
    ordered = F.sort_array(F.collect_list(F.struct("position", "code", "initial")))
    segments = placed.groupBy("conversation", "segment").agg(ordered.alias("turns"), F.max("group_rows").alias("n"))
    initials = F.transform("turns", lambda t: t["initial"])
    pairs = F.zip_with(F.slice(initials, F.lit(1), F.size("turns") - 1), F.slice(initials, F.lit(2), F.size("turns")),
                       lambda one, two: F.concat(one, two))
    segments = segments.select(
        "conversation", "segment", F.size(F.filter(pairs, lambda pair: ~pair.isin(*SOUND_PAIRS))).alias("illegal"),
        F.array_join(F.transform(F.slice("turns", 1, SEGMENT_TURNS), lambda t: t["code"]), "").alias("codes"),
        (F.col("segment") == 0).alias("first"), ((F.col("segment") + 1) * SEGMENT_TURNS >= F.col("n")).alias("last"))
    segments = segments.mapInArrow(
        _search, "conversation string, segment long, illegal int, codes string, first boolean, last boolean, "
                 f"options {_OPTION_FIELDS}").checkpoint()

    plain = F.transform("options", lambda o: o.dropFields("audit"))
    joined = segments.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("segment", plain.alias("o")))).alias("s")).select(
        "conversation", F.transform("s", lambda s: s["o"]).alias("segments"))
    chosen = joined.mapInArrow(_choose, "conversation string, chosen array<int>").select(
        "conversation", F.posexplode("chosen").alias("segment", "option"))
    edits = segments.join(chosen, ["conversation", "segment"]).withColumn(
        "option", F.get("options", F.col("option"))).select(
        "conversation", "segment", "codes", "illegal", "option.entry", "option.cost", "option.audit").checkpoint()

    costs = edits.groupBy("conversation").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("segment", "audit"))), lambda s: s["audit"]), "").alias("audit"))
    fault = F.col("fault")
    faults = rows.groupBy("conversation").agg(
        F.first("conv_id").alias("conv_id"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.coalesce(fault == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")))
    report = faults.join(costs, "conversation").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    left = edits.select(
        "conversation", "segment", F.col("segment") * SEGMENT_TURNS, "codes", "entry", "audit").mapInArrow(
        _edit, "conversation string, segment long, number int, position long, new_role string")
    names = faults.select("conversation", "conv_id")
    repaired = left.join(rows.select("conversation", "position", "role", "text"), ["conversation", "position"], "left") \
        .join(names, "conversation").select(
        "conv_id", "segment", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report, repaired)
