"""Repairing the structure of conversations.

A chat model is trained on conversations that open with at most one system
message and then alternate between user and assistant, ending with the
assistant. The edits that lead there form a lattice: a node is the number of
messages read and the role written last, an edge keeps a message, gives it
another role, deletes it or inserts an empty one. Two searches in order of
cost, from the start and from the end, meet in between. They go on until no
crossing of equal cost can be open, and of all cheapest repairs the one whose
letters (D, I, K, R) come first in the alphabet is taken."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RETITLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_SPACE = r"\x20\x09-\x0D"
#: Roles written last (none, system, user, assistant) and what may follow.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}


def _edges(messages: str, node: int) -> list[tuple[int, str, int]]:
    """Cost, letter and target of the edits at a node (4 * messages read +
    role). A message is the initial of its role, upper case if truncated, or
    x if it must go."""
    read, role = divmod(node, 4)
    to = [(follow, initial) for initial, follow in _NEXT[role].items() if initial != "s"]
    found = [(INSERT, "I", 4 * read + follow) for follow, _ in to]
    if read < len(messages):
        message, base = messages[read], 4 * (read + 1)
        found.append((DELETE, "D", base + role))
        if message != "x":
            extra = TRUNCATED if message.isupper() else 0
            kept = _NEXT[role].get(message.lower())
            if kept is not None:
                found.append((extra, "K", base + kept))
            found += [(extra + RETITLE, "R", base + follow) for follow, initial in to if initial != message.lower()]
    return found


def _edges_back(messages: str, node: int) -> list[tuple[int, str, int]]:
    """The edits that lead to a node, with the nodes they come from."""
    read, role = divmod(node, 4)
    sources = [4 * r + q for r in (read - 1, read) if r >= 0 for q in range(4)]
    return [(cost, letter, s) for s in sources for cost, letter, target in _edges(messages, s) if target == node]


@lru_cache(maxsize=100_000)
def cheapest_edits(messages: str) -> tuple[int, str]:
    """The least cost of a repair and its edits, the first in the alphabet
    among the cheapest."""
    n = len(messages)
    costs: tuple[dict[int, int], dict[int, int]] = ({0: 0}, {4 * n + q: 0 for q in _COMPLETE})
    heaps = [(0, 0)], [(0, 4 * n + q) for q in _COMPLETE]
    done: tuple[set[int], set[int]] = (set(), set())
    best = min((costs[1][v] for v in costs[0] if v in costs[1]), default=1 << 60)
    # Every cheapest way crosses from what one search has finished to what the
    # other has, once the next costs of both add up to more than the best.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = heaps[0][0][0] > heaps[1][0][0]
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        for step, _, target in (_edges_back if side else _edges)(messages, node):
            if cost + step < costs[side].get(target, 1 << 60):
                costs[side][target] = cost + step
                heappush(heaps[side], (cost + step, target))
            if target in costs[not side]:
                best = min(best, costs[side][target] + costs[not side][target])

    # What is left to pay: known beyond the crossings, and before them on the
    # cheapest ways, which are followed back to the start.
    beyond = {v: costs[1][v] for v in done[1]} | {4 * n + q: 0 for q in _COMPLETE}
    open_ = [v for v in done[0] if (
        costs[0][v] + beyond[v] == best if v in beyond
        else any(costs[0][v] + c + beyond[t] == best for c, _, t in _edges(messages, v) if t in beyond))]
    left = {v: best - costs[0][v] for v in open_} | beyond
    while open_:
        node = open_.pop()
        for step, _, source in _edges_back(messages, node):
            if source in done[0] and source not in left and costs[0][source] + step == costs[0][node]:
                left[source] = best - costs[0][source]
                open_.append(source)
    node, edits = 0, []
    while node // 4 < n or node % 4 not in _COMPLETE:
        letter, node = min((e, t) for c, e, t in _edges(messages, node) if t in left and c + left[t] == left[node])
        edits.append(letter)
    return best, "".join(edits)


def _places(messages: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """For each message of the repaired conversation the one it comes from
    (from 1; none if inserted) and its new role (none if kept)."""
    read = role = 0
    for edit in edits:
        read += edit != "I"
        if edit == "D":
            continue
        initial = messages[read - 1].lower() if edit == "K" else next(i for i in _NEXT[role] if i != "s")
        role = _NEXT[role][initial]
        yield (None if edit == "I" else read), (None if edit == "K" else _ROLES[initial])


def numbered_messages(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``place`` (from 1, by turn, nulls
    first, then role and text) and ``fault``: the first of blank, duplicate
    (role and text came earlier) and truncated (no closing mark) that holds."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = rows.select("*", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).alias("place"))
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(same > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    return rows.withColumn("fault", fault)


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def conversation_audits(messages: DataFrame) -> DataFrame:
    """One row for each conversation of ``numbered_messages``: ``gaps`` in its
    turns, messages by fault, ``illegal`` neighbours, ``cost``, ``audit`` (the
    letters of its edits) and ``places`` (see ``repaired_messages``). A
    conversation reaches one task only as a letter for each message."""
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place"))
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(~initial.isin("s", "u", "a"), F.when(F.col("fault").isNull(), "o").otherwise("O"))
        .when(F.col("fault").isNull(), initial).otherwise(F.upper(initial)))
    pair = F.concat(before, initial)
    rows = messages.select("conv_id", "turn", "place", "fault", letter.alias("letter"), pair.alias("pair"))
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[_count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        _count(F.col("pair").isNotNull() & ~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda m: m["letter"]), "").alias("letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            edits = [cheapest_edits(m) for m in letters]
            places = [[{"source": s, "role": r} for s, r in _places(m, audit)] for m, (_, audit) in zip(letters, edits)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c for c, _ in edits], pa.int64()), pa.array([a for _, a in edits], pa.string()), pa.array(places, kind)],
                [*batch.schema.names[:-1], "cost", "audit", "places"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(run, (
        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "places array<struct<source: int, role: string>>"))


def repaired_messages(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations, one row for each message: ``conv_id,
    place`` (from 0), ``role`` and ``text``. Rows meet their places on both
    columns, so a long conversation is spread over tasks."""
    wanted = audits.select("conv_id", F.posexplode("places").alias("place", "to")).select(
        "conv_id", "place", F.col("to.source").alias("source"), F.col("to.role").alias("new_role"))
    found = messages.select("conv_id", F.col("place").alias("source"), "role", "text")
    return wanted.join(found, ["conv_id", "source"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
