"""Repairing the order of roles in conversations at the least cost, and rendering them for training.

A legal conversation may start with a system turn; then user and assistant
turns alternate, and an assistant turn ends it.  Turns that break this are
merged into the turn before, given another role, or preceded by empty turns;
dynamic programming finds the cheapest way.

Long conversations are cut into pieces of consecutive turns.  Each piece first
reports what it costs to get from each state to each other; the cheapest path
through these tables fixes where every piece starts and ends.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# State 0 is the start; state n stands for a last turn with the role ROLES[n - 1].
STATES = range(4)
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
END = 3
RELABEL, MERGE, INSERT = 2, 1, 3
PIECE_TURNS = 1024
NEVER = 10**9


def _inserts() -> dict[tuple[int, int], tuple[int, ...]]:
    """The shortest run of empty turns that leads from one state to another."""
    paths = {(s, s): () for s in STATES}
    for _ in STATES:
        for (a, b), path in list(paths.items()):
            for c in NEXT[b]:
                if len(paths.get((a, c), (0,) * 9)) > len(path) + 1:
                    paths[a, c] = (*path, c)
    return paths


INSERTS = _inserts()


def _moves() -> dict[int, list[tuple[int, int, int, tuple[int, ...], bool]]]:
    """For each role, 0 if unknown: (from, to, cost, empty turns before, merged) of the cheapest way to take in a turn."""
    moves = {}
    for role in STATES:
        best = {}
        for a in STATES:
            if a:
                best[a, a] = (MERGE + (RELABEL if role and role != a else 0), (), True)
            for middle, b in itertools.product(STATES, STATES):
                if (a, middle) in INSERTS and b in NEXT[middle]:
                    way = (INSERT * len(INSERTS[a, middle]) + (RELABEL if role != b else 0), INSERTS[a, middle], False)
                    best[a, b] = min(best.get((a, b), (NEVER, (), False)), way)
        moves[role] = [(a, b, *way) for (a, b), way in sorted(best.items())]
    return moves


MOVES = _moves()


def _codes(roles) -> list[int]:
    return [ROLES.index(r) + 1 if r in ROLES else 0 for r in (str(role).strip().lower() for role in roles)]


def piece_costs(codes: list[int]) -> list[int]:
    """The least cost from each state before the turns to each state after them, row by row."""
    table = []
    for start in STATES:
        costs = [0 if s == start else NEVER for s in STATES]
        for code in codes:
            after = [NEVER] * len(costs)
            for a, b, cost, _, _ in MOVES[code]:
                after[b] = min(after[b], costs[a] + cost)
            costs = after
        table += costs
    return table


def piece_ends(tables: list[list[int]]) -> tuple[list[int], int]:
    """The states before, between and after the pieces on the cheapest way to a legal end, and its cost."""
    costs, back = [0, NEVER, NEVER, NEVER], []
    for table in tables:
        ways = [min((costs[a] + table[4 * a + b], a) for a in STATES) for b in STATES]
        costs = [cost for cost, _ in ways]
        back.append([a for _, a in ways])
    cost, state = min((costs[s] + INSERT * len(INSERTS[s, END]), s) for s in STATES if (s, END) in INSERTS)
    states = [state]
    for ways in reversed(back):
        states.append(ways[states[-1]])
    return states[::-1], cost


def rendered(codes: list[int], texts: list[str | None], start: int, stop: int, is_last: bool) -> str:
    """The repaired turns of a piece as text; each turn opens with its role and closes before the next one."""
    costs, back = [0 if s == start else NEVER for s in STATES], []
    for code in codes:
        after = [(NEVER, 0, (), False)] * len(costs)
        for a, b, cost, before, merged in MOVES[code]:
            after[b] = min(after[b], (costs[a] + cost, a, before, merged))
        costs = [x[0] for x in after]
        back.append(after)
    state, steps = stop, []
    for after in reversed(back):
        _, previous, before, merged = after[state]
        steps.append((state, before, merged))
        state = previous
    out, is_open = [], start != 0

    def begin(role: int) -> None:
        nonlocal is_open
        out.append(("<|end|>\n" if is_open else "") + f"<|{ROLES[role - 1]}|>\n")
        is_open = True

    for (role, before, merged), text in zip(reversed(steps), texts):
        if merged:
            out.append("\n")
        for turn in () if merged else (*before, role):
            begin(turn)
        out.append(text or "")
    if is_last:
        for turn in INSERTS[stop, END]:
            begin(turn)
        out.append("<|end|>\n")
    return "".join(out)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as legal training text: ``conv_id``, ``part``, ``n_turns``, ``cost`` and ``text``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  ``cost`` is that of
    the whole repair.  A conversation has one row unless its turn numbers span
    more than 1024; then its parts, put together in order, are the text.
    Repeated rows count once; turns with equal numbers are ordered by role and
    text, turns without a number come first.  A role may be in any case; an
    unknown or null one costs as much as a wrong one to set.  A null text is
    empty.  Rows without ``conv_id`` belong to no conversation and are left out.
    """
    piece = F.coalesce(F.floor(F.col("turn") / PIECE_TURNS), F.lit(-1)).alias("piece")
    pieces = (turns.where("conv_id is not null").select("conv_id", piece, F.struct("turn", "role", "text").alias("t"))
              .groupBy("conv_id", "piece").agg(F.sort_array(F.collect_set("t")).alias("turns")))

    @F.pandas_udf("array<int>")
    def costs_of(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: piece_costs(_codes(r)))

    @F.pandas_udf("struct<states:array<int>,cost:int>")
    def ends_of(tables: pd.Series) -> pd.DataFrame:
        found = [piece_ends(list(x)) for x in tables]
        return pd.DataFrame({"states": [x[0] for x in found], "cost": [x[1] for x in found]})

    @F.pandas_udf("string")
    def text_of(roles: pd.Series, texts: pd.Series, start: pd.Series, stop: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([rendered(_codes(r), *rest) for r, *rest in zip(roles, texts, start, stop, last)], dtype=str)

    tables = pieces.select("conv_id", F.struct("piece", costs_of("turns.role").alias("costs")).alias("p"))
    paths = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list("p")).alias("p")).select(
        "conv_id", "p.piece", ends_of("p.costs").alias("ends"))
    ends = paths.select("conv_id", "ends", F.posexplode("piece").alias("part", "piece"), F.size("piece").alias("parts"))
    return pieces.join(ends, ["conv_id", "piece"]).select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.col("ends.cost").alias("cost"),
        text_of("turns.role", "turns.text", F.get("ends.states", F.col("part")), F.get("ends.states", F.col("part") + 1),
                F.col("part") + 1 == F.col("parts")).alias("text"))
