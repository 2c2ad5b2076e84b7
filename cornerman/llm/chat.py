"""Chat transcripts repaired to a legal order of roles at the lowest cost, and rendered.

A legal transcript may open with the system; then user and assistant take turns, the user
first. Each turn of a broken transcript is kept, relabelled or merged into the turn before,
and an empty turn may be inserted in front of it. Dynamic programming over the last role
finds the cheapest repair of the whole transcript.

The costs of a stretch of turns are a small matrix from the role before it to the role at
its end. Long transcripts are cut into stretches: their matrices are made in parallel, one
pass over them fixes the roles at the cuts, and then all stretches are rendered in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cornerman.llm.stages import written

STRETCH_TURNS = 512
MERGE, RELABEL, INSERT = 1, 2, 3

# The role of the last message; 0 is the start of a transcript, and as a turn's role, an unknown one.
ROLES = ("", "system", "user", "assistant")
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}


def _moves() -> tuple[np.ndarray, dict]:
    """Cost of taking a turn of role r after role s as role q, and what is done for it."""
    costs, actions = np.full((4, 4, 4), np.inf), {}
    for r in range(4):
        for s in range(4):
            for q in range(1, 4):
                ways = [(0, "keep", 0)] if q in FOLLOWS[s] else []
                ways += [(MERGE, "merge", 0)] if s == q else []
                ways += [(INSERT, "insert", p) for p in FOLLOWS[s] if q in FOLLOWS[p]]
                if ways:
                    cost, action, inserted = min(ways)
                    costs[r, s, q] = cost + (RELABEL if r != q else 0)
                    actions[s, q] = action, inserted
    return costs, actions


COSTS, ACTIONS = _moves()


def repair(roles: list[int], first: int = 0, last: int | None = None) -> list[int]:
    """The cheapest legal roles for these turns after role `first`, ending in role `last` if given."""
    total = np.full(4, np.inf)
    total[first] = 0
    came_from = []
    for role in roles:
        ways = total[:, None] + COSTS[role]
        came_from.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    state = int(total.argmin()) if last is None else last
    path = []
    for step in reversed(came_from):
        path.append(state)
        state = int(step[state])
    return path[::-1]


def stretch_costs(roles: list[int]) -> np.ndarray:
    """Lowest cost from each role before a stretch to each role at its end."""
    total = np.where(np.eye(4, dtype=bool), 0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def _codes(roles: pa.ChunkedArray) -> list[int]:
    return [ROLES.index(r) if r in ROLES else 0 for r in (str(x or "").strip().lower() for x in roles.to_pylist())]


def _measure(block: pa.Table) -> pa.Table:
    block = block.sort_by([("turn", "ascending"), ("role", "ascending")])
    return pa.table({"conv_id": block.column("conv_id")[:1], "stretch": block.column("stretch")[:1],
                     "costs": pa.array([stretch_costs(_codes(block.column("role"))).ravel().tolist()])})


def _join_stretches(block: pa.Table) -> pa.Table:
    """Roles before and after each stretch of one transcript, along its cheapest repair."""
    block = block.sort_by("stretch")
    total, came_from = np.array([0, np.inf, np.inf, np.inf]), []
    for costs in block.column("costs").to_pylist():
        ways = total[:, None] + np.array(costs).reshape(4, 4)
        came_from.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    ends = [int(total.argmin())]
    for step in reversed(came_from):
        ends.append(int(step[ends[-1]]))
    ends = ends[::-1]
    return pa.table({"conv_id": block.column("conv_id"), "stretch": block.column("stretch"), "first": pa.array(ends[:-1], pa.int32()),
                     "last": pa.array(ends[1:], pa.int32()), "ends": pa.array([False] * (len(ends) - 2) + [True])})


def _render(block: pa.Table) -> pa.Table:
    block = block.sort_by([("turn", "ascending"), ("role", "ascending"), ("text", "ascending")])
    first, last, ends = (block.column(c)[0].as_py() for c in ("first", "last", "ends"))
    before = first or 0
    path = repair(_codes(block.column("role")), before, last)
    actions, pieces = [], []
    for role, text in zip(path, block.column("text").to_pylist()):
        action, inserted = ACTIONS[before, role]
        if action == "merge":
            piece = "\n"
        else:
            piece = "<|end|>\n" if before else ""
            piece += f"<|{ROLES[inserted]}|>\n<|end|>\n" if inserted else ""
            piece += f"<|{ROLES[role]}|>\n"
        actions.append(action)
        pieces.append(piece + (text or ""))
        before = role
    if ends is not False:
        pieces[-1] += "<|end|>\n"
    return pa.table({"conv_id": block.column("conv_id"), "stretch": block.column("stretch"), "place": pa.array(range(len(path)), pa.int32()),
                     "turn": block.column("turn"), "role": block.column("role"), "repaired_role": pa.array([ROLES[r] for r in path]),
                     "action": pa.array(actions), "rendered": pa.array(pieces)})


def format_chats(turns: DataFrame) -> DataFrame:
    """Per turn of `turns` (conv_id, turn, role, text): its `repaired_role`, the `action` and its `rendered` piece.

    A transcript's pieces, joined in the order of `stretch` and `place`, are its rendered text.
    Turns are ordered by number, then role and text; those without a number come last. A null
    text is empty, an unknown role takes the cheapest one, and turns without a conversation form one together.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                        F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(2**60)).cast("long"))
    long = rows.groupBy("conv_id").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a < b").select(F.col("conv_id").alias("of"))
    measured = (rows.select("conv_id", "stretch", "turn", "role").join(long, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi")
                .groupBy("conv_id", "stretch").applyInArrow(_measure, f"conv_id {kind}, stretch long, costs array<double>"))
    cuts = written(measured.groupBy("conv_id").applyInArrow(
        _join_stretches, f"conv_id {kind}, stretch long, first int, last int, ends boolean"), "chat-cuts")
    cuts = cuts.withColumnsRenamed({"conv_id": "of", "stretch": "part"})
    return (rows.join(cuts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part")), "left").drop("of", "part")
            .groupBy("conv_id", "stretch").applyInArrow(
                _render, f"conv_id {kind}, stretch long, place int, turn long, role string, repaired_role string, action string, rendered string"))
