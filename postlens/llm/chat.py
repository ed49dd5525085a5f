"""Chat formatting with minimum-cost role repair.

A legal conversation has at most one system turn, first, then user and assistant
turns in alternation, and ends with the assistant. Dynamic programming over that
automaton finds the cheapest repair: merging a turn into the one before, giving it
another role, or inserting an empty turn. The repaired turns are then rendered.

Turns are sorted across the cluster and worked on in the sorted parts. A
conversation may run through any number of parts: each part gives the cheapest way
from every state to every other, the few turns of states at part borders are
chosen from those, and each part then fills in its own steps. So no conversation
needs to fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.plans.workspace import materialise

ROLES = ("system", "user", "assistant")  # states 1, 2 and 3; state 0 is the start
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 1.0, 3.0  # NAME: a role to a turn that has no known one
NO = np.inf
PART_CHARS = 32_000_000  # of the turns that one task works on, about
TURN_CHARS = 64  # that a turn counts beside its text
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# Cost of a turn in the column's state after one in the row's state.
STEP = np.array([
    [NO, 0, 0, INSERT],
    [NO, MERGE, 0, INSERT],
    [NO, NO, MERGE, 0],
    [NO, NO, 0, MERGE],
])
# Cost of each role's turns taken as system, user or assistant; the last row is for unknown roles.
AS_ROLE = np.array([[NO, 0, RELABEL, RELABEL], [NO, RELABEL, 0, RELABEL], [NO, RELABEL, RELABEL, 0], [NO, NAME, NAME, NAME]])
TURN = STEP[None] + AS_ROLE[:, None, :]
END = np.array([NO, 2 * INSERT, INSERT, 0])  # of ending in each state


def paths(roles: np.ndarray) -> np.ndarray:
    """Cheapest cost from each state before the turns to each state after them."""
    cost = np.where(np.eye(4) > 0, 0, NO)
    for r in roles:
        cost = (cost[:, :, None] + TURN[r][None]).min(axis=1)
    return cost


def repair(roles: np.ndarray, entry: int = 0, leave: int | None = None) -> np.ndarray:
    """The states of the cheapest repair, from ``entry`` and to ``leave`` if given."""
    cost, back = np.full(4, NO), []
    cost[entry] = 0
    for r in roles:
        step = cost[:, None] + TURN[r]
        back.append(step.argmin(axis=0))
        cost = step.min(axis=0)
    state = int((cost + END).argmin()) if leave is None else leave
    out = []
    for b in reversed(back):
        out.append(state)
        state = int(b[state])
    return np.array(out[::-1], np.int64)


def _runs(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    table = table.sort_by("place")
    codes = table["conv"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return table, np.concatenate([np.flatnonzero(np.diff(codes, prepend=-1)), [len(codes)]])


def border_states(pieces: list[tuple[int, np.ndarray]]) -> dict[int, tuple[int, int | None]]:
    """Entry and exit state of each part that one conversation runs through.

    ``pieces`` are ``(part, paths)`` in order.
    """
    cost, back = np.array([0, NO, NO, NO]), []
    for _, way in pieces:
        step = cost[:, None] + way
        back.append(step.argmin(axis=0))
        cost = step.min(axis=0)
    leave, out = int((cost + END).argmin()), {}
    for (part, _), b in zip(reversed(pieces), reversed(back)):
        out[part] = (int(b[leave]), leave)
        leave = int(b[leave])
    return out


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv``, ``turn``, ``place``, ``role``, ``action`` and ``rendered``.

    ``place`` orders all rows; a conversation's ``rendered`` parts in that order are
    its text, inserted turns included. ``action`` is keep, merge or relabel. Roles are
    compared trimmed and in lower case; an unknown or NULL role gets the one that
    fits. A NULL text is empty. Markers inside texts are broken up. Rows with equal
    turn numbers are ordered by role and text, and repeated rows all count; rows
    with a NULL conversation form one conversation.
    """
    role = F.lower(F.trim(role_col))
    known = F.coalesce(*[F.when(role == r, F.lit(i)) for i, r in enumerate(ROLES)], F.lit(len(ROLES)))
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("< |"))
    order = ["conv", "turn", "known", "text"]
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), known.alias("known"), text.alias("text"))
    # The number of parts follows the size of all turns, so a part stays the same size.
    chars = rows.agg(F.sum(F.length("text") + TURN_CHARS)).collect()[0][0] or 0
    parts = max(turns.sparkSession.sparkContext.defaultParallelism, -(-chars // PART_CHARS))
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows = materialise(rows.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "turns")
    conv, turn = (rows.schema[c].dataType.simpleString() for c in ("conv", "turn"))

    def borders(table: pa.Table) -> pa.Table:
        table, at = _runs(table)
        roles = table["known"].to_numpy()
        ends = sorted({0, len(at) - 2})
        ways = [paths(roles[at[k] : at[k + 1]]).ravel() for k in ends]
        return pa.table({"conv": table["conv"].combine_chunks().take(pa.array([at[k] for k in ends])), "part": pa.array([table["part"][0].as_py()] * len(ends), pa.int32()), "way": pa.array(ways)})

    # Two rows per part at most.
    found = rows.select("conv", "known", "part", "place").groupBy("part").applyInArrow(borders, f"conv {conv}, part int, way array<double>").collect()
    pieces: dict = {}
    for r in sorted(found, key=lambda r: r.part):
        pieces.setdefault(r.conv, []).append((r.part, np.array(r.way).reshape(4, 4)))
    states = {(c, part): s for c, p in pieces.items() if len(p) > 1 for part, s in border_states(p).items()}
    last = {c: p[-1][0] for c, p in pieces.items()}

    def render(table: pa.Table) -> pa.Table:
        table, at = _runs(table)
        roles, texts, part = table["known"].to_numpy(), table["text"].to_pylist(), table["part"][0].as_py()
        convs = table["conv"].combine_chunks().take(pa.array(at[:-1])).to_pylist()
        names, actions, out = [], [], []
        for c, a, b in zip(convs, at[:-1], at[1:]):
            before, leave = states.get((c, part), (0, None))
            for i, state in zip(range(a, b), repair(roles[a:b], before, leave)):
                merged = state == before
                lead = "" if before == 0 else "\n" if merged else CLOSE
                if not merged and state == 3 and before < 2:
                    lead += f"{OPEN}user\n{CLOSE}"
                out.append(lead + ("" if merged else f"{OPEN}{ROLES[state - 1]}\n") + texts[i])
                actions.append("merge" if merged else "keep" if roles[i] == state - 1 else "relabel")
                names.append(ROLES[state - 1])
                before = state
            if last.get(c, part) == part:
                out[-1] += CLOSE + "".join(f"{OPEN}{r}\n{CLOSE}" for r in ROLES[before:])
        return pa.table({"conv": table["conv"], "turn": table["turn"], "place": table["place"], "role": names, "action": actions, "rendered": out})

    return rows.groupBy("part").applyInArrow(render, f"conv {conv}, turn {turn}, place bigint, role string, action string, rendered string")
